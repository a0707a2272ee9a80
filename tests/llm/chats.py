"""Turn-by-turn reference implementation of conversation repair."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

WHITESPACE = " \t\n\v\f\r"
WELL_FORMED = re.compile("(s?(ua)+)?")
VALID_PREFIX = re.compile("s?(ua)*u?")


def group_by_conversation(rows):
    """Map each conversation id to its sorted ``(turn, role, text)`` tuples."""
    grouped = defaultdict(list)
    for conv_id, *turn in sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    ):
        grouped[conv_id].append(tuple(turn))
    return grouped


def find_faults(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        stripped = (text or "").strip(WHITESPACE)
        checks = {
            "blank": not stripped,
            "duplicate": (role, text) in seen,
            "truncated": not stripped.endswith(tuple(".!?")),
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def find_min_cost_repair(turns, prune=True):
    """Try every edit and return ``(cost, audit, repaired turns)``. Pruning keeps the best candidate per final role."""

    def prune_candidates(candidates):
        valid_by_cost_desc = sorted(
            (
                candidate
                for candidate in candidates
                if VALID_PREFIX.fullmatch(candidate[2])
            ),
            reverse=True,
        )
        return (
            list(
                {
                    candidate[2][-1:]: candidate for candidate in valid_by_cost_desc
                }.values()
            )
            if prune
            else valid_by_cost_desc
        )

    def expand_with_insertions(candidates):
        return [
            (
                cost + 2 * len(new_roles),
                audit + "I" * len(new_roles),
                roles + "".join(role[0] for role in new_roles),
                repaired + new_turns,
            )
            for cost, audit, roles, repaired in candidates
            for new_roles in [
                (),
                ("user",),
                ("assistant",),
                ("user", "assistant"),
                ("assistant", "user"),
            ]
            for new_turns in [tuple((role, "") for role in new_roles)]
        ]

    candidates = [(0, "", "", ())]
    for (_, role, text), fault in zip(turns, find_faults(turns)):
        edits = [("K", 0, role or "?"), ("R", 2, "user"), ("R", 2, "assistant")] * (
            fault in (None, "truncated")
        )
        candidates = expand_with_insertions(candidates)
        candidates_with_turn = [
            (
                cost + edit_cost + (fault == "truncated"),
                audit + edit_code,
                roles + new_role[0],
                (*repaired, (new_role, text)),
            )
            for cost, audit, roles, repaired in candidates
            for edit_code, edit_cost, new_role in edits
        ]
        candidates = prune_candidates(
            candidates_with_turn
            + [
                (cost + 3, audit + "D", roles, repaired)
                for cost, audit, roles, repaired in candidates
            ]
        )
    cost, audit, _, repaired = min(
        candidate
        for candidate in expand_with_insertions(candidates)
        if WELL_FORMED.fullmatch(candidate[2])
    )
    return cost, audit, repaired


def expected_report_row(turns):
    """Return the expected repair report row for a conversation, excluding its id."""
    turn_numbers = {turn[0] for turn in turns} - {None}
    faults = find_faults(turns)
    role_initials = [(turn[1] or "?")[0] for turn in turns]
    cost, audit, repaired = find_min_cost_repair(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            previous + current not in ("su", "ua", "au")
            for previous, current in pairwise(role_initials)
        ),
        cost,
        audit,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )
