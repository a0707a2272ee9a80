"""Find the minimum-cost edits that repair a conversation's role order, by run-length dynamic programming.

A well-formed conversation is empty, or an optional system turn followed by user/assistant pairs. A four-state automaton
accepts exactly these. Each turn is encoded as one *symbol*, whose state transition costs form a 4 x 4 matrix. Matrices
compose by the min-plus product, so a run of n equal symbols takes log n steps using exponentiation by squaring, and a
segment of any length is summarized by a single matrix.

A symbol is ``s``, ``u`` or ``a`` for the three roles or ``o`` for any other, in upper case if the turn is truncated.
``x`` marks a turn that must be deleted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np

STATES = OPENING, BRIEFED, ASKED, ANSWERED = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"
OTHER_ROLE, UNUSABLE = "o", "x"
_ACCEPTING_STATES = (OPENING, ANSWERED)


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type. Keeping a turn is free, but retaining a truncated one adds ``truncated``."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError(
                "every edit must cost at least 1, and truncation at least 0"
            )


class EditStep(NamedTuple):
    """One edit with its resulting ``state`` and, if applicable, the ``role`` it sets and its turn index (``place``)."""

    edit: str
    cost: int
    state: int
    role: str | None = None
    place: int | None = None


class EditPlanner:
    """Plans edits for one set of costs, lazily caching the repeated squares of each symbol's transition matrix."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self._costs = costs
        self._powers: dict[str, list[np.ndarray]] = {}
        self._identity = np.where(np.eye(len(STATES)), 0, np.inf)
        optional_insert = np.minimum(
            self._identity, _cost_matrix([[self._insertion(state)] for state in STATES])
        )
        # Two consecutive insertions suffice: a third reaches the same state as the first.
        self._insertions = min_plus(optional_insert, optional_insert)
        self.closing_costs = self._insertions[:, _ACCEPTING_STATES].min(axis=1)

    def crossing_costs(self, symbols: str) -> np.ndarray:
        """Return the minimum cost of a segment of turns, from each start state to each end state."""
        costs = self._identity
        for symbol, length in reversed(_run_length_encode(symbols)):
            costs = self._advance(symbol, length, costs)
        return costs

    def plan(
        self,
        symbols: str,
        state: int = OPENING,
        suffix_costs: Sequence[float] | None = None,
    ) -> list[EditStep]:
        """Return the minimum-cost edits for a segment that starts in ``state``, breaking ties alphabetically.

        ``suffix_costs`` is the minimum cost of all later turns, by state. If omitted, the conversation ends here.
        """
        runs = _run_length_encode(symbols)
        turn_index = 0
        steps = []
        boundary_costs = [
            self.closing_costs if suffix_costs is None else np.array(suffix_costs)
        ]
        for symbol, length in reversed(runs):
            boundary_costs.append(self._advance(symbol, length, boundary_costs[-1]))

        costs_before = boundary_costs.pop()
        for symbol, length in runs:
            run_end_costs = boundary_costs.pop()
            for remaining in reversed(range(length)):
                costs_after = self._advance(symbol, remaining, run_end_costs)
                while (
                    step := self._choose(symbol, state, costs_before, costs_after)
                ).edit == INSERT:
                    steps.append(step)
                    state = step.state
                steps.append(step._replace(place=turn_index))
                state = step.state
                costs_before = costs_after
                turn_index = turn_index + 1
        while suffix_costs is None and state not in _ACCEPTING_STATES:
            steps.append(self._insertion(state))
            state = steps[-1].state
        return steps

    def _choose(
        self, symbol: str, state: int, costs_before: np.ndarray, costs_after: np.ndarray
    ) -> EditStep:
        """Select the next edit, given the minimum remaining costs before and after this turn."""

        def sort_key(step: EditStep) -> tuple[float, str]:
            return (
                step.cost
                + (costs_before if step.edit == INSERT else costs_after)[step.state],
                step.edit,
            )

        return min(self._insertion(state), *self._edits(symbol, state), key=sort_key)

    def _advance(
        self, symbol: str, length: int, suffix_costs: np.ndarray
    ) -> np.ndarray:
        """Propagate ``suffix_costs`` backwards from the end of a run to its start."""
        if symbol not in self._powers:
            turn_costs = _cost_matrix(
                [list(self._edits(symbol, state)) for state in STATES]
            )
            self._powers[symbol] = [min_plus(self._insertions, turn_costs)]
        powers = self._powers[symbol]
        for bit in range(length.bit_length()):
            if bit == len(powers):
                powers.append(min_plus(powers[-1], powers[-1]))
            if length >> bit & 1:
                suffix_costs = min_plus(powers[bit], suffix_costs)
        return suffix_costs

    def _edits(self, symbol: str, state: int) -> Iterator[EditStep]:
        yield EditStep(DELETE, self._costs.delete, state)
        if symbol == UNUSABLE:
            return
        role, next_state = _expected_turn(state)
        truncation_cost = self._costs.truncated * symbol.isupper()
        if symbol.lower() == role[0]:
            yield EditStep(KEEP, truncation_cost, next_state)
        else:
            yield EditStep(
                REROLE, self._costs.rerole + truncation_cost, next_state, role
            )
        if symbol.lower() == "s" and state == OPENING:
            yield EditStep(KEEP, truncation_cost, BRIEFED)

    def _insertion(self, state: int) -> EditStep:
        role, next_state = _expected_turn(state)
        return EditStep(INSERT, self._costs.insert, next_state, role)


def min_plus(matrix: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the min-plus product with a matrix or vector: sum the costs along each path and take the minimum."""
    return (
        (matrix + other).min(axis=1)
        if other.ndim == 1
        else (matrix[:, :, None] + other).min(axis=1)
    )


def _expected_turn(state: int) -> tuple[str, int]:
    """Return the role expected next, and the state after its turn."""
    return ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)


def _cost_matrix(transitions: Sequence[Sequence[EditStep]]) -> np.ndarray:
    costs = np.full((len(STATES), len(STATES)), np.inf)
    for state, steps in enumerate(transitions):
        for step in steps:
            costs[state, step.state] = step.cost
    return costs


def _run_length_encode(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(run))) for symbol, run in groupby(symbols)]
