"""Tests for conversation repair, checked against an exhaustive edit search. All chat turns are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, lit, size

from tests.llm.chats import (
    group_by_conversation,
    find_min_cost_repair,
    expected_report_row,
)
from tests.networks import create_df
from voltfare.llm.conversations import plan_repairs, repair_report, repaired_turns
from voltfare.llm.turn_edits import EditCosts, EditPlanner, min_plus

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}
EXTRA_COLUMNS = ("given", "place", "fault", "segment", "steps", "conversation", "a.b")
SYMBOL_RUNS = st.lists(
    st.tuples(st.sampled_from("suaoSUAOx"), st.integers(1, 20)), max_size=6
)


def turns_from_symbols(symbols):
    """Build one ``(turn, role, text)`` tuple per symbol."""
    texts = (
        "" if symbol == "x" else f"Line {n}" + "." * symbol.islower()
        for n, symbol in enumerate(symbols)
    )
    return [(n, ROLES[symbols[n].lower()], text) for n, text in enumerate(texts)]


def outcome(steps):
    return sum(step.cost for step in steps), "".join(step.edit for step in steps)


def chat_rows():
    """Generate short and long conversations with every fault, nulls, tied turns, duplicate rows and a very long text."""
    rng = Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "usr", "User", "", None]
    endings = [".", "?", "! \n", ".", "", ". ", '."']

    def generate_turn_text():
        return rng.choice(
            [None, "", " \t"] + [f"Säg {rng.randrange(60)}{rng.choice(endings)}"] * 20
        )

    lengths = {n: rng.randint(1, 7) for n in range(60)} | {
        None: 30,
        -1: 200,
        2**63 - 1: 25,
    }
    rows = [
        (
            conv_id,
            rng.choice([None] + [n + rng.randrange(3)] * 12),
            rng.choice(roles),
            generate_turn_text(),
        )
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    rows += [
        (100, None, None, None),
        (101, 0, "system", "Be brief."),
        (102, 5, "user", "la " * 400_000 + "end."),
    ]
    return (
        rows
        + [(103, 1, "user", "Again?")] * 90
        + [(104, n, "user", "") for n in range(40)]
    )


def create_chat_df(spark, rows):
    extra_columns = (
        create_map(lit(name), "turn").alias(name) for name in EXTRA_COLUMNS
    )
    return create_df(spark, TURNS_SCHEMA, rows).select(
        "*", *extra_columns, lit(0).alias("edit")
    )


def test_short_conversations_get_lexicographically_first_min_cost_repair():
    planner = EditPlanner()
    for symbols in (
        "".join(letters)
        for length in range(5)
        for letters in product("suaoUx", repeat=length)
    ):
        assert (
            outcome(planner.plan(symbols))
            == find_min_cost_repair(
                turns_from_symbols(symbols), prune=len(symbols) > 3
            )[:2]
        ), symbols


@settings(deadline=None)
@given(SYMBOL_RUNS)
def test_long_runs_match_turn_by_turn_repair(runs):
    symbols = "".join(symbol * length for symbol, length in runs)
    assert (
        outcome(EditPlanner().plan(symbols))
        == find_min_cost_repair(turns_from_symbols(symbols))[:2]
    )


def test_min_plus_product_count_is_logarithmic_in_run_length(monkeypatch):
    planner, calls = EditPlanner(), []
    monkeypatch.setattr(
        "voltfare.llm.turn_edits.min_plus",
        lambda *args: calls.append(1) or min_plus(*args),
    )
    costs = planner.crossing_costs("u" * 1_000_000)
    assert min_plus(costs, planner.closing_costs)[0] == 1_000_000 and len(calls) <= 40
    calls.clear()
    assert (
        np.array_equal(planner.crossing_costs("u" * 1_000_000), costs)
        and len(calls) == (1_000_000).bit_count()
    )


def test_edit_costs_determine_repair():
    assert outcome(EditPlanner().plan("uua")) == (2, "KIKK")
    assert outcome(EditPlanner(EditCosts(insert=5, rerole=5)).plan("uua")) == (3, "DKK")
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("segment_turns", [4_096, 4], ids=["whole", "in segments"])
def test_report_and_turns_match_reference_repair(
    spark, without_broadcasts, segment_turns
):
    rows = chat_rows()
    plan_df = plan_repairs(create_chat_df(spark, rows), segment_turns=segment_turns)
    conversations = group_by_conversation(rows)
    expected = Counter(
        (conv_id, *expected_report_row(turns))
        for conv_id, turns in conversations.items()
    )
    assert Counter(map(tuple, repair_report(plan_df).collect())) == expected

    repaired_rows = repaired_turns(plan_df).collect()
    assert Counter(row[:4] for row in repaired_rows) == Counter(
        (conv_id, turn_number, *turn)
        for conv_id, turns in conversations.items()
        for turn_number, turn in enumerate(find_min_cost_repair(turns)[2])
    )
    assert all(
        (row[name] is None) == (row.edit == "I")
        for row in repaired_rows
        for name in EXTRA_COLUMNS
    )
    input_turn_count = size(F.filter("steps", lambda step: step["edit"] != "I"))
    assert plan_df.agg(F.max(input_turn_count)).first()[0] <= segment_turns


def test_empty_input(spark):
    plan_df = plan_repairs(create_chat_df(spark, []))
    assert repair_report(plan_df).collect() == repaired_turns(plan_df).collect() == []
    assert repaired_turns(plan_df).columns == create_chat_df(spark, []).columns
