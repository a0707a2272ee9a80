"""Compare medians, ranks, positions and the holdout split with sort-based Python reference results."""

import math
import random
import statistics
from unittest.mock import Mock

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import column_values, sorted_rows
from tests.networks import at, create_df
from voltfare.config import Holdout
from voltfare.operators import medians
from voltfare.operators.holdout import held_out_rows, with_split
from voltfare.operators.medians import exact_medians
from voltfare.operators.ranking import with_position, with_running_total

SMALL_SAMPLES = st.lists(
    st.none() | st.floats(-1e150, 1e150, allow_subnormal=False), min_size=1, max_size=9
)


def median_of(values):
    non_null_values = [value for value in values if value is not None]
    return statistics.median(non_null_values) if non_null_values else None


def medians_by_network(spark, samples, **options):
    df = create_df(
        spark,
        "net int, x double",
        ((net, x) for net, sample in enumerate(samples) for x in sample),
    )
    return column_values(
        exact_medians(df.repartition(5), ["x"], ["net"], **options), "x_median", "net"
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(SMALL_SAMPLES, min_size=10, max_size=30))
def test_medians_are_exact_for_small_samples(spark, samples):
    one_pass_limit = sum(map(len, samples)) - 1
    assert medians_by_network(spark, samples, max_distinct=one_pass_limit) == [
        median_of(sample) for sample in samples
    ]


@pytest.mark.parametrize(
    "max_distinct", [1_000_000, 10_000, 1], ids=["no pass", "one pass", "three passes"]
)
def test_medians_are_exact_for_edge_case_distributions(spark, max_distinct):
    rng = random.Random(3)
    samples = [
        [rng.lognormvariate(0, 5) * rng.choice([-1, 1, 1]) for _ in range(40_001)],
        [1e9 + rng.random() / 1000 for _ in range(20_000)],
        [0.0] * 10_000 + [rng.uniform(5, 6) for _ in range(10_000)],
        [rng.random() for _ in range(9_999)] + [7.0] * 10_000,
        [rng.random() + 1000 * (n % 2) for n in range(20_000)],
        [float(rng.randint(0, 3)) for _ in range(5_000)],
    ]
    assert medians_by_network(spark, samples, max_distinct=max_distinct) == [
        median_of(sample) for sample in samples
    ]


def test_ungrouped_medians_support_multiple_columns(spark):
    df = create_df(
        spark,
        "a int, b double, c double",
        [(0, 1, None), (0, None, None), (10, 2, None), (20, 9, None)],
    )
    assert sorted_rows(exact_medians(df, ["a", "b", "c"])) == [(5, 2, None)]


@pytest.mark.parametrize("order", ["zone", "time"])
def test_split_holds_out_last_20_percent_per_network(spark, order):
    rng = random.Random(5)
    grids = [-(2**63), -5, 0, 1, 2**21, 2**21 + 1, 2**45, 2**63 - 2, 2**63 - 1]
    keys = [(grid, at(hour)) for grid in grids for hour in range(20, 32)]
    networks = {size: rng.sample(keys, size) for size in (1, 2, 5, 6, 15, 35, 107)}
    expected = []
    for size, rows in networks.items():
        ordered = sorted(rows, key=lambda row: row if order == "zone" else row[::-1])
        expected += [(size, *row) for row in ordered[-math.ceil(size / 5) :]]

    rows = [(size, *row) for size, rows in networks.items() for row in rows]
    split_df = with_split(
        create_df(spark, "net int, grid bigint, hour_start timestamp_ntz", rows),
        Holdout(order=order),
        ["net"],
    )
    assert sorted_rows(held_out_rows(split_df).drop("split")) == sorted(expected)
    assert split_df.count() == len(rows)


def test_holdout_size_is_unaffected_by_floating_point_error(spark):
    df = create_df(
        spark,
        "grid bigint, hour_start timestamp_ntz",
        [(1, at(hour)) for hour in range(100)],
    )
    assert held_out_rows(with_split(df, Holdout(share=0.07))).count() == 7


def test_positions_are_consecutive_across_blocks(spark):
    line_numbers = [-4, 3, 65_535, 65_536, 70_000, 2**40]
    df = create_df(
        spark,
        "file string, line_no bigint",
        [("a", n) for n in reversed(line_numbers)] + [("b", 70_000)],
    )
    assert column_values(
        with_position(df, ["file"], "line_no"), "position", "file", "line_no"
    ) == [1, 2, 3, 4, 5, 6, 1]


def test_running_totals_continue_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(("hot", "hot", "hot", None, "cold")[n % 5], n, n % 7) for n in range(300)]
    totals_df = with_running_total(
        create_df(spark, "key string, n int, amount int", rows),
        col("amount"),
        ["n"],
        ["key"],
    )
    expected = [
        sum(amount for prior_key, _, amount in rows[:n] if prior_key == key)
        for key, n, _ in rows
    ]
    assert column_values(totals_df, "before", "n") == expected


def test_only_high_cardinality_columns_are_sketched(spark, monkeypatch):
    values = [(n % 7, n**0.5, None) for n in range(4000)]
    df = create_df(spark, "piles int, energy double, unknown double", values)
    monkeypatch.setattr(medians, "_sketch", sketch_spy := Mock(wraps=medians._sketch))
    assert sorted_rows(exact_medians(df, df.columns, max_distinct=500)) == [
        tuple(map(median_of, zip(*values)))
    ]
    assert [call.args for call in sketch_spy.call_args_list] == [("energy",)]
