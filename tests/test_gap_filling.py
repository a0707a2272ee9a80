"""Tests for resampling and imputation."""

import statistics
from collections import defaultdict

import pyarrow as pa
import pytest

from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    column_values,
    sorted_rows,
)
from tests.networks import at, create_df
from voltfare.feeds import MEASURES
from voltfare.operators import impute, resample
from voltfare.operators.cascade import cascade_from_neighbors
from voltfare.queries import readings

ZONE_HOURS_SCHEMA = "grid bigint, hour_start timestamp_ntz, x double"
EDGES_SCHEMA = "node_id bigint, to_grid bigint, weight double"


def create_zone_chain(spark, values):
    """Return zone-hour and edge DataFrames for a bidirectional chain of zones 1..n in a single hour."""
    edges = [
        edge
        for n in range(1, len(values))
        for edge in ((n, n + 1, 1.0), (n + 1, n, 1.0))
    ]
    return create_df(
        spark, ZONE_HOURS_SCHEMA, ((n, at(0), x) for n, x in enumerate(values, start=1))
    ), create_df(spark, EDGES_SCHEMA, edges)


def test_null_readings_sum_to_zero_and_absent_readings_to_null(spark):
    raw_readings = [
        ("volume", 1, None),
        ("occupancy", 1, None),
        ("price", 2, 1.0),
        ("price", 2, 2.0),
        ("price", 2, None),
    ]
    df = create_df(
        spark,
        "feed string, grid bigint, value double, hour_start timestamp_ntz",
        ((*r, at(0)) for r in raw_readings),
    )
    assert sorted_rows(
        resample.hourly_measures(resample.with_feed_columns(df)), "grid", *MEASURES
    ) == [
        (1, 0, None, None, None),
        (2, None, None, None, 1.5),
    ]


def test_temporal_imputation_forward_fills_then_backfills_per_zone(spark):
    rows = [
        (1, at(hour), x) for hour, x in zip([0, 1, 2, 30, 31], [None, 2, None, 5, None])
    ] + [(2, at(1), None)]
    filled_df = impute.fill_forward_backward(
        create_df(spark, ZONE_HOURS_SCHEMA, rows), ["x"]
    )
    assert column_values(filled_df, "x", "grid", "hour_start") == [2, 2, 2, 5, 5, None]


def test_forward_fill_never_looks_ahead(spark):
    df = create_df(
        spark,
        ZONE_HOURS_SCHEMA,
        [(1, at(hour), x) for hour, x in enumerate([None, 0, None])],
    )
    assert column_values(impute.fill_forward(df, ["x"]), "x", "hour_start") == [
        None,
        0,
        0,
    ]


def test_neighbor_fill_follows_outgoing_edges_and_ignores_their_weights(spark):
    df, _ = create_zone_chain(spark, [None, 10, 20, 99, 99])
    edges_df = create_df(
        spark, EDGES_SCHEMA, [(1, 2, 1), (1, 3, 9), (4, 1, 1), (1, 5, -1), (1, 1, 1)]
    )
    assert column_values(
        impute.fill_from_neighbors(df, edges_df, ["x"]), "x", "grid"
    ) == [15, 10, 20, 99, 99]


def test_only_cascade_propagates_imputed_values(spark):
    df, edges_df = create_zone_chain(spark, [10, None, None, 40])
    assert column_values(
        impute.fill_from_neighbors(df, edges_df, ["x"]), "x", "grid"
    ) == [10, 10, 40, 40]
    assert column_values(cascade_from_neighbors(df, edges_df, ["x"]), "x", "grid") == [
        10,
        10,
        25,
        40,
    ]


def test_independent_gaps_are_imputed_without_sweep(spark, monkeypatch):
    monkeypatch.delattr("voltfare.operators.cascade._sweep")
    df, edges_df = create_zone_chain(spark, [10, None, 30, None])
    assert column_values(cascade_from_neighbors(df, edges_df, ["x"]), "x", "grid") == [
        10,
        20,
        30,
        30,
    ]


def test_cascade_propagates_across_partitions_in_ascending_zone_order(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "4")
    df, edges_df = create_zone_chain(spark, [None] * 700 + [10] + [None] * 1500 + [40])
    filled_values = column_values(
        cascade_from_neighbors(df, edges_df, ["x"]), "x", "grid"
    )
    assert filled_values == [None] * 699 + [10] * 1501 + [25, 40]


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
def test_cascading_imputation_matches_sequential_reference(spark, request, data):
    folder = request.getfixturevalue(data)
    neighbors = defaultdict(list)
    for edge in run_reference_query("listed_edges", folder).to_pylist():
        if edge["weight"] > 0:
            neighbors[edge["node_id"]].append(edge["to_grid"])
    input_table = run_reference_query("temporal_gap_fill", folder).drop_columns(
        "filled_cells"
    )
    rows_by_key = {
        (row["grid"], row["hour_start"]): row for row in input_table.to_pylist()
    }
    for measure in MEASURES:
        known_values = {
            key: row[measure]
            for key, row in rows_by_key.items()
            if row[measure] is not None
        }
        for grid, hour in sorted(rows_by_key.keys() - known_values.keys()):
            if neighbor_values := [
                known_values[neighbor, hour]
                for neighbor in neighbors[grid]
                if (neighbor, hour) in known_values
            ]:
                known_values[grid, hour] = statistics.fmean(neighbor_values)
        median = statistics.median(known_values.values())
        for key, row in rows_by_key.items():
            row[measure] = known_values.get(key, median)

    assert_same_rows(
        readings.cascading_imputation(spark, folder),
        pa.Table.from_pylist([*rows_by_key.values()], input_table.schema),
    )
