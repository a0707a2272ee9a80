"""Test the physical plans of the most data-intensive queries."""

import re
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.jobs import shuffled_columns
from voltfare.feeds import VOLUME
from voltfare.operators import fill_errors, graph, impute, joins, reports, sessions
from voltfare.plans import runs
from voltfare.plans.network import FeedNetwork
from voltfare.queries import features
from voltfare.sources import results
from voltfare.sources.scratch import materialize


@pytest.fixture
def network(spark, sample_folder, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "1000")
    return FeedNetwork(spark, sample_folder)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_types(df):
    """Return the partitioning type of each shuffle exchange in the physical plan."""
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df))


def test_readings_are_partially_aggregated_before_single_shuffle(network, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert get_shuffle_types(network.hourly) == ["hashpartitioning"]
    assert "partial_sum" in get_physical_plan(network.hourly)


def test_unused_feed_and_session_columns_are_pruned(network):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: \S+", get_physical_plan(network.hourly.select("volume_kwh"))
        )
    )
    assert "volume_kwh" in read_schemas
    assert not re.search(
        "received_at|meter_no|charging_hours|busy_piles|price_multiplier", read_schemas
    )
    assert "done_charging_time" not in get_physical_plan(
        sessions.profile_of_log(network.session_log)
    )


def test_forward_and_backward_fill_share_one_shuffle_and_sort(network):
    filled_df = impute.fill_forward_backward(materialize(network.hourly, "hourly"))
    assert get_shuffle_types(filled_df) == ["hashpartitioning"]
    assert get_physical_plan(filled_df).count("Sort [") == 1


def test_forward_and_backward_fill_share_one_window_operator(network):
    assert (
        get_physical_plan(impute.fill_forward_backward(network.hourly)).count(
            "Window ["
        )
        == 1
    )


def test_neighbor_candidates_are_prefiltered_with_semi_joins(network):
    candidates_df = impute.neighbor_candidates(
        materialize(network.hourly, "hourly"), network.edges, ["busy_piles"]
    )
    last_join, *earlier_joins = re.findall(
        r"Join .*?(Inner|LeftSemi)", get_physical_plan(candidates_df)
    )
    assert (last_join, set(earlier_joins)) == ("Inner", {"LeftSemi"})


def test_tariff_sample_avoids_single_partition_shuffle_and_global_sort(network):
    sample_df = reports.forecast_sample(runs.compute_baseline_tariffs(network))
    assert get_shuffle_types(sample_df) == ["hashpartitioning"]
    assert "TakeOrderedAndProject" in get_physical_plan(sample_df)


def test_distance_weighted_load_has_no_shuffle_between_explode_and_aggregation(network):
    hourly_df = materialize(network.hourly_of(VOLUME), "hourly")
    plan = get_physical_plan(
        graph.with_distance_weighted_load(hourly_df, network.distances)
    )
    operators = " ".join(re.findall(r"- (HashAggregate|Generate|Exchange)\b", plan))
    assert "HashAggregate HashAggregate Generate Exchange" in operators


def test_imputation_backtest_partition_count_scales_with_zone_hours(
    network, monkeypatch
):
    observed_df = materialize(network.hourly, "hourly")
    monkeypatch.setattr(fill_errors, "ZONE_HOURS_PER_TASK", 100)
    plan = get_physical_plan(
        fill_errors.leave_one_out_errors(observed_df, network.edges)
    )
    assert re.search(
        rf"hashpartitioning\(grid#\w+, day#\w+, {observed_df.count() // 100}\)", plan
    )


def test_feature_panel_computes_derived_columns_after_shuffle(spark, seasonal_folder):
    columns_per_shuffle = shuffled_columns(
        features.feature_panel(spark, seasonal_folder)
    )
    assert not any(
        "revenue" in name for columns in columns_per_shuffle for name in columns
    )
    (neighbor_shuffle,) = (
        columns
        for columns in columns_per_shuffle
        if {"busy_piles", "neighbor_volume_kwh"} <= columns
    )
    assert not {"occupancy_density", "queue_length_proxy"} & neighbor_shuffle


def test_feature_export_is_labelled_and_sorted_in_one_shuffle(
    spark, seasonal_folder, monkeypatch, set_conf
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        results, "write_csv", write_csv_spy := Mock(wraps=results.write_csv)
    )
    exported_df = features.hourly_feature_export(spark, seasonal_folder)
    written_df, output_dir, _ = write_csv_spy.call_args.args
    assert sum("hour_start" in columns for columns in shuffled_columns(written_df)) == 1
    parts = [
        part.read_text().splitlines()[1:]
        for part in sorted(Path(output_dir).glob("part-*"))
    ]
    keys = [
        (int(grid), hour)
        for lines in parts
        for grid, hour, *_ in (line.split(",") for line in lines)
    ]
    assert len(parts) > 1 and len(keys) == exported_df.count() and keys == sorted(keys)


def test_baseline_run_does_not_shuffle_revenue_columns(
    spark, seasonal_folder, tmp_path, monkeypatch, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    shuffled_columns_by_table = {}
    write_csv = results.write_csv

    def write_csv_spy(df, path, partition_by):
        shuffled_columns_by_table[Path(path).name] = set().union(*shuffled_columns(df))
        write_csv(df, path, partition_by)

    monkeypatch.setattr(results, "write_csv", write_csv_spy)
    runs.run_full_baseline(FeedNetwork(spark, seasonal_folder), str(tmp_path))
    for table in ("hourly_features", "zone_indices", "tariffs", "what_if"):
        assert not [
            name for name in shuffled_columns_by_table[table] if "revenue" in name
        ]


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_baseline_run_writes_sorted_output_and_unpersists(
    spark, seasonal_folder, tmp_path, set_conf, broadcast_rows
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf(joins.BROADCAST_SETTING, str(broadcast_rows))
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    run = runs.run_full_baseline(FeedNetwork(spark, seasonal_folder), str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    for table in ("hourly_features", "tariffs", "what_if"):
        parts = [
            part.read_text().splitlines()[1:]
            for part in sorted((tmp_path / table).glob("part-*"))
        ]
        keys = [
            (int(grid), hour)
            for lines in parts
            for grid, hour, *_ in (line.split(",") for line in lines)
        ]
        assert (
            len(parts) > 1
            and len(keys) == getattr(run, table).count()
            and keys == sorted(set(keys))
        )
