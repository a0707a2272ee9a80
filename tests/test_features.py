"""Test individual features against hand-computed values, and the feature table end to end."""

from functools import partial

import pytest

from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    column_values,
    computed_ahead,
    sorted_rows,
)
from tests.networks import at, create_df
from voltfare.config import FeatureRules
from voltfare.operators import features, graph, impute, sessions
from voltfare.operators.forecast import FEATURE_COLUMNS
from voltfare.queries import features as queries
from voltfare.queries.zones import zone_clusters
from voltfare.sources.schemas import INPUT_SCHEMAS


def session_log(spark, intervals):
    rows = (
        ("id", "station", f"{at(start)}", end and f"{at(end)}", None, "1")
        for start, end in intervals
    )
    return create_df(spark, INPUT_SCHEMAS["charge_sessions"], rows)


def test_capacity_is_imputed_with_global_median_including_zeros(spark):
    df = create_df(spark, "n int, pile_count int", enumerate([0, 0, 10, 20, None]))
    imputed_df = features.impute_capacity(impute.with_medians(df, ["pile_count"]))
    assert column_values(imputed_df, "charger_count", "n") == [5, 5, 10, 20, 5]


def test_utilization_and_queue_length_for_zone_over_capacity(spark):
    df = create_df(
        spark,
        "charger_count double, charging_duration_hours double, busy_piles double",
        [(10, 20, 12), (None, 1, 1)],
    )
    features_df = features.with_queueing(features.with_utilization(df))
    null_capacity, over_capacity = sorted_rows(
        features_df, "utilization_rate", "occupancy_density", "queue_length_proxy"
    )
    assert over_capacity == pytest.approx((1.5, 1.2, 2.875))
    assert null_capacity == (None, None, None)


def test_neighbor_means_use_incoming_edge_weights_and_fall_back_to_own_value(spark):
    values = {1: 10, 2: 20, 3: 99, 4: 7, 5: None}
    df = create_df(
        spark,
        "grid bigint, hour_start timestamp_ntz, x double",
        ((g, at(0), x) for g, x in values.items()),
    )
    edges = [(1, 3, 1), (2, 3, 3), (5, 3, 8), (6, 3, 8), (1, 4, 2), (2, 4, -2)]
    means_df = graph.with_neighbor_means(
        df,
        create_df(spark, "node_id bigint, to_grid bigint, weight double", edges),
        ["x"],
    )
    assert column_values(means_df, "neighbor_x", "grid") == [10, 20, 17.5, 7, None]


def test_targets_come_from_next_row_in_same_zone(spark):
    schema = "grid bigint, hour_start timestamp_ntz, volume_kwh double, utilization_rate double"
    df = create_df(
        spark,
        schema,
        [
            (1, at(0), 1, 0.1),
            (1, at(1), 2, 0.2),
            (1, at(5), 3, 0.3),
            (2, at(6), 4, 0.4),
        ],
    )
    labelled_df = features.labelled(features.with_targets(df))
    assert sorted_rows(
        labelled_df, "hour_start", "target_hour_start", "target_volume_kwh"
    ) == [
        (at(0), at(1), 2),
        (at(1), at(5), 3),
    ]


def test_session_durations_are_clipped_and_open_sessions_dropped(spark):
    cleaned_df = sessions.clean_sessions(
        session_log(spark, [(2, 1), (24, 26.5), (30, 90), (31, None)])
    )
    assert column_values(
        cleaned_df, "connection_duration_hours", "connection_time"
    ) == [0, 2.5, 48]


def test_profile_averages_exclude_hours_without_sessions(spark):
    starts = [8] * 2 + [8 + 2 * 168] * 4
    profile_df = sessions.profile_of_log(
        session_log(spark, ((start, start + 1) for start in starts))
    )
    assert sorted_rows(
        profile_df, "dayofweek", "hour", "profile_sessions", "profile_unique_stations"
    ) == [(5, 8, 3, 1)]


def test_profile_uses_configured_time_zone(spark):
    profile_df = sessions.profile_of_log(
        session_log(spark, [(20, 21)]), FeatureRules(profile_time_zone="Asia/Tokyo")
    )
    assert sorted_rows(profile_df, "dayofweek", "hour") == [(6, 5)]


def test_missing_slots_are_imputed_with_median_over_rows_not_slots(spark):
    profile_df = sessions.profile_of_log(
        session_log(spark, [(1, 2)] + [(2, 3)] * 2 + [(3, 4)] * 9)
    )
    zone_hours_df = create_df(
        spark, "hour_start timestamp_ntz", [(at(hour),) for hour in (1, 2, 3, 3, 3, 4)]
    )
    slots = sorted_rows(
        sessions.complete_week(profile_df, zone_hours_df),
        *sessions.SLOT_KEYS,
        "profile_sessions",
    )
    sessions_by_slot = {(day, hour): count for day, hour, count in slots}
    assert len(sessions_by_slot) == 168
    assert (sessions_by_slot[5, 1], sessions_by_slot[5, 4], sessions_by_slot[0, 0]) == (
        1,
        9,
        9,
    )


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, folder):
    query_funcs = [
        queries.feature_panel,
        queries.hourly_feature_export,
        queries.zone_utilization_indices,
        zone_clusters,
    ]
    with computed_ahead(
        {query.__name__: partial(query, spark, folder) for query in query_funcs}
    ) as get_result:
        yield get_result


def test_panel_matches_reference_sql_excluding_clusters(result_of, folder):
    panel = result_of("feature_panel")
    assert (panel.num_columns, len(FEATURE_COLUMNS)) == (43, 36)
    assert_same_rows(
        panel.drop_columns("spatial_cluster"),
        run_reference_query("panel_without_clusters", folder),
    )


def test_export_round_trips_through_csv(result_of):
    export = result_of("hourly_feature_export")
    assert_same_rows(export, result_of("feature_panel").select(export.column_names))


def test_zone_indices_match_reference_sql_excluding_clusters(result_of, folder):
    indices = result_of("zone_utilization_indices").drop_columns("spatial_cluster")
    assert_same_rows(
        indices, run_reference_query("zone_indices_without_clusters", folder)
    )


@pytest.mark.parametrize("table", ["feature_panel", "zone_utilization_indices"])
def test_cluster_labels_are_deterministic(result_of, table):
    labels = {
        row["grid"]: row["spatial_cluster"]
        for row in result_of("zone_clusters").to_pylist()
    }
    rows = result_of(table).select(["grid", "spatial_cluster"]).to_pylist()
    assert all(row["spatial_cluster"] == labels.get(row["grid"]) for row in rows)
