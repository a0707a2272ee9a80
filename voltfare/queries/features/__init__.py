"""Queries for the full feature table and its individual feature groups."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Holdout
from voltfare.feeds import FEEDS, ZONE_HOUR
from voltfare.operators import features, graph, reports, sessions
from voltfare.operators.clusters import with_clusters
from voltfare.operators.features import CALENDAR_COLUMNS, TARGET_COLUMNS
from voltfare.operators.forecast import FEATURE_COLUMNS
from voltfare.operators.holdout import with_split
from voltfare.operators.joins import fits_broadcast
from voltfare.plans import panel
from voltfare.plans.network import FeedNetwork
from voltfare.session import run_together
from voltfare.sources.results import HOURLY_FEATURES, ZONE_INDICES
from voltfare.sources.scratch import materialize, new_scratch_path

_REVENUE_COLUMNS = ("baseline_revenue_rupee", "historical_revenue_rupee")


def zone_hour_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return corrected capacity, utilization, occupancy, queue and revenue features per zone-hour."""
    network = FeedNetwork(spark, folder)
    df = features.with_zone_columns(
        panel.zone_activity(network), network.zones, ["fast_count", "slow_count"]
    )
    ratio_columns = [
        "fast_share",
        "slow_share",
        "utilization_rate",
        "occupancy_density",
        "queue_length_proxy",
    ]
    return features.with_capacity_shares(df).select(
        *ZONE_HOUR, "volume_kwh", "charger_count", *ratio_columns, *_REVENUE_COLUMNS
    )


def calendar_profile_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return calendar features per zone-hour, joined to the session profile by weekday and hour."""
    network = FeedNetwork(spark, folder)
    zone_hours = materialize(
        network.dated_readings(*FEEDS).select(*ZONE_HOUR).distinct(), "zone-hours"
    )
    weekly_profile = sessions.complete_week(
        sessions.profile_of_log(network.session_log), zone_hours
    )
    df = sessions.with_profile(features.with_calendar(zone_hours), weekly_profile)
    return df.select(*ZONE_HOUR, *CALENDAR_COLUMNS, *sessions.PROFILE_COLUMNS)


def neighbor_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weighted mean energy, utilization, occupancy and queue length of adjacent zones per zone-hour."""
    network = FeedNetwork(spark, folder)
    df = graph.with_neighbor_means(panel.zone_activity(network), network.edges)
    return df.select(
        *ZONE_HOUR, *(f"neighbor_{name}" for name in graph.NEIGHBOR_COLUMNS)
    )


def next_hour_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Label zone-hours with next-hour energy and utilization targets, dropping each zone's last hour."""
    labelled_df = panel.label(panel.build_zone_load(FeedNetwork(spark, folder)))
    return labelled_df.select(
        *ZONE_HOUR,
        "volume_kwh",
        "utilization_rate",
        "target_hour_start",
        *TARGET_COLUMNS,
    )


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labelled row to train or test under both a zone-based and a time-based holdout."""
    df = materialize(next_hour_targets(spark, folder).select(*ZONE_HOUR), "labelled")
    df = with_split(df, Holdout(order="zone"), column="zone_order_split")
    return with_split(df, Holdout(order="time"), column="time_order_split")


def feature_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled table used to train the forecasters: keys, 36 features, revenues and targets."""
    labelled_df = features.labelled(panel.build_panel(FeedNetwork(spark, folder)).rows)
    return labelled_df.select(
        *ZONE_HOUR, "num", *FEATURE_COLUMNS, *_REVENUE_COLUMNS, *TARGET_COLUMNS
    )


def hourly_feature_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write a compact audit view of the labelled rows to CSV and read it back."""
    network = FeedNetwork(spark, folder)
    activity, zones = run_together(
        spark,
        [partial(panel.zone_activity, network), partial(with_clusters, network.zones)],
    )
    if fits_broadcast(network.zones):
        # Range partitioning by zone leaves the labelled rows in output order, which a broadcast join preserves.
        activity = activity.repartitionByRange("grid")
        zones = zones.hint("broadcast")
    labelled_df = features.with_zone_columns(
        panel.label(activity), zones, ["spatial_cluster"]
    )
    return HOURLY_FEATURES.write(labelled_df, new_scratch_path(spark, "results"))


def zone_utilization_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Write one summary row per zone to CSV and read the result back."""
    network = FeedNetwork(spark, folder)
    activity, zones = run_together(
        spark,
        [partial(panel.zone_activity, network), partial(panel.describe_zones, network)],
    )
    return ZONE_INDICES.write(
        reports.zone_indices(panel.label(activity), zones),
        new_scratch_path(spark, "results"),
    )
