"""Queries that compute chart data directly from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.feeds import DURATION
from voltfare.operators import features, reports, sketches
from voltfare.plans import panel
from voltfare.plans.network import FeedNetwork
from voltfare.plans.runs import compute_baseline_tariffs


def load_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean charging load by weekday and hour."""
    return reports.load_heatmap(_build_labelled_load(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean load, utilization and queue length by hour of day, as context for the tariff thresholds."""
    return reports.hour_of_day_profile(
        panel.label(panel.zone_activity(FeedNetwork(spark, folder)))
    )


def top_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 12 zones by energy delivered."""
    return reports.top_zones(reports.zone_totals(_build_labelled_load(spark, folder)))


def zone_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's mean utilization, energy and size."""
    return reports.zone_portfolio(
        reports.zone_totals(_build_labelled_load(spark, folder))
    )


def signal_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count discount, flat and surge zone-hours and compare their revenue with flat-rate revenue."""
    return reports.signal_mix(compute_baseline_tariffs(FeedNetwork(spark, folder)))


def tariff_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of the recommended tariffs."""
    return reports.tariff_histogram(
        compute_baseline_tariffs(FeedNetwork(spark, folder))
    )


def forecast_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of forecasts for plotting actual against predicted energy."""
    return reports.forecast_sample(compute_baseline_tariffs(FeedNetwork(spark, folder)))


def approx_utilization_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate network-wide quantiles of metered utilization by hour of day."""
    network = FeedNetwork(spark, folder)
    zone_hours = network.hourly_of(DURATION).join(
        features.declared_capacity(network.zones), "grid"
    )
    return sketches.utilization_quantiles(features.with_utilization(zone_hours))


def _build_labelled_load(spark: SparkSession, folder: str) -> DataFrame:
    return panel.label(panel.build_zone_load(FeedNetwork(spark, folder)))
