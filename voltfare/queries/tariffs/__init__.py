"""Queries for persistence forecast tariffs, their projected impact and observed price response."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.feeds import DURATION, PRICE, VOLUME, ZONE_HOUR
from voltfare.operators import (
    congestion,
    impact,
    metrics,
    pilots,
    price_effects,
    pricing,
    reports,
    resample,
    scenario,
)
from voltfare.plans import panel
from voltfare.plans.network import FeedNetwork
from voltfare.plans.runs import compute_baseline_tariffs
from voltfare.sources.results import TARIFFS


def persistence_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's next-hour tariff and expected revenue under the persistence forecast."""
    return TARIFFS.select(compute_baseline_tariffs(FeedNetwork(spark, folder)))


def what_if_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate the effect of the persistence tariffs on energy, utilization, revenue and queueing."""
    forecast_columns = [
        "predicted_volume_kwh",
        "predicted_utilization_rate",
        pricing.TARIFF,
        "pricing_signal",
    ]
    projected_df = scenario.simulate_demand_response(persistence_tariffs(spark, folder))
    return projected_df.select(
        *ZONE_HOUR, *forecast_columns, *scenario.PROJECTED_COLUMNS
    )


def scenario_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five network-wide KPIs comparing the dynamic tariff with the flat rate."""
    return metrics.scenario_metrics(what_if_projection(spark, folder))


def elasticity_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs under low, medium and high price elasticity."""
    return scenario.elasticity_sensitivity(persistence_tariffs(spark, folder))


def tariff_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return coverage and KPIs for nine combinations of surge and discount thresholds."""
    return scenario.threshold_sweep(persistence_tariffs(spark, folder))


def tariff_fairness_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Break down surges and discounts by district type, charger class and time of day."""
    network = FeedNetwork(spark, folder)
    return impact.fairness_audit(compute_baseline_tariffs(network), network.zones)


def zone_tariff_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each zone's surges and discounts and their effect on revenue, price and queueing."""
    return impact.zone_impact(what_if_projection(spark, folder))


def tariff_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discount and surge windows that would be announced to customers."""
    return impact.tariff_windows(persistence_tariffs(spark, folder))


def daily_revenue_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare daily revenue under the flat rate, historical prices and recommended tariffs."""
    activity = panel.zone_activity(FeedNetwork(spark, folder))
    return impact.daily_revenue(
        pricing.with_tariff(activity, utilization="utilization_rate")
    )


def congestion_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of adjacent surge-priced zones for each hour."""
    network = FeedNetwork(spark, folder)
    return congestion.hotspots(compute_baseline_tariffs(network), network.edges)


def surge_redirect_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Find discounted zones and hours to offer as alternatives to surge-priced zone-hours."""
    network = FeedNetwork(spark, folder)
    return congestion.redirect_targets(
        compute_baseline_tariffs(network), network.distances
    )


def tariff_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zone-hours whose published tariff would change if late-arriving readings were included."""
    network = FeedNetwork(spark, folder)
    return impact.restatements(network.dated_readings(DURATION), network.zones)


def elasticity_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate price elasticity in variable-price zones, for comparison with the assumed elasticity."""
    network = FeedNetwork(spark, folder)
    hourly_df = resample.hourly_measures(
        network.dated_readings(VOLUME, PRICE), [VOLUME, PRICE]
    )
    return price_effects.elasticity_by_segment(hourly_df, network.zones)


def pilot_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Pair similar fixed-price zones for a tariff trial and randomly assign one of each pair to the pilot arm."""
    network = FeedNetwork(spark, folder)
    return pilots.assign_pilot_arms(
        reports.zone_totals(panel.label(panel.build_zone_load(network))), network.zones
    )


def pilot_start_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's variable pricing start date and its pilot or control role, or why it is ineligible."""
    network = FeedNetwork(spark, folder)
    return pilots.pilot_roles(network.hourly_of(PRICE), network.zones)


def pilot_effect_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of variable pricing on energy and peak utilization, with a 95% confidence interval."""
    return pilots.pilot_effects(*_load_pilot_inputs(spark, folder))


def pilot_zone_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the effect estimate includes each variable-price zone and outcome, with any exclusion reason."""
    return pilots.pilot_usage(*_load_pilot_inputs(spark, folder))


def _load_pilot_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    network = FeedNetwork(spark, folder)
    feeds = [VOLUME, DURATION, PRICE]
    return (
        resample.observed_measures(network.dated_readings(*feeds), feeds),
        network.zones,
    )
