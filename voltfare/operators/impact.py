"""Reports on the impact of tariffs on customers, zones and revenue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    try_divide,
    when,
)

from voltfare.config import FeatureRules, TariffPolicy
from voltfare.feeds import ZONE_HOUR
from voltfare.functions.clock import hours
from voltfare.functions.numeric import coalesce_zero, percent_change, deterministic_sum
from voltfare.operators import features, pricing
from voltfare.operators.pricing import BASELINE, TARIFF, has_signal, priced_hour
from voltfare.operators.resample import is_late
from voltfare.operators.scenario import signal_counts
from voltfare.operators.stretches import group_consecutive_hours
from voltfare.sources.scratch import materialize

# Tariff differences within this tolerance are treated as rounding error, not as restatements.
TARIFF_TOLERANCE = 1e-6


def tariff_windows(tariffs: DataFrame) -> DataFrame:
    """Merge consecutive hours with the same signal into discount and surge windows. ``window_end`` is exclusive."""
    windows = group_consecutive_hours(
        tariffs.filter(~has_signal(BASELINE)), ["grid", "pricing_signal"]
    ).agg(
        F.min(priced_hour()).alias("window_start"),
        (F.max(priced_hour()) + hours(1)).alias("window_end"),
        count("*").alias("window_hours"),
        F.min(TARIFF).alias("min_tariff"),
        avg(TARIFF).alias("avg_tariff"),
        F.max(TARIFF).alias("max_tariff"),
    )
    return windows.select(
        "grid",
        "window_start",
        "window_end",
        "pricing_signal",
        "window_hours",
        "min_tariff",
        "avg_tariff",
        "max_tariff",
    )


def zone_classes() -> dict[str, Column]:
    """Return the ``district_type`` and ``charger_class`` expressions used to group similar zones."""
    cbd = col("cbd")
    fast_count = col("fast_count")
    return {
        "district_type": when(cbd == 1, "cbd")
        .when(cbd == 0, "other")
        .otherwise("unknown"),
        "charger_class": when(fast_count > 0, "fast")
        .when(fast_count == 0, "slow_only")
        .otherwise("unknown"),
    }


def fairness_audit(
    tariffs: DataFrame, zones: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Summarize surges, discounts and bills by district type, charger class and time of day, with all subtotals.

    Rows are pre-aggregated to at most two per zone, so the zone join and the cube never process hourly rows.
    """
    period = when(features.is_peak_hour(priced_hour(), rules), "peak").otherwise(
        "off_peak"
    )
    per_zone = tariffs.groupBy("grid", period.alias("day_period")).agg(
        count("*").alias("hours"),
        *signal_counts(),
        F.sum(TARIFF).alias("tariff_sum"),
        F.sum("expected_dynamic_revenue_rupee").alias("dynamic_bill"),
        F.sum("expected_flat_revenue_rupee").alias("flat_bill"),
    )
    classified = features.with_zone_columns(
        per_zone, zones, ["cbd", "fast_count"]
    ).withColumns(zone_classes())
    dimensions = ["district_type", "charger_class", "day_period"]
    audit = classified.cube(*dimensions).agg(
        count_distinct("grid").alias("zone_count"),
        F.sum("hours").alias("zone_hours"),
        (100 * F.sum("surge_hours") / F.sum("hours")).alias("surge_pct"),
        (100 * F.sum("discount_hours") / F.sum("hours")).alias("discount_pct"),
        (F.sum("tariff_sum") / F.sum("hours")).alias("avg_tariff"),
        percent_change(F.sum("dynamic_bill"), F.sum("flat_bill")).alias(
            "bill_change_pct"
        ),
    )
    return audit.fillna("all", dimensions)


def zone_impact(scenario: DataFrame) -> DataFrame:
    """Summarize each zone's surge and discount hours and their effect on revenue, price and waiting.

    ``surge_rank`` is derived from zone counts grouped by surge hours, which have at most one row per calendar hour.
    Ranking the zones directly would sort all of them in a single partition.
    """
    flat_revenue = F.sum("flat_revenue_rupee")
    dynamic_revenue = F.sum("dynamic_revenue_rupee")
    zones = scenario.groupBy("grid").agg(
        count("*").alias("zone_hours"),
        *signal_counts(),
        flat_revenue.alias("flat_revenue_rupee"),
        dynamic_revenue.alias("dynamic_revenue_rupee"),
        percent_change(dynamic_revenue, flat_revenue).alias("revenue_gain_pct"),
        try_divide(dynamic_revenue, F.sum("simulated_volume_kwh")).alias(
            "paid_rupee_per_kwh"
        ),
        avg(col("baseline_waiting_proxy") - col("dynamic_waiting_proxy")).alias(
            "waiting_saved"
        ),
    )
    zones = materialize(zones, "zone-impact")
    preceding_count = F.sum("count").over(Window.orderBy(desc("surge_hours"))) - col(
        "count"
    )
    ranks = (
        zones.groupBy("surge_hours")
        .count()
        .select("surge_hours", (preceding_count + 1).alias("surge_rank"))
    )
    return zones.join(broadcast(ranks), "surge_hours").select(
        *zones.columns, "surge_rank"
    )


def daily_revenue(
    tariffs: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Compute daily revenue at the flat rate, at historical prices and at the recommended tariffs.

    Each hour is billed at the tariff set in the previous hour, falling back to the flat rate if that hour is missing.
    """
    history_window = Window.partitionBy("grid").orderBy("hour_start")
    has_previous_hour = lag(priced_hour()).over(history_window) == col("hour_start")
    effective_tariff = when(
        has_previous_hour, lag(TARIFF).over(history_window)
    ).otherwise(policy.flat_tariff)
    billed = tariffs.withColumn("in_force", effective_tariff)
    return billed.groupBy(col("hour_start").cast("date").alias("revenue_date")).agg(
        count("*").alias("zone_hours"),
        *(
            F.sum(name).alias(name)
            for name in (
                "volume_kwh",
                "baseline_revenue_rupee",
                "historical_revenue_rupee",
            )
        ),
        F.sum(col("volume_kwh") * col("in_force")).alias("recommended_revenue_rupee"),
    )


def restatements(
    durations: DataFrame, zones: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Return the zone-hours whose tariff, set from on-time timestamped readings, changes with late-arriving ones."""
    charging_hours = coalesce_zero(col("value"))
    hourly = durations.groupBy(*ZONE_HOUR).agg(
        count_if(is_late()).alias("late_readings"),
        deterministic_sum(when(~is_late(), charging_hours)).alias("published_hours"),
        deterministic_sum(charging_hours).alias("final_hours"),
    )
    price_columns = []
    for version in ("published", "final"):
        utilization = features.utilization(col(f"{version}_hours"))
        price_columns.append(
            pricing.pricing_signal(utilization, policy).alias(f"{version}_signal")
        )
        price_columns.append(
            pricing.tariff(utilization, policy).alias(f"{version}_tariff")
        )
    revised = hourly.filter(col("late_readings") > 0).join(
        features.declared_capacity(zones), "grid"
    )
    priced = revised.select(*ZONE_HOUR, "late_readings", *price_columns)
    return priced.filter(
        F.abs(col("final_tariff") - col("published_tariff")) > TARIFF_TOLERANCE
    )
