"""Zone-hour features: capacity, load, queueing, revenue, calendar and forecast targets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    hour,
    lead,
    lit,
    nullif,
    sin,
    weekday,
)

from voltfare.config import MAX_UTILIZATION, FeatureRules, TariffPolicy
from voltfare.functions.clock import HOURS_PER_DAY, is_weekend
from voltfare.functions.numeric import clip

CALENDAR_COLUMNS = (
    "hour",
    "dayofweek",
    "is_weekend",
    "is_peak_hour",
    "sin_hour",
    "cos_hour",
)
TARGET_COLUMNS = ("target_volume_kwh", "target_utilization_rate")


def with_zone_columns(
    zone_hours: DataFrame,
    zones: DataFrame,
    columns: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left-join ``columns`` from the zone table. Unmatched rows are kept, with nulls."""
    join_keys = [*scope, "grid"]
    return zone_hours.join(zones.select(*join_keys, *columns), join_keys, "left")


def impute_capacity(zone_hours: DataFrame) -> DataFrame:
    """Replace ``pile_count`` with ``charger_count``, imputing 0 or null with ``pile_count_median``."""
    imputed = coalesce(
        nullif(col("pile_count"), lit(0)).cast("double"), "pile_count_median"
    )
    return zone_hours.withColumn("charger_count", imputed).drop(
        "pile_count", "pile_count_median"
    )


def declared_capacity(zones: DataFrame) -> DataFrame:
    """Return ``grid, charger_count`` for zones with a positive ``pile_count``, for jobs that skip imputation."""
    return zones.filter(col("pile_count") > 0).select(
        "grid", col("pile_count").alias("charger_count")
    )


def per_charger(amount: Column) -> Column:
    """Divide ``amount`` by the row's ``charger_count``, clipping the divisor to at least 1."""
    return amount / clip(col("charger_count"), 1)


def utilization(charging_hours: Column) -> Column:
    """Return the fraction of an hour that the row's chargers spent charging."""
    return clip(per_charger(charging_hours), 0, MAX_UTILIZATION)


def with_utilization(zone_hours: DataFrame) -> DataFrame:
    """Add ``utilization_rate``."""
    return zone_hours.withColumn(
        "utilization_rate", utilization(col("charging_duration_hours"))
    )


def with_capacity_shares(zone_hours: DataFrame) -> DataFrame:
    """Add ``fast_share`` and ``slow_share``."""
    return zone_hours.withColumns(
        {
            f"{kind}_share": per_charger(col(f"{kind}_count"))
            for kind in ("fast", "slow")
        }
    )


def with_queueing(
    zone_hours: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Add ``occupancy_density`` and ``queue_length_proxy``.

    Queues are not observed. The proxy counts vehicles above capacity, plus a fraction of those above ``queue_knee``,
    the occupancy threshold at which a zone starts to become crowded.
    """
    busy = col("busy_piles")
    chargers = col("charger_count")
    overflow = clip(busy - chargers, 0)
    crowding = (
        clip(col("occupancy_density") - rules.queue_knee, 0)
        * chargers
        * rules.queue_weight
    )
    with_density = zone_hours.withColumn(
        "occupancy_density", clip(per_charger(busy), 0)
    )
    return with_density.withColumn("queue_length_proxy", overflow + crowding)


def with_revenue(
    zone_hours: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Add hourly revenue at the flat tariff (the baseline) and at historical prices."""
    baseline = col("volume_kwh") * policy.flat_tariff
    return zone_hours.withColumns(
        {
            "baseline_revenue_rupee": baseline,
            "historical_revenue_rupee": baseline * col("historical_price_multiplier"),
        }
    )


def is_peak_hour(time: Column, rules: FeatureRules = FeatureRules()) -> Column:
    """Return whether ``time`` falls within the morning or evening peak."""
    return hour(time).isin(*rules.peak_hours)


def week_slot(time: Column) -> dict[str, Column]:
    """Extract ``dayofweek`` (Monday is 0) and ``hour`` from ``time``."""
    return {"dayofweek": weekday(time), "hour": hour(time)}


def with_calendar(
    zone_hours: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Add the calendar columns. The cyclical sine/cosine encoding makes 23:00 adjacent to midnight."""
    time = col("hour_start")
    angle = math.tau * hour(time) / HOURS_PER_DAY
    return zone_hours.withColumns(
        {
            **week_slot(time),
            "is_weekend": is_weekend(time).cast("int"),
            "is_peak_hour": is_peak_hour(time, rules).cast("int"),
            "sin_hour": sin(angle),
            "cos_hour": cos(angle),
        }
    )


def with_targets(zone_hours: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add the hour, energy and utilization of the zone's next *row*, which after an outage is not the next hour."""
    zone_window = Window.partitionBy(*scope, "grid").orderBy("hour_start")
    return zone_hours.withColumns(
        {
            f"target_{name}": lead(name).over(zone_window)
            for name in ("hour_start", "volume_kwh", "utilization_rate")
        }
    )


def labelled(zone_hours: DataFrame) -> DataFrame:
    """Return the rows where both targets are non-null. This always drops each zone's last row."""
    return zone_hours.dropna(subset=TARGET_COLUMNS)
