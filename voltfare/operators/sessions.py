"""Parse and clean the raw charging session log, and aggregate it into a weekly profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    convert_timezone,
    count,
    explode,
    floor,
    hour,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from voltfare.config import FeatureRules
from voltfare.functions.clock import (
    HOURS_PER_DAY,
    HOURS_PER_WEEK,
    hours_between,
    start_of_hour,
)
from voltfare.functions.numeric import clip, coalesce_zero
from voltfare.functions.parsing import parse_number, parse_utc_time, pushdown_barrier
from voltfare.operators.features import week_slot
from voltfare.operators.joins import broadcast_if_single_network

ADDITIVE_METRICS = ("sessions", "energy_kwh", "duration_hours")
HOURLY_METRICS = (*ADDITIVE_METRICS, "unique_stations")
PROFILE_COLUMNS = tuple(f"profile_{name}" for name in HOURLY_METRICS)
SLOT_KEYS = ("dayofweek", "hour")
STATUSES = OK, BAD_CONNECTION, BAD_DISCONNECT = "ok", "bad_connection", "bad_disconnect"
_SPAN_COLUMNS = ("connection_time", "disconnect_time")
_PARSED_COLUMNS = (*_SPAN_COLUMNS, "done_charging_time", "kwh_delivered")


def parsed_sessions(raw_log: DataFrame) -> DataFrame:
    """Parse UTC timestamps and numeric energy, keeping all rows. ``status`` flags a missing start, or else end time."""
    start, end = map(col, _SPAN_COLUMNS)
    parsed = raw_log.select(
        *(name for name in raw_log.columns if name not in _PARSED_COLUMNS),
        pushdown_barrier(**{name: parse_utc_time(col(name)) for name in _SPAN_COLUMNS}),
        parse_utc_time(col("done_charging_time")).alias("done_charging_time"),
        coalesce_zero(parse_number(col("kwh_delivered"))).alias("kwh_delivered"),
    )
    status = (
        when(start.isNull(), BAD_CONNECTION)
        .when(end.isNull(), BAD_DISCONNECT)
        .otherwise(OK)
    )
    return parsed.withColumn("status", status)


def clean_sessions(
    raw_log: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Parse UTC timestamps and numeric energy, dropping rows without a start or end time.

    Unparseable energy defaults to 0. Connection duration is clipped so that a session with reversed timestamps or
    an excessive duration cannot dominate its hour. Rows are not deduplicated.
    """
    valid = (
        parsed_sessions(raw_log.select("session_id", "station_code", *_PARSED_COLUMNS))
        .dropna(subset=_SPAN_COLUMNS)
        .drop("status")
    )
    duration = clip(hours_between(*map(col, _SPAN_COLUMNS)), 0, rules.max_session_hours)
    return valid.withColumn("connection_duration_hours", duration)


def station_hours(
    sessions: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Aggregate session count, energy and duration by station-hour, attributing each session to its start hour."""
    local_start = convert_timezone(
        lit("UTC"), lit(rules.profile_time_zone), "connection_time"
    )
    return sessions.groupBy(
        start_of_hour(local_start).alias("hour_start"), "station_code"
    ).agg(
        count("session_id").alias("sessions"),
        F.sum("kwh_delivered").alias("energy_kwh"),
        F.sum("connection_duration_hours").alias("duration_hours"),
    )


def sum_metrics() -> list[Column]:
    """Return aggregate expressions that sum the additive metrics across station-hours."""
    return [F.sum(name).alias(name) for name in ADDITIVE_METRICS]


def hourly_totals(by_station: DataFrame) -> DataFrame:
    """Aggregate station-hours by hour, including an exact distinct count of active stations."""
    return by_station.groupBy("hour_start").agg(
        *sum_metrics(), count("station_code").alias("unique_stations")
    )


def weekly_profile(hourly: DataFrame) -> DataFrame:
    """Average the hourly totals by day of week and hour, returning at most 168 rows.

    Only hours with a session contribute to the mean; ``active_hours`` counts them.
    """
    mean_exprs = (avg(name).alias(f"profile_{name}") for name in HOURLY_METRICS)
    slots = hourly.withColumns(week_slot(col("hour_start")))
    return slots.groupBy(*SLOT_KEYS).agg(*mean_exprs, count("*").alias("active_hours"))


def profile_of_log(
    raw_log: DataFrame, rules: FeatureRules = FeatureRules()
) -> DataFrame:
    """Build the weekly profile from a raw session log."""
    return weekly_profile(
        hourly_totals(station_hours(clean_sessions(raw_log, rules), rules))
    ).drop("active_hours")


def complete_week(
    profile: DataFrame, zone_hours: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Expand the profile to all 168 hour-of-week slots for each network that has zone-hours.

    Missing slots are imputed with the median profile value over the network's zone-hours in the other slots. This is
    computed as a median of at most 168 values, each weighted by its slot's row count.
    """
    slot = weekday("hour_start") * HOURS_PER_DAY + hour("hour_start")
    slot_counts = zone_hours.groupBy(*scope, slot.alias("slot")).count()
    count_maps = slot_counts.groupBy(*scope).agg(
        map_from_entries(collect_list(struct("slot", "count"))).alias("rows")
    )
    slots = count_maps.withColumn(
        "slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1)))
    ).select(
        *scope,
        floor(col("slot") / HOURS_PER_DAY).cast("int").alias("dayofweek"),
        (col("slot") % HOURS_PER_DAY).alias("hour"),
        coalesce_zero(try_element_at("rows", "slot")).alias("rows"),
    )
    window = Window.partitionBy(*scope)
    imputed = {
        name: coalesce(name, percentile(name, 0.5, col("rows")).over(window))
        for name in PROFILE_COLUMNS
    }
    return (
        slots.join(broadcast(profile), list(SLOT_KEYS), "left")
        .withColumns(imputed)
        .drop("rows")
    )


def with_profile(
    zone_hours: DataFrame, profile: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join the profile columns onto ``zone_hours``, which must already have its calendar columns."""
    return zone_hours.join(
        broadcast_if_single_network(profile, scope), [*scope, *SLOT_KEYS], "left"
    )
