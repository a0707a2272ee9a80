"""Resample readings to zone-hours.

All feeds share one long-format table (``feed, grid, tick, value, ...``), so aligning them takes a single aggregation.
With map-side partial aggregation, even a zone with many meters shuffles only one row per hour and task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from voltfare.config import ON_TIME_MINUTES
from voltfare.feeds import FEEDS, ZONE_HOUR, Feed
from voltfare.functions.clock import (
    minutes_interval,
    start_of_hour,
    make_local_timestamp,
)
from voltfare.functions.numeric import (
    combine_fixed_point,
    coalesce_zero,
    split_fixed_point,
)

TIME_PARTS = ("year", "month", "day", "hour", "minute", "second")


def tick_times(tick_clock: DataFrame) -> DataFrame:
    """Return ``tick, reading_time, hour_start`` for each tick whose six clock fields form a valid timestamp."""
    timestamp = make_local_timestamp(*(col(f"clock_{part}") for part in TIME_PARTS))
    valid_ticks = tick_clock.select("tick", timestamp.alias("reading_time")).dropna()
    return valid_ticks.withColumn("hour_start", start_of_hour(col("reading_time")))


def with_times(readings: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Add ``reading_time`` and ``hour_start``; both are null for an undated reading."""
    return readings.join(timestamps, "tick", "left")


def dated(readings: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Add ``reading_time`` and ``hour_start``, dropping readings whose tick has no timestamp."""
    return readings.join(timestamps, "tick")


def with_feed_columns(readings: DataFrame) -> DataFrame:
    """Derive the per-feed value columns required by ``running_totals`` from ``feed`` and ``value``."""
    return readings.withColumns(
        {
            feed.value_column: when(col("feed") == feed.name, col("value"))
            for feed in FEEDS
        }
    )


def is_late() -> Column:
    """Return a predicate matching dated readings that arrived after their hour's pricing cutoff."""
    return col("received_at") > col("hour_start") + minutes_interval(ON_TIME_MINUTES)


def running_totals(feeds: Sequence[Feed] = FEEDS) -> dict[str, Column]:
    """Return partial aggregate expressions that can be summed across batches and finalized into measures.

    ``<feed>_coarse`` and ``<feed>_fine`` hold the feed's sum in fixed point, so neither row order nor batching can
    move an hour across a tariff threshold. They are 0 if all of the feed's values are null, and null if the feed has
    no rows. ``<feed>_values`` counts its non-null values, and ``readings`` counts all rows.
    """
    totals = {"readings": count("*")}
    for feed in feeds:
        value = col(feed.value_column)
        for part, summand in zip(
            ("coarse", "fine"), split_fixed_point(coalesce_zero(value))
        ):
            totals[f"{feed.name}_{part}"] = F.sum(
                when(col("feed") == feed.name, summand)
            )
        totals[f"{feed.name}_values"] = count(value)
    return totals


def aggregate_readings(
    readings: DataFrame, keys: Sequence[str | Column], feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Group readings by ``keys`` and compute their ``running_totals``."""
    return readings.groupBy(*keys).agg(
        *(total.alias(name) for name, total in running_totals(feeds).items())
    )


def merge_totals(feeds: Sequence[Feed] = FEEDS) -> list[Column]:
    """Return aggregate expressions that merge several rows of running totals into one."""
    return [F.sum(name).alias(name) for name in running_totals(feeds)]


def with_measures(totals: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Add each feed's measure, derived from its running totals: the sum for metered feeds, otherwise the mean."""
    measures = {}
    for feed in feeds:
        total = combine_fixed_point(
            col(f"{feed.name}_coarse"), col(f"{feed.name}_fine")
        )
        measures[feed.measure] = (
            total if feed.metered else try_divide(total, f"{feed.name}_values")
        )
    return totals.withColumns(measures)


def hourly_measures(
    readings: DataFrame, feeds: Sequence[Feed] = FEEDS, scope: Sequence[str] = ()
) -> DataFrame:
    """Aggregate dated readings to one row per zone-hour, with a column per measure. Missing hours are not filled."""
    keys = [*scope, *ZONE_HOUR]
    hourly = with_measures(aggregate_readings(readings, keys, feeds), feeds)
    return hourly.select(*keys, *(feed.measure for feed in feeds))


def observed_measures(readings: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Aggregate like ``hourly_measures``, but return null instead of 0 for a metered feed's all-null hours."""
    hourly = with_measures(aggregate_readings(readings, ZONE_HOUR, feeds), feeds)
    return hourly.select(
        *ZONE_HOUR,
        *(
            when(col(f"{feed.name}_values") > 0, col(feed.measure)).alias(feed.measure)
            for feed in feeds
        ),
    )
