"""Data quality checks on readings and network metadata, to run before pricing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    inline,
    lead,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from voltfare.feeds import FEEDS, Feed
from voltfare.functions.clock import hour_number, hours
from voltfare.functions.numeric import coalesce_zero
from voltfare.operators import graph
from voltfare.operators.categories import with_all_categories
from voltfare.operators.resample import is_late


def reading_counts(readings: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the null, negative, undated, unlisted, duplicate and late readings in each feed.

    ``readings`` must include the time columns, null if undated. Distinct keys are counted exactly, using one bitmap
    per meter and 64 ticks, so the shuffle is a fraction of the input. The zone list is joined only after aggregation.
    """
    conditions = {
        "total_rows": lit(True),
        "null_values": col("value").isNull(),
        "negative_values": col("value") < 0,
        "undated_rows": col("hour_start").isNull(),
        "late_rows": is_late(),
    }
    sum_exprs = [F.sum(name).alias(name) for name in conditions]
    per_bitmap = readings.groupBy(
        "feed", "grid", "meter_no", shiftright("tick", 6)
    ).agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
        bit_or(F.expr("shiftleft(1L, int(tick & 63))")).alias("ticks_seen"),
    )
    per_zone = per_bitmap.groupBy("feed", "grid").agg(
        *sum_exprs, F.sum(bit_count("ticks_seen")).alias("keys")
    )
    per_zone = per_zone.join(
        zones.select("grid", lit(True).alias("listed")), "grid", "left"
    )
    per_feed = per_zone.groupBy("feed").agg(
        *sum_exprs,
        F.sum(when(col("listed").isNull(), col("total_rows"))).alias("unlisted_rows"),
        F.sum(col("total_rows") - col("keys")).alias("repeated_keys"),
    )
    count_columns = [
        "total_rows",
        "null_values",
        "negative_values",
        "undated_rows",
        "unlisted_rows",
        "repeated_keys",
        "late_rows",
    ]
    feeds = [{"feed": feed.name} for feed in FEEDS]
    return with_all_categories(per_feed, feeds, ["feed"], zeros=count_columns).select(
        "feed", *count_columns
    )


def outages(observed: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Find maximal runs of consecutive hours in which a feed has no value, within each zone's active time range.

    Gaps are detected without generating a date spine. Each outage is emitted by the row that ends it: the next row
    with a non-null value, or else the zone's last row.
    """
    zone_window = Window.partitionBy("grid").orderBy("hour_start")
    preceding_window = zone_window.rowsBetween(Window.unboundedPreceding, -1)
    hour = col("hour_start")
    non_null_hours = {
        feed.name: when(col(feed.measure).isNotNull(), hour) for feed in feeds
    }
    annotated = observed.withColumns(
        {
            "span_start": first(hour).over(
                zone_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "ends_span": lead(hour).over(zone_window).isNull(),
            **{
                f"{name}_seen": F.max(expr).over(preceding_window)
                for name, expr in non_null_hours.items()
            },
        }
    )

    def build_outage_candidate(feed: Feed) -> Column:
        last_seen = col(f"{feed.name}_seen")
        has_value = col(feed.measure).isNotNull()
        return struct(
            lit(feed.name).alias("feed"),
            coalesce(last_seen + hours(1), "span_start").alias("first_hour"),
            when(has_value, hour - hours(1))
            .when(col("ends_span"), hour)
            .alias("last_hour"),
            (last_seen.isNull() & ~has_value).alias("whole_span"),
        )

    candidates = annotated.select(
        "grid", inline(array(*map(build_outage_candidate, feeds)))
    )
    missing_hours = hour_number(col("last_hour")) - hour_number(col("first_hour")) + 1
    return candidates.filter(col("first_hour") <= col("last_hour")).select(
        "feed",
        "grid",
        "first_hour",
        "last_hour",
        missing_hours.alias("missing_hours"),
        "whole_span",
    )


def zone_issues(zones: DataFrame, edges: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per zone and capacity, location or connectivity issue that forces a feature fallback."""
    first_per_location = zones.groupBy("lon", "la").agg(F.min("grid").alias("grid"))
    zone_summary = (
        zones.withColumn("listed", lit(True))
        .join(
            first_per_location.select("grid", lit(True).alias("first_there")),
            "grid",
            "left",
        )
        .join(_link_summary(edges), "grid", "left")
        .join(
            readings.groupBy("grid").agg(count("*").alias("readings")), "grid", "full"
        )
    )
    pile_count = col("pile_count")
    has_coordinates = col("lon").isNotNull() & col("la").isNotNull()
    checks = {
        "no_readings": col("readings").isNull(),
        "no_capacity": coalesce_zero(pile_count) < 1,
        "count_mismatch": pile_count
        != col("fast_count").cast("long") + col("slow_count"),
        "no_position": ~has_coordinates,
        "shared_position": has_coordinates & col("first_there").isNull(),
        "isolated": col("has_one_way_exit").isNull(),
        "one_way_edge": col("has_one_way_exit"),
    }
    failed_checks = array_compact(
        array(*(when(check, name) for name, check in checks.items()))
    )
    issues = when(col("listed"), failed_checks).otherwise(array(lit("unlisted")))
    return zone_summary.select(
        "grid",
        explode(issues).alias("issue"),
        coalesce_zero(col("readings")).alias("readings"),
    )


def _link_summary(edges: DataFrame) -> DataFrame:
    """Return one row per zone linked to another, flagging whether any outgoing edge lacks a reverse edge."""
    edge_key = [
        least("node_id", "to_grid").alias("low"),
        greatest("node_id", "to_grid").alias("high"),
    ]
    zone_pairs = (
        graph.links(edges)
        .groupBy(*edge_key)
        .agg(when(count("*") == 1, F.min("node_id")).alias("only_from"))
    )
    endpoints = zone_pairs.select(
        explode(array("low", "high")).alias("grid"), "only_from"
    )
    return endpoints.groupBy("grid").agg(
        F.max(col("grid").eqNullSafe(col("only_from"))).alias("has_one_way_exit")
    )
