"""Single-pass approximate aggregations using mergeable sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from voltfare.feeds import MEASURES
from voltfare.functions.clock import start_of_week

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000
# 2^14 HyperLogLog registers keep the standard error of distinct counts below 1%.
HLL_REGISTER_BITS = 14
UTILIZATION_PERCENTILES = (50, 95, 99)
ALL_HOURS = -1


def utilization_quantiles(zone_hours: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 utilization by hour of day, with the overall rollup as hour -1."""
    probabilities = [percent / 100 for percent in UTILIZATION_PERCENTILES]
    by_hour = zone_hours.withColumn("hour", hour("hour_start")).rollup("hour")
    estimates = by_hour.agg(
        count("*").alias("zone_hours"),
        percentile_approx("utilization_rate", probabilities, QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return estimates.fillna({"hour": ALL_HOURS}).select(
        "hour",
        "zone_hours",
        *(
            col("quantiles")[i].alias(f"p{percent}_utilization")
            for i, percent in enumerate(UTILIZATION_PERCENTILES)
        ),
    )


def estimate_fill_medians(
    zone_hours: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Return each measure's non-null and null counts, and an estimate of the median used to impute its nulls."""
    summaries = (
        struct(
            lit(name).alias("measure"),
            count(name).alias("known_cells"),
            (count("*") - count(name)).alias("missing_cells"),
            percentile_approx(name, 0.5, QUANTILE_ACCURACY).alias("fill_value"),
        )
        for name in measures
    )
    return zone_hours.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )


def active_stations(sessions: DataFrame) -> DataFrame:
    """Estimate distinct stations and session ids per day, per week and overall by merging daily HLL sketches."""
    daily_sketches = sessions.groupBy(
        col("connection_time").cast("date").alias("day")
    ).agg(
        count("*").alias("rows"),
        _sketch("station_code").alias("stations"),
        _sketch("session_id").alias("ids"),
    )
    periods = create_map(
        lit("day"), "day", lit("week"), start_of_week(col("day")), lit("all"), lit(None)
    )
    exploded = daily_sketches.select("*", explode(periods).alias("grain", "period"))
    totals = exploded.groupBy("grain", "period").agg(
        coalesce("period", F.min("day")).alias("period_start"),
        F.sum("rows").alias("session_rows"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("active_stations"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_sessions"),
    )
    return totals.drop("period")


def _sketch(name: str) -> Column:
    # Hash the values first: the sketch skips empty strings, which are valid values here.
    return hll_sketch_agg(
        when(col(name).isNotNull(), xxhash64(name)), HLL_REGISTER_BITS
    )
