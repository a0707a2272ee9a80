"""Price elasticity of demand, estimated from zones that already use dynamic pricing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    covar_pop,
    explode,
    hour,
    lit,
    ln,
    try_divide,
    var_pop,
    when,
)

from voltfare.functions.clock import is_weekend
from voltfare.operators.categories import with_all_categories

# Minimum sum of squared log-price deviations needed to estimate a slope.
MIN_PRICE_SPREAD = 1e-9


def elasticity_by_segment(hourly: DataFrame, zones: DataFrame) -> DataFrame:
    """Regress log energy on log price for dynamic pricing zones: overall, in business districts and elsewhere.

    High-demand hours also have high prices, so the regression uses a fixed effect per zone, hour of day and day type.
    The slope is computed from within-group covariances, which avoids a second pass to demean the data.
    """
    energy = col("volume_kwh")
    price = col("historical_price_multiplier")
    hour_start = col("hour_start")
    dynamic_zones = zones.filter(col("dynamic_pricing") == 1).select("grid", "cbd")
    valid_hours = hourly.filter((energy > 0) & (price > 0)).join(dynamic_zones, "grid")
    group_stats = valid_hours.groupBy(
        "grid", "cbd", hour(hour_start), is_weekend(hour_start)
    ).agg(
        count("*").alias("hours"),
        (count("*") * covar_pop(ln(price), ln(energy))).alias("co_movement"),
        (count("*") * var_pop(ln(price))).alias("spread"),
    )
    segments = array(lit("all"), when(col("cbd") == 1, "cbd").otherwise("other"))
    slope = when(
        F.sum("spread") >= MIN_PRICE_SPREAD,
        try_divide(F.sum("co_movement"), F.sum("spread")),
    )
    totals = (
        group_stats.withColumn("segment", explode(segments))
        .groupBy("segment")
        .agg(
            count_distinct("grid").alias("zone_count"),
            F.sum("hours").alias("zone_hours"),
            slope.alias("elasticity"),
        )
    )
    all_segments = [{"segment": name} for name in ("all", "cbd", "other")]
    return with_all_categories(
        totals, all_segments, ["segment"], zeros=["zone_count", "zone_hours"]
    )
