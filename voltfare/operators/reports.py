"""Per-zone summaries and the small aggregate tables used in a run's charts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    desc,
    floor,
    greatest,
    least,
    lit,
    percentile,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from voltfare.config import SEED
from voltfare.feeds import ZONE_HOUR
from voltfare.functions.clock import DAY_NAMES, HOURS_PER_DAY
from voltfare.functions.numeric import clip
from voltfare.operators.categories import with_all_categories
from voltfare.operators.features import week_slot, with_zone_columns
from voltfare.operators.pricing import SIGNALS, TARIFF
from voltfare.sources.scratch import materialize

KWH_PER_MWH = 1000
HISTOGRAM_BINS = 32
SAMPLE_SIZE = 5000
TOP_ZONES = 12
MARKER_SIZES = (10, 250)
HEATMAP_COLUMNS = tuple(f"h{hour:02d}" for hour in range(HOURS_PER_DAY))
LOAD_METRICS = ("volume_kwh", "utilization_rate", "queue_length_proxy")
REVENUE_COLUMNS = ("expected_dynamic_revenue_rupee", "expected_flat_revenue_rupee")
# Tariffs within this tolerance of a bin edge are treated as on the edge.
EDGE_TOLERANCE = 1e-9


def zone_indices(
    labelled: DataFrame, zones: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Summarize each zone's utilization, queueing, energy, flat revenue, capacity, cluster and nearby supply.

    The 95th percentile is exact. It buffers one zone's hourly values, so memory use is bounded by the date range.
    """
    indices = labelled.groupBy(*scope, "grid").agg(
        *_portfolio_totals(),
        percentile("utilization_rate", 0.95).alias("p95_utilization_rate"),
        avg("occupancy_density").alias("avg_occupancy_density"),
        avg("queue_length_proxy").alias("avg_queue_length_proxy"),
        F.sum("baseline_revenue_rupee").alias("baseline_revenue_rupee"),
    )
    return with_zone_columns(
        indices, zones, ["spatial_cluster", "nearby_station_count"], scope
    )


def zone_totals(labelled: DataFrame) -> DataFrame:
    """Compute the subset of ``zone_indices`` required by ``top_zones`` and ``zone_portfolio``."""
    return labelled.groupBy("grid").agg(*_portfolio_totals())


def top_zones(indices: DataFrame, count: int = TOP_ZONES) -> DataFrame:
    """Return the top zones by energy delivered, breaking ties by ascending ``grid``."""
    order_by = [desc("total_volume_kwh"), asc("grid")]
    top_n = indices.orderBy(*order_by).limit(count)
    return top_n.select(
        "grid",
        row_number().over(Window.orderBy(*order_by)).alias("load_rank"),
        _total_mwh(),
    )


def zone_portfolio(indices: DataFrame) -> DataFrame:
    """Return each zone's mean utilization and total energy, with a marker size based on its capacity."""
    size = clip(col("charger_count"), *MARKER_SIZES)
    return indices.select(
        "grid", "avg_utilization_rate", _total_mwh(), size.alias("marker_size")
    )


def hour_totals(zone_hours: DataFrame) -> DataFrame:
    """Aggregate each load metric by hour into a sum and a non-null count, ``<metric>_values``.

    ``load_heatmap`` and ``hour_of_day_profile`` accept this in place of the zone-hours, so they can share one scan.
    """
    return zone_hours.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in LOAD_METRICS),
        *(F.count(name).alias(f"{name}_values") for name in LOAD_METRICS),
    )


def load_heatmap(zone_hours: DataFrame) -> DataFrame:
    """Pivot mean energy per zone-hour into 7 day-of-week rows by 24 hour columns, filling missing cells with 0."""
    slots = zone_hours.withColumns(week_slot(col("hour_start")))
    pivoted = (
        slots.groupBy("dayofweek")
        .pivot("hour", list(range(HOURS_PER_DAY)))
        .agg(_mean(slots, "volume_kwh"))
    )
    days = [
        {"dayofweek": number, "day_name": name} for number, name in enumerate(DAY_NAMES)
    ]
    return with_all_categories(
        pivoted.toDF("dayofweek", *HEATMAP_COLUMNS),
        days,
        ["dayofweek"],
        zeros=HEATMAP_COLUMNS,
    )


def hour_of_day_profile(zone_hours: DataFrame) -> DataFrame:
    """Compute mean energy, utilization and queue length by hour of day, weighting all zone-hours equally."""
    return zone_hours.groupBy(F.hour("hour_start").alias("hour")).agg(
        _mean(zone_hours, "volume_kwh").alias("avg_volume"),
        _mean(zone_hours, "utilization_rate").alias("avg_util"),
        _mean(zone_hours, "queue_length_proxy").alias("avg_queue"),
    )


def cluster_load_profile(energy: DataFrame, clustered_zones: DataFrame) -> DataFrame:
    """Aggregate energy by cluster and hour of day. Zones without a cluster are assigned to cluster -1."""
    per_zone = energy.groupBy("grid", F.hour("hour_start").alias("hour")).agg(
        F.count("*").alias("hours"), F.sum("volume_kwh").alias("energy")
    )
    clustered = with_zone_columns(
        per_zone, clustered_zones, ["spatial_cluster"]
    ).fillna({"spatial_cluster": -1})
    return clustered.groupBy("spatial_cluster", "hour").agg(
        F.count("*").alias("zone_count"),
        F.sum("hours").alias("zone_hours"),
        F.sum("energy").alias("total_volume_kwh"),
        (F.sum("energy") / F.sum("hours")).alias("avg_volume_kwh"),
    )


def tariff_totals(tariffs: DataFrame) -> DataFrame:
    """Aggregate the ``zone_hours`` count and expected revenues by signal and tariff.

    ``signal_mix`` and ``tariff_histogram`` accept this in place of the tariffs, so they can share one scan.
    """
    return tariffs.groupBy("pricing_signal", TARIFF).agg(*_revenue_totals(tariffs))


def signal_mix(tariffs: DataFrame) -> DataFrame:
    """Return each signal's zone-hour count and share, with expected revenue under dynamic and flat pricing."""
    totals = tariffs.groupBy("pricing_signal").agg(*_revenue_totals(tariffs))
    signals = [
        {"pricing_signal": signal, "signal_order": order}
        for order, signal in enumerate(SIGNALS, start=1)
    ]
    mix = with_all_categories(
        totals, signals, ["pricing_signal"], zeros=["zone_hours", *REVENUE_COLUMNS]
    )
    share = 100 * try_divide(
        "zone_hours", F.sum("zone_hours").over(Window.partitionBy())
    )
    return mix.select(
        "pricing_signal",
        "signal_order",
        "zone_hours",
        share.alias("share_pct"),
        *REVENUE_COLUMNS,
    )


def tariff_histogram(tariffs: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count tariffs in equal-width bins between the minimum and maximum. The last bin includes its upper edge.

    If all tariffs are equal, the range is one rupee wide and centered on that value.
    """
    tariff_counts = materialize(
        tariffs.groupBy(TARIFF).agg(_zone_hours(tariffs)), "tariff-tally"
    )
    margin = when(F.min(TARIFF) == F.max(TARIFF), 0.5).otherwise(0.0)
    low, high = map(
        lit, tariff_counts.agg(F.min(TARIFF) - margin, F.max(TARIFF) + margin).first()
    )
    bin_width = (high - low) / bins
    bin_number = least(
        floor((col(TARIFF) - low + EDGE_TOLERANCE) / bin_width) + 1, lit(bins)
    )
    bin_counts = tariff_counts.groupBy(bin_number.cast("int").alias("bin")).agg(
        _zone_hours(tariff_counts)
    )
    all_bins = with_all_categories(
        bin_counts,
        [{"bin": n} for n in range(1, bins + 1)],
        ["bin"],
        zeros=["zone_hours"],
    )
    return all_bins.filter(low.isNotNull()).select(
        "bin",
        (low + (col("bin") - 1) * bin_width).alias("bin_low"),
        when(col("bin") == bins, high)
        .otherwise(low + col("bin") * bin_width)
        .alias("bin_high"),
        "zone_hours",
    )


def forecast_sample(
    forecasts: DataFrame, size: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample for plotting actual against predicted energy, with shared axis limits.

    Selects the rows with the lowest seeded key hash, so the sample does not depend on partitioning.
    """
    volume_columns = ["target_volume_kwh", "predicted_volume_kwh"]
    sample = (
        forecasts.select(*ZONE_HOUR, *volume_columns)
        .orderBy(xxhash64(lit(seed), *ZONE_HOUR), *ZONE_HOUR)
        .limit(size)
    )
    plot_window = Window.orderBy("target_volume_kwh", *ZONE_HOUR)
    unbounded_window = plot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sample.withColumns(
        {
            "plot_order": row_number().over(plot_window),
            "axis_low": F.min(least(*volume_columns)).over(unbounded_window),
            "axis_high": F.max(greatest(*volume_columns)).over(unbounded_window),
        }
    )


def _mean(df: DataFrame, metric: str) -> Column:
    """Return an aggregate expression for a metric's mean per zone-hour, over individual rows or ``hour_totals``."""
    count_column = f"{metric}_values"
    return (
        try_divide(F.sum(metric), F.sum(count_column))
        if count_column in df.columns
        else avg(metric)
    )


def _zone_hours(df: DataFrame) -> Column:
    """Return an aggregate expression for the ``zone_hours`` count, over individual or pre-aggregated rows."""
    return (F.sum("zone_hours") if "zone_hours" in df.columns else F.count("*")).alias(
        "zone_hours"
    )


def _revenue_totals(tariffs: DataFrame) -> list[Column]:
    return [
        _zone_hours(tariffs),
        *(F.sum(name).alias(name) for name in REVENUE_COLUMNS),
    ]


def _portfolio_totals() -> list[Column]:
    return [
        avg("utilization_rate").alias("avg_utilization_rate"),
        F.sum("volume_kwh").alias("total_volume_kwh"),
        F.max("charger_count").alias("charger_count"),
    ]


def _total_mwh() -> Column:
    return (col("total_volume_kwh") / KWH_PER_MWH).alias("total_mwh")
