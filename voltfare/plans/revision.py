"""Reprice a completed run and estimate the uncertainty of its tariffs, using only its result files.

Training dominates the runtime and is independent of tariff and response settings, so a policy can be evaluated on the
saved forecasts for just the I/O cost. These jobs never overwrite results and require a new output folder.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from voltfare.config import Settings, TariffPolicy
from voltfare.errors import InputError
from voltfare.operators import intervals, metrics, pricing, scenario
from voltfare.plans.runs import RunResults, read_results
from voltfare.session import run_together
from voltfare.sources import files
from voltfare.sources.results import (
    HOURLY_FEATURES,
    METRICS,
    TARIFFS,
    WHAT_IF,
    ZONE_INDICES,
    write_and_reload_csv,
)
from voltfare.sources.scratch import temporary_tables

TARIFF_RANGES = "tariff_ranges"


def reprice(run: RunResults, output: str, settings: Settings) -> RunResults:
    """Recompute and write the run's five result tables with the given ``policy`` and ``response`` settings.

    All other settings keep their original values. Metrics are written last, so a folder without them is incomplete.
    """
    spark = run.tariffs.sparkSession
    scope = run.scope
    policy = settings.policy
    _require_tables_absent(spark, output, vars(run))
    flat_revenue = col("total_volume_kwh") * policy.flat_tariff
    tables = {
        HOURLY_FEATURES: _rescale_to_flat_tariff(run.hourly_features, policy),
        ZONE_INDICES: run.zone_indices.withColumn(
            "baseline_revenue_rupee", flat_revenue
        ),
        TARIFFS: pricing.price(run.tariffs, policy),
        WHAT_IF: scenario.simulate_demand_response(
            pricing.price(run.what_if, policy), policy, settings.response
        ),
    }
    # Both large tables cover every zone, so their partition boundaries can come from the small zone table.
    zones_by_table = dict.fromkeys((HOURLY_FEATURES, TARIFFS), run.zone_indices)
    writes = [
        partial(table.write, rows, output, scope, zones_by_table.get(table))
        for table, rows in tables.items()
    ]
    *_, what_if = run_together(spark, writes)
    METRICS.write(metrics.run_metrics(what_if, policy, scope), output, scope)
    return read_results(spark, output, scope)


def compare_metrics(before: RunResults, after: RunResults) -> DataFrame:
    """Compare two runs, returning ``value_before``, ``value_after`` and ``change`` for each metric."""
    metrics_before = before.metrics.withColumnRenamed("value", "value_before")
    metrics_after = after.metrics.withColumnRenamed("value", "value_after")
    joined = metrics_before.join(
        metrics_after, [*before.scope, "metric_group", "metric"], "full"
    )
    return joined.withColumn("change", col("value_after") - col("value_before"))


def write_tariff_ranges(
    run: RunResults,
    output: str,
    policy: TariffPolicy = TariffPolicy(),
    coverage: float = intervals.TARGET_COVERAGE,
) -> DataFrame:
    """Write and return ``tariff_ranges``: a prediction interval for each forecast, priced under ``policy``.

    Margins are calibrated on the run's holdout set. Like the forecasters, they are shared across districts.
    """
    spark = run.tariffs.sparkSession
    _require_tables_absent(spark, output, [TARIFF_RANGES])
    with temporary_tables(spark):
        margins = intervals.calibrate_margins(
            pricing.with_tariff(run.what_if, policy), coverage
        )
        ranges = intervals.with_prediction_intervals(
            pricing.with_tariff(run.tariffs, policy), margins, policy
        )
        return write_and_reload_csv(
            ranges.select(*run.scope, *intervals.INTERVAL_COLUMNS),
            f"{output}/{TARIFF_RANGES}",
        )


def _rescale_to_flat_tariff(
    hourly_features: DataFrame, policy: TariffPolicy
) -> DataFrame:
    """Rescale both baseline and historical revenue, since historical prices are multiples of the flat tariff."""
    old_baseline = col("baseline_revenue_rupee")
    historical = col("historical_revenue_rupee")
    new_baseline = col("volume_kwh") * policy.flat_tariff
    rescaled = when(
        old_baseline != 0, historical * (new_baseline / old_baseline)
    ).otherwise(historical)
    return hourly_features.withColumns(
        {"baseline_revenue_rupee": new_baseline, "historical_revenue_rupee": rescaled}
    )


def _require_tables_absent(
    spark: SparkSession, output: str, tables: Iterable[str]
) -> None:
    if existing_tables := [
        name for name in tables if files.exists(spark, f"{output}/{name}")
    ]:
        raise InputError(
            f"{output} already holds {', '.join(existing_tables)}; choose a new folder"
        )
