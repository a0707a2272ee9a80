"""Evaluation metrics for forecasts and pricing signals, and the nine summary metrics of a run."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_set,
    count,
    floor,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from voltfare.config import TariffPolicy
from voltfare.errors import InputError
from voltfare.operators import pricing, scenario
from voltfare.operators.categories import with_all_categories

# Group, published name and source column of each metric, in the order of the metrics table.
PREDICTION_METRICS = (
    ("Prediction Metrics", "RMSE", "rmse"),
    ("Prediction Metrics", "MAE", "mae"),
    ("Prediction Metrics", "R2 Score", "r2_score"),
    ("Prediction Metrics", "Utilization RMSE", "utilization_rmse"),
)
SCENARIO_METRICS = (
    ("Pricing Optimization Metrics", "Revenue Gain %", "revenue_gain_pct"),
    (
        "Pricing Optimization Metrics",
        "Net Utilization Stabilization %",
        "stabilization_pct",
    ),
    ("Pricing Optimization Metrics", "Off-Peak Uplift %", "off_peak_uplift_pct"),
    (
        "System Quality Metrics",
        "Average Waiting Time Reduction %",
        "waiting_reduction_pct",
    ),
    ("System Quality Metrics", "Pricing Efficiency Score", "pricing_efficiency"),
)
METRIC_NAMES = tuple(name for _, name, _ in PREDICTION_METRICS + SCENARIO_METRICS)

# A variance or squared error below this is rounding noise.
EPSILON = 1e-12
CALIBRATION_BANDS = 10


def rmse(error: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Return an aggregate expression for the mean absolute error."""
    return avg(F.abs(error))


def r2_score(error: Column, actual: Column) -> Column:
    """Return an aggregate expression for R-squared. It is not a squared correlation and may be negative.

    It is null for fewer than two rows. A constant target scores 1 if predicted perfectly and 0 otherwise.
    """
    mse = avg(error * error)
    variance = var_pop(actual)
    constant_target_score = (mse < EPSILON).cast("double")
    score = when(variance < EPSILON, constant_target_score).otherwise(
        1 - try_divide(mse, variance)
    )
    return when(count(error) >= 2, score)


def forecast_error(quantity: str) -> Column:
    """Return the signed error (forecast minus target) for ``quantity``."""
    return col(f"predicted_{quantity}") - col(f"target_{quantity}")


def prediction_errors() -> list[Column]:
    """Return aggregates for the energy forecast's ``rmse``, ``mae`` and ``r2_score``, plus ``utilization_rmse``."""
    error = forecast_error("volume_kwh")
    return [
        rmse(error).alias("rmse"),
        mae(error).alias("mae"),
        r2_score(error, col("target_volume_kwh")).alias("r2_score"),
        rmse(forecast_error("utilization_rate")).alias("utilization_rmse"),
    ]


def error_by_zone(forecasts: DataFrame) -> DataFrame:
    """Return the prediction error metrics and mean error (``bias``) for each zone."""
    errors = forecasts.groupBy("grid").agg(
        count("*").alias("forecasts"),
        avg(forecast_error("volume_kwh")).alias("bias"),
        *prediction_errors(),
    )
    return errors.select(
        "grid", "forecasts", "rmse", "mae", "bias", "r2_score", "utilization_rmse"
    )


def scenario_metrics(
    projections: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Return the five headline metrics of a scenario projection as ``metric_group, metric, value``."""
    wide_metrics = projections.agg(*scenario.scenario_totals(policy)).select(
        *scenario.headline_metrics()
    )
    return wide_metrics.select(_unpivot_metrics(SCENARIO_METRICS))


def run_metrics(
    projections: DataFrame,
    policy: TariffPolicy = TariffPolicy(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute all nine metrics for each network in a single aggregation of its projected rows."""
    totals = projections.groupBy(*scope).agg(
        *prediction_errors(), *scenario.scenario_totals(policy)
    )
    wide_metrics = totals.select("*", *scenario.headline_metrics())
    return wide_metrics.select(
        *scope, _unpivot_metrics(PREDICTION_METRICS + SCENARIO_METRICS)
    )


def select_metrics(
    metrics: DataFrame, names: Sequence[str] = METRIC_NAMES
) -> DataFrame:
    """Filter a metrics table to ``names``, raising ``InputError`` if any are missing."""
    selected = metrics.filter(col("metric").isin(*names))
    if missing := set(names) - set(selected.agg(collect_set("metric")).first()[0]):
        raise InputError(f"the metrics table lacks {', '.join(sorted(missing))}")
    return selected


def congestion_calibration(
    tariffs: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Compare predicted and observed next-hour congestion rates across ten equal-width probability bands."""
    probability = col("congestion_probability")
    outcome = (col("target_utilization_rate") > policy.surge_threshold).cast("int")
    band = least(
        floor(CALIBRATION_BANDS * probability) + 1, lit(CALIBRATION_BANDS)
    ).cast("int")
    totals = tariffs.groupBy(band.alias("band")).agg(
        count("*").alias("zone_hours"),
        F.sum(outcome).alias("congested_hours"),
        avg(probability).alias("mean_probability"),
        avg(outcome).alias("observed_rate"),
        avg((probability - outcome) ** 2).alias("brier_score"),
    )
    bands = [{"band": number} for number in range(1, CALIBRATION_BANDS + 1)]
    return with_all_categories(
        totals, bands, ["band"], zeros=["zone_hours", "congested_hours"]
    )


def signal_accuracy(
    tariffs: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Return the confusion matrix of predicted and realized signals, with energy and overcharge totals."""
    realized = col("target_utilization_rate")
    energy = col("target_volume_kwh")
    totals = tariffs.groupBy(
        "pricing_signal",
        pricing.pricing_signal(realized, policy).alias("realized_signal"),
    ).agg(
        count("*").alias("zone_hours"),
        F.sum(energy).alias("volume_kwh"),
        F.sum(energy * (col(pricing.TARIFF) - pricing.tariff(realized, policy))).alias(
            "overcharge_rupee"
        ),
    )
    keys = ["pricing_signal", "realized_signal"]
    pairs = [dict(zip(keys, pair)) for pair in product(pricing.SIGNALS, repeat=2)]
    return with_all_categories(
        totals, pairs, keys, zeros=["zone_hours", "volume_kwh", "overcharge_rupee"]
    )


def _unpivot_metrics(metrics: Sequence[tuple[str, str, str]]) -> Column:
    structs = (
        struct(
            lit(group).alias("metric_group"),
            lit(name).alias("metric"),
            col(column).alias("value"),
        )
        for group, name, column in metrics
    )
    return inline(array(*structs))
