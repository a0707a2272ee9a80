"""Prediction intervals for next-hour utilization, and whether the pricing signal holds across them.

Intervals use split conformal prediction. Given n errors on held-out rows, a new error exceeds the
ceil((n + 1) * p)-th smallest with probability at most 1 - p, for any model, provided the rows are exchangeable.
Lower and upper margins are calibrated separately for each signal, since surge forecasts tend to overestimate.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    inline,
    lit,
    struct,
    when,
)

from voltfare.config import MAX_UTILIZATION, TariffPolicy
from voltfare.feeds import ZONE_HOUR
from voltfare.functions.numeric import clip
from voltfare.operators import pricing
from voltfare.operators.categories import with_all_categories
from voltfare.operators.metrics import forecast_error
from voltfare.operators.ranking import key_at_rank
from voltfare.sources.scratch import materialize, temporary_tables

TARGET_COVERAGE = 0.9
# Quantization steps per unit of utilization. Quantizing errors bounds the number of rows sorted to rank them.
QUANTIZATION_STEPS = 2**19
INTERVAL_COLUMNS = (
    *ZONE_HOUR,
    "pricing_signal",
    "predicted_utilization_rate",
    "utilization_low",
    "utilization_high",
    "tariff_low",
    "tariff_high",
    "signal_is_firm",
    "covered",
)
_SIDE_SIGNS = {"below": 1, "above": -1}


def calibrate_margins(
    tariffs: DataFrame, coverage: float = TARGET_COVERAGE
) -> DataFrame:
    """Return ``pricing_signal, below, above``: the margins around the forecast needed to achieve ``coverage``.

    ``tariffs`` must be priced rows held out from training. Rows with a null target or forecast are ignored, and a
    signal with too few remaining rows to guarantee coverage is omitted.
    """
    if not 0 < coverage < 1:
        raise ValueError("coverage must lie between 0 and 1")
    quantile = lit((1 + Decimal(str(coverage))) / 2)
    sides = (
        struct(lit(side).alias("side"), (sign * _quantized_error()).alias("error"))
        for side, sign in _SIDE_SIGNS.items()
    )
    with temporary_tables(tariffs.sparkSession) as persist_result:
        errors = materialize(
            tariffs.select("pricing_signal", inline(array(*sides))).dropna(), "errors"
        )
        error_quantiles = key_at_rank(
            errors,
            ["error"],
            lambda n: ceil((n + 1) * quantile),
            ["pricing_signal", "side"],
        )
        margins = (
            F.max(when(col("side") == side, col("error") / QUANTIZATION_STEPS)).alias(
                side
            )
            for side in _SIDE_SIGNS
        )
        return persist_result(
            error_quantiles.groupBy("pricing_signal").agg(*margins), "margins"
        )


def with_prediction_intervals(
    tariffs: DataFrame, margins: DataFrame, policy: TariffPolicy = TariffPolicy()
) -> DataFrame:
    """Add the utilization interval and the tariff at each bound. Signals without margins get the full valid range.

    ``signal_is_firm`` is true if the whole interval maps to the row's signal. ``covered`` is true if the target lies in
    the interval, to the nearest quantization step, and is null if the target is null.
    """
    forecast = col("predicted_utilization_rate")
    below = col("below")
    above = col("above")
    low = coalesce(clip(forecast - below, 0, MAX_UTILIZATION), lit(0.0))
    high = coalesce(clip(forecast + above, 0, MAX_UTILIZATION), lit(MAX_UTILIZATION))
    low_matches, high_matches = (
        pricing.pricing_signal(bound, policy) == col("pricing_signal")
        for bound in (low, high)
    )
    is_covered = coalesce(
        (_quantized_error() / QUANTIZATION_STEPS).between(-above, below), lit(True)
    )
    interval_cols = {
        "utilization_low": low,
        "utilization_high": high,
        "tariff_low": pricing.tariff(low, policy),
        "tariff_high": pricing.tariff(high, policy),
        "signal_is_firm": low_matches & high_matches,
        "covered": when(col("target_utilization_rate").isNotNull(), is_covered),
    }
    # Safe to broadcast: at most one row for each of the three signals.
    return (
        tariffs.join(broadcast(margins), "pricing_signal", "left")
        .withColumns(interval_cols)
        .drop(*_SIDE_SIGNS)
    )


def coverage_by_signal(intervals: DataFrame) -> DataFrame:
    """Return the empirical coverage, mean interval width and share of ``signal_is_firm`` rows for each signal."""
    totals = intervals.groupBy("pricing_signal").agg(
        count("*").alias("zone_hours"),
        avg(col("covered").cast("int")).alias("coverage"),
        avg(col("utilization_high") - col("utilization_low")).alias("mean_width"),
        avg(col("signal_is_firm").cast("int")).alias("firm_share"),
    )
    signals = [{"pricing_signal": signal} for signal in pricing.SIGNALS]
    return with_all_categories(
        totals, signals, ["pricing_signal"], zeros=["zone_hours"]
    )


def _quantized_error() -> Column:
    """Return the utilization error (forecast minus target), rounded to whole quantization steps."""
    return floor(forecast_error("utilization_rate") * QUANTIZATION_STEPS + 0.5)
