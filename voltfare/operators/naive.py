"""Naive forecasts that need no training and serve as baselines for the trained models."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct

from voltfare.config import MAX_UTILIZATION
from voltfare.feeds import ZONE_HOUR
from voltfare.functions.clock import hour_number
from voltfare.functions.numeric import clip
from voltfare.operators.features import TARGET_COLUMNS
from voltfare.operators.joins import attach_summary
from voltfare.operators.metrics import mae, rmse

# Upper bound for each forecast quantity. The lower bound is always zero.
UPPER_BOUNDS = {"volume_kwh": None, "utilization_rate": MAX_UTILIZATION}
QUANTITIES = tuple(UPPER_BOUNDS)
FORECAST_COLUMNS = (
    *ZONE_HOUR,
    *TARGET_COLUMNS,
    *(f"predicted_{name}" for name in QUANTITIES),
)
# One hour, one day and one week, in hours.
SEASONAL_LAGS = (1, 24, 168)


def with_forecasts(df: DataFrame, estimates: Mapping[str, Column]) -> DataFrame:
    """Add each quantity's estimate as ``predicted_<quantity>``, clipped to its valid range."""
    return df.withColumns(
        {
            f"predicted_{name}": clip(estimate, 0, UPPER_BOUNDS[name])
            for name, estimate in estimates.items()
        }
    )


def persistence_forecast(df: DataFrame) -> DataFrame:
    """Use the current hour's values as the forecast for the next hour."""
    return with_forecasts(df, {name: col(name) for name in QUANTITIES})


def mean_forecast(df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Forecast the mean of the training targets for every row."""
    means = train_df.agg(
        *(avg(f"target_{name}").alias(f"predicted_{name}") for name in QUANTITIES)
    )
    return attach_summary(df, means)


def lag_by_hours(column: str, lag_hours: int) -> Column:
    """Return the zone's value exactly ``lag_hours`` wall-clock hours earlier, or null if that hour has no row."""
    zone_window = Window.partitionBy("grid").orderBy(hour_number(col("hour_start")))
    return F.max(column).over(zone_window.rangeBetween(-lag_hours, -lag_hours))


def seasonal_backtest(
    energy: DataFrame, lags: Sequence[int] = SEASONAL_LAGS
) -> DataFrame:
    """Backtest seasonal naive forecasts of ``volume_kwh``, returning error metrics for each lag and day."""
    lagged = energy.withColumns(
        {f"lag_{lag}": lag_by_hours("volume_kwh", lag) for lag in lags}
    )
    errors = (
        struct(
            lit(lag).alias("lag_hours"),
            (clip(col(f"lag_{lag}"), 0) - col("volume_kwh")).alias("error"),
        )
        for lag in lags
    )
    forecasts = lagged.select(
        col("hour_start").cast("date").alias("target_date"), inline(array(*errors))
    )
    error = col("error")
    return (
        forecasts.dropna()
        .groupBy("lag_hours", "target_date")
        .agg(
            count("*").alias("forecasts"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            avg(error).alias("bias"),
        )
    )
