"""Queries that generate and evaluate model-based and naive next-hour forecasts."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import FALLBACK_BOOSTING, Boosting, Holdout, Settings
from voltfare.feeds import VOLUME
from voltfare.operators import intervals, metrics, naive, pricing, resample
from voltfare.operators.holdout import held_out_rows, training_rows, with_split
from voltfare.operators.importance import permutation_importance
from voltfare.plans import learning
from voltfare.plans.network import FeedNetwork
from voltfare.plans.panel import build_panel
from voltfare.plans.runs import compute_baseline_tariffs
from voltfare.sources.scratch import materialize, new_scratch_path


def seasonal_naive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily errors for naive forecasts of metered energy at one-hour, one-day and one-week lags."""
    readings = FeedNetwork(spark, folder).dated_readings(VOLUME)
    return naive.seasonal_backtest(resample.observed_measures(readings, [VOLUME]))


def forecast_error_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return persistence forecast errors per zone."""
    return metrics.error_by_zone(compute_baseline_tariffs(FeedNetwork(spark, folder)))


def congestion_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the fixed congestion curve with observed next-hour outcomes across ten probability bins."""
    return metrics.congestion_calibration(
        compute_baseline_tariffs(FeedNetwork(spark, folder))
    )


def signal_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return pricing signal accuracy against next-hour actuals, and the amount of mispriced energy."""
    return metrics.signal_accuracy(compute_baseline_tariffs(FeedNetwork(spark, folder)))


def forecast_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return 90% utilization and tariff prediction intervals for the latest 20% of persistence forecasts.

    The intervals are calibrated on the errors of the earlier forecasts.
    """
    tariffs = compute_baseline_tariffs(FeedNetwork(spark, folder)).select(
        *naive.FORECAST_COLUMNS, "pricing_signal"
    )
    tariffs = with_split(materialize(tariffs, "tariffs"), Holdout(order="time"))
    margins = intervals.calibrate_margins(training_rows(tariffs))
    return intervals.with_prediction_intervals(held_out_rows(tariffs), margins).select(
        *intervals.INTERVAL_COLUMNS
    )


def forecast_range_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return out-of-sample prediction interval coverage per pricing signal."""
    return intervals.coverage_by_signal(forecast_ranges(spark, folder))


def demand_forecast_holdout(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Train the forecaster and return its forecasts for the held-out zones."""
    forecasts = learning.train_forecaster(
        FeedNetwork(spark, folder), settings
    ).holdout_forecasts()
    return pricing.with_tariff(forecasts, settings.policy).select(
        *naive.FORECAST_COLUMNS, "congestion_probability"
    )


def demand_forecast_future_hours(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Train the forecaster on earlier hours and return its forecasts for the latest hours."""
    return demand_forecast_holdout(
        spark, folder, settings.updated({"holdout": {"order": "time"}})
    )


def forecast_feature_importance(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute the permutation importance of each feature group on the holdout set."""
    training_result = learning.train_forecaster(FeedNetwork(spark, folder), settings)
    return permutation_importance(
        held_out_rows(training_result.rows), training_result.forecaster
    )


def forecast_learning_curve(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Return training and holdout errors per boosting iteration to diagnose underfitting or overfitting."""
    return learning.train_forecaster(FeedNetwork(spark, folder), settings).curve()


def forecaster_comparison(
    spark: SparkSession,
    folder: str,
    settings: Settings = Settings(),
    fallback: Boosting = FALLBACK_BOOSTING,
) -> DataFrame:
    """Compare the primary and lightweight fallback forecasters with two naive baselines on the same holdout set."""
    split_df = learning.split_panel(
        build_panel(FeedNetwork(spark, folder), settings), settings.holdout
    )
    return learning.compare_forecasters(
        split_df, {"primary": settings.boosting, "fallback": fallback}
    )


def rolling_origin_backtest(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Backtest the energy forecaster against a 24-hour seasonal naive baseline on each of the last three days."""
    return learning.rolling_origin_backtest(
        build_panel(FeedNetwork(spark, folder), settings).rows, settings.boosting
    )


def weekly_model_recalibration(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Save one model version per week, trained on all earlier weeks, and return its error for that week."""
    panel_df = build_panel(FeedNetwork(spark, folder), settings).rows
    return learning.recalibrate_weekly(
        panel_df, new_scratch_path(spark, "weekly-models"), settings.boosting
    )
