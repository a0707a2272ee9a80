"""Train and evaluate forecasters on a network's feature table."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit

from voltfare.config import Boosting, Holdout, Settings
from voltfare.functions.clock import HOURS_PER_DAY, start_of_week
from voltfare.functions.numeric import clip
from voltfare.operators import acceptance, features, naive
from voltfare.operators.forecast import (
    Forecaster,
    boosted_trees,
    train,
    train_each,
    max_concurrent_trainings,
)
from voltfare.operators.holdout import held_out_rows, training_rows, with_split
from voltfare.operators.metrics import forecast_error, mae, prediction_errors, rmse
from voltfare.plans.network import Network
from voltfare.plans.panel import FeaturePanel, build_panel
from voltfare.session import run_together
from voltfare.sources.scratch import materialize
from voltfare.sources.store import create_empty_df

BACKTEST_DAYS = 3
_BACKTEST_SCHEMA = (
    "test_date date, train_rows bigint, test_rows bigint, "
    "naive_rmse double, naive_mae double, model_rmse double, model_mae double"
)
_RECALIBRATION_SCHEMA = (
    "week_start date, model_version int, train_rows bigint, scored_rows bigint, "
    "rmse double, utilization_rmse double, persistence_utilization_rmse double"
)
_LEARNING_CURVE_SCHEMA = (
    "quantity string, trees int, train_rmse double, test_rmse double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingResult:
    """A trained forecaster, the labelled ``rows`` with their ``split``, and the source feature panel."""

    forecaster: Forecaster
    rows: DataFrame
    panel: FeaturePanel

    def all_forecasts(self) -> DataFrame:
        """Return keys, targets, forecasts and split for all labelled rows, including the training set."""
        return self._score(self.rows)

    def holdout_forecasts(self) -> DataFrame:
        """Return keys, targets, forecasts and split for the holdout set."""
        return self._score(held_out_rows(self.rows))

    def bars(self) -> DataFrame:
        """Compare the holdout forecasts with the acceptance thresholds set by the naive baselines."""
        return acceptance.holdout_bars(
            self.holdout_forecasts(), held_out_rows(self.rows), training_rows(self.rows)
        )

    def curve(self) -> DataFrame:
        """Return the learning curve: train and test RMSE of both targets for each tree count, starting at zero.

        Zero trees is the persistence forecast. ``is_best`` marks the smallest tree count with the lowest test error.
        """
        spark = self.rows.sparkSession
        splits = (training_rows(self.rows), held_out_rows(self.rows))
        train_errors, test_errors = run_together(
            spark, [partial(self.forecaster.errors_by_tree, rows) for rows in splits]
        )
        points = [
            (target, num_trees, *rmse_pair, num_trees == errors.index(min(errors)))
            for target, errors in test_errors.items()
            for num_trees, rmse_pair in enumerate(zip(train_errors[target], errors))
        ]
        return spark.createDataFrame(points, _LEARNING_CURVE_SCHEMA)

    def _score(self, rows: DataFrame) -> DataFrame:
        """Score ``rows`` and materialize the forecasts, so that sorting and writing do not repeat inference."""
        forecasts = self.forecaster.predict(rows).select(
            *self.panel.scope, *naive.FORECAST_COLUMNS, "split"
        )
        return materialize(forecasts, "forecasts")


def split_panel(panel: FeaturePanel, holdout: Holdout = Holdout()) -> DataFrame:
    """Materialize the panel's labelled rows and assign each to the training or test split."""
    return with_split(
        materialize(features.labelled(panel.rows), "panel"), holdout, panel.scope
    )


def train_forecaster(
    network: Network, settings: Settings = Settings()
) -> TrainingResult:
    """Build the feature table and train both forecasters on its training rows only."""
    return train_from_panel(build_panel(network, settings), settings)


def train_from_panel(
    panel: FeaturePanel, settings: Settings = Settings()
) -> TrainingResult:
    """Like ``train_forecaster``, but use an existing feature table."""
    rows = split_panel(panel, settings.holdout)
    return TrainingResult(
        train(training_rows(rows), boosted_trees(settings.boosting)), rows, panel
    )


def compare_forecasters(
    rows: DataFrame, candidates: Mapping[str, Boosting]
) -> DataFrame:
    """Return holdout errors for each candidate and for the persistence and training-mean baselines."""
    train_df = training_rows(rows)
    test_df = held_out_rows(rows)
    forecasters = train_each(
        train_df,
        list(map(boosted_trees, candidates.values())),
        at_once=max_concurrent_trainings(rows),
    )
    forecasts = {
        name: forecaster.predict(test_df)
        for name, forecaster in zip(candidates, forecasters)
    }
    forecasts["persistence"] = naive.persistence_forecast(test_df)
    forecasts["training_mean"] = naive.mean_forecast(test_df, train_df)
    row_counts = [
        lit(train_df.count()).cast("long").alias("train_rows"),
        count("*").alias("test_rows"),
    ]
    scores = (
        forecast.agg(lit(name).alias("model"), *row_counts, *prediction_errors())
        for name, forecast in forecasts.items()
    )
    return reduce(DataFrame.unionByName, scores)


def rolling_origin_backtest(
    rows: DataFrame, boosting: Boosting = Boosting(), days: int = BACKTEST_DAYS
) -> DataFrame:
    """Backtest an energy model against a seasonal naive baseline on each of the last ``days`` days.

    ``rows`` are a panel's rows, including unlabelled ones. Each fold trains on the data before its test day. Both
    forecasts are evaluated on the same rows: those with an observation 24 hours before the target hour.
    """
    spark = rows.sparkSession
    zone_window = Window.partitionBy("grid").orderBy("hour_start")
    rows = rows.withColumn(
        "day_before", naive.lag_by_hours("volume_kwh", HOURS_PER_DAY)
    )
    rows = rows.withColumn(
        "naive_volume_kwh", lead(clip(col("day_before"), 0)).over(zone_window)
    )
    rows = materialize(features.labelled(rows), "panel")
    target_date = col("target_hour_start").cast("date")
    errors = {
        "naive": col("naive_volume_kwh") - col("target_volume_kwh"),
        "model": forecast_error("volume_kwh"),
    }

    def evaluate_fold(test_date: date, train_count: int) -> DataFrame:
        model = train(
            rows.filter(target_date < test_date),
            boosted_trees(boosting),
            ["volume_kwh"],
        )
        return model.predict(
            rows.filter(target_date == test_date).dropna(subset=["naive_volume_kwh"])
        ).agg(
            lit(test_date).alias("test_date"),
            lit(train_count).alias("train_rows"),
            count("*").alias("test_rows"),
            *(rmse(error).alias(f"{name}_rmse") for name, error in errors.items()),
            *(mae(error).alias(f"{name}_mae") for name, error in errors.items()),
        )

    tasks = [
        partial(evaluate_fold, *origin)
        for origin in _get_rolling_origins(rows, target_date)[-days:]
    ]
    scores = run_together(spark, tasks, max_concurrent_trainings(rows))
    return reduce(
        DataFrame.unionByName, scores, create_empty_df(spark, _BACKTEST_SCHEMA)
    )


def recalibrate_weekly(
    rows: DataFrame, model_folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Train one forecaster per week on all earlier weeks, and report its errors for that week.

    Each model version is saved under its week's start date (Monday). Existing versions are loaded rather than
    retrained, so the job can be restarted or run weekly on a growing history.
    """
    spark = rows.sparkSession
    rows = materialize(features.labelled(rows), "panel")
    target_week = start_of_week(col("target_hour_start"))

    def evaluate_week(version: int, week_start: date, train_count: int) -> DataFrame:
        model_path = f"{model_folder}/{week_start}"
        if not Forecaster.is_saved(spark, model_path):
            train(rows.filter(target_week < week_start), boosted_trees(boosting)).save(
                spark, model_path
            )
        return (
            Forecaster.load(spark, model_path)
            .predict(rows.filter(target_week == week_start))
            .agg(
                lit(week_start).alias("week_start"),
                lit(version).alias("model_version"),
                lit(train_count).alias("train_rows"),
                count("*").alias("scored_rows"),
                rmse(forecast_error("volume_kwh")).alias("rmse"),
                rmse(forecast_error("utilization_rate")).alias("utilization_rmse"),
                rmse(col("utilization_rate") - col("target_utilization_rate")).alias(
                    "persistence_utilization_rmse"
                ),
            )
        )

    tasks = [
        partial(evaluate_week, version, *origin)
        for version, origin in enumerate(
            _get_rolling_origins(rows, target_week), start=1
        )
    ]
    scores = run_together(spark, tasks, max_concurrent_trainings(rows))
    return reduce(
        DataFrame.unionByName, scores, create_empty_df(spark, _RECALIBRATION_SCHEMA)
    )


def _get_rolling_origins(rows: DataFrame, period: Column) -> list[tuple[date, int]]:
    """Return sorted (period, preceding row count) pairs for each non-empty calendar period except the first."""
    period_counts = rows.groupBy(period.alias("period")).count()
    preceding_count = F.sum("count").over(
        Window.orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    )
    return sorted(
        map(
            tuple,
            period_counts.select("period", preceding_count.alias("earlier"))
            .dropna()
            .collect(),
        )
    )
