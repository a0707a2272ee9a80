"""Tests for the forecasting models, with accuracy evaluated on held-out data.

The test network has simple daily seasonality, so a few trees are enough to fit it.
"""

import re
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, corr, dayofmonth, lit, pmod, rand, when, xxhash64

from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    column_values,
    sorted_rows,
)
from tests.jobs import shuffled_columns, tasks_by_job
from tests.networks import SMALL_MODEL_SETTINGS, at, create_df
from voltfare.config import FALLBACK_BOOSTING, Boosting
from voltfare.errors import InputError
from voltfare.operators import boosting, features, forecast, naive
from voltfare.operators.forecast import (
    FEATURE_COLUMNS,
    Forecaster,
    boosted_trees,
    train,
)
from voltfare.operators.importance import with_permuted_features
from voltfare.plans import learning
from voltfare.plans.network import FeedNetwork
from voltfare.plans.panel import build_panel
from voltfare.queries import forecasts
from voltfare.sources.scratch import materialize

ONE_TREE = Boosting(trees=1)


@pytest.fixture(scope="module")
def panel_rows(spark, seasonal_folder):
    return materialize(build_panel(FeedNetwork(spark, seasonal_folder)).rows, "panel")


@pytest.fixture
def trained_on(monkeypatch):
    """Capture the DataFrame passed to each `learning.train` call."""
    captured_dfs = []

    def spy(df, *args):
        captured_dfs.append(df)
        return train(df, *args)

    monkeypatch.setattr(learning, "train", spy)
    return captured_dfs


def rms(errors):
    return np.sqrt((errors**2).mean())


def test_backtest_beats_seasonal_naive_baseline_with_daily_offsets(panel_rows):
    """Add an offset per zone and day, since the seasonal naive baseline is hard to beat on a perfect daily cycle."""

    def add_daily_offset(energy_col, hour_col):
        return col(energy_col) + pmod(xxhash64("grid", col(hour_col).cast("date")), 40)

    energy_to_hour_col = {
        "volume_kwh": "hour_start",
        "target_volume_kwh": "target_hour_start",
    }
    df = panel_rows.withColumns(
        {
            energy_col: add_daily_offset(energy_col, hour_col)
            for energy_col, hour_col in energy_to_hour_col.items()
        }
    )
    folds = learning.rolling_origin_backtest(
        df, SMALL_MODEL_SETTINGS.boosting
    ).collect()
    assert len(folds) == 3 and all(fold.model_mae < fold.naive_mae for fold in folds)


def test_donor_features_are_permutation_of_input_rows(panel_rows):
    permuted_df = with_permuted_features(panel_rows)
    assert_same_rows(permuted_df.select("donor.*"), panel_rows.select(*FEATURE_COLUMNS))
    assert (
        abs(permuted_df.select(corr("volume_kwh", "donor.volume_kwh")).first()[0]) < 0.1
    )


def test_training_uses_only_train_split(spark, seasonal_folder, trained_on):
    learning.train_forecaster(FeedNetwork(spark, seasonal_folder), SMALL_MODEL_SETTINGS)
    expected = run_reference_query("holdout_split", seasonal_folder).filter(
        pc.field("zone_order_split") == "train"
    )
    (train_df,) = trained_on
    assert_same_rows(
        train_df.select("grid", "hour_start"), expected.select(["grid", "hour_start"])
    )


def test_backtest_folds_do_not_leak_test_date_targets(panel_rows, trained_on):
    learning.rolling_origin_backtest(panel_rows, ONE_TREE)
    max_target_hours = sorted(
        sorted_rows(df.agg(F.max("target_hour_start")))[0][0] for df in trained_on
    )
    assert max_target_hours == [at(24 * day - 1) for day in (7, 8, 9)]


def test_recalibration_trains_only_missing_versions(panel_rows, trained_on, tmp_path):
    learning.recalibrate_weekly(
        panel_rows.where(dayofmonth("hour_start") < 15), str(tmp_path), ONE_TREE
    )
    first_version_paths = set(Path(tmp_path, "2024-03-11").rglob("*"))
    weekly_df = learning.recalibrate_weekly(panel_rows, str(tmp_path), ONE_TREE)
    assert sorted_rows(weekly_df, "model_version") == [(1,), (2,)]
    assert [sorted_rows(df.agg(F.max("target_hour_start"))) for df in trained_on] == [
        [(at(47),)],
        [(at(215),)],
    ]
    assert set(Path(tmp_path, "2024-03-11").rglob("*")) == first_version_paths


def test_forecaster_save_and_load_preserves_predictions(spark, panel_rows, tmp_path):
    with pytest.raises(InputError, match="no complete forecaster"):
        Forecaster.load(spark, str(tmp_path))
    forecaster = train(
        features.labelled(panel_rows), boosted_trees(SMALL_MODEL_SETTINGS.boosting)
    )
    forecaster.save(spark, str(tmp_path))
    assert_same_rows(
        Forecaster.load(spark, str(tmp_path)).predict(panel_rows),
        forecaster.predict(panel_rows),
    )


def test_training_does_not_depend_on_row_order(panel_rows):
    df = features.labelled(panel_rows)
    first_model, second_model = (
        train(
            df.repartition(num_partitions), boosted_trees(SMALL_MODEL_SETTINGS.boosting)
        )
        for num_partitions in (1, 5)
    )
    non_null_df = df.dropna()
    assert_same_rows(
        first_model.predict(non_null_df), second_model.predict(non_null_df)
    )


def test_training_does_not_depend_on_partition_count(spark, monkeypatch):
    random_cols = (
        (rand(seed) ** (1 + seed % 3)).alias(name)
        for seed, name in enumerate(FEATURE_COLUMNS)
    )
    df = spark.range(30_000).select(
        col("id").alias("grid"), lit(0).alias("hour_start"), *random_cols
    )
    df = materialize(
        df.withColumn("target_volume_kwh", col("lon") * col("hour") + rand(99)),
        "examples",
    )

    def train_and_predict(num_partitions):
        monkeypatch.setattr(forecast, "_task_count", lambda *_: num_partitions)
        forecaster = train(
            df.repartition(num_partitions),
            boosted_trees(SMALL_MODEL_SETTINGS.boosting),
            ["volume_kwh"],
        )
        return forecaster.predict(df).select("grid", "predicted_volume_kwh")

    assert_same_rows(train_and_predict(2), train_and_predict(4))


def test_training_concurrency_is_limited_by_memory(spark):
    cores = spark.sparkContext.defaultParallelism
    assert forecast.max_concurrent_trainings(spark.range(cores * 1_500_000)) == 3
    assert forecast.max_concurrent_trainings(spark.range(cores * 20_000_000)) == 1


def test_forecaster_supports_other_regressors_and_all_null_features(panel_rows):
    forecaster = train(features.labelled(panel_rows), LinearRegression(regParam=0.01))
    null_features_df = panel_rows.limit(1).withColumns(
        {name: lit(None).cast("double") for name in FEATURE_COLUMNS}
    )
    ((energy, utilization),) = sorted_rows(
        forecaster.predict(null_features_df),
        "predicted_volume_kwh",
        "predicted_utilization_rate",
    )
    assert energy >= 0 and 0 <= utilization <= 1.5


def test_empty_training_set_falls_back_to_persistence_forecast(panel_rows):
    forecaster = train(panel_rows.limit(0), boosted_trees())
    assert_same_rows(
        forecaster.predict(panel_rows), naive.persistence_forecast(panel_rows)
    )


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    ("config", "expected"),
    [(Boosting(), (260, 6, "0.9", 42)), (FALLBACK_BOOSTING, (220, 5, "all", 42))],
)
def test_default_parameters_are_passed_to_regressor(config, expected):
    param_names = ("maxIter", "maxDepth", "featureSubsetStrategy", "seed")
    assert tuple(map(boosted_trees(config).getOrDefault, param_names)) == expected


@pytest.mark.parametrize(
    ("config", "rate"), [(Boosting(), 0.055), (FALLBACK_BOOSTING, 0.06)]
)
def test_tree_update_equals_residual_scaled_by_learning_rate(spark, config, rate):
    # The first stump splits on a and leaves residuals of +/-1; the second splits on b.
    df = create_df(
        spark,
        "a double, b double, label double",
        [(0, 0, 0), (0, 1, 2), (1, 0, 10), (1, 1, 12)],
    )
    train_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    model = boosted_trees(replace(config, trees=2, depth=1, min_leaf_rows=1)).fit(
        train_df
    )
    predictions = column_values(model.transform(train_df), "prediction", "label")
    assert predictions == pytest.approx([1 - rate, 1 + rate, 11 - rate, 11 + rate])


def test_error_curves_for_both_targets_are_computed_in_one_pass(spark, panel_rows):
    df = features.labelled(panel_rows)
    forecaster = train(df, boosted_trees(ONE_TREE))
    with tasks_by_job(spark) as jobs:
        curves = forecaster.errors_by_tree(df)
    # One job checks for empty input; the single pass adds one job on each side of its shuffle.
    assert len(jobs) <= 3
    scored_pdf = forecaster.predict(df).toPandas()
    for name in naive.QUANTITIES:
        errors = [
            rms(scored_pdf[column] - scored_pdf[f"target_{name}"])
            for column in (name, f"predicted_{name}")
        ]
        assert curves[name] == pytest.approx(errors, rel=1e-3)


def test_training_rows_are_binned_before_shuffle(panel_rows, monkeypatch):
    monkeypatch.setattr(
        boosting, "_as_arrays", as_arrays_spy := Mock(wraps=boosting._as_arrays)
    )
    train(features.labelled(panel_rows), boosted_trees(ONE_TREE))
    assert shuffled_columns(as_arrays_spy.call_args.args[0]) == [
        {"zone", "features", *naive.QUANTITIES}
    ]


def test_candidates_with_same_bin_count_share_preprocessing(panel_rows, monkeypatch):
    df = features.labelled(panel_rows).withColumn(
        "split", when(col("grid") % 5 > 0, "train").otherwise("test")
    )
    candidates = {
        "deep": ONE_TREE,
        "flat": replace(ONE_TREE, depth=2),
        "coarse": replace(ONE_TREE, depth=2, bins=4),
    }
    monkeypatch.setattr(forecast, "_sketch", sketch_spy := Mock(wraps=forecast._sketch))
    rmse_by_model = dict(
        sorted_rows(learning.compare_forecasters(df, candidates), "model", "rmse")
    )
    assert sketch_spy.call_count == 2
    for name, config in candidates.items():
        standalone_model = train(df.where("split = 'train'"), boosted_trees(config))
        scored_pdf = standalone_model.predict(df.where("split = 'test'")).toPandas()
        assert rmse_by_model[name] == pytest.approx(
            rms(scored_pdf["predicted_volume_kwh"] - scored_pdf["target_volume_kwh"])
        )


def test_scoring_plan_has_no_unused_imputed_columns(panel_rows):
    scored_df = train(features.labelled(panel_rows), boosted_trees(ONE_TREE)).predict(
        panel_rows
    )
    plan = scored_df._jdf.queryExecution().analyzed().toJSON()
    assert set(re.findall(r"filled_(\w+)", plan)) == set(naive.QUANTITIES)
