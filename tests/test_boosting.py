"""Test gradient-boosted trees on binned features for MLlib parity and invariants. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tests.comparing import column_values
from tests.jobs import tasks_by_job
from voltfare.config import Boosting
from voltfare.operators import boosting
from voltfare.operators.forecast import boosted_trees
from voltfare.sources.scratch import materialize

CONFIG = Boosting(trees=20, depth=4, feature_fraction=1.0, bins=16)


@pytest.fixture(scope="module")
def examples(spark):
    cardinalities = {"a": 16, "b": 16, "c": 5, "d": 3}
    feature_cols = (
        pmod(xxhash64("id", lit(name)), size).alias(name)
        for name, size in cardinalities.items()
    )
    label = expr("sin(a / 2) * b + c * d + pmod(xxhash64(id), 1000) / 500").alias(
        "label"
    )
    df = (
        spark.range(3000)
        .select("id", *feature_cols)
        .select("*", label, expr("sqrt(a * c + b)").alias("other"))
    )
    return VectorAssembler(
        inputCols=list(cardinalities), outputCol="features"
    ).transform(materialize(df, "examples"))


def collect_predictions(model, df):
    return column_values(model.transform(df), "prediction", "id")


def test_training_runs_one_job_per_tree_not_per_level(spark, examples):
    with tasks_by_job(spark) as jobs:
        model = boosted_trees(CONFIG).fit(examples)
    assert len(jobs) <= CONFIG.trees + 2 * CONFIG.depth
    errors = model.evaluateEachIteration(examples, "squared")
    assert len(errors) == CONFIG.trees and (np.diff(errors) < 0).all()


def test_predictions_match_mllib_at_high_learning_rate(examples):
    model = boosted_trees(replace(CONFIG, trees=4, learning_rate=0.5)).fit(examples)
    mllib_model = GBTRegressor(
        maxIter=4, stepSize=0.25, maxDepth=4, minInstancesPerNode=20
    ).fit(examples)
    np.testing.assert_allclose(
        collect_predictions(model, examples),
        collect_predictions(mllib_model, examples),
        atol=1e-8,
    )


def test_pipelined_training_matches_mllib_loss_curve(examples):
    losses = (
        boosted_trees(CONFIG).fit(examples).evaluateEachIteration(examples, "squared")
    )
    mllib_model = GBTRegressor(
        maxIter=20, stepSize=0.0275, maxDepth=4, minInstancesPerNode=20
    ).fit(examples)
    np.testing.assert_allclose(
        np.sqrt(losses),
        np.sqrt(mllib_model.evaluateEachIteration(examples, "squared")),
        rtol=0.03,
    )


def test_predictions_are_identical_across_partitioning_and_batching(
    examples, monkeypatch
):
    regressor = boosted_trees(replace(CONFIG, trees=6, feature_fraction=0.7))
    separate_models = [
        regressor.copy().setLabelCol(label).fit(examples.coalesce(1))
        for label in ("label", "other")
    ]
    for name, value in {
        "JOBS_PER_REFRESH": 2,
        "JOBS_PER_CHECKPOINT": 4,
        "MAX_COLLECTED_TOTALS": 2,
    }.items():
        monkeypatch.setattr(boosting, name, value)
    batched_models = regressor.fit_each(
        examples.repartition(3),
        dict.fromkeys(("label", "other"), "prediction"),
        [[2, 3]],
    )
    assert [collect_predictions(model, examples) for model in batched_models] == [
        collect_predictions(model, examples) for model in separate_models
    ]


def test_predicts_label_mean_when_too_few_rows_to_split(examples):
    small_df = examples.filter("id < 30")
    model = boosted_trees(replace(CONFIG, trees=2)).fit(small_df)
    assert collect_predictions(model, small_df) == pytest.approx(
        [np.mean(column_values(small_df, "label"))] * 30
    )


def test_null_label_raises_value_error(examples):
    with pytest.raises(ValueError, match="finite labels"):
        boosted_trees(CONFIG).fit(
            examples.withColumn("label", when(col("id") > 0, col("label")))
        )


def test_input_lineage_is_truncated_after_initial_jobs(examples, monkeypatch):
    original_histograms = boosting._histograms
    has_file_scan = []

    def spy(blocks, *args):
        has_file_scan.append(b"FileScanRDD" in blocks.toDebugString())
        return original_histograms(blocks, *args)

    monkeypatch.setattr(boosting, "_histograms", spy)
    boosted_trees(CONFIG).fit(examples)
    assert 0 < sum(has_file_scan) <= boosting.JOBS_PER_REFRESH + 1 < len(has_file_scan)
