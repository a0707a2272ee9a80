"""Next-hour energy and utilization forecasts, using one distributed gradient-boosted tree model per quantity.

Boosting starts from the persistence (no-change) forecast, so the trees learn the hour-over-hour delta. Zones differ
in size by a factor of hundreds, and the trees would otherwise waste their splits on fitting the absolute level.

MLlib derives bin edges from a per-partition sample, which would make the model depend on the number of cores.
Features are therefore binned up front, once for all models, using edges that depend only on the data.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow.compute as pc
from pyspark.ml import PipelineModel, Predictor, Transformer
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, pmod, struct, xxhash64

from voltfare.config import Boosting
from voltfare.errors import InputError
from voltfare.feeds import MEASURES, ZONE_HOUR
from voltfare.functions.numeric import clip, finite
from voltfare.operators.binning import PackedBins
from voltfare.operators.boosting import (
    BoostedTrees,
    BoostedTreesModel,
    mean_squared_errors,
)
from voltfare.operators.features import CALENDAR_COLUMNS
from voltfare.operators.graph import NEIGHBOR_COLUMNS
from voltfare.operators.naive import QUANTITIES, with_forecasts
from voltfare.operators.sessions import PROFILE_COLUMNS
from voltfare.operators.supply import SUPPLY_COLUMNS
from voltfare.session import run_together
from voltfare.sources import files
from voltfare.sources.scratch import cached, ensure_checkpoint_dir

FEATURE_GROUPS = {
    "measures": MEASURES,
    "supply": ("charger_count", "fast_count", "slow_count", *SUPPLY_COLUMNS),
    "zone": ("area", "lon", "la", "cbd", "dynamic_pricing", "spatial_cluster"),
    "ratios": (
        "fast_share",
        "slow_share",
        "utilization_rate",
        "occupancy_density",
        "queue_length_proxy",
    ),
    "calendar": CALENDAR_COLUMNS,
    "neighbors": tuple(f"neighbor_{name}" for name in NEIGHBOR_COLUMNS),
    "session_profile": PROFILE_COLUMNS,
}
FEATURE_COLUMNS = tuple(name for group in FEATURE_GROUPS.values() for name in group)
# Features that are constant within a zone, and features that are constant within an hour of the week.
ZONE_FEATURES = (
    *FEATURE_GROUPS["supply"],
    *FEATURE_GROUPS["zone"],
    "fast_share",
    "slow_share",
)
HOUR_FEATURES = (*CALENDAR_COLUMNS, *PROFILE_COLUMNS)

# Approximate sample size for computing bin edges and null fill values. Rows are sampled by key hash.
SKETCH_ROWS = 100_000
# Minimum fraction of rows per bin, so that MLlib's own 10,000-row sample covers every bin and preserves its edges.
MIN_BIN_SHARE = 1 / 400
# Every tree is a Spark job, so tasks must be large enough to justify the scheduling overhead.
MIN_ROWS_PER_TASK = 40_000
MAX_ROWS_PER_TASK = 1_000_000
# Boosting caches a byte per feature and a double per quantity, and holds two copies while it updates the residuals.
CACHED_BYTES_PER_ROW = 2 * (len(FEATURE_COLUMNS) + 8 * len(QUANTITIES))
CACHE_BYTES_PER_CORE = 512 * 2**20
_SAVED_MARKER = "description/_SAVED"


@dataclass(frozen=True)
class Forecaster:
    """The binning stages, one trained model per quantity, and the training medians used to impute null features."""

    quantities: Sequence[str]
    models: PipelineModel
    fill_values: Mapping[str, float]

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_<quantity>`` for each quantity. Forecasts are never null, even if features are."""
        scored = self.models.transform(
            _with_filled_features(
                rows, self.models.stages, self.fill_values, self.quantities
            )
        )
        estimates = {
            name: _baseline_value(name) + col(f"{name}_change")
            for name in self.quantities
        }
        return with_forecasts(scored, estimates).select(
            *rows.columns, *(f"predicted_{name}" for name in estimates)
        )

    def errors_by_tree(self, rows: DataFrame) -> dict[str, list[float]]:
        """Return each quantity's RMSE on labelled rows after 0, 1, 2 ... trees.

        Forecasts are not clipped to their valid range here, so errors may be slightly higher than with ``predict``.
        """
        tree_models = [
            model
            for model in self.models.stages
            if isinstance(model, BoostedTreesModel | GBTRegressionModel)
        ]
        if not tree_models or rows.isEmpty():
            return {}
        binning_stages = self.models.stages[: -len(tree_models)]
        examples = _build_examples(
            rows, binning_stages, self.fill_values, self.quantities
        )
        if isinstance(tree_models[0], BoostedTreesModel):
            return dict(
                zip(
                    self.quantities,
                    np.sqrt(mean_squared_errors(tree_models, examples)).tolist(),
                )
            )
        with cached(examples):
            baseline_mses = examples.agg(
                *(avg(col(name) ** 2) for name in self.quantities)
            ).first()
            return {
                name: np.sqrt(
                    [baseline_mse, *model.evaluateEachIteration(examples, "squared")]
                ).tolist()
                for name, baseline_mse, model in zip(
                    self.quantities, baseline_mses, tree_models
                )
            }

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the forecaster, overwriting any existing one. A marker file written last signals a complete save."""
        metadata = spark.range(1, numPartitions=1).select(
            lit(list(self.quantities)).alias("quantities"),
            struct(
                *(lit(value).alias(name) for name, value in self.fill_values.items())
            ).alias("fill_values"),
        )
        metadata.write.mode("overwrite").parquet(f"{folder}/description")
        self.models.write().overwrite().save(f"{folder}/models")
        files.touch(spark, f"{folder}/{_SAVED_MARKER}")

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a fully written forecaster."""
        return files.exists(spark, f"{folder}/{_SAVED_MARKER}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a forecaster written by ``save``."""
        if not cls.is_saved(spark, folder):
            raise InputError(f"there is no complete forecaster at {folder}")
        quantities, fill_values = spark.read.parquet(f"{folder}/description").first()
        return cls(
            quantities, PipelineModel.load(f"{folder}/models"), fill_values.asDict()
        )


def boosted_trees(config: Boosting = Boosting()) -> BoostedTrees:
    """Build a regressor for binned features from the boosting config.

    Each tree is fitted to the gradient of the squared error, which is twice the residual. The step size is halved so
    that ``learning_rate`` keeps its usual meaning: the fraction of the residual removed per tree.
    """
    return BoostedTrees(
        maxIter=config.trees,
        stepSize=config.learning_rate / 2,
        maxDepth=config.depth,
        featureSubsetStrategy=(
            str(config.feature_fraction) if config.feature_fraction < 1 else "all"
        ),
        minInstancesPerNode=config.min_leaf_rows,
        maxBins=config.bins,
        seed=config.seed,
    )


def train(
    rows: DataFrame, regressor: Predictor, quantities: Sequence[str] = QUANTITIES
) -> Forecaster:
    """Fit ``regressor`` (``boosted_trees`` or any MLlib regressor) for each quantity on all labelled rows.

    Empty input yields a forecaster that predicts no change.
    """
    if isinstance(regressor, BoostedTrees):
        return train_each(rows, [regressor], quantities)[0]
    spark = rows.sparkSession
    count = rows.count()
    if count == 0:
        return _untrained_forecaster(quantities)
    bins = (
        regressor.getOrDefault("maxBins")
        if regressor.hasParam("maxBins")
        else Boosting().bins
    )
    fill_values, edges = _sketch(rows, count, bins)

    filled_columns, binned_columns = (
        [f"{prefix}_{name}" for name in FEATURE_COLUMNS]
        for prefix in ("filled", "binned")
    )
    binning_stages = [
        Bucketizer(
            splitsArray=edges, inputCols=filled_columns, outputCols=binned_columns
        ),
        VectorAssembler(inputCols=binned_columns, outputCol="features"),
    ]

    # A fixed row order makes the fit reproducible, and checkpointing truncates the lineage for thousands of jobs.
    ensure_checkpoint_dir(spark)
    sorted_rows = rows.repartition(
        _task_count(spark, count, len(quantities)), *ZONE_HOUR
    ).sortWithinPartitions(*ZONE_HOUR)
    examples = _build_examples(
        sorted_rows, binning_stages, fill_values, quantities
    ).checkpoint()

    estimators = [
        regressor.copy().setLabelCol(name).setPredictionCol(f"{name}_change")
        for name in quantities
    ]
    models = run_together(
        spark, [partial(estimator.fit, examples) for estimator in estimators]
    )
    return Forecaster(
        quantities, PipelineModel([*binning_stages, *models]), fill_values
    )


def train_each(
    rows: DataFrame,
    regressors: Sequence[BoostedTrees],
    quantities: Sequence[str] = QUANTITIES,
    at_once: int = 1,
) -> list[Forecaster]:
    """Train one forecaster per regressor. Regressors with equal ``maxBins`` share one sample, binning and shuffle."""
    spark, count = rows.sparkSession, rows.count()
    if count == 0:
        return [_untrained_forecaster(quantities) for _ in regressors]
    feature_groups = [
        list(map(FEATURE_COLUMNS.index, names))
        for names in (ZONE_FEATURES, HOUR_FEATURES)
    ]
    # Clustering by zone limits the zone feature combinations per block. Zone ids may repeat across districts.
    zone_key = xxhash64("grid", "lon", "la").alias("zone")
    inputs_by_bins = {}
    for bins, regressor in {
        regressor.getOrDefault("maxBins"): regressor for regressor in regressors
    }.items():
        fill_values, edges = _sketch(rows, count, bins)
        columns = list(fill_values)
        medians = list(fill_values.values())
        binning_stage = PackedBins(
            inputCols=columns,
            fillValues=medians,
            splitsArray=edges,
            outputCol="features",
        )
        examples = _build_examples(
            rows, [binning_stage], fill_values, quantities, zone_key
        )
        examples = examples.repartition(
            _task_count(spark, count, 1), "zone"
        ).sortWithinPartitions("zone")
        inputs_by_bins[bins] = (
            fill_values,
            binning_stage,
            regressor.blocks_of(examples, quantities, feature_groups),
        )

    def fit(regressor: BoostedTrees) -> Forecaster:
        fill_values, binning_stage, blocks = inputs_by_bins[
            regressor.getOrDefault("maxBins")
        ]
        models = regressor.fit_blocks(
            blocks, {name: f"{name}_change" for name in quantities}
        )
        return Forecaster(
            quantities, PipelineModel([binning_stage, *models]), fill_values
        )

    return run_together(
        spark, [partial(fit, regressor) for regressor in regressors], at_once
    )


def max_concurrent_trainings(rows: DataFrame) -> int:
    """Return how many ``boosted_trees`` fits on data up to this size can run concurrently. Each caches its own copy."""
    cache_budget = (
        rows.sparkSession.sparkContext.defaultParallelism * CACHE_BYTES_PER_CORE
    )
    return max(1, cache_budget // (CACHED_BYTES_PER_ROW * max(rows.count(), 1)))


def _sketch(
    rows: DataFrame, count: int, bins: int
) -> tuple[dict[str, float], list[list[float]]]:
    """Estimate each feature's median and bin edges. Casting to float masks rounding noise caused by row order."""
    sampled_rows = rows.filter(pmod(xxhash64(*ZONE_HOUR), count) < SKETCH_ROWS)
    sample = sampled_rows.select(
        *(finite(col(name).cast("float")).alias(name) for name in FEATURE_COLUMNS)
    ).toArrow()
    fill_values = {
        name: pc.quantile(sample[name], 0.5)[0].as_py() or 0.0
        for name in FEATURE_COLUMNS
    }
    sorted_columns = (
        np.sort(sample[name].fill_null(fill_values[name])).astype(float)
        for name in FEATURE_COLUMNS
    )
    return fill_values, [
        [-math.inf, *(_bin_edges(values, bins) or [0.0]), math.inf]
        for values in sorted_columns
    ]


def _bin_edges(sorted_values: np.ndarray, bins: int) -> list[float]:
    """Compute bin edges between distinct values, giving each bin about an equal share of the remaining rows."""
    min_rows = math.ceil(MIN_BIN_SHARE * len(sorted_values))
    candidates = np.flatnonzero(np.diff(sorted_values)) + 1
    edges, start = [], 0
    while len(edges) < bins - 1 and len(
        candidates := candidates[
            (candidates >= start + min_rows)
            & (candidates <= len(sorted_values) - min_rows)
        ]
    ):
        bins_left = bins - len(edges)
        target_index = (
            start + (len(sorted_values) - start) / bins_left
            if len(candidates) >= bins_left
            else start
        )
        start = candidates[np.abs(candidates - target_index).argmin()]
        edges.append(float(sorted_values[start - 1] + sorted_values[start]) / 2)
    return edges


def _build_examples(
    rows: DataFrame,
    binning_stages: list[Transformer],
    fill_values: Mapping[str, float],
    quantities: Sequence[str],
    *keys: Column,
) -> DataFrame:
    """Select ``keys``, the binned ``features``, and each quantity's next-hour delta as a label named after it."""
    deltas = (
        (col(f"target_{name}") - _baseline_value(name)).alias(name)
        for name in quantities
    )
    # Replace the binning metadata, or MLlib would treat bin indices as unordered categories.
    vectors = col("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(FEATURE_COLUMNS)}}
    )
    filled = _with_filled_features(rows, binning_stages, fill_values, quantities)
    return (
        PipelineModel(binning_stages).transform(filled).select(*keys, vectors, *deltas)
    )


def _with_filled_features(
    rows: DataFrame,
    stages: Sequence[Transformer],
    fill_values: Mapping[str, float],
    quantities: Sequence[str],
) -> DataFrame:
    """Add ``filled_<name>`` for the quantities, and for all features unless a ``PackedBins`` stage imputes them."""
    columns = (
        quantities
        if any(isinstance(stage, PackedBins) for stage in stages)
        else FEATURE_COLUMNS
    )
    values = {name: finite(col(name).cast("double")) for name in columns}
    return rows.withColumns(
        {
            f"filled_{name}": coalesce(values[name], lit(fill_values[name]))
            for name in values
        }
    )


def _baseline_value(quantity: str) -> Column:
    return clip(col(f"filled_{quantity}"), 0)


def _untrained_forecaster(quantities: Sequence[str]) -> Forecaster:
    stages = [
        SQLTransformer(statement=f"SELECT *, 0D AS {name}_change FROM __THIS__")
        for name in quantities
    ]
    return Forecaster(
        quantities, PipelineModel(stages), dict.fromkeys(FEATURE_COLUMNS, 0.0)
    )


def _task_count(spark: SparkSession, rows: int, models: int) -> int:
    """Return the task count for one model's share of the cores: one wave if memory allows, otherwise full waves."""
    cores = max(spark.sparkContext.defaultParallelism // models, 1)
    return min(
        math.ceil(rows / MIN_ROWS_PER_TASK),
        cores * math.ceil(rows / (cores * MAX_ROWS_PER_TASK)),
    )
