"""Gradient-boosted regression trees on binned features, with one Spark job per tree for any number of labels.

Training rows stay cached on the executors in compact blocks. Each job aggregates the residuals by node, feature and
bin, and only those histograms reach the driver. Their size depends on the trees, not on the row count.

Tree growth is pipelined: the job that finishes one tree also adds a level to each of the next few. A tree's upper
splits therefore use slightly stale residuals, while its last splits and leaves fit the residuals of all earlier trees.
"""

import gc
import math
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Model, Predictor
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode
from pyspark.sql.types import BinaryType

from voltfare.operators import histograms
from voltfare.operators.histograms import LAST_BIN, Tree
from voltfare.sources.scratch import ensure_checkpoint_dir

BLOCK_ROWS = 250_000
# Cache blocks deserialized: they are already compact, and every job reads all of them.
BLOCK_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# Trees that finish while another grows remove at most this fraction of a residual. Large steps disable pipelining.
MAX_STEP_AHEAD = 0.3
# Intervals, in jobs, for refreshing the cached residuals and for checkpointing them to truncate lineage. The first
# refresh also checkpoints: until then, every task receives and deserializes the whole upstream plan.
JOBS_PER_REFRESH = 10
JOBS_PER_CHECKPOINT = 15 * JOBS_PER_REFRESH
# With more partitions than this, histograms are merged on the executors before being collected.
MAX_COLLECTED_TOTALS = 32
# Threshold for gc.freeze(): a task creates far fewer Python objects, while a worker's imported libraries hold more.
MAX_TRACKED_OBJECTS = 30_000


class BoostedTreesModel(
    Model,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """A fitted tree ensemble for one label. The prediction is the sum of the trees' outputs."""

    trees = Param(Params._dummy(), "trees", "the levels and the leaves of each tree")
    maxBins = Param(
        Params._dummy(), "maxBins", "the number of bins that a feature may have"
    )

    def evaluateEachIteration(
        self, examples: DataFrame, loss: str = "squared"
    ) -> list[float]:
        """Compute the mean squared error on labelled rows after 1, 2, 3 ... trees, in one pass."""
        if loss != "squared":
            raise ValueError("the loss must be 'squared'")
        return mean_squared_errors([self], examples)[0][1:]

    def _transform(self, rows: DataFrame) -> DataFrame:
        score = histograms.make_scorer(self._trees())
        bins = self.getOrDefault("maxBins")

        @arrow_udf("double")
        def predict_batch(vectors: pa.Array) -> pa.Array:
            if not len(vectors):
                return pa.array([], pa.float64())
            return pa.array(score(histograms.bin_matrix(vectors, bins)))

        return rows.withColumn(
            self.getPredictionCol(),
            predict_batch(_bin_numbers(rows, self.getFeaturesCol())),
        )

    def _trees(self) -> list[Tree]:
        return [
            Tree(0, levels, np.array(leaves))
            for levels, leaves in self.getOrDefault("trees")
        ]


class BoostedTrees(Predictor, HasMaxIter, HasStepSize, HasSeed):
    """Gradient boosting with squared error loss. Features are bin indices, as a vector or as ``PackedBins`` output.

    Parameters have the same meaning as in ``GBTRegressor``: the first tree has weight 1, and each later one adds
    ``stepSize`` times its fit to the gradient, which is twice the residual.
    """

    maxDepth = Param(
        Params._dummy(), "maxDepth", "the number of levels of splits in a tree"
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "the number of bins that a feature may have"
    )
    minInstancesPerNode = Param(
        Params._dummy(),
        "minInstancesPerNode",
        "the fewest rows on either side of a split",
    )
    featureSubsetStrategy = Param(
        Params._dummy(),
        "featureSubsetStrategy",
        "'all', or the share that a node may use",
    )

    def __init__(self, **params: float | str) -> None:
        super().__init__()
        self._setDefault(
            maxIter=20,
            stepSize=0.1,
            maxDepth=5,
            maxBins=32,
            minInstancesPerNode=1,
            seed=0,
        )
        self._setDefault(featureSubsetStrategy="all")._set(**params)

    def fit_each(
        self,
        examples: DataFrame,
        prediction_cols: Mapping[str, str],
        groups: Sequence[Sequence[int]] = (),
    ) -> list[BoostedTreesModel]:
        """Fit one model per label in shared Spark jobs. ``prediction_cols`` maps label columns to output columns.

        ``groups`` are disjoint sets of features whose values repeat together. They affect speed only, not results.
        """
        return self.fit_blocks(
            self.blocks_of(examples, list(prediction_cols), groups), prediction_cols
        )

    def blocks_of(
        self,
        examples: DataFrame,
        labels: Sequence[str],
        groups: Sequence[Sequence[int]] = (),
    ) -> RDD:
        """Pack examples into blocks for ``fit_blocks``. Regressors with equal bins can reuse them and their shuffles."""
        bins = self._checked_bins()
        ensure_checkpoint_dir(examples.sparkSession)

        def pack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for matrix, values in histograms.blocks(batches, bins, BLOCK_ROWS):
                yield pa.record_batch(
                    {
                        "block": [
                            pickle.dumps(
                                (histograms.bundle_features(matrix, groups), values)
                            )
                        ]
                    }
                )

        return (
            _as_arrays(examples, self.getFeaturesCol(), labels)
            .mapInArrow(pack_blocks, "block binary")
            .rdd
        )

    def fit_blocks(
        self, blocks: RDD, prediction_cols: Mapping[str, str]
    ) -> list[BoostedTreesModel]:
        """Fit like ``fit_each``, on blocks that ``blocks_of`` built for the same labels."""
        bins = self._checked_bins()
        trees = self._boost(blocks.map(lambda row: pickle.loads(row.block)))
        return [
            BoostedTreesModel()._set(
                trees=[
                    [tree.levels, tree.leaves]
                    for tree in trees
                    if tree.label == label_index
                ],
                maxBins=bins,
                featuresCol=self.getFeaturesCol(),
                labelCol=label_col,
                predictionCol=prediction_col,
            )
            for label_index, (label_col, prediction_col) in enumerate(
                prediction_cols.items()
            )
        ]

    def _fit(self, examples: DataFrame) -> BoostedTreesModel:
        return self.fit_each(examples, {self.getLabelCol(): self.getPredictionCol()})[0]

    def _checked_bins(self) -> int:
        bins, num_trees, max_depth = map(
            self.getOrDefault, ("maxBins", "maxIter", "maxDepth")
        )
        if not (
            2 <= bins <= LAST_BIN
            and num_trees > 0
            and max_depth >= 0
            and 0 < self.getStepSize() <= 1
        ):
            raise ValueError(
                f"boosting needs 2 to {LAST_BIN} bins, a tree, a depth from 0 and a step in (0, 1]"
            )
        return bins

    def _boost(self, blocks: RDD) -> list[Tree]:
        """Train the trees for all labels, and return them in order of completion."""
        bins = self.getOrDefault("maxBins")
        num_levels = max(self.getOrDefault("maxDepth"), 1)
        learning_rate = 2 * self.getStepSize()
        start_interval = math.ceil(
            num_levels / (1 + int(MAX_STEP_AHEAD / learning_rate))
        )
        start_jobs = {
            0,
            *(num_levels + start_interval * i for i in range(self.getMaxIter() - 1)),
        }
        cached_rdds = [blocks.persist(BLOCK_STORAGE)]
        try:
            units = _quantization_units(blocks)
            blocks = blocks.mapValues(
                lambda labels: np.rint(labels / units[:, None]) * units[:, None]
            )
            finished, growing, num_applied = [], [], 0
            for job in range(max(start_jobs) + num_levels):
                if job in start_jobs:
                    growing += [Tree(label, [], []) for label in range(len(units))]
                if job and job % JOBS_PER_REFRESH == 0:
                    blocks, num_applied = _refresh_blocks(
                        blocks, finished[num_applied:]
                    ), len(finished)
                    cached_rdds.append(blocks.persist(BLOCK_STORAGE))
                    if (job - JOBS_PER_REFRESH) % JOBS_PER_CHECKPOINT == 0:
                        blocks.checkpoint()
                step_size = 1 if job < num_levels else learning_rate
                updated_trees = [
                    self._deepened(tree, histogram, job, step_size, units[tree.label])
                    for tree, histogram in zip(
                        growing,
                        _histograms(blocks, finished[num_applied:], growing, bins),
                    )
                ]
                finished += [tree for tree in updated_trees if tree.leaves]
                growing = [tree for tree in updated_trees if not tree.leaves]
                if len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
            return finished
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()

    def _deepened(
        self, tree: Tree, histogram: np.ndarray, job: int, step_size: float, unit: float
    ) -> Tree:
        """Return the tree with the best split added at each frontier node, and with leaf values if at maximum depth."""
        num_features, num_nodes, bins = histogram.shape
        max_depth = self.getOrDefault("maxDepth")
        fraction = self.getOrDefault("featureSubsetStrategy")
        rng = np.random.default_rng([self.getSeed() % 2**64, job, len(tree.levels)])
        sampled = rng.random((num_nodes, num_features)).argsort(
            axis=1
        ) < num_features * (1 if fraction == "all" else float(fraction))

        left = histogram.transpose(1, 0, 2).cumsum(axis=2)
        parent = left[:, :1, -1:]
        right = parent - left
        # The gain is the split's reduction in squared error, scaled by the node's row count.
        gains = np.square((_mean(left) - _mean(right)) / unit) * left.imag * right.imag
        has_min_rows = np.minimum(left.imag, right.imag) >= self.getOrDefault(
            "minInstancesPerNode"
        )
        gains = np.where(
            has_min_rows & sampled[:, :, None] & (max_depth > 0), gains, 0
        ).reshape(num_nodes, -1)
        (feature, split_bin), has_split = (
            np.divmod(gains.argmax(axis=1), bins),
            gains.max(axis=1) > 0,
        )
        levels = [
            *tree.levels,
            np.column_stack(
                [feature, np.where(has_split, split_bin, LAST_BIN)]
            ).tolist(),
        ]
        if len(levels) < max_depth:
            return Tree(tree.label, levels, [])
        left_totals = np.where(
            has_split, left[np.arange(num_nodes), feature, split_bin], parent.ravel()
        )
        leaves = _mean(
            np.column_stack([left_totals, parent.ravel() - left_totals]).ravel()
        )
        return Tree(
            tree.label, levels, (np.rint(step_size * leaves / unit) * unit).tolist()
        )


def mean_squared_errors(
    models: Sequence[BoostedTreesModel], examples: DataFrame
) -> list[list[float]]:
    """Compute each model's MSE after 0, 1, 2 ... trees, in one pass. The models must use the same features."""
    ensembles = [model._trees() for model in models]
    bins = models[0].getOrDefault("maxBins")

    def sum_squared_errors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for matrix, labels in histograms.blocks(batches, bins, BLOCK_ROWS):
            route = histograms.make_router(matrix)
            for model_index, (trees, residuals) in enumerate(zip(ensembles, labels)):
                sums = [residuals @ residuals]
                for tree in trees:
                    residuals -= np.take(tree.leaves, route(tree))
                    sums.append(residuals @ residuals)
                yield pa.record_batch(
                    {"model": [model_index], "rows": [len(residuals)], "sums": [sums]}
                )

    partials = _as_arrays(
        examples, models[0].getFeaturesCol(), [model.getLabelCol() for model in models]
    )
    partials = partials.mapInArrow(
        sum_squared_errors, "model bigint, rows bigint, sums array<double>"
    )
    by_iteration = partials.select("model", "rows", posexplode("sums")).groupBy(
        "model", "pos"
    )
    errors = sorted(by_iteration.agg(F.sum("col") / F.sum("rows")).collect())
    return [
        [error for model_index, _, error in errors if model_index == i]
        for i in range(len(models))
    ]


def _as_arrays(examples: DataFrame, features: str, labels: Sequence[str]) -> DataFrame:
    label_cols = (col(label).cast("double") for label in labels)
    return examples.select(
        _bin_numbers(examples, features).alias(features), *label_cols
    )


def _bin_numbers(rows: DataFrame, features: str) -> Column:
    is_packed = isinstance(rows.schema[features].dataType, BinaryType)
    return col(features) if is_packed else vector_to_array(features, "float32")


def _quantization_units(blocks: RDD) -> np.ndarray:
    """Return a power-of-two unit per label, coarse enough that quantized residuals sum exactly in any order.

    Boosting never increases the L2 norm of the residuals, so no sum of them exceeds that norm times sqrt(row count).
    """
    block_stats = blocks.values().map(
        lambda labels: (labels.shape[1], np.hypot.reduce(labels, axis=1, initial=0))
    )
    num_rows, norms = block_stats.fold(
        (0, 0), lambda acc, x: (acc[0] + x[0], np.hypot(acc[1], x[1]))
    )
    if not num_rows or not np.isfinite(norms).all():
        raise ValueError("boosting needs at least one row, and finite labels in all")
    return np.ldexp(1.0, np.frexp(norms * math.sqrt(num_rows))[1] - 51)


def _refresh_blocks(blocks: RDD, trees: Sequence[Tree]) -> RDD:
    def update_residuals(block: tuple) -> tuple:
        bundles, residuals = block
        return bundles, histograms.residuals_after(
            histograms.make_router(histograms.unbundle_features(bundles)),
            residuals,
            trees,
        )

    return blocks.map(update_residuals)


def _histograms(
    blocks: RDD, finished: Sequence[Tree], growing: Sequence[Tree], bins: int
) -> list[np.ndarray]:
    """Aggregate all rows into one histogram per growing tree, indexed by feature, frontier node and bin."""
    compute_totals = histograms.totals

    def aggregate_partition(partition: Iterable[tuple]) -> Iterator[tuple]:
        # Workers run GC after each of these short tasks. Freeze to avoid rescanning all imported libraries every time.
        if len(gc.get_objects()) > MAX_TRACKED_OBJECTS:
            gc.freeze()
        return compute_totals(partition, finished, growing, bins)

    partials = blocks.mapPartitions(aggregate_partition)
    can_collect = partials.getNumPartitions() <= MAX_COLLECTED_TOTALS
    total = histograms.merge_histograms(
        partials.collect() if can_collect else [partials.treeReduce(histograms.merged)]
    )
    return np.split(
        total, np.cumsum([2 ** len(tree.levels) for tree in growing])[:-1], axis=1
    )


def _mean(cells: np.ndarray) -> np.ndarray:
    return cells.real / np.maximum(cells.imag, 1)
