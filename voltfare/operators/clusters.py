"""Spatial clustering of zones, using k-means on unprojected longitude and latitude in degrees.

The same algorithm handles any number of networks of any size. Each start initializes its centres from a bounded sample
of the network's positions. Lloyd iterations then run as joins and aggregations over all positions, for all networks
and starts at once, until convergence. A network's result depends only on its own positions.

A large network needs hundreds of iterations. Once few fits remain unconverged, their centres are sent in the task
closure and the positions stay cached on the executors, so that each iteration is one short job with no shuffle or
materialized table.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from voltfare.config import Clustering
from voltfare.functions.numeric import (
    combine_fixed_point,
    deterministic_sum,
    split_fixed_point,
)
from voltfare.operators import kernels
from voltfare.operators.joins import join_skewed_with_size, spread
from voltfare.sources.scratch import materialize_counting

POSITION = ("lon", "la")
# A fit has converged once no centre moves by more than about a millimetre.
TOLERANCE_DEGREES = 1e-8
# Up to this size, Spark applies the sample limit per partition, so a large network is never shuffled to a single task.
SAMPLED_POSITIONS = 1_000
POSITIONS_PER_BLOCK = 8_000
# Maximum number of fits whose centres are still small enough to send in every task closure.
MAX_CARRIED_FITS = 2_000


def with_clusters(
    zones: DataFrame, config: Clustering = Clustering(), scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``spatial_cluster``, ``center_lon`` and ``center_la``; all are null for a zone without a position.

    Clusters are numbered from west to east, so that labels are stable across runs and meaningful as a numeric
    feature. Labels are contiguous. Zones that share a position are fitted as one weighted point.
    """
    position_keys = [*scope, *POSITION]
    positions = (
        zones.dropna(subset=POSITION)
        .groupBy(*position_keys)
        .agg(count("*").alias("weight"))
    )
    positions = positions.withColumn("network", struct(lit(0).alias("any"), *scope))
    positions, row_count, _ = materialize_counting(positions, "positions")
    # The table is too small for Spark to split, but each position is compared with every centre of every start.
    num_partitions = min(
        math.ceil(row_count / POSITIONS_PER_BLOCK),
        zones.sparkSession.sparkContext.defaultParallelism,
    )
    partitioned = (
        positions.repartition(num_partitions) if num_partitions > 1 else positions
    )

    active_fits, fit_count, _ = materialize_counting(
        _starts(positions, config), "centres"
    )
    converged_fits = []
    active_count = fit_count
    iterations_left = config.max_iterations
    while iterations_left > 0:
        updated_fits = _lloyd_pass(
            partitioned, active_fits, active_count, config.clusters
        )
        fits, _, (active_count,) = materialize_counting(
            updated_fits, "centres", ~col("settled")
        )
        converged_fits.append(fits.filter("settled"))
        active_fits = fits.filter(~col("settled"))
        iterations_left = iterations_left - 1
        if not active_count:
            break
        if active_count <= MAX_CARRIED_FITS and iterations_left > 1:
            active_fits, iterations = _run_incremental_passes(
                partitioned, active_fits, iterations_left - 1
            )
            iterations_left -= iterations

    fits = reduce(DataFrame.unionByName, converged_fits, active_fits).groupBy("network")
    best_fits = fits.agg(
        min_by(struct("used", "means"), struct(-size("means"), "cost", "start")).alias(
            "fit"
        )
    )
    labelled = join_skewed_with_size(
        partitioned,
        best_fits,
        ["network"],
        fit_count // config.starts * config.clusters,
    )
    labelled = _with_nearest_centre(labelled, col("fit.used"), config.clusters)
    centre = F.filter("fit.means", lambda mean: mean["group"] == col("group"))[0]
    cluster_id = (
        (array_position("fit.means", centre) - 1).cast("int").alias("spatial_cluster")
    )
    labels = labelled.select(
        *position_keys,
        cluster_id,
        *(centre[axis].alias(f"center_{axis}") for axis in POSITION),
    )
    return zones.join(labels, position_keys, "left").select(
        *zones.columns, "spatial_cluster", "center_lon", "center_la"
    )


def _starts(positions: DataFrame, config: Clustering) -> DataFrame:
    """Return the initial ``network, start, centres``, using the positions with the lowest seeded hashes."""
    k = config.clusters
    starts = range(config.starts)
    max_iterations = config.max_iterations
    seed = config.seed

    def initialize_centres(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("rank")
        points = sample["lon"].to_numpy() + 1j * sample["la"].to_numpy()
        weights = sample["weight"].to_numpy()
        initial = (
            kernels.initial_centres(points, weights, k, max_iterations, [seed, start])
            for start in starts
        )
        point_type = pa.struct(dict.fromkeys(POSITION, pa.float64()))
        centres = pa.array(
            [list(zip(coords.real, coords.imag)) for coords in initial],
            pa.list_(point_type),
        )
        return pa.table(
            {
                "network": sample["network"].take([0] * len(starts)),
                "start": starts,
                "centres": centres,
            }
        )

    rank = row_number().over(
        Window.partitionBy("network").orderBy(xxhash64(lit(seed), *POSITION), *POSITION)
    )
    sample = positions.withColumn("rank", rank).filter(
        col("rank") <= max(SAMPLED_POSITIONS, k)
    )
    key_type = positions.schema["network"].dataType.simpleString()
    schema = f"network {key_type}, start bigint, centres array<struct<lon: double, la: double>>"
    # Use a derived key: Spark would optimize away a second shuffle on the window key and coalesce this into one task.
    partitioned = spread(sample.withColumn("lot", xxhash64("network")), "lot")
    return partitioned.groupBy("lot", "network").applyInArrow(
        initialize_centres, schema
    )


def _lloyd_pass(
    positions: DataFrame, fits: DataFrame, fit_count: int, k: int
) -> DataFrame:
    """Run one Lloyd iteration, returning each fit's ``used`` centres, ``means``, ``cost`` and next ``centres``.

    The centre of an empty cluster is reinitialized to the position that is farthest from its assigned centre.
    """
    current = fits.select("network", "start", col("centres").alias("used"))
    assigned = _with_nearest_centre(
        join_skewed_with_size(positions, current, ["network"], fit_count * k),
        col("used"),
        k,
    )
    mean_cols = (
        (deterministic_sum(col(axis) * col("weight")) / F.sum("weight")).alias(axis)
        for axis in POSITION
    )
    # This aggregation is sort-based, so leave out the centre arrays and join them back afterwards.
    cluster_stats = assigned.groupBy("start", "group", "network").agg(
        struct(*mean_cols, "group").alias("mean"),
        deterministic_sum(col("gap") * col("weight")).alias("cost"),
        F.max(struct("gap", *POSITION)).alias("farthest"),
    )
    fit_stats = cluster_stats.groupBy("network", "start").agg(
        sort_array(collect_list("mean")).alias("means"),
        deterministic_sum(col("cost")).alias("cost"),
        F.max("farthest").alias("farthest"),
    )
    shift = array_max(
        transform(
            "means", lambda mean: _squared_distance(mean, col("used")[mean["group"]])
        )
    )
    converged = (size("means") == size("used")) & (shift <= TOLERANCE_DEGREES**2)
    replacement_centres = array_repeat(
        _point(col("farthest")), size("used") - size("means")
    )
    updates = {
        "settled": converged,
        "centres": concat(transform("means", _point), replacement_centres),
    }
    return (
        fit_stats.join(current, ["network", "start"])
        .withColumns(updates)
        .drop("farthest")
    )


def _run_incremental_passes(
    positions: DataFrame, fits: DataFrame, max_iterations: int
) -> tuple[DataFrame, int]:
    """Run Lloyd iterations on cached positions and return the updated ``centres`` and the iteration count.

    Results are bit-identical to ``_lloyd_pass``. A fit stops before the iteration in which it converges, and all fits
    stop before one that produces an empty cluster. Those iterations are left to ``_lloyd_pass``.
    """
    fits = fits.select("network", "start", "centres")
    centres = {
        (network, start): np.array([complex(*point) for point in coords])
        for network, start, coords in fits.collect()
    }
    weighted = (
        part
        for axis in POSITION
        for part in split_fixed_point(col(axis) * col("weight"))
    )
    points = positions.join(broadcast(fits), "network", "semi").select(
        "network", *POSITION, "weight", *weighted
    )
    to_blocks = partial(kernels.point_blocks, size=POSITIONS_PER_BLOCK)
    blocks = points.sortWithinPartitions("network").rdd.mapPartitions(to_blocks).cache()
    active_fits, iterations = dict(centres), 0
    try:
        while active_fits and iterations < max_iterations:
            by_network, totals = defaultdict(dict), defaultdict(float)
            for (network, start), coords in active_fits.items():
                by_network[network][start] = coords
            for fit, sums in blocks.mapPartitions(
                partial(kernels.centre_totals, centres=by_network)
            ).collect():
                totals[fit] += sums
            if not all(weights.all() for weights, *_ in totals.values()):
                break
            means = {fit: _means(*sums) for fit, sums in totals.items()}
            moved = (
                fit
                for fit, coords in means.items()
                if np.abs(coords - centres[fit]).max() > TOLERANCE_DEGREES
            )
            active_fits = {fit: np.sort(means[fit]) for fit in moved}
            centres |= active_fits
            iterations += 1
    finally:
        blocks.unpersist()
    rows = [
        (*fit, [(point.real, point.imag) for point in coords.tolist()])
        for fit, coords in centres.items()
    ]
    return fits.sparkSession.createDataFrame(rows, fits.schema), iterations


def _means(weights: np.ndarray, *parts: np.ndarray) -> np.ndarray:
    return combine_fixed_point(*parts[:2]) / weights + 1j * (
        combine_fixed_point(*parts[2:]) / weights
    )


def _with_nearest_centre(
    rows: DataFrame, centres: Column, max_centres: int
) -> DataFrame:
    """Add the squared distance to the nearest centre as ``gap``, and that centre's index as ``group``.

    The expression is unrolled up to ``max_centres`` because Spark has no codegen for higher-order array functions.
    """
    position = struct(*POSITION)
    distances = array(
        *(_squared_distance(position, get(centres, i)) for i in range(max_centres))
    )
    min_distance = array_min("gaps")
    nearest_index = (array_position("gaps", min_distance) - 1).cast("int")
    return (
        rows.withColumn("gaps", distances)
        .withColumns({"gap": min_distance, "group": nearest_index})
        .drop("gaps")
    )


def _squared_distance(a: Column, b: Column) -> Column:
    dx, dy = (a[axis] - b[axis] for axis in POSITION)
    return dx * dx + dy * dy


def _point(located: Column) -> Column:
    return struct(*(located[axis].alias(axis) for axis in POSITION))
