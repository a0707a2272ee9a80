"""Sharding that co-locates linked documents, using balanced label propagation (Ugander and Backstrom, 2013).

Connected components are first spread evenly across the shards, and kept intact wherever the balance allows. In each
iteration, a join finds the shard holding most of each document's neighbors, and the document becomes a candidate to
move there. Moves are accepted in descending order of gain, subject to quotas: no shard may grow too large, or shrink
by more than can be refilled later. Iteration stops when the edge cut no longer decreases. Unlinked documents do not
affect the edge cut, so they are assigned last to even out the shard sizes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    max_by,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from voltfare.config import SEED
from voltfare.llm.balance import ShardBalancer, NodeGroup, compute_fill_level
from voltfare.llm.rows import with_row_number, temp_column_name
from voltfare.operators.components import component_roots
from voltfare.operators.joins import broadcast_if_small, join_skewed
from voltfare.operators.ranking import with_running_total
from voltfare.sources.scratch import drop_materialized, materialize, temporary_tables

MAX_SHARDS = 1_024
GAIN_CLASSES = 8
# Quotas are computed from a histogram of candidate bytes with about this many cells, regardless of candidate count.
QUOTA_CELLS = 2**18
# A document or component is large if fewer than this many of its size fill a shard. This bounds the large item count.
LARGE_ITEMS_PER_SHARD = 100
# Up to this many rows per id move together. Beyond that, rows are split into linked chunks to avoid task or shard skew.
MAX_COLOCATED_DUPLICATES = 8


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding parameters. No move takes a shard further than ``slack`` above or below the mean size."""

    shards: int = 16
    slack: float = 0.02
    seed: int = SEED

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= MAX_SHARDS or self.slack < 0:
            raise ValueError(
                f"shards must lie between 1 and {MAX_SHARDS}, and slack must not be negative"
            )

    @property
    def lots(self) -> int:
        """Number of random buckets for the move candidates within each gain class."""
        return max(1, QUOTA_CELLS // self.shards**2 // GAIN_CLASSES)


def link_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Link each document to the smallest id sharing its ``key``, as ``doc_id, other_id``. Skips null keys and ids."""
    keyed = docs.select("doc_id", when(key.isNotNull(), xxhash64(key)).alias("key"))
    keyed = materialize(keyed, "keys").dropna()
    min_ids = (
        keyed.groupBy("key")
        .agg(F.min("doc_id").alias("other_id"), F.count("*").alias("docs"))
        .filter("docs > 1")
    )
    return (
        join_skewed(keyed, min_ids, ["key"])
        .filter(col("doc_id") != col("other_id"))
        .select("doc_id", "other_id")
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard`` and ``slot`` (zero-based position in the shard's seeded order).

    ``links`` has the columns ``doc_id`` and ``other_id`` and is treated as undirected. Duplicate links, self-links and
    unknown or null endpoints are ignored. Rows with the same id get consecutive slots in chunks of eight, and those
    chunks are treated as linked. Rows with a null id are keyed by their text. A component too large for one shard fills
    it and is split. Ties are broken by seeded hashes, so results are deterministic.
    """
    node_col = temp_column_name()
    parent_col = temp_column_name()
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    sized_docs = docs.withColumns(
        {node_col: coalesce(col("doc_id").cast("long"), xxhash64("text")), "size": size}
    )
    with temporary_tables(docs.sparkSession) as persist:
        nodes, is_hot = (
            materialize(_aggregate_nodes(sized_docs, node_col), "ids"),
            col("rows") > MAX_COLOCATED_DUPLICATES,
        )
        if not nodes.filter(is_hot).isEmpty():
            hot_keys = broadcast_if_small(
                persist(
                    nodes.filter(is_hot).select(col("node").alias(node_col)), "crowded"
                )
            )
            chunks = persist(
                _split_nodes(
                    sized_docs.join(hot_keys, node_col, "semi"), node_col, parent_col
                ),
                "pieces",
            )
            sized_docs = sized_docs.join(hot_keys, node_col, "anti").union(
                chunks.drop(parent_col)
            )
            nodes = nodes.filter(~is_hot).union(_aggregate_nodes(chunks, node_col))
            links = links.select("doc_id", "other_id").union(
                chunks.select(node_col, parent_col)
            )
        order = [xxhash64(lit(config.seed), "shard", "node"), "node"]
        with_offsets = with_running_total(
            _assign_node_shards(nodes, links, config), col("rows"), order, ["shard"]
        )
        assignments = persist(
            with_offsets.select(
                col("node").alias(node_col), "shard", col("before").alias("slot")
            ),
            "shards",
        )
    row_offset = row_number().over(Window.partitionBy(node_col).orderBy("size")) - 1
    return (
        sized_docs.drop("shard", "slot")
        .join(assignments, node_col)
        .withColumn("slot", col("slot") + row_offset)
        .drop(node_col)
    )


def _aggregate_nodes(sized_docs: DataFrame, node_col: str) -> DataFrame:
    """Aggregate each set of co-located rows into one ``node, size, rows`` record."""
    grouped = sized_docs.select(col(node_col).alias("node"), "size").groupBy("node")
    return grouped.agg(F.sum("size").alias("size"), F.count("*").alias("rows"))


def _split_nodes(sized_docs: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Split nodes into chunks, giving all but the first a new node id and storing the original in ``parent_col``."""
    chunk_idx = floor(col(parent_col) / MAX_COLOCATED_DUPLICATES)
    chunk_node = when(chunk_idx == 0, col(node_col)).otherwise(
        xxhash64(node_col, chunk_idx)
    )
    return with_row_number(sized_docs, col(node_col), parent_col).withColumns(
        {node_col: chunk_node, parent_col: col(node_col)}
    )


def _assign_node_shards(
    nodes: DataFrame, links: DataFrame, config: ShardingConfig
) -> DataFrame:
    """Assign a ``shard`` to each node."""
    endpoints = [col(name).cast("long") for name in ("doc_id", "other_id")]
    both_directions = (
        struct(src.alias("node"), dst.alias("neighbor"))
        for src, dst in (endpoints, endpoints[::-1])
    )
    edges = links.select(inline(array(*both_directions))).filter(
        col("node") != col("neighbor")
    )
    edges = materialize(edges.distinct(), "edges")
    roots = component_roots(
        edges.filter(col("node") > col("neighbor")).toDF("high", "low")
    )
    roots = roots.union(roots.select(col("root").alias("node"), "root").distinct())
    component_cols = {
        "linked": col("root").isNotNull(),
        "root": coalesce("root", "node"),
    }
    nodes = materialize(
        nodes.join(roots, "node", "left").withColumns(component_cols), "nodes"
    )

    totals = nodes.agg(F.sum("size"), F.sum(when(~col("linked"), col("size")))).first()
    target_size, unlinked_per_shard = ((size or 0) / config.shards for size in totals)
    # Also assign large unlinked documents up front, since they might not fit in the capacity left at the end.
    assign_first = col("linked") | (
        col("size") > max(unlinked_per_shard / 2, config.slack * target_size)
    )
    balancer = ShardBalancer(
        target_size, config.slack, to_come=_total_bytes(nodes.filter(~assign_first))
    )
    labels = materialize(
        _pack_shards(
            nodes.filter(assign_first), np.zeros(config.shards), balancer, config.seed
        ),
        "labels",
    )
    labels = _propagate_labels(labels, edges, balancer, config)
    deferred_labels = _pack_shards(
        nodes.filter(~assign_first),
        _shard_loads(labels, config),
        ShardBalancer(target_size, config.slack),
        config.seed,
    )
    return materialize(
        labels.unionByName(deferred_labels).select("node", "rows", "shard"), "placed"
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, balancer: ShardBalancer, config: ShardingConfig
) -> DataFrame:
    """Move nodes until the edge cut stops decreasing, and return the best labels seen."""
    best_labels, min_cuts = labels, np.inf
    for iteration in count():
        seed = lit(f"{config.seed}:{iteration}")
        preferences = materialize(_preferred_shards(labels, edges, seed), "wishes")
        cuts, n_improvable = preferences.agg(
            F.sum("cuts"), count_if(col("gain") > 0)
        ).first()
        if (cuts or 0) >= min_cuts:
            return best_labels
        if best_labels is not labels:
            drop_materialized(best_labels)
        best_labels, min_cuts = labels, cuts
        if not n_improvable:
            return best_labels

        candidates = materialize(
            _move_candidates(preferences.filter("gain > 0"), edges, seed, config),
            "applicants",
        )
        histogram = (
            candidates.groupBy("wanted", "shard", "step")
            .agg(F.sum("size").alias("size"))
            .toArrow()
        )
        demand = np.zeros(
            (config.shards, config.shards, GAIN_CLASSES * config.lots), np.int64
        )
        demand[histogram["wanted"], histogram["shard"], histogram["step"]] = histogram[
            "size"
        ]
        in_quotas, out_quotas = (
            lit(steps.tolist())
            for steps in balancer.quotas(demand, _shard_loads(labels, config))
        )
        moves = candidates.filter(
            col("step") < least(in_quotas[col("wanted")], out_quotas[col("shard")])
        )
        with_moves = labels.join(moves.select("node", "wanted"), "node", "left")
        labels = materialize(
            with_moves.withColumn("shard", coalesce("wanted", "shard")).drop("wanted"),
            "labels",
        )
        drop_materialized(preferences, candidates)


def _preferred_shards(labels: DataFrame, edges: DataFrame, seed: Column) -> DataFrame:
    """Find each node's most common neighbor shard, the edge ``gain`` from moving there, and its current ``cuts``."""
    neighbors = labels.select(
        col("node").alias("neighbor"), col("shard").alias("wanted")
    )
    votes = (
        join_skewed(edges, neighbors, ["neighbor"])
        .groupBy("node", "wanted")
        .count()
        .join(labels, "node")
    )
    internal_degree = F.sum(
        when(col("wanted") == col("shard"), col("count")).otherwise(0)
    )
    return votes.groupBy("node", "shard", "size").agg(
        max_by("wanted", struct("count", xxhash64(seed, "wanted"))).alias("wanted"),
        (F.max("count") - internal_degree).alias("gain"),
        (F.sum("count") - internal_degree).alias("cuts"),
        F.sum("count").alias("degree"),
    )


def _move_candidates(
    proposals: DataFrame, edges: DataFrame, seed: Column, config: ShardingConfig
) -> DataFrame:
    """Return the nodes eligible to move, each with its priority bucket as ``step``.

    Two neighbors moving simultaneously could swap shards indefinitely. To prevent this oscillation, a node does not
    move while a lower-degree neighbor is proposing to move into its shard.
    """
    proposals = proposals.withColumn(
        "standing", struct("degree", xxhash64(seed, "node").alias("draw"))
    )
    incoming = join_skewed(
        edges, proposals.select("node", "wanted", "standing"), ["node"]
    )
    incoming = incoming.groupBy(
        col("neighbor").alias("node"), col("wanted").alias("shard")
    )
    eligible = proposals.join(
        incoming.agg(F.min("standing").alias("follower")), ["node", "shard"], "left"
    )
    eligible = eligible.filter(coalesce(col("follower") > col("standing"), lit(True)))
    gain_class = greatest(GAIN_CLASSES - length(F.bin("gain")), lit(0))
    priority = gain_class * config.lots + pmod("standing.draw", config.lots)
    return eligible.select("node", "shard", "size", "wanted", priority.alias("step"))


def _shard_loads(labels: DataFrame, config: ShardingConfig) -> np.ndarray:
    shard_sizes = labels.groupBy("shard").agg(F.sum("size").alias("size")).toArrow()
    return np.bincount(shard_sizes["shard"], shard_sizes["size"], config.shards).astype(
        float
    )


def _total_bytes(nodes: DataFrame) -> int:
    return nodes.agg(F.sum("size")).first()[0] or 0


def _pack_shards(
    nodes: DataFrame, loads: np.ndarray, balancer: ShardBalancer, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each node, balancing shard sizes on top of the existing ``loads``.

    Large components and nodes are bin-packed individually. The rest are ordered randomly, keeping each component
    contiguous, and split into ranges sized to each shard's remaining capacity.
    """
    total_size = _total_bytes(nodes)
    is_large = col("size") > total_size / len(loads) / LARGE_ITEMS_PER_SHARD
    large_nodes = collect_list(when(is_large, struct("size", "node"))).alias("bulky")
    groups = (
        nodes.groupBy("root")
        .agg(F.sum("size").alias("size"), large_nodes)
        .filter(is_large)
        .collect()
    )
    packing = balancer.pack(
        [NodeGroup(group.size, group.root, tuple(group.bulky)) for group in groups],
        loads,
        total_size,
    )

    def build_shard_lookup(key: str, shards: dict[int, int]) -> DataFrame:
        table = pa.table(
            {
                key: pa.array(shards, pa.int64()),
                f"{key}_shard": pa.array(shards.values(), pa.int32()),
            }
        )
        return broadcast(nodes.sparkSession.createDataFrame(table))

    packed = nodes.join(build_shard_lookup("root", packing.groups), "root", "left")
    packed = packed.join(build_shard_lookup("node", packing.nodes), "node", "left")
    packed = packed.select(
        *nodes.columns, coalesce("root_shard", "node_shard").alias("shard")
    )

    fill_level = compute_fill_level(packing.loads, total_size + loads.sum())
    bounds = np.maximum(fill_level - packing.loads, 0).cumsum()[:-1]
    order = [xxhash64(lit(seed), "root"), xxhash64(lit(seed), "node"), "node"]
    unassigned = with_running_total(
        packed.filter(col("shard").isNull()), col("size"), order
    )
    preceding_bounds = F.filter(
        lit(bounds.tolist()), lambda bound: bound <= col("before") + col("size") / 2
    )
    return (
        unassigned.withColumn("shard", F.size(preceding_bounds))
        .drop("before")
        .union(packed.filter(col("shard").isNotNull()))
    )
