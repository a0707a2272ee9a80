"""Near-duplicate clustering with an LSH forest over MinHash signatures (Bawa, Condie and Ganesan, 2005).

1. Documents with identical shingles are deduplicated into one ``set``. Each tree assigns a set a ``path`` of MinHash
   labels and is represented by the sort order of those paths. More similar sets tend to share a longer path prefix.
2. Sets that share the first ``min_depth`` labels fall into one LSH bucket (``trunk``). A small bucket is a single
   ``region``. An oversized one is split on longer prefixes until each subtree is small enough, so that no task sorts
   more than a region.
3. Within a region, adjacent sets have the longest common prefix. Each set's nearest neighbours across all trees become
   candidate pairs, which are verified against the full shingle sets.
4. Those pairs connect nearly every bucket that should be connected. Components that remain separate within a bucket
   are compared exactly, so neither the maximum depth nor the number of neighbours affects recall.

A link is therefore missed only if its two sets never share a bucket. See ``LSHForestConfig.miss_probability``.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substring,
    xxhash64,
)

from voltfare.config import SEED
from voltfare.llm import crowds
from voltfare.llm.per_text import apply_text_udf, run_starts, spans
from voltfare.llm.rows import (
    join_to_documents,
    first_row_by_id,
    keep_first_per_group,
    document_key,
)
from voltfare.llm.shingles import SimilarityConfig, digest, build_shingle_sets
from voltfare.operators.joins import join_skewed, spread, repartition_for_parallelism
from voltfare.sources.scratch import drop_materialized, materialize, temporary_tables

LABEL_BYTES = 2
# Shingle-by-hash and shingle-by-set matrices are built in batches, to bound their size regardless of text length.
SHINGLE_BATCH_SIZE = 2_048
TILE_KEY = ("family", *crowds.TILE_BLOCK_COLUMNS)


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. Only ``trees``, ``min_depth`` and the sampled hash functions affect the result."""

    trees: int = 24
    min_depth: int = 4
    max_depth: int = 8
    region_sets: int = 256
    neighbors: int = 3
    block_sets: int = crowds.SETS_PER_BLOCK
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.min_depth, self.neighbors, self.block_sets) < 1:
            raise ValueError(
                "trees, min_depth, neighbors and block_sets must be positive"
            )
        if self.max_depth <= self.min_depth or self.region_sets < 2:
            raise ValueError(
                "max_depth must exceed min_depth, and a region must hold two sets"
            )

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two sets of this similarity share no bucket (3e-6 at 0.8 with the defaults)."""
        return (1 - jaccard**self.min_depth) ** self.trees

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return a set's MinHash signature as concatenated per-tree paths. Each label is the low bits of a MinHash."""
        keys = (shingles >> 32).astype(np.uint32)
        min_hashes = np.full(len(self._multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(keys), SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (
                    keys[start : start + SHINGLE_BATCH_SIZE, None] * self._multipliers
                ).min(axis=0),
            )
        return min_hashes.astype(f">u{LABEL_BYTES}").tobytes()

    @cached_property
    def _multipliers(self) -> np.ndarray:
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.trees * self.max_depth, dtype=np.uint32
            )
            | 1
        )


def near_copy_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Cluster near-duplicate documents and return ``row, n_shingles, component_id, is_first`` for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. ``component_id`` is the smallest id reachable through
    verified links, and ``is_first`` flags the row with that id and its duplicates. Null texts and texts without words
    match nothing. Rows with a null id are matched normally, and a group containing only such rows has a null id.
    """

    def compute_signature(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        return (len(shingles), digest(shingles)), forest.signature(shingles)

    texts = docs.select("doc_id", "text")
    with temporary_tables(docs.sparkSession) as persist_result:
        signature_col = apply_text_udf(
            compute_signature, "set struct<size: int, digest: bigint>, signature binary"
        ).alias("signed")
        signatures = materialize(
            repartition_for_parallelism(texts)
            .select(document_key(), signature_col)
            .select("row", "signed.*"),
            "signatures",
        )
        sets = materialize(
            signatures.filter(col("set.size") > 0).dropDuplicates(["set"]), "sets"
        )
        leaves = materialize(find_colliding_leaves(sets, forest), "leaves")

        candidate_sets = materialize(
            sets.select("row", "set").join(leaves.select("set").distinct(), "set"),
            "wanted",
        )
        shingles = materialize(
            build_shingle_sets(
                join_to_documents(texts, candidate_sets, "inner"), similarity
            ),
            "shingles",
        )
        drop_materialized(sets, candidate_sets)
        roots = crowds.find_component_roots(
            _verify_candidate_pairs(
                find_nearest_neighbors(assign_regions(leaves, forest), forest),
                shingles,
                similarity,
            )
        )
        roots = _resolve_remaining_components(
            leaves, roots, shingles, similarity, forest
        )
        return persist_result(
            _with_components(signatures.select("row", "set"), roots), "near-copies"
        )


def drop_near_copies(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep the document with the smallest id in each group and deduplicate repeated rows. All empty texts are kept."""
    return keep_first_per_group(docs, near_copy_groups(docs, similarity, forest))


def find_colliding_leaves(sets: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return ``set, tree, path, trunk`` and the bucket size (``leaves``) for buckets with more than one set."""
    path_bytes = forest.max_depth * LABEL_BYTES
    trees = sets.select(
        "set",
        "signature",
        explode(sequence(lit(0), lit(forest.trees - 1))).alias("tree"),
    )
    leaves = trees.select(
        "set",
        "tree",
        substring("signature", col("tree") * path_bytes + 1, path_bytes).alias("path"),
    )
    leaves = leaves.withColumn("trunk", _subtree_hash(lit(forest.min_depth)))
    bucket_sizes = (
        leaves.groupBy("trunk").agg(count("*").alias("leaves")).filter("leaves > 1")
    )
    return join_skewed(leaves, materialize(bucket_sizes, "trunks"), ["trunk"])


def assign_regions(leaves: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Assign each leaf to the shallowest subtree within the size limit and return ``set, path, region, depth``.

    A subtree that is still oversized at maximum depth contains only identical paths, so it is hash-partitioned.
    """
    fits_in_region = col("leaves") <= forest.region_sets
    depth = col("depth")
    depths = explode(sequence(lit(forest.min_depth + 1), lit(forest.max_depth))).alias(
        "depth"
    )
    leaves_by_depth = (
        leaves.filter(~fits_in_region)
        .select("set", "tree", "path", depths)
        .withColumn("subtree", _subtree_hash(depth))
    )
    subtree_sizes = materialize(
        leaves_by_depth.groupBy("subtree").agg(count("*").alias("leaves")), "subtrees"
    )
    candidate_regions = join_skewed(leaves_by_depth, subtree_sizes, ["subtree"]).filter(
        fits_in_region | (depth == forest.max_depth)
    )
    salt = pmod(xxhash64("set", "tree"), ceil(col("leaves") / forest.region_sets))
    split_regions = candidate_regions.groupBy("set", "tree", "path").agg(
        min_by(xxhash64("subtree", salt), depth).alias("region"),
        F.min(depth).alias("depth"),
    )
    return split_regions.drop("tree").union(
        leaves.filter(fits_in_region).select(
            "set", "path", "trunk", lit(forest.min_depth)
        )
    )


def find_nearest_neighbors(
    region_leaves: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Return ``set, other`` pairs for each set's top adjacent sets, ranked by common prefix length, then tree count."""
    path_window = Window.partitionBy("region").orderBy(
        "path", xxhash64("set", "region")
    )
    adjacent = region_leaves.withColumn(
        "previous", lag(struct("set", "path")).over(path_window)
    ).dropna()
    depths = range(forest.min_depth + 1, forest.max_depth + 1)
    prefix_matches = (
        _prefix("path", lit(depth)) == _prefix("previous.path", lit(depth))
        for depth in depths
    )
    endpoints = [col("set"), col("previous.set")]
    symmetric_pairs = array(
        *(
            struct(src.alias("set"), dst.alias("other"))
            for src, dst in (endpoints, endpoints[::-1])
        )
    )
    pairs = adjacent.select(
        inline(symmetric_pairs),
        sum(is_match.cast("int") for is_match in prefix_matches).alias("prefix"),
    )
    pairs = pairs.repartition("set").groupBy("set", "other")
    pairs = pairs.agg(F.max("prefix").alias("prefix"), count("*").alias("trees"))

    rank_window = Window.partitionBy("set").orderBy(
        desc("prefix"), desc("trees"), xxhash64("set", "other")
    )
    nearest = pairs.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= forest.neighbors
    )
    return nearest.select(
        greatest("set", "other").alias("set"), least("set", "other").alias("other")
    ).distinct()


def _prefix(path: str, depth: Column) -> Column:
    return substring(path, 1, depth * LABEL_BYTES)


def _subtree_hash(depth: Column) -> Column:
    return xxhash64("tree", _prefix("path", depth))


def _verify_candidate_pairs(
    pairs: DataFrame, shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``set, root`` for matching pairs. A set has at most two neighbours per tree, so there are no hot keys."""
    other_shingles = shingles.select(
        col("set").alias("other"), col("shingles").alias("other_shingles")
    )
    total_size = col("set.size").cast("long") + col("other.size")
    symmetric_diff_size = total_size - 2 * size(
        array_intersect("shingles", "other_shingles")
    )
    matches = (
        pairs.join(shingles, "set")
        .join(other_shingles, "other")
        .filter(similarity.holds(total_size, symmetric_diff_size))
    )
    return matches.select("set", col("other").alias("root"))


def _resolve_remaining_components(
    leaves: DataFrame,
    roots: DataFrame,
    shingles: DataFrame,
    similarity: SimilarityConfig,
    forest: LSHForestConfig,
) -> DataFrame:
    """Compare sets that share a bucket but belong to different components, and return the updated roots.

    The same sets tend to collide in many trees, so buckets with the same smallest set are merged into one ``family``.
    """
    leaves_with_roots = materialize(
        crowds.with_roots(leaves.select("trunk", "leaves", "set"), roots),
        "rooted-leaves",
    )
    has_multiple_roots = (F.min(xxhash64("root")) != F.max(xxhash64("root"))).alias(
        "apart"
    )
    unresolved_buckets = (
        leaves_with_roots.groupBy("trunk")
        .agg(F.min("set.digest").alias("family"), has_multiple_roots)
        .filter("apart")
    )
    members = materialize(
        join_skewed(
            leaves_with_roots, materialize(unresolved_buckets, "open-trunks"), ["trunk"]
        ),
        "members",
    )
    is_oversized = col("leaves") > forest.region_sets
    if not (oversized := members.filter(is_oversized)).isEmpty():
        candidates = _prune_candidates(
            oversized.select("set", "root").distinct().join(shingles, "set"), similarity
        )
        members = members.filter(~is_oversized).unionByName(
            oversized.join(candidates, "set", "semi")
        )

    def compare_tiles(tiled: DataFrame) -> DataFrame:
        by_tile = spread(tiled.join(shingles, "set"), *TILE_KEY).groupBy(*TILE_KEY)
        return materialize(
            by_tile.applyInArrow(
                lambda tile: _link_tile(tile, similarity), roots.schema
            ),
            "links",
        )

    families = materialize(members.select("family", "set").distinct(), "families")
    return crowds.connect(families, ["family"], roots, compare_tiles, forest.block_sets)


def _prune_candidates(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Keep the sets that share enough shingles with other components to possibly meet the threshold.

    Pages that land in an oversized bucket only because of shared boilerplate are pruned without generating pairs.
    """
    postings = candidates.select(
        "set", xxhash64("root").alias("holder"), explode("shingles").alias("shingle")
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("holder") != F.max("holder")).alias("shared"))
        .filter("shared")
    )
    shared_counts = (
        join_skewed(
            postings,
            materialize(shared_shingles, "shared-shingles"),
            ["shingle"],
            "semi",
        )
        .groupBy("set")
        .count()
    )
    return shared_counts.filter(
        100 * col("count") >= similarity.min_percent * col("set.size").cast("long")
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return enough ``set, root`` edges between component roots to preserve the connectivity of a tile's links."""
    sizes = pc.list_value_length(tile["shingles"]).to_numpy().astype(np.int64)
    side = tile["side"].to_numpy()
    left = np.flatnonzero(side <= crowds.SINGLE_SIDE)
    right = np.flatnonzero(side >= crowds.SINGLE_SIDE)
    shingles = pc.list_flatten(tile["shingles"]).to_numpy()
    order = np.argsort(shingles)
    set_indices = np.repeat(np.arange(len(tile)), sizes)[order]
    starts = run_starts(shingles[order])
    frequencies = np.diff(starts, append=len(shingles))
    starts = starts[frequencies > 1]
    frequencies = frequencies[frequencies > 1]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        counts = frequencies[offset : offset + SHINGLE_BATCH_SIZE]
        incidence = np.zeros((len(tile), len(counts)), np.float32)
        incidence[
            set_indices[spans(starts[offset:][: len(counts)], counts)],
            np.repeat(np.arange(len(counts)), counts),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)

    total_sizes = np.add.outer(sizes[left], sizes[right])
    adjacency = np.zeros((len(tile), len(tile)), bool)
    adjacency[np.ix_(left, right)] = similarity.holds(
        total_sizes, total_sizes - 2 * overlaps
    )
    root_indices = crowds.local_roots(adjacency | adjacency.T)
    root_digests = pc.struct_field(tile["root"], "digest").to_numpy()
    return pa.table(
        {"set": tile["root"], "root": tile["root"].take(root_indices)}
    ).filter(root_digests != root_digests[root_indices])


def _with_components(rows: DataFrame, roots: DataFrame) -> DataFrame:
    rows_with_roots = join_skewed(rows, roots, ["set"], "left").withColumn(
        "root", coalesce("root", "set")
    )
    rows_with_roots = materialize(rows_with_roots, "rooted-rows")
    groups = (
        rows_with_roots.filter(col("set.size") > 0)
        .groupBy("root")
        .agg(first_row_by_id(), count("*").alias("rows"))
    )
    first_row = coalesce("first.row", "row")
    return join_skewed(
        rows_with_roots,
        materialize(groups.filter("rows > 1"), "groups"),
        ["root"],
        "left",
    ).select(
        "row",
        col("set.size").cast("long").alias("n_shingles"),
        first_row["doc_id"].alias("component_id"),
        (first_row == col("row")).alias("is_first"),
    )
