"""Exact Jaccard self-join on word shingles, using size-banded tiles and bitmap signatures.

1. Documents with identical shingles are deduplicated into one ``set``, so duplicates add no further work.
2. Prefix filtering: under any fixed shingle order, two linked sets share a shingle within roughly their first fifth.
   Sets that share a prefix shingle form a candidate ``family``, keyed by its smallest set. Common shingles sort last,
   to keep families small.
3. Each family is partitioned into size bands narrow enough that links stay within adjacent bands, and each band into
   blocks of bounded size. A pair of blocks is a *tile*, the unit of work.
4. Tiles are prefiltered on the bitmaps alone (at most a thirtieth of the data), whose popcounts rule out most pairs.
   Sorted shingles are shuffled for exact intersection only for the remaining candidates.
5. Each tile emits one row per linked set rather than per pair, and connected components merge the tile results.

No link is missed, even though oversized bands avoid an all-pairs comparison. By the triangle inequality, sets close
enough to a common centre all match each other. They form a *clique*, whose links are counted by aggregation, and only
the sets outside it are compared with all the others. When link counts are not needed, looser clusters are also cheap:
tiles of adjacent blocks already connect most of their sets, and the ``crowds`` module compares only the remainder.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    length,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from voltfare.llm import crowds, tiles
from voltfare.llm.crowds import SETS_PER_BLOCK, required_blocks
from voltfare.llm.per_text import HASH_MULTIPLIER, apply_text_udf
from voltfare.llm.rows import (
    join_to_documents,
    first_row_by_id,
    keep_first_per_group,
    document_key,
)
from voltfare.llm.shingles import SimilarityConfig, digest, build_shingle_sets
from voltfare.operators.joins import join_skewed, spread, repartition_for_parallelism
from voltfare.sources.scratch import materialize, temporary_tables

# A band with more blocks than this is oversized. Up to this limit, all of a band's blocks are adjacent.
SMALL_BAND_BLOCKS = 2
# Approximate number of sets sampled to compute a cluster's centre. The sample affects performance, not the result.
CENTRE_SAMPLE_SIZE = 64
# Every task holds the common shingles in memory. This limit affects performance, not the result.
MAX_COMMON_SHINGLES = 500_000
# One in this many shingles is sampled per set. A shingle found in 200 sets is missed with probability 1 in 60 million.
SHINGLES_PER_VOTE = 10
BAND_KEY = ("family", "band")
TILE_KEY = (*BAND_KEY, *crowds.TILE_BLOCK_COLUMNS)


def similarity_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_sets: int = SETS_PER_BLOCK,
    count_links: bool = True,
) -> DataFrame:
    """Cluster similar documents and return ``row, n_shingles, n_links, component_id, is_first`` for every row.

    Text is tokenized on ASCII whitespace, with A to Z lowercased. ``n_links`` counts the other rows that a row matches,
    including exact duplicates and repeated rows. ``component_id`` is the smallest id in the connected component, and
    ``is_first`` flags the row with that id. Texts without words match nothing. Rows with a null id are matched
    normally, and a group containing only such rows has a null ``component_id``. If ``count_links`` is false, the groups
    are the same and ``n_links`` is omitted.
    """
    texts = docs.select("doc_id", "text")
    with temporary_tables(docs.sparkSession) as persist_result:
        signatures = materialize(
            _build_signatures(repartition_for_parallelism(texts), similarity),
            "signatures",
        )
        non_empty = signatures.filter(col("set.size") > 0)
        copy_count = count("*").alias("copies")
        bitmap = any_value("bitmap").alias("bitmap")
        sets = materialize(
            non_empty.groupBy("set").agg(copy_count, first_row_by_id(), bitmap), "sets"
        )

        families = materialize(
            _build_candidate_families(non_empty.dropDuplicates(["set"]), similarity),
            "families",
        )
        banded = _assign_bands(
            _merge_large_families(families, block_sets), similarity, block_sets
        )
        if count_links:
            links = _count_links(banded, sets, texts, similarity, block_sets)
            roots = crowds.find_component_roots(links)
        else:
            roots = _find_connected_components(
                banded, partial(_compare, sets, texts, similarity), block_sets
            )
            links = roots.select(
                explode(array("set", "root")).alias("set"), lit(1).alias("links")
            )

        groups = materialize(_summarize_groups(links, roots, sets), "groups")
        rows = join_skewed(signatures.select("row", "set"), groups, ["set"], "left")
        first_row = coalesce("first.row", "row")
        result = rows.select(
            "row",
            col("set.size").cast("long").alias("n_shingles"),
            coalesce("n_links", lit(0)).alias("n_links"),
            first_row["doc_id"].alias("component_id"),
            (first_row == col("row")).alias("is_first"),
        )
        return persist_result(
            result if count_links else result.drop("n_links"), "similar"
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group and deduplicate repeated rows. All empty texts are kept."""
    return keep_first_per_group(
        docs, similarity_groups(docs, similarity, count_links=False)
    )


def _common_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles in the corpus, sorted by value, and their sampled counts.

    Sampling is determined by each set's content, and counts are aggregated globally, so a repeated passage is detected
    regardless of partitioning. Duplicates yield identical samples and cannot make a shingle common on their own.
    """

    def sample_shingles(text: bytes) -> tuple[int, np.ndarray]:
        shingles = similarity.shingles(text)
        set_digest = digest(shingles)
        return (
            set_digest >> 32,
            shingles[
                (shingles ^ set_digest).view(np.uint64) * HASH_MULTIPLIER
                < 2**64 // SHINGLES_PER_VOTE
            ],
        )

    samples = texts.select(
        apply_text_udf(sample_shingles, "voter int, shingles array<bigint>").alias(
            "ballot"
        )
    )
    by_shingle = samples.select(
        "ballot.voter", explode_outer("ballot.shingles").alias("shingle")
    ).groupBy("shingle")
    counts = by_shingle.agg(
        count("shingle").alias("count"),
        (F.min("voter") != F.max("voter")).alias("shared"),
    )
    counts = materialize(
        counts.filter("shared AND count > 0").drop("shared"), "recurring"
    )
    count_bit_length = length(F.bin("count")).alias("level")
    min_bit_length, total_shingles = 0, 0
    for bit_length, num_shingles in sorted(
        counts.groupBy(count_bit_length).count().collect(), reverse=True
    ):
        if (total_shingles := total_shingles + num_shingles) > MAX_COMMON_SHINGLES:
            min_bit_length = bit_length + 1
            break
    common = (
        counts.filter(count_bit_length >= min_bit_length).toArrow().sort_by("shingle")
    )
    return common["shingle"].to_numpy(), common["count"].to_numpy()


def _build_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``row, set, bitmap`` and each set's ordered prefix, split into ``rare`` and ``common`` shingles."""
    common_shingles, counts = _common_shingles(texts, similarity)
    common_shingles, counts = np.append(
        common_shingles, np.iinfo(np.int64).max
    ), np.append(counts, 0)

    def compute_signature(text: bytes) -> tuple:
        shingles = similarity.shingles(text)
        indices = np.searchsorted(common_shingles, shingles)
        frequencies = np.where(common_shingles[indices] == shingles, counts[indices], 0)
        prefix = shingles[
            np.argsort(frequencies, kind="stable")[
                : similarity.prefix_length(len(shingles))
            ]
        ]
        num_rare = len(frequencies) - np.count_nonzero(frequencies)
        return (
            (len(shingles), digest(shingles)),
            tiles.parity_bitmap(shingles),
            prefix[:num_rare],
            prefix[num_rare:],
        )

    schema = "set struct<size: int, digest: bigint>, bitmap binary, rare array<bigint>, common array<bigint>"
    return texts.select(
        document_key(), apply_text_udf(compute_signature, schema).alias("signed")
    ).select("row", "signed.*")


def _build_candidate_families(
    sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``family, set`` assignments such that any two linked sets share at least one family."""
    size = col("set.size").cast("long")
    min_percent = similarity.min_percent
    rare_postings = sets.select("set", posexplode("rare").alias("position", "shingle"))
    shingle_window = Window.partitionBy("shingle")
    shared_postings = rare_postings.withColumn(
        "holders", count("*").over(shingle_window)
    ).filter(col("holders") > 1)
    # Positional filter: a later first shared shingle allows less overlap, which caps the size of a matching set.
    max_match_size = (
        floor((size - col("position")) * (100 + min_percent) / min_percent) - size
    )
    size_window = shingle_window.orderBy("set")
    can_match_earlier = (
        F.max(max_match_size).over(
            size_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        >= size
    )
    leader = F.max(when(~coalesce(can_match_earlier, lit(False)), col("set"))).over(
        size_window
    )
    rare_assignments = shared_postings.select("set", leader.alias("leader"))

    common_postings = sets.select("set", explode("common").alias("shingle"))
    leaders = common_postings.groupBy("shingle").agg(F.min("set").alias("leader"))
    common_assignments = common_postings.join(broadcast(leaders), "shingle").select(
        "set", "leader"
    )

    edges = rare_assignments.union(common_assignments).filter(
        col("set") != col("leader")
    )
    endpoints = explode(array("set", "leader")).alias("set")
    return edges.select(col("leader.digest").alias("family"), endpoints).distinct()


def _merge_large_families(families: DataFrame, block_sets: int) -> DataFrame:
    """Merge each large family into the one that is the largest family for a majority of its sets.

    A large cluster produces several nearly identical families and would be tiled in each. Merging loses no pairs.
    """
    large_families = materialize(
        families.groupBy("family").count().filter(col("count") > block_sets),
        "large-families",
    )
    if large_families.count() < 2:
        return families
    is_large = col("count").isNotNull()
    families_with_sizes = materialize(
        join_skewed(families, large_families, ["family"], "left"), "sized-families"
    )
    largest_family = F.max(struct("count", "family")).over(Window.partitionBy("set"))[
        "family"
    ]
    by_target = (
        families_with_sizes.filter(is_large)
        .withColumn("into", largest_family)
        .groupBy("family", "count", "into")
    )
    merge_targets = (
        by_target.agg(count("*").alias("votes"))
        .filter("2 * votes > count")
        .select("family", "into")
    )
    merged = join_skewed(
        families_with_sizes.filter(is_large),
        materialize(merge_targets, "folds"),
        ["family"],
        "left",
    )
    merged = merged.select(coalesce("into", "family").alias("family"), "set").distinct()
    return merged.union(families_with_sizes.filter(~is_large).select("family", "set"))


def _assign_bands(
    families: DataFrame, similarity: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Assign each set a ``block`` out of ``blocks``, in its own size band (``home``) and in the band below."""
    size = col("set.size").cast("long")
    home_band = floor(log(size) / math.log(101 / similarity.min_percent))
    banded = families.withColumn("band", explode(array(home_band, home_band - 1)))
    banded = banded.withColumn("home", col("band") == home_band)
    band_stats = banded.groupBy(*BAND_KEY).agg(
        count("*").alias("sets"),
        F.max(when(col("home"), size)).alias("largest"),
        required_blocks(count("*"), F.sum(size), block_sets).alias("blocks"),
    )
    band_stats = materialize(
        band_stats.filter((col("sets") > 1) & col("largest").isNotNull()), "bands"
    )
    candidates = join_skewed(banded, band_stats, BAND_KEY).filter(
        size * similarity.min_percent <= 100 * col("largest")
    )
    return candidates.select(
        "set", *BAND_KEY, "home", "blocks", pmod("set.digest", "blocks").alias("block")
    )


def _count_links(
    banded: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_sets: int,
) -> DataFrame:
    """Count every link exactly once, by aggregation within cliques and by tile comparison elsewhere."""
    oversized = banded.filter(col("blocks") > SMALL_BAND_BLOCKS)
    tiled = crowds.explode_tiles(
        banded.filter(col("blocks") <= SMALL_BAND_BLOCKS),
        sequence(lit(0), col("blocks") - 1),
    )
    if oversized.isEmpty():
        return _compare(sets, texts, similarity, tiled)
    cliques = materialize(_find_cliques(oversized, sets, texts, similarity), "cliques")
    block_assignments = crowds.assign_outlier_blocks(
        oversized.drop("block", "blocks"),
        BAND_KEY,
        cliques.select("set", "root"),
        block_sets,
    )
    tiled = tiled.unionByName(
        crowds.build_outlier_tiles(block_assignments, reach=col("blocks")).drop("root")
    )
    tiled = tiled.join(cliques.select("set", "clique"), "set", "left")
    return _compare(sets, texts, similarity, tiled).union(cliques.drop("clique"))


def _find_cliques(
    oversized: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``set, root, links, clique`` for the sets near the centre of their largest band.

    The distance between two sets is at most the sum of their distances from a centre, and the link condition is linear
    in size and distance. So if each set satisfies it with its own size and distance, the pair satisfies it too.
    """
    size = col("set.size").cast("long")
    members = (
        oversized.groupBy("set")
        .agg(xxhash64(F.max(struct("blocks", *BAND_KEY))).alias("crowd"))
        .join(sets, "set")
    )
    members = materialize(
        members.select("first.row", "set", "copies", "crowd"), "crowds"
    )
    shingles = materialize(
        build_shingle_sets(join_to_documents(texts, members, "inner"), similarity),
        "shingles",
    )

    sample_intervals = members.groupBy("crowd").agg(
        required_blocks(count("*"), F.sum(size), CENTRE_SAMPLE_SIZE).alias("lots")
    )
    sampled_sets = (
        join_skewed(shingles, sample_intervals, ["crowd"])
        .filter(pmod("set.digest", "lots") == 0)
        .select("crowd", "shingles")
    )
    centres = sampled_sets.groupBy("crowd").applyInArrow(
        tiles.centre, "crowd bigint, clique bigint, centre array<bigint>"
    )
    sets_with_centres = join_skewed(
        shingles,
        materialize(centres, "centres"),
        ["crowd"],
        weight=1 + F.size("centre") / 8,
    )
    centre_distance = (
        size + F.size("centre") - 2 * F.size(array_intersect("shingles", "centre"))
    )
    clique_members = materialize(
        sets_with_centres.filter(similarity.holds(size, centre_distance)).select(
            "set", "copies", "clique"
        ),
        "near",
    )

    totals = clique_members.groupBy("clique").agg(
        F.min("set").alias("root"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return join_skewed(clique_members, totals, ["clique"]).select(
        "set", "root", link_count, "clique"
    )


def _find_connected_components(
    banded: DataFrame, compare_tiles: Callable[[DataFrame], DataFrame], block_sets: int
) -> DataFrame:
    """Return ``set, root``, computing only enough links to produce the same components as the full graph."""

    def compare_unconnected(tiled: DataFrame) -> DataFrame:
        return compare_tiles(tiled.withColumn("clique", xxhash64("root")).drop("root"))

    block = col("block")
    num_blocks = col("blocks")
    adjacent_blocks = sequence(
        greatest(block - 1, lit(0)), least(block + 1, num_blocks - 1)
    )
    roots = crowds.find_component_roots(
        compare_tiles(crowds.explode_tiles(banded, adjacent_blocks))
    )
    oversized = banded.filter(num_blocks > SMALL_BAND_BLOCKS).drop("block", "blocks")
    return crowds.connect(oversized, BAND_KEY, roots, compare_unconnected, block_sets)


def _compare(
    sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tiled: DataFrame
) -> DataFrame:
    """Find the links within each tile using a bitmap prefilter followed by exact verification."""
    tile_rows = tiled.join(sets.select("set", "bitmap"), "set")
    candidates = _apply_per_tile(
        tile_rows,
        lambda tile: tiles.prefilter_tile(tile, similarity),
        tile_rows.schema.toDDL(),
    )
    return materialize(
        _verify_links(materialize(candidates, "screened"), sets, texts, similarity),
        "links",
    )


def _apply_per_tile(
    tile_rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    return spread(tile_rows, *TILE_KEY).groupBy(*TILE_KEY).applyInArrow(func, schema)


def _verify_links(
    candidates: DataFrame,
    sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return ``set, root, links`` per tile. Shingles are recomputed for candidates rather than stored for all sets."""
    candidate_sets = (
        candidates.groupBy("set")
        .agg(collect_set("family").alias("families"))
        .join(sets, "set")
    )
    candidate_sets = materialize(
        candidate_sets.select("first.row", "set", "copies", "families"), "wanted"
    )
    shingles = build_shingle_sets(
        join_to_documents(
            texts, candidate_sets, "inner", weight=1 + F.size("families") / 8
        ),
        similarity,
    )
    earlier_families = F.filter("families", lambda family: family < col("family"))
    tile_rows = (
        candidates.join(shingles, "set")
        .withColumn("earlier", earlier_families)
        .drop("families")
    )
    set_type = candidates.schema["set"].dataType.simpleString()
    return _apply_per_tile(
        tile_rows,
        lambda tile: tiles.link_similar_sets(tile, similarity),
        f"set {set_type}, root {set_type}, links bigint",
    )


def _summarize_groups(links: DataFrame, roots: DataFrame, sets: DataFrame) -> DataFrame:
    """Return ``set, n_links, first`` for sets with duplicates or links. ``first`` is the component's first row."""
    link_counts = sets.join(
        links.groupBy("set").agg(F.sum("links").alias("links")), "set", "left"
    )
    link_counts = link_counts.withColumn(
        "n_links", coalesce("links", lit(0)) + col("copies") - 1
    ).filter("n_links > 0")
    sets_with_roots = materialize(
        crowds.with_roots(link_counts.select("set", "n_links", "first"), roots),
        "rooted",
    )
    first_rows = sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    return join_skewed(sets_with_roots.drop("first"), first_rows, ["root"]).drop("root")
