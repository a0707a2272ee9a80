"""Find connected components within groups of candidate sets without an all-pairs comparison.

Each group is split into *blocks* of bounded size, and a pair of blocks forms a *tile*, the unit of work. Connected sets
need no further comparison, so only *outliers*, the sets outside a group's largest component, are compared with the
rest. While there are many outliers, they are compared with only a few blocks, which connects the high-degree sets.
Components are contracted after each pass, and the final outliers are compared with every block, so the result matches
an all-pairs comparison.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
)

from voltfare.operators.components import component_roots
from voltfare.operators.joins import join_skewed
from voltfare.sources.scratch import materialize

# Approximate maximum number of sets and shingles per block.
SETS_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 1_000_000
# Tiles per block in the first pass, and the multiplier applied for each later pass.
FIRST_BUDGET, BUDGET_GROWTH = 2, 4
TILE_BLOCK_COLUMNS = ("low_block", "high_block")
# The side of every set in a tile that pairs a block with itself. Other tiles use sides -1 and 1.
SINGLE_SIDE = 0


def connect(
    members: DataFrame,
    group: Sequence[str],
    roots: DataFrame,
    compare_tiles: Callable[[DataFrame], DataFrame],
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Extend ``roots`` until every pair of ``members`` in a group is connected or has been compared.

    ``compare_tiles`` takes one row per set and tile, and returns a materialized ``set, root`` table that spans the
    links found in those tiles.
    """
    budget = FIRST_BUDGET
    while not members.isEmpty():
        assignments = assign_outlier_blocks(
            members, group, roots, block_sets, draw=budget
        )
        if assignments.isEmpty():
            break
        links = compare_tiles(
            build_outlier_tiles(
                assignments, reach=ceil(budget * col("blocks") / col("strays"))
            )
        )
        if not links.isEmpty():
            roots = find_component_roots(roots.union(links.select("set", "root")))
        members = assignments.filter(col("strays") > budget).select(members.columns)
        budget *= BUDGET_GROWTH
    return roots


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``set, root`` for every linked set, excluding the component roots themselves."""
    edges = links.filter(col("set") != col("root"))
    edges = edges.select(
        greatest("set", "root").alias("high"), least("set", "root").alias("low")
    )
    return component_roots(edges).withColumnRenamed("node", "set")


def with_roots(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each set's component ``root``, defaulting to the set itself."""
    return members.join(roots, "set", "left").withColumn(
        "root", coalesce("root", "set")
    )


def required_blocks(n_sets: Column, n_shingles: Column, block_sets: int) -> Column:
    """Return the number of blocks needed for the given set and shingle counts."""
    return least(
        ceil(greatest(n_sets / block_sets, n_shingles / SHINGLES_PER_BLOCK)), n_sets
    )


def assign_outlier_blocks(
    members: DataFrame,
    group: Sequence[str],
    roots: DataFrame,
    block_sets: int,
    draw: int = 0,
) -> DataFrame:
    """Return the members of groups that have outliers, each with its ``root`` and assigned ``block``.

    ``blocks`` is the group's block count, and ``strays`` is the number of leading blocks that hold its outliers.
    A group that fits in one block is not split.
    """
    rooted = materialize(with_roots(members, roots), "rooted")
    components = rooted.groupBy(*group, "root").agg(
        count("*").alias("sets"), F.sum("set.size").alias("shingles")
    )
    largest = F.max(struct("sets", "shingles", "root"))
    n_sets = F.sum("sets")
    n_shingles = F.sum("shingles")
    n_outlier_blocks = required_blocks(
        n_sets - largest["sets"], n_shingles - largest["shingles"], block_sets
    )
    n_main_blocks = when(
        required_blocks(n_sets, n_shingles, block_sets) > 1,
        required_blocks(largest["sets"], largest["shingles"], block_sets),
    )
    groups = components.groupBy(*group).agg(
        largest["root"].alias("main"),
        n_outlier_blocks.alias("strays"),
        (n_outlier_blocks + n_main_blocks.otherwise(0)).alias("blocks"),
    )
    joined = join_skewed(
        rooted, materialize(groups.filter("strays > 0"), "groups"), group
    )
    set_hash = xxhash64("set", lit(draw))
    n_outlier_blocks = col("strays")
    n_blocks = col("blocks")
    in_main_block = (col("root") == col("main")) & (n_blocks > n_outlier_blocks)
    block = when(
        in_main_block, n_outlier_blocks + pmod(set_hash, n_blocks - n_outlier_blocks)
    ).otherwise(pmod(set_hash, n_outlier_blocks))
    return joined.withColumn("block", block).drop("main")


def build_outlier_tiles(assignments: DataFrame, reach: Column) -> DataFrame:
    """Build tiles pairing each outlier block with the last ``reach`` blocks of its group."""
    block = col("block")
    n_outlier_blocks = col("strays")
    n_blocks = col("blocks")
    first_partner = greatest(n_blocks - reach, lit(0))
    partner_blocks = when(
        block < n_outlier_blocks, sequence(first_partner, n_blocks - 1)
    ).otherwise(array())
    outlier_blocks = when(
        block >= first_partner, sequence(lit(0), n_outlier_blocks - 1)
    ).otherwise(array())
    return explode_tiles(assignments, array_union(partner_blocks, outlier_blocks)).drop(
        "strays"
    )


def explode_tiles(assignments: DataFrame, partner_blocks: Column) -> DataFrame:
    """Return one row per set and tile, pairing the set's ``block`` with each of ``partner_blocks``."""
    paired = assignments.withColumn("other", explode(partner_blocks))
    tile_cols = dict(
        zip(TILE_BLOCK_COLUMNS, (least("block", "other"), greatest("block", "other")))
    )
    side = signum(col("block") - col("other")).cast("int")
    return paired.withColumns({**tile_cols, "side": side}).drop(
        "block", "blocks", "other"
    )


def local_roots(linked: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(linked))
    unvisited = linked.any(axis=1)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    return roots
