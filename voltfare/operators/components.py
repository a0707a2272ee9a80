"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter. No step adds edges
or collects a node's adjacency list: each is a per-node minimum followed by a join.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, when

from voltfare.operators.joins import broadcast_limit, salted_join
from voltfare.sources.scratch import drop_materialized, materialize

Join = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def component_roots(links: DataFrame, graph_keys: Sequence[str] = ()) -> DataFrame:
    """Return ``node, root`` for every non-root node in ``links``, where ``root`` is its component's lowest node.

    ``links`` has the columns ``high`` and ``low``, with ``high > low``. Rows that differ in ``graph_keys`` belong
    to separate graphs. If the edge count exceeds the broadcast limit, later iterations skip converged graphs.
    """
    keys = list(graph_keys)
    limit = broadcast_limit(links.sparkSession)
    edge_keys = [*keys, "high", "low"]
    edges = materialize(links.select(*edge_keys), "links")
    exceeds_limit = edges.count() > limit
    join = salted_join if exceeds_limit else _broadcast_join
    converged, stale_tables = [], [edges]
    while True:
        rewired = _small_star(_large_star(edges, keys, join), keys, join)
        edges = materialize(
            rewired.groupBy(*edge_keys).agg(F.max("moved").alias("moved")), "stars"
        )
        drop_materialized(*stale_tables)
        if edges.filter("moved").isEmpty():
            stars = reduce(DataFrame.unionByName, converged, edges)
            return stars.select(
                *keys, col("high").alias("node"), col("low").alias("root")
            )
        stale_tables = [edges]
        if exceeds_limit and keys:
            active_graphs = materialize(
                edges.filter("moved").select(*keys).distinct(), "moving"
            )
            converged.append(
                materialize(join(edges, active_graphs, keys, "anti"), "settled")
            )
            edges, stale_tables = join(edges, active_graphs, keys, "semi"), [
                edges,
                active_graphs,
            ]


def _broadcast_join(
    edges: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join by broadcasting ``lookup``. Safe for small edge sets, as no lookup has more rows than there are edges."""
    return edges.join(broadcast(lookup), keys, how)


def _lowest_neighbors(edges: DataFrame, graph_keys: list[str]) -> DataFrame:
    return edges.groupBy(*graph_keys, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, graph_keys: list[str], join: Join) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that endpoint's lowest neighbour, if it has a lower one."""
    lowest = _lowest_neighbors(edges, graph_keys).withColumnRenamed("high", "low")
    return join(edges, lowest, [*graph_keys, "low"], "left").select(
        *graph_keys,
        "high",
        coalesce("lowest", "low").alias("low"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, graph_keys: list[str], join: Join) -> DataFrame:
    """Keep each node's edge to its lowest neighbour, and reconnect its other lower neighbours to that neighbour."""
    not_lowest = col("low") != col("lowest")
    return join(
        edges, _lowest_neighbors(edges, graph_keys), [*graph_keys, "high"], "inner"
    ).select(
        *graph_keys,
        when(not_lowest, col("low")).otherwise(col("high")).alias("high"),
        col("lowest").alias("low"),
        (col("moved") | not_lowest).alias("moved"),
    )
