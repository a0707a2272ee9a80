"""Zone graph operations and per-hour neighbor aggregation.

The graph is a sparse edge list (``node_id -> to_grid``), so cost scales with hours x edges rather than zones squared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
    try_divide,
)

from voltfare.feeds import ZONE_HOUR
from voltfare.functions.numeric import coalesce_zero, weighted_mean
from voltfare.operators.joins import fan_out_join
from voltfare.session import get_cluster_parallelism

NEIGHBOR_COLUMNS = (
    "volume_kwh",
    "utilization_rate",
    "occupancy_density",
    "queue_length_proxy",
)


def edges_between_listed_zones(
    edges: DataFrame, zones: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the edges whose source and destination are both in ``zones``."""
    for endpoint in ("node_id", "to_grid"):
        edges = edges.join(
            zones.select(*scope, col("grid").alias(endpoint)),
            [*scope, endpoint],
            "semi",
        )
    return edges


def links(edges: DataFrame) -> DataFrame:
    """Return the edges with a positive weight, excluding self-loops."""
    return edges.filter((col("weight") > 0) & (col("node_id") != col("to_grid")))


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap the source and destination of each edge."""
    return edges.withColumns({"node_id": col("to_grid"), "to_grid": col("node_id")})


def send_to_neighbors(
    zone_hours: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Fan out each zone-hour to the destinations of its outgoing edges.

    In the result, ``grid`` is the destination zone and ``node_id`` the source. Other edge columns are preserved.
    """
    source_rows = zone_hours.withColumnRenamed("grid", "node_id")
    return fan_out_join(source_rows, edges, [*scope, "node_id"]).withColumnRenamed(
        "to_grid", "grid"
    )


def aggregate_neighbors(
    zone_hours: DataFrame,
    edges: DataFrame,
    agg_exprs: Sequence[Column],
    scope: Sequence[str] = (),
    min_tasks: int = 1,
) -> DataFrame:
    """Compute ``agg_exprs`` for each zone-hour over the rows it would receive from ``send_to_neighbors``.

    Each zone-day is joined to the edges as one row of arrays and exploded in the task that aggregates it. This avoids
    shuffling hours x edges rows, and each task holds aggregation state only for its own zone-hours.
    """
    zone_keys = [*scope, "grid"]
    num_partitions = max(get_cluster_parallelism(zone_hours.sparkSession), min_tasks)
    value_columns = [name for name in zone_hours.columns if name not in zone_keys]
    zone_days = zone_hours.repartition(num_partitions, *zone_keys).groupBy(
        *zone_keys, col("hour_start").cast("date").alias("day")
    )
    zone_days = zone_days.agg(
        sort_array(collect_list(struct(*value_columns))).alias("hours")
    )
    messages = send_to_neighbors(
        zone_days.select(
            *zone_keys,
            "day",
            *(col("hours")[name].alias(name) for name in value_columns),
        ),
        edges,
        scope,
    )
    repartitioned = messages.repartition(num_partitions, *zone_keys, "day")
    exploded = repartitioned.select(
        *repartitioned.drop(*value_columns).columns, inline(arrays_zip(*value_columns))
    )
    return exploded.groupBy(*scope, *ZONE_HOUR, "day").agg(*agg_exprs).drop("day")


def with_neighbor_means(
    zone_hours: DataFrame,
    edges: DataFrame,
    columns: Sequence[str] = NEIGHBOR_COLUMNS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add ``neighbor_<column>``, the weighted mean over a zone's incoming edges, and ``neighbor_count``.

    Only neighbors with a row in the same hour are included, and a zone includes itself only through a self-loop. If
    there are no such neighbors, or their weights sum to zero, the mean falls back to the zone's own value.
    """
    join_keys = [*scope, *ZONE_HOUR]
    agg_exprs = [
        count("*").alias("neighbor_count"),
        *(
            weighted_mean(col(name), col("weight")).alias(f"neighbor_{name}")
            for name in columns
        ),
    ]
    means = aggregate_neighbors(
        zone_hours.select(*join_keys, *columns),
        edges.filter(col("weight") != 0),
        agg_exprs,
        scope,
    )
    means_with_fallback = {
        f"neighbor_{name}": coalesce(f"neighbor_{name}", name) for name in columns
    }
    joined = zone_hours.join(means, join_keys, "left")
    return joined.withColumns(
        {"neighbor_count": coalesce_zero(col("neighbor_count")), **means_with_fallback}
    )


def usable_routes(distances: DataFrame) -> DataFrame:
    """Return the road distances between distinct zones, dropping zero and negative values, which mean "no route"."""
    return distances.filter(
        (col("distance_km") > 0) & (col("node_id") != col("to_grid"))
    )


def with_distance_weighted_load(
    zone_hours: DataFrame, distances: DataFrame
) -> DataFrame:
    """Add the inverse-distance-weighted mean energy of the zones with a route to each zone."""
    edges = usable_routes(distances).select(
        "node_id", "to_grid", try_divide(lit(1), "distance_km").alias("weight")
    )
    return with_neighbor_means(zone_hours, edges, ["volume_kwh"])
