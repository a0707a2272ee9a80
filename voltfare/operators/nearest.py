"""An exact nearest-neighbour join from stations to zone centres, with no distance limit.

Both sides are indexed by nested cubic cells covering the unit sphere. Starting from a few coarse cells, the join
alternately splits station cells and zone cells, and after each split prunes the pairs whose zone cell is provably
farther away than another. This is a dual-tree search (Gray and Moore, 2001) implemented as equi-joins.
Each station is compared with a few dozen zones regardless of the zone count, neither side has to fit in
memory, and distant outliers need no special handling.
"""

from collections.abc import Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from voltfare.functions.geo import haversine_km, unit_vector
from voltfare.operators.joins import join_skewed_with_size
from voltfare.session import run_together
from voltfare.sources.scratch import materialize, materialize_counting

AXES = ("x", "y", "z")
OCTANTS = 8
SPLITS_PER_AXIS = 4
# Cells at this level are a few micrometres wide.
DEEPEST_LEVEL = 20
MAX_TOP_CELLS = 64
MAX_ZONES_PER_LEAF = 32
# Exceeds the rounding error of any distance on the unit sphere, so the true nearest neighbour is never pruned.
DISTANCE_TOLERANCE = 1e-12


def nearest_zone(
    stations: DataFrame, zones: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``grid`` and ``distance_km`` of the closest zone centre to each station; ties go to the lowest ``grid``.

    ``station_id`` must be unique within a network. A network with no zone coordinates returns no rows. Station
    coordinates are deduplicated before the search, since many stations can share a location such as (0, 0).
    """
    centres = (
        zones.dropna(subset=["la", "lon"])
        .groupBy(*scope, "la", "lon")
        .agg(F.min("grid").alias("grid"))
    )
    centres = centres.withColumns(unit_vector(col("la"), col("lon")))
    site_keys = [*scope, "latitude", "longitude"]
    sites = stations.groupBy(*site_keys).agg(F.min("station_id").alias("station_id"))
    sites = sites.withColumns(unit_vector(col("latitude"), col("longitude")))
    materialize_jobs = [
        partial(materialize, centres, "zone-centres"),
        partial(materialize_counting, sites, "sites"),
    ]
    centres, (sites, site_count, _) = run_together(zones.sparkSession, materialize_jobs)
    cells = [_cell(lit(level)) for level in _select_levels(centres, scope)]

    octant_ids = explode(sequence(lit(0), lit(OCTANTS - 1)))
    pairs = (
        _bounding_spheres(sites, "site", cells[0], cells[0], scope)
        .drop("parent")
        .withColumn("zone_cell", octant_ids)
    )
    pairs = _descend(
        pairs,
        "zone",
        _bounding_spheres(centres, "zone", _octant(), cells[0], scope),
        scope,
    )
    for parent, child in pairwise(cells):
        pairs = _descend(
            pairs, "site", _bounding_spheres(sites, "site", parent, child, scope), scope
        )
        pairs = _descend(
            pairs,
            "zone",
            _bounding_spheres(centres, "zone", parent, child, scope),
            scope,
        )
    pairs = _descend(
        pairs, "site", _point_spheres(sites, "site", cells[-1], "station_id"), scope
    )
    pairs = _descend(
        pairs, "zone", _point_spheres(centres, "zone", cells[-1], "grid"), scope
    )

    distance = haversine_km(col("latitude"), col("longitude"), col("la"), col("lon"))
    distance_rank = row_number().over(
        Window.partitionBy(*scope, "site_cell").orderBy("distance_km", "grid")
    )
    candidates = pairs.withColumn("distance_km", distance).withColumn(
        "closeness", distance_rank
    )
    nearest = candidates.filter(col("closeness") == 1).select(
        *site_keys, "grid", "distance_km"
    )
    return join_skewed_with_size(stations, nearest, site_keys, site_count).select(
        *stations.columns, "grid", "distance_km"
    )


def _select_levels(centres: DataFrame, scope: Sequence[str]) -> list[int]:
    """Select tree levels from the finest with few cells to the first with few zones per cell, skipping redundant ones."""
    centres_by_level = centres.withColumn(
        "level", explode(sequence(lit(0), lit(DEEPEST_LEVEL)))
    )
    zones_per_cell = centres_by_level.groupBy(
        *scope, "level", _cell(col("level"))
    ).count()
    per_network = zones_per_cell.groupBy(*scope, "level").agg(
        count("*").alias("cells"), F.max("count").alias("zones")
    )
    per_level = per_network.groupBy("level").agg(
        F.sum("cells").alias("all_cells"),
        F.max("cells").alias("most_cells"),
        F.max("zones").alias("most_zones"),
    )
    levels, prev_total_cells = [0], 0
    for level, total_cells, max_cells, max_zones in sorted(per_level.collect()):
        if max_cells <= MAX_TOP_CELLS:
            levels = [level]
        elif total_cells > prev_total_cells:
            levels.append(level)
        if max_zones <= MAX_ZONES_PER_LEAF:
            break
        prev_total_cells = total_cells
    return levels


def _cell(level: Column) -> Column:
    # Hash collisions are harmless: the colliding cells act as one larger cell.
    return xxhash64(
        *(floor(col(axis) * F.pow(lit(SPLITS_PER_AXIS), level)) for axis in AXES)
    )


def _octant() -> Column:
    return reduce(
        add, ((col(axis) >= 0).cast("int") * 2**bit for bit, axis in enumerate(AXES))
    )


def _length(components: Sequence[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in components)))


def _bounding_spheres(
    points: DataFrame, side: str, parent: Column, child: Column, scope: Sequence[str]
) -> DataFrame:
    """Return a bounding sphere for the points in each non-empty child cell."""
    cells = points.withColumns({"parent": parent, f"{side}_cell": child}).groupBy(
        *scope, "parent", f"{side}_cell"
    )
    return cells.agg(
        *(((F.min(axis) + F.max(axis)) / 2).alias(f"{side}_{axis}") for axis in AXES),
        (_length([F.max(axis) - F.min(axis) for axis in AXES]) / 2).alias(
            f"{side}_radius"
        ),
    )


def _point_spheres(points: DataFrame, side: str, parent: Column, key: str) -> DataFrame:
    """Represent each point as a zero-radius sphere, preserving its other columns."""
    spheres = points.withColumns(
        {"parent": parent, f"{side}_cell": col(key), f"{side}_radius": lit(0.0)}
    )
    return spheres.withColumnsRenamed({axis: f"{side}_{axis}" for axis in AXES})


def _descend(
    pairs: DataFrame, side: str, children: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Expand one side's cells into their children, and prune the pairs that cannot contain a nearest zone."""
    parents = pairs.withColumnRenamed(f"{side}_cell", "parent").drop(
        *(f"{side}_{suffix}" for suffix in (*AXES, "radius"))
    )
    child_pairs = parents.join(children, [*scope, "parent"]).drop("parent")
    distance = _length([col(f"site_{axis}") - col(f"zone_{axis}") for axis in AXES])
    margin = col("site_radius") + col("zone_radius") + DISTANCE_TOLERANCE
    bounded = child_pairs.withColumn(
        "bound", F.min(distance + margin).over(Window.partitionBy(*scope, "site_cell"))
    )
    return bounded.filter(distance - margin <= col("bound")).drop("bound")
