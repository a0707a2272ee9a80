"""Compute the charging supply near each zone from a public station list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from voltfare.functions.numeric import coalesce_zero
from voltfare.operators.joins import attach_summary
from voltfare.operators.medians import exact_medians
from voltfare.operators.nearest import nearest_zone
from voltfare.sources.scratch import materialize

STATION_FIELDS = ("latitude", "longitude", "fast", "slow", "pile_count")
# Despite their names, these columns count charging piles, not stations.
_PILE_TOTALS = {
    "nearby_station_count": "pile_count",
    "nearby_station_fast_count": "fast",
    "nearby_station_slow_count": "slow",
}
SUPPLY_COLUMNS = (*_PILE_TOTALS, "nearest_station_distance_km")


def valid_stations(stations: DataFrame) -> DataFrame:
    """Return the stations whose coordinates and three pile counts are all present."""
    return stations.dropna(subset=STATION_FIELDS)


def with_station_supply(
    zones: DataFrame, stations: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Assign stations to their nearest zone, then add each zone's pile totals and minimum station distance.

    Zones without stations get zero piles and the median distance over all stations, or 0 if there are no stations.
    """
    zone_keys = [*scope, "grid"]
    assigned = materialize(
        nearest_zone(valid_stations(stations), zones, scope), "assigned-stations"
    )
    totals = assigned.groupBy(*zone_keys).agg(
        *(F.sum(column).alias(name) for name, column in _PILE_TOTALS.items()),
        F.min("distance_km").alias("distance_km"),
    )
    enriched = attach_summary(
        zones.join(totals, zone_keys, "left"),
        exact_medians(assigned, ["distance_km"], scope),
        scope,
    )
    return enriched.select(
        *zones.columns,
        *(coalesce_zero(col(name)).alias(name) for name in _PILE_TOTALS),
        coalesce_zero(coalesce("distance_km", "distance_km_median")).alias(
            "nearest_station_distance_km"
        ),
    )
