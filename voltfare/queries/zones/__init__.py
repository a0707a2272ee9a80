"""Spatial queries over the network: stations, clusters, edges and neighbouring zone load."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.feeds import FEEDS, VOLUME
from voltfare.operators import graph, quality, reports, supply
from voltfare.operators.clusters import with_clusters
from voltfare.operators.nearest import nearest_zone
from voltfare.plans.network import FeedNetwork


def network_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the zones whose capacity, coordinates or edges will trigger a fallback in the feature table."""
    network = FeedNetwork(spark, folder)
    return quality.zone_issues(network.zones, network.edges, network.readings(*FEEDS))


def station_nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each valid station to the zone with the nearest centre, with no distance limit."""
    network = FeedNetwork(spark, folder)
    assigned_stations = nearest_zone(
        supply.valid_stations(network.stations), network.zones
    )
    return assigned_stations.select(
        "station_id", "grid", "distance_km", "fast", "slow", "pile_count"
    )


def zone_station_supply(spark: SparkSession, folder: str) -> DataFrame:
    """Return pile counts for each zone's assigned stations and the distance to the nearest one."""
    network = FeedNetwork(spark, folder)
    return supply.with_station_supply(network.zones, network.stations).select(
        "grid", *supply.SUPPLY_COLUMNS
    )


def zone_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone's spatial cluster and the cluster centroid."""
    return with_clusters(FeedNetwork(spark, folder).zones).select(
        "grid", "spatial_cluster", "center_lon", "center_la"
    )


def cluster_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of metered energy by hour of day for each spatial cluster."""
    network = FeedNetwork(spark, folder)
    return reports.cluster_load_profile(
        network.hourly_of(VOLUME), with_clusters(network.zones)
    )


def distance_weighted_neighbor_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each zone-hour's metered energy and the energy of nearby zones, weighted by road distance."""
    network = FeedNetwork(spark, folder)
    return graph.with_distance_weighted_load(
        network.hourly_of(VOLUME), network.distances
    )
