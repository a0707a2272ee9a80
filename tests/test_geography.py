"""Tests for nearest-zone assignment, station supply, clustering and connected components."""

import random
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import array, lit, spark_partition_id, struct

from tests.comparing import (
    assert_same_rows,
    run_reference_query,
    column_values,
    sorted_rows,
)
from tests.networks import create_df, write_tables, zone
from voltfare.config import Clustering
from voltfare.operators import clusters
from voltfare.operators.clusters import with_clusters
from voltfare.operators.components import component_roots
from voltfare.operators.joins import BROADCAST_SETTING
from voltfare.operators.nearest import nearest_zone
from voltfare.operators.supply import SUPPLY_COLUMNS, with_station_supply
from voltfare.plans.network import FeedNetwork
from voltfare.queries import zones as queries
from voltfare.session import get_cluster_parallelism
from voltfare.sources.schemas import INPUT_SCHEMAS

KM_PER_DEGREE = 111.194927


def create_zones_df(spark, positions):
    rows = (
        zone(grid, lon=lon, la=lat)
        for grid, (lat, lon) in enumerate(positions, start=1)
    )
    return create_df(spark, INPUT_SCHEMAS["zones"], rows)


def create_stations_df(spark, positions):
    return create_df(
        spark,
        INPUT_SCHEMAS["stations"],
        ((n, *position, 1, 2, 3) for n, position in enumerate(positions)),
    )


def test_nearest_zone_matches_brute_force_worldwide(spark, tmp_path):
    rng = random.Random(11)

    def generate_positions(count):
        # Cover the whole globe, a dense town, a metre-wide cluster, both sides of the date line, and the pole.
        world = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 4)
        ]
        town = [(rng.gauss(22, 0.05), rng.gauss(114, 0.05)) for _ in range(count)]
        tight_cluster = [
            (rng.gauss(-30, 1e-5), rng.gauss(20, 1e-5)) for _ in range(count // 4)
        ]
        date_line = [
            (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180))
            for _ in range(count // 4)
        ]
        pole = [
            (rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(count // 4)
        ]
        return world + town + tight_cluster + date_line + pole

    zone_positions = generate_positions(300)
    station_positions = (
        generate_positions(500)
        + zone_positions[::9]
        + [(0, 0)] * 300
        + [(114.1, 22.1), (-400, 1000)]
    )
    tables = {
        "zones": [
            zone(-n, lon=lon, la=lat)
            for n, (lat, lon) in enumerate(zone_positions + zone_positions[::3])
        ],
        "stations": [
            (n, *position, 1, 2, 3) for n, position in enumerate(station_positions)
        ],
    }
    network = FeedNetwork(spark, write_tables(tmp_path, tables))
    assigned_df = nearest_zone(network.stations, network.zones).drop(
        "latitude", "longitude"
    )
    assert_same_rows(
        assigned_df, run_reference_query("station_nearest_zone", network.folder)
    )


def test_nearest_zone_breaks_ties_by_lowest_zone_id(spark):
    assigned_df = nearest_zone(
        create_stations_df(spark, [(0, 0)]), create_zones_df(spark, [(0, 1), (0, -1)])
    )
    assert sorted_rows(assigned_df, "grid", "distance_km") == [
        (1, pytest.approx(KM_PER_DEGREE))
    ]


def test_zone_without_stations_defaults_to_global_median_distance(spark):
    stations_df = create_stations_df(
        spark, [(0, km / KM_PER_DEGREE) for km in (1, 2, 9)] + [(None, 50)]
    )
    served, unserved = sorted_rows(
        with_station_supply(create_zones_df(spark, [(0, 0), (0, 50)]), stations_df),
        "grid",
        *SUPPLY_COLUMNS,
    )
    assert served == pytest.approx((1, 9, 3, 6, 1))
    assert unserved == pytest.approx((2, 0, 0, 0, 2))


def test_supply_is_zero_without_valid_stations(spark):
    supply_df = with_station_supply(
        create_zones_df(spark, [(0, 0)]), create_stations_df(spark, [(1, None)])
    )
    assert sorted_rows(supply_df, *SUPPLY_COLUMNS) == [(0, 0, 0, 0)]


def test_clusters_converge_and_are_numbered_by_longitude(spark, sample_folder):
    zones_pdf = with_clusters(FeedNetwork(spark, sample_folder).zones).toPandas()
    assert (
        zones_pdf["spatial_cluster"].isna()
        == zones_pdf[["lon", "la"]].isna().any(axis=1)
    ).all()
    clustered_pdf = zones_pdf.dropna(subset="spatial_cluster")
    centroids = clustered_pdf.groupby("spatial_cluster")[["lon", "la"]].mean()
    assert list(centroids.index) == list(range(8))
    assert centroids["lon"].is_monotonic_increasing
    np.testing.assert_allclose(
        clustered_pdf[["center_lon", "center_la"]],
        centroids.loc[clustered_pdf["spatial_cluster"]],
    )
    offsets = clustered_pdf[["lon", "la"]].to_numpy()[:, None] - centroids.to_numpy()
    assert (
        (offsets**2).sum(axis=2).argmin(axis=1) == clustered_pdf["spatial_cluster"]
    ).all()


def test_each_distinct_position_gets_own_cluster_when_fewer_than_k(spark):
    clustered_df = with_clusters(
        create_zones_df(spark, [(1, 5), (1, 2), (1, 5), (0, 5), (None, 1)])
    )
    assert column_values(clustered_df, "spatial_cluster", "grid") == [2, 0, 2, 1, None]


def test_dense_zones_with_outliers_use_all_clusters_standalone_and_as_district(
    spark, monkeypatch
):
    monkeypatch.setattr(clusters, "SAMPLED_POSITIONS", 290)
    rng = random.Random(3)
    config = Clustering(starts=2)
    town_df = create_zones_df(
        spark,
        [(rng.gauss(22, 0.003), rng.gauss(114, 0.003)) for _ in range(300)]
        + [(25, 114), (0, 0)],
    )
    other_df = create_zones_df(spark, [(n, n * n) for n in range(12)])
    districts_df = (
        town_df.withColumn("net", lit(1))
        .union(other_df.withColumn("net", lit(2)))
        .repartition(3)
    )
    standalone_labels = column_values(
        with_clusters(town_df, config), "spatial_cluster", "grid"
    )
    assert set(standalone_labels) == set(range(8))
    assert (
        column_values(
            with_clusters(districts_df, config, ["net"]).where("net = 1"),
            "spatial_cluster",
            "grid",
        )
        == standalone_labels
    )


def test_empty_cluster_centroid_is_relocated(spark, monkeypatch):
    initial_centroids = array(
        *(
            struct(lit(lon).alias("lon"), lit(0.0).alias("la"))
            for lon in (0.0, 500.0, 600.0)
        )
    )

    def init_distant_centroids(positions_df, _config):
        return positions_df.select(
            "network", lit(0).alias("start"), initial_centroids.alias("centres")
        ).limit(1)

    monkeypatch.setattr(clusters, "_starts", init_distant_centroids)
    clustered_df = with_clusters(
        create_zones_df(spark, [(0, 1), (0, 2), (0, 10), (0, 30)]),
        Clustering(clusters=3),
    )
    assert column_values(clustered_df, "spatial_cluster", "grid") == [0, 0, 1, 2]


def test_networks_of_any_size_are_clustered_separately(spark, monkeypatch):
    monkeypatch.setattr(clusters, "SAMPLED_POSITIONS", 30)
    rng = random.Random(2)
    zones_per_town = {1: 1, 2: 4, 3: 20}
    rows = [
        (net, town, 10 * town + net + rng.random(), rng.random())
        for net, count in zones_per_town.items()
        for town in range(3)
        for _ in range(count)
    ]
    zones_df = create_df(spark, "net bigint, town int, lon double, la double", rows)
    clustered_df = with_clusters(zones_df, Clustering(clusters=3, starts=3), ["net"])
    assert sorted_rows(clustered_df, "net", "town", "spatial_cluster") == [
        (net, town, town) for net, town, *_ in rows
    ]


def test_centroid_initialization_is_distributed_across_tasks(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", str(get_cluster_parallelism(spark)))
    positions_df = spark.range(400).selectExpr(
        "struct(id % 40 AS net) network", "id * 1D lon", "0D la", "1L weight"
    )
    initial_centroids_df = clusters._starts(positions_df, Clustering(starts=2))
    rows_per_task = column_values(
        initial_centroids_df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count(),
        "count",
    )
    assert sum(rows_per_task) == 80 and max(rows_per_task) <= 30


@pytest.mark.parametrize("most_passes", [4, 300])
def test_slowly_converging_fit_materializes_two_passes_and_matches_fully_materialized_fit(
    spark, monkeypatch, most_passes
):
    monkeypatch.setattr(clusters, "SAMPLED_POSITIONS", 10)
    monkeypatch.setattr(
        clusters, "_lloyd_pass", lloyd_pass_spy := Mock(wraps=clusters._lloyd_pass)
    )
    rng = random.Random(5)
    config = Clustering(clusters=4, starts=2, max_iterations=most_passes)
    zones_df = create_zones_df(
        spark, [(rng.random(), rng.random()) for _ in range(200)] + [(0.5, 0.5)] * 3
    )
    optimized_rows = sorted_rows(with_clusters(zones_df, config))
    assert lloyd_pass_spy.call_count == 2

    monkeypatch.setattr(clusters, "MAX_CARRIED_FITS", 0)
    assert sorted_rows(with_clusters(zones_df, config)) == optimized_rows
    assert lloyd_pass_spy.call_count >= 2 + 4


def test_cluster_profile_sums_to_network_totals(spark, odd_folder):
    profile_pdf = queries.cluster_load_profile(spark, odd_folder).toPandas()
    energy_pdf = (
        run_reference_query("hourly_measures", odd_folder)
        .to_pandas()
        .dropna(subset="volume_kwh")
    )
    expected = energy_pdf.groupby(energy_pdf["hour_start"].dt.hour).agg(
        {"grid": ["nunique", "size"], "volume_kwh": "sum"}
    )
    np.testing.assert_allclose(
        profile_pdf.groupby("hour")[
            ["zone_count", "zone_hours", "total_volume_kwh"]
        ].sum(),
        expected,
    )
    np.testing.assert_allclose(
        profile_pdf["avg_volume_kwh"] * profile_pdf["zone_hours"],
        profile_pdf["total_volume_kwh"],
    )
    assert -1 in set(profile_pdf["spatial_cluster"])


def test_connected_components_of_long_path_and_star_graphs(spark):
    shuffled_nodes = random.Random(4).sample(range(300), 300)
    components = [
        (1, shuffled_nodes[:200]),
        (1, shuffled_nodes[200:]),
        (2, list(range(150))),
    ]
    edges = [
        (graph, max(pair), min(pair))
        for graph, path in components
        for pair in zip(path, path[1:])
    ]
    edges += [(3, 99, leaf) for leaf in range(99)] * 2
    components.append((3, list(range(100))))
    roots_df = component_roots(
        create_df(spark, "graph int, high bigint, low bigint", edges), ["graph"]
    )
    expected = [
        (graph, node, min(nodes))
        for graph, nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert sorted_rows(roots_df) == sorted(expected)


def test_converged_graphs_are_pruned_when_edges_exceed_broadcast_threshold(
    spark, set_conf
):
    set_conf(BROADCAST_SETTING, "0")
    edges = [(1, node + 1, node) for node in range(6)] + [(2, 9, 8)]
    roots_df = component_roots(
        create_df(spark, "graph int, high bigint, low bigint", edges), ["graph"]
    )
    assert sorted_rows(roots_df) == [*((1, node, 0) for node in range(1, 7)), (2, 9, 8)]
