"""Build the zone-hour feature table for forecaster training from a network's inputs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from voltfare.config import Settings
from voltfare.feeds import DURATION, MEASURES, VOLUME, ZONE_HOUR
from voltfare.operators import features, graph, impute, sessions
from voltfare.operators.cascade import cascade_from_neighbors
from voltfare.operators.clusters import with_clusters
from voltfare.operators.supply import SUPPLY_COLUMNS, with_station_supply
from voltfare.plans.network import Network, validate_inputs
from voltfare.session import run_together
from voltfare.sources.scratch import materialize, materialize_counting

ZONE_COLUMNS = (
    "num",
    "fast_count",
    "slow_count",
    "area",
    "lon",
    "la",
    "cbd",
    "dynamic_pricing",
)


@dataclass(frozen=True)
class FeaturePanel:
    """Features and targets for every zone-hour, plus the lookup tables used to build them.

    Each zone's last row is included, with null targets. ``activity`` has the same rows with only per-row metrics.
    """

    rows: DataFrame
    activity: DataFrame
    zones: DataFrame
    profile: DataFrame
    scope: tuple[str, ...]


def impute_measures(
    hourly: DataFrame,
    network: Network,
    settings: Settings = Settings(),
    medians_of: Sequence[str] = (),
) -> DataFrame:
    """Impute nulls in the measures present in ``hourly``: forward/backward fill, then neighbours, then the median.

    ``medians_of`` lists additional columns whose ``<column>_median`` is computed in the same passes. Each fallback
    step skips measures that have no remaining nulls.
    """
    edges, scope = network.edges, network.scope
    measures = [name for name in MEASURES if name in hourly.columns]
    impute_from_neighbors = (
        cascade_from_neighbors
        if settings.features.cascade_fill
        else impute.fill_from_neighbors
    )
    filled = impute.fill_forward_backward(hourly, measures, scope)
    rows, _, null_counts = materialize_counting(
        filled, "hourly", *map(isnull, measures)
    )
    if incomplete_measures := [
        name for name, null_count in zip(measures, null_counts) if null_count
    ]:
        rows = impute_from_neighbors(rows, edges, incomplete_measures, scope)
        incomplete_measures = impute.measures_with_nulls(rows, incomplete_measures)
    if not incomplete_measures and not medians_of:
        return rows
    return impute.fill_from_medians(
        impute.with_medians(rows, [*incomplete_measures, *medians_of], scope),
        incomplete_measures,
    )


def build_zone_load(
    network: Network,
    settings: Settings = Settings(),
    measures: Sequence[str] = (VOLUME.measure, DURATION.measure),
) -> DataFrame:
    """Return zone-hours with imputed ``measures``, imputed capacity and utilization.

    Pricing needs only the default measures; with those, the other feeds' values are never read.
    """
    validate_inputs(network, "hourly", "edges")
    hourly = network.hourly.select(*network.scope, *ZONE_HOUR, *measures)
    hourly = features.with_zone_columns(
        hourly, network.zones, ["pile_count"], network.scope
    )
    imputed = impute_measures(hourly, network, settings, medians_of=["pile_count"])
    return features.with_utilization(features.impute_capacity(imputed))


def zone_activity(network: Network, settings: Settings = Settings()) -> DataFrame:
    """Return zone-hours with all four measures, utilization, queueing and revenue."""
    return with_queueing_and_revenue(
        build_zone_load(network, settings, MEASURES), settings
    )


def label(zone_hours: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each zone-hour with the next row's energy and utilization, dropping each zone's last row."""
    return features.labelled(features.with_targets(zone_hours, scope))


def describe_zones(network: Network, settings: Settings = Settings()) -> DataFrame:
    """Enrich the zone lookup table with station supply and spatial clusters."""
    zones, scope = network.zones, network.scope
    zone_supply, zone_clusters = run_together(
        network.spark,
        [
            partial(with_station_supply, zones, network.stations, scope),
            partial(with_clusters, zones, settings.clustering, scope),
        ],
    )
    return materialize(
        features.with_zone_columns(
            zone_supply, zone_clusters, ["spatial_cluster"], scope
        ),
        "zones",
    )


def with_context_features(
    zone_hours: DataFrame,
    zones: DataFrame,
    profile: DataFrame,
    settings: Settings,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add zone attributes, capacity shares, calendar features and the hour-of-week session profile."""
    rows = features.with_zone_columns(
        zone_hours, zones, [*ZONE_COLUMNS, *SUPPLY_COLUMNS, "spatial_cluster"], scope
    )
    rows = features.with_calendar(
        features.with_capacity_shares(rows), settings.features
    )
    return sessions.with_profile(rows, profile, scope)


def build_panel(network: Network, settings: Settings = Settings()) -> FeaturePanel:
    """Prepare readings, zones and sessions concurrently, and join them into a feature panel.

    The wide zone and calendar columns are added last to keep rows narrow in the earlier shuffles. Queueing and
    revenue are recomputed afterwards, which is cheaper than shuffling them.
    """
    validate_inputs(network, "hourly", "edges", "stations", "session_log")
    scope = network.scope
    activity, zones, profile = run_together(
        network.spark,
        [
            partial(zone_activity, network, settings),
            partial(describe_zones, network, settings),
            lambda: materialize(
                sessions.profile_of_log(network.session_log, settings.features),
                "profile",
            ),
        ],
    )
    rows = features.with_targets(
        graph.with_neighbor_means(activity, network.edges, scope=scope), scope
    )
    rows = with_queueing_and_revenue(rows, settings)
    weekly_profile = sessions.complete_week(profile, activity, scope)
    return FeaturePanel(
        with_context_features(rows, zones, weekly_profile, settings, scope),
        activity,
        zones,
        weekly_profile,
        scope,
    )


def with_queueing_and_revenue(zone_hours: DataFrame, settings: Settings) -> DataFrame:
    """Add queueing and revenue columns derived from each row's own load."""
    return features.with_revenue(
        features.with_queueing(zone_hours, settings.features), settings.policy
    )
