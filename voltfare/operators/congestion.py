"""Congestion hotspots, sustained-congestion alerts and targets for redirecting demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    greatest,
    least,
    struct,
    when,
)

from voltfare.config import TariffPolicy
from voltfare.feeds import ZONE_HOUR
from voltfare.operators import graph
from voltfare.operators.components import component_roots
from voltfare.operators.pricing import DISCOUNT, SURGE, TARIFF, has_signal
from voltfare.operators.stretches import group_consecutive_hours
from voltfare.sources.scratch import materialize

MIN_ALERT_HOURS = 3


def hotspots(tariffs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the connected components of surge-priced zones per hour, each identified by its lowest ``grid``."""
    surges = tariffs.filter(has_signal(SURGE)).select(
        *ZONE_HOUR, "predicted_volume_kwh", "predicted_utilization_rate"
    )
    surges = materialize(surges, "surges")
    endpoints = [
        least("node_id", "to_grid").alias("node_id"),
        greatest("node_id", "to_grid").alias("to_grid"),
    ]
    canonical_edges = graph.links(edges).select(*endpoints).distinct()
    links = graph.send_to_neighbors(surges.select(*ZONE_HOUR), canonical_edges).join(
        surges, list(ZONE_HOUR), "semi"
    )
    roots = component_roots(
        links.withColumnsRenamed({"grid": "high", "node_id": "low"}), ["hour_start"]
    )

    members = surges.join(
        roots.withColumnRenamed("node", "grid"), list(ZONE_HOUR), "left"
    )
    return members.groupBy(
        "hour_start", coalesce("root", "grid").alias("hotspot_grid")
    ).agg(
        count("*").alias("zone_count"),
        F.sum("predicted_volume_kwh").alias("predicted_volume_kwh"),
        F.max("predicted_utilization_rate").alias("peak_utilization"),
    )


def redirect_targets(tariffs: DataFrame, distances: DataFrame) -> DataFrame:
    """For each surge-priced zone-hour, find the nearest zone discounted that hour and its own next discounted hour."""
    # Sort descending: a frame ending at the current row takes linear time; one starting there is recomputed per row.
    lookahead = (
        Window.partitionBy("grid")
        .orderBy(desc("hour_start"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    next_discount = F.min(when(has_signal(DISCOUNT), col("hour_start"))).over(lookahead)
    signals = tariffs.filter(has_signal(SURGE) | has_signal(DISCOUNT))
    signals = signals.select(
        *ZONE_HOUR, "pricing_signal", TARIFF, next_discount.alias("next_discount_hour")
    )
    signals = materialize(signals, "signals")

    surges = signals.filter(has_signal(SURGE))
    discounts = signals.filter(has_signal(DISCOUNT)).select(
        *ZONE_HOUR, col(TARIFF).alias("tariff")
    )
    candidates = graph.send_to_neighbors(
        discounts, graph.reverse_edges(graph.usable_routes(distances))
    )
    candidates = candidates.join(surges, list(ZONE_HOUR), "semi")
    nearest = candidates.groupBy(*ZONE_HOUR).agg(
        F.min(struct("distance_km", "node_id", "tariff")).alias("offer")
    )
    return surges.join(nearest, list(ZONE_HOUR), "left").select(
        *ZONE_HOUR,
        col("offer.node_id").alias("redirect_grid"),
        col("offer.distance_km").alias("distance_km"),
        (col(TARIFF) - col("offer.tariff")).alias("saving_rupee_per_kwh"),
        "next_discount_hour",
    )


def alerts(
    zone_hours: DataFrame,
    policy: TariffPolicy = TariffPolicy(),
    min_hours: int = MIN_ALERT_HOURS,
) -> DataFrame:
    """Return the periods in which a zone exceeds the surge threshold for at least ``min_hours`` consecutive hours."""
    periods = group_consecutive_hours(
        zone_hours.filter(col("utilization_rate") > policy.surge_threshold), ["grid"]
    ).agg(
        F.min("hour_start").alias("first_hour"),
        F.max("hour_start").alias("last_hour"),
        count("*").alias("congested_hours"),
        F.max("utilization_rate").alias("peak_utilization"),
    )
    return periods.filter(col("congested_hours") >= min_hours).drop("stretch")
