"""Simulate tariff scenarios under an assumed demand response and compute their headline metrics."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, greatest, lit, when

from voltfare.config import MAX_UTILIZATION, DemandResponse, TariffPolicy
from voltfare.functions.numeric import clip, coalesce_zero, percent_change
from voltfare.operators.categories import explode_categories, with_all_categories
from voltfare.operators.pricing import DISCOUNT, SURGE, TARIFF, has_signal, with_tariff

PROJECTED_COLUMNS = (
    "simulated_volume_kwh",
    "simulated_utilization_rate",
    "flat_revenue_rupee",
    "dynamic_revenue_rupee",
    "baseline_waiting_proxy",
    "dynamic_waiting_proxy",
)
# Minimum denominator for headline metrics, to avoid division by zero.
EPSILON = 1e-9
ELASTICITIES = MappingProxyType({"low": -0.1, "medium": -0.28, "high": -0.7})
SURGE_THRESHOLDS = (0.7, 0.8, 0.9)
DISCOUNT_THRESHOLDS = (0.2, 0.3, 0.4)


def simulate_demand_response(
    tariffs: DataFrame,
    policy: TariffPolicy = TariffPolicy(),
    response: DemandResponse = DemandResponse(),
) -> DataFrame:
    """Add each priced row's simulated energy, utilization, revenue and waiting proxy after demand response.

    The simulation uses forecast demand, never actuals, and treats each row independently.
    """
    energy = col("predicted_volume_kwh")
    utilization = col("predicted_utilization_rate")
    price_change = (col(TARIFF) - policy.flat_tariff) / policy.flat_tariff
    elasticity_factor = clip(
        1 + response.elasticity * price_change,
        response.min_demand_factor,
        response.max_demand_factor,
    )
    discount_boost = when(has_signal(DISCOUNT), response.discount_boost).otherwise(0.0)
    demand_factor = col("demand_factor")
    utilization_factor = (
        response.fixed_utilization_share
        + response.responsive_utilization_share * demand_factor
    )

    def compute_waiting_proxy(utilization_rate: Column) -> Column:
        return response.waiting_scale * clip(
            utilization_rate - response.waiting_knee, 0
        )

    simulated = tariffs.withColumn(
        "demand_factor", elasticity_factor + discount_boost
    ).withColumns(
        {
            "simulated_volume_kwh": energy * demand_factor,
            "simulated_utilization_rate": clip(
                utilization * utilization_factor, 0, MAX_UTILIZATION
            ),
        }
    )
    return simulated.drop("demand_factor").withColumns(
        {
            "flat_revenue_rupee": energy * policy.flat_tariff,
            "dynamic_revenue_rupee": col("simulated_volume_kwh") * col(TARIFF),
            "baseline_waiting_proxy": compute_waiting_proxy(utilization),
            "dynamic_waiting_proxy": compute_waiting_proxy(
                col("simulated_utilization_rate")
            ),
        }
    )


def scenario_totals(policy: TariffPolicy = TariffPolicy()) -> list[Column]:
    """Return the aggregate expressions over simulated rows that ``headline_metrics`` requires.

    Unlike the pricing signals, peak and off-peak use inclusive thresholds.
    """
    utilization = col("predicted_utilization_rate")
    is_peak = utilization >= policy.surge_threshold
    is_off_peak = utilization <= policy.discount_threshold
    return [
        F.sum("flat_revenue_rupee").alias("revenue_before"),
        F.sum("dynamic_revenue_rupee").alias("revenue_after"),
        avg(when(is_peak, utilization)).alias("peak_before"),
        avg(when(is_peak, col("simulated_utilization_rate"))).alias("peak_after"),
        F.sum(when(is_off_peak, col("predicted_volume_kwh"))).alias("off_peak_before"),
        F.sum(when(is_off_peak, col("simulated_volume_kwh"))).alias("off_peak_after"),
        avg("baseline_waiting_proxy").alias("waiting_before"),
        avg("dynamic_waiting_proxy").alias("waiting_after"),
        F.sum("simulated_volume_kwh").alias("energy_after"),
    ]


def headline_metrics() -> list[Column]:
    """Return the five metrics comparing dynamic and flat tariffs, computed from a row of ``scenario_totals``."""

    def total_or_zero(name: str) -> Column:
        return coalesce_zero(col(name))

    def safe_divisor(name: str) -> Column:
        return greatest(name, lit(EPSILON))

    def percent_reduction(name: str) -> Column:
        return (
            100
            * (total_or_zero(f"{name}_before") - total_or_zero(f"{name}_after"))
            / safe_divisor(f"{name}_before")
        )

    return [
        percent_change(
            total_or_zero("revenue_after"), total_or_zero("revenue_before")
        ).alias("revenue_gain_pct"),
        percent_reduction("peak").alias("stabilization_pct"),
        percent_change(
            total_or_zero("off_peak_after"), safe_divisor("off_peak_before")
        ).alias("off_peak_uplift_pct"),
        percent_reduction("waiting").alias("waiting_reduction_pct"),
        (total_or_zero("revenue_after") / safe_divisor("energy_after")).alias(
            "pricing_efficiency"
        ),
    ]


def signal_counts() -> list[Column]:
    """Return aggregate expressions for ``surge_hours`` and ``discount_hours``."""
    return [
        count_if(has_signal(SURGE)).alias("surge_hours"),
        count_if(has_signal(DISCOUNT)).alias("discount_hours"),
    ]


def elasticity_sensitivity(
    tariffs: DataFrame,
    elasticities: Mapping[str, float] = ELASTICITIES,
    policy: TariffPolicy = TariffPolicy(),
    response: DemandResponse = DemandResponse(),
) -> DataFrame:
    """Compute the headline metrics for each named elasticity in a single pass over the tariffs."""
    scenarios = [
        {"scenario": name, "elasticity": value} for name, value in elasticities.items()
    ]
    exploded = tariffs.select("*", explode_categories(scenarios))
    simulated = simulate_demand_response(
        exploded, policy, replace(response, elasticity=col("elasticity"))
    )
    totals = simulated.groupBy("scenario").agg(*scenario_totals(policy))
    return with_all_categories(totals, scenarios, ["scenario"]).select(
        "scenario", "elasticity", *headline_metrics()
    )


def threshold_sweep(
    forecasts: DataFrame,
    surge_thresholds: Sequence[float] = SURGE_THRESHOLDS,
    discount_thresholds: Sequence[float] = DISCOUNT_THRESHOLDS,
    policy: TariffPolicy = TariffPolicy(),
    response: DemandResponse = DemandResponse(),
) -> DataFrame:
    """Compute signal counts and headline metrics for each threshold pair in a single pass over the forecasts."""
    policies = [
        {
            "policy": f"s{100 * surge:g}_d{100 * discount:g}",
            "surge_threshold": surge,
            "discount_threshold": discount,
        }
        for surge, discount in product(surge_thresholds, discount_thresholds)
    ]
    row_policy = replace(
        policy,
        surge_threshold=col("surge_threshold"),
        discount_threshold=col("discount_threshold"),
    )
    simulated = simulate_demand_response(
        with_tariff(forecasts.select("*", explode_categories(policies)), row_policy),
        row_policy,
        response,
    )
    totals = simulated.groupBy("policy").agg(
        *signal_counts(), *scenario_totals(row_policy)
    )
    count_columns = ["surge_hours", "discount_hours"]
    return with_all_categories(
        totals, policies, ["policy"], zeros=count_columns
    ).select(
        "policy",
        "surge_threshold",
        "discount_threshold",
        *count_columns,
        *headline_metrics(),
    )
