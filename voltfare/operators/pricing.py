"""Convert utilization forecasts into bounded surge or discount tariffs. Each row is priced independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit, when

from voltfare.config import TariffPolicy
from voltfare.functions.clock import hours
from voltfare.functions.numeric import clip

DISCOUNT, BASELINE, SURGE = SIGNALS = ("DISCOUNT", "BASELINE", "SURGE")
TARIFF = "dynamic_tariff_rupee_per_kwh"


def congestion_probability(
    utilization: Column, policy: TariffPolicy = TariffPolicy()
) -> Column:
    """Return the congestion probability from a fixed logistic curve that equals 0.5 at the surge threshold."""
    return 1 / (
        1 + exp(-policy.congestion_steepness * (utilization - policy.surge_threshold))
    )


def pricing_signal(
    utilization: Column, policy: TariffPolicy = TariffPolicy()
) -> Column:
    """Classify utilization as 'SURGE', 'DISCOUNT' or 'BASELINE'. Thresholds are exclusive; null maps to 'BASELINE'."""
    return _by_utilization_band(
        utilization,
        policy,
        surge=lit(SURGE),
        discount=lit(DISCOUNT),
        baseline=lit(BASELINE),
    )


def tariff_multiplier(
    utilization: Column, policy: TariffPolicy = TariffPolicy()
) -> Column:
    """Return the multiplier applied to the flat tariff. It is non-decreasing in utilization."""
    excess = utilization - policy.surge_threshold
    shortfall = policy.discount_threshold - utilization
    multiplier = _by_utilization_band(
        utilization,
        policy,
        surge=1
        + policy.surge_slope * excess
        + policy.congestion_weight * congestion_probability(utilization, policy),
        discount=1 - policy.discount_depth * shortfall / policy.discount_threshold,
        baseline=lit(1.0),
    )
    return clip(multiplier, policy.min_multiplier, policy.max_multiplier)


def tariff(utilization: Column, policy: TariffPolicy = TariffPolicy()) -> Column:
    """Return the dynamic tariff in rupees per kWh."""
    return policy.flat_tariff * tariff_multiplier(utilization, policy)


def priced_hour() -> Column:
    """Return the hour in which a row's tariff applies: one hour after ``hour_start``."""
    return col("hour_start") + hours(1)


def has_signal(signal: str) -> Column:
    """Return a predicate matching rows with the given pricing signal."""
    return col("pricing_signal") == signal


def with_tariff(
    df: DataFrame,
    policy: TariffPolicy = TariffPolicy(),
    utilization: str = "predicted_utilization_rate",
) -> DataFrame:
    """Add the congestion probability, multiplier, signal and tariff derived from a utilization column."""
    priced = df.withColumns(
        {
            "congestion_probability": congestion_probability(col(utilization), policy),
            "tariff_multiplier": tariff_multiplier(col(utilization), policy),
            "pricing_signal": pricing_signal(col(utilization), policy),
        }
    )
    return priced.withColumn(TARIFF, policy.flat_tariff * col("tariff_multiplier"))


def price(forecasts: DataFrame, policy: TariffPolicy = TariffPolicy()) -> DataFrame:
    """Add the tariff and the expected revenue from the forecast energy under dynamic and flat pricing."""
    energy = col("predicted_volume_kwh")
    return with_tariff(forecasts, policy).withColumns(
        {
            "expected_dynamic_revenue_rupee": energy * col(TARIFF),
            "expected_flat_revenue_rupee": energy * policy.flat_tariff,
        }
    )


def _by_utilization_band(
    utilization: Column,
    policy: TariffPolicy,
    surge: Column,
    discount: Column,
    baseline: Column,
) -> Column:
    return (
        when(utilization > policy.surge_threshold, surge)
        .when(utilization < policy.discount_threshold, discount)
        .otherwise(baseline)
    )
