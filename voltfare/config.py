"""Run configuration and default values."""

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from typing import Any, Literal, Self

from pyspark.sql import Column

# Passing a Column allows per-row values, so a parameter sweep needs only one pass.
Parameter = float | Column
HoldoutOrder = Literal["zone", "time"]

SEED = 42
# Utilization can exceed 1 when a zone underreports its charging pile count.
MAX_UTILIZATION = 1.5
# A reading is on time if it arrives within this many minutes of the start of its hour.
ON_TIME_MINUTES = 65


@dataclass(frozen=True)
class TariffPolicy:
    """Parameters that map forecast utilization to a price in rupees per kWh."""

    flat_tariff: float = 15.0
    surge_threshold: Parameter = 0.8
    discount_threshold: Parameter = 0.3
    min_multiplier: float = 0.85
    max_multiplier: float = 1.45
    surge_slope: float = 0.75
    congestion_weight: float = 0.28
    discount_depth: float = 0.12
    congestion_steepness: float = 12.0

    def __post_init__(self) -> None:
        if self.flat_tariff <= 0:
            raise ValueError("flat_tariff must be above 0")
        if self.min_multiplier > self.max_multiplier:
            raise ValueError("min_multiplier must not exceed max_multiplier")
        has_column_threshold = isinstance(self.surge_threshold, Column) or isinstance(
            self.discount_threshold, Column
        )
        if (
            not has_column_threshold
            and not 0 < self.discount_threshold <= self.surge_threshold
        ):
            raise ValueError(
                "thresholds must satisfy 0 < discount_threshold <= surge_threshold"
            )


@dataclass(frozen=True)
class DemandResponse:
    """Parameters that model customer response to a tariff. These are assumptions, not measurements."""

    elasticity: Parameter = -0.28
    min_demand_factor: float = 0.72
    max_demand_factor: float = 1.22
    discount_boost: float = 0.18
    fixed_utilization_share: float = 0.72
    responsive_utilization_share: float = 0.28
    waiting_knee: float = 0.85
    waiting_scale: float = 60.0


@dataclass(frozen=True)
class FeatureRules:
    """Feature engineering settings for readings and sessions."""

    queue_knee: float = 0.85
    queue_weight: float = 0.25
    peak_hours: tuple[int, ...] = (8, 9, 10, 17, 18, 19, 20, 21)
    max_session_hours: float = 48.0
    profile_time_zone: str = "UTC"
    cascade_fill: bool = False


@dataclass(frozen=True)
class Clustering:
    """K-means settings for clustering zone centres. The best of ``starts`` initializations is kept."""

    clusters: int = 8
    starts: int = 10
    max_iterations: int = 300
    seed: int = SEED


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees with squared error loss. A tree of depth d has up to 2^d leaves."""

    trees: int = 260
    learning_rate: float = 0.055
    depth: int = 6
    feature_fraction: float = 0.9
    min_leaf_rows: int = 20
    bins: int = 64
    seed: int = SEED


# A lightweight alternative to the default forecaster.
FALLBACK_BOOSTING = Boosting(
    trees=220, learning_rate=0.06, depth=5, feature_fraction=1.0
)


@dataclass(frozen=True)
class Holdout:
    """Train/test split settings. The last ``share`` of the rows, ordered by zone or by time, is held out."""

    share: float = 0.2
    order: HoldoutOrder = "zone"

    def __post_init__(self) -> None:
        if not 0 < self.share < 1:
            raise ValueError("share must lie between 0 and 1")
        if self.order not in ("zone", "time"):
            raise ValueError("order must be 'zone' or 'time'")


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a tariff run."""

    policy: TariffPolicy = TariffPolicy()
    response: DemandResponse = DemandResponse()
    features: FeatureRules = FeatureRules()
    clustering: Clustering = Clustering()
    boosting: Boosting = Boosting()
    holdout: Holdout = Holdout()

    def updated(self, overrides: Mapping[str, Mapping[str, Any]]) -> Self:
        """Return a copy with overrides applied, such as ``{"policy": {"flat_tariff": 18.0}}``."""
        valid_keys = {
            (section.name, field.name)
            for section in fields(self)
            for field in fields(getattr(self, section.name))
        }
        if unknown_keys := [
            f"{section}.{name}"
            for section in overrides
            for name in overrides[section]
            if (section, name) not in valid_keys
        ]:
            raise ValueError(f"there is no setting {', '.join(unknown_keys)}")
        return replace(
            self,
            **{
                section: replace(getattr(self, section), **values)
                for section, values in overrides.items()
            },
        )
