"""Definitions of a charging network's four reading feeds and the hourly measure aggregated from each."""

from dataclasses import dataclass

# Key columns of every hourly table: the zone and the wall-clock start of the hour.
ZONE_HOUR = ("grid", "hour_start")


@dataclass(frozen=True)
class Feed:
    """A reading feed. Metered feeds have several meters per zone and are summed per hour; the others are averaged."""

    name: str
    value_column: str
    measure: str
    metered: bool

    @property
    def table(self) -> str:
        """Name of the feed's input table."""
        return f"{self.name}_readings"


VOLUME = Feed("volume", "volume_kwh", "volume_kwh", metered=True)
DURATION = Feed("duration", "charging_hours", "charging_duration_hours", metered=True)
OCCUPANCY = Feed("occupancy", "busy_piles", "busy_piles", metered=False)
PRICE = Feed("price", "price_multiplier", "historical_price_multiplier", metered=False)

FEEDS = (VOLUME, DURATION, OCCUPANCY, PRICE)
MEASURES = tuple(feed.measure for feed in FEEDS)
