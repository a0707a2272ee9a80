"""Validate the reading feeds before a run."""

from pyspark.sql import DataFrame

from voltfare.feeds import FEEDS
from voltfare.operators import quality, resample
from voltfare.plans.network import FeedNetwork


def validate_readings(network: FeedNetwork, output: str) -> DataFrame:
    """Validate feed schemas, write readings without a timestamp to ``quarantine``, and return invalid row counts."""
    readings = network.readings(*FEEDS).drop(*(feed.value_column for feed in FEEDS))
    readings.join(network.times, "tick", "anti").write.mode("overwrite").parquet(
        f"{output}/quarantine"
    )
    return quality.reading_counts(
        resample.with_times(readings, network.times), network.zones
    )
