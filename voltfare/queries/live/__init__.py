"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Settings
from voltfare.plans.network import FeedNetwork
from voltfare.sources.scratch import new_scratch_path
from voltfare.streaming.sessions import SessionProfile


def stream_session_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Update the weekly session profile from the session log stream and return it."""
    return SessionProfile(
        FeedNetwork(spark, folder), new_scratch_path(spark, "session-profile")
    ).run()
