"""Queries over the charging session log."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.operators import sessions, sketches
from voltfare.plans.network import FeedNetwork


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return UTC timestamps, energy and clamped duration for sessions with parseable start and end times."""
    return sessions.clean_sessions(FeedNetwork(spark, folder).session_log)


def session_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session count, energy, connected hours and active stations per UTC hour."""
    return sessions.hourly_totals(sessions.station_hours(clean_sessions(spark, folder)))


def session_weekly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return typical session activity by weekday and hour."""
    return sessions.profile_of_log(FeedNetwork(spark, folder).session_log)


def approx_active_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of stations and session IDs per day, per week and overall."""
    return sketches.active_stations(clean_sessions(spark, folder))
