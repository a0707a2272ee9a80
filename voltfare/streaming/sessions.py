"""Incrementally update the weekly session profile as raw session log rows arrive."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import DataStreamWriter

from voltfare.functions.clock import start_of_week
from voltfare.operators import sessions
from voltfare.sources.scratch import cached
from voltfare.sources.store import MergedTable, UpsertTable
from voltfare.sources.tables import stream_table
from voltfare.streaming.job import StreamJob

_HOURLY_TOTALS_SCHEMA = "hour_start timestamp_ntz, sessions bigint, energy_kwh double, duration_hours double"
_PROFILE_SCHEMA = (
    "dayofweek int, hour int, profile_sessions double, profile_energy_kwh double, "
    "profile_duration_hours double, profile_unique_stations double, active_hours bigint"
)


class _StationHours(MergedTable):
    def combine(self, df: DataFrame) -> DataFrame:
        """Sum the session metrics by station and hour."""
        return df.groupBy("hour_start", "station_code").agg(*sessions.sum_metrics())


class SessionProfile(StreamJob):
    """Streaming job that maintains the weekly session profile.

    Totals are stored per station and hour, so a station that appears in several batches for the same hour is counted
    once. Each batch recomputes the totals for its affected hours, and the profile is averaged from the hourly totals.
    """

    @cached_property
    def _station_hours(self) -> MergedTable:
        return _StationHours(
            self.spark,
            f"{self.folder}/station_hours",
            f"station_code string, {_HOURLY_TOTALS_SCHEMA}",
            _week_start(),
        )

    @cached_property
    def _hours(self) -> UpsertTable:
        return UpsertTable(
            self.spark,
            f"{self.folder}/hours",
            f"{_HOURLY_TOTALS_SCHEMA}, unique_stations bigint",
            ["hour_start"],
        )

    @cached_property
    def _profile(self) -> UpsertTable:
        return UpsertTable(
            self.spark, f"{self.folder}/profile", _PROFILE_SCHEMA, sessions.SLOT_KEYS
        )

    def writers(self) -> dict[str, DataStreamWriter]:
        raw_sessions = stream_table(
            self.spark, self.network.folder, "charge_sessions", self.files_per_batch
        )
        return {
            "profile": sessions.clean_sessions(
                raw_sessions, self.settings.features
            ).writeStream.foreachBatch(self._merge)
        }

    def current(self) -> DataFrame:
        """Return the current profile, including the number of calendar hours averaged for each slot."""
        return self._profile.current()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            sessions.station_hours(batch_df, self.settings.features)
        ) as changes:
            affected_weeks = self._station_hours.merge(changes, [str(batch_id)])
            # Safe to broadcast: the number of distinct hours is bounded by the date range.
            affected_df = self._station_hours.read(
                affected_weeks, broadcast(changes.select("hour_start").distinct())
            )
            self._hours.revise(sessions.hourly_totals(affected_df), batch_id)
        self._profile.revise(sessions.weekly_profile(self._hours.current()), batch_id)


def _week_start() -> Column:
    return start_of_week(col("hour_start"))
