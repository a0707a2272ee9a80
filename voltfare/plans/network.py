"""Input tables for a run, read from live feeds or district CSV exports."""

from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from voltfare.feeds import FEEDS, MEASURES, ZONE_HOUR, Feed
from voltfare.operators import graph, resample
from voltfare.operators.exports import FOLDER_KEYS, ExportFolders
from voltfare.operators.joins import broadcast_if_small
from voltfare.session import run_together
from voltfare.sources.scratch import materialize
from voltfare.sources.tables import read_readings, read_table


class Network(Protocol):
    """The inputs required to build the feature table, independent of the data source."""

    spark: SparkSession
    scope: tuple[str, ...]
    hourly: DataFrame
    zones: DataFrame
    edges: DataFrame
    stations: DataFrame
    session_log: DataFrame


def validate_inputs(network: Network, *names: str) -> None:
    """Open the named inputs concurrently to fail fast on a missing table or column."""
    run_together(network.spark, [partial(getattr, network, name) for name in names])


class FeedNetwork:
    """A single network whose feeds and lookup tables are read lazily from a folder of Parquet tables.

    ``zone_hours`` is an optional precomputed table of hourly measures that avoids resampling the feeds.
    """

    scope: tuple[str, ...] = ()

    def __init__(
        self, spark: SparkSession, folder: str, zone_hours: DataFrame | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        if zone_hours is not None:
            self.hourly = zone_hours.select(*ZONE_HOUR, *MEASURES)

    @cached_property
    def times(self) -> DataFrame:
        """The tick-to-timestamp lookup. Its size depends only on the date range, at 105,000 rows per year."""
        return broadcast_if_small(resample.tick_times(self._table("tick_clock")))

    @cached_property
    def hourly(self) -> DataFrame:
        """The four measures for each zone-hour, before imputation."""
        return resample.hourly_measures(self.dated_readings(*FEEDS))

    @cached_property
    def zones(self) -> DataFrame:
        """The zone lookup table."""
        return self._table("zones")

    @cached_property
    def edges(self) -> DataFrame:
        """The weighted adjacency between zones listed in ``zones``."""
        return graph.edges_between_listed_zones(
            self._table("zone_adjacency"), self.zones
        )

    @cached_property
    def distances(self) -> DataFrame:
        """The road distances between zones listed in ``zones``."""
        return graph.edges_between_listed_zones(
            self._table("zone_distances"), self.zones
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The public list of charging stations."""
        return self._table("stations")

    @cached_property
    def session_log(self) -> DataFrame:
        """The raw text log of charging sessions."""
        return self._table("charge_sessions")

    def readings(self, *feeds: Feed) -> DataFrame:
        """Return all readings from the given feeds."""
        return read_readings(self.spark, self.folder, feeds)

    def dated_readings(self, *feeds: Feed) -> DataFrame:
        """Return the given feeds' readings that have a timestamp."""
        return resample.dated(self.readings(*feeds), self.times)

    def hourly_of(self, feed: Feed) -> DataFrame:
        """Return one feed's hourly measure for the zone-hours in which it has readings."""
        return resample.hourly_measures(self.dated_readings(feed), [feed])

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)


class DistrictNetworks:
    """One network per district CSV folder, all processed in the same Spark jobs.

    Imputation, station supply, clusters, the holdout split and metrics are per district. The session profile and
    forecasters are shared, because a district's few hundred zone-hours are too few to train on alone.
    """

    scope: tuple[str, ...] = FOLDER_KEYS

    def __init__(self, folders: ExportFolders, session_log: DataFrame) -> None:
        self.spark = session_log.sparkSession
        self.session_log = session_log
        self.zones = folders.zones
        tables = {
            "hourly": folders.hourly(),
            "edges": folders.edges(),
            "stations": folders.stations(),
        }
        self.hourly, self.edges, self.stations = run_together(
            self.spark,
            [partial(materialize, table, name) for name, table in tables.items()],
        )
