"""Parsing of district export folders of wide CSV files from a table of raw lines.

The input has one row per line: ``folder_id, file_name, line_no, line_text``. The zone columns and their order vary
by file, so Spark's CSV reader would need a separate read for each. Instead, headers are treated as data and joined
to their lines, so a single query plan handles any number of folders and files of any length.

Empty lines are ignored. A file's first non-empty line is its header, and the rest are data lines. Cells are
comma-separated and never quoted, and surrounding spaces are ignored. For duplicate column names or zones, the
leftmost column is used.
"""

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    collect_list,
    get,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
)

from voltfare.feeds import FEEDS
from voltfare.functions.clock import start_of_hour, make_local_timestamp
from voltfare.functions.numeric import coalesce_zero
from voltfare.functions.parsing import (
    parse_count,
    parse_integer,
    parse_number,
    pushdown_barrier,
)
from voltfare.operators import graph, resample
from voltfare.operators.joins import (
    fits_broadcast,
    salted_join,
    spread,
    repartition_for_parallelism,
)
from voltfare.operators.ranking import with_position
from voltfare.sources.scratch import materialize

FOLDER_KEYS = ("folder_id",)
FILE_KEYS = ("folder_id", "file_name")

ZONE_FILE = "information.csv"
TIME_FILE = "time.csv"
STATION_FILE = "stations.csv"
ADJACENCY_FILE = "adj.csv"
DISTANCE_FILE = "distance.csv"
MEASURE_FILES = tuple(f"{feed.name}.csv" for feed in FEEDS)
MATRIX_FILES = (ADJACENCY_FILE, DISTANCE_FILE)
ALL_FILES = (ZONE_FILE, TIME_FILE, *MEASURE_FILES, STATION_FILE, *MATRIX_FILES)

TICK_HEADER = "timestamp"
MATRIX_ID_HEADER = "node_id"
# Maps each CSV header to its output column name and parser.
ZONE_HEADERS = {
    "num": ("num", parse_integer),
    "count": ("pile_count", parse_number),
    "fast_count": ("fast_count", parse_count),
    "slow_count": ("slow_count", parse_count),
    "area": ("area", parse_number),
    "lon": ("lon", parse_number),
    "la": ("la", parse_number),
    "CBD": ("cbd", parse_count),
    "dynamic_pricing": ("dynamic_pricing", parse_count),
}
STATION_HEADERS = {
    "latitude": ("latitude", parse_number),
    "longitude": ("longitude", parse_number),
    "fast": ("fast", parse_count),
    "slow": ("slow", parse_count),
    "count": ("pile_count", parse_count),
}


class ExportFolders:
    """Typed views of the folders in a table of lines. ``files`` limits parsing to the files that a job needs."""

    def __init__(self, lines: DataFrame, files: Sequence[str] = ALL_FILES) -> None:
        self._lines = lines.filter(
            col("file_name").isin(*files) & (col("line_text") != "")
        )

    @cached_property
    def headers(self) -> DataFrame:
        """One row per file, with its ``header`` cells and each column's zone in ``grids`` (null if it has none)."""
        first_lines = self._lines.groupBy(*FILE_KEYS).agg(
            F.min("line_no").alias("header_line_no"),
            transform(
                split(min_by("line_text", "line_no"), ","), lambda cell: trim(cell)
            ).alias("header"),
        )
        id_index = greatest(
            array_position("header", MATRIX_ID_HEADER) - 1, lit(0)
        ).cast("int")
        grids = transform(
            "header",
            lambda cell, i: when(~col("id_index").eqNullSafe(i), parse_integer(cell)),
        )
        deduplicated_grids = transform(
            "named", lambda grid, i: when(array_position("named", grid) == i + 1, grid)
        )
        parsed_headers = (
            first_lines.withColumn(
                "id_index", when(col("file_name").isin(*MATRIX_FILES), id_index)
            )
            .withColumn("named", grids)
            .withColumn("grids", deduplicated_grids)
        )
        return materialize(parsed_headers.drop("named"), "headers")

    def where_header(self, condition: Column) -> Self:
        """Return a copy restricted to the files whose row in ``headers`` satisfies the condition."""
        filtered = type(self)(self._lines)
        filtered.headers = self.headers.filter(condition)
        return filtered

    def only(self, folders: DataFrame) -> Self:
        """Return a copy restricted to the folders that have a row in ``folders``."""
        filtered = type(self)(self._lines)
        filtered.headers = materialize(
            self.headers.join(folders, list(FOLDER_KEYS), "semi"), "headers"
        )
        return filtered

    def data_lines(self, *files: str) -> DataFrame:
        """Return the data lines of the given files, split into ``cells`` and joined to their headers."""
        return self._under_headers(repartition_for_parallelism(self._lines), files)

    @cached_property
    def zones(self) -> DataFrame:
        """Each folder's zones, deduplicated by keeping the first line. ``line_no`` gives the district's zone order."""
        lines = (
            self.data_lines(ZONE_FILE)
            .withColumn("grid", parse_integer(_cell("grid")))
            .dropna(subset=["grid"])
        )
        attributes = struct("line_no", *_typed_cells(ZONE_HEADERS))
        deduplicated = lines.groupBy(*FOLDER_KEYS, "grid").agg(
            min_by(attributes, "line_no").alias("zone")
        )
        return materialize(
            deduplicated.select(*FOLDER_KEYS, "grid", "zone.*"), "listed-zones"
        )

    def stations(self) -> DataFrame:
        """Return the charging stations. ``station_id`` is the line number, so identical lines remain distinct."""
        lines = self.data_lines(STATION_FILE)
        return lines.select(
            *FOLDER_KEYS,
            col("line_no").alias("station_id"),
            *_typed_cells(STATION_HEADERS),
        )

    def times(self) -> DataFrame:
        """Return the ``reading_time`` of each ``tick``: the n-th data line of the time file describes tick n."""
        parts = pushdown_barrier(
            **{part: parse_integer(_cell(part)) for part in resample.TIME_PARTS}
        )
        ticks = self._numbered_lines(TIME_FILE).select(
            *FOLDER_KEYS, col("position").alias("tick"), parts
        )
        return ticks.select(
            *FOLDER_KEYS,
            "tick",
            make_local_timestamp(*map(col, resample.TIME_PARTS)).alias("reading_time"),
        )

    def readings(self) -> DataFrame:
        """Unpivot the measure files to one row per cell."""
        cells = _unpivot_zone_cells(self._timed_lines()).withColumnsRenamed(
            {"feed": "measure", "value": "reading"}
        )
        return cells.select(
            *FOLDER_KEYS,
            "measure",
            "line_no",
            "grid",
            "tick",
            "reading_time",
            "reading",
        )

    def hourly(self) -> DataFrame:
        """Aggregate the four measures by folder and zone-hour."""
        lines = self._timed_lines().dropna(subset=["reading_time"])
        cells = _unpivot_zone_cells(
            lines.withColumn("hour_start", start_of_hour(col("reading_time")))
        )
        return resample.hourly_measures(
            resample.with_feed_columns(cells), scope=FOLDER_KEYS
        )

    def matrix_cells(self) -> DataFrame:
        """Return every cell of both matrices as stored, with the ``position`` and ``node_id`` of its line."""
        lines = self._numbered_lines(*MATRIX_FILES).withColumn("node_id", _matrix_id())
        return _unpivot_zone_cells(lines).select(
            *FILE_KEYS,
            "line_no",
            "position",
            "node_id",
            col("grid").alias("to_grid"),
            "value",
        )

    def edges(self) -> DataFrame:
        """Return the non-zero adjacency cells between listed zones, keeping the first line for each ``node_id``."""
        lines = (
            self.data_lines(ADJACENCY_FILE)
            .withColumn("node_id", _matrix_id())
            .dropna(subset=["node_id"])
        )
        deduplicated = lines.groupBy(*FOLDER_KEYS, "node_id").agg(
            min_by(struct("grids", "line_text"), "line_no").alias("line")
        )
        cells = _unpivot_zone_cells(
            deduplicated.select(*FOLDER_KEYS, "node_id", "line.*")
        ).filter(col("value") != 0)
        edges = cells.select(
            *FOLDER_KEYS,
            "node_id",
            col("grid").alias("to_grid"),
            col("value").alias("weight"),
        )
        return graph.edges_between_listed_zones(edges, self.zones, FOLDER_KEYS)

    def distances(self) -> DataFrame:
        """Return the dense distance matrix over each folder's zones, with 0 for missing or non-numeric cells.

        The n-th data line maps to the n-th listed zone regardless of its label; columns are matched by label.
        Each line is exploded independently, so no task holds more than one line of the matrix at a time.
        """
        headers = self.headers.filter(col("file_name") == DISTANCE_FILE)
        columns = headers.select(
            *FOLDER_KEYS, posexplode("grids").alias("index", "grid")
        ).dropna()
        zones = self.zones.select(*FOLDER_KEYS, "grid", "line_no").join(
            headers, list(FOLDER_KEYS), "semi"
        )
        layouts = zones.join(columns, [*FOLDER_KEYS, "grid"], "left").groupBy(
            *FOLDER_KEYS
        )
        layouts = layouts.agg(
            collect_list(struct(col("grid").alias("to_grid"), "index")).alias("layout")
        )

        raw_lines = self._numbered_lines(DISTANCE_FILE).select(
            *FOLDER_KEYS, "position", "line_text"
        )
        lines = with_position(zones, FOLDER_KEYS, "line_no").join(
            layouts, list(FOLDER_KEYS)
        )
        lines = spread(lines, *FOLDER_KEYS, "position").join(
            raw_lines, [*FOLDER_KEYS, "position"], "left"
        )
        cells = _with_cells(lines).select(
            *FOLDER_KEYS, col("grid").alias("node_id"), "cells", inline("layout")
        )
        distance = coalesce_zero(parse_number(get("cells", "index")))
        return cells.select(
            *FOLDER_KEYS, "node_id", "to_grid", distance.alias("distance_km")
        )

    def _timed_lines(self) -> DataFrame:
        """Return the measure files' lines with their ``feed`` and time, computed once per line instead of per cell."""
        lines = self.data_lines(*MEASURE_FILES).select(
            "*", pushdown_barrier(tick=parse_integer(_cell(TICK_HEADER)))
        )
        feed = substring_index("file_name", ".", 1).alias("feed")
        lines = lines.select(
            *FOLDER_KEYS, feed, "line_no", "tick", "grids", "line_text"
        ).dropna(subset=["tick"])
        return lines.join(self.times(), [*FOLDER_KEYS, "tick"], "left")

    def _numbered_lines(self, *files: str) -> DataFrame:
        """Like ``data_lines``, but add each line's 1-based ``position`` among the data lines of its file."""
        numbered = with_position(
            self._lines.filter(col("file_name").isin(*files)), FILE_KEYS, "line_no"
        )
        return self._under_headers(
            numbered.withColumn("position", col("position") - 1), files
        )

    @cached_property
    def _few_headers(self) -> bool:
        return fits_broadcast(self.headers, weight=1 + size("header") / 2)

    def _under_headers(self, lines: DataFrame, files: Sequence[str]) -> DataFrame:
        lines, headers = (
            df.filter(col("file_name").isin(*files)) for df in (lines, self.headers)
        )
        can_broadcast = self._few_headers
        joined = (
            lines.join(broadcast(headers), list(FILE_KEYS))
            if can_broadcast
            else salted_join(lines, headers, FILE_KEYS)
        )
        return _with_cells(joined.filter(col("line_no") > col("header_line_no")))


def _with_cells(lines: DataFrame) -> DataFrame:
    return lines.drop("cells").select(
        "*", pushdown_barrier(cells=split("line_text", ","))
    )


def _cell(name: str) -> Column:
    """Look up a cell by header name; null if the header or the cell is missing."""
    return get("cells", (array_position("header", name) - 1).cast("int"))


def _matrix_id() -> Column:
    return parse_integer(get("cells", "id_index"))


def _typed_cells(
    headers: dict[str, tuple[str, Callable[[Column], Column]]],
) -> list[Column]:
    return [
        parse(_cell(header)).alias(name) for header, (name, parse) in headers.items()
    ]


def _unpivot_zone_cells(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per zone column, adding its ``grid`` and the cell's ``value``."""
    cells = (
        _with_cells(lines)
        .select("*", posexplode("grids").alias("index", "grid"))
        .dropna(subset=["grid"])
    )
    return cells.withColumn("value", parse_number(get("cells", "index")))
