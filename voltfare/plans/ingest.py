"""Ingest district CSV folders into typed Parquet tables, with a manifest of the input files.

Each load writes a few large files per table under its own ``load_id`` and commits by writing its manifest last. A
folder's current rows come from the latest committed load that includes it. Reloading a folder therefore replaces its
rows atomically across all tables, even those where it now has no rows, and an interrupted load is never visible.
"""

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    bool_and,
    col,
    count,
    count_if,
    explode,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    trim,
    when,
)

from voltfare.functions.parsing import parse_number
from voltfare.operators import exports
from voltfare.operators.exports import ALL_FILES, FILE_KEYS, FOLDER_KEYS, ExportFolders
from voltfare.operators.resample import TIME_PARTS
from voltfare.session import run_together
from voltfare.sources.loads import LoadRegistry
from voltfare.sources.scratch import temporary_tables

OK = "ok"
BAD_HEADER = "bad_header"
MISSING = "missing"
REQUIRED_HEADERS = {
    exports.ZONE_FILE: ("grid", *exports.ZONE_HEADERS),
    exports.TIME_FILE: TIME_PARTS,
    exports.STATION_FILE: tuple(exports.STATION_HEADERS),
    **dict.fromkeys(exports.MEASURE_FILES, (exports.TICK_HEADER,)),
}


def ingest_folders(lines: DataFrame, warehouse: str) -> DataFrame:
    """Load every folder in ``lines``, and return this load's manifest: one row per folder and expected file.

    Files with a valid header populate ``zones``, ``times``, ``stations``, ``readings`` and ``matrix_cells``, with
    unparseable cells set to null. Other files are written to ``quarantine`` in full. ``line_issues`` lists lines with
    the wrong number of cells or with unparseable cells.
    """
    spark = lines.sparkSession
    write_table = LoadRegistry(spark, warehouse).begin()
    with temporary_tables(spark):
        folders = ExportFolders(lines)
        valid_exports = folders.where_header(_has_required_headers())
        tables = {
            "line_issues": _find_malformed_lines(folders),
            "quarantine": lines.join(
                folders.headers.filter(~_has_required_headers()),
                list(FILE_KEYS),
                "semi",
            ),
            "zones": valid_exports.zones,
            "times": valid_exports.times(),
            "stations": valid_exports.stations(),
            "readings": valid_exports.readings(),
            "matrix_cells": valid_exports.matrix_cells(),
        }
        issues, *_ = run_together(
            spark, [partial(write_table, *table) for table in tables.items()]
        )
        return write_table("manifest", _manifest(lines, folders.headers, issues))


def read_loaded(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read an ingested table or the ``manifest``, keeping only each folder's latest committed load."""
    registry = LoadRegistry(spark, warehouse)
    latest_loads = (
        registry.read("manifest")
        .groupBy(*FOLDER_KEYS)
        .agg(F.max("load_id").alias("load_id"))
    )
    return (
        registry.read(name)
        .join(latest_loads, [*FOLDER_KEYS, "load_id"], "semi")
        .drop("load_id")
    )


def file_statuses(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the ``status`` and ``header_columns`` count for each of the nine expected files in every folder."""
    expected = (
        lines.select(*FOLDER_KEYS)
        .distinct()
        .withColumn("file_name", explode(lit(list(ALL_FILES))))
    )
    actual = headers.select(
        *FILE_KEYS,
        when(_has_required_headers(), OK).otherwise(BAD_HEADER).alias("status"),
        size("header").alias("header_columns")
    )
    return expected.join(actual, list(FILE_KEYS), "left").fillna(
        {"status": MISSING, "header_columns": 0}
    )


def _has_required_headers() -> Column:
    """Check whether a header has the columns required for its file type."""
    file_name = col("file_name")
    missing_column_checks = [
        (file_name == expected_file)
        & (size(array_except(lit(list(required)), "header")) > 0)
        for expected_file, required in REQUIRED_HEADERS.items()
    ]
    has_no_zones = (
        file_name.isin(*exports.MEASURE_FILES, *exports.MATRIX_FILES)
        & array_max("grids").isNull()
    )
    return ~reduce(or_, missing_column_checks, has_no_zones)


def _find_malformed_lines(folders: ExportFolders) -> DataFrame:
    """Return data lines with the wrong number of cells, or with cells that are neither empty nor numeric."""

    def describe_bad_cell(cell: Column, index: Column) -> Column:
        is_unparseable = (trim(cell) != "") & parse_number(cell).isNull()
        return when(
            is_unparseable,
            struct(get("header", index).alias("column"), cell.alias("text")),
        )

    line_checks = struct(
        (size("cells") != size("header")).alias("ragged"),
        array_compact(
            transform(F.slice("cells", 1, size("header")), describe_bad_cell)
        ).alias("bad_cells"),
    )
    issues = F.filter(
        array(line_checks),
        lambda checks: checks["ragged"] | (size(checks["bad_cells"]) > 0),
    )
    return folders.data_lines(*ALL_FILES).select(*FILE_KEYS, "line_no", inline(issues))


def _manifest(lines: DataFrame, headers: DataFrame, issues: DataFrame) -> DataFrame:
    line_counts = (
        lines.filter(col("line_text") != "")
        .groupBy(*FILE_KEYS)
        .agg((count("*") - 1).alias("data_lines"))
    )
    issue_counts = issues.groupBy(*FILE_KEYS).agg(
        count_if("ragged").alias("ragged_lines"),
        F.sum(size("bad_cells")).alias("bad_cells"),
    )
    manifest = (
        file_statuses(lines, headers)
        .join(line_counts, list(FILE_KEYS), "left")
        .join(issue_counts, list(FILE_KEYS), "left")
    )
    is_complete = bool_and(col("status") == OK).over(Window.partitionBy(*FOLDER_KEYS))
    return manifest.fillna(0).withColumn("folder_complete", is_complete)
