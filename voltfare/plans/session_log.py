"""Ingest the session log's CSV export into a typed table, quarantining invalid records.

Valid records go to ``sessions`` with UTC timestamps and numeric energy. All others go to ``session_quarantine`` with
their raw values and the rejection reason. Both tables retain the source file and line number. ``session_manifest``
counts each file's records by status.

A load replaces everything previously loaded from its file, or from anywhere under its folder, regardless of file
layout. Other logs are unaffected. An interrupted load is never visible and can safely be restarted.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    regexp_extract,
    split,
    struct,
    when,
)

from voltfare.operators.joins import join_skewed
from voltfare.operators.sessions import OK, STATUSES, parsed_sessions
from voltfare.session import run_together
from voltfare.sources import files
from voltfare.sources.csv_files import (
    FILE_SYSTEM_PREFIX_PATTERN,
    NOTE_HEADER,
    SESSION_HEADERS,
)
from voltfare.sources.loads import LoadRegistry
from voltfare.sources.quoted_csv import PATH_WEIGHT, read_quoted_csv
from voltfare.sources.scratch import materialize, temporary_tables

SESSIONS = "sessions"
QUARANTINE = "session_quarantine"
MANIFEST = "session_manifest"
LOG_HEADERS = SESSION_HEADERS | NOTE_HEADER


@dataclass(frozen=True)
class LoadedLog:
    """The typed sessions, the quarantined records, and one manifest row per file."""

    sessions: DataFrame
    quarantine: DataFrame
    manifest: DataFrame

    def records(self) -> DataFrame:
        """Return all valid and quarantined records with their ``status`` and any parseable fields."""
        all_records = self.sessions.withColumn("status", lit(OK)).unionByName(
            parsed_sessions(self.quarantine)
        )
        return all_records.select("status", *LOG_HEADERS.values())


def load_session_log(spark: SparkSession, path: str, warehouse: str) -> LoadedLog:
    """Load a CSV file or a folder of CSV files, and return the tables written by this load.

    A missing file or column raises an ``InputError`` before anything is written.
    """
    write_table = LoadRegistry(spark, warehouse, MANIFEST).begin()
    with temporary_tables(spark):
        content = read_quoted_csv(spark, path, LOG_HEADERS)
        parsed = parsed_sessions(
            content.records.withColumn("raw", struct(*LOG_HEADERS.values()))
        )
        is_valid = col("status") == OK
        parsed = materialize(
            parsed.withColumn("raw", when(~is_valid, col("raw"))), "parsed-sessions"
        )

        status_counts = parsed.groupBy("file").agg(
            count("*").alias("records"),
            *(count_if(col("status") == status).alias(status) for status in STATUSES),
        )
        log_path = regexp_extract(
            "file",
            rf"{FILE_SYSTEM_PREFIX_PATTERN}(?:/[^/]+){{{files.depth(spark, path)}}}",
            0,
        ).alias("log")
        manifest = (
            content.files.select(log_path, "file")
            .join(status_counts, "file", "left")
            .fillna(0)
        )
        tables = {
            SESSIONS: parsed.filter(is_valid).drop("status", "raw"),
            QUARANTINE: parsed.filter(~is_valid).select(
                "file", "line_no", "status", "raw.*"
            ),
        }
        written_tables = run_together(
            spark, [partial(write_table, *table) for table in tables.items()]
        )
        return LoadedLog(*written_tables, write_table(MANIFEST, manifest))


def read_loaded_log(spark: SparkSession, warehouse: str) -> LoadedLog:
    """Read all ingested logs, excluding rows superseded by a later load of their file or an ancestor folder."""
    registry = LoadRegistry(spark, warehouse, MANIFEST)
    join_keys = ["load_id", "file"]
    manifest = registry.read(MANIFEST)
    path_segments = manifest.select(
        *join_keys, posexplode(split("file", "/")).alias("depth", "name")
    )
    path_prefixes = path_segments.select(
        *join_keys, expr("substring_index(file, '/', depth + 1)").alias("log")
    )
    latest_loads = manifest.groupBy("log").agg(F.max("load_id").alias("newest"))
    matching_loads = join_skewed(
        path_prefixes, latest_loads, ["log"], weight=lit(PATH_WEIGHT)
    ).groupBy(*join_keys)
    current_files = (
        matching_loads.agg(F.max("newest").alias("newest"))
        .filter("newest = load_id")
        .select(*join_keys)
    )
    tables = (
        join_skewed(
            registry.read(name), current_files, join_keys, "semi", lit(PATH_WEIGHT)
        ).drop("load_id")
        for name in (SESSIONS, QUARANTINE, MANIFEST)
    )
    return LoadedLog(*tables)
