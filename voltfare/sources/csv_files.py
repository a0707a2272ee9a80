"""Readers for raw CSV inputs: district export folders and the session log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    split,
    xxhash64,
)

from voltfare.errors import InputError
from voltfare.functions.parsing import parse_integer
from voltfare.sources import files
from voltfare.sources.quoted_csv import read_quoted_csv
from voltfare.sources.scratch import materialize

# Maps session export headers to column names.
SESSION_HEADERS = {
    "sessionID": "session_id",
    "stationID": "station_code",
    "connectionTime": "connection_time",
    "disconnectTime": "disconnect_time",
    "doneChargingTime": "done_charging_time",
    "kWhDelivered": "kwh_delivered",
}
NOTE_HEADER = {"note": "driver_note"}
# Matches the scheme and authority at the start of a file URI.
FILE_SYSTEM_PREFIX_PATTERN = r"^\w[\w+.-]*:(?://[^/]*)?"


def read_folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the CSV files under ``root`` as ``folder_id, file_name, line_no, line_text`` rows.

    A folder's key is its path relative to ``root``, or its name if it is the root. ``folder_id`` is that key parsed as
    an integer, falling back to its hash; an ID collision raises ``InputError``. Large files are read in splits, so
    lines are numbered within each split and offset by the line count of the preceding splits.
    """
    path_parts = split(
        regexp_replace(
            "_metadata.file_path", f"{FILE_SYSTEM_PREFIX_PATTERN}/|/[^/]*$", ""
        ),
        "/",
    )
    start_index = least(lit(files.depth(spark, root) + 1), size(path_parts))
    folder = array_join(F.slice(path_parts, start_index, size(path_parts)), "/")
    lines = spark.read.text(
        root, recursiveFileLookup=True, pathGlobFilter="*.csv"
    ).select(
        folder.alias("folder"),
        col("_metadata.file_name").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("serial"),
        col("value").alias("line_text"),
    )
    lines = materialize(lines, "lines")
    folder_id = coalesce(parse_integer(col("folder")), xxhash64("folder")).alias(
        "folder_id"
    )
    folders_by_id = (
        lines.select("folder")
        .distinct()
        .groupBy(folder_id)
        .agg(collect_list("folder").alias("folders"))
    )
    if collision := folders_by_id.filter(size("folders") > 1).first():
        raise InputError(
            f"the folders {' and '.join(sorted(collision.folders))} under {root} have the same id"
        )

    split_keys = ["folder", "file_name", "split"]
    split_stats = lines.groupBy(*split_keys).agg(
        count("*").alias("lines"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("folder", "file_name").orderBy("split")
    )
    offsets = split_stats.select(
        *split_keys, folder_id, (last_line_no - col("last_serial")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines.join(offsets, split_keys).select(
        "folder_id", "file_name", line_no, "line_text"
    )


def read_session_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the session log CSV as string columns, excluding notes. Large files are split across tasks."""
    return read_quoted_csv(spark, path, SESSION_HEADERS).records.select(
        *SESSION_HEADERS.values()
    )
