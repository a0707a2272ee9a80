"""Batch and streaming readers for the Parquet input tables.

Table ``name`` is the file or directory ``name.parquet`` in the input directory. Every read first validates the stored
schema against the declared one, because Spark would silently fill a missing column with nulls.
"""

import re
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from voltfare.errors import InputError
from voltfare.feeds import FEEDS, Feed
from voltfare.functions.numeric import finite
from voltfare.session import run_together
from voltfare.sources import files
from voltfare.sources.schemas import INPUT_SCHEMAS, validate_schema


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's declared columns, replacing NaN and infinite values with null."""
    path, schema = _resolve_and_validate_table(spark, folder, name)
    return _nullify_non_finite(spark.read.schema(schema).parquet(path))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_table``, but stream both existing and newly arriving files."""
    path, schema = _resolve_and_validate_table(spark, folder, name)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern also matches a single file.
    return _nullify_non_finite(reader.parquet(re.sub(r"parquet$", "{parquet}", path)))


def read_readings(
    spark: SparkSession, folder: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Read and union the feeds into one DataFrame of ``feed, grid, tick, meter_no, value, received_at``.

    Each feed's original value column is also included, and is null for rows from other feeds. Selecting those columns
    instead of ``value`` lets Spark prune the values a job does not need.
    """
    return _union_feeds(spark, partial(read_table, spark, folder), feeds)


def stream_readings(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Like ``read_readings``, but return a streaming DataFrame."""
    return _union_feeds(
        spark,
        partial(stream_table, spark, folder, files_per_batch=files_per_batch),
        feeds,
    )


def _union_feeds(
    spark: SparkSession, load_table: Callable[[str], DataFrame], feeds: Sequence[Feed]
) -> DataFrame:
    def load_feed(feed: Feed) -> DataFrame:
        return load_table(feed.table).select(
            lit(feed.name).alias("feed"),
            "grid",
            "tick",
            "meter_no" if feed.metered else lit(None).cast("long").alias("meter_no"),
            col(feed.value_column).alias("value"),
            "received_at",
            feed.value_column,
        )

    feed_dfs = run_together(spark, [partial(load_feed, feed) for feed in feeds])
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), feed_dfs
    )


def _resolve_and_validate_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[str, StructType]:
    path = f"{folder}/{name}.parquet"
    if not files.exists(spark, path):
        raise InputError(f"table {name} is missing: there is nothing at {path}")
    expected_schema = StructType.fromDDL(INPUT_SCHEMAS[name])
    if not files.is_empty_folder(spark, path):
        validate_schema(name, spark.read.parquet(path).schema, expected_schema)
    return path, expected_schema


def _nullify_non_finite(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: finite(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )
