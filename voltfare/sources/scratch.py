"""Working storage in the shared folder that ``spark.checkpoint.dir`` names.

An intermediate result that is read more than once is written there as Parquet. That survives the loss of any
executor, cuts the lineage, lets each reader prune columns, and tells Spark the result's true size when it
chooses between a broadcast and a shuffle.
"""

import queue
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, count_if

from voltfare.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
REPORT_WAIT_SECONDS = 5

_root_lock = threading.Lock()
_scoped_table_paths: ContextVar[list[str] | None] = ContextVar(
    "tables_in_block", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class CountedTable(NamedTuple):
    """A materialized ``table`` with its total row count (``rows``) and the count matching each condition (``meeting``)."""

    table: DataFrame
    rows: int
    meeting: list[int]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, setting it if needed. Only local mode may fall back to a temporary directory."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _root_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir
                or _register_delete_on_exit(spark, tempfile.mkdtemp(prefix="voltfare-"))
            )
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to scratch storage and return a DataFrame backed by the written files.

    The table is deleted when the enclosing ``temporary_tables`` block exits, or otherwise on application exit.
    """
    return _store(frame, label, _scoped_table_paths.get())


def materialize_counting(
    frame: DataFrame, label: str, *conditions: Column
) -> CountedTable:
    """Like ``materialize``, but also collect row counts during the write to avoid separate count jobs.

    Spark accepts metrics from only one attempt per write task, so the counts are exact even after retries. They
    arrive as a listener event, which a busy application may drop; the fallback is to count the materialized table.
    """
    observation = Observation()
    counts = array(count("*"), *map(count_if, conditions)).alias("counts")
    table = materialize(frame.observe(observation, counts), label)
    row_count, *match_counts = (
        _await_observed_metrics(observation) or table.agg(counts).first()
    )["counts"]
    return CountedTable(table, row_count, match_counts)


def drop_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call this once they will no longer be read."""
    for table in tables:
        _delete_path(table.sparkSession, _materialized_paths.pop(table))


@contextmanager
def cached(
    frame: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist(level)
    finally:
        frame.unpersist()


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that ``materialize`` created inside the block.

    Yields a variant of ``materialize`` for results that must outlive the block.
    """
    materialize_in_outer_scope = partial(_store, made=_scoped_table_paths.get())
    created_paths: list[str] = []
    token = _scoped_table_paths.set(created_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_table_paths.reset(token)
        for path in created_paths:
            _delete_path(spark, path)


def _store(frame: DataFrame, label: str, made: list[str] | None) -> DataFrame:
    spark = frame.sparkSession
    path = new_scratch_path(spark, label)
    frame.write.parquet(path)
    if made is not None:
        made.append(path)
    table = spark.read.schema(frame.schema).parquet(
        _register_delete_on_exit(spark, path)
    )
    _materialized_paths[table] = path
    return table


def _await_observed_metrics(observation: Observation) -> dict | None:
    """Return the observed metrics, or None on timeout. ``Observation.get`` alone could block indefinitely."""
    metrics_queue = queue.SimpleQueue()
    threading.Thread(
        target=lambda: metrics_queue.put(observation.get), daemon=True
    ).start()
    try:
        return metrics_queue.get(timeout=REPORT_WAIT_SECONDS)
    except queue.Empty:
        return None


def _register_delete_on_exit(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return path


def _delete_path(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)
