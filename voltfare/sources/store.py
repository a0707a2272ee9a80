"""Versioned Parquet tables that merge each batch of changes exactly once."""

import json
import time
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import collect_list, lit, max_by, struct
from pyspark.sql.types import StructType

from voltfare.sources import files
from voltfare.sources.scratch import cached

PartitionValue = date | int
# Maps each partition to the names and row counts of its segments, oldest first.
Segments = Mapping[str, Sequence[tuple[str, int]]]

MAX_SEGMENTS = 8
# Retention period for superseded files. Readers must finish within this time, or their files may be deleted.
READER_GRACE_SECONDS = 3600


def collect_distinct_periods(rows: DataFrame, period: Column) -> list[PartitionValue]:
    """Collect the sorted distinct periods (such as days) in ``rows``. The result size is bounded by the date range."""
    return sorted(
        rows.select(period.alias("period"))
        .distinct()
        .agg(collect_list("period"))
        .first()[0]
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*null_columns)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_empty_df(spark, schema)
    )


class _TableVersion(NamedTuple):
    number: int
    batches: Sequence[str]
    segments: Segments


class MergedTable:
    """An incrementally merged table, partitioned by a time-based ``partition`` expression.

    Merge cost is proportional to the size of the changes. Each merge writes a new segment to every affected partition,
    then commits a small version file listing the segments. Readers therefore see each batch atomically, and
    ``combine`` the segments on read. Once a partition reaches ``MAX_SEGMENTS``, a merge compacts the newest segments,
    stopping at one that is much larger than all newer ones combined. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._partition = lit(0) if partition is None else partition
        # Paths written by this instance, mapped to the time a version last referenced them.
        self._written: dict[str, float] = {}

    def combine(self, rows: DataFrame) -> DataFrame:
        """Reduce rows from any number of batches to one per key. The base implementation returns them unchanged."""
        return rows

    def read(
        self,
        partitions: Collection[PartitionValue] | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the current snapshot, optionally filtered to the given ``partitions`` and to rows matching ``keys``."""
        segments = self._latest().segments
        selected_partitions = (
            segments.keys()
            if partitions is None
            else segments.keys() & set(map(str, partitions))
        )

        def scan_partitions(names: Collection[str]) -> DataFrame:
            df = self._scan({name: segments[name] for name in names})
            return (
                df
                if keys is None
                else df.join(keys, keys.columns, "semi").select(self._columns)
            )

        if fragmented_partitions := {
            name for name in selected_partitions if len(segments[name]) > 1
        }:
            return scan_partitions(selected_partitions - fragmented_partitions).union(
                self.combine(scan_partitions(fragmented_partitions)).select(
                    self._columns
                )
            )
        return scan_partitions(selected_partitions)

    def partition_names(self) -> list[str]:
        """Return the stored partition values as sorted strings."""
        return sorted(self._latest().segments)

    def unapplied(self, batch_ids: Sequence[str]) -> list[str]:
        """Return the batch IDs that have not been committed yet."""
        latest_batch_ids = self._latest().batches
        return [
            batch_id
            for batch_id in batch_ids
            if batch_id not in latest_batch_ids
            and not files.exists(self._spark, self._mark(batch_id))
        ]

    def merge(
        self, changes: DataFrame, batch_ids: Sequence[str]
    ) -> list[PartitionValue]:
        """Idempotently merge the changes from the given batches and return their partition values.

        ``changes`` is read twice. An interrupted merge leaves the table unchanged and is safe to retry.
        """
        pending_ids = self.unapplied(batch_ids)
        if pending_ids and len(pending_ids) < len(batch_ids):
            raise ValueError(
                f"of these batches only {pending_ids} are new; merge those on their own"
            )
        row_counts = dict(
            changes.groupBy(self._partition.alias("part")).count().collect()
        )
        if pending_ids:
            self._append(
                changes,
                {str(value): row_count for value, row_count in row_counts.items()},
                batch_ids,
            )
        return sorted(row_counts)

    def _append(
        self,
        changes: DataFrame,
        row_counts: Mapping[str, int],
        batch_ids: Sequence[str],
    ) -> None:
        previous_version = self._latest()
        segment_id = uuid.uuid4().hex
        segments = dict(previous_version.segments)
        segments_to_compact = {name: [] for name in row_counts}
        for name, row_count in row_counts.items():
            retained_segments = list(segments.get(name, []))
            needs_compaction = len(retained_segments) >= MAX_SEGMENTS
            while (
                needs_compaction
                and retained_segments
                and retained_segments[-1][1] <= 2 * row_count
            ):
                segments_to_compact[name].append(retained_segments.pop())
                row_count += segments_to_compact[name][-1][1]
            segments[name] = [*retained_segments, (segment_id, row_count)]

        if row_counts:
            merged_df = self.combine(
                self._scan(segments_to_compact).unionByName(
                    changes, allowMissingColumns=True
                )
            )
            merged_df = merged_df.select(
                *self._columns, self._partition.alias("part")
            ).hint("rebalance", "part")
            merged_df.write.partitionBy("part").parquet(
                f"{self._folder}/rows/{segment_id}"
            )
        # A version lists only its own batches, so write permanent marker files for the previous version's batches.
        for batch_id in previous_version.batches:
            files.touch(self._spark, self._mark(batch_id))
        new_version = _TableVersion(previous_version.number + 1, batch_ids, segments)
        files.publish_text(
            self._spark,
            self._version_path(new_version),
            json.dumps(new_version._asdict()),
        )
        self._tidy(previous_version, new_version)

    def _tidy(
        self, previous_version: _TableVersion, new_version: _TableVersion
    ) -> None:
        """Delete this instance's unreferenced files after the retention period. Files from earlier runs are kept."""
        old_paths = self._paths_of(previous_version)
        new_paths = self._paths_of(new_version)
        now = time.monotonic()
        self._written |= dict.fromkeys(
            (new_paths - old_paths) | (old_paths & self._written.keys()), now
        )
        for path, last_referenced_at in list(self._written.items()):
            if (
                path not in new_paths
                and now - last_referenced_at >= READER_GRACE_SECONDS
            ):
                file_system, hadoop_path = files.resolve_hadoop_path(self._spark, path)
                file_system.delete(hadoop_path, True)
                del self._written[path]

    def _latest(self) -> _TableVersion:
        version_files = [
            name
            for name in files.list_names(self._spark, f"{self._folder}/versions")
            if name[0].isdigit()
        ]
        if not version_files:
            return _TableVersion(0, [], {})
        return _TableVersion(
            **json.loads(
                files.read_text(
                    self._spark, f"{self._folder}/versions/{version_files[-1]}"
                )
            )
        )

    def _scan(self, segments: Segments) -> DataFrame:
        paths = self._folders(segments)
        return (
            self._spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(self._spark, self._schema)
        )

    def _folders(self, segments: Segments) -> list[str]:
        return [
            f"{self._folder}/rows/{segment_id}/part={name}"
            for name in segments
            for segment_id, _ in segments[name]
        ]

    def _paths_of(self, version: _TableVersion) -> set[str]:
        folders = self._folders(version.segments)
        return {
            self._version_path(version),
            *folders,
            *(folder.rpartition("/")[0] for folder in folders),
        }

    def _version_path(self, version: _TableVersion) -> str:
        return f"{self._folder}/versions/{version.number:012d}.json"

    def _mark(self, batch_id: str) -> str:
        return f"{self._folder}/applied/{batch_id}"


class UpsertTable(MergedTable):
    """A merged table that keeps the row with the highest ``revision`` for each ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        partition: Column | None = None,
    ) -> None:
        super().__init__(spark, folder, f"{schema}, revision bigint", partition)
        self._key = list(key)

    def combine(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest revision."""
        value_struct = struct(
            *(name for name in self._columns if name not in self._key)
        )
        return (
            rows.groupBy(*self._key)
            .agg(max_by(value_struct, "revision").alias("latest"))
            .select(*self._key, "latest.*")
        )

    def revise(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, using ``batch_id`` as their revision."""
        with cached(
            rows.withColumn("revision", lit(batch_id)).select(self._columns)
        ) as changes:
            self.merge(changes, [str(batch_id)])

    def current(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.read().drop("revision")
