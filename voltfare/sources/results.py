"""Read and write the five result tables of a run as directories of CSV files with headers."""

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from voltfare.errors import InputError
from voltfare.feeds import ZONE_HOUR
from voltfare.session import get_cluster_parallelism
from voltfare.sources import files

# Used only for writing. Spark parses these timestamps much faster without an explicit format.
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_listing_lock = threading.Lock()


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite a CSV table, replacing all partitions regardless of the session's partition overwrite mode."""
    writer = rows.write.mode("overwrite").options(
        timestampNTZFormat=_TIME_FORMAT, partitionOverwriteMode="static"
    )
    writer.partitionBy(*partition_by).csv(path, header=True)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by ``write_csv``. Header mismatches and malformed cells fail instead of yielding nulls."""
    if not files.exists(spark, path) or files.exists(spark, f"{path}/_temporary"):
        raise InputError(
            f"the table at {path} is missing or was not written to the end"
        )
    with _limit_listing_parallelism(spark):
        return (
            spark.read.schema(schema)
            .options(header="true", enforceSchema="false", mode="FAILFAST")
            .csv(path)
        )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism, unless it is already configured.

    By default Spark launches one task per subdirectory, which costs far more than the listing itself.
    """
    with _listing_lock:
        if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
            yield
            return
        spark.conf.set(LISTING_TASKS_SETTING, spark.sparkContext.defaultParallelism)
        try:
            yield
        finally:
            spark.conf.unset(LISTING_TASKS_SETTING)


def write_and_reload_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write a CSV table and return a DataFrame backed by the written files."""
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)


@dataclass(frozen=True)
class ResultTable:
    """A result table definition: its output subdirectory, schema and sort order.

    With a ``scope``, the output is partitioned by network, for example ``tariffs/folder_id=7``.
    """

    name: str
    columns: str
    order: tuple[str, ...] = ()

    def select(self, rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Select the scope columns and the table's declared columns from ``rows``."""
        return rows.select(*scope, *StructType.fromDDL(self.columns).names)

    def write(
        self,
        rows: DataFrame,
        folder: str,
        scope: Sequence[str] = (),
        zones: DataFrame | None = None,
    ) -> DataFrame:
        """Overwrite the table and return a DataFrame backed by the written files.

        A global sort scans the rows twice, first to sample the range boundaries. For a single network, passing its
        ``zones`` avoids the sampling pass. This affects only the file boundaries.
        """
        rows = self.select(rows, scope)
        sort_keys = [*scope, *self.order]
        if scope:
            # With size-based partitioning, a single task would write thousands of small files.
            rows = rows.repartitionByRange(
                get_cluster_parallelism(rows.sparkSession), *sort_keys
            ).sortWithinPartitions(*sort_keys)
        elif zones is not None and sort_keys[:1] == ["grid"]:
            rows = _repartition_by_zone_range(zones, rows).sortWithinPartitions(
                *sort_keys
            )
        elif sort_keys:
            rows = rows.orderBy(*sort_keys)
        write_csv(rows, f"{folder}/{self.name}", scope)
        return self.read(rows.sparkSession, folder, scope)

    def read(
        self, spark: SparkSession, folder: str, scope: Sequence[str] = ()
    ) -> DataFrame:
        """Read the table with its declared schema."""
        schema = StructType(
            [
                *StructType.fromDDL(self.columns),
                *(StructField(key, LongType()) for key in scope),
            ]
        )
        return self.select(read_csv(spark, f"{folder}/{self.name}", schema), scope)


def _repartition_by_zone_range(zones: DataFrame, rows: DataFrame) -> DataFrame:
    """Range-partition ``rows`` by zone, targeting one partition per input file and equal zone counts per partition."""
    num_partitions = max(len(rows.inputFiles()), 2)
    boundaries = sorted(
        set(
            zones.approxQuantile(
                "grid",
                [i / num_partitions for i in range(1, num_partitions)],
                0.1 / num_partitions,
            )
        )
    ) or [0.0]
    bucketed_df = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol="grid", outputCol="range"
    ).transform(rows)
    return bucketed_df.repartitionById(
        len(boundaries) + 1, bucketed_df["range"].cast("int")
    ).drop("range")


_TARIFF_SCHEMA = (
    "grid bigint, hour_start timestamp_ntz, target_volume_kwh double, target_utilization_rate double, "
    "predicted_volume_kwh double, predicted_utilization_rate double, congestion_probability double, "
    "tariff_multiplier double, dynamic_tariff_rupee_per_kwh double, pricing_signal string, "
    "expected_dynamic_revenue_rupee double, expected_flat_revenue_rupee double"
)

HOURLY_FEATURES = ResultTable(
    "hourly_features",
    "grid bigint, hour_start timestamp_ntz, volume_kwh double, utilization_rate double, occupancy_density double, "
    "queue_length_proxy double, baseline_revenue_rupee double, historical_revenue_rupee double, spatial_cluster int",
    order=ZONE_HOUR,
)
ZONE_INDICES = ResultTable(
    "zone_indices",
    "grid bigint, avg_utilization_rate double, p95_utilization_rate double, avg_occupancy_density double, "
    "avg_queue_length_proxy double, total_volume_kwh double, baseline_revenue_rupee double, spatial_cluster int, "
    "charger_count double, nearby_station_count bigint",
    order=("grid",),
)
TARIFFS = ResultTable("tariffs", _TARIFF_SCHEMA, order=ZONE_HOUR)
WHAT_IF = ResultTable(
    "what_if",
    f"{_TARIFF_SCHEMA}, simulated_volume_kwh double, simulated_utilization_rate double, flat_revenue_rupee double, "
    "dynamic_revenue_rupee double, baseline_waiting_proxy double, dynamic_waiting_proxy double",
    order=ZONE_HOUR,
)
METRICS = ResultTable("metrics", "metric_group string, metric string, value double")

RESULT_TABLES = (HOURLY_FEATURES, ZONE_INDICES, TARIFFS, WHAT_IF, METRICS)
