"""Queries over the CSV export folders submitted by districts."""

from pyspark.sql import DataFrame, SparkSession

from voltfare.config import Settings
from voltfare.operators import exports
from voltfare.operators.exports import (
    MEASURE_FILES,
    TIME_FILE,
    ZONE_FILE,
    ExportFolders,
)
from voltfare.operators.sheets import hourly_sheet
from voltfare.plans.districts import run_districts, with_metrics, with_result_summary
from voltfare.plans.ingest import ingest_folders
from voltfare.plans.runs import run_baseline
from voltfare.sources.scratch import new_scratch_path
from voltfare.sources.tables import read_table

_EDGE_COLUMN_RENAMES = {"node_id": "src_grid", "to_grid": "dst_grid"}


def export_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all folders into typed tables and return a manifest of each file's status and data quality issues."""
    return ingest_folders(
        read_table(spark, folder, "export_lines"), new_scratch_path(spark, "warehouse")
    )


def wide_readings_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide measure files into one reading per cell, with its zone and timestamp."""
    return _read_export_folders(spark, folder, TIME_FILE, *MEASURE_FILES).readings()


def wide_to_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each district's four measure files into one zone-hour table."""
    return _read_export_folders(spark, folder, TIME_FILE, *MEASURE_FILES).hourly()


def hourly_energy_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each district's hourly energy into an hour-by-zone table, preserving the district's zone order."""
    export_folders = _read_export_folders(
        spark, folder, ZONE_FILE, TIME_FILE, *MEASURE_FILES
    )
    return hourly_sheet(
        export_folders.hourly(), export_folders.zones, "volume_kwh", exports.FOLDER_KEYS
    )


def adjacency_matrix_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each district's dense adjacency matrix to a sparse weighted edge list over its listed zones."""
    edges = _read_export_folders(
        spark, folder, ZONE_FILE, exports.ADJACENCY_FILE
    ).edges()
    return edges.select(
        "folder_id", *_EDGE_COLUMN_RENAMES, "weight"
    ).withColumnsRenamed(_EDGE_COLUMN_RENAMES)


def distance_matrix_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each district's distance matrix into one row per cell, aligned to its zone list."""
    distances = _read_export_folders(
        spark, folder, ZONE_FILE, exports.DISTANCE_FILE
    ).distances()
    return distances.withColumnsRenamed(
        {**_EDGE_COLUMN_RENAMES, "distance_km": "distance"}
    )


def export_folder_tariff_run(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the tariff pipeline per district, write the five result tables, and return each run's metrics and status."""
    output_path = new_scratch_path(spark, "district-results")
    return with_metrics(
        run_districts(*_read_inputs(spark, folder), output_path, settings), output_path
    )


def export_folder_run_status(
    spark: SparkSession, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Run the tariff pipeline and return each folder's status, with its blocking files or a result summary."""
    output_path = new_scratch_path(spark, "district-results")
    return with_result_summary(
        run_districts(*_read_inputs(spark, folder), output_path, settings), output_path
    )


def export_folder_baseline_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's persistence forecast metrics, as a baseline for evaluating the shared models."""
    output_path = new_scratch_path(spark, "district-results")
    return with_metrics(
        run_districts(*_read_inputs(spark, folder), output_path, run=run_baseline),
        output_path,
    )


def _read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "export_lines"), read_table(
        spark, folder, "charge_sessions"
    )


def _read_export_folders(
    spark: SparkSession, folder: str, *file_names: str
) -> ExportFolders:
    return ExportFolders(read_table(spark, folder, "export_lines"), file_names)
