"""Tariff run for district CSV folders: validate each folder, process the eligible ones, and report each status."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    when,
)

from voltfare.config import Settings
from voltfare.operators.exports import FOLDER_KEYS, ExportFolders
from voltfare.plans import runs
from voltfare.plans.ingest import BAD_HEADER, MISSING, OK, file_statuses
from voltfare.plans.network import DistrictNetworks, Network
from voltfare.sources.results import METRICS
from voltfare.sources.scratch import materialize, temporary_tables

DONE = "done"
TOO_SMALL = "too_small"
STOPPED = "stopped"
# At least one training row and one holdout row.
MIN_LABELLED_ROWS = 2


def run_districts(
    lines: DataFrame,
    session_log: DataFrame,
    output: str,
    settings: Settings = Settings(),
    run: Callable[[Network, str, Settings], object] = runs.run_tariffs,
) -> DataFrame:
    """Call ``run`` once for all complete folders, then write and return the ``status`` table (one row per folder).

    A folder is ``stopped`` if a file or required column is missing; its row lists the affected files. It is
    ``too_small`` if it has fewer than two labelled rows. Both are skipped without blocking other folders. The run
    overwrites all previous results in ``output``, so no stale results remain for stopped or removed districts.
    """
    spark = lines.sparkSession
    join_keys = list(FOLDER_KEYS)
    with temporary_tables(spark):
        folders = ExportFolders(lines)
        folder_checks = (
            file_statuses(lines, folders.headers)
            .groupBy(*FOLDER_KEYS)
            .agg(
                bool_and(col("status") == OK).alias("complete"),
                _files_with_status(MISSING).alias("missing_files"),
                _files_with_status(BAD_HEADER).alias("bad_header_files"),
            )
        )
        network = DistrictNetworks(
            folders.only(folder_checks.filter("complete")), session_log
        )
        # Labels come from the next row, so each zone's last row is unlabelled.
        has_enough_rows = count("*") - count_distinct("grid") >= MIN_LABELLED_ROWS
        all_checks = folder_checks.join(
            network.hourly.groupBy(*FOLDER_KEYS).agg(has_enough_rows.alias("enough")),
            join_keys,
            "left",
        )
        status = (
            when(~col("complete"), STOPPED)
            .when(col("enough"), DONE)
            .otherwise(TOO_SMALL)
            .alias("status")
        )
        statuses = materialize(
            all_checks.select(
                *FOLDER_KEYS, status, "missing_files", "bad_header_files"
            ),
            "status",
        )

        network.hourly = network.hourly.join(
            statuses.filter(col("status") == TOO_SMALL), join_keys, "anti"
        )
        run(network, output, settings)
        statuses.write.mode("overwrite").parquet(f"{output}/status")
    return spark.read.schema(statuses.schema).parquet(f"{output}/status")


def with_metrics(statuses: DataFrame, output: str) -> DataFrame:
    """Join each folder's status to its nine metrics. A folder without results gets one row with null metrics."""
    metrics = METRICS.read(statuses.sparkSession, output, FOLDER_KEYS)
    return statuses.join(metrics, list(FOLDER_KEYS), "left").select(
        *metrics.columns, "status"
    )


def with_result_summary(statuses: DataFrame, output: str) -> DataFrame:
    """Add each folder's result row counts, mean utilization and total holdout energy."""
    results = runs.read_results(statuses.sparkSession, output, FOLDER_KEYS)
    table_aggregations = [
        (results.zone_indices, {"zone_count": count("*")}),
        (results.tariffs, {"tariff_rows": count("*")}),
        (
            results.what_if,
            {
                "what_if_rows": count("*"),
                "holdout_target_kwh": F.sum("target_volume_kwh"),
            },
        ),
        (results.hourly_features, {"avg_utilization_rate": avg("utilization_rate")}),
    ]
    summary = statuses
    for table, aggregations in table_aggregations:
        per_folder = table.groupBy(*FOLDER_KEYS).agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        summary = summary.join(per_folder, list(FOLDER_KEYS), "left")
    count_columns = ["zone_count", "tariff_rows", "what_if_rows"]
    return summary.fillna(0, count_columns).select(
        *statuses.columns, *count_columns, "avg_utilization_rate", "holdout_target_kwh"
    )


def _files_with_status(status: str) -> Column:
    return sort_array(collect_list(when(col("status") == status, col("file_name"))))
