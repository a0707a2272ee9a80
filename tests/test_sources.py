"""Tests for reading and writing schema-validated tables, raw CSV files, ingested folders and scratch storage."""

import threading
import uuid
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import array_join, col, isnull, lit, nullif

from tests.comparing import column_values, sorted_rows
from tests.jobs import tasks_by_job
from tests.networks import (
    NAN,
    create_arrow_table,
    district_files,
    export_line_rows,
    create_df,
)
from voltfare.errors import InputError
from voltfare.plans import ingest
from voltfare.plans.network import FeedNetwork
from voltfare.plans.validation import validate_readings
from voltfare.session import run_together
from voltfare.sources import scratch
from voltfare.sources.csv_files import read_folder_lines, read_session_log
from voltfare.sources.results import LISTING_TASKS_SETTING, METRICS
from voltfare.sources.schemas import INPUT_SCHEMAS
from voltfare.sources.tables import read_table


def test_missing_table_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="table zones is missing"):
        read_table(spark, str(tmp_path), "zones")


def test_schema_error_lists_all_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        create_arrow_table("node_id bigint, weight string", [(1, "1")]),
        tmp_path / "zone_adjacency.parquet",
    )
    with pytest.raises(
        InputError, match="to_grid is missing; column weight is string, not double"
    ):
        read_table(spark, str(tmp_path), "zone_adjacency")


def test_accepts_extra_columns_reordered_columns_and_narrower_types(spark, tmp_path):
    arrow_table = create_arrow_table(
        "note string, weight double, to_grid int, node_id bigint", [("x", NAN, 2, 1)]
    )
    pq.write_table(arrow_table, tmp_path / "zone_adjacency.parquet")
    df = read_table(spark, str(tmp_path), "zone_adjacency")
    assert df.dtypes == [
        ("node_id", "bigint"),
        ("to_grid", "bigint"),
        ("weight", "double"),
    ]
    assert sorted_rows(df) == [(1, 2, None)]


def test_undated_readings_are_quarantined(spark, odd_folder, tmp_path):
    counts_df = validate_readings(FeedNetwork(spark, odd_folder), str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert sorted_rows(quarantine_df.groupBy("feed").count()) == sorted_rows(
        counts_df, "feed", "undated_rows"
    )
    assert sorted_rows(quarantine_df.select("tick").distinct()) == [
        (900,),
        (901,),
        (902,),
        (999,),
    ]


def test_rejects_result_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "metrics").mkdir()
    (tmp_path / "metrics" / "part-0.csv").write_text(
        "metric,metric_group,value\nRMSE,Prediction Metrics,1\n"
    )
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        METRICS.read(spark, str(tmp_path)).collect()


def test_preserves_line_numbers_across_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "300")
    lines = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 300)]
    for name in ("12", "old town"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "time.csv").write_bytes(
            "\r\n".join(lines).encode("utf-8-sig")
        )
    lines_df = read_folder_lines(spark, str(tmp_path))
    for folder_filter in (col("folder_id") == 12, col("folder_id") != 12):
        assert sorted_rows(
            lines_df.filter(folder_filter), "line_no", "line_text"
        ) == list(enumerate(lines, start=1))


def test_same_named_folders_get_distinct_ids_and_id_collisions_raise(spark, tmp_path):
    def create_folder(folder):
        (tmp_path / "sent in" / folder).mkdir(parents=True)
        (tmp_path / "sent in" / folder / "time.csv").write_text(f"header\n{folder}")

    for folder in ("north/march", "south/march", "north/7", "7"):
        create_folder(folder)
    lines_df = read_folder_lines(spark, f"{tmp_path}/sent in/").filter("line_no = 2")
    folder_ids = dict(sorted_rows(lines_df, "line_text", "folder_id"))
    assert len(set(folder_ids.values())) == 4 and folder_ids["7"] == 7
    assert set(
        sorted_rows(
            read_folder_lines(spark, f"{tmp_path}/sent in/north/7"), "folder_id"
        )
    ) == {(7,)}
    create_folder("007")
    with pytest.raises(InputError, match="007 and 7"):
        read_folder_lines(spark, f"{tmp_path}/sent in")


def test_session_log_supports_quoted_commas_and_newlines(spark, tmp_path):
    log_path = tmp_path / "sessions.csv"
    header = "kWhDelivered,note,sessionID,stationID,connectionTime,disconnectTime,doneChargingTime"
    log_path.write_text(
        f'{header}\n7.5,"two\n""lines""",s1,A,"Sat, 09 Mar 2024 08:00:00 GMT",later,\n'
    )
    assert sorted_rows(read_session_log(spark, str(log_path))) == [
        ("s1", "A", "Sat, 09 Mar 2024 08:00:00 GMT", "later", None, "7.5")
    ]
    log_path.write_text("sessionID\ns1\n")
    with pytest.raises(InputError, match="lacks stationID"):
        read_session_log(spark, str(log_path))


def test_reloading_folder_replaces_its_rows_in_all_tables(spark, tmp_path, monkeypatch):
    def ingest_lines(lines):
        return ingest.ingest_folders(
            create_df(spark, INPUT_SCHEMAS["export_lines"], lines), str(tmp_path)
        )

    def read_rows(table, *columns):
        return sorted_rows(ingest.read_loaded(spark, str(tmp_path), table), *columns)

    valid_files = district_files([1, 2], 2.0, hours=1)
    # Synthetic data errors: a renamed column, an unparseable value and a row with a missing field.
    malformed_files = {
        **valid_files,
        "stations.csv": "lat,longitude\n1,2",
        "volume.csv": "timestamp,1,2\n1,oops,4\n2,5",
    }
    ingest_lines(
        export_line_rows(1, malformed_files) + export_line_rows(2, valid_files)
    )
    assert read_rows("quarantine", "folder_id", "line_text") == [
        (1, "1,2"),
        (1, "lat,longitude"),
    ]
    issues_df = ingest.read_loaded(spark, str(tmp_path), "line_issues").withColumn(
        "bad", array_join("bad_cells.text", "|")
    )
    assert sorted_rows(issues_df, "line_no", "ragged", "bad") == [
        (6, False, "oops"),
        (9, True, ""),
    ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest, "_manifest", Mock(side_effect=InterruptedError))
        ingest_lines(export_line_rows(1, valid_files))
    volume_df = ingest.read_loaded(spark, str(tmp_path), "readings").filter(
        "folder_id = 1 AND measure = 'volume'"
    )
    assert column_values(volume_df, "reading", "tick", "grid") == [None, 4, 5, None]

    ingest_lines(export_line_rows(1, valid_files))
    assert (
        read_rows("quarantine", "line_no") == read_rows("line_issues", "line_no") == []
    )
    assert read_rows("manifest", "folder_complete") == [(True,)] * 18
    for table, rows_per_folder in {
        "zones": 2,
        "times": 2,
        "stations": 1,
        "readings": 16,
        "matrix_cells": 8,
    }.items():
        assert (
            read_rows(table, "folder_id")
            == [(1,)] * rows_per_folder + [(2,)] * rows_per_folder
        )


def test_temporary_tables_drops_only_tables_created_in_context(spark):
    def create_scratch_file():
        return Path(
            urlparse(
                scratch.materialize(spark.range(3), "numbers").inputFiles()[0]
            ).path
        )

    outer_path = create_scratch_file()
    with scratch.temporary_tables(spark):
        inner_paths = [
            create_scratch_file(),
            *run_together(spark, [create_scratch_file]),
        ]
    assert outer_path.exists() and outer_path.is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not any(path.exists() for path in inner_paths)


def test_retained_table_outlives_context_until_dropped(spark):
    with scratch.temporary_tables(spark) as retain:
        retained_df = retain(scratch.materialize(spark.range(3), "numbers"), "result")
    path = Path(urlparse(retained_df.inputFiles()[0]).path)
    assert retained_df.count() == 3
    scratch.drop_materialized(retained_df)
    assert not path.exists()


def run_and_count_jobs(spark, func):
    """Call ``func`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return func(), len(sc.statusTracker().getJobIdsForGroup(job_group))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_row_counts_are_collected_by_write_job(spark):
    numbers_df = spark.range(10, numPartitions=3).select(
        nullif("id", lit(4)).alias("n")
    )
    result, job_count = run_and_count_jobs(
        spark,
        lambda: scratch.materialize_counting(
            numbers_df, "n", isnull("n"), col("n") > 2
        ),
    )
    assert (result.rows, result.meeting, result.table.count()) == (10, [1, 6], 10)
    assert job_count <= 1


def test_empty_tables_have_zero_counts_regardless_of_query_plan(spark):
    numbers_df = spark.range(5)
    runtime_empty_df = (
        numbers_df.groupBy("id").count().filter("count > 1").join(numbers_df, "id")
    )
    for empty_df in (spark.range(0), numbers_df.filter(lit(False)), runtime_empty_df):
        assert scratch.materialize_counting(empty_df, "empty", col("id") > 0)[1:] == (
            0,
            [0],
        )


def test_falls_back_to_counting_table_on_observation_timeout(spark, monkeypatch):
    release_event = threading.Event()
    monkeypatch.setattr(Observation, "get", property(lambda _: release_event.wait()))
    monkeypatch.setattr(scratch, "REPORT_WAIT_SECONDS", 0.1)
    assert scratch.materialize_counting(spark.range(7), "numbers", col("id") < 2)[
        1:
    ] == (7, [2])
    release_event.set()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "anything")


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    district_count = 40 + spark.sparkContext.defaultParallelism
    metrics_df = spark.range(district_count).selectExpr(
        "id AS folder_id", "'g' AS metric_group", "'m' AS metric", "1D AS value"
    )
    METRICS.write(metrics_df, str(tmp_path), ["folder_id"])
    with tasks_by_job(spark) as task_counts:
        result_df = METRICS.read(spark, str(tmp_path), ["folder_id"])
    assert sum(task_counts) <= spark.sparkContext.defaultParallelism
    assert column_values(result_df, "folder_id") == list(range(district_count))
    assert spark.conf.get(LISTING_TASKS_SETTING, None) is None
