"""End-to-end tests for pipeline runs and their result files."""

import csv
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, run_reference_query, computed_ahead
from tests.networks import (
    SMALL_MODEL_SETTINGS,
    at,
    tick_clock_rows,
    district_files,
    empty_network,
    export_line_rows,
    create_df,
    write_tables,
    zone,
)
from voltfare.config import Settings, TariffPolicy
from voltfare.operators import metrics
from voltfare.operators.exports import ExportFolders
from voltfare.plans import districts, runs
from voltfare.plans.network import DistrictNetworks, FeedNetwork
from voltfare.plans.panel import build_panel
from voltfare.queries import districts as district_queries
from voltfare.queries import runs as queries
from voltfare.sources.results import read_csv
from voltfare.sources.schemas import INPUT_SCHEMAS

LABELLED_ROWS = 10 * 239 + 1
HELD_OUT_ROWS = 479


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("results")


@pytest.fixture(scope="module")
def results(spark, seasonal_folder, output):
    return runs.run_tariffs(
        FeedNetwork(spark, seasonal_folder), str(output), SMALL_MODEL_SETTINGS
    )


def test_run_writes_five_consistent_tables(results):
    row_counts = {name: df.count() for name, df in vars(results).items()}
    assert row_counts == {
        "hourly_features": LABELLED_ROWS,
        "zone_indices": 11,
        "tariffs": LABELLED_ROWS,
        "what_if": HELD_OUT_ROWS,
        "metrics": 9,
    }
    assert_same_rows(results.metrics, metrics.run_metrics(results.what_if))
    assert (
        results.what_if.select(results.tariffs.columns)
        .exceptAll(results.tariffs)
        .isEmpty()
    )
    cluster_cols = ["grid", "spatial_cluster"]
    assert_same_rows(
        results.hourly_features.select(cluster_cols).distinct(),
        results.zone_indices.select(cluster_cols),
    )


@pytest.mark.usefixtures("results")
@pytest.mark.parametrize("table", ["hourly_features", "tariffs", "what_if"])
def test_output_files_have_headers_and_are_sorted_by_zone_and_hour(output, table):
    parts = sorted(Path(output, table).glob("*.csv"))
    rows = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    keys = [(int(row["grid"]), row["hour_start"]) for row in rows]
    assert keys == sorted(set(keys))
    assert (10, "2024-03-10 02:00:00") in keys


def test_single_table_queries_match_run_output(spark, seasonal_folder, results):
    table_queries = {
        "metrics": queries.tariff_run_end_to_end,
        "tariffs": queries.forecast_tariff_table,
        "what_if": queries.holdout_what_if_table,
    }
    jobs = {
        name: partial(query, spark, seasonal_folder, SMALL_MODEL_SETTINGS)
        for name, query in table_queries.items()
    }
    with computed_ahead(jobs) as get_result:
        for name in table_queries:
            assert_same_rows(get_result(name), getattr(results, name))


def test_run_lists_files_once_per_table(spark, seasonal_folder, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "voltfare.sources.results.read_csv", read_csv_spy := Mock(wraps=read_csv)
    )
    tables = vars(
        runs.run_full_baseline(FeedNetwork(spark, seasonal_folder), str(tmp_path))
    )
    assert read_csv_spy.call_count == len(tables)
    for name, df in tables.items():
        assert {Path(file).parent.name for file in df.inputFiles()} == {name}


def test_district_features_are_independent_of_other_districts(spark, seasonal_folder):
    # Zone 3 has no charging duration readings, neighbours or stations; zone 4 has a pile count of zero.
    target_files = district_files([1, 3, 4], 2.0)
    target_files.update(
        {
            name: district_files([1, 4], 2.0)[name]
            for name in ("duration.csv", "adj.csv")
        }
    )
    target_files["information.csv"] = target_files["information.csv"].replace(
        "4,4,10,", "4,4,0,"
    )
    target_files["stations.csv"] = "latitude,longitude,fast,slow,count\n50.2,9,1,1,2"
    other_files = district_files(list(range(1, 13)), 9.0)
    other_files["information.csv"] = other_files["information.csv"].replace(
        ",10,2,8,", ",40,2,38,"
    )

    def build_target_features(lines):
        session_log = FeedNetwork(spark, seasonal_folder).session_log
        panel = build_panel(
            DistrictNetworks(
                ExportFolders(create_df(spark, INPUT_SCHEMAS["export_lines"], lines)),
                session_log,
            )
        )
        return panel.rows.where(col("folder_id") == 1)

    inputs = {
        "alone": export_line_rows(1, target_files),
        "among others": export_line_rows(1, target_files)
        + export_line_rows(2, other_files),
    }
    with computed_ahead(
        {case: partial(build_target_features, lines) for case, lines in inputs.items()}
    ) as get_result:
        assert get_result("alone").num_rows == 3 * 6
        assert_same_rows(get_result("among others"), get_result("alone"))


def test_rerun_removes_stale_district_partitions_and_reports_failure_reasons(
    spark, tmp_path
):
    def run_pipeline(folders, flat_tariff):
        lines = [
            line
            for folder_id, files in folders.items()
            for line in export_line_rows(folder_id, files)
        ]
        inputs = create_df(spark, INPUT_SCHEMAS["export_lines"], lines), create_df(
            spark, INPUT_SCHEMAS["charge_sessions"], []
        )
        settings = Settings(policy=TariffPolicy(flat_tariff=flat_tariff))
        return districts.run_districts(
            *inputs, str(tmp_path), settings, runs.run_full_baseline
        )

    valid_files = district_files([4, 8], 2.0)
    run_pipeline({1: valid_files, 2: valid_files, 3: valid_files, 4: valid_files}, 15.0)
    invalid_files = {
        **valid_files,
        "time.csv": "",
        "adj.csv": "",
        "price.csv": "tick,4\n1,1",
    }
    status_df = run_pipeline(
        {1: valid_files, 2: invalid_files, 3: district_files([4, 8], 2.0, hours=1)},
        30.0,
    )
    assert sorted(
        map(tuple, districts.with_result_summary(status_df, str(tmp_path)).collect())
    ) == [
        (1, "done", [], [], 2, 10, 2, pytest.approx(0.4), 8),
        (2, "stopped", ["adj.csv", "time.csv"], ["price.csv"], 0, 0, 0, None, None),
        (3, "too_small", [], [], 0, 0, 0, None, None),
    ]
    assert {path.name for path in tmp_path.rglob("folder_id=*")} == {"folder_id=1"}


def test_run_reports_status_when_all_districts_fail_validation(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            "export_lines": export_line_rows(5, {"notes.txt": "x"}),
            "charge_sessions": [],
        },
    )
    (row,) = district_queries.export_folder_run_status(spark, folder).collect()
    assert (row.status, len(row.missing_files), row.tariff_rows) == ("stopped", 9, 0)


def test_metrics_are_computed_for_each_complete_district(spark, sample_folder):
    result_pdf = district_queries.export_folder_tariff_run(
        spark, sample_folder, SMALL_MODEL_SETTINGS
    ).toPandas()
    metrics_pdf = result_pdf[result_pdf["status"] == "done"].pivot(
        index="folder_id", columns="metric", values="value"
    )
    manifest_pdf = run_reference_query(
        "export_folder_ingest", sample_folder
    ).to_pandas()
    assert set(result_pdf["folder_id"]) == set(manifest_pdf["folder_id"])
    assert set(metrics_pdf.index) == set(
        manifest_pdf.loc[manifest_pdf["folder_complete"], "folder_id"]
    )
    assert set(metrics_pdf.columns) == set(metrics.METRIC_NAMES)
    assert (metrics_pdf["RMSE"] >= metrics_pdf["MAE"]).all()
    assert metrics_pdf["Pricing Efficiency Score"].between(13.2, 21.75).all()


def test_district_metrics_match_between_csv_and_feed_inputs(spark, tmp_path):
    grids = [1, 2, 3]
    lines = export_line_rows(1, district_files(grids, 3.75)) + export_line_rows(
        2, district_files([2, 3, 4, 5], 1.0)
    )
    folder = write_tables(tmp_path, {"export_lines": lines, "charge_sessions": []})
    feeds = {
        **empty_network(),
        "zones": [zone(grid) for grid in grids],
        "tick_clock": tick_clock_rows(6, 2),
    }
    for row in (
        run_reference_query("wide_readings_unpivot", folder)
        .filter(pc.field("folder_id") == 1)
        .to_pylist()
    ):
        meter = [1] if row["measure"] in ("volume", "duration") else []
        feeds[f"{row['measure']}_readings"].append(
            (row["grid"], row["tick"] - 1, *meter, row["reading"], at(9))
        )
    write_tables(tmp_path, feeds, part=1)

    csv_metrics_df = district_queries.export_folder_baseline_run(spark, folder).where(
        "folder_id = 1"
    )
    assert_same_rows(
        csv_metrics_df.drop("folder_id", "status"),
        run_reference_query("baseline_run_end_to_end", folder),
    )
