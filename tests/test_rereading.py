"""Test that repricing and reporting minimize scans of a run's large tables without changing the results."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.comparing import assert_same_rows, sorted_rows
from tests.networks import create_df
from voltfare.config import Settings
from voltfare.operators import reports
from voltfare.plans import revision, runs
from voltfare.plans.network import FeedNetwork
from voltfare.sources.results import write_and_reload_csv, read_csv


@pytest.fixture(scope="module")
def run(spark, seasonal_folder, tmp_path_factory):
    return runs.run_full_baseline(
        FeedNetwork(spark, seasonal_folder), str(tmp_path_factory.mktemp("run"))
    )


def counted(run):
    """Return an instrumented run and an accumulator counting rows read from its tariffs and hourly features."""
    rows_read = run.tariffs.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {name: getattr(run, name) for name in ("tariffs", "hourly_features")}
    return (
        replace(
            run,
            **{
                name: df.mapInArrow(count_rows, df.schema)
                for name, df in tables.items()
            }
        ),
        rows_read,
    )


def test_repricing_reads_each_row_once(run, tmp_path):
    instrumented_run, rows_read = counted(run)
    repriced_run = revision.reprice(instrumented_run, str(tmp_path), Settings())
    assert rows_read.value == run.tariffs.count() + run.hourly_features.count()
    assert_same_rows(repriced_run.tariffs, run.tariffs)
    for table in ("tariffs", "hourly_features", "what_if"):
        parts = [
            part.read_text().splitlines()[1:]
            for part in sorted((tmp_path / table).glob("part-*"))
        ]
        keys = [
            (int(grid), hour)
            for lines in parts
            for grid, hour, *_ in (line.split(",") for line in lines)
        ]
        assert keys and keys == sorted(keys)


def test_means_from_hour_totals_weight_non_null_values_equally(spark):
    monday = datetime(2024, 2, 26, 8)
    next_monday = datetime(2024, 3, 4, 8)
    schema = "hour_start timestamp_ntz, volume_kwh double, utilization_rate double, queue_length_proxy double"
    rows = [
        (monday, 1.0, None, None),
        (monday, 2.0, 0.25, None),
        (monday, None, None, None),
    ]
    totals_df = reports.hour_totals(
        create_df(spark, schema, [*rows, (next_monday, 9.0, 0.75, None)])
    )
    assert sorted_rows(reports.hour_of_day_profile(totals_df)) == [(8, 4.0, 0.5, None)]
    assert sorted_rows(
        reports.load_heatmap(totals_df).filter("dayofweek = 0"), "h08", "h09"
    ) == [(4.0, 0.0)]


def test_csv_round_trips_timestamps_and_rejects_invalid_dates(spark, tmp_path):
    rows = [
        (1, datetime(1582, 10, 10)),
        (2, datetime(2024, 3, 10, 2)),
        (3, datetime(9999, 12, 31, 23)),
        (4, None),
    ]
    df = spark.createDataFrame(rows, "grid bigint, hour_start timestamp_ntz")
    assert (
        sorted(map(tuple, write_and_reload_csv(df, str(tmp_path / "sound")).collect()))
        == rows
    )
    # Synthetic malformed record: February 30 is not a valid date.
    (tmp_path / "damaged.csv").write_text("grid,hour_start\n1,2024-02-30 08:00:00\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path / "damaged.csv"), df.schema).collect()
