"""Test repricing a completed run and adding prediction intervals using only its result files."""

from dataclasses import replace
from functools import partial

import pytest

from tests.comparing import assert_same_rows, sorted_rows
from tests.networks import (
    SMALL_MODEL_SETTINGS,
    district_files,
    export_line_rows,
    create_df,
)
from voltfare.cli import main
from voltfare.config import DemandResponse, Settings, TariffPolicy
from voltfare.errors import InputError
from voltfare.plans import districts, revision, runs
from voltfare.plans.network import FeedNetwork
from voltfare.session import run_together
from voltfare.sources.schemas import INPUT_SCHEMAS

REVISED_SETTINGS = replace(
    SMALL_MODEL_SETTINGS,
    policy=TariffPolicy(flat_tariff=22.0, surge_threshold=0.6, discount_threshold=0.4),
    response=DemandResponse(elasticity=-0.6),
)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("runs")


@pytest.fixture(scope="module")
def trained_runs(spark, seasonal_folder, output):
    """Return two independently trained runs: one with the default policy and one with the revised settings."""
    settings_by_run = {"first": SMALL_MODEL_SETTINGS, "second": REVISED_SETTINGS}
    run = partial(runs.run_tariffs, FeedNetwork(spark, seasonal_folder))
    return run_together(
        spark,
        [
            partial(run, str(output / name), settings)
            for name, settings in settings_by_run.items()
        ],
    )


def test_repricing_matches_full_rerun(trained_runs, tmp_path):
    original_run, retrained_run = trained_runs
    repriced_run = revision.reprice(original_run, str(tmp_path), REVISED_SETTINGS)
    for name, df in vars(repriced_run).items():
        assert_same_rows(df, getattr(retrained_run, name))
    changes = dict(
        sorted_rows(
            revision.compare_metrics(original_run, repriced_run), "metric", "change"
        )
    )
    assert (
        changes["RMSE"] == pytest.approx(0) and changes["Pricing Efficiency Score"] > 5
    )


def test_repricing_does_not_overwrite_existing_run(trained_runs, output):
    mtimes_before = {path: path.stat().st_mtime_ns for path in output.rglob("*")}
    with pytest.raises(InputError, match="already holds hourly_features"):
        revision.reprice(trained_runs[0], str(output / "first"), REVISED_SETTINGS)
    assert {
        path: path.stat().st_mtime_ns for path in output.rglob("*")
    } == mtimes_before


def test_every_model_forecast_has_prediction_interval(trained_runs, tmp_path):
    original_run, _ = trained_runs
    intervals_df = revision.write_tariff_ranges(original_run, str(tmp_path))
    assert sorted_rows(intervals_df, "grid", "hour_start") == sorted_rows(
        original_run.tariffs, "grid", "hour_start"
    )
    assert intervals_df.where(
        "utilization_low > utilization_high OR tariff_low > tariff_high"
    ).isEmpty()
    holdout_pdf = intervals_df.join(
        original_run.what_if, ["grid", "hour_start"], "semi"
    ).toPandas()
    assert holdout_pdf.groupby("pricing_signal")["covered"].mean().min() >= 0.9


def test_cli_processes_districts_independently(spark, tmp_path, capsys):
    lines = export_line_rows(1, district_files([4, 8], 2.0)) + export_line_rows(
        2, district_files([4, 8], 4.5)
    )
    inputs = create_df(spark, INPUT_SCHEMAS["export_lines"], lines), create_df(
        spark, INPUT_SCHEMAS["charge_sessions"], []
    )
    districts.run_districts(
        *inputs, f"{tmp_path}/first", Settings(), runs.run_full_baseline
    )

    main(
        f"reprice --results {tmp_path}/first --output {tmp_path}/second --set policy.max_multiplier=1.1".split()
    )
    scores_df = runs.read_results_with_inferred_scope(
        spark, f"{tmp_path}/second"
    ).metrics.where("metric = 'Pricing Efficiency Score'")
    assert sorted_rows(scores_df, "folder_id", "value") == [
        (1, pytest.approx(15)),
        (2, pytest.approx(16.5)),
    ]

    main(
        f"ranges --results {tmp_path}/first --output {tmp_path}/second --district 2 --coverage 0.5".split()
    )
    assert "firm_share" in capsys.readouterr().out
    written_df = spark.read.csv(f"{tmp_path}/second/tariff_ranges", header=True)
    assert sorted_rows(written_df, "pricing_signal") == [("SURGE",)] * 10
