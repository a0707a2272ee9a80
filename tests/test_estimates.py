"""Tests for approximate results: sketches, plot sampling and pilot effect estimation."""

import math
import random

import pandas as pd
import pytest

from tests.comparing import run_reference_query, sorted_rows
from tests.networks import at, create_df, zone
from voltfare.operators.pilots import assign_pilot_arms, pilot_effects
from voltfare.operators.reports import forecast_sample
from voltfare.queries import readings, reports, sessions, tariffs
from voltfare.sources.results import TARIFFS
from voltfare.sources.schemas import INPUT_SCHEMAS


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile):
    """Assert that the quantile estimate has a relative rank error of at most 0.001."""
    sorted_values = sorted(values)
    min_rank = max(math.floor((quantile - 0.001) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + 0.001) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-9
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-9
    )


def test_approx_fill_medians_are_within_tolerance(spark, folder):
    reference_pdf = run_reference_query("temporal_gap_fill", folder).to_pandas()
    estimates = sorted_rows(readings.approx_fill_medians(spark, folder))
    assert len(estimates) == 4
    for measure, non_null_count, null_count, estimate in estimates:
        assert (non_null_count, null_count) == (
            reference_pdf[measure].count(),
            reference_pdf[measure].isna().sum(),
        )
        assert_near_quantile(estimate, reference_pdf[measure].dropna(), 0.5)


def test_approx_active_station_counts_are_within_tolerance(spark, folder):
    sessions_pdf = run_reference_query("clean_sessions", folder).to_pandas()
    days = sessions_pdf["connection_time"].dt.normalize()
    periods = {
        "day": days,
        "week": days - pd.to_timedelta(days.dt.weekday, "D"),
        "all": days.clip(upper=days.min()),
    }
    groups = {
        (grain, start): group
        for grain, starts in periods.items()
        for start, group in sessions_pdf.groupby(starts.dt.date)
    }
    estimates = sorted_rows(sessions.approx_active_stations(spark, folder))
    assert [row[:3] for row in estimates] == sorted(
        (*period, len(group)) for period, group in groups.items()
    )
    for grain, start, _, *distinct_counts in estimates:
        assert distinct_counts == pytest.approx(
            list(groups[grain, start][["station_code", "session_id"]].nunique()),
            rel=0.05,
            abs=2,
        )


def test_plot_sample_is_uniform_and_deterministic(spark, sample_folder):
    population = run_reference_query("persistence_tariffs", sample_folder)
    sample_df = reports.forecast_sample(spark, sample_folder)
    repartitioned_sample_df = forecast_sample(
        spark.createDataFrame(population, TARIFFS.columns).repartition(7)
    )
    assert sorted_rows(sample_df, "grid", "hour_start") == sorted_rows(
        repartitioned_sample_df, "grid", "hour_start"
    )

    sample_pdf = (
        sample_df.toArrow()
        .to_pandas()
        .sort_values(["target_volume_kwh", "grid", "hour_start"])
    )
    volumes = sample_pdf[["target_volume_kwh", "predicted_volume_kwh"]].to_numpy()
    assert list(sample_pdf["plot_order"]) == list(range(1, 5001))
    assert (set(sample_pdf["axis_low"]), set(sample_pdf["axis_high"])) == (
        {volumes.min()},
        {volumes.max()},
    )
    population_pdf = population.to_pandas().assign(
        day=lambda pdf: pdf["hour_start"].dt.date
    )
    matched_pdf = population_pdf.merge(
        sample_pdf[["grid", "hour_start"]], validate="1:1"
    )
    for column in ("pricing_signal", "day", "grid"):
        proportions = (
            pdf[column].value_counts(normalize=True)
            for pdf in (population_pdf, matched_pdf)
        )
        assert pd.Series.sub(*proportions, fill_value=0).abs().max() < 0.04


def test_pilot_estimate_recovers_simulated_effect_despite_trend_and_zone_size(spark):
    rng, zones, rows = random.Random(6), [], []
    for grid in range(80):
        # Two cohorts, always-treated zones, and controls. A one-off price spike in all zones is not a pilot start.
        start_day = {0: 3, 1: 6, 2: 0}.get(grid % 5)
        base_energy = rng.uniform(10, 500)
        zones.append(zone(grid, varies=int(start_day is not None)))
        for hour in range(9 * 24):
            day = hour // 24
            is_treated = start_day is not None and hour // 24 >= start_day
            price = 1 + 0.3 * (is_treated and 8 <= hour % 24 <= 10) + 0.5 * (hour == 30)
            energy = base_energy * math.exp(
                0.05 * day - 0.1 * is_treated + rng.gauss(0, 0.1)
            )
            charging_hours = 5 + 0.2 * day - 0.5 * is_treated + rng.gauss(0, 0.3)
            if (grid + day) % 11 or day == start_day:
                rows.append((grid, at(hour), energy, charging_hours, price))
    # Add flagged zones that have no pilot start, no readings, or no control (the only business district).
    zones += [zone(100, varies=1), zone(101, varies=1), (*zone(102)[:-2], 1, 1)]
    rows += [(100, *row[1:]) for row in rows if row[0] == 3]
    rows += [
        new_row
        for row in rows
        if row[0] == 5
        for new_row in [(101, row[1], None, None, row[4]), (102, *row[1:])]
    ]
    schema = (
        "grid bigint, hour_start timestamp_ntz, volume_kwh double, "
        "charging_duration_hours double, historical_price_multiplier double"
    )
    effects = pilot_effects(
        create_df(spark, schema, rows), create_df(spark, INPUT_SCHEMAS["zones"], zones)
    ).collect()

    true_effects = {"log_energy": -0.1, "peak_utilization": -0.05}
    cohort_sizes = {"2024-03-12": 16, "2024-03-15": 16, "all": 32}
    exclusion_counts = {
        "no_before": 16,
        "no_start": 1,
        "no_readings": 1,
        "no_control": 1,
    }
    excluded = {
        (row.outcome, row.cohort): row.pilot_zones
        for row in effects
        if row.effect is None
    }
    assert excluded == {
        (outcome, f"excluded: {reason}"): count
        for outcome in true_effects
        for reason, count in exclusion_counts.items()
    }
    effects = [row for row in effects if row.effect is not None]
    assert len(effects) == len(true_effects) * len(cohort_sizes)
    for row in effects:
        assert (row.pilot_zones, row.control_zones) == (cohort_sizes[row.cohort], 32)
        assert row.effect == pytest.approx(
            true_effects[row.outcome], abs=3 * row.std_error
        )
        assert row.ci_low < row.effect < row.ci_high < true_effects[row.outcome] / 2


def test_pilot_estimate_on_realistic_network(spark, sample_folder):
    overall_effects = (
        tariffs.pilot_effect_estimate(spark, sample_folder)
        .where("cohort = 'all'")
        .collect()
    )
    assert {row.outcome for row in overall_effects} == {
        "log_energy",
        "peak_utilization",
    }
    assert all(row.pilot_zones > 0 and abs(row.effect) < 0.5 for row in overall_effects)
    usage_pdf = tariffs.pilot_zone_usage(spark, sample_folder).toPandas()
    roles_pdf = run_reference_query("pilot_start_dates", sample_folder).to_pandas()
    for row in overall_effects:
        outcome_pdf = usage_pdf[usage_pdf["outcome"] == row.outcome]
        assert sorted(outcome_pdf["grid"]) == sorted(
            roles_pdf.loc[
                roles_pdf["role"].isin(["pilot", "no_start", "no_before"]), "grid"
            ]
        )
        assert (outcome_pdf["usage"] == "used").sum() == row.pilot_zones


def test_pilot_assignment_is_randomized_within_matched_pairs(spark):
    zones_df = create_df(
        spark,
        INPUT_SCHEMAS["zones"],
        [zone(grid, varies=int(grid > 600)) for grid in range(650)],
    )
    near_ties = [(grid, grid % 7 + 1e-9 / (grid + 1)) for grid in range(700)]
    portfolio_df = create_df(
        spark, "grid bigint, avg_utilization_rate double", near_ties
    )
    assignments_df = assign_pilot_arms(portfolio_df, zones_df)
    assert sorted_rows(assignments_df) == sorted_rows(
        assign_pilot_arms(portfolio_df.repartition(5), zones_df)
    )
    ordered = sorted(assignments_df.collect(), key=lambda row: (row.grid % 7, row.grid))
    assert [row.pair_no for row in ordered] == [index // 2 + 1 for index in range(601)]
    assert all(
        {first.arm, second.arm} == {"pilot", "control"}
        for first, second in zip(ordered[::2], ordered[1::2])
    )
    assert 120 < sum(row.arm == "pilot" for row in ordered[::2]) < 180
