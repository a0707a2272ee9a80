"""Test tariffs, the what-if projection, metrics and reports against hand-calculated examples."""

import pytest

from tests.comparing import column_values, sorted_rows
from tests.networks import at, create_df
from voltfare.config import TariffPolicy
from voltfare.errors import InputError
from voltfare.operators import impact, metrics, pricing, reports, scenario

# Utilization -> (signal, congestion, tariff, projected energy, projected utilization, baseline wait, dynamic wait).
WORKED_EXAMPLES = {
    0.0: ("DISCOUNT", 0.000068, 13.2, 121.36, 0, 0, 0),
    0.15: ("DISCOUNT", 0.000410, 14.1, 119.68, 0.158266, 0, 0),
    0.3: ("BASELINE", 0.002473, 15, 100, 0.3, 0, 0),
    0.8: ("BASELINE", 0.5, 15, 100, 0.8, 0, 0),
    0.81: ("SURGE", 0.529964, 17.338349, 95.635082, 0.800100, 0, 0),
    0.9: ("SURGE", 0.768525, 19.352804, 91.874766, 0.879524, 3, 1.771465),
    1.0: ("SURGE", 0.916827, 21.100675, 88.612074, 0.968114, 9, 7.086828),
    1.5: ("SURGE", 0.999775, 21.75, 87.4, 1.447080, 39, 35.824800),
}
EMPTY_INPUT_METRICS = (None, 0, -100, 0, 0)


def tariffs(spark, utilizations, policy=TariffPolicy()):
    """Price consecutive hours for one zone with exact 100 kWh forecasts, skipping ``None`` utilizations."""
    schema = (
        "grid bigint, hour_start timestamp_ntz, predicted_volume_kwh double, target_volume_kwh double, "
        "predicted_utilization_rate double, target_utilization_rate double"
    )
    rows = (
        (1, at(23 + hour), 100, 100, u, u)
        for hour, u in enumerate(utilizations)
        if u is not None
    )
    return pricing.price(create_df(spark, schema, rows), policy)


def metric_values(metrics_df):
    values = dict(sorted_rows(metrics_df, "metric", "value"))
    return tuple(values[name] for name in metrics.METRIC_NAMES if name in values)


def test_tariffs_and_projection_match_worked_examples(spark):
    what_if_df = scenario.simulate_demand_response(tariffs(spark, WORKED_EXAMPLES))
    columns = [
        "pricing_signal",
        "congestion_probability",
        pricing.TARIFF,
        "simulated_volume_kwh",
    ]
    columns += [
        "simulated_utilization_rate",
        "baseline_waiting_proxy",
        "dynamic_waiting_proxy",
    ]
    for utilization, *actual in sorted_rows(
        what_if_df, "predicted_utilization_rate", *columns
    ):
        assert actual == pytest.approx(WORKED_EXAMPLES[utilization], abs=1e-6)


@pytest.mark.parametrize(
    "policy",
    [
        TariffPolicy(),
        TariffPolicy(20.0, 0.5, 0.5, min_multiplier=0.95, max_multiplier=1.2),
    ],
)
def test_multiplier_is_bounded_and_non_decreasing(spark, policy):
    multipliers = column_values(
        tariffs(spark, [n / 200 for n in range(301)], policy),
        "tariff_multiplier",
        "hour_start",
    )
    assert multipliers == sorted(multipliers)
    assert (multipliers[0], multipliers[-1]) == (
        max(0.88, policy.min_multiplier),
        policy.max_multiplier,
    )


def test_metrics_when_all_hours_use_flat_tariff(spark):
    what_if_df = scenario.simulate_demand_response(tariffs(spark, [0.5, 0.5]))
    assert metric_values(metrics.run_metrics(what_if_df)) == (
        0,
        0,
        1,
        0,
        0,
        0,
        -100,
        0,
        15,
    )


def test_row_at_discount_threshold_uses_flat_tariff_but_counts_as_off_peak(spark):
    assert metric_values(
        metrics.scenario_metrics(
            scenario.simulate_demand_response(tariffs(spark, [0.3]))
        )
    ) == (0, 0, 0, 0, 15)


def test_metrics_and_reports_handle_empty_input(spark):
    empty_df = tariffs(spark, [])
    assert (
        metric_values(metrics.run_metrics(scenario.simulate_demand_response(empty_df)))
        == (None,) * 4 + EMPTY_INPUT_METRICS
    )
    assert [
        row[2:] for row in sorted_rows(scenario.elasticity_sensitivity(empty_df))
    ] == [EMPTY_INPUT_METRICS] * 3
    assert [row[3:] for row in sorted_rows(scenario.threshold_sweep(empty_df))] == [
        (0, 0, *EMPTY_INPUT_METRICS)
    ] * 9
    assert (
        sorted_rows(reports.signal_mix(empty_df), "zone_hours", "share_pct")
        == [(0, None)] * 3
    )
    assert (
        sorted_rows(
            metrics.congestion_calibration(empty_df), "zone_hours", "brier_score"
        )
        == [(0, None)] * 10
    )
    assert reports.tariff_histogram(empty_df).isEmpty()


def test_r2_is_not_a_squared_correlation(spark):
    pairs = {
        1: [(1, 2), (2, 4), (3, 6)],
        2: [(5, 5)],
        3: [(5, 5), (5, 5)],
        4: [(5, 6), (5, 5)],
    }
    schema = (
        "grid bigint, target_volume_kwh double, predicted_volume_kwh double, "
        "target_utilization_rate double, predicted_utilization_rate double"
    )
    errors_df = metrics.error_by_zone(
        create_df(
            spark,
            schema,
            ((grid, *pair, 0, 0) for grid in pairs for pair in pairs[grid]),
        )
    )
    assert sorted_rows(errors_df, "grid", "rmse", "mae")[0] == pytest.approx(
        (1, 2.160247, 2)
    )
    assert column_values(errors_df, "r2_score", "grid") == pytest.approx(
        [-6, None, 1, 0]
    )


def test_select_metrics_raises_on_missing_metric(spark):
    metrics_df = metrics.scenario_metrics(
        scenario.simulate_demand_response(tariffs(spark, [0.5]))
    )
    assert sorted_rows(
        metrics.select_metrics(metrics_df, ["Pricing Efficiency Score"]), "value"
    ) == [(15,)]
    with pytest.raises(InputError, match="RMSE"):
        metrics.select_metrics(metrics_df)


def test_histogram_of_equal_tariffs_spans_one_rupee(spark):
    bins = sorted_rows(reports.tariff_histogram(tariffs(spark, [0.5, 0.6])))
    assert (len(bins), bins[0][1], bins[-1][2]) == (32, 14.5, 15.5)
    assert [(bin_number, count) for bin_number, _, _, count in bins if count] == [
        (17, 2)
    ]


def test_tariff_windows_split_on_signal_change_or_gap_but_not_at_midnight(spark):
    windows_df = impact.tariff_windows(
        tariffs(spark, [0.9] * 5 + [None, 0.9, 0.1, 0.5, 0.1])
    )
    assert sorted_rows(windows_df, "window_start", "window_end", "pricing_signal") == [
        (at(24), at(29), "SURGE"),
        (at(30), at(31), "SURGE"),
        (at(31), at(32), "DISCOUNT"),
        (at(33), at(34), "DISCOUNT"),
    ]


def test_top_zones_break_ties_by_id(spark):
    totals_df = create_df(
        spark,
        "grid bigint, total_volume_kwh double",
        [(3, 1000), (2, 1000), (1, -5), (4, 2000)],
    )
    assert sorted_rows(reports.top_zones(totals_df, count=2)) == [(2, 2, 1), (4, 1, 2)]
