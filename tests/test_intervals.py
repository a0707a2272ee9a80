"""Test utilization prediction intervals against sorted forecast errors and on out-of-sample rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import sorted_rows
from tests.networks import create_df
from voltfare.operators import intervals, pricing

FORECASTS_SCHEMA = "predicted_utilization_rate double, target_utilization_rate double"
STEP = 1 / intervals.QUANTIZATION_STEPS


def create_priced_df(spark, rows):
    return pricing.with_tariff(create_df(spark, FORECASTS_SCHEMA, rows))


def random_forecasts(seed, count):
    """Generate (predicted, actual) pairs whose error variance and upward bias grow with the prediction."""
    rng = np.random.default_rng(seed)
    predicted = rng.uniform(0, 1.2, count)
    actual = (0.9 * predicted + rng.normal(0, 0.02 + 0.15 * predicted)).clip(0, 1.5)
    return list(zip(predicted.tolist(), actual.tolist()))


def test_margins_match_order_statistics_and_reach_out_of_sample_coverage_per_signal(
    spark,
):
    calibration_df = create_priced_df(spark, random_forecasts(1, 12_000))
    margins_df = intervals.calibrate_margins(calibration_df, 0.8)
    calibration_pdf = calibration_df.toPandas()
    for signal, lower_margin, upper_margin in sorted_rows(margins_df):
        signal_pdf = calibration_pdf[calibration_pdf["pricing_signal"] == signal]
        errors = np.sort(
            signal_pdf["predicted_utilization_rate"]
            - signal_pdf["target_utilization_rate"]
        )
        rank = -(-(len(errors) + 1) * 9 // 10)
        assert (lower_margin, upper_margin) == pytest.approx(
            (errors[rank - 1], -errors[-rank]), abs=STEP
        )

    intervals_df = intervals.with_prediction_intervals(
        create_priced_df(spark, random_forecasts(2, 12_000)), margins_df
    )
    report = {
        row.pricing_signal: row
        for row in intervals.coverage_by_signal(intervals_df).collect()
    }
    assert [row.coverage for row in report.values()] == pytest.approx(
        [0.8] * 3, abs=0.025
    )
    assert (
        report["DISCOUNT"].mean_width
        < report["BASELINE"].mean_width
        < report["SURGE"].mean_width
    )


def test_signal_with_too_few_calibration_rows_falls_back_to_full_range(spark):
    calibration_rows = (
        [(0.5, 0.5)] * 17
        + [(0.5, 0.375), (0.5, 0.75)]
        + [(1.0, 1.0)] * 18
        + [(1.0, None), (None, 0.5)]
    )
    margins_df = intervals.calibrate_margins(create_priced_df(spark, calibration_rows))
    assert sorted_rows(margins_df) == [("BASELINE", 0.125, 0.25)]

    test_df = create_priced_df(
        spark, [(0.5, 0.75), (0.5, 0.76), (0.75, None), (1.0, 0.0), (None, 0.2)]
    )
    intervals_df = intervals.with_prediction_intervals(test_df, margins_df).withColumn(
        "tariff_high", F.round("tariff_high", 2)
    )
    assert sorted_rows(
        intervals_df,
        "utilization_low",
        "utilization_high",
        "tariff_high",
        "signal_is_firm",
        "covered",
    ) == [
        *[(0, 1.5, 21.75, False, True)] * 2,
        (0.375, 0.75, 15, True, False),
        (0.375, 0.75, 15, True, True),
        (0.625, 1.0, 21.1, False, None),
    ]


def test_empty_input_reports_zero_counts_and_null_coverage(spark):
    empty_df = create_priced_df(spark, [])
    report_df = intervals.coverage_by_signal(
        intervals.with_prediction_intervals(
            empty_df, intervals.calibrate_margins(empty_df)
        )
    )
    assert sorted_rows(report_df) == [
        (signal, 0, None, None, None) for signal in sorted(pricing.SIGNALS)
    ]


@pytest.mark.parametrize("coverage", [0, 1, 90])
def test_rejects_out_of_range_coverage(spark, coverage):
    with pytest.raises(ValueError, match="between 0 and 1"):
        intervals.calibrate_margins(create_priced_df(spark, []), coverage)
