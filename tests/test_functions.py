"""Tests for column expressions and settings. The malformed input strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.comparing import column_values
from tests.networks import INF, NAN, create_df
from voltfare.config import Holdout, Settings, TariffPolicy
from voltfare.functions import clock, geo, numeric, parsing


def apply_to_values(spark, func, data_type, values):
    df = create_df(spark, f"n int, value {data_type}", enumerate(values))
    return column_values(df.withColumn("value", func(col("value"))), "value", "n")


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(request, set_conf):
    set_conf("spark.sql.ansi.enabled", request.param)


def test_finite_converts_nan_and_infinities_to_null(spark):
    assert apply_to_values(
        spark, numeric.finite, "double", [-1.5, NAN, INF, -INF, None]
    ) == [-1.5, None, None, None, None]


def test_clip_preserves_null(spark):
    assert apply_to_values(
        spark, lambda x: numeric.clip(x, 0, 1.5), "double", [-1, 1, 2, None]
    ) == [0, 1, 1.5, None]


@pytest.mark.usefixtures("either_mode")
def test_numbers_are_parsed_strictly(spark):
    valid_cases = {" 7.5 ": 7.5, "-2": -2, "+1e2": 100, ".5": 0.5, "5.": 5}
    invalid_inputs = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "7,5",
        "7 kWh",
        "7d",
        "0x10",
        "7\n",
        "\t7",
        "٣",
    ]
    expected = [*valid_cases.values(), *[None] * len(invalid_inputs)]
    assert (
        apply_to_values(
            spark, parsing.parse_number, "string", [*valid_cases, *invalid_inputs]
        )
        == expected
    )


@pytest.mark.usefixtures("either_mode")
def test_parse_integer_accepts_unsigned_values_up_to_18_digits(spark):
    inputs = [" 007 ", "9" * 18, "1" * 19, "-1", "1.0", ""]
    assert apply_to_values(spark, parsing.parse_integer, "string", inputs) == [
        7,
        10**18 - 1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.usefixtures("either_mode")
def test_parse_count_accepts_whole_numbers_in_any_numeric_format(spark):
    inputs = ["12", "12.0", "-3", "2.5", "3e9"]
    assert apply_to_values(spark, parsing.parse_count, "string", inputs) == [
        12,
        12,
        -3,
        None,
        None,
    ]


@pytest.mark.usefixtures("either_mode")
def test_supported_timestamp_formats_are_normalized_to_utc(spark):
    equivalent_timestamps = [
        "Sun, 10 Mar 2024 02:15:03 GMT",
        " Tue, 10 Mar 2024 02:15:03 GMT ",
        "2024-03-10 02:15:03",
        "2024-03-10T02:15:03Z",
        "2024-03-10T07:45:03+05:30",
        "2024-03-09 18:15:03-08:00",
        "2024-03-10 01:30:03-00:45",
    ]
    assert set(
        apply_to_values(spark, parsing.parse_utc_time, "string", equivalent_timestamps)
    ) == {datetime(2024, 3, 10, 2, 15, 3)}


@pytest.mark.usefixtures("either_mode")
def test_unsupported_formats_and_invalid_timestamps_parse_to_null(spark):
    inputs = [
        *(
            None,
            "",
            "2024-03-10",
            "2024-03-10 02:15",
            "2024-03-10 02:15:03.5",
            "2024-03-10 02:15:03+0530",
        ),
        *(
            "2023-02-29 00:00:00",
            "2024-03-10 24:00:00",
            "2024-03-10 23:59:60",
            "0000-01-01 00:00:00",
        ),
        *(
            "2024-03-10 02:15:03+25:00",
            "Sun, 31 Apr 2024 02:15:03 GMT",
            "sun, 10 Mar 2024 02:15:03 GMT",
        ),
    ]
    assert set(apply_to_values(spark, parsing.parse_utc_time, "string", inputs)) == {
        None
    }


def test_wall_clock_arithmetic_ignores_daylight_saving_gap(spark):
    times = [datetime(2024, 3, 10, hour, 30) for hour in (1, 2, 3)]
    assert apply_to_values(spark, clock.start_of_hour, "timestamp_ntz", times) == [
        time.replace(minute=0) for time in times
    ]
    first, second, third = apply_to_values(
        spark, clock.hour_number, "timestamp_ntz", times
    )
    assert (second - first, third - first) == (1, 2)
    assert set(apply_to_values(spark, clock.start_of_week, "timestamp_ntz", times)) == {
        date(2024, 3, 4)
    }


def test_haversine_along_the_equator(spark):
    zero = lit(0.0)
    distances = apply_to_values(
        spark,
        lambda lon: geo.haversine_km(zero, zero, zero, lon),
        "double",
        [0, 1, 180, 359],
    )
    assert distances == pytest.approx([0, 111.194927, 20015.086796, 111.194927])


def test_settings_are_updated_by_name():
    settings = Settings().updated(
        {"policy": {"flat_tariff": 18.0}, "holdout": {"order": "time"}}
    )
    assert settings == Settings(
        policy=TariffPolicy(flat_tariff=18.0), holdout=Holdout(order="time")
    )


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"policy": {"flat": 1}}, "no setting policy.flat"),
        ({"policy": {"flat_tariff": 0}}, "flat_tariff"),
        ({"policy": {"discount_threshold": 0.9}}, "thresholds"),
        ({"policy": {"min_multiplier": 2}}, "min_multiplier"),
        ({"holdout": {"share": 1}}, "share"),
        ({"holdout": {"order": "random"}}, "order"),
    ],
)
def test_invalid_settings_are_rejected(changes, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings().updated(changes)
