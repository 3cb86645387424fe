"""Tests for the column expression helpers."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from curbcast.functions import clock, least_squares, months, numbers
from curbcast.runtime import create_local_dataframe

DST_GAP_HOUR = datetime(2016, 3, 13, 2)
EPOCH = datetime(1970, 1, 1)


def evaluate(spark, function, values, data_type):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return df.select(function(col("value"))).toArrow()[0].to_pylist()


def test_parse_time_accepts_supported_formats(spark):
    expected = {
        "2016-03-13 02:30:11": datetime(2016, 3, 13, 2, 30, 11),
        "  2016-02-29T23:59 ": datetime(2016, 2, 29, 23, 59),
        "2016-01-05": datetime(2016, 1, 5),
        "2016-01-05 01:02:03.4": datetime(2016, 1, 5, 1, 2, 3, 400000),
        "2016-01-05 23:59:59." + "9" * 30: datetime(2016, 1, 5, 23, 59, 59, 999999),
    }
    assert evaluate(spark, clock.parse_time, expected, "string") == list(
        expected.values()
    )


def test_parse_time_returns_null_for_invalid_input(spark):
    # These values are intentionally malformed.
    texts = [
        None,
        "",
        "n/a",
        "2015-02-29",
        "2016-01-05 24:00",
        "2016-01-05 10",
        "2016-1-5",
        "2016-01",
        "0000-01-01",
    ]
    texts += [
        "2016-01-05 10:00:00+01:00",
        "2016-01-05\n",
        "\t2016-01-05",
        "2016-01-05T",
        "٢٠١٦-٠١-٠٥",
        "epoch",
    ]
    assert evaluate(spark, clock.parse_time, texts, "string") == [None] * len(texts)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.datetimes(datetime(1, 1, 1), datetime(9999, 1, 1)), min_size=40, max_size=40
    )
)
def test_clock_functions_match_python_for_any_year(spark, generated_times):
    times = [
        *generated_times,
        DST_GAP_HOUR + timedelta(minutes=59),
        datetime(2016, 11, 6, 1, 30),
        datetime(1969, 12, 31, 23, 1),
    ]
    floored = [time.replace(minute=0, second=0, microsecond=0) for time in times]
    hours = [(time - EPOCH) // timedelta(hours=1) for time in floored]
    assert evaluate(spark, clock.floor_hour, [*times, None], "timestamp_ntz") == [
        *floored,
        None,
    ]
    assert evaluate(spark, clock.epoch_hours, floored, "timestamp_ntz") == hours
    assert evaluate(spark, clock.from_epoch_hours, hours, "bigint") == floored


def test_timestamp_arithmetic_ignores_dst(spark):
    midnight = datetime(2016, 3, 13)
    assert evaluate(
        spark, lambda time: clock.add_hours(time, 2), [midnight], "timestamp_ntz"
    ) == [DST_GAP_HOUR]
    assert evaluate(spark, clock.epoch_seconds, [DST_GAP_HOUR], "timestamp_ntz") == [
        1457834400
    ]


def test_weekend_flag(spark):
    days = [datetime(2016, 1, day) for day in (1, 2, 3, 4)]
    assert evaluate(spark, clock.weekend_flag, [*days, None], "timestamp_ntz") == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_month_label_normalization_matches_in_python_and_spark(spark):
    expected = {
        "2016-01": "2016_01",
        " \t2016_01\r\n": "2016_01",
        "2016_02-01": "2016_02-01",
        "2016-02-01": "2016_02_01",
        "2016–01": "2016–01",
        " 2016-01": " 2016_01",
        "": "",
    }
    assert [months.normalize_month_label(raw_label) for raw_label in expected] == list(
        expected.values()
    )
    assert evaluate(spark, months.month_label_column, [*expected, None], "string") == [
        *expected.values(),
        None,
    ]


def test_report_rounding_rounds_decimal_value_half_to_even(spark):
    values = [
        2.125,
        2.375,
        2.675,
        2.665,
        -0.125,
        1e300,
        float("nan"),
        float("-inf"),
        None,
    ]
    expected = [2.12, 2.38, 2.68, 2.66, -0.12, 1e300, None, None, None]
    assert evaluate(spark, numbers.report_rounding, values, "double") == expected


@pytest.mark.parametrize(
    "share, total, place",
    [(0.55, 100, 55), (0.8, 5, 4), (0.8, 6, 5), (0.0, 9, 1), (0.7, 10**15, 7 * 10**14)],
)
def test_quantile_rank_is_exact(spark, share, total, place):
    assert evaluate(
        spark,
        lambda row_count: numbers.quantile_rank(share, row_count),
        [total],
        "bigint",
    ) == [place]


def fit(spark, features, labels, terms=None, ridge=0.0):
    feature_names = [f"x{index}" for index in range(len(features))]
    schema = ", ".join(f"{name} double" for name in (*feature_names, "y"))
    df = create_local_dataframe(
        spark, np.column_stack([*features, labels]).tolist(), schema
    )
    moments_df = df.agg(least_squares.moments(feature_names, "y").alias("sums"))
    fitted_df = moments_df.withColumn(
        "weights", least_squares.solve(col("sums"), terms and lit(terms), ridge)
    )
    return fitted_df.select(
        "weights", least_squares.rmse_from_moments(col("sums"), col("weights"))
    ).first()


@pytest.fixture
def noisy():
    rng = np.random.default_rng(1)
    a = rng.normal(100, 3, 200)
    b = rng.normal(0, 1, 200)
    return a, b, 4 + 2 * a - 3 * b + rng.normal(0, 1, 200)


def test_least_squares_matches_numpy(spark, noisy):
    a, b, y = noisy
    design = np.column_stack([np.ones(200), a, b])
    expected = np.linalg.lstsq(design, y)[0]
    weights, rmse = fit(spark, [a, b], y)
    assert weights == pytest.approx(expected, rel=1e-8)
    assert rmse == pytest.approx(
        np.sqrt(np.mean((design @ expected - y) ** 2)), rel=1e-8
    )


def test_collinear_constant_and_unused_features_get_zero_weight(spark, noisy):
    a, b, y = noisy
    intercept, slope = np.linalg.lstsq(np.column_stack([np.ones(200), a]), y)[0]
    weights, _ = fit(
        spark,
        [np.zeros(200), np.full(200, 0.1), a, a / 3 + 7, b],
        y,
        terms=[0, 1, 2, 3, 4],
    )
    assert weights == pytest.approx([intercept, 0, 0, slope, 0, 0], rel=1e-8)


def test_ridge_does_not_penalize_intercept(spark, noisy):
    a, b, y = noisy
    design = np.column_stack([np.ones(200), a, b])
    expected = np.linalg.solve(design.T @ design + np.diag([0, 50, 50]), design.T @ y)
    assert fit(spark, [a, b], y, ridge=50.0).weights == pytest.approx(
        expected, rel=1e-8
    )
