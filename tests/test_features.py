"""Tests for trip aggregation, feature engineering and train/test splits."""

import math
from datetime import datetime
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from curbcast.errors import InvalidSettingError, MissingColumnError
from curbcast.operators.demand import fill_missing_hours, build_hourly_fact
from curbcast.operators.features import (
    HISTORY_FEATURES,
    available_features,
    compute_feature_statistics,
    build_feature_table,
    add_history_features,
)
from curbcast.operators.layouts import resolve_pickup_columns
from curbcast.operators.quantiles import compute_exact_quantiles
from curbcast.operators.splits import (
    compute_cutoffs,
    count_rows_per_hour,
    split_features,
    build_validation_split,
)
from curbcast.runtime import create_local_dataframe
from tests.helpers import assert_same_rows, fact_frame, hour, rows_of, hourly_fact_rows


@pytest.fixture
def ramp(spark):
    """Build the feature table for 200 consecutive hours with pickup counts 1, 2, ..., 200."""
    return build_feature_table(fact_frame(spark, hourly_fact_rows(range(1, 201))))


@pytest.mark.parametrize(
    "columns, chosen",
    [
        (
            "pickup_zone_id pickup_datetime PULocationID tpep_pickup_datetime",
            ("tpep_pickup_datetime", "PULocationID"),
        ),
        (
            "pickup_datetime_ts pickup_zone_id PUlocationID",
            ("pickup_datetime_ts", "PUlocationID"),
        ),
        (
            "TPEP_PICKUP_DATETIME pickup_datetime pulocationid pickup_zone_id",
            ("pickup_datetime", "pickup_zone_id"),
        ),
    ],
)
def test_pickup_columns_resolve_to_highest_priority_exact_match(spark, columns, chosen):
    assert (
        resolve_pickup_columns(
            create_local_dataframe(
                spark, [], ", ".join(f"{name} string" for name in columns.split())
            )
        )
        == chosen
    )


@pytest.mark.parametrize("schema", ["pickup_datetime string", "pu_location_id int"])
def test_missing_time_or_zone_column_raises_with_accepted_names(spark, schema):
    with pytest.raises(MissingColumnError, match="tpep_pickup_datetime.*PULocationID"):
        resolve_pickup_columns(create_local_dataframe(spark, [], schema))


def test_dirty_trips_are_aggregated_without_cleaning(spark):
    trips = [
        ("2015_01", "2015-01-03 10:00:00", 1, 9),
        ("2015_01", "2015-01-03 10:59:59", 1, 9),
        ("2015_01", "2015-01-03 10:59:59", 1, 9),
        ("2015_01", "2015-01-05 00:00:00", 1, 9),
        ("2015_01", "junk", 1, 9),
        ("2015_01", "2014-12-31 23:30:00", 2, 9),
        ("2015_01", "2015-01-04 08:15:00", None, 9),
    ]
    trips_df = create_local_dataframe(
        spark,
        trips,
        "month string, pickup_datetime string, pu_location_id int, pickup_zone_id int",
    )
    columns = ("zone_id", "ts_hour", "pickups", "hour", "dow", "is_weekend", "lag1")
    assert rows_of(build_feature_table(build_hourly_fact(trips_df)), *columns) == [
        (None, datetime(2015, 1, 4, 8), 1, 8, 1, 1, None),
        (1, None, 1, None, None, 0, None),
        (1, datetime(2015, 1, 3, 10), 3, 10, 7, 1, 1),
        (1, datetime(2015, 1, 5, 0), 1, 0, 2, 0, 3),
        (2, datetime(2014, 12, 31, 23), 1, 23, 4, 0, None),
    ]


def test_hourly_fact_uses_session_time_zone_and_preserves_zone_id_type(spark):
    trips_df = spark.sql(
        "SELECT '2016_01' month, TIMESTAMP '2016-01-01 10:30:00Z' pickup_datetime, 'a' pu_location_id"
    )
    assert rows_of(build_hourly_fact(trips_df)) == [("2016_01", "a", hour(5), 1)]


def test_lags_and_rolling_means_of_linear_series(ramp):
    by_hour = {row[0]: row[1:] for row in rows_of(ramp, "ts_hour", *HISTORY_FEATURES)}
    assert by_hour[hour(0)] == (None, None, None, None, None)
    assert by_hour[hour(1)] == (1, None, None, 1.0, 1.0)
    assert by_hour[hour(24)] == (24, 1, None, 12.5, 12.5)
    assert by_hour[hour(168)] == (168, 145, 1, 156.5, 84.5)
    assert by_hour[hour(199)] == (199, 176, 32, 187.5, 115.5)


FACT_KEYS = st.tuples(
    st.sampled_from("ab"),
    st.sampled_from([None, 1]),
    st.none() | st.integers(0, 30).map(hour),
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.dictionaries(FACT_KEYS, st.integers(1, 10**12), max_size=40))
def test_history_features_use_row_based_windows_over_preceding_rows(spark, counts):
    expected = []
    for key in counts:
        series_keys = sorted(
            (other for other in counts if other[:2] == key[:2]),
            key=lambda other: other[2] or datetime.min,
        )
        history = [counts[other] for other in series_keys[: series_keys.index(key)]]
        lag = history[-2] if len(history) >= 2 else None
        expected.append(
            (*key, counts[key], lag, float(np.mean(history[-3:])) if history else None)
        )
    fact_df = fact_frame(spark, [(*key, count) for key, count in counts.items()])
    assert_same_rows(
        rows_of(add_history_features(fact_df, lags={"lag2": 2}, means={"mean3": 3})),
        expected,
    )


def test_fill_missing_hours_covers_full_month_and_preserves_valid_counts(spark):
    valid_rows = [
        ("2016_03", 1, datetime(2016, 3, 13, 2), 5),
        ("2016_03", 1, datetime(2016, 3, 31, 23), 2),
    ]
    invalid_rows = [
        ("2016_03", 1, hour(0), 9),
        ("2016_03", None, hour(0, 3), 9),
        ("2016_03", 2, None, 9),
    ]
    filled_rows = rows_of(
        fill_missing_hours(fact_frame(spark, valid_rows + invalid_rows))
    )
    assert [row[2] for row in filled_rows] == [hour(offset, 3) for offset in range(744)]
    assert [row for row in filled_rows if row[3]] == valid_rows


def test_missing_optional_features_are_skipped_and_lags_are_required(ramp):
    assert available_features(ramp.drop("dow", "roll24_mean")) == (
        "hour",
        "is_weekend",
        "lag1",
        "lag24",
        "lag168",
        "roll168_mean",
    )
    with pytest.raises(MissingColumnError, match="lacks lag24"):
        split_features(ramp.drop("lag24"))


def test_train_test_split_excludes_warm_up_period(ramp):
    split = split_features(ramp)
    assert rows_of(split.cuts, "cut", "train_rows", "test_rows") == [(hour(193), 26, 6)]
    assert rows_of(split.train, "ts_hour") == [
        (hour(offset),) for offset in range(168, 194)
    ]
    assert rows_of(split.test, "ts_hour") == [
        (hour(offset),) for offset in range(194, 200)
    ]


def test_validation_split_excludes_test_rows(ramp):
    split = build_validation_split(ramp, 0.6, 0.8)
    assert rows_of(split.cuts, "train_rows", "test_rows") == [(20, 6)]
    assert rows_of(split.rows, "ts_hour")[-1] == (hour(193),)


@pytest.mark.parametrize("split_q", [-0.1, 1.0, 80, float("nan")])
def test_invalid_split_quantile_is_rejected(ramp, split_q):
    with pytest.raises(InvalidSettingError):
        split_features(ramp, split_q)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.integers(0, 12), min_size=1, max_size=60))
def test_cutoffs_match_full_sort_and_never_split_an_hour(spark, hours):
    quantiles = [Fraction(percent, 100) for percent in range(0, 100, 5)]
    expected = []
    for quantile in quantiles:
        cutoff = sorted(hours)[max(1, math.ceil(quantile * len(hours))) - 1]
        train_rows = sum(offset <= cutoff for offset in hours)
        expected.append(
            ("m", float(quantile), hour(cutoff), train_rows, len(hours) - train_rows)
        )
    fact_df = fact_frame(
        spark, [("m", zone, hour(offset), 1) for zone, offset in enumerate(hours)]
    )
    assert rows_of(compute_cutoffs(count_rows_per_hour(fact_df), quantiles)) == expected


def test_constant_feature_has_null_correlation(spark):
    stats_df = compute_feature_statistics(
        build_feature_table(fact_frame(spark, hourly_fact_rows(range(1, 181))))
    )
    by_feature = {
        row[0]: row[1:]
        for row in rows_of(stats_df, "feature", "std_value", "correlation")
    }
    assert by_feature["dow"] == (0.0, None)
    assert by_feature["lag1"] == pytest.approx((np.std(range(12)), 1.0))


def test_exact_quantiles_handle_ties_outliers_and_few_buckets(spark):
    rng = np.random.default_rng(3)
    groups = {
        "spread": [*rng.normal(size=200), -1e12, 1e9],
        "tied": [0.0] * 150 + [1e-300, 1.0, 1.0 + 2**-52] * 20,
        "single": [4.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark,
        [*rows, ("single", None), ("single", float("nan"))],
        "name string, value double",
    )
    expected = [
        (
            name,
            decile / 10,
            sorted(values)[math.ceil(Fraction(decile, 10) * len(values)) - 1],
        )
        for name, values in sorted(groups.items())
        for decile in (1, 8, 9)
    ]
    assert (
        rows_of(
            compute_exact_quantiles(df, ["name"], "value", [0.1, 0.8, 0.9], buckets=8)
        )
        == expected
    )
