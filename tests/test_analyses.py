"""Edge-case tests for demand patterns and error analyses, with hand-computed expected results."""

import pytest

from curbcast.models.blend import evaluate_blend
from curbcast.models.recursive import forecast_past_month_end
from curbcast.models.smoothing import evaluate_exponential_smoothing
from curbcast.operators import accuracy, patterns
from curbcast.operators.layouts import to_pickup_events
from curbcast.runtime import create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    fact_frame,
    hour,
    rows_of,
    hourly_fact_rows,
    trips_frame,
)

DAILY_SEASONAL_COUNTS = [offset % 24 // 3 for offset in range(744)]


def filter_active_rows(rows):
    return [row for row in rows if row[-1]]


def current_frame(spark, *rows):
    schema = "model string, zone_id bigint, y double, y_hat double, month string, ts_hour timestamp_ntz"
    return create_local_dataframe(
        spark, [(*row, "2016_01", hour(0)) for row in rows], schema
    )


def test_gap_report_counts_lags_misaligned_by_gap(spark):
    report_df = patterns.build_gap_report(
        fact_frame(
            spark, filter_active_rows(hourly_fact_rows([1, 1, 0, 0, 0, 1, 1, 1]))
        ),
        lags=[2],
    )
    assert rows_of(
        report_df, "active_hours", "gaps", "longest_gap", "lag2_rows", "lag2_off"
    ) == [(5, 1, 3, 3, 2)]


def test_spike_requires_history_and_more_than_three_times_the_mean(spark):
    at_threshold = hourly_fact_rows([2] * 24 + [6], zone=1)
    short_history = hourly_fact_rows([2] * 23 + [99], zone=2)
    interrupted = filter_active_rows(
        hourly_fact_rows([2] * 24 + [7, 20, 0, 30], zone=3)
    )
    spikes_df = patterns.detect_spikes(
        fact_frame(spark, at_threshold + short_history + interrupted)
    )
    assert rows_of(spikes_df.drop("month")) == [
        (3, hour(24), hour(25), 2, 27, 20),
        (3, hour(27), hour(27), 1, 30, 30),
    ]


def test_outage_detection_flags_evening_gap_and_ignores_low_demand_nights(spark):
    counts = [
        0 if 66 <= offset < 69 else count
        for offset, count in enumerate(DAILY_SEASONAL_COUNTS)
    ]
    outages_df = patterns.detect_outages(
        fact_frame(spark, filter_active_rows(hourly_fact_rows(counts)))
    )
    assert_same_rows(
        rows_of(outages_df), [("2016_01", 1, hour(66), hour(68), 3, 3 * 6 * 30 / 31)]
    )


def test_outage_spans_midnights_and_zero_counts_but_excludes_month_boundaries(spark):
    counts = [0] * 22 + [310, 31] + [0] * 49 + [62] + [0] * 100
    outages_df = patterns.detect_outages(
        fact_frame(spark, hourly_fact_rows(counts) + hourly_fact_rows([999], zone=2))
    )
    assert_same_rows(
        rows_of(outages_df),
        [("2016_01", 1, hour(24), hour(72), 49, 2 * (310 + 31 + 62) / 31)],
    )


def test_rollup_peak_sums_zones_and_breaks_ties_by_earliest_hour(spark):
    fact_rows = filter_active_rows(
        hourly_fact_rows([4, 3, 0], zone=1) + hourly_fact_rows([0, 3, 3], zone=2)
    ) + [("2016_01", 9, None, 50)]
    zones_df = create_local_dataframe(
        spark, [(1, "North"), (2, "North")], "location_id bigint, borough string"
    )
    rollup_df = patterns.roll_up_demand(fact_frame(spark, fact_rows), zones_df)
    assert rows_of(
        rollup_df, "level", "borough", "zone_id", "pickups", "peak_hour", "peak_pickups"
    ) == [
        ("all", None, None, 63, hour(1), 6),
        ("borough", None, None, 50, None, None),
        ("borough", "North", None, 13, hour(1), 6),
        ("zone", None, 9, 50, None, None),
        ("zone", "North", 1, 7, hour(0), 4),
        ("zone", "North", 2, 6, hour(1), 3),
    ]


def test_drift_covers_retained_dropped_and_new_zones(spark):
    trips = [
        ("a", hour(1), 1),
        ("a", hour(2), 1),
        ("a", hour(1), 2),
        ("b", None, 1),
        ("c", hour(1), 3),
    ]
    trips += [("c", hour(25), 1)] * 3 + [("c", hour(2), 1)]
    assert rows_of(
        patterns.compute_monthly_drift(to_pickup_events(trips_frame(spark, trips)))
    ) == [
        ("c", 1, "a", 4, 2, 2.0, 0.75),
        ("c", 2, "a", 0, 1, 0.0, None),
        ("c", 3, "a", 1, 0, None, None),
    ]


def test_smoothing_and_recursive_forecast_are_exact_for_pure_daily_seasonality(spark):
    fact_df = fact_frame(
        spark, filter_active_rows(hourly_fact_rows(DAILY_SEASONAL_COUNTS))
    )
    assert_same_rows(
        rows_of(evaluate_exponential_smoothing(fact_df)),
        [("2016_01", 1, 148, 0.0, 0.0)],
    )
    next_day = [
        (offset + 1, hour(744 + offset), float(DAILY_SEASONAL_COUNTS[offset]))
        for offset in range(24)
    ]
    assert_same_rows(
        rows_of(forecast_past_month_end(fact_df), "horizon", "ts_hour", "y_hat"),
        next_day,
    )


def test_largest_errors_breaks_ties_by_zone_and_excludes_exact_predictions(spark):
    predictions_df = current_frame(
        spark,
        ("lr", 3, 1, 3),
        ("lr", 2, 5, 7),
        ("lr", 4, 1, 2),
        ("lr", 5, 1, 1),
        ("lr", 6, 1, -1),
    )
    ranked_df = accuracy.largest_errors(predictions_df, top=2)
    assert rows_of(ranked_df, "direction", "position", "zone_id") == [
        ("over", 1, 2),
        ("over", 2, 3),
        ("under", 1, 6),
    ]


def test_scatter_grid_assigns_max_value_to_last_bin(spark):
    grid_df = accuracy.scatter_grid(
        current_frame(
            spark, ("lr", 1, 0, -10), ("rf", 1, 0, 40), ("rf", 2, 99, float("inf"))
        )
    )
    assert rows_of(grid_df.drop("month")) == [
        ("lr", 10, 0, 1, -10, 40),
        ("rf", 10, 49, 1, -10, 40),
    ]


def test_best_model_uses_forest_actuals_and_prefers_linear_model_on_tie(spark):
    predictions_df = current_frame(
        spark,
        ("rf", 1, 10, 11),
        ("lr", 1, 13, 13),
        ("rf", 2, 10, 11),
        ("lr", 2, None, 9),
    )
    assert rows_of(
        accuracy.best_model_by_zone(predictions_df), "zone_id", "rmse_lr", "winner"
    ) == [(1, 3.0, "rf"), (2, 1.0, "lr")]


@pytest.mark.parametrize(
    "forest, linear, weight, error",
    [(11, 7, 0.75, 0.0), (11, 12, 1.0, 1.0), (13, 12, 0.0, 2.0), (12, 12, 0.5, 2.0)],
)
def test_blend_weight_is_optimal_within_unit_interval(
    spark, forest, linear, weight, error
):
    schema = "month string, ts_hour timestamp_ntz, y_true double, y_pred_rf double, y_pred_lr double"
    comparison_df = create_local_dataframe(
        spark,
        [("2016_01", hour(offset), 10, forest, linear) for offset in range(3)],
        schema,
    )
    assert rows_of(
        evaluate_blend(comparison_df),
        "train_rows",
        "test_rows",
        "weight_rf",
        "rmse_blend",
    ) == [(2, 1, weight, error)]
