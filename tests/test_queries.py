"""Tests that queries match their reference SQL, where one exists, on both typical and edge-case data."""

import pytest

from curbcast.queries.backtests import append_naive_runs
from curbcast.queries.backtests_sql import APPENDED_NAIVE_PREDICTIONS
from curbcast.queries.streams import stream_live_forecasts
from curbcast.queries.streams_sql import ON_TIME_LIVE_FORECASTS
from tests.helpers import (
    QUERIES,
    SQL,
    assert_matches_sql,
    assert_same_table,
    rows_of,
    run_sql,
    run_together,
)


@pytest.fixture(scope="module")
def empty_results(spark, empty_dir):
    return run_together(spark, QUERIES, empty_dir)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(query_results, data_dir, name):
    assert_same_table(
        query_results(data_dir)[name].result(), run_sql(SQL[name], data_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, name):
    grand_total = {"month": None, "trip_rows": 0, "zone_count": 0, "zone_hours": 0}
    assert empty_results[name].result().to_pylist() == (
        [grand_total] if name == "approx_panel_size" else []
    )


def test_appended_naive_runs_are_retained_with_distinct_run_ids(spark, data_dir):
    predictions_df = append_naive_runs(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("run_id"), APPENDED_NAIVE_PREDICTIONS, data_dir
    )
    run_no_by_id = dict(rows_of(predictions_df.select("run_id", "run_no").distinct()))
    assert sorted(run_no_by_id.values()) == [1, 2, 3]


def test_live_forecasts_match_reference_sql_when_all_trips_arrive_together(
    spark, data_dir
):
    assert_matches_sql(
        stream_live_forecasts(spark, data_dir), ON_TIME_LIVE_FORECASTS, data_dir
    )
