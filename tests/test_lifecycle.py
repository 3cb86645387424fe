"""Tests for point-in-time features, retraining, model promotion and non-zone series keys."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit

from curbcast.errors import InvalidSettingError, MissingForecastError
from curbcast.models.trees import ForestSettings
from curbcast.operators.features import build_feature_table
from curbcast.operators.keys import SeriesKey
from curbcast.plans import backtests, etl
from curbcast.plans.full_run import run_pipeline
from curbcast.plans.late_trips import merge_into_fact
from curbcast.plans.promotion import ModelRegistry, promote_models
from curbcast.plans.report import build_report
from curbcast.plans.retraining import retrain_after_reports, retrain_stale_months
from curbcast.queries.lifecycle import text_key_forecast_run
from curbcast.queries.lifecycle_sql import BOROUGH_LINEAR_FORECASTS
from curbcast.runtime import create_local_dataframe, materialize
from curbcast.sources.monthly import LabelledTables
from curbcast.sources.results import ResultStore
from tests.helpers import (
    TRIP_SCHEMA,
    SimulatedJobFailure,
    assert_matches_sql,
    fact_frame,
    get_file_mtimes,
    hour,
    make_trip_tables,
    rows_of,
    hourly_fact_rows,
    stopping_at,
)

REPORT_SCHEMA = f"report_id long, received_at timestamp_ntz, {TRIP_SCHEMA}"


def hourly_trips(month, zone):
    counts = np.random.default_rng(month + zone).integers(1, 5, 200)
    return [
        (label, time, zone)
        for label, _, time, count in hourly_fact_rows(counts, zone, month)
        for _ in range(count)
    ]


def test_point_in_time_features_use_only_trips_received_before_cutoff(spark, lake):
    minutes_late = [30, 69, 70, 70, 60 * 24 + 9, 60 * 200]
    rows = [
        (trip_id, hour(200 + delay / 60), "2016_01", hour(200.25), 1)
        for trip_id, delay in enumerate(minutes_late)
    ]
    rows += [
        rows[2],
        (7, hour(199), "2016_01", hour(200), 1),
        (8, hour(9, 2), "2016_02", hour(8, 2), 1),
    ]
    feed = LabelledTables(
        {
            "feed": create_local_dataframe(
                spark, rows, f"trip_id long, arrived_at timestamp_ntz, {TRIP_SCHEMA}"
            )
        }
    )
    assert (
        etl.build_training_set(feed, lake, "2016-01")
        == lake.training_set.months()
        == ["2016_01"]
    )

    rows_by_hour = {row[2]: row[3:] for row in rows_of(lake.training_set.read())}
    assert list(rows_by_hour) == [hour(offset) for offset in range(168, 744)]
    assert [
        rows_by_hour[hour(offset)] for offset in (200, 201, 202, 224, 225, 368, 369)
    ] == [
        (6, 0, 0, 0, 0, 0, 0),
        (0, 2, 0, 0, 2 / 24, 2 / 168, 4),
        (0, 0, 0, 0, 4 / 24, 4 / 168, 2),
        (0, 0, 5, 0, 5 / 24, 5 / 168, 1),
        (0, 0, 0, 0, 0, 5 / 168, 1),
        (0, 0, 0, 5, 0, 5 / 168, 1),
        (0, 0, 0, 0, 0, 0, 0),
    ]


def test_retraining_runs_only_for_changed_counts_and_recovers_on_retry(
    spark, lake, store, tmp_path, monkeypatch
):
    trips = make_trip_tables(spark, hourly_trips(1, 1) + hourly_trips(2, 1))
    etl.build_gold_lag(lake, etl.build_fact(trips, lake))
    initial_run_ids = retrain_stale_months(lake.gold_lag, store)
    january_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "month=2016_01" in path.parts
    }

    reports = create_local_dataframe(
        spark, [(1, hour(0, 4), "2016_02", hour(199, 2), 1)] * 2, REPORT_SCHEMA
    )
    with stopping_at(monkeypatch, ResultStore, "append_metrics"), pytest.raises(
        SimulatedJobFailure
    ):
        retrain_after_reports(trips, lake, store, reports)
    retry_run_ids = retrain_after_reports(trips, lake, store, reports)
    assert sorted(initial_run_ids) == ["2016_01", "2016_02"] and list(
        retry_run_ids
    ) == ["2016_02"]

    etl.build_fact(trips, lake, "2016_02")
    assert retrain_after_reports(trips, lake, store, reports) == {}
    run_totals = store.predictions().groupBy("run_id").agg(F.count("*"), F.sum("y"))
    totals_by_run = {run_id: totals for run_id, *totals in run_totals.collect()}
    assert len(totals_by_run) == store.metrics().count() == 3
    assert totals_by_run[retry_run_ids["2016_02"]] == [
        6,
        totals_by_run[initial_run_ids["2016_02"]][1] + 1,
    ]
    assert january_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_promotion_resumes_from_registry_and_keeps_better_model(
    spark, tmp_path, monkeypatch
):
    def make_month_rows(month, train_pickups, test_pickups):
        return hourly_fact_rows([train_pickups] * 194 + [test_pickups] * 6, month=month)

    fact_rows = (
        make_month_rows(1, 10, 10)
        + make_month_rows(2, 50, 12)
        + hourly_fact_rows([5] * 100, month=3)
        + make_month_rows(4, 30, 27)
    )
    features_df = materialize(build_feature_table(fact_frame(spark, fact_rows)))
    features = LabelledTables({"features": features_df})
    registry = ModelRegistry(spark, tmp_path)
    with pytest.raises(MissingForecastError):
        registry.serve(features_df)

    fail_on_february = stopping_at(
        monkeypatch,
        ModelRegistry,
        "record",
        lambda _, decision: decision.month == "2016_02",
    )
    with fail_on_february, pytest.raises(SimulatedJobFailure):
        promote_models(features, registry, ["2016_01", "2016_02"])
    serving_mtimes = get_file_mtimes(tmp_path / "candidates" / "month=2016_01")
    assert rows_of(promote_models(features, ModelRegistry(spark, tmp_path))) == [
        ("2016_01", 6, 0.0, None, None, True, "2016_01"),
        ("2016_02", 6, 38.0, "2016_01", 2.0, False, "2016_01"),
        ("2016_04", 6, 3.0, "2016_01", 17.0, True, "2016_04"),
    ]
    assert get_file_mtimes(tmp_path / "candidates" / "month=2016_01") == serving_mtimes
    assert set(rows_of(registry.serve(features_df), "y_hat")) == {(30.0,)}
    with pytest.raises(InvalidSettingError, match="2015_12 cannot be decided"):
        promote_models(
            LabelledTables({"features": features_df.replace("2016_01", "2015_12")}),
            registry,
        )


def test_string_keys_are_preserved_from_raw_trips_to_report(
    spark, lake, tmp_path, monkeypatch
):
    string_key = element_at(lit(["007", " North"]), col("pu_location_id").cast("int"))
    trips = make_trip_tables(spark, hourly_trips(1, 1) + hourly_trips(1, 2)).read()
    raw = LabelledTables({"trips": trips.withColumn("pu_location_id", string_key)})
    store = ResultStore(spark, tmp_path / "s")
    run = run_pipeline(
        raw, lake, store, forest=ForestSettings(trees=2, max_depth=2, groves=1)
    )
    assert rows_of(run.report.value_ranges, "zone_id", "hours") == [
        (" North", 6),
        ("007", 6),
    ]

    backtests.run_backtest(lake.gold_lag, store, ["lr"])
    filtered_report = build_report(
        ResultStore(spark, tmp_path / "s"), "2016-01", "007", key_name="area"
    )
    assert rows_of(filtered_report.comparison, "area") == [("007",)] * 6

    monkeypatch.delattr(backtests, "split_features")
    with pytest.raises(InvalidSettingError, match="holds bigint keys, not string"):
        backtests.run_backtest(
            lake.gold_lag, ResultStore(spark, tmp_path / "numbers", key_type="int")
        )
    int_key_features = LabelledTables(
        {"features": build_feature_table(fact_frame(spark, hourly_fact_rows([1])))}
    )
    with pytest.raises(InvalidSettingError, match="holds string keys, not bigint"):
        backtests.run_backtest(int_key_features, ResultStore(spark, tmp_path / "s"))


@pytest.mark.parametrize(
    ("name", "from_lookup", "expected"),
    [
        ("borough", True, [(None, 1), ("North", 3)]),
        ("pu_location_id", False, [("1", 1), ("2", 2), ("9", 1)]),
    ],
)
def test_lake_aggregates_trips_and_late_reports_by_series_key(
    spark, lake, name, from_lookup, expected
):
    zones = create_local_dataframe(
        spark, [(1, "North"), (2, "North")], "location_id long, borough string"
    )
    lake.key = SeriesKey(name, "string", zones if from_lookup else None)
    trips = make_trip_tables(spark, [("2016_01", hour(0), zone) for zone in (1, 2, 9)])
    etl.build_fact(trips, lake)
    merge_into_fact(
        trips,
        lake,
        create_local_dataframe(
            spark, [(1, hour(0, 4), "2016_01", hour(0), 2)], REPORT_SCHEMA
        ),
    )
    assert rows_of(lake.fact.read(), "zone_id", "pickups") == expected


def test_borough_run_produces_linear_and_forest_forecasts(spark, awkward_dir):
    comparison = materialize(text_key_forecast_run(spark, awkward_dir))
    assert_matches_sql(
        comparison.drop("y_pred_rf"), BOROUGH_LINEAR_FORECASTS, awkward_dir
    )
    y_true, y_pred_rf = np.array(rows_of(comparison, "y_true", "y_pred_rf")).T
    assert np.mean((y_true - y_pred_rf) ** 2) < 0.5 * y_true.var()
