"""Tests for the result store, the backtests that write to it and the report that reads from it."""

import pickle
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from curbcast.errors import (
    InvalidSettingError,
    MissingColumnError,
    MissingForecastError,
    MissingMonthError,
)
from curbcast.models.linear import linear_forecasts, score_with_saved_models
from curbcast.models.trees import ForestSettings
from curbcast.operators.features import build_feature_table
from curbcast.operators.forecasts import drop_superseded_runs
from curbcast.operators.splits import split_features
from curbcast.plans.backtests import export_linear_models, run_backtest, run_baseline
from curbcast.plans.full_run import run_pipeline
from curbcast.plans.maintenance import audit_store, compact_store
from curbcast.plans.report import build_report, read_forecast_series
from curbcast.runtime import run_in_parallel, create_local_dataframe
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import LabelledTables
from curbcast.sources.results import ResultStore, Run
from tests.awkward_tables import EDGE_CASE_LABELS
from tests.helpers import (
    SimulatedJobFailure,
    assert_same_rows,
    fact_frame,
    get_file_mtimes,
    hour,
    simulate_uncommitted_append,
    make_trip_tables,
    rows_of,
    hourly_fact_rows,
    stopping_at,
)

SMALL_FOREST = ForestSettings(trees=4, max_depth=3, groves=2)
FACT_ROWS = hourly_fact_rows(np.random.default_rng(5).integers(1, 6, 268))


def forecasts(spark, *rows, zone=1):
    schema = (
        "month string, zone_id bigint, ts_hour timestamp_ntz, y double, y_hat double"
    )
    return create_local_dataframe(
        spark,
        [("2016_01", zone, hour(offset), y, y_hat) for offset, y, y_hat in rows],
        schema,
    )


def metrics_frame(spark, rmse):
    return create_local_dataframe(
        spark,
        [("2016_01", rmse, True)],
        "month string, rmse double, used_rolling boolean",
    )


@pytest.fixture
def features(spark):
    return LabelledTables(
        {"features": build_feature_table(fact_frame(spark, FACT_ROWS))}
    )


@pytest.fixture
def filled(spark, store):
    """Return a store with two identical runs of both models for zone 1 and only random forest forecasts for zone 2."""
    for _ in range(2):
        run = store.open_run(0.8)
        store.append_predictions(run, "rf", forecasts(spark, (1, 20, 18), (0, 10, 11)))
        store.append_predictions(run, "lr", forecasts(spark, (1, 20, -2), (2, 30, 33)))
    store.append_predictions(run, "rf", forecasts(spark, (0, 1, 1), zone=2))
    return store


@pytest.mark.parametrize(
    "data_format, options",
    [
        ("parquet", {}),
        ("orc", {"compression": "zlib"}),
        ("json", {}),
        ("csv", {"header": "true"}),
    ],
)
def test_results_round_trip_in_each_format(spark, tmp_path, data_format, options):
    store = ResultStore(spark, tmp_path, data_format, options)
    run = Run("a", datetime(2016, 3, 13, 2, 30), 0.8)
    store.append_predictions(
        run, "lr", forecasts(spark, (0, 1, -0.1), (1, None, 2), zone=None)
    )
    store.append_metrics(run, "lr", metrics_frame(spark, 1 / 3))
    metadata = (0.8, "lr", "a", run.run_ts, "2016_01")
    assert rows_of(store.predictions()) == [
        (None, hour(0), 1.0, -0.1, *metadata),
        (None, hour(1), None, 2.0, *metadata),
    ]
    assert rows_of(store.metrics()) == [
        ("a", run.run_ts, "2016_01", 0.8, 1 / 3, "LinearRegression", True)
    ]


def test_store_supports_connector_with_table_name_option(spark, features, tmp_path):
    class Documents(DataSource):
        """Fake document database that stores each collection as a directory of pickled rows."""

        def collection(self):
            return Path(self.options["database"], self.options["collection"])

        def schema(self):
            files = sorted(self.collection().glob("*"))
            return pickle.loads(files[0].read_bytes())[0] if files else StructType()

        def reader(self, schema):
            return DocumentReader(sorted(self.collection().glob("*")))

        def writer(self, schema, overwrite):
            return DocumentWriter(self.collection(), schema)

    @dataclass
    class DocumentReader(DataSourceReader):
        files: list

        def read(self, partition):
            return (
                row for file in self.files for row in pickle.loads(file.read_bytes())[1]
            )

    @dataclass
    class DocumentWriter(DataSourceWriter):
        folder: Path
        schema: StructType

        def write(self, rows):
            self.folder.mkdir(exist_ok=True)
            (self.folder / uuid4().hex).write_bytes(
                pickle.dumps((self.schema, [tuple(row) for row in rows]))
            )
            return WriterCommitMessage()

    spark.dataSource.register(Documents)
    store = ResultStore(
        spark, None, "Documents", {"database": str(tmp_path)}, table_option="collection"
    )
    assert rows_of(
        run_backtest(features, store, ["lr"]).summary(), "month", "test_rows"
    ) == [("2016_01", 20)]
    assert {path.name for path in tmp_path.iterdir()} == {
        "readings_pred_lr",
        "run_metrics",
    }


def test_store_requires_path_or_table_option(spark):
    with pytest.raises(InvalidSettingError):
        ResultStore(spark)


def test_resumed_run_appends_only_missing_rows_with_original_timestamp(spark, store):
    first_run = store.open_run(0.8, "nightly")
    store.append_predictions(first_run, "lr", forecasts(spark, (0, 1, 1), zone=None))
    store.append_predictions(
        store.open_run(0.8, "nightly"),
        "lr",
        forecasts(spark, (0, 1, 1), (1, 2, 2), zone=None),
    )
    assert rows_of(store.predictions(), "ts_hour", "run_ts") == [
        (hour(0), first_run.run_ts),
        (hour(1), first_run.run_ts),
    ]
    with pytest.raises(InvalidSettingError, match="split 0.8"):
        store.open_run(0.7, "nightly")


def test_uncommitted_files_from_interrupted_write_are_not_published(
    spark, store, tmp_path
):
    store.append_predictions(store.open_run(0.8), "lr", forecasts(spark, (0, 1, 1)))
    simulate_uncommitted_append(tmp_path / "results" / "readings_pred_lr.parquet")
    store.append_predictions(store.open_run(0.8), "lr", forecasts(spark, (1, 1, 1)))
    assert rows_of(store.predictions(), "ts_hour") == [(hour(0),), (hour(1),)]


def test_runs_can_append_concurrently(spark, store):
    def append_run(offset):
        store.append_predictions(
            store.open_run(0.8), "lr", forecasts(spark, (offset, 1, 1))
        )

    run_in_parallel(spark, append_run, range(12), at_once=6)
    assert rows_of(store.predictions(), "ts_hour") == [
        (hour(offset),) for offset in range(12)
    ]


def test_report_deduplicates_reruns_and_tolerates_missing_metrics(filled):
    report = build_report(filled, "2016-01", zone=1)
    assert [tuple(row)[2:] for row in report.comparison.collect()] == [
        (hour(0), 10.0, 11.0, None, None, None),
        (hour(1), 20.0, 18.0, -2.0, None, None),
    ]
    assert rows_of(report.value_ranges) == [("2016_01", 1, 2, -2.0, 20.0)]
    assert rows_of(report.leaderboard) == []


@pytest.mark.parametrize(
    "months, zone, message",
    [
        ("2016_01", 2, "lr in 2016_01"),
        (None, 3, "either"),
        (["2016_01", "2016_02"], 1, "2016_02"),
    ],
)
def test_report_requires_both_models_for_requested_zone(filled, months, zone, message):
    with pytest.raises(MissingForecastError, match=message):
        build_report(filled, months, zone)


def test_report_raises_when_store_has_no_predictions(store):
    with pytest.raises(MissingForecastError, match="has no predictions"):
        build_report(store)


def test_forecast_series_can_be_filtered_by_month_and_zone(filled):
    assert rows_of(
        read_forecast_series(filled, "2016-01", zone=2), "model", "ts_hour", "position"
    ) == [("rf", hour(0), 1)]
    assert rows_of(read_forecast_series(filled, "2016-02")) == []


@pytest.mark.parametrize("column", ["ts_hour", "y", "y_hat"])
def test_report_rejects_predictions_missing_required_column(spark, tmp_path, column):
    forecasts(spark, (0, 1, 1)).drop(column).write.parquet(
        f"{tmp_path}/readings_pred_rf.parquet"
    )
    with pytest.raises(MissingColumnError, match=f"readings_pred_rf lacks {column};"):
        build_report(ResultStore(spark, tmp_path))


def test_leaderboard_prefers_highest_split_then_latest_run(spark, store):
    for model, split_q, rmse in [
        ("lr", 0.9, 2.125),
        ("lr", 0.8, 1.0),
        ("rf", 0.8, 3.0),
        ("rf", 0.8, 4.0),
    ]:
        store.append_metrics(store.open_run(split_q), model, metrics_frame(spark, rmse))
    leaderboard_df = build_report(store).leaderboard
    assert rows_of(leaderboard_df, "model", "rmse") == [
        ("LinearRegression", 2.12),
        ("RandomForestRegressor", 4.0),
    ]


def test_compaction_is_idempotent_and_does_not_modify_source(filled, tmp_path):
    original_mtimes = get_file_mtimes(tmp_path / "results")
    compacted_rows = rows_of(compact_store(filled, f"{tmp_path}/compacted"))
    rerun_df = compact_store(filled, f"{tmp_path}/compacted")
    assert len(compacted_rows) == 5
    assert (
        rows_of(rerun_df) == rows_of(drop_superseded_runs(rerun_df)) == compacted_rows
    )
    assert (tmp_path / "compacted" / "month=2016_01" / "model=rf").is_dir()
    assert get_file_mtimes(tmp_path / "results") == original_mtimes


def test_backtests_retain_previous_runs_and_store_metrics_matching_predictions(
    features, store
):
    first_backtest = run_backtest(features, store, ["lr"], "2016-01")
    features_without_rolling_mean = LabelledTables(
        {"features": features.read().drop("roll24_mean")}
    )
    second_backtest = run_backtest(
        features_without_rolling_mean, store, ["lr"], split_q=0.9
    )

    assert store.predictions().count() == 20 + 10
    assert rows_of(store.metrics(), "split_q", "model", "used_rolling", "run_id") == [
        (0.8, "LinearRegression", True, first_backtest.run.run_id),
        (0.9, "LinearRegression", False, second_backtest.run.run_id),
    ]
    residuals = [
        y - y_hat for y, y_hat in rows_of(first_backtest.predictions, "y", "y_hat")
    ]
    assert first_backtest.metrics.first().rmse == pytest.approx(
        np.sqrt(np.mean(np.square(residuals)))
    )


def test_backtests_preserve_edge_case_month_labels(spark, store):
    fact_df = fact_frame(
        spark, [(label, *row[1:]) for label in EDGE_CASE_LABELS for row in FACT_ROWS]
    )
    backtest = run_backtest(
        LabelledTables({"features": build_feature_table(fact_df)}), store, ["lr"]
    )
    assert rows_of(backtest.predictions.groupBy("month").count()) == [
        (label, 20) for label in sorted(EDGE_CASE_LABELS)
    ]
    assert backtest.summary().count() == len(EDGE_CASE_LABELS)


def test_months_with_insufficient_data_are_reported_as_untested(spark, store, caplog):
    fact_df = fact_frame(
        spark,
        FACT_ROWS
        + hourly_fact_rows([1] * 169, month=2)
        + hourly_fact_rows([1] * 25, month=3)
        + hourly_fact_rows([1], month=4),
    )
    backtest = run_backtest(
        LabelledTables({"features": build_feature_table(fact_df)}), store, ["lr"]
    )
    no_test_reason = "no test rows after the cut"
    no_train_reason = "no training rows after the warm-up"
    assert backtest.untested == {
        "2016_02": no_test_reason,
        "2016_03": no_train_reason,
        "2016_04": no_train_reason,
    }
    assert rows_of(backtest.metrics, "month") == [("2016_01",)]
    assert run_baseline(LabelledTables({"fact": fact_df})).untested == {
        "2016_03": no_test_reason,
        "2016_04": no_train_reason,
    }
    assert "2016_04 is not tested" in caplog.text


@pytest.mark.parametrize(
    "arguments, error",
    [
        ({"split_q": 1.0}, InvalidSettingError),
        ({"models": ["svm"]}, InvalidSettingError),
        ({"months": "1999-01"}, MissingMonthError),
    ],
)
def test_backtest_with_invalid_arguments_writes_nothing(
    features, store, tmp_path, arguments, error
):
    with pytest.raises(error):
        run_backtest(features, store, **arguments)
    assert not get_file_mtimes(tmp_path)


def test_reloaded_model_predictions_match_fitted_model(spark, features, lake):
    features_df = features.read()
    export_linear_models(LabelledTables({"features": features_df.drop("dow")}), lake)
    reloaded_models = Lake(spark, lake.root).linear_models.read()
    expected = rows_of(linear_forecasts(split_features(features_df.drop("dow"))))
    assert_same_rows(
        rows_of(score_with_saved_models(reloaded_models, features_df))[
            -len(expected) :
        ],
        expected,
    )


@pytest.mark.parametrize(
    "method, after",
    [
        ("append_predictions", False),
        ("append_metrics", False),
        ("append_metrics", True),
    ],
)
def test_restarted_pipeline_writes_results_exactly_once(
    spark, store, tmp_path, monkeypatch, method, after
):
    raw_tables = make_trip_tables(
        spark,
        [
            (month, ts_hour, zone)
            for month, zone, ts_hour, count in FACT_ROWS
            for _ in range(count)
        ],
    )

    def run_nightly_pipeline():
        return run_pipeline(
            raw_tables,
            Lake(spark, tmp_path / "lake", "nightly"),
            store,
            zone=1,
            forest=SMALL_FOREST,
        )

    fail_on_rf_write = stopping_at(
        monkeypatch, ResultStore, method, lambda _, run, model, df: model == "rf", after
    )
    with fail_on_rf_write, pytest.raises(SimulatedJobFailure):
        run_nightly_pipeline()
    result = run_nightly_pipeline()

    audit_rows = rows_of(
        audit_store(store), "run_id", "metric_rows", "prediction_rows", "status"
    )
    assert audit_rows == [("nightly", 1, 20, "ok")] * 2
    assert result.report.comparison.dropna().count() == 20


def test_subforests_share_training_data_and_resumed_run_fits_only_missing_months(
    spark, store, monkeypatch
):
    features_df = build_feature_table(
        fact_frame(
            spark,
            hourly_fact_rows(range(1, 201)) + hourly_fact_rows(range(1, 211), month=2),
        )
    )
    features = LabelledTables({"features": features_df})
    forest = ForestSettings(trees=2, max_depth=2, groves=2)
    train_dfs = []
    run_backtest(features, store, ["rf"], "2016_01", run_id="nightly", forest=forest)

    original_fit = RandomForestRegressor.fit
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda estimator, df: train_dfs.append(df) or original_fit(estimator, df),
    )
    resumed_backtest = run_backtest(
        features, store, ["rf"], run_id="nightly", forest=forest
    )
    first_df, second_df = train_dfs
    assert first_df is second_df and first_df.count() == 34 and not first_df.is_cached
    assert rows_of(resumed_backtest.summary(), "month", "test_rows") == [
        ("2016_01", 6),
        ("2016_02", 8),
    ]
