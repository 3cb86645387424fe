"""End-to-end backtest queries for the baseline, linear and random forest models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from curbcast.models.linear import coefficients
from curbcast.models.trees import fit_forests
from curbcast.operators.demand import FACT_KEY
from curbcast.plans.backtests import (
    export_linear_models,
    record_baselines,
    run_backtest,
    run_baseline,
)
from curbcast.plans.full_run import run_pipeline
from curbcast.queries.inputs import (
    monthly_fact_source,
    monthly_feature_source,
    build_trip_split,
)
from curbcast.sources.dataset import (
    open_raw_tables,
    create_scratch_lake,
    create_scratch_store,
)

_PREDICTION_COLUMNS = (*FACT_KEY, "y", "y_hat", "split_q", "model")


def naive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the seasonal-naive forecast (a lag of 24 observations) on the last 20% of each month."""
    return run_baseline(monthly_fact_source(spark, data_dir)).errors


def append_naive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append naive runs at splits 0.8, 0.9 and 0.8 again, and return the stored predictions of all three."""
    store = create_scratch_store(spark)
    runs = record_baselines(
        monthly_fact_source(spark, data_dir), store, splits=(0.8, 0.9, 0.8)
    )
    run_no = array_position(lit([run.run_id for run in runs]), col("run_id")).cast(
        "int"
    )
    return store.predictions(["naive"]).select(
        run_no.alias("run_no"), *_PREDICTION_COLUMNS, "run_id"
    )


def linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one linear model per month and return the stored test-set forecasts."""
    backtest = run_backtest(
        monthly_feature_source(spark, data_dir), create_scratch_store(spark), ["lr"]
    )
    return backtest.predictions.select(*_PREDICTION_COLUMNS)


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one random forest per month and return the stored test-set forecasts."""
    backtest = run_backtest(
        monthly_feature_source(spark, data_dir), create_scratch_store(spark), ["rf"]
    )
    return backtest.predictions.select(*_PREDICTION_COLUMNS)


def train_both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear model and the random forest on the same split, and return their stored metrics."""
    return run_backtest(
        monthly_feature_source(spark, data_dir), create_scratch_store(spark)
    ).summary()


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of each month's random forest."""
    return fit_forests(build_trip_split(spark, data_dir), score=False).importances


def linear_model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each month's linear model and return the coefficients read back from storage."""
    return coefficients(
        export_linear_models(
            monthly_feature_source(spark, data_dir), create_scratch_lake(spark)
        )
    )


def full_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on raw trips and return actual demand with both models' forecasts."""
    run = run_pipeline(
        open_raw_tables(spark, data_dir, "trips"),
        create_scratch_lake(spark),
        create_scratch_store(spark),
    )
    return run.report.comparison.select(*FACT_KEY, "y_true", "y_pred_rf", "y_pred_lr")
