"""Model lifecycle queries: point-in-time training sets, retraining, promotion and custom series keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curbcast.operators.demand import FACT_KEY
from curbcast.operators.keys import SeriesKey
from curbcast.plans import etl
from curbcast.plans.backtests import run_backtest
from curbcast.plans.promotion import ModelRegistry, promote_models
from curbcast.plans.report import build_report
from curbcast.plans.retraining import retrain_after_reports, retrain_stale_months
from curbcast.queries.inputs import monthly_feature_source, read_zone_lookup
from curbcast.runtime import new_scratch_folder
from curbcast.sources.dataset import (
    open_raw_tables,
    read_table,
    create_scratch_lake,
    create_scratch_store,
)


def point_in_time_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly demand training set whose features use only trips that had arrived by forecast time."""
    lake = create_scratch_lake(spark)
    return lake.training_set.read(
        etl.build_training_set(open_raw_tables(spark, data_dir, "trip_feed"), lake)
    )


def retrain_after_late_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear model per month, retrain the months changed by late reports, and return both runs' forecasts."""
    trips = open_raw_tables(spark, data_dir, "trips")
    lake = create_scratch_lake(spark)
    store = create_scratch_store(spark)
    etl.build_gold_lag(lake, etl.build_fact(trips, lake))
    retrain_stale_months(lake.gold_lag, store)
    rerun_ids_by_month = retrain_after_reports(
        trips, lake, store, read_table(spark, data_dir, "late_trips")
    )
    is_rerun = col("run_id").isin(*rerun_ids_by_month.values())
    is_current = (is_rerun | ~col("month").isin(*rerun_ids_by_month)).alias(
        "is_current"
    )
    run_no = when(is_rerun, 2).otherwise(1).alias("run_no")
    return store.predictions_of("lr").select(
        run_no, *FACT_KEY, "y", "y_hat", is_current
    )


def monthly_model_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each month's candidate linear model beat the serving model on held-out hours and was promoted."""
    registry = ModelRegistry(spark, new_scratch_folder(spark, "registry"))
    return promote_models(monthly_feature_source(spark, data_dir), registry).drop(
        "serving_month"
    )


def text_key_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline with borough as a string series key and return actual demand with both models' forecasts."""
    key = SeriesKey("borough", "string", read_zone_lookup(spark, data_dir))
    lake = create_scratch_lake(spark, key)
    store = create_scratch_store(spark, key.data_type)
    etl.build_gold_lag(
        lake, etl.build_fact(open_raw_tables(spark, data_dir, "trips"), lake)
    )
    run_backtest(lake.gold_lag, store)
    comparison = build_report(store, key_name=key.name).comparison
    return comparison.select(
        "month", key.name, "ts_hour", "y_true", "y_pred_rf", "y_pred_lr"
    )
