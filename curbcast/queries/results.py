"""Queries that read, evaluate and compact the stored forecasts from previous runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models.blend import evaluate_blend
from curbcast.operators import accuracy, forecasts
from curbcast.plans.maintenance import compact_store
from curbcast.plans.report import build_report, read_forecast_series
from curbcast.queries.inputs import read_current_forecasts, read_zone_lookup
from curbcast.runtime import new_scratch_folder
from curbcast.sources.results import ResultStore


def prediction_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current run's forecasts for each model, month and zone as a time-ordered series."""
    return read_forecast_series(ResultStore(spark, data_dir))


def forecast_comparison_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual hourly demand with the stored random forest and linear forecasts, including monthly errors."""
    return build_report(ResultStore(spark, data_dir)).comparison


def forecast_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's minimum and maximum across actual demand and both forecasts."""
    return forecasts.value_ranges(
        forecasts.compare_models(read_current_forecasts(spark, data_dir))
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored error per month and model, from the run with the highest train fraction."""
    return forecasts.leaderboard(ResultStore(spark, data_dir).metrics())


def forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month and zone has stored forecasts from both models, as the report requires."""
    return forecasts.coverage(
        ResultStore(spark, data_dir).predictions(), read_zone_lookup(spark, data_dir)
    )


def audit_result_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's metrics with its prediction counts to detect interrupted and retried runs."""
    store = ResultStore(spark, data_dir)
    return forecasts.audit_runs(store.predictions(), store.metrics())


def compact_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both models' predictions into one table, dropping superseded runs and duplicates from retried writes."""
    return compact_store(
        ResultStore(spark, data_dir), new_scratch_folder(spark, "predictions")
    )


def zone_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error by zone and identify the zones that contribute most to it."""
    return accuracy.errors_by_zone(
        read_current_forecasts(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def best_model_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the more accurate model (random forest or linear) per zone, using only hours that both cover."""
    return accuracy.best_model_by_zone(read_current_forecasts(spark, data_dir))


def hour_of_week_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's forecast bias by hour of week."""
    return accuracy.errors_by_hour_of_week(read_current_forecasts(spark, data_dir))


def largest_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest over-forecasts and under-forecasts for each model and month."""
    return accuracy.largest_errors(read_current_forecasts(spark, data_dir))


def forecast_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin actual versus forecast values across all zones into a 50x50 histogram."""
    return accuracy.scatter_grid(read_current_forecasts(spark, data_dir))


def borough_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored zone forecasts and actual demand into hourly totals per borough."""
    return accuracy.totals_by_borough(
        read_current_forecasts(spark, data_dir), read_zone_lookup(spark, data_dir)
    )


def forecast_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a blend of the stored random forest and linear forecasts on earlier hours and evaluate it on later ones."""
    return evaluate_blend(
        forecasts.get_finite_forecast_pairs(read_current_forecasts(spark, data_dir))
    )
