"""Alternative models and additional evaluations of the linear model. Results are not persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbcast.models import evaluation
from curbcast.models.linear import forecast_with_intervals, forecast_per_zone
from curbcast.models.poisson import forecast_poisson
from curbcast.models.recursive import forecast_past_month_end
from curbcast.models.smoothing import evaluate_exponential_smoothing
from curbcast.models.trees import forecast_gradient_boosted, tune_forest_depth
from curbcast.operators.demand import repartition_by_series, build_hourly_fact
from curbcast.operators.features import build_feature_table
from curbcast.queries.inputs import (
    build_trip_fact,
    build_trip_features,
    build_trip_series,
    build_trip_split,
)
from curbcast.sources.dataset import read_table


def event_series_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive and linear models on non-trip data: hourly event counts by type."""
    return evaluation.backtest_events(
        read_table(spark, data_dir, "events"), "ts", "event_type"
    )


def baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the linear model with simple baselines on the same test set."""
    return evaluation.evaluate_against_baselines(build_trip_split(spark, data_dir))


def linear_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model with and without the calendar and rolling features."""
    return evaluation.evaluate_feature_sets(build_trip_split(spark, data_dir))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the linear model at five successive cutoffs, testing on the window after each."""
    return evaluation.evaluate_rolling_origin(build_trip_features(spark, data_dir))


def cross_month_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well each month's linear model generalizes to every later month."""
    fact = build_hourly_fact(
        read_table(spark, data_dir, name) for name in ("trips", "trips_text")
    )
    return evaluation.evaluate_across_months(
        build_feature_table(repartition_by_series(fact))
    )


def per_zone_linear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with a small ridge regression model per zone instead of one global model."""
    return forecast_per_zone(build_trip_split(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear forecasts with 80% prediction intervals estimated from the training residuals."""
    return forecast_with_intervals(build_trip_split(spark, data_dir))


def forecast_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test set coverage of the 80% prediction intervals, bucketed by forecast magnitude."""
    return evaluation.compute_interval_coverage(
        forecast_with_intervals(build_trip_split(spark, data_dir))
    )


def poisson_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with Poisson regression, which unlike linear regression never predicts negative counts."""
    return forecast_poisson(build_trip_split(spark, data_dir))


def boosted_trees_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with gradient-boosted trees, using the same features and train/test split as the other models."""
    return forecast_gradient_boosted(build_trip_split(spark, data_dir))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each month's best random forest depth on a validation window that precedes the test set."""
    return tune_forest_depth(build_trip_features(spark, data_dir))


def seasonal_smoothing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-zone errors for a stronger baseline: exponential smoothing with daily seasonality."""
    return evaluate_exponential_smoothing(build_trip_series(spark, data_dir))


def recursive_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively forecast each zone's demand for the 24 hours after each month ends."""
    return forecast_past_month_end(build_trip_fact(spark, data_dir))
