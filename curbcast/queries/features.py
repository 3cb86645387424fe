"""Queries for model inputs, train/test splits and alternative feature definitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbcast.models.naive import SEASONAL_PERIOD
from curbcast.operators.demand import FACT_KEY, fill_missing_hours, build_hourly_fact
from curbcast.operators.features import (
    MODEL_WARM_UP,
    drop_warm_up_rows,
    feature_array,
    compute_feature_statistics,
    add_history_features,
)
from curbcast.operators.splits import (
    DEFAULT_SPLIT,
    compute_cutoffs,
    compute_cutoffs_by_warm_up,
    count_rows_per_hour,
)
from curbcast.queries.inputs import (
    build_trip_features,
    build_trip_series,
    build_trip_split,
)
from curbcast.runtime import repartition_by_keys
from curbcast.sources.dataset import read_table


def model_input_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled feature vectors with a train/test flag, excluding warm-up rows."""
    split = build_trip_split(spark, data_dir)
    label = col("pickups").cast("double").alias("pickups_d")
    return split.rows.select(
        *FACT_KEY, label, feature_array(split.features).alias("features"), "is_test"
    )


def split_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cutoffs and train/test row counts for common train fractions, after the baseline and model warm-ups."""
    return compute_cutoffs_by_warm_up(
        build_trip_series(spark, data_dir),
        (SEASONAL_PERIOD, MODEL_WARM_UP),
        (0.5, 0.7, 0.8, 0.9),
    )


def approx_split_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's 80% cutoff and train/test row counts, for panels too large to sort.

    Uses hourly row counts, which are smaller than a quantile sketch and also give an exact result.
    """
    cutoffs = compute_cutoffs(
        count_rows_per_hour(
            drop_warm_up_rows(build_trip_series(spark, data_dir), MODEL_WARM_UP)
        ),
        [DEFAULT_SPLIT],
    )
    row_count = col("train_rows") + col("test_rows")
    return cutoffs.select(
        "month", row_count.alias("row_count"), "cut", "train_rows", "test_rows"
    )


def clock_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means aligned to clock hours by zero-filling missing hours."""
    return add_history_features(fill_missing_hours(build_trip_series(spark, data_dir)))


def cross_month_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means across month boundaries, so only the first month needs a warm-up."""
    hourly_counts = build_hourly_fact(
        read_table(spark, data_dir, "trips"), keys=["zone_id"]
    )
    return add_history_features(
        repartition_by_keys(hourly_counts, "zone_id"), keys=["zone_id"]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's monthly mean, standard deviation and correlation with demand."""
    return compute_feature_statistics(build_trip_features(spark, data_dir))
