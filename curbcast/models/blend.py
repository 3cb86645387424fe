"""Weighted blend of the stored random forest and linear forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, try_divide

from curbcast.functions.numbers import sum_if
from curbcast.operators.splits import (
    validate_split_fraction,
    mark_test_hours,
    count_rows_per_hour,
    split_aggregates,
)


def evaluate_blend(pairs_df: DataFrame, split_q: float = 0.5) -> DataFrame:
    """Fit ``weight_rf`` on each month's earlier forecast pairs and evaluate the blend on the later ones.

    ``pairs_df`` is the output of ``get_finite_forecast_pairs``. The blend's error is the linear error plus the
    weight times the difference between the forecasts, so both the optimal weight and the test error can be
    derived from a few hourly sums in a single pass.
    """
    error_rf, error_lr = (
        col(name) - col("y_true") for name in ("y_pred_rf", "y_pred_lr")
    )
    forecast_diff = col("y_pred_rf") - col("y_pred_lr")
    train_terms = {
        "gap_gap": forecast_diff * forecast_diff,
        "gap_lr": forecast_diff * error_lr,
    }
    test_terms = {
        "rf_rf": error_rf * error_rf,
        "rf_lr": error_rf * error_lr,
        "lr_lr": error_lr * error_lr,
    }
    hourly_df = count_rows_per_hour(
        pairs_df,
        *(F.sum(term).alias(name) for name, term in (train_terms | test_terms).items()),
    )

    is_test = col("is_test")
    w_rf = col("weight_rf")
    unclipped_weight = coalesce(try_divide(-col("gap_lr"), "gap_gap"), lit(0.5))
    w_lr = 1 - w_rf
    blend_sse = (
        w_rf * w_rf * col("rf_rf")
        + 2 * w_rf * w_lr * col("rf_lr")
        + w_lr * w_lr * col("lr_lr")
    )

    def compute_test_rmse(sse: Column) -> Column:
        return sqrt(greatest(sse, lit(0.0)) / col("test_rows"))

    return (
        mark_test_hours(hourly_df, validate_split_fraction(split_q))
        .groupBy("month")
        .agg(
            *split_aggregates(),
            *(sum_if(~is_test, name).alias(name) for name in train_terms),
            *(sum_if(is_test, name).alias(name) for name in test_terms),
        )
        .where(col("test_rows") > 0)
        .withColumn("weight_rf", greatest(lit(0.0), least(lit(1.0), unclipped_weight)))
        .select(
            "month",
            "train_rows",
            "test_rows",
            "weight_rf",
            compute_test_rmse(blend_sse).alias("rmse_blend"),
            compute_test_rmse(col("rf_rf")).alias("rmse_rf"),
            compute_test_rmse(col("lr_lr")).alias("rmse_lr"),
        )
    )
