"""Error analysis for stored forecasts. Every function takes the output of ``get_current_forecasts``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from curbcast.functions.numbers import all_finite, mae, rmse
from curbcast.operators.demand import SERIES_KEY
from curbcast.operators.features import add_calendar_features
from curbcast.operators.forecasts import get_finite_forecast_pairs
from curbcast.operators.zones import join_zone_details
from curbcast.runtime import broadcast_if_small, materialize


def with_error(forecasts: DataFrame) -> DataFrame:
    """Keep rows with a finite actual and forecast, and add ``error``, which is positive for over-forecasts."""
    return forecasts.where(all_finite("y", "y_hat")).withColumn(
        "error", col("y_hat") - col("y")
    )


def errors_by_zone(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's error metrics and its share of the total squared error for the model and month."""
    error = col("error")
    zone_metrics = materialize(
        with_error(forecasts)
        .groupBy("model", *SERIES_KEY)
        .agg(
            count("*").alias("hours"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            avg(error).alias("bias"),
            F.sum(error * error).alias("squared_error"),
        )
    )
    monthly_totals = zone_metrics.groupBy("model", "month").agg(
        F.sum("squared_error").alias("pooled_error")
    )
    return (
        join_zone_details(
            zone_metrics.join(broadcast_if_small(monthly_totals), ["model", "month"]),
            zones,
            "zone_name",
        )
        .withColumn("error_share", try_divide("squared_error", "pooled_error"))
        .select(
            "model",
            *SERIES_KEY,
            "zone_name",
            "hours",
            "rmse",
            "mae",
            "bias",
            "error_share",
        )
    )


def best_model_by_zone(forecasts: DataFrame) -> DataFrame:
    """Select the lower-RMSE model per month and zone, on the hours both cover. Ties go to the simpler linear model."""
    abs_error_rf, abs_error_lr = (
        F.abs(col(name) - col("y_true")) for name in ("y_pred_rf", "y_pred_lr")
    )
    return (
        get_finite_forecast_pairs(forecasts)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("hours"),
            rmse(abs_error_rf).alias("rmse_rf"),
            rmse(abs_error_lr).alias("rmse_lr"),
            count_if(abs_error_rf < abs_error_lr).alias("rf_closer"),
            count_if(abs_error_lr < abs_error_rf).alias("lr_closer"),
        )
        .withColumn(
            "winner", when(col("rmse_rf") < col("rmse_lr"), "rf").otherwise("lr")
        )
    )


def errors_by_hour_of_week(forecasts: DataFrame) -> DataFrame:
    """Compute each model's error metrics by day of week and hour of day, across all months and zones."""
    return (
        add_calendar_features(with_error(forecasts))
        .groupBy("model", "dow", "hour")
        .agg(
            count("*").alias("row_count"),
            avg("y").alias("mean_actual"),
            avg("y_hat").alias("mean_forecast"),
            rmse(col("error")).alias("rmse"),
            count_if(col("error") < 0).alias("under_rows"),
        )
    )


def largest_errors(forecasts: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``top`` largest over-forecasts and under-forecasts per model and month.

    Spark applies the limit within each task before the shuffle, so no single task has to rank a whole month.
    """
    error = col("error")
    group_keys = ("model", "month", "direction")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("miss"), "zone_id", "ts_hour"
    )
    return (
        with_error(forecasts)
        .where(error != 0)
        .withColumns(
            {
                "direction": when(error > 0, "over").otherwise("under"),
                "miss": F.abs(error),
            }
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top)
        .select(*group_keys, "position", "zone_id", "ts_hour", "y", "y_hat", "miss")
    )


def scatter_grid(forecasts: DataFrame, num_bins: int = 50) -> DataFrame:
    """Build a square 2D histogram of actuals against forecasts per month, on the same axes for both models."""
    points = materialize(with_error(forecasts).select("month", "model", "y", "y_hat"))
    axis_bounds = points.groupBy("month").agg(
        F.min(least("y", "y_hat")).alias("lo"),
        F.max(greatest("y", "y_hat")).alias("hi"),
    )

    def to_bin_index(name: str) -> Column:
        scaled = try_divide(num_bins * (col(name) - col("lo")), col("hi") - col("lo"))
        return least(zeroifnull(floor(scaled)), lit(num_bins - 1)).cast("int")

    return (
        points.join(broadcast_if_small(axis_bounds), "month")
        .groupBy(
            "month",
            "model",
            to_bin_index("y").alias("actual_cell"),
            to_bin_index("y_hat").alias("forecast_cell"),
        )
        .agg(
            count("*").alias("points"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
    )


def totals_by_borough(forecasts: DataFrame, zones: DataFrame) -> DataFrame:
    """Sum hourly actual and forecast demand per borough. Zones missing from the lookup get a null borough."""
    return (
        join_zone_details(with_error(forecasts), zones, "borough")
        .groupBy("model", "month", "borough", "ts_hour")
        .agg(
            count("*").alias("zone_count"),
            F.sum("y").alias("actual"),
            F.sum("y_hat").alias("forecast"),
        )
    )
