"""Select current runs from the append-only forecast store and compare the two models' forecasts.

The current run is the one with the highest split fraction, because it was trained on the most data. Ties go
to the latest run. Runs are selected per zone, since an interrupted run may be missing some zones, but all
hours of a zone always come from the same run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from curbcast.functions.numbers import all_finite, nan_to_null, report_rounding
from curbcast.operators.demand import (
    FACT_KEY,
    SERIES_KEY,
    repartition_by_series,
    series_window,
)
from curbcast.operators.relational import union_all
from curbcast.runtime import collect_month_labels

RUN_RECENCY = ("run_ts", "run_id")
RUN_PRIORITY = ("split_q", *RUN_RECENCY)


def _select_runs_by_priority(
    predictions: DataFrame, keys: Sequence[str], priority_columns: Sequence[str]
) -> DataFrame:
    """Return the deduplicated rows of the highest-priority run for each key.

    Reruns and retried writes are first reduced to one candidate per hour, with partial aggregation before
    the shuffle. The window then processes at most one row per hour, however many times a zone was written.
    """
    candidates = (
        predictions.groupBy(*keys, "ts_hour")
        .agg(F.max(struct(*priority_columns, "y", "y_hat")).alias("candidate"))
        .select(*keys, "ts_hour", "candidate.*")
    )
    run_priority = struct(*priority_columns)
    is_top_priority = run_priority == F.max(run_priority).over(
        Window.partitionBy(*keys)
    )
    # Co-locate both models of a series in one partition so later steps can pair them without another shuffle.
    return (
        repartition_by_series(candidates)
        .withColumn("wins", is_top_priority)
        .where("wins")
        .drop("wins")
    )


def get_current_forecasts(predictions: DataFrame) -> DataFrame:
    """Return the current run's rows for each model, month and non-null zone."""
    return _select_runs_by_priority(
        predictions.where(col("zone_id").isNotNull()),
        (*SERIES_KEY, "model"),
        RUN_PRIORITY,
    )


def drop_superseded_runs(predictions: DataFrame) -> DataFrame:
    """Drop duplicates from retried writes, and runs superseded by a newer run with the same split."""
    latest_runs = _select_runs_by_priority(
        predictions, (*SERIES_KEY, "model", "split_q"), RUN_RECENCY
    )
    return latest_runs.select(
        "model",
        "month",
        "split_q",
        "zone_id",
        "ts_hour",
        "y",
        "y_hat",
        "run_id",
        "run_ts",
    )


def to_forecast_series(current_forecasts: DataFrame) -> DataFrame:
    """Convert current forecasts to time series, numbering rows chronologically in ``position``."""
    return current_forecasts.select(
        "model",
        *FACT_KEY,
        row_number().over(series_window((*SERIES_KEY, "model"))).alias("position"),
        col("y").alias("y_true"),
        col("y_hat").alias("y_pred"),
        "split_q",
        "run_id",
    )


def max_for_model(model: str, value: Column) -> Column:
    """Return an aggregate for the maximum of ``value`` over one model's rows. A single row yields its own value."""
    return F.max(when(col("model") == model, value))


def _pivot_forecasts(current_forecasts: DataFrame) -> DataFrame:
    """Pivot to one row per series and hour forecast by either model. Actuals come from the random forest rows."""
    return current_forecasts.groupBy(*FACT_KEY).agg(
        max_for_model("rf", col("y")).alias("y_true"),
        max_for_model("rf", col("y_hat")).alias("y_pred_rf"),
        max_for_model("lr", col("y_hat")).alias("y_pred_lr"),
        bool_or(col("model") == "rf").alias("has_rf"),
        bool_or(col("model") == "lr").alias("has_lr"),
    )


def compare_models(current_forecasts: DataFrame) -> DataFrame:
    """Return each random forest forecast alongside the linear forecast, for zones that have both models."""
    return (
        _pivot_forecasts(current_forecasts)
        .withColumn(
            "zone_has_lr", bool_or("has_lr").over(Window.partitionBy(*SERIES_KEY))
        )
        .where(col("has_rf") & col("zone_has_lr"))
        .select(*FACT_KEY, "y_true", "y_pred_rf", "y_pred_lr")
    )


def get_finite_forecast_pairs(current_forecasts: DataFrame) -> DataFrame:
    """Return the hours where the actual and both forecasts are finite."""
    return (
        _pivot_forecasts(current_forecasts)
        .where(all_finite("y_true", "y_pred_rf", "y_pred_lr"))
        .drop("has_rf", "has_lr")
    )


def value_ranges(comparison: DataFrame) -> DataFrame:
    """Compute each series' minimum and maximum value, used as axis limits in the actual vs. forecast chart."""
    values = [nan_to_null(name) for name in ("y_true", "y_pred_rf", "y_pred_lr")]
    return comparison.groupBy(*SERIES_KEY).agg(
        count("*").alias("hours"),
        F.min(least(*values)).alias("lo"),
        F.max(greatest(*values)).alias("hi"),
    )


def coverage(predictions: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the hours each model covers, for every stored month and every zone in the lookup or the forecasts."""
    expected_series = zones.select(
        explode(lit(collect_month_labels(predictions)).cast("array<string>")).alias(
            "month"
        ),
        col("location_id").alias("zone_id"),
        lit(True).alias("in_lookup"),
    )
    conditions = {"rf_hours": col("has_rf"), "lr_hours": col("has_lr")}
    conditions["shared_hours"] = col("has_rf") & col("has_lr")
    hour_counts = (
        _pivot_forecasts(get_current_forecasts(predictions))
        .groupBy(*SERIES_KEY)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    has_rf = col("rf_hours") > 0
    has_lr = col("lr_hours") > 0
    status = (
        when(has_rf & has_lr, "ok")
        .when(has_lr, "no_rf")
        .when(has_rf, "no_lr")
        .otherwise("none")
    )
    return (
        expected_series.join(hour_counts, list(SERIES_KEY), "full")
        .fillna({"in_lookup": False, **dict.fromkeys(conditions, 0)})
        .withColumn("status", status)
    )


def leaderboard(metrics: DataFrame) -> DataFrame:
    """Return the current run's RMSE per month and model, rounded for display."""
    current_run = F.max(struct(*RUN_PRIORITY, "rmse", "used_rolling"))
    return (
        metrics.groupBy("month", "model")
        .agg(current_run.alias("run"))
        .select(
            "month",
            "model",
            "run.split_q",
            report_rounding(col("run.rmse")).alias("rmse"),
            "run.used_rolling",
            "run.run_id",
        )
    )


def audit_runs(
    predictions: DataFrame, metrics: DataFrame, by: Sequence[str] = ("run_id",)
) -> DataFrame:
    """Count each run's prediction and metrics rows and assign it a ``status``.

    ``by`` is the key expected to have exactly one metrics row: the run, or the run, model and month for runs that
    span several models and months. Aggregating by hour, then zone, then run avoids moving a whole run to one task.
    """
    per_hour = predictions.groupBy(
        *dict.fromkeys((*by, "model", "zone_id", "ts_hour"))
    ).agg(
        count("*").alias("copies"),
        count_if(~all_finite("y", "y_hat")).alias("unusable"),
    )
    per_zone = per_hour.groupBy(*by, "zone_id").agg(
        F.sum("copies").alias("prediction_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        col("zone_id").isNotNull().cast("long").alias("zone_count"),
        F.sum("unusable").alias("unusable_rows"),
    )
    count_columns = (
        "metric_rows",
        "prediction_rows",
        "repeated_rows",
        "zone_count",
        "unusable_rows",
    )
    status = (
        when(col("prediction_rows") == 0, "no_predictions")
        .when(col("metric_rows") == 0, "no_metrics")
        .when((col("metric_rows") > 1) | (col("repeated_rows") > 0), "repeats")
        .otherwise("ok")
    )
    return (
        union_all([per_zone, metrics.select(*by, lit(1).alias("metric_rows"))])
        .groupBy(*by)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
        .withColumn("status", status)
    )
