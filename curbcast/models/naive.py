"""Seasonal-naive baseline: forecast demand as the value observed one seasonal period earlier."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, sqrt, try_divide, when

from curbcast.operators.demand import series_window
from curbcast.operators.splits import (
    DEFAULT_SPLIT,
    to_forecast_schema,
    validate_split_fraction,
    compute_cutoffs,
    mark_test_hours,
    count_rows_per_hour,
    split_aggregates,
)
from curbcast.runtime import broadcast_if_small

SEASONAL_PERIOD = 24


def forecast_seasonal_naive(
    fact: DataFrame, seasonal_period: int = SEASONAL_PERIOD, warm_up: int = 0
) -> DataFrame:
    """Forecast every fact row that has at least ``seasonal_period`` preceding rows in its series.

    If ``warm_up`` is larger, that many leading rows are dropped instead. Pass the models' warm-up to evaluate
    the baseline and the models on the same rows.
    """
    y_hat = lag("pickups", seasonal_period).over(series_window())
    if warm_up > seasonal_period:
        y_hat = when(row_number().over(series_window()) > warm_up, y_hat)
    return to_forecast_schema(fact, y_hat).dropna(subset="y_hat")


def evaluate_seasonal_naive(
    fact: DataFrame,
    split_q: float = DEFAULT_SPLIT,
    seasonal_period: int = SEASONAL_PERIOD,
    warm_up: int = 0,
) -> DataFrame:
    """Return the cutoff, train and test row counts, and test RMSE per month. RMSE is null without test rows.

    Squared errors are aggregated per hour along with the row counts, so one pass computes the cutoff and the RMSE.
    """
    error = col("y_hat") - col("y")
    hourly_errors = count_rows_per_hour(
        forecast_seasonal_naive(fact, seasonal_period, warm_up),
        F.sum(error * error).alias("squared_error"),
    )
    return (
        mark_test_hours(hourly_errors, validate_split_fraction(split_q))
        .groupBy("month")
        .agg(
            *split_aggregates(),
            F.sum(when(col("is_test"), col("squared_error"))).alias("test_error"),
        )
        .select(
            "month",
            lit(float(split_q)).alias("split_q"),
            "cut",
            "train_rows",
            "test_rows",
            sqrt(try_divide("test_error", "test_rows")).alias("rmse"),
        )
    )


def select_test_forecasts(
    forecasts: DataFrame, split_q: float = DEFAULT_SPLIT
) -> DataFrame:
    """Return the test rows of ``forecast_seasonal_naive``. The input is read twice, so materialize it first."""
    cutoffs = broadcast_if_small(
        compute_cutoffs(count_rows_per_hour(forecasts), [split_q]).select(
            "month", "cut"
        )
    )
    return (
        forecasts.join(cutoffs, "month").where(col("ts_hour") > col("cut")).drop("cut")
    )
