"""Additive exponential smoothing with daily seasonality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    col,
    lit,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from curbcast.functions.clock import HOURS_PER_DAY
from curbcast.functions.numbers import array_mean, quantile_rank
from curbcast.operators.demand import SERIES_KEY, to_monthly_arrays
from curbcast.operators.splits import DEFAULT_SPLIT, validate_split_fraction


def _build_state_struct(**fields: Column | float) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def evaluate_exponential_smoothing(
    fact: DataFrame,
    smoothing_level: float = 0.2,
    smoothing_seasonal: float = 0.1,
    split_q: float = DEFAULT_SPLIT,
) -> DataFrame:
    """Return the one-step-ahead RMSE and MAE of each zero-filled hourly series after its ``split_q`` training fraction.

    The first day initializes the level and the seasonal components. The recurrence is a fold over one month of
    one zone, at most 744 values. Seasonal components are kept in a queue with the next hour's at the front.
    """
    counts = col("counts")
    initial_level = col("first_level")
    train_hours = col("train_hours")

    def update_state(state: Column, pickups: Column) -> Column:
        seasonal = state["seasons"][0]
        remaining_seasonals = F.slice(state["seasons"], 2, HOURS_PER_DAY - 1)
        error = pickups - (state["level"] + seasonal)
        test_error = when(state["hours"] >= train_hours, error).otherwise(0.0)
        return _build_state_struct(
            level=state["level"] + smoothing_level * error,
            seasons=array_append(
                remaining_seasonals, seasonal + smoothing_seasonal * error
            ),
            hours=state["hours"] + 1,
            squared=state["squared"] + test_error * test_error,
            absolute=state["absolute"] + F.abs(test_error),
        )

    first_day = F.slice(counts, 1, HOURS_PER_DAY)
    remaining_counts = F.slice(counts, HOURS_PER_DAY + 1, size(counts))
    initial_seasonals = transform(first_day, lambda pickups: pickups - initial_level)
    initial_state = _build_state_struct(
        level=initial_level,
        seasons=initial_seasonals,
        hours=HOURS_PER_DAY,
        squared=0.0,
        absolute=0.0,
    )
    test_hours = size(counts) - train_hours
    return (
        to_monthly_arrays(fact)
        .withColumn("first_level", array_mean(first_day))
        .withColumn(
            "train_hours", quantile_rank(validate_split_fraction(split_q), size(counts))
        )
        .withColumn("end", aggregate(remaining_counts, initial_state, update_state))
        .select(
            *SERIES_KEY,
            test_hours.alias("test_hours"),
            sqrt(try_divide("end.squared", test_hours)).alias("rmse"),
            try_divide("end.absolute", test_hours).alias("mae"),
        )
    )
