"""Numeric expressions shared by backtests and reports."""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bround,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    nanvl,
    size,
    sqrt,
    transform,
    try_divide,
    when,
)


def all_finite(*values: Column | str) -> Column:
    """Check that no value is null, NaN or infinite. Never returns null. Relies on Spark ordering NaN above infinity."""
    finite_checks = (F.abs(value) < float("inf") for value in values)
    return coalesce(reduce(operator.and_, finite_checks), lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that ``min`` and ``max`` ignore it."""
    return nanvl(value, lit(None).cast("double"))


def report_rounding(value: Column) -> Column:
    """Round the shortest decimal representation to two places, half to even. Non-finite values become null."""
    return when(all_finite(value), bround(value, 2))


def quantile_rank(quantile: Column | float, row_count: Column) -> Column:
    """Return the one-based rank of ``quantile`` among ``row_count`` sorted rows.

    Uses decimal arithmetic because, with doubles, 0.55 of 100 rows would round up to row 56.
    """
    return greatest(
        ceil(lit(quantile).cast("decimal(16, 15)") * row_count).cast("long"), lit(1)
    )


def rmse(error: Column) -> Column:
    """Compute the root mean squared error over a group."""
    return sqrt(avg(error * error))


def mae(error: Column) -> Column:
    """Compute the mean absolute error over a group."""
    return avg(F.abs(error))


def sum_if(condition: Column, column_name: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, col(column_name))), lit(0))


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column) -> Column:
    """Return the mean of a numeric array, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a fold, Spark would re-evaluate it per reference."""
    return transform(array(value), func)[0]
