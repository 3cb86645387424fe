"""Build calendar, lag and rolling-mean features, and select the rows usable for training.

Lags and rolling windows are measured in rows, not hours. In a series with missing hours, ``lag24`` is therefore
the 24th previous observation; apply ``fill_missing_hours`` first to make it the same hour of the previous day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from curbcast.errors import require_columns
from curbcast.functions.clock import calendar_columns
from curbcast.functions.numbers import array_mean
from curbcast.operators.demand import FACT_COLUMNS, SERIES_KEY, series_window

# Features in model input order. Lag offsets and rolling window sizes are in rows.
CALENDAR_FEATURES = ("hour", "dow", "is_weekend")
LAG_OFFSETS = {"lag1": 1, "lag24": 24, "lag168": 168}
ROLLING_WINDOWS = {"roll24_mean": 24, "roll168_mean": 168}
HISTORY_FEATURES = (*LAG_OFFSETS, *ROLLING_WINDOWS)
FEATURES = (*CALENDAR_FEATURES, *HISTORY_FEATURES)

MODEL_WARM_UP = max(LAG_OFFSETS.values())


def add_calendar_features(fact: DataFrame) -> DataFrame:
    """Add ``hour``, ``dow`` and ``is_weekend``."""
    return fact.withColumns(calendar_columns(col("ts_hour")))


def add_running_totals(fact: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``earlier_rows`` and ``earlier_pickups``: the running count and sum per series, excluding the current row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fact.withColumns(
        {
            "earlier_rows": row_number().over(window) - 1,
            "earlier_pickups": F.sum("pickups").over(cumulative_window)
            - col("pickups"),
        }
    )


def trailing_sum_and_count(
    window_size: int, window: WindowSpec
) -> tuple[Column, Column]:
    """Return the sum and count of up to ``window_size`` preceding rows. Requires ``add_running_totals`` first.

    A sliding frame would recompute its sum for every row; subtracting two running totals gives exactly the same result.
    """
    total = col("earlier_pickups") - lag("earlier_pickups", window_size, 0).over(window)
    return total, least("earlier_rows", lit(window_size))


def add_history_features(
    fact: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    lags: dict[str, int] = LAG_OFFSETS,
    means: dict[str, int] = ROLLING_WINDOWS,
) -> DataFrame:
    """Add the lags and rolling means of ``pickups``, using only preceding rows to avoid target leakage."""
    window = series_window(keys)
    columns = {
        name: lag("pickups", offset).over(window) for name, offset in lags.items()
    }
    columns |= {
        name: try_divide(*trailing_sum_and_count(size, window))
        for name, size in means.items()
    }
    return (
        add_running_totals(fact, window)
        .withColumns(columns)
        .select(*fact.columns, *columns)
    )


def next_row_history_features(recent_counts: Column) -> dict[str, Column]:
    """Return the lags and rolling means for a series' next row, from an array of its counts ordered newest first."""
    columns = {
        name: get(recent_counts, offset - 1) for name, offset in LAG_OFFSETS.items()
    }
    return columns | {
        name: array_mean(F.slice(recent_counts, 1, size))
        for name, size in ROLLING_WINDOWS.items()
    }


def build_calendar_table(fact: DataFrame) -> DataFrame:
    """Build the gold layer table: the fact columns and the calendar features."""
    require_columns(fact.columns, FACT_COLUMNS, "the fact table")
    return add_calendar_features(fact.select(*FACT_COLUMNS))


def build_feature_table(fact: DataFrame) -> DataFrame:
    """Build the gold_lag layer table: the fact columns and all features, including warm-up rows."""
    require_columns(fact.columns, FACT_COLUMNS, "the fact table")
    return add_calendar_features(
        add_history_features(fact.select(*FACT_COLUMNS))
    ).select(*FACT_COLUMNS, *FEATURES)


def available_features(table: DataFrame) -> tuple[str, ...]:
    """Return the features present in a table. Lags are required; calendar features and rolling means are optional."""
    require_columns(table.columns, (*FACT_COLUMNS, *LAG_OFFSETS), "the feature table")
    return tuple(name for name in FEATURES if name in table.columns)


def uses_rolling(features: Sequence[str]) -> bool:
    """Return whether the features include both rolling means."""
    return all(name in features for name in ROLLING_WINDOWS)


def model_rows(table: DataFrame) -> DataFrame:
    """Return the rows of a feature table with no null features, which excludes each series' warm-up."""
    features = available_features(table)
    return table.select(*FACT_COLUMNS, *features).dropna(subset=features)


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the features into an array of doubles, without scaling or encoding."""
    return array(*(col(name).cast("double") for name in features))


def drop_warm_up_rows(fact: DataFrame, warm_up: int) -> DataFrame:
    """Drop the first ``warm_up`` rows of each series."""
    numbered = fact.withColumn("_place", row_number().over(series_window()))
    return numbered.where(col("_place") > warm_up).drop("_place")


def compute_feature_statistics(table: DataFrame) -> DataFrame:
    """Compute the mean, population standard deviation and correlation with pickups per month and feature.

    The correlation is null if either column is constant.
    """

    def has_variance(name: str) -> Column:
        return F.min(name) < F.max(name)

    def describe_feature(name: str) -> Column:
        correlation = covar_pop(name, "pickups") / (
            stddev_pop(name) * stddev_pop("pickups")
        )
        clamped_correlation = greatest(lit(-1.0), least(lit(1.0), correlation))
        return struct(
            lit(name).alias("feature"),
            count("*").alias("row_count"),
            avg(name).alias("mean_value"),
            when(has_variance(name), stddev_pop(name))
            .otherwise(0.0)
            .alias("std_value"),
            when(
                has_variance(name) & has_variance("pickups"), clamped_correlation
            ).alias("correlation"),
        )

    feature_stats = array(
        *(describe_feature(name) for name in available_features(table))
    )
    return (
        model_rows(table)
        .groupBy("month")
        .agg(feature_stats.alias("features"))
        .select("month", inline("features"))
    )
