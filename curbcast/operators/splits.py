"""Chronological train and test splits.

A month's cutoff is the hour at a given quantile of its time-ordered rows. Rows up to and including the cutoff form
the training set and later rows form the test set, so no hour is split. One month may hold most of the data, so its
rows are never sorted. Instead, the exact cutoff is computed from a few hundred hourly row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, when

from curbcast.errors import InvalidSettingError
from curbcast.functions.clock import epoch_seconds
from curbcast.functions.numbers import quantile_rank, sum_if
from curbcast.operators.demand import FACT_KEY, series_window
from curbcast.operators.features import available_features, model_rows
from curbcast.runtime import broadcast_if_small, collect_if_small
from curbcast.sources.staging import staged

DEFAULT_SPLIT = 0.8


def validate_split_fraction(split_q: float) -> float:
    """Return the training fraction as a float. It must be in [0, 1), since 1 would leave no test data."""
    if not 0 <= split_q < 1:
        raise InvalidSettingError(
            f"the split must be at least 0 and below 1, not {split_q}"
        )
    return float(split_q)


def count_rows_per_hour(df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``row_count`` and any extra aggregates per month and hour."""
    return df.groupBy("month", "ts_hour").agg(
        count("*").alias("row_count"), *extra_aggs
    )


def mark_test_hours(
    hourly_counts: DataFrame,
    split_q: Column | float,
    group_keys: Sequence[str] = ("month",),
) -> DataFrame:
    """Add ``is_test`` to the output of ``count_rows_per_hour``, flagging the hours after the cutoff."""
    window = Window.partitionBy(*group_keys)
    preceding_rows = F.sum("row_count").over(window.orderBy("ts_hour")) - col(
        "row_count"
    )
    return hourly_counts.withColumn(
        "is_test",
        preceding_rows >= quantile_rank(split_q, F.sum("row_count").over(window)),
    )


def split_aggregates() -> list[Column]:
    """Return the ``cut``, ``train_rows`` and ``test_rows`` aggregates for the output of ``mark_test_hours``."""
    is_test = col("is_test")
    return [
        F.max(when(~is_test, col("ts_hour"))).alias("cut"),
        sum_if(~is_test, "row_count").alias("train_rows"),
        sum_if(is_test, "row_count").alias("test_rows"),
    ]


def compute_cutoffs(
    hourly_counts: DataFrame,
    fractions: Sequence[float],
    group_keys: Sequence[str] = ("month",),
) -> DataFrame:
    """Compute the cutoff and train/test sizes per group and ``split_q`` from the output of ``count_rows_per_hour``."""
    keys = (*group_keys, "split_q")
    per_split = hourly_counts.withColumn(
        "split_q", explode(lit([validate_split_fraction(q) for q in fractions]))
    )
    return (
        mark_test_hours(per_split, col("split_q"), keys)
        .groupBy(*keys)
        .agg(*split_aggregates())
    )


def compute_cutoffs_by_warm_up(
    fact: DataFrame, warm_ups: Sequence[int], fractions: Sequence[float]
) -> DataFrame:
    """Compute cutoffs for each warm-up length and split fraction in a single pass over the fact table."""
    hourly_counts = (
        fact.withColumn("place", row_number().over(series_window()))
        .withColumn("warm_up", explode(lit(list(warm_ups))))
        .where(col("place") > col("warm_up"))
        .groupBy("month", "warm_up", "ts_hour")
        .agg(count("*").alias("row_count"))
    )
    cutoffs = compute_cutoffs(
        hourly_counts, fractions, ("month", "warm_up")
    ).withColumn("cut_epoch", epoch_seconds(col("cut")))
    return cutoffs.select(
        "month", "warm_up", "split_q", "cut", "cut_epoch", "train_rows", "test_rows"
    )


@dataclass(frozen=True)
class Split:
    """Model rows flagged with ``is_test``, plus each month's ``cut``, ``train_rows`` and ``test_rows``."""

    rows: DataFrame
    cuts: DataFrame
    features: tuple[str, ...]

    @property
    def train(self) -> DataFrame:
        """The rows up to and including the cutoff."""
        return self.rows.where(~col("is_test"))

    @property
    def test(self) -> DataFrame:
        """The rows after the cutoff."""
        return self.rows.where(col("is_test"))


def _split_at_cutoffs(df: DataFrame, cutoffs: DataFrame) -> Split:
    is_test = (col("ts_hour") > col("cut")).alias("is_test")
    flagged = df.join(broadcast_if_small(cutoffs), "month").select(*df.columns, is_test)
    return Split(flagged, cutoffs, available_features(df))


def split_features(
    feature_table: DataFrame, split_q: float = DEFAULT_SPLIT, is_stored: bool = False
) -> Split:
    """Drop the warm-up rows from a feature table and split each month into train and test sets.

    The rows are read several times, by month and column, so they are staged first unless ``is_stored`` is true.
    """
    validate_split_fraction(split_q)
    df = (
        model_rows(feature_table)
        if is_stored
        else staged(model_rows(feature_table), "month")
    )
    return _split_at_cutoffs(
        df, collect_if_small(compute_cutoffs(count_rows_per_hour(df), [split_q]))
    )


def build_validation_split(
    feature_table: DataFrame, train_q: float, validation_q: float
) -> Split:
    """Build a tuning split whose test set lies between the train and validation cutoffs. Later rows are excluded."""
    if validate_split_fraction(train_q) >= validate_split_fraction(validation_q):
        raise InvalidSettingError(
            f"validation must end after training, not at {validation_q}"
        )
    df = staged(model_rows(feature_table), "month")
    cutoffs = collect_if_small(
        compute_cutoffs(count_rows_per_hour(df), [train_q, validation_q])
        .groupBy("month")
        .agg(
            F.min("cut").alias("cut"),
            F.max("cut").alias("last_hour"),
            F.min("train_rows").alias("train_rows"),
            (F.max("train_rows") - F.min("train_rows")).alias("test_rows"),
        )
    )
    tuning_rows = df.join(broadcast_if_small(cutoffs), "month").where(
        col("ts_hour") <= col("last_hour")
    )
    return _split_at_cutoffs(tuning_rows.select(df.columns), cutoffs)


def to_forecast_schema(
    df: DataFrame, y_hat: Column, *extra_columns: Column | str
) -> DataFrame:
    """Project to the output schema shared by all models: the fact key, the actual ``y`` and the forecast ``y_hat``."""
    actual = col("pickups").cast("double")
    return df.select(
        *FACT_KEY,
        actual.alias("y"),
        y_hat.cast("double").alias("y_hat"),
        *extra_columns,
    )
