"""Exact quantiles of groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, floor, lit, try_divide

from curbcast.functions.numbers import all_finite, quantile_rank
from curbcast.runtime import broadcast_if_small, collect_if_small


def compute_exact_quantiles(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    probabilities: Sequence[float],
    buckets: int = 16_384,
) -> DataFrame:
    """Compute the exact ``quantile`` of the finite values per group and probability (``share``), rounding ranks up.

    Each pass builds a histogram of the remaining candidates and keeps the bucket containing the target rank, until
    one distinct value remains. Only bucket counts are shuffled, and a trillion rows take about four passes.
    """
    values = df.where(all_finite(value_column)).select(
        *group_keys, col(value_column).alias("value")
    )
    search_ranges = collect_if_small(
        values.groupBy(*group_keys)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            count("*").alias("size"),
        )
        .withColumn("share", explode(lit(list(probabilities))))
        .select(
            *group_keys,
            "share",
            quantile_rank(col("share"), col("size")).alias("place"),
            "low",
            "high",
        )
    )
    while not search_ranges.where(col("low") < col("high")).isEmpty():
        search_ranges = collect_if_small(
            _narrow_search_ranges(search_ranges, values, group_keys, buckets)
        )
    return search_ranges.select(*group_keys, "share", col("low").alias("quantile"))


def _narrow_search_ranges(
    search_ranges: DataFrame, values: DataFrame, group_keys: Sequence[str], buckets: int
) -> DataFrame:
    """Narrow each ``[low, high]`` range to one bucket and make the target rank (``place``) relative to that bucket."""
    value = col("value")
    low = col("low")
    high = col("high")
    histogram = (
        values.join(broadcast_if_small(search_ranges), list(group_keys))
        .where(value.between(low, high))
        .withColumn("bucket", floor(try_divide(value - low, high - low) * buckets))
        .groupBy(*group_keys, "share", "place", "bucket")
        .agg(
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            count("*").alias("size"),
        )
    )
    rank_offset = F.sum("size").over(
        Window.partitionBy(*group_keys, "share").orderBy("bucket")
    ) - col("size")
    return (
        histogram.withColumn("place", col("place") - rank_offset)
        .where(col("place").between(1, col("size")))
        .select(search_ranges.columns)
    )
