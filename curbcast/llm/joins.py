"""Salted joins for heavily skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from curbcast.llm.columns import named, row_hash, unique_column_name

NUM_SALT_BUCKETS = 1024


def look_up(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` with ``lookup_df`` on ``key``, salting the join key to spread its rows across many tasks.

    Lookup rows are replicated only for the salt values that occur, so a rare key costs one row. ``df`` is read twice.
    """
    salted, salt_col = _add_salt(df)
    replicated = salted.select(key, salt_col).distinct().join(lookup_df, key)
    return salted.join(replicated, [key, salt_col], "left").select(
        *map(named, df.columns + lookup_df.drop(key).columns)
    )


def with_group_minimum(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the minimum ``value_col`` per ``key`` as ``output_col``, salting so that no task processes a whole group."""
    salted, salt_col = _add_salt(df)
    partial_mins = salted.groupBy(key, salt_col).agg(F.min(value_col).alias(output_col))
    group_mins = partial_mins.withColumn(
        output_col, F.min(output_col).over(Window.partitionBy(key))
    )
    return salted.join(group_mins, [key, salt_col]).drop(salt_col)


def _add_salt(df: DataFrame) -> tuple[DataFrame, str]:
    salt_col = unique_column_name(df, "salt")
    return df.withColumn(salt_col, pmod(row_hash(df), lit(NUM_SALT_BUCKETS))), salt_col
