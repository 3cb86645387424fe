"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    translate,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def sanitize_text(name: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return make_valid_utf8(coalesce(named(name).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def literal_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map the upper 32 bits of a 64-bit hash to the open interval (0, 1)."""
    return (shiftrightunsigned(hash_value, 32).cast("double") + 0.5) * 2.0**-32


def row_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash of all columns. Maps and variants are cast to string, as Spark cannot hash them."""
    hashable_cols = (
        (
            named(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else named(name)
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*hashable_cols)


def set_aside(df: DataFrame, *required_cols: str) -> tuple[DataFrame, str]:
    """Return ``required_cols`` alongside a struct of the original row, and the select expression that unpacks it.

    Filters operate on this projection so that their result columns cannot overwrite the caller's columns.
    """
    row_col = unique_column_name(df, "row")
    return (
        df.select(
            struct("*").alias(row_col), *map(named, dict.fromkeys(required_cols))
        ),
        f"{row_col}.*",
    )
