"""Month label helpers.

A ``YYYY_MM`` label identifies a row's source file. It is never derived from the row's timestamp, so a
misdated trip keeps the label of its source file.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    dayofmonth,
    hour,
    last_day,
    lit,
    lpad,
    translate,
    when,
)

from curbcast.functions.clock import HOURS_PER_DAY


def normalize_month_label(typed: str) -> str:
    """Normalize ``YYYY_MM`` or ``YYYY-MM`` input to a month label, without validating it."""
    trimmed = typed.strip(string.whitespace)
    return trimmed if "_" in trimmed else trimmed.replace("-", "_")


def month_label_column(typed: Column) -> Column:
    """Normalize a column of months as ``normalize_month_label`` does, preserving nulls."""
    trimmed = btrim(typed, lit(string.whitespace))
    return when(trimmed.contains("_"), trimmed).otherwise(translate(trimmed, "-", "_"))


def label_from_partition(partition_value: Column) -> Column:
    """Convert a partition value back to its label. Spark stores an empty label in the null partition."""
    return coalesce(partition_value, lit(""))


def partition_in_labels(partition_value: Column, labels: Sequence[str]) -> Column:
    """Check whether ``label_from_partition`` is in ``labels``, using a predicate that Spark can push down."""
    matches = partition_value.isin(*labels)
    return matches | partition_value.isNull() if "" in labels else matches


def in_labelled_month(label: Column, time: Column) -> Column:
    """Check whether ``time`` falls in the calendar month given by ``label``. Returns null for a null timestamp."""
    year, month = F.year(time), F.month(time)
    derived_label = concat(
        lpad(year.cast("string"), 4, "0"), lit("_"), lpad(month.cast("string"), 2, "0")
    )
    return year.between(0, 9999) & (derived_label == label)


def hour_of_month(time: Column) -> Column:
    """Return the zero-based hour offset from the start of the calendar month."""
    return (dayofmonth(time) - 1) * HOURS_PER_DAY + hour(time)


def hours_in_month(time: Column) -> Column:
    """Return the number of hours in the calendar month containing ``time``."""
    return dayofmonth(last_day(time)) * HOURS_PER_DAY
