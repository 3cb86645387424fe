"""Merge late-arriving trip reports and detect the resulting changes.

Fact rows record the number of merged reports in ``late_pickups`` and the latest arrival time in ``last_received``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when, zeroifnull

from curbcast.errors import require_columns
from curbcast.operators.demand import FACT_KEY, with_pickup_hour
from curbcast.operators.features import HISTORY_FEATURES
from curbcast.operators.keys import SeriesKey
from curbcast.operators.layouts import resolve_pickup_columns
from curbcast.operators.relational import join_null_safe, union_all

_REPORT_METADATA_COLUMNS = ("report_id", "month", "received_at")


def deduplicate_reports(raw_reports: DataFrame) -> DataFrame:
    """Return one row per ``report_id`` with only the required columns. Resent reports are exact duplicates."""
    require_columns(
        raw_reports.columns, _REPORT_METADATA_COLUMNS, "the table of late trips"
    )
    return raw_reports.select(
        *_REPORT_METADATA_COLUMNS, *resolve_pickup_columns(raw_reports)
    ).distinct()


def assign_report_keys(
    raw_reports: DataFrame, series_key: SeriesKey = SeriesKey()
) -> DataFrame:
    """Assign each report its fact key (month, zone and hour) and drop duplicates."""
    require_columns(
        raw_reports.columns, _REPORT_METADATA_COLUMNS, "the table of late trips"
    )
    return with_pickup_hour(
        series_key.events(raw_reports, keep=["report_id", "received_at"])
    ).distinct()


def aggregate_late_counts(reports: DataFrame) -> DataFrame:
    """Aggregate the output of ``assign_report_keys`` into fact rows that count only late reports."""
    return reports.groupBy(*FACT_KEY).agg(
        count("*").alias("pickups"),
        count("*").alias("late_pickups"),
        F.max("received_at").alias("last_received"),
    )


def merge_late_counts(fact: DataFrame, late_counts: DataFrame) -> DataFrame:
    """Upsert the output of ``aggregate_late_counts``, adding to existing fact rows and inserting new keys."""
    sums = (zeroifnull(F.sum(name)).alias(name) for name in ("pickups", "late_pickups"))
    return (
        union_all([fact, late_counts])
        .groupBy(*FACT_KEY)
        .agg(*sums, F.max("last_received").alias("last_received"))
    )


def ensure_late_columns(fact: DataFrame) -> DataFrame:
    """Ensure a stored fact table has ``late_pickups`` and ``last_received``, even if no reports were merged."""
    if "late_pickups" not in fact.columns:
        fact = fact.withColumns(
            {"late_pickups": lit(0), "last_received": lit(None).cast("timestamp_ntz")}
        )
    return fact.withColumn("late_pickups", zeroifnull("late_pickups").cast("long"))


def merge_outcome() -> Column:
    """Classify a fact row as kept (no late reports), inserted (only late reports) or updated."""
    late_pickups = col("late_pickups")
    return (
        when(late_pickups == 0, "kept")
        .when(late_pickups == col("pickups"), "inserted")
        .otherwise("updated")
    )


def get_changed_features(recomputed: DataFrame, stored: DataFrame) -> DataFrame:
    """Return recomputed feature rows that differ from the stored ones, with ``change`` set to inserted or updated."""
    values = struct("pickups", *HISTORY_FEATURES)
    stored_values = col("before")
    return (
        join_null_safe(
            recomputed,
            stored.select(*FACT_KEY, values.alias("before")),
            FACT_KEY,
            "left",
        )
        .where(~values.eqNullSafe(stored_values))
        .select(
            *recomputed.columns,
            when(stored_values.isNull(), "inserted")
            .otherwise("updated")
            .alias("change"),
        )
    )


def compute_daily_completeness(trips: DataFrame, raw_reports: DataFrame) -> DataFrame:
    """Count reports per month and arrival day, with the cumulative share of the month's final trip count."""
    published_counts = trips.groupBy("month").agg(count("*").alias("arrivals"))
    report_counts = (
        deduplicate_reports(raw_reports)
        .groupBy("month", col("received_at").cast("date").alias("received_day"))
        .agg(count("*").alias("arrivals"))
    )
    # Published trips have a null arrival day, so they sort first. Each month's window has only a few dozen rows.
    month_window = Window.partitionBy("month")
    known_trips = F.sum("arrivals").over(
        month_window.orderBy(col("received_day").asc_nulls_first())
    )
    return (
        union_all([report_counts, published_counts])
        .withColumns(
            {
                "known_trips": known_trips,
                "known_share": known_trips / F.sum("arrivals").over(month_window),
            }
        )
        .where(col("received_day").isNotNull())
        .withColumnRenamed("arrivals", "reports")
    )
