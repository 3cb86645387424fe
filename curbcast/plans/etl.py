"""ETL jobs that build the silver, fact, gold and gold_lag layers from raw trips.

Every job accepts months as ``YYYY_MM`` or ``YYYY-MM``, or None for all months in its input. It fails before
writing if a requested month is missing, and overwrites only the months it builds.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from curbcast.errors import require_columns
from curbcast.functions.months import month_label_column
from curbcast.functions.numbers import sum_if
from curbcast.operators.demand import repartition_by_series
from curbcast.operators.features import build_calendar_table, build_feature_table
from curbcast.operators.late import merge_late_counts, aggregate_late_counts
from curbcast.operators.point_in_time import DUE_MINUTES, build_point_in_time_features
from curbcast.operators.relational import union_all
from curbcast.runtime import (
    broadcast_if_small,
    collect_small,
    run_in_parallel,
    create_local_dataframe,
)
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData

log = logging.getLogger(__name__)

PREVIEW_ROWS = 5


def show_preview(name: str, df: DataFrame) -> None:
    """Print a DataFrame's schema and a few untruncated rows for manual inspection."""
    print(f"{name}:")
    df.printSchema()
    df.show(PREVIEW_ROWS, truncate=False)


def _aggregate_by_month(
    source: MonthlyData, months: Sequence[str], **aggregations: Column
) -> list[DataFrame]:
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return [
        layout.rows.groupBy("month").agg(*agg_exprs)
        for layout in source.layouts(months)
    ]


def _sum_monthly_totals(
    lake: Lake, months: Sequence[str], dfs: Sequence[DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Sum the given columns by month across the DataFrames, defaulting to 0 where there are no values."""
    schema = ", ".join(["month string", *(f"{name} bigint" for name in columns)])
    zeros_df = create_local_dataframe(
        lake.spark, [(month, *[0] * len(columns)) for month in months], schema
    )
    return (
        union_all([zeros_df, *dfs])
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )


def ingest(
    raw: MonthlyData, lake: Lake, months: MonthSelection = None, preview: bool = True
) -> list[str]:
    """Copy all rows and columns of the selected raw months to silver without cleaning."""
    labels = raw.resolve(months)
    layouts = raw.whole_months(labels)
    if preview:
        for layout in layouts:
            show_preview(layout.name, layout.rows)
    run_in_parallel(
        lake.spark,
        lambda layout: lake.silver.replace(layout.rows, layout.months),
        layouts,
    )
    return labels


def process_load_requests(
    raw: MonthlyData, lake: Lake, requests: DataFrame
) -> DataFrame:
    """Ingest the requested months that are not yet in silver, and return the status of each request.

    A request has a ``request_id`` and an unparsed month, ``month_arg``. Its status is *missing* if there is no such
    raw month, *loaded* if it is the first request for a month that was absent or empty in silver, and
    otherwise *skipped*. A partially written month from an interrupted run counts as absent and is reloaded.
    """
    require_columns(
        requests.columns, ["request_id", "month_arg"], "the table of requests"
    )
    parsed_df = requests.select(
        "request_id", month_label_column(col("month_arg")).alias("month")
    )
    valid_df = parsed_df.where(col("month").isin(raw.months()))
    first_ids = dict(collect_small(valid_df.groupBy("month").agg(F.min("request_id"))))

    row_counts = lake.silver.row_counts(list(first_ids))
    pending = [month for month in first_ids if not row_counts.get(month)]
    if pending:
        row_counts |= lake.silver.row_counts(ingest(raw, lake, pending, preview=False))

    results = [
        (month, first_id if month in pending else None, row_counts[month])
        for month, first_id in first_ids.items()
    ]
    results_df = create_local_dataframe(
        lake.spark, results, "month string, loaded_by bigint, silver_rows bigint"
    )
    status = (
        when(zeroifnull("silver_rows") == 0, "missing")
        .when(col("request_id") == col("loaded_by"), "loaded")
        .otherwise("skipped")
    )
    return parsed_df.join(broadcast_if_small(results_df), "month", "left").select(
        "request_id",
        "month",
        status.alias("status"),
        zeroifnull("silver_rows").alias("silver_rows"),
    )


def load_months(raw: MonthlyData, lake: Lake, months: Sequence[str]) -> DataFrame:
    """Run ``process_load_requests`` for a list of unparsed month strings."""
    requests = create_local_dataframe(
        lake.spark, enumerate(months, start=1), "request_id bigint, month_arg string"
    )
    return process_load_requests(raw, lake, requests)


def reconcile(raw: MonthlyData, lake: Lake, months: MonthSelection = None) -> DataFrame:
    """Compare the actual raw and silver row counts for each month. Mismatches are reported, not raised."""
    labels = raw.resolve(months)
    silver_months = [month for month in lake.silver.months() if month in labels]
    counts = _aggregate_by_month(raw, labels, raw_count=count("*"))
    counts += _aggregate_by_month(lake.silver, silver_months, silver_count=count("*"))
    totals_df = _sum_monthly_totals(lake, labels, counts, ["raw_count", "silver_count"])
    return totals_df.withColumn("same", col("raw_count") == col("silver_count"))


def write_fact(lake: Lake, counts: DataFrame, months: Sequence[str]) -> None:
    """Overwrite months of the fact table with their published trip counts plus all late reports in the ledger."""
    offsets = {month: lake.late_reports.position(month) for month in months}
    if (
        reports := lake.late_reports.entries(after=dict.fromkeys(months, 0))
    ) is not None:
        counts = merge_late_counts(
            counts, lake.key.resolve(aggregate_late_counts(reports))
        )
    lake.fact.replace(counts, months, offsets)


def build_fact(
    silver: MonthlyData, lake: Lake, months: MonthSelection = None
) -> list[str]:
    """Aggregate trips and late reports into the fact table. ``silver`` is ``lake.silver`` or any other trip source."""
    labels = silver.resolve(months)
    write_fact(
        lake,
        lake.key.count(layout.rows for layout in silver.required_layouts(labels)),
        labels,
    )
    return labels


def build_gold(lake: Lake, months: MonthSelection = None) -> list[str]:
    """Write the fact table with calendar features to the gold layer."""
    labels = lake.fact.resolve(months)
    lake.gold.replace(build_calendar_table(lake.fact.read(labels)), labels)
    return labels


def build_gold_lag(lake: Lake, months: MonthSelection = None) -> list[str]:
    """Write the fact table with calendar, lag and rolling-mean features to the gold_lag layer."""
    labels = lake.fact.resolve(months)
    versions = {month: lake.fact.version(month) for month in labels}
    lake.gold_lag.replace(
        build_feature_table(repartition_by_series(lake.fact.read(labels))),
        labels,
        versions,
    )
    return labels


def build_training_set(
    feed: MonthlyData,
    lake: Lake,
    months: MonthSelection = None,
    due_minutes: int = DUE_MINUTES,
) -> list[str]:
    """Write hourly demand with point-in-time features, built from a log of trip records and their arrival times."""
    labels = feed.resolve(months)
    feature_dfs = (
        build_point_in_time_features(layout.rows, due_minutes)
        for layout in feed.whole_months(labels)
    )
    lake.training_set.replace(union_all(feature_dfs), labels)
    return labels


def run_etl(raw: MonthlyData, lake: Lake, months: MonthSelection = None) -> list[str]:
    """Build all four layers for the selected raw months, stopping at the first stage that fails.

    The job is idempotent. If the lake has a run id, months completed by a previous attempt of that run are
    skipped.
    """
    labels = raw.resolve(months)
    for layout in raw.required_layouts(labels):
        lake.key.events(layout.rows)
    stages = (
        (lake.silver, lambda pending: ingest(raw, lake, pending, preview=False)),
        (lake.fact, lambda pending: build_fact(lake.silver, lake, pending)),
        (lake.gold, lambda pending: build_gold(lake, pending)),
        (lake.gold_lag, lambda pending: build_gold_lag(lake, pending)),
    )
    pending: list[str] = []
    for layer, build in stages:
        pending = sorted({*pending, *layer.unfinished(labels)})
        log.info("%s: building %d of %d months", layer.name, len(pending), len(labels))
        if pending or not labels:
            build(pending)
    return labels


def summarise_layer_counts(lake: Lake, months: MonthSelection = None) -> DataFrame:
    """Return the layers' actual row counts and pickup totals per month.

    Pickups should equal the silver row count plus any late reports, and downstream row counts should match each other.
    """
    labels = lake.silver.resolve(months)
    row_count = count("*")
    untimed = sum_if(col("ts_hour").isNull(), "pickups")
    weekend = sum_if(col("is_weekend") == 1, "pickups")
    layer_totals = [
        *_aggregate_by_month(lake.silver, labels, silver_rows=row_count),
        *_aggregate_by_month(
            lake.fact,
            labels,
            fact_rows=row_count,
            pickups=F.sum("pickups"),
            untimed_pickups=untimed,
        ),
        *_aggregate_by_month(
            lake.gold, labels, gold_rows=row_count, weekend_pickups=weekend
        ),
        *_aggregate_by_month(
            lake.gold_lag, labels, gold_lag_rows=row_count, warm_rows=count("lag168")
        ),
    ]
    count_cols = ["silver_rows", "fact_rows", "gold_rows", "gold_lag_rows"]
    return _sum_monthly_totals(
        lake,
        labels,
        layer_totals,
        [*count_cols, "pickups", "untimed_pickups", "weekend_pickups", "warm_rows"],
    )
