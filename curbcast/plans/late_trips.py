"""Ingest late-arriving trips, reported after their month was loaded.

Reports are first deduplicated and appended to a ledger. Each month of the fact table records the last ledger offset
it processed, and each month of gold_lag records the fact version it was built from. These jobs can therefore be
rerun, combined or restarted at any point, and only do the outstanding work.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from curbcast.operators.demand import (
    FACT_COLUMNS,
    FACT_KEY,
    SERIES_KEY,
    repartition_by_series,
)
from curbcast.operators.features import build_feature_table
from curbcast.operators.late import (
    merge_late_counts,
    get_changed_features,
    aggregate_late_counts,
    assign_report_keys,
)
from curbcast.operators.relational import join_null_safe, union_all
from curbcast.plans.etl import write_fact
from curbcast.runtime import (
    broadcast_if_small,
    collect_small,
    collect_month_labels,
    create_local_dataframe,
    materialize,
)
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData, resolve_month_labels

log = logging.getLogger(__name__)


def _append_reports_to_ledger(lake: Lake, deliveries: DataFrame) -> list[str]:
    """Append new reports to the ledger, and return the months present in the deliveries."""
    reports = materialize(assign_report_keys(deliveries, lake.key))
    months = collect_month_labels(reports)
    lake.late_reports.add(reports, months)
    return months


def _empty_counts(lake: Lake, deliveries: DataFrame) -> DataFrame:
    return lake.key.count([deliveries]).limit(0)


def _recompute_fact(
    silver: MonthlyData, lake: Lake, deliveries: DataFrame, months: Sequence[str]
) -> None:
    silver_months = silver.resolve(
        sorted(set(months) & {*silver.months(), *silver.interrupted_months()})
    )
    for month in sorted(set(months) - set(silver_months)):
        log.warning(
            "%s is not in %s, so its fact will hold late reports only",
            month,
            silver.name,
        )
    trips = [layout.rows for layout in silver.layouts(silver_months)]
    write_fact(
        lake,
        lake.key.count(trips) if silver_months else _empty_counts(lake, deliveries),
        months,
    )


def merge_into_fact(
    silver: MonthlyData, lake: Lake, deliveries: DataFrame
) -> list[str]:
    """Upsert late reports into the fact table, and return the months they belong to.

    Only rows with affected keys are shuffled and written. Trips are not reread unless a month is missing from the
    fact table, for example after an interrupted overwrite, in which case it is recomputed from ``silver``.
    """
    months = _append_reports_to_ledger(lake, deliveries)
    ledger = lake.late_reports
    fact_months = set(lake.fact.months())
    if missing_months := sorted(set(months) - fact_months):
        _recompute_fact(silver, lake, deliveries, missing_months)

    offsets = {
        month: lake.fact.source_of(month) or 0
        for month in ledger.months()
        if month in fact_months
    }
    if (reports := ledger.entries(after=offsets)) is not None:
        new_offsets = {
            month: offset
            for month in offsets
            if (offset := ledger.position(month)) > offsets[month]
        }
        late_counts = lake.key.resolve(aggregate_late_counts(reports))
        affected_keys = broadcast_if_small(late_counts.select(*FACT_KEY))
        affected_df = join_null_safe(
            lake.fact.read(list(new_offsets)), affected_keys, FACT_KEY, "semi"
        )
        lake.fact.upsert(
            materialize(merge_late_counts(affected_df, late_counts)),
            FACT_KEY,
            new_offsets,
        )
    return months


def rebuild_fact(
    silver: MonthlyData, lake: Lake, deliveries: DataFrame, also: MonthSelection = ()
) -> DataFrame:
    """Recompute the months with late reports, and return each month's row and pickup counts before and after.

    ``also`` selects additional months to rebuild. A month with neither trips nor reports ends up empty.
    """
    before = _get_fact_sizes(lake)
    months = sorted(
        {
            *_append_reports_to_ledger(lake, deliveries),
            *(silver.resolve() if also is None else resolve_month_labels(also)),
        }
    )
    _recompute_fact(silver, lake, deliveries, months)
    sizes = [
        (month, month in months, *before.get(month, (0, 0)), *after)
        for month, after in _get_fact_sizes(lake).items()
    ]
    return create_local_dataframe(
        lake.spark,
        sizes,
        "month string, rebuilt boolean, rows_before long, pickups_before long, rows_after long, pickups_after long",
    )


def _get_fact_sizes(lake: Lake) -> dict[str, tuple[int, int]]:
    sizes = dict.fromkeys(lake.fact.months(), (0, 0))
    if sizes:
        totals_df = (
            lake.fact.read(list(sizes))
            .groupBy("month")
            .agg(count("*"), F.sum("pickups"))
        )
        sizes |= {
            month: (row_count, pickups)
            for month, row_count, pickups in collect_small(totals_df)
        }
    return sizes


def refresh_features(
    silver: MonthlyData, lake: Lake, deliveries: DataFrame
) -> DataFrame:
    """Merge late reports into the fact table, incrementally refresh gold_lag, and return the changed rows.

    Only series upserted since gold_lag was built are recomputed, and only their changed rows are written. A month
    is fully rebuilt if it is missing from gold_lag or has since been overwritten in the fact table.
    """
    merge_into_fact(silver, lake, deliveries)
    fact, features = lake.fact, lake.gold_lag
    late_months = sorted(set(lake.late_reports.months()) & set(fact.months()))
    stale = {
        month: version
        for month in late_months
        if (version := fact.version(month)) != features.source_of(month)
    }
    upserts = {
        month: fact.upserted_since(month, features.source_of(month)) for month in stale
    }
    rebuild_months = [month for month, df in upserts.items() if df is None]
    upsert_months = [month for month in stale if month not in rebuild_months]

    counts = [_empty_counts(lake, deliveries), *fact.stored_rows(rebuild_months)]
    old_dfs = features.stored_rows(rebuild_months)
    if upsert_months:
        affected_keys = broadcast_if_small(
            union_all(upserts[month] for month in upsert_months)
            .select(*SERIES_KEY)
            .distinct()
        )
        counts.append(
            join_null_safe(fact.read(upsert_months), affected_keys, SERIES_KEY, "semi")
        )
        old_dfs.append(
            join_null_safe(
                features.read(upsert_months), affected_keys, SERIES_KEY, "semi"
            )
        )
    new_df = build_feature_table(
        repartition_by_series(union_all(counts).select(*FACT_COLUMNS))
    )
    changes_df = materialize(
        get_changed_features(new_df, union_all([new_df.limit(0), *old_dfs]))
    )

    features.upsert(
        changes_df.drop("change"),
        FACT_KEY,
        {month: stale[month] for month in upsert_months},
    )
    if rebuild_months:
        features.replace(new_df, rebuild_months, stale)
    return changes_df
