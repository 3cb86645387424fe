"""Build a cleaned silver layer and quarantine the rejected rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from curbcast.errors import RowCountError
from curbcast.operators.cleaning import (
    CLEAN,
    get_clean_trips,
    validate_trips,
    get_quarantined_trips,
    count_trips_per_zone,
    count_by_verdict,
)
from curbcast.operators.layouts import to_pickup_events
from curbcast.operators.relational import union_all
from curbcast.runtime import (
    collect_small,
    collect_if_small,
    collect_month_labels,
    materialize,
)
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData
from curbcast.sources.staging import staged


def ingest_clean(
    raw: MonthlyData, zones: DataFrame, lake: Lake, months: MonthSelection = None
) -> DataFrame:
    """Ingest valid trips, quarantine the rest with their verdict, and return input row counts by verdict.

    The input may be silver itself. In that case previously quarantined rows are retained, and retrying after a
    failure adds no duplicates. Raises ``RowCountError`` if input and output row counts differ for any month.
    """
    labels = raw.resolve(months)
    in_place = lake.silver.folder.is_named(raw.name)
    expected, counts = Counter(), []
    for layout in raw.whole_months(labels):
        zone_counts = materialize(count_trips_per_zone(layout.rows))
        expected.update(
            dict(collect_small(zone_counts.groupBy("month").agg(F.sum("row_count"))))
        )
        validated_df = staged(
            validate_trips(layout.rows, zones, zone_counts), "verdict", "month"
        )
        counts.append(
            collect_if_small(
                count_by_verdict(
                    to_pickup_events(validated_df, keep=["verdict", "copies"])
                )
            )
        )
        if in_place:
            reject_months = collect_month_labels(
                counts[-1].where(col("verdict") != CLEAN)
            )
            expected.update(
                _append_to_quarantine(
                    lake,
                    get_quarantined_trips(validated_df),
                    layout.months,
                    reject_months,
                )
            )
        else:
            lake.quarantine.replace(get_quarantined_trips(validated_df), layout.months)
        lake.silver.replace(
            get_clean_trips(validated_df),
            layout.months,
            dict.fromkeys(layout.months, CLEAN),
        )

    actual = Counter(lake.silver.row_counts(labels)) + Counter(
        lake.quarantine.row_counts(labels)
    )
    if mismatched_months := [
        month for month in labels if actual[month] != expected[month]
    ]:
        raise RowCountError(
            f"silver and quarantine do not add up to raw in {', '.join(mismatched_months)}"
        )
    return union_all(counts)


def _append_to_quarantine(
    lake: Lake,
    rejected_df: DataFrame,
    months: Sequence[str],
    reject_months: Sequence[str],
) -> dict[str, int]:
    """Append rejected silver rows to quarantine, and return the row count retained from earlier runs per month.

    The quarantine records the silver version it last received rows from, so a retry skips months already appended.
    """
    silver, quarantine = lake.silver, lake.quarantine
    sources = {month: quarantine.source_of(month) or {} for month in months}
    processed = {
        month: source["kept"]
        for month, source in sources.items()
        if source.get("from") == silver.version(month)
    }
    previously_cleaned = quarantine.resolve(
        [m for m in months if m not in processed and silver.source_of(m) == CLEAN]
    )
    retained = quarantine.row_counts(previously_cleaned)

    pending = [
        month
        for month in months
        if month not in processed and (month in reject_months or month not in retained)
    ]
    if pending:
        df = union_all([rejected_df, *quarantine.stored_rows(previously_cleaned)])
        quarantine.replace(
            df,
            pending,
            {
                m: {"from": silver.version(m), "kept": retained.get(m, 0)}
                for m in pending
            },
        )
    return processed | retained
