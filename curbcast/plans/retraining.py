"""Retrain models and refresh stored forecasts when pickup counts change."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    format_string,
    isnull,
    struct,
    xxhash64,
)

from curbcast.operators.demand import FACT_COLUMNS
from curbcast.operators.splits import DEFAULT_SPLIT, validate_split_fraction
from curbcast.plans.backtests import run_backtest
from curbcast.plans.late_trips import refresh_features
from curbcast.runtime import collect_small, run_in_parallel
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData
from curbcast.sources.results import MODEL_LABELS, ResultStore

log = logging.getLogger(__name__)


def retrain_stale_months(
    features: MonthlyData,
    store: ResultStore,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
) -> dict[str, str]:
    """Backtest the linear model on months whose counts changed since their last run, and return new run ids by month.

    Each month gets its own run, with an id ending in a checksum of its counts. Rewriting identical counts therefore
    triggers no run, and a restart derives the interrupted run's id and resumes it. Earlier runs are kept.
    """
    labels = features.resolve(months)
    matches_config = (col("model") == MODEL_LABELS["lr"]) & (
        col("split_q") == validate_split_fraction(split_q)
    )
    latest_run_id = F.max(struct("run_ts", "run_id"))["run_id"]
    runs = (
        store.metrics(labels)
        .where(matches_config)
        .groupBy("month")
        .agg(count("*"), latest_run_id)
    )
    completed = {
        month: (run_count, run_id) for month, run_count, run_id in collect_small(runs)
    }

    new_run_ids = {}
    for month, checksum in _compute_month_checksums(features, labels).items():
        run_count, run_id = completed.get(month, (0, ""))
        if not run_id.endswith(checksum):
            new_run_ids[month] = f"{month}-{split_q}-{run_count + 1}-{checksum}"
    log.info("retraining %d of %d months", len(new_run_ids), len(labels))

    def retrain(month: str) -> bool:
        return not run_backtest(
            features, store, ["lr"], [month], split_q, new_run_ids[month]
        ).untested

    tested = run_in_parallel(store.spark, retrain, new_run_ids)
    return {
        month: new_run_ids[month]
        for month, was_tested in zip(new_run_ids, tested, strict=True)
        if was_tested
    }


def retrain_after_reports(
    silver: MonthlyData,
    lake: Lake,
    store: ResultStore,
    deliveries: DataFrame,
    split_q: float = DEFAULT_SPLIT,
) -> dict[str, str]:
    """Propagate late reports to fact and gold_lag, then retrain the months with reports whose counts have changed."""
    validate_split_fraction(split_q)
    refresh_features(silver, lake, deliveries)
    return retrain_stale_months(
        lake.gold_lag, store, lake.late_reports.months(), split_q
    )


def _compute_month_checksums(
    features: MonthlyData, months: Sequence[str]
) -> dict[str, str]:
    if not months:
        return {}
    checksum = format_string(
        "%016x", bit_xor(xxhash64(*FACT_COLUMNS, isnull("zone_id")))
    )
    return dict(collect_small(features.read(months).groupBy("month").agg(checksum)))
