"""End-to-end pipeline from raw trips to the comparison report."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from curbcast.models.trees import ForestSettings
from curbcast.operators.splits import DEFAULT_SPLIT, validate_split_fraction
from curbcast.plans.backtests import (
    BacktestResult,
    BaselineResult,
    run_backtest,
    run_baseline,
)
from curbcast.plans.etl import run_etl
from curbcast.plans.report import ForecastReport, build_report
from curbcast.runtime import collect_small
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData
from curbcast.sources.results import ResultStore

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PipelineResult:
    """Results of the baseline, backtest and report stages."""

    baseline: BaselineResult
    backtest: BacktestResult
    report: ForecastReport


def run_pipeline(
    raw: MonthlyData,
    lake: Lake,
    store: ResultStore,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
    zone: int | str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> PipelineResult:
    """Build all layers, evaluate the baseline, backtest both models and build a report from the result store.

    Models always train on all zones; ``zone`` filters only the report. The run stops at the first stage that
    fails. Restarting with the same ``lake.run_id`` resumes it; without an id, the restart is stored as a new run,
    which supersedes the interrupted one in every report.
    """
    validate_split_fraction(split_q)
    labels = run_etl(raw, lake, months)

    baseline = run_baseline(lake.fact, labels, split_q)
    for row in collect_small(baseline.errors.dropna(subset="rmse")):
        log.info(
            "%s: seasonal-naive RMSE %.2f on %d test rows",
            row.month,
            row.rmse,
            row.test_rows,
        )

    backtest = run_backtest(
        lake.gold_lag,
        store,
        months=labels,
        split_q=split_q,
        run_id=lake.run_id,
        forest=forest,
    )
    return PipelineResult(
        baseline, backtest, build_report(store, labels, zone, lake.key.name)
    )
