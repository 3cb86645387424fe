"""Backtest jobs: train on each month's earlier hours, forecast the later ones and persist the results.

Runs are appended to the result store and earlier runs are kept. To resume an interrupted run, pass its
``run_id`` again: only incomplete months are trained, and no duplicate rows are written.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curbcast.errors import InvalidSettingError
from curbcast.models.evaluation import evaluate_forecasts
from curbcast.models.linear import (
    fit_monthly_models,
    linear_forecasts,
    to_portable_models,
)
from curbcast.models.naive import (
    select_test_forecasts,
    evaluate_seasonal_naive,
    forecast_seasonal_naive,
)
from curbcast.models.trees import ForestSettings, fit_forests
from curbcast.operators.features import model_rows, uses_rolling
from curbcast.operators.forecasts import max_for_model
from curbcast.operators.splits import (
    DEFAULT_SPLIT,
    Split,
    validate_split_fraction,
    split_features,
)
from curbcast.runtime import (
    collect_small,
    collect_if_small,
    run_in_parallel,
    collect_month_labels,
    materialize,
)
from curbcast.sources.layers import Lake
from curbcast.sources.monthly import MonthSelection, MonthlyData
from curbcast.sources.results import COMPARED_MODELS, MODEL_LABELS, ResultStore, Run

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BaselineResult:
    """Monthly error metrics for the naive forecast, and the reason each untested month was skipped."""

    errors: DataFrame
    untested: dict[str, str]


@dataclass(frozen=True)
class BacktestResult:
    """The stored results of one run. ``importances`` is None unless a random forest was trained."""

    run: Run
    models: tuple[str, ...]
    cuts: DataFrame
    untested: dict[str, str]
    predictions: DataFrame
    metrics: DataFrame
    importances: DataFrame | None

    def summary(self) -> DataFrame:
        """Return the train and test row counts and each model's stored RMSE per tested month."""
        rmse_cols = {
            f"rmse_{model}": max_for_model(MODEL_LABELS[model], col("rmse"))
            for model in self.models
        }
        return (
            self.metrics.groupBy("month", "split_q", "used_rolling")
            .agg(*(rmse_col.alias(name) for name, rmse_col in rmse_cols.items()))
            .join(self.cuts.drop("split_q"), "month")
            .select(
                "month",
                "split_q",
                "used_rolling",
                "train_rows",
                "test_rows",
                *rmse_cols,
            )
        )


def _find_untested_months(months: Sequence[str], cuts: DataFrame) -> dict[str, str]:
    test_counts = dict(collect_small(cuts.select("month", "test_rows")))
    untested = {
        month: (
            "no test rows after the cut"
            if month in test_counts
            else "no training rows after the warm-up"
        )
        for month in months
        if not test_counts.get(month)
    }
    for month, reason in untested.items():
        log.warning("%s is not tested: %s", month, reason)
    return untested


def _filter_by_run(rows: DataFrame, run: Run) -> DataFrame:
    return rows.where(col("run_id") == run.run_id)


def _record(
    store: ResultStore,
    run: Run,
    model: str,
    forecasts: DataFrame,
    months: Sequence[str],
    used_rolling: bool,
) -> None:
    """Write forecasts, then metrics computed from the stored rows, so a metrics row marks its month as complete."""
    store.append_predictions(run, model, forecasts)
    metrics = evaluate_forecasts(
        _filter_by_run(store.predictions([model], months), run)
    )
    store.append_metrics(
        run, model, metrics.withColumn("used_rolling", lit(used_rolling))
    )


def _exclude_completed_months(
    split: Split, store: ResultStore, run: Run, model: str
) -> Split:
    """Filter out months for which a previous attempt of the run already stored this model's metrics."""
    if not run.resumed:
        return split
    completed = collect_month_labels(
        _filter_by_run(store.metrics(), run).where(col("model") == MODEL_LABELS[model])
    )
    is_pending = ~col("month").isin(*completed)
    return replace(
        split, rows=split.rows.where(is_pending), cuts=split.cuts.where(is_pending)
    )


def run_baseline(
    fact: MonthlyData,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
    warm_up: int = 0,
) -> BaselineResult:
    """Evaluate the seasonal-naive forecast on the selected months of a fact table without storing results."""
    validate_split_fraction(split_q)
    labels = fact.resolve(months)
    metrics = collect_if_small(
        evaluate_seasonal_naive(fact.read(labels), split_q, warm_up=warm_up)
    )
    return BaselineResult(metrics, _find_untested_months(labels, metrics))


def record_baselines(
    fact: MonthlyData,
    store: ResultStore,
    months: MonthSelection = None,
    splits: Sequence[float] = (DEFAULT_SPLIT,),
) -> list[Run]:
    """Write seasonal-naive forecasts and metrics to the result store, with one new run per split."""
    runs = [store.open_run(validate_split_fraction(split_q)) for split_q in splits]
    labels = fact.resolve(months)
    forecasts = materialize(forecast_seasonal_naive(fact.read(labels)))

    def record_run(run: Run) -> None:
        _record(
            store,
            run,
            "naive",
            select_test_forecasts(forecasts, run.split_q),
            labels,
            used_rolling=False,
        )

    run_in_parallel(store.spark, record_run, runs)
    return runs


def run_backtest(
    features: MonthlyData,
    store: ResultStore,
    models: Sequence[str] = COMPARED_MODELS,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
    run_id: str | None = None,
    forest: ForestSettings = ForestSettings(),
) -> BacktestResult:
    """Backtest the linear model (``lr``), the random forest (``rf``) or both on one split, and store the results.

    ``features`` is the gold_lag layer, or any feature table that has at least the three lag columns.
    """
    models = tuple(dict.fromkeys(models))
    if not models or not set(models) <= set(COMPARED_MODELS):
        raise InvalidSettingError(
            f"models must be among {', '.join(COMPARED_MODELS)}, not {models}"
        )
    validate_split_fraction(split_q)
    labels = features.resolve(months)
    features_df = features.read(labels)
    store.require_key_type(model_rows(features_df).schema["zone_id"].dataType)
    run = store.open_run(float(split_q), run_id)
    log.info(
        "run %s: backtesting %s on %s",
        run.run_id,
        " and ".join(models),
        ", ".join(labels),
    )

    split = split_features(features_df, split_q, features.is_stored)
    untested = _find_untested_months(labels, split.cuts)
    importances = None
    if "lr" in models:
        forecasts = linear_forecasts(_exclude_completed_months(split, store, run, "lr"))
        _record(store, run, "lr", forecasts, labels, uses_rolling(split.features))
    if "rf" in models:
        forests = fit_forests(
            _exclude_completed_months(split, store, run, "rf"), forest
        )
        _record(
            store, run, "rf", forests.forecasts, labels, uses_rolling(split.features)
        )
        importances = forests.importances
        for row in collect_small(importances):
            log.info(
                "%s: %s has importance %.6f", row.month, row.feature, row.importance
            )

    predictions = _filter_by_run(store.predictions(models, labels), run)
    metrics = _filter_by_run(store.metrics(labels), run)
    return BacktestResult(
        run, models, split.cuts, untested, predictions, metrics, importances
    )


def export_linear_models(
    features: MonthlyData,
    lake: Lake,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit and save a linear model on each month's training set, and return the saved models."""
    labels = features.resolve(months)
    split = split_features(features.read(labels), split_q, features.is_stored)
    lake.linear_models.replace(
        to_portable_models(fit_monthly_models(split), split.features), labels
    )
    return lake.linear_models.read(labels)
