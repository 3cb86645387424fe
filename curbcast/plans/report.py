"""Build the model comparison report: data for a time-series chart, a scatter plot and a table of error metrics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbcast.errors import MissingForecastError
from curbcast.operators.demand import FACT_KEY
from curbcast.operators.forecasts import (
    to_forecast_series,
    compare_models,
    get_current_forecasts,
    leaderboard,
    max_for_model,
    value_ranges,
)
from curbcast.runtime import broadcast_if_small, collect_small
from curbcast.sources.monthly import MonthSelection, resolve_month_labels
from curbcast.sources.results import COMPARED_MODELS, MODEL_LABELS, ResultStore


@dataclass(frozen=True)
class ForecastReport:
    """Actual demand and both forecasts in time order, each zone's value range, and each model's RMSE."""

    comparison: DataFrame
    value_ranges: DataFrame
    leaderboard: DataFrame


def _require_both_models(
    predictions: DataFrame, months: list[str] | None, zone: int | str
) -> None:
    """Require both models' forecasts for the zone in every requested month, or at least one if ``months`` is None."""
    stored = {
        tuple(row)
        for row in collect_small(predictions.select("month", "model").distinct())
    }
    labels = sorted({month for month, _ in stored}) if months is None else months
    missing_models = {
        month: [model for model in COMPARED_MODELS if (month, model) not in stored]
        for month in labels
    }
    messages = [
        f"{' and '.join(models)} in {month}"
        for month, models in missing_models.items()
        if models
    ]
    if len(messages) == len(labels) or (messages and months is not None):
        raise MissingForecastError(
            f"zone {zone} has no stored forecasts of {'; '.join(messages) or 'either model'}"
        )


def build_report(
    store: ResultStore,
    months: MonthSelection = None,
    zone: int | str | None = None,
    key_name: str = "zone_id",
) -> ForecastReport:
    """Compare the current random forest and linear forecasts, optionally filtered by month and zone.

    RMSE covers the whole month across all zones, and is null if no metric is stored. A zone missing either model
    is excluded, or raises ``MissingForecastError`` if it was explicitly requested. For series not keyed by
    zone, ``zone`` is the key value to filter on and ``key_name`` is the key's column name in the report.
    """
    predictions = store.predictions(months=months, zone=zone)
    if zone is not None:
        _require_both_models(predictions, resolve_month_labels(months), zone)

    forecasts = compare_models(get_current_forecasts(predictions))
    leaderboard_df = leaderboard(store.metrics(months))
    rmse_df = leaderboard_df.groupBy("month").agg(
        *(
            max_for_model(MODEL_LABELS[model], col("rmse")).alias(f"rmse_{model}")
            for model in ("rf", "lr")
        )
    )
    # Each series is already in a single partition, so sorting within partitions avoids a shuffle.
    comparison = forecasts.join(
        broadcast_if_small(rmse_df), "month", "left"
    ).sortWithinPartitions(*FACT_KEY)
    renames = {"zone_id": key_name}
    return ForecastReport(
        comparison.withColumnsRenamed(renames),
        value_ranges(forecasts).withColumnsRenamed(renames),
        leaderboard_df,
    )


def read_forecast_series(
    store: ResultStore, months: MonthSelection = None, zone: int | str | None = None
) -> DataFrame:
    """Return each model's current forecasts as time-ordered series, optionally filtered by month and zone."""
    return to_forecast_series(
        get_current_forecasts(store.predictions(months=months, zone=zone))
    )
