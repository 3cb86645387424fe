"""Scoring of incoming trips with a pretrained linear model."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from curbcast.functions.least_squares import predict
from curbcast.models.linear import fit_linear
from curbcast.operators.demand import (
    FACT_KEY,
    SERIES_KEY,
    repartition_by_series,
    build_hourly_fact,
)
from curbcast.operators.features import (
    FEATURES,
    build_feature_table,
    model_rows,
    add_calendar_features,
    add_history_features,
)
from curbcast.operators.relational import join_null_safe
from curbcast.operators.splits import to_forecast_schema
from curbcast.runtime import cached, collect_month_labels
from curbcast.sources.tables import UpsertTable
from curbcast.streaming.trips import DemandStream

_MODEL_FILE = "model.json"


class ScoringStream(DemandStream):
    """Maintains a linear forecast for every hourly count, and updates it when late trips change its history.

    The model is fitted on the ``history`` trips when the job is first set up, and saved in its folder, so that
    a restart uses the same model. If the history is too short to fit a model, nothing is scored.
    """

    def __init__(self, trips: DataFrame, folder: str, history: DataFrame):
        super().__init__(trips, folder)
        if not self.folder.has(_MODEL_FILE):
            self.folder.create_text(_MODEL_FILE, json.dumps(_train_model(history)))
        self.model = json.loads(self.folder.read_text(_MODEL_FILE))
        schema = to_forecast_schema(build_hourly_fact(trips), lit(None)).schema
        self._predictions = UpsertTable(self.folder / "predictions", schema, FACT_KEY)

    def apply(self, changed_hours: DataFrame, batch_id: int) -> None:
        """Upsert the changed counts and rescore each affected series from its earliest changed hour onward."""
        with cached(changed_hours):
            super().apply(changed_hours, batch_id)
            if self.model["weights"] is not None:
                self._predictions.write(self._rescore(changed_hours), batch_id)

    def result(self) -> DataFrame:
        return self._predictions.read()

    def _rescore(self, changed_hours: DataFrame) -> DataFrame:
        # The row with a null ts_hour comes first in its series. The struct makes it compare lower than any hour.
        sort_key = struct("ts_hour")
        affected = changed_hours.groupBy(*SERIES_KEY).agg(
            F.min(sort_key).alias("first_change")
        )
        stored = self.fact.read().where(
            col("month").isin(collect_month_labels(changed_hours))
        )
        series = repartition_by_series(
            join_null_safe(stored, affected, SERIES_KEY, "semi")
        )
        feature_rows = join_null_safe(
            add_calendar_features(add_history_features(series)),
            affected,
            SERIES_KEY,
            "inner",
        )
        rows_to_score = feature_rows.dropna(subset=self.model["features"]).where(
            sort_key >= col("first_change")
        )
        return to_forecast_schema(
            rows_to_score, predict(lit(self.model["weights"]), self.model["features"])
        )


def _train_model(history: DataFrame) -> dict:
    fitted = fit_linear(
        model_rows(build_feature_table(build_hourly_fact(history))), FEATURES, by=()
    ).first()
    return {
        "features": FEATURES,
        "weights": fitted.weights if fitted.train_rows else None,
    }
