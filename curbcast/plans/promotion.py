"""A registry of monthly models that promotes a candidate only if it outperforms the serving model."""

from __future__ import annotations

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from curbcast.errors import InvalidSettingError, MissingForecastError, require_columns
from curbcast.functions.least_squares import predict
from curbcast.functions.numbers import rmse
from curbcast.models.linear import fit_monthly_models, to_portable_models
from curbcast.operators.features import model_rows
from curbcast.operators.splits import DEFAULT_SPLIT, to_forecast_schema, split_features
from curbcast.runtime import collect_small, create_local_dataframe
from curbcast.sources.files import Folder
from curbcast.sources.layers import Layer
from curbcast.sources.monthly import MonthSelection, MonthlyData

log = logging.getLogger(__name__)

_DECISION_SCHEMA = """
    month string, test_rows bigint, candidate_rmse double, incumbent_month string, incumbent_rmse double,
    promoted boolean, serving_month string
"""


class PromotionDecision(NamedTuple):
    """Candidate and incumbent RMSE on one month's test set, and the resulting serving model."""

    month: str
    test_rows: int
    candidate_rmse: float
    incumbent_month: str | None
    incumbent_rmse: float | None
    promoted: bool
    serving_month: str


class ModelRegistry:
    """Stores candidate models by month and a sequential log of promotion decisions.

    The latest decision identifies the serving model. Decisions are written atomically after the candidate is saved,
    and a decided candidate is never overwritten, so a failure cannot leave a partially written model serving.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.candidates = Layer(spark, f"{path}/candidates")
        self._decisions = Folder(spark, path) / "decisions"

    def decisions(self) -> list[PromotionDecision]:
        """Return all decisions, oldest first."""
        indices = range(self._decisions.first_missing("{}"))
        return [
            PromotionDecision(**json.loads(self._decisions.read_text(str(index))))
            for index in indices
        ]

    def record(self, decision: PromotionDecision) -> None:
        """Append a decision to the log. It takes effect immediately."""
        self._decisions.create_text(
            str(self._decisions.first_missing("{}")), json.dumps(decision._asdict())
        )

    def prediction(self, month: str, features_df: DataFrame) -> Column:
        """Return a column that scores a feature table with the given month's saved candidate."""
        model = self.candidates.read([month]).first()
        require_columns(features_df.columns, model.features, "the feature table")
        return predict(lit(model.weights), model.features)

    def serve(self, features_df: DataFrame) -> DataFrame:
        """Return the serving model's forecast for every feature row after the warm-up period."""
        decisions = self.decisions()
        if not decisions:
            raise MissingForecastError(f"{self._decisions.path} names no serving model")
        return to_forecast_schema(
            model_rows(features_df),
            self.prediction(decisions[-1].serving_month, features_df),
        )


def promote_models(
    features: MonthlyData,
    registry: ModelRegistry,
    months: MonthSelection = None,
    split_q: float = DEFAULT_SPLIT,
) -> DataFrame:
    """Evaluate a candidate for each undecided month with test rows, oldest first, and return all decisions.

    A candidate is promoted if it is the first, or if its RMSE on its month's test set is strictly below the serving
    model's. A month older than the latest decision is rejected, as the incumbent could have trained on future data.
    """
    decisions = registry.decisions()
    pending = sorted(
        set(features.resolve(months)) - {decision.month for decision in decisions}
    )
    if pending:
        split = split_features(features.read(pending), split_q, features.is_stored)
        test_months = sorted(
            row.month for row in collect_small(split.cuts) if row.test_rows
        )
        if decisions and test_months and test_months[0] < decisions[-1].month:
            raise InvalidSettingError(
                f"{test_months[0]} cannot be decided after {decisions[-1].month}"
            )
        registry.candidates.replace(
            to_portable_models(fit_monthly_models(split), split.features), test_months
        )
        for month in test_months:
            incumbent = decisions[-1].serving_month if decisions else None
            decisions.append(
                _evaluate_candidate(
                    registry, month, incumbent, split.test.where(col("month") == month)
                )
            )
            registry.record(decisions[-1])
            log.info("%s: the model of %s serves", month, decisions[-1].serving_month)
    return create_local_dataframe(registry.spark, decisions, _DECISION_SCHEMA)


def _evaluate_candidate(
    registry: ModelRegistry, month: str, incumbent: str | None, test_df: DataFrame
) -> PromotionDecision:
    def model_rmse(model_month: str | None) -> Column:
        return (
            lit(None)
            if model_month is None
            else rmse(registry.prediction(model_month, test_df) - col("pickups"))
        )

    row_count, candidate_rmse, incumbent_rmse = test_df.agg(
        count("*"), model_rmse(month), model_rmse(incumbent)
    ).first()
    promoted = incumbent is None or candidate_rmse < incumbent_rmse
    return PromotionDecision(
        month,
        row_count,
        candidate_rmse,
        incumbent,
        incumbent_rmse,
        promoted,
        month if promoted else incumbent,
    )
