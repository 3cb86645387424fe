"""Forecasts beyond the data, where each forecast stands in for the count that is not known yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    col,
    lit,
    posexplode,
    reverse,
    sequence,
)

from curbcast.functions.clock import HOURS_PER_DAY, add_hours, calendar_columns
from curbcast.functions.least_squares import predict
from curbcast.models.linear import fit_linear
from curbcast.operators.demand import (
    SERIES_KEY,
    to_monthly_arrays,
    repartition_by_series,
    fill_missing_hours,
)
from curbcast.operators.features import (
    FEATURES,
    MODEL_WARM_UP,
    build_feature_table,
    next_row_history_features,
    model_rows,
)
from curbcast.runtime import broadcast_if_small, materialize


def forecast_past_month_end(fact: DataFrame, horizon: int = HOURS_PER_DAY) -> DataFrame:
    """Extend every zone's clock-hour series by ``horizon`` hours with its month's linear model.

    A series carries only its last week, as an array, and is extended within its own row, so the number of
    jobs does not depend on the horizon.
    """
    series = repartition_by_series(materialize(fact))
    models = fit_linear(
        model_rows(build_feature_table(fill_missing_hours(series))), FEATURES
    ).select("month", "weights")
    last_hour = col("last_hour")
    last_week = F.slice(reverse("counts"), 1, MODEL_WARM_UP)

    def extend(recent: Column, step: Column) -> Column:
        features = calendar_columns(
            add_hours(last_hour, step)
        ) | next_row_history_features(recent)
        return array_prepend(
            recent, predict(col("weights"), [features[name] for name in FEATURES])
        )

    extended = aggregate(sequence(lit(1), lit(horizon)), last_week, extend)
    step = col("place") + 1
    return (
        to_monthly_arrays(series)
        .join(broadcast_if_small(models), "month")
        .select(
            "*",
            posexplode(reverse(F.slice(extended, 1, horizon))).alias("place", "y_hat"),
        )
        .select(
            *SERIES_KEY,
            step.alias("horizon"),
            add_hours(last_hour, step).alias("ts_hour"),
            "y_hat",
        )
    )
