"""Linear model evaluation: baseline comparison, feature ablation, rolling-origin and cross-month validation.

The last three require many fits and test errors. Each aggregates its rows into moment matrices once and derives
all fits and errors from them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    floor,
    inline,
    lit,
    log2,
    struct,
    try_divide,
    when,
)

from curbcast.errors import require_columns
from curbcast.functions.least_squares import (
    moments,
    merge_moments,
    rmse_from_moments,
    solve,
)
from curbcast.functions.numbers import mae, rmse
from curbcast.models.linear import (
    fit_monthly_models,
    linear_forecasts,
    with_linear_forecast,
)
from curbcast.models.naive import evaluate_seasonal_naive
from curbcast.operators.demand import build_event_fact
from curbcast.operators.features import (
    CALENDAR_FEATURES,
    FEATURES,
    HISTORY_FEATURES,
    LAG_OFFSETS,
    available_features,
    build_feature_table,
    model_rows,
    uses_rolling,
)
from curbcast.operators.relational import union_all
from curbcast.operators.splits import (
    DEFAULT_SPLIT,
    Split,
    validate_split_fraction,
    compute_cutoffs,
    count_rows_per_hour,
    split_features,
)
from curbcast.runtime import (
    broadcast_if_small,
    collect_if_small,
    collect_month_labels,
    materialize,
)
from curbcast.sources.staging import staged

FEATURE_SETS = {
    "lags": tuple(LAG_OFFSETS),
    "calendar_lags": (*CALENDAR_FEATURES, *LAG_OFFSETS),
    "lags_rolling": HISTORY_FEATURES,
    "all": FEATURES,
}
BASELINES = ("lag1", "lag24", "lag168", "roll24_mean")
ROLLING_SPLITS = (0.5, 0.6, 0.7, 0.8, 0.9)


def _row_count(matrix: Column) -> Column:
    return matrix[0][0].cast("long")


def evaluate_forecasts(
    forecasts_df: DataFrame, by: Sequence[str] = ("month",)
) -> DataFrame:
    """Compute the ``rmse`` of each group of forecasts, weighting all rows equally."""
    return forecasts_df.groupBy(*by).agg(rmse(col("y_hat") - col("y")).alias("rmse"))


def backtest_events(
    events_df: DataFrame,
    time_column: str,
    key_column: str,
    split_q: float = DEFAULT_SPLIT,
) -> DataFrame:
    """Backtest the seasonal naive and linear models on the hourly counts of any event table."""
    validate_split_fraction(split_q)
    fact_df = materialize(build_event_fact(events_df, time_column, key_column))
    split = split_features(build_feature_table(fact_df), split_q)
    metrics_by_model = {
        "naive": evaluate_seasonal_naive(fact_df, split_q).where(col("test_rows") > 0),
        "lr": evaluate_forecasts(linear_forecasts(split)).join(split.cuts, "month"),
    }
    return union_all(
        metrics_df.select(
            lit(model).alias("model"), "cut", "train_rows", "test_rows", "rmse"
        )
        for model, metrics_df in metrics_by_model.items()
    )


def evaluate_against_baselines(
    split: Split, baselines: Sequence[str] = BASELINES
) -> DataFrame:
    """Compute error metrics for the linear model and for single features used as forecasts, on the same test rows."""
    require_columns(split.features, baselines, "the feature table")
    scored_df = with_linear_forecast(
        split.test, fit_monthly_models(split), split.features
    )
    actual = col("pickups").cast("double")

    def build_metrics(forecaster: str, column: str) -> Column:
        error = col(column) - actual
        return struct(
            lit(forecaster).alias("forecaster"),
            count("*").alias("test_rows"),
            rmse(error).alias("rmse"),
            mae(error).alias("mae"),
            try_divide(rmse(error), rmse(col("lag24") - actual)).alias("rmse_ratio"),
        )

    metrics = array(
        build_metrics("lr", "y_hat"), *(build_metrics(name, name) for name in baselines)
    )
    return (
        scored_df.groupBy("month")
        .agg(metrics.alias("skills"))
        .select("month", inline("skills"))
    )


def compute_interval_coverage(intervals_df: DataFrame) -> DataFrame:
    """Compute how often demand falls below, inside and above its prediction interval, by month and forecast bucket.

    ``forecast_from`` is the largest power of two at or below the forecast, or 0 for forecasts under 1.
    """
    y, y_hat = col("y"), col("y_hat")
    bucket = when(y_hat >= 1, F.pow(2, floor(log2(y_hat)))).otherwise(0).cast("long")
    inside_count = count_if(y.between(col("y_low"), col("y_high")))
    return intervals_df.groupBy("month", bucket.alias("forecast_from")).agg(
        count_if(y < col("y_low")).alias("below_rows"),
        inside_count.alias("inside_rows"),
        count_if(y > col("y_high")).alias("above_rows"),
        (inside_count / count("*")).alias("coverage"),
    )


def evaluate_feature_sets(
    split: Split, feature_sets: Mapping[str, Sequence[str]] = FEATURE_SETS
) -> DataFrame:
    """Compute the test RMSE of each month's linear model for each feature subset."""

    def build_feature_set(name: str, features: Sequence[str]) -> Column:
        require_columns(split.features, features, "the feature table")
        return struct(
            lit(name).alias("feature_set"),
            lit(uses_rolling(features)).alias("used_rolling"),
            lit(
                [0, *(split.features.index(feature) + 1 for feature in features)]
            ).alias("terms"),
        )

    def select_moments(is_test: bool) -> Column:
        return first(when(col("is_test") == is_test, col("moments")), ignorenulls=True)

    test_moments = col("test")
    return (
        split.rows.groupBy("month", "is_test")
        .agg(moments(split.features, "pickups").alias("moments"))
        .groupBy("month")
        .agg(select_moments(False).alias("train"), select_moments(True).alias("test"))
        .where(test_moments.isNotNull())
        .select(
            "*",
            inline(
                array(*(build_feature_set(*entry) for entry in feature_sets.items()))
            ),
        )
        .withColumn("weights", solve(col("train"), col("terms")))
        .select(
            "month",
            "feature_set",
            "used_rolling",
            _row_count(test_moments).alias("test_rows"),
            rmse_from_moments(test_moments, col("weights")).alias("rmse"),
        )
    )


def evaluate_rolling_origin(
    features_df: DataFrame, split_fractions: Sequence[float] = ROLLING_SPLITS
) -> DataFrame:
    """Refit at each successive cutoff and evaluate on the rows up to the next cutoff or the end of the month."""
    staged_df = staged(model_rows(features_df), "month")
    origins_df = (
        compute_cutoffs(count_rows_per_hour(staged_df), split_fractions)
        .groupBy("month")
        .agg(collect_list(struct("split_q", "cut")).alias("origins"))
    )
    # Assign each row to the test fold of the latest preceding cutoff. Rows up to the first cutoff are training-only.
    origin = array_max(F.filter("origins", lambda entry: entry["cut"] < col("ts_hour")))
    preceding_window = (
        Window.partitionBy("month")
        .orderBy("origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    train_moments = col("train")
    test_moments = col("test")
    return (
        staged_df.join(broadcast_if_small(origins_df), "month")
        .withColumn("origin", origin)
        .groupBy("month", "origin")
        .agg(moments(available_features(features_df), "pickups").alias("test"))
        .withColumn(
            "earlier_stretches", collect_list(test_moments).over(preceding_window)
        )
        .where(col("origin").isNotNull())
        .withColumn("train", merge_moments(col("earlier_stretches")))
        .withColumn("weights", solve(train_moments))
        .select(
            "month",
            "origin.*",
            _row_count(train_moments).alias("train_rows"),
            _row_count(test_moments).alias("test_rows"),
            rmse_from_moments(test_moments, col("weights")).alias("rmse"),
        )
    )


def evaluate_across_months(features_df: DataFrame) -> DataFrame:
    """Train on each full month and evaluate on every later month.

    Each month is aggregated to a single row of moments before it is joined to the models of earlier months, so
    the input is scanned once regardless of the number of months.
    """
    moment_matrix = col("moments")
    monthly_df = collect_if_small(
        model_rows(features_df)
        .groupBy("month")
        .agg(moments(available_features(features_df), "pickups").alias("moments"))
    )
    models_df = monthly_df.select(
        col("month").alias("train_month"),
        _row_count(moment_matrix).alias("train_rows"),
        solve(moment_matrix).alias("weights"),
    )
    earlier_months = F.filter(
        lit(collect_month_labels(monthly_df)).cast("array<string>"),
        lambda label: label < col("month"),
    )
    return (
        monthly_df.withColumn("train_month", explode(earlier_months))
        .join(models_df, "train_month")
        .select(
            "train_month",
            col("month").alias("test_month"),
            "train_rows",
            _row_count(moment_matrix).alias("test_rows"),
            rmse_from_moments(moment_matrix, col("weights")).alias("rmse"),
        )
    )
