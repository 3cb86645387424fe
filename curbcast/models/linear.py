"""Linear demand models.

A model table contains the grouping columns, ``weights`` and ``train_rows``. All models in a table are fitted in a
single aggregation, whether there is one per month or one for each of millions of zones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    avg,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
)

from curbcast.errors import require_columns
from curbcast.functions.least_squares import (
    moments,
    moments_from_gram_matrix,
    predict,
    gram_matrix,
    solve,
)
from curbcast.operators.demand import SERIES_KEY
from curbcast.operators.features import model_rows
from curbcast.operators.quantiles import compute_exact_quantiles
from curbcast.operators.relational import join_null_safe, union_all
from curbcast.operators.splits import Split, to_forecast_schema
from curbcast.runtime import broadcast_if_small, collect_small, materialize


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = ("month",),
    ridge: float = 0.0,
) -> DataFrame:
    """Fit a least-squares regression of pickups, with an intercept, for each group."""
    moment_matrix = col("moments")
    return (
        df.groupBy(*by)
        .agg(
            moments(features, "pickups").alias("moments"),
            count("*").alias("train_rows"),
        )
        .select(*by, solve(moment_matrix, ridge=ridge).alias("weights"), "train_rows")
    )


def fit_monthly_models(split: Split) -> DataFrame:
    """Fit one model per month on the training rows, equivalent to ``fit_linear``.

    The split is already materialized, so this makes two passes: one for the means and one for the centered Gram
    matrix. That is much cheaper than maintaining a running mean for every pair of columns.
    """
    terms = [*split.features, "pickups"]
    train_df = split.train.select(
        "month", *(col(name).cast("double") for name in terms)
    )
    means_df = broadcast_if_small(
        train_df.groupBy("month").agg(array(*map(avg, terms)).alias("means"))
    )
    deviations = {
        name: col(name) - col("means")[index] for index, name in enumerate(terms)
    }
    return (
        train_df.join(means_df, "month")
        .withColumns(deviations)
        .groupBy("month")
        .agg(gram_matrix(terms).alias("sums"), count("*").alias("train_rows"))
        .join(means_df, "month")
        .withColumn("moments", moments_from_gram_matrix(col("sums"), col("means")))
        .select("month", solve(col("moments")).alias("weights"), "train_rows")
    )


def with_linear_forecast(
    df: DataFrame, models_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add ``y_hat`` using the model for each row's month. Predictions are not clipped or rounded."""
    weights_df = broadcast_if_small(models_df.select("month", "weights"))
    return (
        df.join(weights_df, "month")
        .withColumn("y_hat", predict(col("weights"), features))
        .drop("weights")
    )


def linear_forecasts(split: Split) -> DataFrame:
    """Forecast the test rows with one model per month, shared by all zones."""
    scored_df = with_linear_forecast(
        split.test, fit_monthly_models(split), split.features
    )
    return to_forecast_schema(scored_df, col("y_hat"))


def forecast_per_zone(split: Split, ridge: float = 1.0) -> DataFrame:
    """Forecast the test rows of each series with its own model.

    Series with fewer training rows than weights are skipped. Each series has little training data, so a ridge
    penalty regularizes the weights.
    """
    models_df = fit_linear(split.train, split.features, SERIES_KEY, ridge)
    valid_models_df = models_df.where(col("train_rows") > len(split.features))
    joined_df = join_null_safe(split.test, valid_models_df, SERIES_KEY, "inner")
    return to_forecast_schema(joined_df, predict(col("weights"), split.features))


def forecast_with_intervals(
    split: Split, low: float = 0.1, high: float = 0.9
) -> DataFrame:
    """Return linear forecasts with prediction intervals (``y_low``, ``y_high``) from training residual quantiles."""
    scored_df = with_linear_forecast(
        split.rows, fit_monthly_models(split), split.features
    )
    y_hat = col("y_hat")
    residuals_df = scored_df.where(~col("is_test")).select(
        "month", (col("pickups") - y_hat).alias("residual")
    )
    margins_df = (
        compute_exact_quantiles(
            materialize(residuals_df), ["month"], "residual", [low, high]
        )
        .groupBy("month")
        .agg(F.min("quantile").alias("below"), F.max("quantile").alias("above"))
    )
    test_df = scored_df.where("is_test").join(broadcast_if_small(margins_df), "month")
    return to_forecast_schema(
        test_df,
        y_hat,
        (y_hat + col("below")).alias("y_low"),
        (y_hat + col("above")).alias("y_high"),
    )


def to_portable_models(models_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add the ordered ``features`` list to each model so it is self-contained and can be used elsewhere."""
    return models_df.withColumn("features", lit(list(features)))


def coefficients(portable_models_df: DataFrame) -> DataFrame:
    """Return the model coefficients with one row per month and term."""
    terms = map_from_arrays(array_prepend("features", "intercept"), "weights")
    return portable_models_df.select(
        "month", explode(terms).alias("term", "coefficient"), "train_rows"
    )


def score_with_saved_models(
    portable_models_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Score every feature row after the warm-up period using the saved model for its month."""
    df = model_rows(features_df)
    scored_dfs = [df.withColumn("y_hat", lit(None).cast("double")).limit(0)]
    for (features,) in collect_small(portable_models_df.select("features").distinct()):
        require_columns(df.columns, features, "the feature table")
        scored_dfs.append(
            with_linear_forecast(
                df, portable_models_df.where(col("features") == lit(features)), features
            )
        )
    return to_forecast_schema(union_all(scored_dfs), col("y_hat"))
