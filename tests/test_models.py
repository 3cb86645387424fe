"""Model tests using brute-force reference implementations and held-out data."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, log, when

from curbcast.errors import InvalidSettingError
from curbcast.models.clusters import cluster_zones
from curbcast.models.evaluation import evaluate_rolling_origin, evaluate_forecasts
from curbcast.models.linear import fit_linear, fit_monthly_models, linear_forecasts
from curbcast.models.naive import evaluate_seasonal_naive
from curbcast.models.poisson import fit_poisson, forecast_poisson
from curbcast.models.trees import (
    BoostingSettings,
    ForestSettings,
    forecast_gradient_boosted,
    fit_forests,
)
from curbcast.operators.demand import FACT_KEY
from curbcast.operators.features import (
    FEATURES,
    HISTORY_FEATURES,
    build_feature_table,
    model_rows,
)
from curbcast.operators.layouts import to_pickup_events
from curbcast.operators.splits import split_features
from curbcast.queries import backtests, demand, studies
from curbcast.queries.backtests_sql import LINEAR_BACKTEST
from curbcast.queries.inputs import build_trip_split
from curbcast.queries.inputs_sql import MODEL_ROWS_CTE, train_test_split_sql
from curbcast.runtime import materialize
from tests.helpers import (
    assert_same_rows,
    fact_frame,
    hour,
    rows_of,
    run_sql,
    hourly_fact_rows,
    sql_rows,
    trips_frame,
)

SMALL_FOREST = ForestSettings(trees=6, max_depth=4, groves=2)
SMALL_BOOSTING = BoostingSettings(trees=3, max_depth=2)


def train_test_split_by_month(data_dir, split_quantile="0.8"):
    """Return the (train, test) split for each month, computed with DuckDB."""
    df = run_sql(
        f"WITH {MODEL_ROWS_CTE} {train_test_split_sql('model_rows', split_quantile)}",
        data_dir,
    ).to_pandas()
    return {
        month: (group[~group.is_test], group[group.is_test])
        for month, group in df.groupby("month")
        if group.is_test.any()
    }


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


def join_with_test_rows(forecasts, test):
    """Join one month's forecasts to its test rows, asserting a one-to-one match."""
    month_forecasts = forecasts[forecasts.month == test.month.iloc[0]]
    matched = test.merge(month_forecasts, on=list(FACT_KEY), validate="one_to_one")
    assert len(matched) == len(test) == len(month_forecasts)
    assert (matched.y == matched.pickups).all()
    return matched


@pytest.fixture(scope="module")
def split(spark, awkward_dir):
    return build_trip_split(spark, awkward_dir)


def test_seasonal_naive_error_on_unit_trend_equals_season_length(spark):
    metrics = evaluate_seasonal_naive(
        fact_frame(spark, hourly_fact_rows(range(1, 201)))
    )
    assert rows_of(metrics) == [("2016_01", 0.8, hour(164), 141, 35, 24.0)]


def test_seasonal_naive_warm_up_aligns_test_set_with_models(spark):
    metrics = evaluate_seasonal_naive(
        fact_frame(spark, hourly_fact_rows(range(1, 201))), warm_up=168
    )
    assert rows_of(metrics) == [("2016_01", 0.8, hour(193), 26, 6, 24.0)]


def test_linear_model_fits_trend_with_collinear_features(spark):
    forecasts = linear_forecasts(
        split_features(
            build_feature_table(fact_frame(spark, hourly_fact_rows(range(1, 201))))
        )
    )
    assert_same_rows(
        rows_of(forecasts, "y_hat"), [(float(count),) for count in range(195, 201)]
    )


def test_linear_model_weights_and_rmse_match_mllib(split):
    is_march = col("month") == "2016_03"
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LinearRegression(labelCol="pickups").fit(
        assembler.transform(split.train.where(is_march))
    )
    scored = model.transform(assembler.transform(split.test.where(is_march)))
    expected_rmse = RegressionEvaluator(labelCol="pickups").evaluate(scored)

    for models in (fit_linear(split.train, FEATURES), fit_monthly_models(split)):
        assert models.where(is_march).first().weights == pytest.approx(
            [model.intercept, *model.coefficients], abs=1e-9
        )
    assert evaluate_forecasts(linear_forecasts(split)).where(
        is_march
    ).first().rmse == pytest.approx(expected_rmse, rel=1e-10)


def test_fits_are_numerically_stable_for_large_counts(spark):
    rng = np.random.default_rng(3)
    counts = (
        20
        + np.round(15 * np.sin(np.arange(600) * np.pi / 12))
        + rng.integers(-4, 5, 600)
    )
    small, large = (
        split_features(
            build_feature_table(fact_frame(spark, hourly_fact_rows(counts + offset)))
        )
        for offset in (0, 10**7)
    )
    train, test = (df.toPandas().assign(one=1) for df in (small.train, small.test))
    weights = np.linalg.lstsq(train[["one", *FEATURES]], train.pickups)[0]
    expected = rmse(test[["one", *FEATURES]] @ weights - test.pickups)

    assert evaluate_forecasts(linear_forecasts(large)).first().rmse == pytest.approx(
        expected, rel=1e-6
    )
    rolling_metrics = evaluate_rolling_origin(large.rows, (0.3, 0.8)).where(
        "split_q = 0.8"
    )
    assert rolling_metrics.first().rmse == pytest.approx(expected, rel=1e-6)
    assert evaluate_forecasts(forecast_poisson(large)).first().rmse == pytest.approx(
        expected, rel=1e-3
    )


def test_poisson_forecasts_match_maximum_likelihood_fit(spark, data_dir):
    def build_design_matrix(df):
        return np.column_stack(
            [
                np.ones(len(df)),
                df[["hour", "dow", "is_weekend"]],
                np.log(df[list(HISTORY_FEATURES)]),
            ]
        )

    forecasts = studies.poisson_backtest(spark, data_dir).toPandas()
    for train, test in train_test_split_by_month(data_dir).values():
        x = build_design_matrix(train)
        y = train.pickups.to_numpy()
        weights = np.linalg.lstsq(x, np.log(y))[0]
        for _ in range(30):
            mean = np.exp(x @ weights)
            weights += np.linalg.solve((x.T * mean) @ x, x.T @ (y - mean))
        matched = join_with_test_rows(forecasts, test)
        np.testing.assert_allclose(
            matched.y_hat, np.exp(build_design_matrix(matched) @ weights), rtol=1e-9
        )


def test_poisson_fit_converges_with_extreme_outliers(spark):
    counts = np.random.default_rng(4).integers(1, 4, 200)
    counts[[172, 181, 190]] = [5_000_000, 40_000, 900_000]
    df = model_rows(build_feature_table(fact_frame(spark, hourly_fact_rows(counts))))
    df = materialize(df.withColumns({name: log(name) for name in HISTORY_FEATURES}))
    weights = fit_poisson(df, FEATURES).first().weights

    pandas_df = df.toPandas()
    x = np.column_stack([np.ones(len(pandas_df)), pandas_df[list(FEATURES)]])
    np.testing.assert_allclose(
        x.T @ np.exp(x @ weights), x.T @ pandas_df.pickups, rtol=1e-7, atol=1e-6
    )


def test_poisson_forecasts_reproduce_constant_demand(spark):
    forecasts = forecast_poisson(
        split_features(
            build_feature_table(fact_frame(spark, hourly_fact_rows([7] * 200)))
        )
    )
    assert_same_rows(rows_of(forecasts, "y_hat"), [(7.0,)] * 6)


@pytest.mark.parametrize(
    "forecast",
    [
        linear_forecasts,
        lambda split: fit_forests(split, SMALL_FOREST).forecasts,
        lambda split: forecast_gradient_boosted(split, SMALL_BOOSTING),
    ],
    ids=["linear", "forest", "boosted"],
)
def test_forecasts_are_independent_of_test_labels_and_partitioning(split, forecast):
    corrupted_df = split.rows.withColumn(
        "pickups", when(col("is_test"), 1000).otherwise(col("pickups"))
    )
    actual = forecast(replace(split, rows=corrupted_df.repartition(5)))
    assert_same_rows(rows_of(actual.drop("y")), rows_of(forecast(split).drop("y")))


def test_default_forest_has_200_trees_of_depth_12_and_distinct_seeds(spark):
    estimators = ForestSettings().estimators()
    assert sum(rf.getNumTrees() for rf in estimators) == 200
    assert {
        (rf.getMaxDepth(), rf.getMinInstancesPerNode(), rf.getSubsamplingRate())
        for rf in estimators
    } == {(12, 2, 0.8)}
    assert estimators[0].getSeed() == 42
    assert len({rf.getSeed() for rf in estimators}) == len(estimators)
    with pytest.raises(InvalidSettingError):
        ForestSettings(trees=10, groves=4)


def test_subforests_are_distinct_and_match_single_forest_rmse(split):
    def compute_rmse(num_trees, num_subforests):
        forecasts = fit_forests(
            split, replace(SMALL_FOREST, trees=num_trees, groves=num_subforests)
        ).forecasts
        return evaluate_forecasts(forecasts, by=()).first().rmse

    ensemble_rmse = compute_rmse(60, 2)
    assert ensemble_rmse != pytest.approx(compute_rmse(30, 1), rel=1e-6)
    assert ensemble_rmse == pytest.approx(compute_rmse(60, 1), rel=0.02)


def test_forest_without_splits_has_zero_feature_importances(spark):
    result = fit_forests(
        split_features(
            build_feature_table(fact_frame(spark, hourly_fact_rows([7] * 200)))
        ),
        SMALL_FOREST,
    )
    assert rows_of(result.importances, "importance") == [(0.0,)] * 8
    assert rows_of(result.forecasts, "y_hat") == [(7.0,)] * 6


def test_forest_forecasts_stay_in_range_and_beat_training_mean(spark, sample_dir):
    forecasts = backtests.forest_backtest(spark, sample_dir).toPandas()
    assert set(zip(forecasts.model, forecasts.split_q)) == {("rf", 0.8)}
    for train, test in train_test_split_by_month(sample_dir).values():
        matched = join_with_test_rows(forecasts, test)
        assert matched.y_hat.between(train.pickups.min(), train.pickups.max()).all()
        assert rmse(matched.y - matched.y_hat) < rmse(matched.y - train.pickups.mean())


def test_boosted_trees_beat_training_mean(spark, sample_dir):
    forecasts = studies.boosted_trees_backtest(spark, sample_dir).toPandas()
    for train, test in train_test_split_by_month(sample_dir).values():
        matched = join_with_test_rows(forecasts, test)
        assert rmse(matched.y - matched.y_hat) < rmse(matched.y - train.pickups.mean())


def test_importances_are_normalized_and_favour_history_features(spark, awkward_dir):
    importances = backtests.forest_feature_importances(spark, awkward_dir).toPandas()
    assert importances.groupby("month").importance.sum().to_dict() == pytest.approx(
        {"2016_02": 1, "2016_03": 1, "2016_06": 0}
    )
    march = importances[importances.month == "2016_03"].sort_values("position")
    assert list(zip(march.position, march.feature)) == list(
        enumerate(FEATURES, start=1)
    )
    assert (march.importance >= 0).all()
    assert march[march.feature.isin(HISTORY_FEATURES)].importance.sum() > 0.5


def test_both_models_are_evaluated_on_same_test_set(spark, awkward_dir):
    summary = {
        row.month: row
        for row in backtests.train_both_models(spark, awkward_dir).collect()
    }
    lr_forecasts = run_sql(LINEAR_BACKTEST, awkward_dir).to_pandas()
    monthly_splits = train_test_split_by_month(awkward_dir)
    assert summary.keys() == monthly_splits.keys()
    for month, (train, test) in monthly_splits.items():
        matched = join_with_test_rows(lr_forecasts, test)
        assert summary[month][:5] == (month, 0.8, True, len(train), len(test))
        assert summary[month].rmse_lr == pytest.approx(rmse(matched.y - matched.y_hat))
        assert summary[month].rmse_rf < rmse(test.pickups - train.pickups.mean())


def test_full_run_compares_both_models_for_every_non_null_zone(spark, awkward_dir):
    comparison = backtests.full_forecast_run(spark, awkward_dir)
    expected = [
        row[:5] for row in sql_rows(LINEAR_BACKTEST, awkward_dir) if row[1] is not None
    ]
    assert_same_rows(rows_of(comparison.drop("y_pred_rf")), expected)
    forecasts = comparison.withColumnsRenamed(
        {"y_true": "y", "y_pred_rf": "y_hat"}
    ).toPandas()
    for train, test in train_test_split_by_month(awkward_dir).values():
        matched = join_with_test_rows(forecasts, test.dropna(subset="zone_id"))
        assert matched.y_hat.between(train.pickups.min(), train.pickups.max()).all()
        assert rmse(matched.y - matched.y_hat) < rmse(matched.y - train.pickups.mean())


def test_tuning_validates_between_cutoffs_and_selects_lowest_rmse(spark, awkward_dir):
    tuning_results = studies.forest_tuning(spark, awkward_dir).toPandas()
    outer_splits = train_test_split_by_month(awkward_dir)
    inner_splits = train_test_split_by_month(awkward_dir, "0.6")
    assert set(tuning_results.month) == outer_splits.keys()
    for month, trials in tuning_results.groupby("month"):
        train = inner_splits[month][0]
        validation = outer_splits[month][0].query("ts_hour > @train.ts_hour.max()")
        assert sorted(trials.max_depth) == [4, 8, 12]
        assert set(zip(trials.train_rows, trials.validation_rows)) == {
            (len(train), len(validation))
        }
        assert list(trials[trials.is_best].rmse) == [trials.rmse.min()]
        assert trials.rmse.min() < rmse(validation.pickups - train.pickups.mean())


def test_each_zone_is_assigned_to_nearest_centroid(spark, sample_dir):
    zones = (
        demand.zone_profile_clusters(spark, sample_dir)
        .toPandas()
        .sort_values("zone_id")
    )
    trips = run_sql(
        "SELECT pu_location_id AS zone, hour(tpep_pickup_datetime) AS hour FROM trips",
        sample_dir,
    )
    counts = (
        trips.to_pandas().dropna().value_counts().unstack(fill_value=0).sort_index()
    )
    counts = counts[counts.sum(axis=1) >= 168]
    profiles = np.stack(zones.profile)
    assert list(zip(zones.zone_id, zones.pickups)) == list(counts.sum(axis=1).items())
    np.testing.assert_allclose(profiles, counts.div(counts.sum(axis=1), axis=0))

    assert list(zones.cluster.drop_duplicates()) == [0, 1, 2, 3]
    centroids = np.stack(
        [profiles[zones.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(zones.cluster)
    np.testing.assert_allclose(zones.distance, distances.min(axis=1), atol=1e-12)


@pytest.mark.parametrize("peak_hours", [[5, 5], [8, 8, 20, 8], [1, 2, 2, 3, 4, 1]])
def test_up_to_k_distinct_profiles_get_separate_clusters(spark, peak_hours):
    trips = [
        ("2016_01", hour(peak), zone) for zone, peak in enumerate(peak_hours)
    ] * 168
    clustered = cluster_zones(to_pickup_events(trips_frame(spark, trips)))
    distinct_peaks = list(dict.fromkeys(peak_hours))
    expected = [
        (zone, distinct_peaks.index(peak), 0.0) for zone, peak in enumerate(peak_hours)
    ]
    assert rows_of(clustered, "zone_id", "cluster", "distance") == expected
