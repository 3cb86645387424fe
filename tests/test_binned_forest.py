"""Tests for the binned random forest used for large months, covering MLlib parity and the training jobs."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import col, lit, when, xxhash64

from curbcast.models import binned_forest, trees
from curbcast.models.evaluation import evaluate_forecasts
from curbcast.models.trees import ForestSettings, fit_forests
from curbcast.operators.features import build_feature_table
from curbcast.operators.splits import to_forecast_schema, split_features
from curbcast.plans.backtests import run_backtest
from curbcast.plans.full_run import run_pipeline
from curbcast.sources.monthly import LabelledTables
from tests.helpers import (
    assert_same_rows,
    fact_frame,
    make_trip_tables,
    rows_of,
    hourly_fact_rows,
)

SMALL_FOREST = ForestSettings(trees=6, max_depth=4, groves=2)


def daily_seasonal_fact_rows(num_zones, num_hours):
    """Generate fact rows with daily seasonality and demand that increases with the zone ID."""
    seasonality = 2 + np.sin(np.arange(num_hours) * np.pi / 12)
    rng = np.random.default_rng(1)
    return [
        row
        for zone in range(1, num_zones + 1)
        for row in hourly_fact_rows(1 + rng.poisson(zone * seasonality), zone)
    ]


def treat_months_as_large(monkeypatch):
    """Lower the large-month row threshold and fail the test if an MLlib random forest is fitted."""
    monkeypatch.setattr(trees, "_SMALL_MONTH_ROWS", 10)
    monkeypatch.setattr(binned_forest, "_ROWS_PER_BLOCK", 2_000)
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("a large month went to MLlib"),
    )


@pytest.fixture
def large_months(monkeypatch):
    treat_months_as_large(monkeypatch)


@pytest.fixture(scope="module")
def table(spark):
    return build_feature_table(fact_frame(spark, daily_seasonal_fact_rows(12, 700)))


@pytest.fixture(scope="module")
def split(table):
    return split_features(table)


def test_multi_block_tree_matches_mllib_without_sampling(
    split, large_months, monkeypatch
):
    # Ties between equal-gain splits may break either way. Integer labels and redundant features both cause such ties.
    jittered_df = split.rows.withColumn(
        "pickups", col("pickups") + xxhash64("zone_id", "ts_hour") / 2.0**64
    )
    split = replace(
        split,
        rows=jittered_df,
        features=("hour", "dow", "lag1", "lag24", "lag168", "roll168_mean"),
    )
    monkeypatch.setattr(
        binned_forest, "_poisson_quantiles", lambda mean: np.ones(2**16, np.uint8)
    )
    result = fit_forests(
        split,
        ForestSettings(
            1, max_depth=12, min_leaf_rows=20, features_per_split="all", groves=1
        ),
    )

    assemble = VectorAssembler(
        inputCols=list(split.features), outputCol="features"
    ).transform
    tree = DecisionTreeRegressor(
        labelCol="pickups", maxDepth=12, minInstancesPerNode=20
    ).fit(assemble(split.train))
    expected_df = to_forecast_schema(
        tree.transform(assemble(split.test)), col("prediction")
    )
    assert_same_rows(rows_of(result.forecasts), rows_of(expected_df))
    expected_importances = enumerate(tree.featureImportances.toArray(), start=1)
    assert_same_rows(
        rows_of(result.importances, "position", "importance"), expected_importances
    )


def test_binned_forest_rmse_is_close_to_mllib(split, monkeypatch):
    def compute_rmse():
        forecasts_df = fit_forests(
            split, ForestSettings(trees=60, max_depth=7, groves=2)
        ).forecasts
        return evaluate_forecasts(forecasts_df, by=()).first().rmse

    expected = compute_rmse()
    treat_months_as_large(monkeypatch)
    assert compute_rmse() == pytest.approx(expected, rel=0.02)


def test_binned_forest_uses_default_hyperparameters():
    assert ForestSettings().rules(8) == (8, 3, 12, 2, 0.8, 42)
    sample_weights = binned_forest._poisson_quantiles(0.8)
    assert (sample_weights.mean(), sample_weights.var()) == pytest.approx(
        (0.8, 0.8), abs=1e-3
    )


def test_forecasts_are_independent_of_test_labels_and_partitioning(
    split, large_months, monkeypatch
):
    expected = rows_of(fit_forests(split, SMALL_FOREST).forecasts.drop("y"))
    monkeypatch.setattr(binned_forest, "_ROWS_PER_STEP", 333)
    corrupted_df = split.rows.withColumn(
        "pickups", when(col("is_test"), 1000).otherwise(col("pickups"))
    )
    actual_df = fit_forests(
        replace(split, rows=corrupted_df.repartition(5)), SMALL_FOREST
    ).forecasts
    assert rows_of(actual_df.drop("y")) == expected


def test_large_and_small_months_are_fitted_separately(spark, monkeypatch):
    monkeypatch.setattr(trees, "_SMALL_MONTH_ROWS", 30)
    fact_df = fact_frame(
        spark, hourly_fact_rows([7] * 210) + hourly_fact_rows([3] * 200, month=2)
    )
    result = fit_forests(split_features(build_feature_table(fact_df)), SMALL_FOREST)
    assert (
        rows_of(result.forecasts, "month", "y_hat")
        == [("2016_01", 7.0)] * 8 + [("2016_02", 3.0)] * 6
    )
    assert rows_of(result.importances, "importance") == [(0.0,)] * 16


def test_pipeline_compares_both_models_for_large_month(
    spark, lake, store, large_months
):
    trips = [
        (month, ts_hour, zone)
        for month, zone, ts_hour, pickups in daily_seasonal_fact_rows(4, 268)
        for _ in range(pickups)
    ]
    comparison_df = run_pipeline(
        make_trip_tables(spark, trips), lake, store, forest=SMALL_FOREST
    ).report.comparison
    y_true, y_pred = np.array(rows_of(comparison_df.dropna(), "y_true", "y_pred_rf")).T
    assert len(y_true) == 4 * 20
    assert np.mean((y_true - y_pred) ** 2) < y_true.var()


def test_importances_sum_to_one_and_are_zero_for_constant_feature(split, large_months):
    constant_dow_split = replace(split, rows=split.rows.withColumn("dow", lit(2)))
    importances = dict(
        rows_of(
            fit_forests(constant_dow_split, SMALL_FOREST, score=False).importances,
            "feature",
            "importance",
        )
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["dow"] == min(importances.values()) == 0
    assert importances["hour"] + importances["is_weekend"] < 0.5


def test_summary_rmse_matches_stored_predictions_for_both_models(
    table, store, large_months
):
    backtest = run_backtest(
        LabelledTables({"features": table}), store, forest=SMALL_FOREST
    )
    rmse_by_model = dict(
        rows_of(
            evaluate_forecasts(backtest.predictions, by=("model",)), "model", "rmse"
        )
    )
    assert_same_rows(
        rows_of(backtest.summary(), "rmse_lr", "rmse_rf"),
        [(rmse_by_model["lr"], rmse_by_model["rf"])],
    )


def test_depth_tuning_rmse_matches_separately_fitted_forest(table, large_months):
    def tune_depths(*depths):
        return rows_of(
            trees.tune_forest_depth(table, depths, settings=SMALL_FOREST),
            "max_depth",
            "rmse",
            "is_best",
        )

    stump, deeper = tune_depths(1, 4)
    assert [deeper] == tune_depths(4)
    assert stump[1] > deeper[1] and not stump[2]


def test_forecasts_stay_in_training_range_and_beat_mean_baseline(
    table, split, store, large_months
):
    predictions_df = run_backtest(
        LabelledTables({"features": table}), store, ["rf"], forest=SMALL_FOREST
    ).predictions
    assert rows_of(predictions_df, "zone_id", "ts_hour", "y") == rows_of(
        split.test, "zone_id", "ts_hour", "pickups"
    )
    y_train, (y_true, y_pred) = (
        np.array(rows_of(split.train, "pickups")),
        np.array(rows_of(predictions_df, "y", "y_hat")).T,
    )
    assert y_train.min() <= y_pred.min() and y_pred.max() <= y_train.max()
    assert np.mean((y_true - y_pred) ** 2) < 0.5 * np.mean(
        (y_true - y_train.mean()) ** 2
    )


@pytest.mark.parametrize("per_split", [1, 3, 8])
@pytest.mark.parametrize(
    "scale, kind",
    [(1, "i"), (1_000, "i"), (2**26, "c"), (2**40, "c"), (0.25, "c"), (-1, "c")],
)
def test_counts_are_summed_as_integers_and_histograms_match_reference_at_each_level(
    monkeypatch, per_split, scale, kind
):
    monkeypatch.setattr(binned_forest, "_ROWS_PER_STEP", 4_001)
    rng, num_rows = np.random.default_rng(2), 20_003
    feature_bins = rng.integers(0, 32, (8, num_rows))
    pickups = rng.integers(0, 50, num_rows) * float(scale)
    bins = sum(column << 6 * index for index, column in enumerate(feature_bins))
    quantiles = binned_forest._poisson_quantiles(0.8)
    sample_weights = quantiles[
        np.random.SFC64(3).random_raw(num_rows).view(np.uint16)[:num_rows]
    ]
    row_stats, unit = binned_forest._pack_row_stats(
        binned_forest._narrowed(pickups), int(quantiles.max())
    )
    assert row_stats.dtype.kind == kind

    params = binned_forest.TreeParams(8, per_split, 15, 20, 0.8, 42)
    tree = binned_forest.Tree((), np.zeros(8), np.zeros(1), np.ones(1, bool))
    for _ in range(params.max_depth):
        candidates = binned_forest._sample_candidate_features(0, tree, params)
        nodes = binned_forest._route_to_nodes(bins, tree)
        expected = np.zeros((*candidates.shape, 32), complex)
        for totals, features in zip(expected, candidates, strict=True):
            np.add.at(
                totals,
                (nodes, feature_bins[features[nodes], np.arange(num_rows)]),
                sample_weights * (1 + 1j * pickups),
            )
        for joint_cells in (0, 2**18):
            monkeypatch.setattr(binned_forest, "_MAX_JOINT_CELLS", joint_cells)
            sample = binned_forest._sample(
                bins, row_stats, quantiles, np.random.SFC64(3)
            )
            histogram = binned_forest._build_histogram(sample, tree, candidates)
            assert np.array_equal(
                binned_forest._unpack_to_complex(histogram, unit), expected
            )
        tree = binned_forest._split_nodes(tree, expected, candidates, params)


def test_each_grove_caches_only_its_own_bins_and_unpersists_them(
    split, large_months, monkeypatch
):
    original_grow_level = binned_forest._grow_level
    captured_rdds = []

    def spy_grow_level(blocks, active_trees, params):
        _, bins, pickups = blocks.first()
        assert blocks.is_cached and bins.nbytes + pickups.nbytes == 9 * len(pickups)
        captured_rdds.append(blocks)
        return original_grow_level(blocks, active_trees, params)

    monkeypatch.setattr(binned_forest, "_grow_level", spy_grow_level)
    fit_forests(split, replace(SMALL_FOREST, max_depth=1), score=False)
    assert [blocks.is_cached for blocks in captured_rdds] == [False, False]


def test_rows_are_binned_for_all_groves_at_once():
    thresholds = [
        {"lag1": [1.5, 3.0], "dow": []},
        {"lag1": [0.5, 3.0, 4.5], "dow": [2.5]},
    ]
    columns = [
        pa.array([0.0, 1.0, 1.5, 3.0, 4.0, np.inf]),
        pa.array([1.0, 2.0, 2.5, 3.0, 3.0, 7.0]),
    ]
    dow, lag1 = np.divmod(binned_forest._pack_bins(columns, thresholds), 64)
    assert lag1.tolist() == [[0, 0, 0, 1, 2, 2], [0, 1, 1, 1, 2, 3]]
    assert dow.tolist() == [[0, 0, 0, 0, 0, 0], [0, 0, 0, 1, 1, 1]]


def test_backtest_metrics_match_with_and_without_integer_packing(
    table, store, large_months, monkeypatch
):
    def compute_summary():
        return rows_of(
            run_backtest(
                LabelledTables({"features": table}), store, forest=SMALL_FOREST
            ).summary()
        )

    integer_summary = compute_summary()
    monkeypatch.setattr(binned_forest, "_narrowed", np.asarray)
    assert len(integer_summary) == 1
    assert_same_rows(compute_summary(), integer_summary)


def test_depth_tuning_grows_each_level_once_for_all_depths(
    table, large_months, monkeypatch
):
    def tune_depths(*depths):
        return rows_of(
            trees.tune_forest_depth(table, depths, settings=SMALL_FOREST),
            "max_depth",
            "rmse",
        )

    (single_depth_result,) = tune_depths(2)
    original_grow_level = binned_forest._grow_level
    calls = []
    monkeypatch.setattr(
        binned_forest,
        "_grow_level",
        lambda *args: calls.append(args) or original_grow_level(*args),
    )
    assert tune_depths(1, 2, 3)[1] == single_depth_result
    assert len(calls) == 3 * SMALL_FOREST.groves


def test_histogram_subtraction_aggregates_fewer_rows_with_same_metrics(
    spark, table, store, large_months, monkeypatch
):
    original_sample = binned_forest._sample
    row_counter = spark.sparkContext.accumulator(0)

    def spy_sample(*args):
        for bins, row_stats in original_sample(*args):
            row_counter.add(len(bins))
            yield bins, row_stats

    def compute_metrics_and_row_count():
        row_counter.value = 0
        backtest = run_backtest(
            LabelledTables({"features": table}), store, forest=SMALL_FOREST
        )
        return rows_of(backtest.summary()), row_counter.value

    monkeypatch.setattr(binned_forest, "_sample", spy_sample)
    metrics, row_count = compute_metrics_and_row_count()
    monkeypatch.setattr(binned_forest, "_MAX_PARENTS", 0, raising=False)
    expected, full_row_count = compute_metrics_and_row_count()
    assert_same_rows(metrics, expected)
    rows_per_level = full_row_count / SMALL_FOREST.max_depth
    assert (
        rows_per_level
        < row_count
        <= rows_per_level + (SMALL_FOREST.max_depth - 1) * rows_per_level / 2
    )


@pytest.mark.parametrize("features, scale", [(8, 1), (3, 0.25)])
def test_trees_match_with_and_without_histogram_subtraction(
    spark, monkeypatch, features, scale
):
    rng, num_rows = np.random.default_rng(4), 6_001
    feature_bins = rng.integers(0, 32, (features, num_rows))
    bins = sum(column << 6 * index for index, column in enumerate(feature_bins))
    pickups = rng.poisson(
        feature_bins.sum(axis=0) + 500 * (feature_bins[:2].min(axis=0) == 31)
    ) * float(scale)
    # The second block has one row, so it often has nothing to aggregate.
    blocks = spark.sparkContext.parallelize(
        [(0, [bins[1:]], pickups[1:]), (1, [bins[:1]], pickups[:1])], 2
    )
    monkeypatch.setattr(binned_forest, "_ROWS_PER_STEP", 601)
    monkeypatch.setattr(binned_forest, "_MAX_JOINT_CELLS", 2**14)

    def grow_trees(max_parents):
        monkeypatch.setattr(binned_forest, "_MAX_PARENTS", max_parents)
        by_depth = binned_forest.grow_grove(
            blocks, 0, 3, binned_forest.TreeParams(features, 2, 8, 40, 0.8, 42)
        )
        assert all(
            tree.parents is None for grove in by_depth.values() for tree in grove
        )
        assert not all(tree.is_open.all() for tree in by_depth[5])
        return [
            [array.tolist() for array in (*tree.levels, tree.gains, tree.means)]
            for tree in by_depth[8]
        ]

    assert grow_trees(max_parents=32) == grow_trees(max_parents=0)
