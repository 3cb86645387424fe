"""Distributed training of random forests and gradient-boosted trees, one model per month.

MLlib trains the boosted trees and the forests for small months. Its cost per row and tree is too high for larger
months, so ``binned_forest`` trains those forests with the same hyperparameters but different random draws.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice
from typing import TypeVar

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, row_number

from curbcast.errors import InvalidSettingError
from curbcast.models import binned_forest
from curbcast.models.evaluation import evaluate_forecasts
from curbcast.operators.demand import FACT_COLUMNS
from curbcast.operators.relational import union_all
from curbcast.operators.splits import Split, to_forecast_schema, build_validation_split
from curbcast.runtime import (
    cached,
    collect_small,
    run_in_parallel,
    create_local_dataframe,
    materialize,
    get_shared_folder,
)

# Every task sends a histogram for every active tree node, so tasks must be large to amortize that overhead.
_ROWS_PER_TASK = 250_000
# Above this many training rows, the per-row cost outweighs the fixed cost of a forest.
_SMALL_MONTH_ROWS = 50_000
_MAX_FITS_AT_ONCE = 12
_HEAP_BYTES_PER_FIT = 512 * 2**20
# MLlib adds the partition index to the seed, so sub-forest seeds must be far apart to avoid collisions.
_SEED_SPACING = 2**32
# After an executor is lost, at most this many passes are replayed to rebuild its node ID cache.
_PASSES_PER_CHECKPOINT = 10

Result = TypeVar("Result")


class _ForestModel(RandomForestRegressionModel):
    """A forest model without per-tree Python wrappers, which take PySpark thousands of JVM calls to create."""

    trees = ()


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model) -> _ForestModel:
        return _ForestModel(java_model)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Trees are independent, so they are trained concurrently in equal-sized sub-forests (``groves``) and averaged.
    MLlib does each fit's node bookkeeping on a single thread, which would leave the cluster mostly idle while
    training a deep forest. With ``groves=1`` the forest is a single fit.
    """

    trees: int = 200
    max_depth: int = 12
    min_leaf_rows: int = 2
    subsample: float = 0.8
    features_per_split: str = "onethird"
    seed: int = 42
    groves: int = 4

    def __post_init__(self):
        if self.groves < 1 or self.trees % self.groves:
            raise InvalidSettingError(
                f"{self.trees} trees cannot be divided into {self.groves} equal groves"
            )

    def estimators(self) -> list[RandomForestRegressor]:
        """Create one estimator per sub-forest."""
        return [
            _ForestRegressor(
                labelCol="pickups",
                numTrees=self.trees // self.groves,
                maxDepth=self.max_depth,
                minInstancesPerNode=self.min_leaf_rows,
                subsamplingRate=self.subsample,
                featureSubsetStrategy=self.features_per_split,
                seed=self.seed + subforest_index * _SEED_SPACING,
                cacheNodeIds=True,
                checkpointInterval=_PASSES_PER_CHECKPOINT,
            )
            for subforest_index in range(self.groves)
        ]

    def rules(self, features: int) -> binned_forest.TreeParams:
        """Convert to ``TreeParams`` for the given feature count. ``features_per_split`` follows MLlib semantics."""
        one_third = features / 3
        subset_sizes = {
            "all": features,
            "onethird": one_third,
            "sqrt": math.sqrt(features),
            "log2": max(1, math.log2(features)),
        }
        subset_sizes["auto"] = one_third if self.trees > 1 else features
        strategy = self.features_per_split.lower()
        subset_size = math.ceil(
            subset_sizes.get(strategy)
            or (int(strategy) if strategy.isdigit() else float(strategy) * features)
        )
        if (
            min(self.trees, self.min_leaf_rows, subset_size) < 1
            or not 0 < self.subsample <= 1
        ):
            raise InvalidSettingError(f"no forest can be grown with {self}")
        return binned_forest.TreeParams(
            features,
            min(subset_size, features),
            self.max_depth,
            self.min_leaf_rows,
            self.subsample,
            self.seed,
        )


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting hyperparameters (squared-error loss). A high bin count separates the few busy zones."""

    trees: int = 10
    max_depth: int = 4
    min_leaf_rows: int = 10
    step_size: float = 0.25
    bins: int = 256
    seed: int = 42

    def estimator(self) -> GBTRegressor:
        """Create the estimator for one month."""
        return GBTRegressor(
            labelCol="pickups",
            lossType="squared",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            minInstancesPerNode=self.min_leaf_rows,
            stepSize=self.step_size,
            maxBins=self.bins,
            seed=self.seed,
        )


@dataclass(frozen=True)
class ForestResult:
    """Test forecasts and monthly feature importances, measured as each feature's share of the variance reduction."""

    forecasts: DataFrame
    importances: DataFrame


@dataclass(frozen=True)
class _MLlibEnsemble:
    """An ensemble that averages the predictions of MLlib models."""

    assembler: VectorAssembler
    models: Sequence[Model]

    def importances(self) -> np.ndarray:
        return sum(model.featureImportances.toArray() for model in self.models)

    def forecasts(self, rows: DataFrame) -> DataFrame:
        scored = self.assembler.transform(rows)
        prediction_columns = [f"prediction{index}" for index in range(len(self.models))]
        for model, name in zip(self.models, prediction_columns, strict=True):
            scored = model.setPredictionCol(name).transform(scored)
        return to_forecast_schema(
            scored, sum(map(col, prediction_columns)) / len(prediction_columns)
        )


@dataclass(frozen=True)
class _BinnedTreeEnsemble:
    """An ensemble that averages the predictions of sub-forests, each with its own bin thresholds."""

    groves: Sequence[Sequence[binned_forest.Tree]]
    thresholds: Sequence[binned_forest.Thresholds]

    def importances(self) -> np.ndarray:
        return sum(
            tree.gains / (tree.gains.sum() or 1)
            for subforest in self.groves
            for tree in subforest
        )

    def forecasts(self, rows: DataFrame) -> DataFrame:
        return to_forecast_schema(
            rows, binned_forest.mean_prediction(self.groves, self.thresholds)
        )


_Ensemble = _MLlibEnsemble | _BinnedTreeEnsemble


class _MonthlyTrainer:
    """Fits several models on each month of a split, and scores its test rows with them."""

    def __init__(self, split: Split):
        self.spark = split.rows.sparkSession
        self.sizes = {
            row.month: row
            for row in collect_small(
                split.cuts.select("month", "train_rows", "test_rows")
            )
        }
        self.tested_months = [
            month for month, size in self.sizes.items() if size.test_rows
        ]
        self.no_forecasts = to_forecast_schema(split.rows.limit(0), lit(None))
        self._split = split
        self._assembler = VectorAssembler(
            inputCols=list(split.features), outputCol="features"
        )
        get_shared_folder(self.spark)

    def fit(
        self,
        months: Sequence[str],
        create_estimators: Callable[[], list[Estimator]],
        callback: Callable[[str, list[Model]], Result],
    ) -> list[Result]:
        """Fit each month and return the results of ``callback(month, models)``. Models are released after each call.

        A month's rows are partitioned and cached once for all of its fits. Concurrency is limited by the size of
        the driver heap, where trees are assembled.
        """
        max_heap_bytes = self.spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
        parallelism = min(
            _MAX_FITS_AT_ONCE, max(1, max_heap_bytes // _HEAP_BYTES_PER_FIT)
        )

        def fit_month(month: str) -> Result:
            with cached(self._training_rows(month)) as train:
                train.count()
                return callback(
                    month,
                    run_in_parallel(
                        self.spark,
                        lambda estimator: estimator.fit(train),
                        create_estimators(),
                        parallelism,
                    ),
                )

        return run_in_parallel(
            self.spark,
            fit_month,
            months,
            max(1, parallelism // len(create_estimators())),
        )

    def fit_forests(
        self,
        months: Sequence[str],
        configs: Sequence[ForestSettings],
        callback: Callable[[str, list[_Ensemble]], Result],
    ) -> list[Result]:
        """Fit one ensemble per config for each month and return the results of ``callback(month, ensembles)``."""
        can_bin = len(self._split.features) <= binned_forest.MAX_FEATURES and all(
            0 < config.max_depth <= binned_forest.MAX_DEPTH for config in configs
        )
        binned_months = [
            month
            for month in months
            if can_bin and self.sizes[month].train_rows > _SMALL_MONTH_ROWS
        ]
        mllib_months = [month for month in months if month not in binned_months]

        def handle_subforests(month: str, subforests: list[Model]) -> Result:
            remaining = iter(subforests)
            return callback(
                month,
                [
                    self.averaged(list(islice(remaining, config.groves)))
                    for config in configs
                ],
            )

        results = self.fit(
            mllib_months,
            lambda: [
                estimator for config in configs for estimator in config.estimators()
            ],
            handle_subforests,
        )
        results += run_in_parallel(
            self.spark,
            lambda month: callback(month, self._grow_binned(month, configs)),
            binned_months,
        )
        results_by_month = dict(zip(mllib_months + binned_months, results, strict=True))
        return [results_by_month[month] for month in months]

    def averaged(self, models: Sequence[Model]) -> _Ensemble:
        """Combine models from ``fit`` into an averaging ensemble."""
        return _MLlibEnsemble(self._assembler, models)

    def forecast(self, month: str, ensemble: _Ensemble) -> DataFrame:
        """Forecast the month's test rows, materializing eagerly so that the models need not stay in memory."""
        return materialize(
            ensemble.forecasts(self._split.test.where(col("month") == month))
        )

    def _grow_binned(
        self, month: str, configs: Sequence[ForestSettings]
    ) -> list[_Ensemble]:
        """Return one forest per config, binning the month's rows only once.

        Among forests that differ only in depth, only the deepest is trained, since it contains the others.
        """
        sorted_configs = sorted(configs, key=lambda config: config.max_depth)
        deepest_configs = {
            replace(config, max_depth=0): config for config in sorted_configs
        }
        train = self._split.train.where(col("month") == month)
        thresholds = binned_forest.compute_bin_thresholds(
            train, self._split.features, max(config.groves for config in configs)
        )
        with binned_forest.binned_blocks(
            train, self.sizes[month].train_rows, thresholds
        ) as blocks:

            def grow_forest(
                config: ForestSettings,
            ) -> list[dict[int, list[binned_forest.Tree]]]:
                tree_params = config.rules(len(self._split.features))
                subforest_size = config.trees // config.groves
                grow_subforest = partial(
                    binned_forest.grow_grove,
                    blocks,
                    size=subforest_size,
                    rules=tree_params,
                )
                return run_in_parallel(self.spark, grow_subforest, range(config.groves))

            subforests = dict(
                zip(
                    deepest_configs,
                    run_in_parallel(self.spark, grow_forest, deepest_configs.values()),
                    strict=True,
                )
            )
        return [
            _BinnedTreeEnsemble(
                [
                    subforest[config.max_depth]
                    for subforest in subforests[replace(config, max_depth=0)]
                ],
                thresholds,
            )
            for config in configs
        ]

    def _training_rows(self, month: str) -> DataFrame:
        """Assemble the month's training data, partitioned and sorted deterministically so that fits are reproducible."""
        num_partitions = math.ceil(self.sizes[month].train_rows / _ROWS_PER_TASK)
        train = self._split.train.where(col("month") == month).select(
            *FACT_COLUMNS, *self._split.features
        )
        partitioned = train.repartition(
            num_partitions, "zone_id", "ts_hour"
        ).sortWithinPartitions("zone_id", "ts_hour")
        return self._assembler.transform(partitioned).select("pickups", "features")


def fit_forests(
    split: Split, settings: ForestSettings = ForestSettings(), score: bool = True
) -> ForestResult:
    """Train each month's forest on its training rows and, if ``score`` is true, forecast its test rows."""
    trainer = _MonthlyTrainer(split)

    def summarize_forest(
        month: str, ensembles: list[_Ensemble]
    ) -> tuple[np.ndarray, DataFrame]:
        (forest,) = ensembles
        importances = forest.importances()
        return importances / (importances.sum() or 1), (
            trainer.forecast(month, forest) if score else trainer.no_forecasts
        )

    results_by_month = dict(
        zip(
            trainer.sizes,
            trainer.fit_forests(list(trainer.sizes), [settings], summarize_forest),
            strict=True,
        )
    )
    importance_rows = [
        (month, feature, index + 1, float(importances[index]))
        for month, (importances, _) in results_by_month.items()
        for index, feature in enumerate(split.features)
    ]
    forecasts = union_all(
        [
            trainer.no_forecasts,
            *(forecasts for _, forecasts in results_by_month.values()),
        ]
    )
    schema = "month string, feature string, position int, importance double"
    return ForestResult(
        forecasts, create_local_dataframe(trainer.spark, importance_rows, schema)
    )


def forecast_gradient_boosted(
    split: Split, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Forecast the test rows with one gradient-boosted model per month."""
    trainer = _MonthlyTrainer(split)

    def forecast_month(month: str, models: list[Model]) -> DataFrame:
        return trainer.forecast(month, trainer.averaged(models))

    return union_all(
        [
            trainer.no_forecasts,
            *trainer.fit(
                trainer.tested_months, lambda: [settings.estimator()], forecast_month
            ),
        ]
    )


def tune_forest_depth(
    table: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    train_q: float = 0.6,
    validation_q: float = 0.8,
    settings: ForestSettings = ForestSettings(trees=50, groves=2),
) -> DataFrame:
    """Return the validation RMSE per month and depth. ``is_best`` marks the lowest; ties go to the smaller depth."""
    split = build_validation_split(table, train_q, validation_q)
    trainer = _MonthlyTrainer(split)
    descending_depths = sorted(set(depths), reverse=True)

    def forecast_by_depth(month: str, forests: list[_Ensemble]) -> DataFrame:
        return union_all(
            trainer.forecast(month, forest).withColumn("max_depth", lit(depth))
            for depth, forest in zip(descending_depths, forests, strict=True)
        )

    candidates = [replace(settings, max_depth=depth) for depth in descending_depths]
    monthly_forecasts = trainer.fit_forests(
        trainer.tested_months, candidates, forecast_by_depth
    )
    forecasts = union_all(
        [trainer.no_forecasts.withColumn("max_depth", lit(0)), *monthly_forecasts]
    )
    rank_window = Window.partitionBy("month").orderBy("rmse", "max_depth")
    return (
        evaluate_forecasts(forecasts, ("month", "max_depth"))
        .join(split.cuts, "month")
        .select(
            "month",
            "max_depth",
            "train_rows",
            col("test_rows").alias("validation_rows"),
            "rmse",
            (row_number().over(rank_window) == 1).alias("is_best"),
        )
    )
