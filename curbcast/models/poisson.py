"""Poisson regression: a count model whose forecasts are always positive."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, exp, lit, log

from curbcast.errors import ConvergenceError
from curbcast.functions.least_squares import moments, predict, gram_matrix, solve
from curbcast.operators.features import HISTORY_FEATURES
from curbcast.operators.splits import Split, to_forecast_schema
from curbcast.runtime import broadcast_if_small, collect_small, create_local_dataframe

# Newton's method converges quadratically, so it can stop once a step improves the per-row loss by this little.
_CONVERGENCE_TOLERANCE = 1e-11
# A relative loss increase within this tolerance is only floating-point error in the sum.
_LOSS_TOLERANCE = 1e-11
# Keeps steps finite when an outlier makes the Hessian near-singular. It shortens steps without changing the optimum.
_DAMPING = 1e-15
_MAX_ITERATIONS = 500
_MODEL_SCHEMA = "month string, weights array<double>"


class _NewtonSolver:
    """Minimizes one month's negative log-likelihood with Newton's method.

    Features with an initial weight of zero were found to be collinear and are excluded. The others are centered
    on ``feature_means``, so that large, near-constant values are not confounded with the intercept.
    """

    def __init__(
        self,
        initial_weights: Sequence[float],
        feature_means: Sequence[float],
        pickups: int,
        row_count: int,
    ):
        self.centre = np.array(feature_means)
        self.trial = np.array(initial_weights)
        self.trial[0] += self.trial[1:] @ self.centre
        self.settled = False
        self._terms = np.union1d([0], np.flatnonzero(self.trial))
        self._row_count = row_count
        # Fall back on the intercept-only model, which predicts the mean, if the initial weights are poor.
        self._best = np.zeros_like(self.trial)
        self._best[0] = np.log(pickups / row_count)
        self._best_loss = pickups * (1 - self._best[0])

    def weights(self) -> list[float]:
        """Return the trial weights with the intercept adjusted for uncentered features."""
        return [
            float(self.trial[0] - self.trial[1:] @ self.centre),
            *self.trial[1:].tolist(),
        ]

    def advance(
        self,
        loss: float,
        full_gradient: Sequence[float],
        full_hessian: Sequence[Sequence[float]],
    ) -> None:
        """Take a Newton step from the trial weights, or backtrack halfway if the loss increased or is NaN."""
        if np.isnan(loss) or loss > self._best_loss + _LOSS_TOLERANCE * (
            abs(self._best_loss) + self._row_count
        ):
            self.trial = (self._best + self.trial) / 2
            return
        self._best, self._best_loss = self.trial.copy(), loss
        gradient = np.array(full_gradient)[self._terms]
        hessian = np.array(full_hessian)[np.ix_(self._terms, self._terms)]
        step = np.linalg.solve(
            hessian + _DAMPING * np.diag(hessian.diagonal() + self._row_count), gradient
        )
        self.trial[self._terms] += step
        self.settled = abs(step @ gradient) <= _CONVERGENCE_TOLERANCE * self._row_count


def fit_poisson(train: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit maximum-likelihood ``weights`` per month with a log link. Every row must have at least one pickup.

    Each iteration updates all months in a single pass that aggregates the rows into about a hundred values per
    month. Convergence takes about six passes, so materialize the input first.
    """
    pickups = col("pickups")
    log_mean = col("log_mean")
    mean = col("mean")
    initial_estimates = (
        train.withColumn("log_pickups", log(pickups))
        .groupBy("month")
        .agg(
            moments(features, "log_pickups").alias("moments"),
            F.sum(pickups).alias("total"),
            count("*").alias("n"),
        )
        .select(
            "month",
            solve(col("moments")),
            F.slice(col("moments")[0], 2, len(features)),
            "total",
            "n",
        )
    )
    solvers = {
        month: _NewtonSolver(*summary)
        for month, *summary in collect_small(initial_estimates)
    }

    def build_trial_models(months: Sequence[str]) -> DataFrame:
        trials = [
            (month, solvers[month].trial.tolist(), solvers[month].centre.tolist())
            for month in months
        ]
        return broadcast_if_small(
            create_local_dataframe(
                train.sparkSession, trials, f"{_MODEL_SCHEMA}, centre array<double>"
            )
        )

    centered_features = {
        name: col(name) - col("centre")[index] for index, name in enumerate(features)
    }
    linear_predictor = predict(col("weights"), features)
    loss = F.sum(mean - pickups * log_mean)
    gradient = array(
        *(F.sum((pickups - mean) * term) for term in (lit(1), *map(col, features)))
    )
    aggregates = (
        loss.alias("loss"),
        gradient.alias("slope"),
        gram_matrix(features, "mean").alias("curvature"),
    )
    for _ in range(_MAX_ITERATIONS):
        unconverged = [month for month, solver in solvers.items() if not solver.settled]
        if not unconverged:
            fitted = [(month, solver.weights()) for month, solver in solvers.items()]
            return broadcast_if_small(
                create_local_dataframe(train.sparkSession, fitted, _MODEL_SCHEMA)
            )
        scored = (
            train.join(build_trial_models(unconverged), "month")
            .withColumns(centered_features)
            .withColumn("log_mean", linear_predictor)
        )
        for month, *stats in collect_small(
            scored.withColumn("mean", exp(log_mean)).groupBy("month").agg(*aggregates)
        ):
            solvers[month].advance(*stats)
    raise ConvergenceError(
        f"the Poisson fit of {', '.join(unconverged)} did not settle in {_MAX_ITERATIONS} passes"
    )


def forecast_poisson(split: Split) -> DataFrame:
    """Forecast the test rows with one Poisson model per month.

    Lags and rolling means are log-transformed, so that the forecast can scale in proportion to past demand. They
    are always at least 1, because a fact table has no zero-count hours.
    """
    log_features = {
        name: log(name) for name in split.features if name in HISTORY_FEATURES
    }
    models = fit_poisson(split.train.withColumns(log_features), split.features)
    test = split.test.withColumns(log_features).join(models, "month")
    return to_forecast_schema(test, exp(predict(col("weights"), split.features)))
