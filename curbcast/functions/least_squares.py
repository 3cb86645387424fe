"""Least squares as column expressions, so that a single ``groupBy`` fits one model per group.

The sufficient statistics for a linear fit are stored as *moments*, a square matrix over ``(1, features..., label)``.
Its first row holds the row count and the means. Each other row holds 0 followed by sums of centred cross-products,
which remain numerically stable for values far from zero. Moments are partially aggregated before the shuffle, so
skewed groups add no extra cost. *Weights* are an array of coefficients with the intercept first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    col,
    concat,
    expr,
    greatest,
    lit,
    sequence,
    size,
    sqrt,
    transform,
    when,
    zip_with,
)

from curbcast.functions.numbers import array_sum, evaluate_once

# A feature is treated as collinear if earlier terms leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-11
# The threshold also allows for what this much relative error in the running mean can add to that sum of squares.
_MEAN_ERROR_TOLERANCE = 1e-14


def gram_matrix(columns: Sequence[str], weight_col: str | None = None) -> Column:
    """Aggregate a constant 1 and ``columns`` into a Gram matrix, optionally weighted by ``weight_col``."""
    weight = f"`{weight_col}`" if weight_col else "1D"
    terms = ["1D", *(f"double(`{name}`)" for name in columns)]
    indices = range(len(terms))
    # Symmetric entries use identical expressions, so Spark computes each sum once.
    rows = (
        ", ".join(
            f"sum({weight} * {terms[min(i, j)]} * {terms[max(i, j)]})" for j in indices
        )
        for i in indices
    )
    return array(*(expr(f"array({row})") for row in rows))


def moments(features: Sequence[str], label: str) -> Column:
    """Aggregate a group's rows into a moments matrix."""
    terms = [f"double(`{name}`)" for name in (*features, label)]
    indices = range(len(terms))
    rows = [["double(count(*))", *(f"avg({term})" for term in terms)]]
    rows += [
        [
            "0D",
            *(
                f"count(*) * covar_pop({terms[min(i, j)]}, {terms[max(i, j)]})"
                for j in indices
            ),
        ]
        for i in indices
    ]
    return array(*(expr(f"array({', '.join(row)})") for row in rows))


def moments_from_gram_matrix(gram: Column, origin: Column) -> Column:
    """Compute moments from the ``gram_matrix`` of the rows' offsets from an ``origin`` near their means."""
    count = gram[0][0]

    def compute_entry(i: Column, j: Column) -> Column:
        return (
            when(j == 0, when(i == 0, count).otherwise(0.0))
            .when(i == 0, origin[j - 1] + gram[0][j] / count)
            .otherwise(gram[i][j] - gram[0][i] * gram[0][j] / count)
        )

    return transform(
        gram, lambda row, i: transform(row, lambda _, j: compute_entry(i, j))
    )


def merge_moments(partial_moments: Column) -> Column:
    """Merge a non-empty array of moments matrices into the moments of the combined rows."""

    def merge_pair(left: Column, right: Column) -> Column:
        right_fraction = right[0][0] / (left[0][0] + right[0][0])

        def compute_entry(i: Column, j: Column) -> Column:
            delta_i = right[0][i] - left[0][i]
            delta_j = right[0][j] - left[0][j]
            return (
                when(j == 0, left[i][0] + right[i][0])
                .when(i == 0, left[0][j] + right_fraction * delta_j)
                .otherwise(
                    left[i][j]
                    + right[i][j]
                    + left[0][0] * right_fraction * delta_i * delta_j
                )
            )

        return transform(
            left, lambda row, i: transform(row, lambda _, j: compute_entry(i, j))
        )

    return aggregate(
        F.slice(partial_moments, 2, size(partial_moments)),
        partial_moments[0].cast("array<array<double>>"),
        merge_pair,
    )


def solve(
    matrix: Column, term_indices: Column | None = None, ridge: float = 0.0
) -> Column:
    """Solve for the least-squares weights by Gauss-Jordan elimination of a moments matrix.

    ``term_indices`` selects the features to use and defaults to all; the intercept, index 0, is always fitted.
    Unused and collinear features get weight 0. ``ridge`` is the L2 penalty on the feature weights.
    """
    label_index = size(matrix) - 1
    feature_indices = array_remove(
        sequence(lit(0), label_index - 1) if term_indices is None else term_indices, 0
    )

    def build_equation(row: Column, i: Column) -> Column:
        """Build normal equation ``i``. Row 0 makes the fit pass through the means; the others omit the intercept."""
        return transform(
            row,
            lambda entry, j: when(i != j, entry)
            .when(i == 0, 1.0)
            .otherwise(entry + ridge),
        )

    def eliminate(system: Column, k: Column) -> Column:
        pivot = system[k][k]
        sum_squares = F.abs(matrix[k][k])
        tolerance = (
            _COLLINEARITY_TOLERANCE * sum_squares
            + _MEAN_ERROR_TOLERANCE
            * F.abs(matrix[0][k])
            * sqrt(matrix[0][0] * sum_squares)
        )
        inverse = when(pivot > tolerance, 1 / pivot).otherwise(0.0)

        def eliminate_column(pivot_row: Column) -> Column:
            def reduce_row(row: Column) -> Column:
                return zip_with(
                    row,
                    pivot_row,
                    lambda entry, pivot_entry: entry - row[k] * pivot_entry,
                )

            return transform(
                system,
                lambda row, i: when(i == k, pivot_row).otherwise(reduce_row(row)),
            )

        return evaluate_once(
            transform(system[k], lambda entry: entry * inverse), eliminate_column
        )

    def extract_weight(row: Column, i: Column) -> Column:
        return when(
            (i == 0) | array_contains(feature_indices, i), row[label_index]
        ).otherwise(0.0)

    return transform(
        aggregate(
            feature_indices,
            transform(F.slice(matrix, 1, label_index), build_equation),
            eliminate,
        ),
        extract_weight,
    )


def predict(weights: Column, features: Sequence[Column | str]) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    prediction = weights[0]
    for index, feature in enumerate(features, start=1):
        prediction += weights[index] * (
            col(feature) if isinstance(feature, str) else feature
        )
    return prediction


def rmse_from_moments(matrix: Column, weights: Column) -> Column:
    """Compute a model's RMSE from a moments matrix without rescanning the underlying rows."""
    residual_coefs = concat(
        array(lit(0.0)), F.slice(weights, 2, size(weights)), array(lit(-1.0))
    )

    def weighted_sum(row: Column) -> Column:
        return array_sum(
            zip_with(row, residual_coefs, lambda entry, coef: entry * coef)
        )

    bias = weights[0] + weighted_sum(matrix[0])
    sum_squares = weighted_sum(transform(matrix, weighted_sum))
    return sqrt(greatest(sum_squares, lit(0.0)) / matrix[0][0] + F.pow(bias, 2))
