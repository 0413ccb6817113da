"""Sufficient statistics for linear models.

Spark aggregates any number of rows to a matrix with one row and column per feature. Only that
matrix is collected to the driver, and fitted coefficients are applied as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    stddev_samp,
    try_divide,
    when,
)

# Below this ratio of smallest to largest eigenvalue, features count as linearly dependent.
_SINGULARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Scaling:
    """Column means and sample standard deviations (``spreads``, 0 for constant columns)."""

    columns: Sequence[str]
    rows: int
    means: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute the column statistics in one pass, ignoring nulls."""
        means = [coalesce(avg(name), lit(0.0)) for name in columns]
        stddevs = [
            when(F.min(name) < F.max(name), stddev_samp(name)).otherwise(0.0)
            for name in columns
        ]
        row_count, means, stddevs = df.agg(
            count("*"), array(*means), array(*stddevs)
        ).first()
        return cls(columns, row_count, np.array(means), np.array(stddevs))

    def standardised(self) -> list[Column]:
        """Return the columns with zero mean and unit variance. Constant columns and nulls become 0."""
        return [
            coalesce(try_divide(col(name) - float(mean), lit(float(stddev))), lit(0.0))
            for name, mean, stddev in zip(
                self.columns, self.means, self.spreads, strict=True
            )
        ]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the columns with their standardised values."""
        return df.withColumns(dict(zip(self.columns, self.standardised(), strict=True)))

    def to_own_units(self) -> np.ndarray:
        """Return the matrix that converts an intercept and slopes back to the original scale."""
        conversion = np.diag([1.0, *(1 / self.spreads)])
        conversion[0, 1:] = -self.means / self.spreads
        return conversion


def cross_products(features: Sequence[Column], weight: Column | None = None) -> Column:
    """Return an aggregate expression for the optionally weighted Gram matrix of ``features``."""
    weighted = (
        features if weight is None else [feature * weight for feature in features]
    )
    size = len(features)
    sums = {
        (row, column): coalesce(F.sum(weighted[row] * features[column]), lit(0.0))
        for row in range(size)
        for column in range(row, size)
    }
    return array(
        *(
            array(*(sums[min(i, j), max(i, j)] for j in range(size)))
            for i in range(size)
        )
    )


def cross_product_matrix(df: DataFrame, features: Sequence[Column]) -> np.ndarray:
    """Compute ``cross_products`` over all rows of ``df`` and collect it as a NumPy array."""
    aliased = df.select(*(feature.alias(f"x{i}") for i, feature in enumerate(features)))
    return np.array(
        aliased.agg(cross_products([col(name) for name in aliased.columns])).first()[0]
    )


def is_singular(gram_matrix: np.ndarray) -> bool:
    """Return whether the features of a Gram matrix are linearly dependent."""
    norms = np.sqrt(np.diag(gram_matrix))
    if not np.all(norms > 0):
        return True
    eigenvalues = np.linalg.eigvalsh(gram_matrix / np.outer(norms, norms))
    return bool(eigenvalues[0] < _SINGULARITY_TOLERANCE * eigenvalues[-1])


def ridge_coefficients(
    gram_matrix: np.ndarray, penalties: Sequence[float]
) -> np.ndarray:
    """Solve a ridge regression from a Gram matrix whose last variable is the target."""
    return np.linalg.solve(
        gram_matrix[:-1, :-1] + np.diag(penalties), gram_matrix[:-1, -1]
    )


def linear_combination(features: Sequence[Column], weights: Sequence[float]) -> Column:
    """Return the weighted sum of columns."""
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, start=lit(0.0))
