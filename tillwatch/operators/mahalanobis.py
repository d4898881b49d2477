"""Mahalanobis distance, computed with one aggregation for the moments and a per-row column expression."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import ColumnOrName, as_column

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_EPSILON = 1e-12
# Above this magnitude, squaring risks overflow, so the columns are rescaled first.
_MAX_MAGNITUDE = 1e100


class MahalanobisDistance(NamedTuple):
    """An expression for each row's distance from the mean, and the number of rows used to fit it."""

    column: Column
    total_rows: int


def fit_distance(
    df: DataFrame, features: Sequence[ColumnOrName]
) -> MahalanobisDistance:
    """Fit the Mahalanobis distance to non-null numeric columns using their sample covariance.

    Constant columns and linearly dependent directions do not contribute to the distance.
    """
    columns = [as_column(feature).cast("double") for feature in features]
    column_aggs = [
        F.array(*map(agg_func, columns)) for agg_func in (F.min, F.max, F.avg)
    ]
    covariance_agg = F.array(
        *(F.covar_samp(left, right) for left in columns for right in columns)
    )
    total_rows, min_values, max_values, means, covariances = df.agg(
        F.count("*"), *column_aggs, covariance_agg
    ).collect()[0]
    nonconstant_indices = [
        index for index in range(len(columns)) if min_values[index] != max_values[index]
    ]
    if not nonconstant_indices:
        return MahalanobisDistance(F.lit(0.0), total_rows)
    magnitudes = np.maximum(np.abs(min_values), np.abs(max_values)).tolist()
    if max(magnitudes) > _MAX_MAGNITUDE:
        return fit_distance(
            df,
            [
                column / (magnitude or 1)
                for column, magnitude in zip(columns, magnitudes)
            ],
        )

    covariance = np.reshape(covariances, (len(columns), -1))[
        np.ix_(nonconstant_indices, nonconstant_indices)
    ]
    centred = [columns[index] - means[index] for index in nonconstant_indices]
    whitened = (
        reduce(add, (value * weight for value, weight in zip(centred, weights)))
        for weights in _compute_whitening_matrix(covariance)
    )
    return MahalanobisDistance(
        F.sqrt(reduce(add, (component**2 for component in whitened))), total_rows
    )


def _compute_whitening_matrix(covariance: np.ndarray) -> list[list[float]]:
    """Return weights for uncorrelated, unit-variance components, using the correlation matrix for scale invariance."""
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    above_tolerance = eigenvalues > _EPSILON * eigenvalues.max()
    return (
        (eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])).T
        / stddevs
    ).tolist()
