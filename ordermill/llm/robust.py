"""Minimum covariance determinant (MCD) estimates of location and scatter, for groups of any number and size.

The estimate is the mean and covariance of a group's most concentrated subset, found by concentration steps
(Rousseeuw and Van Driessen, 1999): keep the rows nearest to the estimate, refit, and repeat while the determinant
decreases. Each step is one aggregation over all rows. It sums moments per narrow Mahalanobis distance bin (``ring``),
so a group of any size is reduced to a few hundred bins before the refit, which uses the nearest bins.
"""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.joins import lookup_join
from ordermill.sources.scratch import materialize

SUPPORT_FRACTION = 0.75
BINS_PER_DOUBLING = 16
# The fit has converged when no group's log determinant decreases by more than this.
TOLERANCE = 0.02
MAX_ITERATIONS = 30


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Return the chi-square quantile using the Wilson-Hilferty cube-root approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return (
        degrees_of_freedom
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def _consistency_factor(support_fraction: float, dimensions: int) -> float:
    """Return the factor that corrects the covariance of a normal sample trimmed to its central ``support_fraction``."""
    variance = 2 / (9 * (dimensions + 2))
    cube_root = (
        chi_square_quantile(support_fraction, dimensions) / (dimensions + 2)
    ) ** (1 / 3)
    return support_fraction / NormalDist(1 - variance, math.sqrt(variance)).cdf(
        cube_root
    )


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``vector``, given the ``centre`` and ``whitening`` columns."""
    components = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (vector[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return F.expr(" + ".join(f"pow({component}, 2)" for component in components))


def fit(
    vectors: DataFrame,
    keys: Sequence[str],
    min_stddevs: Sequence[float],
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Return ``size``, ``centre``, ``whitening`` and ``log_determinant`` per ``keys`` group of finite ``vector`` rows.

    ``whitening`` is the inverse Cholesky factor of the scatter matrix, in row-major order. ``min_stddevs`` holds the
    minimum standard deviation of each coordinate. These regularise every scatter matrix, so constant coordinates and
    single-row groups still get an estimate. Null keys form groups, and rows tied at the support boundary get equal
    fractional weights. Empty input returns no rows.
    """
    dimensions = len(min_stddevs)
    lower_indices = np.tril_indices(dimensions)
    correction = _consistency_factor(support_fraction, dimensions)
    terms = [f"vector[{i}]" for i in range(dimensions)] + [
        f"vector[{i}] * vector[{j}]" for i, j in zip(*lower_indices)
    ]

    def refit(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("ring")
        sizes = bins["size"].to_numpy()
        support_size = math.ceil(support_fraction * sizes.sum())
        weights = np.clip((support_size - sizes.cumsum()) / sizes + 1, 0, 1)
        means = weights @ np.stack(bins["moments"].to_numpy()) / support_size
        centre = means[:dimensions]
        scatter = np.diag(np.square(min_stddevs, dtype=np.float64))
        scatter[lower_indices] += correction * (
            means[dimensions:] - np.outer(centre, centre)[lower_indices]
        )
        cholesky_factor = np.linalg.cholesky(scatter)
        log_determinant = 2 * np.log(cholesky_factor.diagonal()).sum()
        estimate = {
            "size": [sizes.sum()],
            "centre": [centre],
            "whitening": [np.linalg.inv(cholesky_factor).ravel()],
            "log_determinant": [log_determinant],
            "fall": [bins["log_determinant"][0].as_py() - log_determinant],
        }
        return pa.table({key: bins[key][:1] for key in keys} | estimate)

    estimates = materialize(_initialise_from_medians(vectors, keys, min_stddevs))
    distance_bin = F.floor(
        F.log2(F.greatest(squared_mahalanobis_distance(dimensions), F.lit(2.0**-8)))
        * BINS_PER_DOUBLING
    )
    moments = F.array(*(F.expr(f"sum({term})") for term in terms))
    for _ in range(MAX_ITERATIONS):
        unconverged = estimates.filter(F.col("fall") > TOLERANCE)
        if unconverged.isEmpty():
            break
        refitted = (
            lookup_join(vectors, unconverged, keys, "inner")
            .groupBy(*keys, "log_determinant", distance_bin.alias("ring"))
            .agg(F.count("*").alias("size"), moments.alias("moments"))
            .groupBy(*keys)
            .applyInArrow(refit, estimates.schema)
        )
        estimates = materialize(
            refitted.union(estimates.filter(F.col("fall") <= TOLERANCE)).hint(
                "rebalance"
            )
        )
    return estimates.drop("fall")


def _initialise_from_medians(
    vectors: DataFrame, keys: Sequence[str], min_stddevs: Sequence[float]
) -> DataFrame:
    """Return outlier-resistant initial estimates. Rounding limits the distinct values each median has to count."""
    medians = (
        f"median(round(vector[{i}] / {stddev / 8}D)) * {stddev / 8}D"
        for i, stddev in enumerate(min_stddevs)
    )
    return vectors.groupBy(*keys).agg(
        F.count("*").alias("size"),
        F.array(*map(F.expr, medians)).alias("centre"),
        F.lit(np.diag(1 / np.array(min_stddevs)).ravel().tolist()).alias("whitening"),
        F.lit(math.inf).alias("log_determinant"),
        F.lit(math.inf).alias("fall"),
    )
