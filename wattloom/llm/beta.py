"""Beta distribution quantiles, for which Spark has no built-in function."""

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_GRID = np.linspace(-1, 1, 2049)
_MIN_SHAPE = 1e-9


def beta_quantile(a: float, b: float, probability: float) -> float:
    """Return the quantile (inverse CDF) of Beta(a, b) at `probability`, accurate to about four decimal places.

    The density is integrated in log-odds space, where it is smooth and unimodal. The grid is dense at the mode
    and coarser in the tails, so the cost is constant for anything from fractional counts to billions of observations.
    """
    a, b = max(a, _MIN_SHAPE), max(b, _MIN_SHAPE)
    scale = min(math.sqrt(1 / a + 1 / b), 1.0)
    # Cover 12 standard deviations of a narrow peak, and enough of a long tail for it to decay by a factor of e^30.
    grid = math.asinh(12 + 30 / (min(a, b) * scale)) * _GRID
    log_odds = math.log(a / b) + scale * np.sinh(grid)
    log_density = -a * np.logaddexp(0, -log_odds) - b * np.logaddexp(0, log_odds)
    masses = np.exp(log_density - log_density.max()) * np.cosh(grid)
    cdf = (np.cumsum(masses) - masses / 2) / masses.sum()
    return math.exp(-np.logaddexp(0, -np.interp(probability, cdf, log_odds)))


def beta_quantiles(a: Column, b: Column, probability: float) -> Column:
    """Apply `beta_quantile` to two non-null columns, computing each distinct (a, b) pair once per batch."""

    def compute_quantiles(a_values: pa.Array, b_values: pa.Array) -> pa.Array:
        cached_quantile = cache(
            lambda alpha, beta: beta_quantile(alpha, beta, probability)
        )
        return pa.array(
            map(cached_quantile, a_values.to_pylist(), b_values.to_pylist()),
            pa.float64(),
        )

    return F.arrow_udf(compute_quantiles, "DOUBLE")(a, b)
