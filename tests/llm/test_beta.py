"""Test beta quantiles against closed-form special cases."""

import math
from statistics import NormalDist

import pytest

from wattloom.llm.beta import beta_quantile

PROBABILITIES = (0.001, 0.05, 0.5, 0.99)


@pytest.mark.parametrize("shape", [2e-6, 0.03, 0.5, 1, 7.5, 300, 1e10])
def test_matches_power_function_when_either_shape_is_one(shape):
    for probability in PROBABILITIES:
        assert beta_quantile(shape, 1, probability) == pytest.approx(
            probability ** (1 / shape), abs=1e-4
        )
        assert beta_quantile(1, shape, probability) == pytest.approx(
            1 - (1 - probability) ** (1 / shape), abs=1e-4
        )


@pytest.mark.parametrize(("a", "b"), [(2, 2), (3, 40), (90, 11)])
def test_integer_shapes_match_binomial_tail(a, b):
    n = a + b - 1
    for probability in PROBABILITIES:
        quantile = beta_quantile(a, b, probability)
        tail = sum(
            math.comb(n, k) * quantile**k * (1 - quantile) ** (n - k)
            for k in range(a, n + 1)
        )
        assert tail == pytest.approx(probability, rel=1e-3)


def test_large_shapes_match_normal_approximation():
    stddev = math.sqrt(0.3 * 0.7 / 1e10)
    assert (beta_quantile(3e9, 7e9, 0.05) - 0.3) / stddev == pytest.approx(
        NormalDist().inv_cdf(0.05), abs=1e-3
    )


def test_zero_shape_returns_interval_endpoint():
    assert (beta_quantile(0, 5, 0.05), beta_quantile(5, 0, 0.05)) == (0, 1)
