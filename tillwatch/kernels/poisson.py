"""Poisson upper-tail probabilities, computed in constant time regardless of the count."""

from __future__ import annotations

import math

import numpy as np
from numpy.polynomial.legendre import leggauss

_NODES, _WEIGHTS = leggauss(32)
# Truncate the integral once the integrand has decayed by this many powers of e.
_DECAY_CUTOFF = 30
_LOG_FACTORIALS = np.array([math.lgamma(count + 1) for count in range(21)])


def upper_tail(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Return P(X >= count) for count >= 1 and mean > 0, preserving relative precision for tiny probabilities."""
    tail = -np.expm1(-mean)
    above_one = count > 1
    count = count[above_one].astype(float)
    mean = mean[above_one]
    smaller_tail = np.exp(
        _log_pmf(count, mean) + np.log(count * _tail_integral(count, mean))
    )
    tail[above_one] = np.where(mean > count, 1 - smaller_tail, smaller_tail)
    return tail


def _tail_integral(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Integrate exp(count u - mean (e^u - 1)) from 0 in the direction in which it decreases monotonically.

    The Poisson tail is an incomplete gamma function, whose smaller tail equals this integral times count times
    P(X = count). The integrand is smooth, which suits Gauss-Legendre quadrature.
    """
    gap = np.abs(mean - count)
    slope = 2 * gap - _DECAY_CUTOFF
    pos_limit = np.minimum(
        2 * _DECAY_CUTOFF / (gap + np.sqrt(gap**2 + 2 * _DECAY_CUTOFF * mean)),
        math.log(_DECAY_CUTOFF),
    )
    neg_limit = (
        4 * _DECAY_CUTOFF / (slope + np.sqrt(slope**2 + 8 * _DECAY_CUTOFF * count))
    )
    limit = np.where(mean > count, pos_limit, -neg_limit)
    integral = np.zeros(count.size)
    for node, weight in zip(_NODES, _WEIGHTS):
        u = limit * (node + 1) / 2
        integral += weight / 2 * np.exp(count * u - mean * np.expm1(u))
    return np.abs(limit) * integral


def _log_pmf(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
    """Return ln P(X = count), using exact factorials for small counts and Stirling's series otherwise."""
    exact = (
        count * np.log(mean)
        - mean
        - _LOG_FACTORIALS.take(count.astype(int), mode="clip")
    )
    series = 1 / (12 * count) - 1 / (360 * count**3) + 1 / (1260 * count**5)
    relative_diff = (mean - count) / count
    stirling = (
        count * (np.log1p(relative_diff) - relative_diff)
        - np.log(2 * np.pi * count) / 2
        - series
    )
    return np.where(count < _LOG_FACTORIALS.size, exact, stirling)
