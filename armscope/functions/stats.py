"""Distribution functions as column expressions, for tests of differences between arms.

Spark has no normal distribution function, so the two-sided tail probability is built
from the complementary error function, evaluated with the Chebyshev fit published in
Numerical Recipes (fractional error below 1.2e-7 for every non-negative argument). It is
plain arithmetic on doubles and stays inside generated code.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of the fit erfc(x) = t * exp(-x^2 + P(t)), t = 1 / (1 + x / 2), listed from
# the constant term of P up to its ninth-degree term.
ERFC_COEFFICIENTS = (
    -1.26551223,
    1.00002368,
    0.37409196,
    0.09678418,
    -0.18628806,
    0.27886807,
    -1.13520398,
    1.48851587,
    -0.82215223,
    0.17087277,
)


def erfc(x: Column) -> Column:
    """Complementary error function of a non-negative double column."""
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(0.5) * x)
    poly = F.lit(ERFC_COEFFICIENTS[-1])
    for coefficient in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = F.lit(coefficient) + t * poly
    return t * F.exp(-x * x + poly)


def two_sided_p(z: Column) -> Column:
    """Probability that a standard normal value is at least ``|z|`` away from zero."""
    return erfc(F.abs(z) / F.lit(math.sqrt(2.0)))


_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(200)


def student_t_within(t: float, freedom: float) -> float:
    """Probability that a Student's t value with ``freedom`` (at least 1) lies within ``±t``.

    Integrates the density over the angle whose tangent is ``t / sqrt(freedom)``, where it is
    a power of the cosine; accurate to about 1e-12.
    """
    half = freedom / 2.0
    if half > 100.0:  # the two logarithms would cancel, their difference has a short series
        log_ratio = 0.5 * math.log(half) - 1.0 / (8.0 * half) + 1.0 / (192.0 * half**3)
        t = min(t, 40.0)
    else:
        log_ratio = math.lgamma(half + 0.5) - math.lgamma(half)
    end = math.atan(t / math.sqrt(freedom))
    angles = (_NODES + 1.0) * end / 2.0
    density = np.exp(-0.5 * (freedom - 1.0) * np.log1p(np.tan(angles) ** 2))
    return min(1.0, 2.0 * math.exp(log_ratio) / math.sqrt(math.pi) * float(_WEIGHTS @ density) * end / 2.0)


def student_t_bound(within: float, freedom: float) -> float:
    """The t for which ``student_t_within`` gives ``within``, by bisection."""
    low, high = 0.0, 1.0
    while student_t_within(high, freedom) < within:
        high *= 2.0
    for _ in range(60):
        middle = (low + high) / 2.0
        low, high = (middle, high) if student_t_within(middle, freedom) < within else (low, middle)
    return (low + high) / 2.0
