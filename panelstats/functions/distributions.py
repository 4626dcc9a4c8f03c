"""Distribution functions for test statistics, evaluated in the JVM.

Spark bundles Apache Commons Math; `reflect` calls its static special
functions, so p-values stay column expressions.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelstats.functions.arith import col


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.reflect(F.lit(cls), F.lit(method), *[a.cast("double") for a in args]).cast("double")


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    return _reflect("org.apache.commons.math3.special.Beta", "regularizedBeta", x, a, b)


def erfc(x: Column) -> Column:
    return _reflect("org.apache.commons.math3.special.Erf", "erfc", x)


def t_two_sided_p(t: Column | str, dof: Column | str) -> Column:
    """Two-sided p-value of Student's t: I_{v/(v+t^2)}(v/2, 1/2)."""
    t, v = col(t), col(dof)
    p = regularized_beta(v / (v + t * t), v / 2.0, F.lit(0.5))
    return F.when(t.isNotNull() & v.isNotNull() & (v > 0) & ~F.isnan(t), p)


def normal_two_sided_p(z: Column | str) -> Column:
    """Two-sided p-value of a standard normal z: erfc(|z| / sqrt 2)."""
    z = col(z)
    return F.when(z.isNotNull(), erfc(F.abs(z) / math.sqrt(2.0)))


def _central_mass(t: float, dof: float) -> float:
    """Probability that a Student's t variable lies between -t and t.

    With t = sqrt(dof) * tan(angle) the density becomes a power of the
    cosine, which Gauss-Legendre nodes integrate to full precision.
    """
    nodes, weights = np.polynomial.legendre.leggauss(80)
    widest = math.atan(t / math.sqrt(dof))
    angles = widest * (nodes + 1) / 2
    if dof > 1e5:  # the ratio of gamma functions, by its series
        log_ratio = 0.5 * math.log(dof / 2) - 1 / (4 * dof)
    else:
        log_ratio = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    density = np.exp(log_ratio - 0.5 * math.log(math.pi) + (dof - 1) * np.log(np.cos(angles)))
    return float(widest * (weights @ density))


def t_quantile(prob: float, dof: float) -> float:
    """Quantile of Student's t with `dof` degrees of freedom, for prob > 0.5,
    by halving an interval that holds it; used once per fitted line."""
    if dof is None or not dof > 0 or not 0.5 < prob < 1.0:
        return float("nan")
    low, high = 0.0, 1.0
    while _central_mass(high, dof) < 2 * prob - 1 and high < 1e12:
        low, high = high, 2 * high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _central_mass(middle, dof) < 2 * prob - 1 else (low, middle)
    return (low + high) / 2
