"""Least squares with a constant for each provider and each month.

A column per provider would make the model as wide as the panel. Instead,
each provider's means are taken off its rows, which removes its constant. What
is left are the regressors and the months, a handful of columns, so their
cross-products are one aggregate of fixed size. The months' constants are then
solved for on the Spark driver from that small matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A regressor whose variation is below this share of what it was before the
#: other columns were taken out is explained by them.
TOLERANCE = 1e-9


def _connected_parts(linked: np.ndarray) -> int:
    """The number of connected parts of a graph given as a symmetric matrix."""
    reach = (linked != 0) | np.eye(len(linked), dtype=bool)
    for _ in range(max(1, len(linked).bit_length())):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    return len(np.unique(reach, axis=0))


def _cross_products(rows: DataFrame, unit: str, period: str, columns: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums of products of `columns` without their units' means; these with each period's column; and the periods among each other."""
    own = Window.partitionBy(unit)
    centred = rows.select(unit, period, *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in columns])
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i:]]
    sums = centred.groupBy(period).agg(*[F.sum(c) for c in columns], *[F.sum(F.col(a) * F.col(b)) for a, b in pairs]).orderBy(period).collect()
    periods = [row[0] for row in sums]
    with_periods = np.array([row[1 : 1 + len(columns)] for row in sums], float)
    among = np.zeros((len(columns), len(columns)))
    for (a, b), value in zip(pairs, np.array([row[1 + len(columns) :] for row in sums], float).sum(0)):
        i, j = columns.index(a), columns.index(b)
        among[i, j] = among[j, i] = value

    # Each unit's rows per period; the products of these counts, over the unit's rows, tie periods together.
    counts = rows.groupBy(unit).agg(
        F.count("*").alias("n"), *[F.count_if(F.col(period) == F.lit(p)).alias(f"n{i}") for i, p in enumerate(periods)]
    )
    tied = [(i, j) for i in range(len(periods)) for j in range(i, len(periods))]
    products = counts.agg(*[F.sum(F.col(f"n{i}") * F.col(f"n{j}") / F.col("n")) for i, j in tied], *[F.sum(f"n{i}") for i in range(len(periods))]).first()
    ties = np.zeros((len(periods), len(periods)))
    for (i, j), value in zip(tied, products):
        ties[i, j] = ties[j, i] = -value
    ties += np.diag(np.array(products[len(tied) :], float))
    return among, with_periods, ties


def fit_with_constants(rows: DataFrame, outcome: str, regressors: Sequence[str], unit: str, period: str) -> DataFrame:
    """The least-squares fit of `outcome` on the regressors plus a constant for each unit and each period.

    One row per regressor: term, estimate, std_error, n (rows) and units. Rows
    must have no nulls in the named columns; there may be few dozen periods and
    any number of units. An estimate is null if the other columns explain its
    regressor fully, and a standard error also if the model has as many
    independent columns as there are rows. Units with one row change no estimate.

    The constants of a connected part of the graph of units and periods have one
    column in common, so the units and periods less the parts give their rank.
    """
    spark, k = rows.sparkSession, len(regressors)
    size = rows.agg(F.count("*").alias("n"), F.count_distinct(unit).alias("units")).first()
    estimates, errors = [None] * k, [None] * k
    if size.n:
        columns = [*regressors, outcome]
        among, with_periods, ties = _cross_products(rows, unit, period, columns)
        left = among - with_periods.T @ np.linalg.pinv(ties, rcond=1e-10, hermitian=True) @ with_periods
        squares = rows.agg(*[F.sum(F.col(c) * F.col(c)) for c in columns]).first()
        floor = np.maximum(TOLERANCE * np.diag(among), 1e-20 * np.array(squares, float))
        varies = [i for i in range(k) if left[i, i] > floor[i]]
        scale = np.sqrt(np.diag(left)[varies])
        similar = left[np.ix_(varies, varies)] / np.outer(scale, scale)
        values, vectors = np.linalg.eigh(similar) if varies else (np.zeros(0), np.zeros((0, 0)))
        good = values > TOLERANCE
        inverse = (vectors[:, good] / values[good]) @ vectors[:, good].T / np.outer(scale, scale)
        fitted = inverse @ left[varies, k]
        rank = size.units + len(ties) - _connected_parts(ties) + int(good.sum())
        rest = max(0.0, left[k, k] - fitted @ left[varies, k])
        if rest <= 1e-13 * among[k, k]:
            rest = 0.0
        for place, i in enumerate(varies):
            if np.abs(vectors[place, ~good]).max(initial=0) < 1e-6:  # no part of it is left undetermined
                estimates[i] = float(fitted[place])
                if size.n > rank:
                    errors[i] = float(np.sqrt(rest / (size.n - rank) * inverse[place, place]))
    found = [(term, estimates[i], errors[i], size.n, size.units) for i, term in enumerate(regressors)]
    return spark.createDataFrame(found, "term string, estimate double, std_error double, n long, units long")
