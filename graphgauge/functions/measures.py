"""Graph metric formulas shared by the estimators and the exact jobs.

Undefined metrics, such as the power-law exponent of a regular graph, are null. Products of degrees
are computed as doubles because they can overflow 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)


def total(value: str | Column) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: str, weight: str) -> Column:
    return expr(f"try_divide(sum(double({value}) * {weight}), sum({weight}))")


def density(mean_degree: Column, n_vertices: int | Column) -> Column:
    """Compute graph density: the mean degree divided by the ``N - 1`` possible neighbours."""
    return try_divide(mean_degree, lit(n_vertices) - 1)


def degree_moments(weight: str = "1") -> dict[str, Column]:
    """Return the aggregates over positive degrees that ``tail_exponent`` takes as input."""
    return {
        "n_positive": expr(f"sum(if(degree > 0, {weight}, 0))"),
        "log_sum": expr(f"sum(if(degree > 0, ln(degree) * {weight}, 0))"),
        "smallest": expr("min(if(degree > 0, degree, null))"),
        "largest": F.max("degree"),
    }


def tail_exponent(
    n_positive: Column, log_sum: Column, smallest: Column, largest: Column
) -> Column:
    """Compute the maximum-likelihood power-law exponent, ``1 + 1 / (mean(ln d) - ln d_min)``.

    The case where all degrees are equal is detected by comparing the minimum and maximum, because
    the mean of the logarithms is subject to floating-point error.
    """
    mean_log_ratio = try_divide(log_sum, n_positive) - log(smallest)
    return when(smallest < largest, 1 + try_divide(lit(1.0), mean_log_ratio))


def ordered_pair_count(n: str) -> Column:
    """Return the number of ordered pairs, ``n * (n - 1)``."""
    return expr(f"double({n}) * greatest({n} - 1, 0)")


def closed_pair_ratio(n_closed: Column, n_pairs: Column) -> Column:
    """Return the fraction of ordered neighbour pairs that are adjacent, or 0 if there are no pairs.

    This is a single division of two whole numbers, so equal fractions yield identical doubles.
    """
    return coalesce(try_divide(n_closed, n_pairs), lit(0.0))


def weighted_correlation(mean: Column, weight: str, symmetric: bool = False) -> Column:
    """Compute the weighted correlation of columns ``x`` and ``y``, both centred on ``mean``.

    If ``symmetric`` is true, each row is also counted as ``(y, x)``.
    """
    x = col("x") - mean
    y = col("y") - mean
    w = col(weight)
    sum_xx = F.sum(w * x * x)
    sum_yy = F.sum(w * y * y)
    sum_xy = F.sum(w * x * y)
    denominator = (sum_xx + sum_yy) / 2 if symmetric else sqrt(sum_xx * sum_yy)
    return try_divide(sum_xy, greatest(denominator, F.abs(sum_xy)))
