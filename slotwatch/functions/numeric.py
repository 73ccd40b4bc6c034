"""Numeric helpers with exactly defined floating-point behaviour.

Bands are rounded to one decimal with ties to even, computed on doubles, so
that the same inputs always give the same bounds however Spark splits the
work. Statistics over a sample are folds over the sorted sample array, which
makes them independent of row order and partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round1(x) -> Column:
    """Round to one decimal, ties to even: rint(x * 10) / 10; -0.0 becomes 0.0."""
    x = _col(x)
    return F.rint(x * 10.0) / 10.0 + F.lit(0.0)


def round_half_even(x, digits: int = 0) -> Column:
    """Round a double to whole units (or 10^-digits), ties to even, on the binary value."""
    x = _col(x)
    scale = float(10**digits)
    return F.rint(x * scale) / scale + F.lit(0.0)


def nan_to_null(x) -> Column:
    x = _col(x)
    return F.when(~F.isnan(x), x)


def sorted_sample(values) -> Column:
    """Ascending array of a group's non-NULL values (aggregate expression)."""
    return F.sort_array(F.collect_list(_col(values)))


def ordered_sum(xs) -> Column:
    return F.aggregate(_col(xs), F.lit(0.0), lambda acc, x: acc + x)


def ordered_mean(xs) -> Column:
    """Sum of the sorted array taken in ascending order, over its size; NULL when empty."""
    xs = _col(xs)
    return F.when(F.size(xs) > 0, ordered_sum(xs) / F.size(xs))


def ordered_std(xs, mean) -> Column:
    """Sample standard deviation (n - 1) as a fold over the sorted array; NULL below two values.

    The mean travels in the accumulator, so it is evaluated once, not per element.
    """
    xs, mean = _col(xs), _col(mean)
    start = F.struct(mean.alias("m"), F.lit(0.0).alias("ss"))
    squares = F.aggregate(
        xs,
        start,
        lambda acc, x: F.struct(acc["m"].alias("m"), (acc["ss"] + (x - acc["m"]) * (x - acc["m"])).alias("ss")),
        lambda acc: acc["ss"],
    )
    return F.when(F.size(xs) >= 2, F.sqrt(squares / (F.size(xs) - 1)))


def interpolated_quantile(xs, p: float) -> Column:
    """Linear-interpolated quantile of a sorted array: h = (n - 1) p,
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]). NULL when empty."""
    xs = _col(xs)
    n = F.size(xs)
    h = (n - 1).cast("double") * F.lit(float(p))
    lo = F.floor(h).cast("int")
    x_lo = F.get(xs, lo)
    x_hi = F.coalesce(F.get(xs, lo + 1), x_lo)
    return F.when(n > 0, x_lo + (h - lo) * (x_hi - x_lo))
