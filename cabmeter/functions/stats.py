"""Aggregate expressions for correlation and least-squares fits.

Spark's ``corr`` raises on a constant column under ANSI mode; these forms return
NULL instead, and use only pairs where both sides are present and not NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete(x, y) -> Column:
    """True where both values are non-null and not NaN."""
    x, y = _col(x), _col(y)
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x.cast("double")) & ~F.isnan(y.cast("double"))


def _pair(x, y):
    ok = complete(x, y)
    return F.when(ok, _col(x).cast("double")), F.when(ok, _col(y).cast("double"))


def pearson(x, y) -> Column:
    """Pearson r over complete pairs; NULL with fewer than two pairs or a constant side."""
    px, py = _pair(x, y)
    sxy = F.regr_sxy(py, px)
    sxx = F.regr_sxx(py, px)
    syy = F.regr_syy(py, px)
    return F.try_divide(sxy, F.sqrt(sxx * syy))


def pairs(x, y) -> Column:
    """Number of complete pairs."""
    return F.count_if(complete(x, y))


def slope(y, x) -> Column:
    """Least-squares slope of y on x; NULL when Sxx is 0 or there is no pair."""
    px, py = _pair(x, y)
    return F.try_divide(F.regr_sxy(py, px), F.regr_sxx(py, px))


def intercept(y, x) -> Column:
    """Least-squares intercept: mean y - slope * mean x."""
    px, py = _pair(x, y)
    return F.regr_avgy(py, px) - slope(y, x) * F.regr_avgx(py, px)
