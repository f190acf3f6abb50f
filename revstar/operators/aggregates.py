"""Aggregate expressions with the NULL rules of the review models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are present.

    NULL when either side is constant (or there are fewer than two pairs).
    Spark's ``corr`` raises on a zero variance and merging partial states can
    leave a variance of about 1e-30 on constant input, so the guard compares
    minimum and maximum instead of testing the variance.
    """
    both = x.isNotNull() & y.isNotNull()
    x_pair = F.when(both, x)
    y_pair = F.when(both, y)
    varies = ((F.min(x_pair) < F.max(x_pair)) & (F.min(y_pair) < F.max(y_pair)))
    value = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(varies, value)


def exact_median(c: Column) -> Column:
    """Exact median with linear interpolation, NULLs skipped. Its state holds
    one counter per distinct value, small for vote counts."""
    return F.percentile(c, 0.5)

