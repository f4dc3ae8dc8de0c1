"""Aggregate expressions with the statistical conventions the features need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wristlab.functions.columns import col


def pearson(a: str | Column, b: str | Column) -> Column:
    """Pearson r over rows where both sides are set.

    NULL below two such rows or when either side is constant.  Built from
    regression aggregates so that a constant column yields NULL instead of
    a division error.
    """
    a, b = col(a).cast("double"), col(b).cast("double")
    sxx = F.regr_sxx(b, a)
    syy = F.regr_syy(b, a)
    sxy = F.regr_sxy(b, a)
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def corrected_skewness(c: str | Column) -> Column:
    """Sample skewness with the usual small-sample correction.

    g1 * sqrt(n (n - 1)) / (n - 2); NULL below 3 values; 0 for a constant.
    """
    c = col(c).cast("double")
    n = F.count(c).cast("double")
    g1 = F.skewness(c)
    return (F.when(n < 3, F.lit(None))
            .when(F.stddev_pop(c) == 0, F.lit(0.0))
            .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2)))


def corrected_kurtosis(c: str | Column) -> Column:
    """Sample excess kurtosis with the small-sample correction.

    ((n + 1) g2 + 6)(n - 1) / ((n - 2)(n - 3)); NULL below 4 values; 0 for a constant.
    """
    c = col(c).cast("double")
    n = F.count(c).cast("double")
    g2 = F.kurtosis(c)
    return (F.when(n < 4, F.lit(None))
            .when(F.stddev_pop(c) == 0, F.lit(0.0))
            .otherwise(((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))))


def count_if(cond: Column) -> Column:
    """Rows where the condition is true; NULL conditions count as false."""
    return F.count_if(F.coalesce(cond, F.lit(False)))
