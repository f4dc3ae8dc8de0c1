"""Column profiling of participant tables: missingness, correlations, counts,
histograms and kernel densities.

Wide statistics are computed in long form (one row per column or column
pair) so that the number of columns never multiplies the number of jobs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.functions import columns as C

SPARSE_PCT = 60.0
_ROUNDING = 1e-12


def to_long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ("id",),
            name: str = "column", value: str = "value", dtype: str = "double") -> DataFrame:
    """Unpivot `columns` into (ids..., name, value), keeping NULL values."""
    return df.select(*ids, *[F.col(c).cast(dtype).alias(c) for c in columns]) \
        .unpivot(list(ids), list(columns), name, value)


def missing_profile(rows: DataFrame, columns: Sequence[str], sparse_pct: float = SPARSE_PCT) -> DataFrame:
    """Percent NULL per column over `rows`, flagged sparse at `sparse_pct` or more.

    One aggregate pass; the result is ordered by descending percentage.
    """
    agg = rows.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    long = agg.unpivot(["_n"], list(columns), "column", "_missing")
    pct = F.when(F.col("_n") > 0, 100.0 * F.col("_missing") / F.col("_n"))
    return (long.select("column", pct.alias("pct_missing"))
            .withColumn("sparse", F.coalesce(F.col("pct_missing") >= sparse_pct, F.lit(False)))
            .orderBy(F.desc("pct_missing"), "column"))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson r and row count per column pair, each over its own complete rows.

    Every partition reduces its rows to per-pair sums with numpy matrix
    products (a Gram matrix over the presence masks and values), so a
    partition emits one small row per pair whatever its row count, and a
    grouped sum merges the partitions.  Values are first shifted by their
    column mean, a schema-sized statistic, so the sums keep their precision.
    """
    pairs = list(pairs)
    cols = sorted({c for pair in pairs for c in pair})
    index = {c: i for i, c in enumerate(cols)}
    ia = np.array([index[a] for a, _ in pairs], dtype=np.int64)
    ib = np.array([index[b] for _, b in pairs], dtype=np.int64)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in cols]).first()
    shift = np.array([0.0 if means[c] is None else means[c] for c in cols])

    def partial_sums(batches):
        width = len(cols)
        n = np.zeros((width, width))
        sx = np.zeros((width, width))
        sxx = np.zeros((width, width))
        sxy = np.zeros((width, width))
        for batch in batches:
            x = batch.to_numpy(dtype=float, na_value=np.nan) - shift
            present = ~np.isnan(x)
            x0 = np.where(present, x, 0.0)
            mask = present.astype(float)
            n += mask.T @ mask
            sx += x0.T @ mask
            sxx += (x0 * x0).T @ mask
            sxy += x0.T @ x0
        yield pd.DataFrame({"_pair": np.arange(len(pairs), dtype=np.int64), "n": n[ia, ib],
                            "sx": sx[ia, ib], "sy": sx[ib, ia], "sxx": sxx[ia, ib],
                            "syy": sxx[ib, ia], "sxy": sxy[ia, ib]})

    sums = (df.select(*[F.col(c).cast("double").alias(c) for c in cols])
            .mapInPandas(partial_sums, "_pair long, n double, sx double, sy double, sxx double, "
                                       "syy double, sxy double")
            .groupBy("_pair").agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    rows = F.when(n > 0, n)
    cxx = F.col("sxx") - sx * sx / rows
    cyy = F.col("syy") - sy * sy / rows
    cxy = F.col("sxy") - sx * sy / rows
    # A constant column leaves only rounding in its centred sum; treat that as zero spread.
    spread = (cxx > _ROUNDING * F.col("sxx")) & (cyy > _ROUNDING * F.col("syy"))
    names_a = F.array(*[F.lit(a) for a, _ in pairs])
    names_b = F.array(*[F.lit(b) for _, b in pairs])
    return sums.select(
        F.element_at(names_a, F.col("_pair").cast("int") + 1).alias("a"),
        F.element_at(names_b, F.col("_pair").cast("int") + 1).alias("b"),
        F.when((n > 1) & spread, cxy / F.sqrt(cxx * cyy)).alias("r"),
        n.cast("long").alias("n"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every unordered pair of distinct columns, a before b in name order."""
    pairs = list(combinations(sorted(columns), 2))
    return pair_correlations(df, pairs)


def target_correlation(df: DataFrame, columns: Sequence[str], target: str,
                       exclude_prefix: str | None = None) -> DataFrame:
    """Correlation of each column with `target`, descending, NULLs last."""
    cols = [c for c in columns if c != target and not (exclude_prefix and c.startswith(exclude_prefix))]
    corr = pair_correlations(df, [(c, target) for c in cols])
    return corr.select(F.col("a").alias("column"), "r").orderBy(F.desc_nulls_last("r"), "column")


def pair_counts(df: DataFrame, pairings: dict[str, tuple[str | object, str | object]]) -> DataFrame:
    """Counts per (a, b) for each named pairing of two columns, NULL keys left out."""
    out = None
    for name, (a, b) in pairings.items():
        ca, cb = C.col(a).cast("int"), C.col(b).cast("int")
        part = (df.select(ca.alias("a"), cb.alias("b"))
                .where(F.col("a").isNotNull() & F.col("b").isNotNull())
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(name).alias("pair"), "a", "b", "n"))
        out = part if out is None else out.unionByName(part)
    return out


def value_counts(df: DataFrame, a: str, b: str) -> DataFrame:
    return (df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
            .groupBy(a, b).agg(F.count(F.lit(1)).alias("n")))


def histogram(df: DataFrame, value: str, group: str, bins: int = 25) -> DataFrame:
    """Equal-width bins on edges shared by all groups; the maximum falls in the last bin.

    The bounds are scalar subqueries, so no join is needed.
    """
    present = df.where(F.col(value).isNotNull())
    lo = present.select(F.min(F.col(value).cast("double"))).scalar()
    hi = present.select(F.max(F.col(value).cast("double"))).scalar()
    v = F.col(value).cast("double")
    raw = F.floor(F.lit(bins) * (v - lo) / (hi - lo)) + 1
    b = F.when(hi == lo, F.lit(1)).otherwise(F.least(raw, F.lit(bins))).cast("int")
    return present.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def density_curve(df: DataFrame, value: str, group: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth h = s * n^(-1/5) (sample std s); the grid spans min - 3h to
    max + 3h.  Values are reduced to distinct (group, value) counts first, so
    the work is grid points times distinct values per group.
    """
    present = df.where(F.col(value).isNotNull() & F.col(group).isNotNull()) \
        .select(F.col(group).alias("g"), F.col(value).cast("double").alias("v"))
    stats = present.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))
    stats = (stats.where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))))
    grid = stats.select(
        "g", "n", "h",
        F.posexplode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point", "_k"),
        "lo", "hi",
    ).withColumn("x", F.col("lo") - 3 * F.col("h")
                 + F.col("point") * ((F.col("hi") + 3 * F.col("h")) - (F.col("lo") - 3 * F.col("h"))) / (points - 1))
    counts = present.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    joined = grid.join(counts, "g")
    kernel = F.col("c") * F.exp(-F.pow(F.col("x") - F.col("v"), 2) / (2 * F.col("h") * F.col("h")))
    dens = joined.groupBy("g", "point", "x", "n", "h").agg(F.sum(kernel).alias("_k"))
    return dens.select(
        F.col("g").alias(group), F.col("point").cast("int").alias("point"), "x",
        (F.col("_k") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"))
