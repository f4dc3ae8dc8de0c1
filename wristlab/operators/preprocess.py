"""Cleaning and preprocessing of participant columns.

Fitted steps are split in two: a `*_stats` function reduces the fitting rows
to one small row per column, and the apply step joins those statistics onto
the rows.  The statistics table has one row per column of the schema, so
broadcasting it is bounded by the schema, not by the data.

Results are long: one row per (id, column) with a double `value`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wristlab.operators.profiling import to_long
from wristlab.operators.quantiles import exact_quantiles

DISPERSION_RATIO = 1.5
WINSOR_LOW, WINSOR_HIGH = 0.05, 0.95


def dispersion_screen(rows: DataFrame, columns: Sequence[str], ratio: float = DISPERSION_RATIO) -> DataFrame:
    """Mean, sample std and std / mean per column; flag widely spread columns.

    Flagged when mean > 0 and ratio >= `ratio`, or mean = 0 with std > 0; a
    negative mean or a column without values is never flagged.
    """
    long = to_long(rows, columns).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"))
    names = rows.sparkSession.createDataFrame([(c,) for c in columns], "column string")
    stats = names.join(F.broadcast(stats), "column", "left")
    r = F.when(F.col("mean") != 0, F.col("std") / F.col("mean"))
    flagged = F.coalesce(((F.col("mean") > 0) & (r >= ratio)) | ((F.col("mean") == 0) & (F.col("std") > 0)),
                         F.lit(False))
    return stats.select("column", "mean", "std", r.alias("ratio"), flagged.alias("flagged"))


def quantile_bounds(rows: DataFrame, columns: Sequence[str], low: float = WINSOR_LOW,
                    high: float = WINSOR_HIGH) -> DataFrame:
    """Exact, interpolated `low` and `high` quantiles per column: column, lo, hi."""
    long = to_long(rows, columns)
    q = exact_quantiles(long, ["column"], "value", [low, high])
    return q.groupBy("column").agg(
        F.max(F.when(F.col("q") == low, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q") == high, F.col("value"))).alias("hi"))


def winsorize(rows: DataFrame, columns: Sequence[str], bounds: DataFrame) -> DataFrame:
    """Clip each value into [lo, hi] of its column; NULL stays NULL.

    Only columns that have a row in `bounds` are returned.
    """
    long = to_long(rows, columns)
    v = F.col("value")
    clipped = F.when(v.isNull(), F.lit(None)).otherwise(F.least(F.greatest(v, F.col("lo")), F.col("hi")))
    return long.join(F.broadcast(bounds), "column").select("id", "column", clipped.alias("value"))


def column_means(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = to_long(rows, columns)
    return long.groupBy("column").agg(F.avg("value").alias("mean"))


def zero_to_mean(rows: DataFrame, columns: Sequence[str], means: DataFrame) -> DataFrame:
    """Replace exact zeros with the column mean (zeros were part of that mean)."""
    long = to_long(rows, columns)
    v = F.col("value")
    return long.join(F.broadcast(means), "column", "left").select(
        "id", "column", F.when(v == 0, F.col("mean")).otherwise(v).alias("value"))


def impute_mean(rows: DataFrame, columns: Sequence[str], means: DataFrame) -> DataFrame:
    long = to_long(rows, columns)
    return long.join(F.broadcast(means), "column", "left").select(
        "id", "column", F.coalesce("value", "mean").alias("value"))


def column_modes(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value per column, the smallest on ties."""
    long = to_long(rows, columns, dtype="int").where(F.col("value").isNotNull())
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy("column").agg(
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).alias("mode"))


def impute_mode(rows: DataFrame, columns: Sequence[str], modes: DataFrame) -> DataFrame:
    long = to_long(rows, columns, dtype="int")
    return long.join(F.broadcast(modes), "column", "left").select(
        "id", "column", F.coalesce("value", "mode").cast("int").alias("value"))


def minmax_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = to_long(rows, columns)
    return long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def minmax_scale(rows: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """(value - lo) / (hi - lo), with a zero range read as 1; may leave [0, 1]."""
    long = to_long(rows, columns)
    rng = F.col("hi") - F.col("lo")
    rng = F.when(rng == 0, F.lit(1.0)).otherwise(rng)
    return long.join(F.broadcast(stats), "column", "left").select(
        "id", "column", ((F.col("value") - F.col("lo")) / rng).alias("value"))


def standard_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = to_long(rows, columns)
    return long.groupBy("column").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def standard_scale(rows: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """(value - mean) / population std, with a zero std read as 1."""
    long = to_long(rows, columns)
    sd = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std"))
    return long.join(F.broadcast(stats), "column", "left").select(
        "id", "column", ((F.col("value") - F.col("mean")) / sd).alias("value"))


def robust_stats(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    long = to_long(rows, columns)
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    return q.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.25, F.col("value"))).alias("q25"),
        F.max(F.when(F.col("q") == 0.5, F.col("value"))).alias("median"),
        F.max(F.when(F.col("q") == 0.75, F.col("value"))).alias("q75"))


def robust_scale(rows: DataFrame, columns: Sequence[str], stats: DataFrame) -> DataFrame:
    """(value - median) / interquartile range, with a zero range read as 1."""
    long = to_long(rows, columns)
    iqr = F.col("q75") - F.col("q25")
    iqr = F.when(iqr == 0, F.lit(1.0)).otherwise(iqr)
    return long.join(F.broadcast(stats), "column", "left").select(
        "id", "column", ((F.col("value") - F.col("median")) / iqr).alias("value"))


def _to_other_folds(partials: DataFrame, folds: int) -> DataFrame:
    """Copy each fold's partial row to every other fold (folds - 1 copies of a small row)."""
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("_g"))
    return partials.withColumn("fold", F.explode(others)).drop("_g")


def fold_statistics(rows: DataFrame, fold: str, numeric: Sequence[str], categorical: Sequence[str],
                    folds: int) -> DataFrame:
    """Preprocessing statistics of each fold's training rows (all other folds).

    Each fold is reduced once to mergeable partials (sum, count, min, max and
    value counts); fold f's statistics combine the partials of the other
    folds, so rows are never copied once per fold and a fold's own rows
    cannot affect its statistics.
    """
    spark = rows.sparkSession
    num = to_long(rows, numeric, ids=["id", fold]).where(F.col("value").isNotNull())
    parts = num.groupBy(F.col(fold).alias("_g"), "column").agg(
        F.sum("value").alias("s"), F.count(F.lit(1)).alias("c"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))
    num_stats = (_to_other_folds(parts, folds)
                 .groupBy("fold", "column")
                 .agg((F.sum("s") / F.sum("c")).alias("mean"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))
                 .withColumn("mode", F.lit(None).cast("int")))
    cat = to_long(rows, categorical, ids=["id", fold], dtype="int").where(F.col("value").isNotNull())
    cparts = cat.groupBy(F.col(fold).alias("_g"), "column", "value").agg(F.count(F.lit(1)).alias("c"))
    counts = _to_other_folds(cparts, folds).groupBy("fold", "column", "value").agg(F.sum("c").alias("c"))
    cat_stats = counts.groupBy("fold", "column").agg(
        F.min_by("value", F.struct(-F.col("c"), F.col("value"))).cast("int").alias("mode")
    ).select("fold", "column", F.lit(None).cast("double").alias("mean"),
             F.lit(None).cast("double").alias("lo"), F.lit(None).cast("double").alias("hi"), "mode")
    # Every (fold, column) appears, even when a fold's training rows hold no value.
    grid = spark.createDataFrame([(f, c) for f in range(folds) for c in [*numeric, *categorical]],
                                 "fold int, column string")
    stats = num_stats.select("fold", "column", "mean", "lo", "hi", "mode").unionByName(cat_stats)
    return grid.join(stats, ["fold", "column"], "left").select("fold", "column", "mean", "lo", "hi", "mode")


def number_sql(value: float) -> str:
    """A double as SQL text that reads back as the same number."""
    return f"{float(value)!r}D"


def cleaning_sql(rows: DataFrame, numeric: Sequence[str], zero_columns: Sequence[str] | None = None,
                 ratio: float = DISPERSION_RATIO) -> dict[str, str]:
    """SQL text per numeric column that cleans it as fitted on `rows`.

    Widely spread columns are clipped to their exact 5th and 95th percentiles;
    zeros of `zero_columns` (all, if None) become the clipped column's mean.
    Only these per-column numbers reach the driver.
    """
    numeric = list(numeric)
    if not numeric:
        return {}
    typed = rows.select("id", *[F.col(c).cast("double").alias(c) for c in numeric])
    spread = typed.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(numeric)],
                       *[F.stddev_samp(c).alias(f"s_{i}") for i, c in enumerate(numeric)]).first()
    flagged = []
    for i, c in enumerate(numeric):
        m, s = spread[f"m_{i}"], spread[f"s_{i}"]
        if m is not None and s is not None and ((m > 0 and s / m >= ratio) or (m == 0 and s > 0)):
            flagged.append(c)
    bounds = {r["column"]: (r["lo"], r["hi"]) for r in quantile_bounds(typed, flagged).collect()} if flagged else {}

    def clipped(c: str) -> str:
        v = f"CAST(`{c}` AS DOUBLE)"
        if c not in bounds:
            return v
        low, high = map(number_sql, bounds[c])
        return f"CASE WHEN `{c}` IS NOT NULL THEN least(greatest({v}, {low}), {high}) END"

    zero_columns = numeric if zero_columns is None else [c for c in numeric if c in set(zero_columns)]
    means = typed.agg(F.count(F.lit(1)), *[F.avg(F.expr(clipped(c))).alias(c) for c in zero_columns]).first()
    fill = {c: means[c] for c in zero_columns if means[c] is not None}
    return {c: f"CASE WHEN {clipped(c)} = 0 THEN {number_sql(fill[c])} ELSE {clipped(c)} END" if c in fill else clipped(c)
            for c in numeric}


def cleaning_exprs(rows: DataFrame, numeric: Sequence[str], zero_columns: Sequence[str] | None = None) -> list[Column]:
    """The expressions of `cleaning_sql` as columns."""
    return [F.expr(text).alias(c) for c, text in cleaning_sql(rows, numeric, zero_columns).items()]
