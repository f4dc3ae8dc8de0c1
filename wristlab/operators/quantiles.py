"""Exact and approximate quantiles per group, without a per-group buffer.

Spark's `percentile` keeps every distinct value of a group in one buffer,
which fails when one group holds a large share of the data.  `exact_quantiles`
selects instead of sorting:

1. A mergeable sketch per group gives a bracket of values around each quantile.
2. Values outside all brackets are only counted.  Those inside, a small share
   of a large group, are counted by value (both combined on the map side).
3. Running sums, first inside each stretch of the value range and then over
   the stretches, give each value its rank interval [lo, hi).  For every
   quantile q the 0-based target ranks floor(q (n - 1)) and the next one are
   looked up by a narrow filter, then linearly interpolated.

The counts are exact, so the sketch decides how much is sorted, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wristlab.session import materialize


def _brackets(values: DataFrame, keys: Sequence[str], probs: Sequence[float], accuracy: int) -> DataFrame:
    """Per group, values _lo<i> and _hi<i> between which the ranks next to the i-th quantile lie.

    A sketch value's rank is off by at most n / accuracy, and the bracket
    reaches four times as far.  Groups of up to `accuracy` values are one bracket.
    """
    wide = 4 / accuracy
    ends = [p for q in probs for p in (max(q - wide, 0.0), min(q + wide, 1.0))]
    sketch = values.groupBy(*keys).agg(F.percentile_approx("_v", ends, accuracy).alias("_ends"), F.count(F.lit(1)).alias("_n"))

    def end(i: int, beyond: float) -> Column:
        open_end = ends[i] in (0.0, 1.0)
        return F.lit(beyond) if open_end else F.when(F.col("_n") <= accuracy, beyond).otherwise(F.get("_ends", F.lit(i)))

    return sketch.select(*keys, *[end(2 * i, -math.inf).alias(f"_lo{i}") for i in range(len(probs))],
                         *[end(2 * i + 1, math.inf).alias(f"_hi{i}") for i in range(len(probs))])


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    spread: str | None = None, accuracy: int = 2_000) -> DataFrame:
    """Linearly interpolated quantiles of `value` per `keys`.

    Returns keys, q (double), value (double) and n (bigint, non-null values).
    Groups without non-null values return no rows.  `spread` names a column
    that splits large groups, such as a block of time: the values then meet
    their brackets by group and block.  `accuracy` changes the work, not the result.
    """
    keys = list(keys)
    by = keys if spread is None else [*keys, spread]
    values = df.select(*by, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    brackets = _brackets(values, keys, probs, accuracy)
    if spread is not None:
        brackets = values.select(*by).distinct().join(brackets, keys)
    # Saved, its size is known: Spark broadcasts it if it is small and shuffles both sides if not.
    placed = values.join(materialize(brackets), by)
    v = F.col("_v")
    begun = sum((F.col(f"_lo{i}") <= v).cast("int") for i in range(len(probs)))
    ended = sum((F.col(f"_hi{i}") < v).cast("int") for i in range(len(probs)))
    # A slot is one stretch of the value range, wholly inside brackets or wholly outside.
    counts = (placed.select(*keys, (begun + ended).alias("_slot"), F.when(begun > ended, v).alias("_v"))
              .groupBy(*keys, "_slot", "_v").agg(F.count(F.lit(1)).alias("_c"))).checkpoint()

    group_w = Window.partitionBy(*keys)
    totals = counts.groupBy(*keys, "_slot").agg(F.sum("_c").alias("_t")).select(
        *keys, "_slot",
        F.coalesce(F.sum("_t").over(group_w.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_t").over(group_w).alias("_n"),
    )
    slot_w = Window.partitionBy(*keys, "_slot").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_cum", F.sum("_c").over(slot_w)).join(totals, [*keys, "_slot"]).select(
        *keys, "_v", "_n",
        (F.col("_off") + F.col("_cum") - F.col("_c")).alias("_lo"),
        (F.col("_off") + F.col("_cum")).alias("_hi"),
    )
    targets = F.array(*[
        F.struct(F.lit(float(q)).alias("q"),
                 F.floor(F.lit(float(q)) * (F.col("_n") - 1)).alias("r"))
        for q in probs])
    hits = (ranked
            .withColumn("_t", F.explode(targets))
            .select(*keys, "_v", "_n", "_lo", "_hi", F.col("_t.q").alias("q"), F.col("_t.r").alias("r"))
            .where(((F.col("r") >= F.col("_lo")) & (F.col("r") < F.col("_hi")))
                   | ((F.col("r") + 1 >= F.col("_lo")) & (F.col("r") + 1 < F.col("_hi")))))
    # The sketch's error bound keeps target ranks inside brackets; a rank outside would have no value.
    found = F.coalesce("_v", F.raise_error(F.lit("a quantile lies outside the bracket of its sketch")).cast("double"))
    picked = hits.groupBy(*keys, "q").agg(
        F.max("_n").alias("n"),
        F.max(F.when((F.col("r") >= F.col("_lo")) & (F.col("r") < F.col("_hi")), found)).alias("_v0"),
        F.max(F.when((F.col("r") + 1 >= F.col("_lo")) & (F.col("r") + 1 < F.col("_hi")), found)).alias("_v1"),
    )
    pos = F.col("q") * (F.col("n") - 1)
    frac = pos - F.floor(pos)
    return picked.select(
        *keys, "q",
        F.when((frac == 0) | F.col("_v1").isNull(), F.col("_v0"))
         .otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0"))).alias("value"),
        F.col("n").cast("long").alias("n"),
    )


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles from a mergeable sketch (rank error about 1/accuracy).

    Returns keys, q, value and n; each value is an observed value of its group.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    agg = (df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
           .groupBy(*keys)
           .agg(F.percentile_approx("_v", [float(q) for q in probs], accuracy).alias("_qs"),
                F.count(F.lit(1)).alias("n")))
    return agg.select(
        *keys,
        F.posexplode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"),
                                  F.col("_qs").alias("value"))).alias("_i", "_z"),
        "n",
    ).select(*keys, F.col("_z.q").alias("q"), F.col("_z.value").alias("value"), F.col("n").cast("long"))
