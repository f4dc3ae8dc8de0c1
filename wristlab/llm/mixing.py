"""Mixing sources of documents to target weights by Pareto order sampling.

A source's target says how many of its words a mix takes, repeats counted.  Every
document has an expected number of copies.  Its whole part is certain; the rest
is an inclusion probability.  Documents are ranked by the odds of a random
number over their inclusion odds, and each source takes them in that order
until its target is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wristlab.llm.ordering import numbered
from wristlab.session import ensure_checkpoint_dir

MAX_COPIES = 3
PARTS = 64            # parts of a source, so that none is joined or summed in one task
STEPS = 1 << 16       # steps of the ranking over which running sums are started


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _with_group_values(rows: DataFrame, per_group: DataFrame) -> DataFrame:
    """Add the columns of `per_group`, one row per `group`, to all rows, which are joined in parts of a group."""
    parts = per_group.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.join(parts, ["group", "part"])


def fill_levels(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """The `level` per group at which the amounts least(cap, level * weight) add up to the group's `budget`.

    What a capped row leaves over is shared among the others by weight, until
    no row is above its cap.  The level is infinite where the caps add up to no
    more than the budget.
    """
    levels = budgets.withColumn("level", F.lit(0.0))
    while True:
        open_ = F.col("level") * F.col("weight") < F.col("cap")
        sums = _with_group_values(rows, levels.select("group", "level")).groupBy("group").agg(
            F.sum(F.when(open_, F.col("weight")).otherwise(0.0)).alias("open"),
            F.sum(F.when(open_, 0.0).otherwise(F.col("cap"))).alias("capped"))
        filled = F.when(F.col("open") > 0, (F.col("budget") - F.col("capped")) / F.col("open")).otherwise(float("inf"))
        after = levels.join(sums, "group").select(
            "group", "budget", F.col("level").alias("last"), F.greatest("level", filled).alias("level")).checkpoint()
        levels = after.drop("last")
        if after.where(F.col("level") > F.col("last") * (1 + 1e-12)).isEmpty():
            return levels


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take of each source: (group, source_size, target).

    `sizes` has the columns group and size.  Sources in ascending order of
    `group` weigh `weights`, repeated as often as needed, and share the size of
    all.  A target ends at `max_copies` times its source; the others share the rest.
    """
    sources = numbered(sizes.groupBy("group").agg(F.sum("size").alias("source_size")), "place", F.col("group"))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") % len(weights)).cast("int"))
    rows = sources.select("group", "source_size", weight.alias("weight"), (F.col("source_size") * float(max_copies)).alias("cap"))
    rows = rows.checkpoint()
    one = rows.withColumn("group", F.lit("")).withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int"))
    level = fill_levels(one, one.groupBy("group").agg(F.sum("source_size").cast("double").alias("budget"))).first()
    shared = F.lit(level["level"] if level else 0.0) * F.col("weight")
    return rows.select("group", "source_size", F.when(F.col("cap") > 0, F.least("cap", shared)).otherwise(0.0).alias("target"))


def _draw(rows: DataFrame, tolerance: float) -> DataFrame:
    """Add a copy of the documents that come first in their group's ranking and fit into what its target still lacks.

    A document whose size exceeds the gap is passed over, one drawn before too.
    Running sums start anew at every step of the ranking, from the sum of the steps before.
    """
    gaps = rows.groupBy("group").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"),
                                     F.first("target").alias("goal"))
    gaps = gaps.select("group", F.when(F.col("gap") > tolerance * F.col("goal"), F.col("gap")).otherwise(0.0).alias("gap"))
    fits = (F.col("rank") < 1) & (F.col("size") > 0) & (F.col("size") <= F.col("gap"))
    rows = _with_group_values(rows, gaps).withColumn("words", F.when(fits, F.col("size")).otherwise(0))
    rows = rows.withColumn("step", F.floor(F.col("rank") * STEPS).cast("int"))
    before = Window.partitionBy("group").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("group", "step").agg(F.sum("words").alias("sum")).select(
        "group", "step", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("group", "step").orderBy("rank", "key").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (F.col("words") > 0) & (F.col("start") + F.col("running") <= F.col("gap"))
    return (rows.withColumn("running", F.sum("words").over(inside)).join(starts, ["group", "step"])
            .withColumn("drawn", drawn)
            .withColumn("copies", F.col("copies") + F.col("drawn").cast("int"))
            .withColumn("rank", F.when(F.col("drawn"), 1.0).otherwise(F.col("rank")))
            .drop("gap", "words", "step", "running", "start"))


def mix_sources(docs: DataFrame, source: str, size: str, key: str, preference: Column | None = None,
                max_copies: int = MAX_COPIES, seed: int = 1, tolerance: float = 0.001) -> DataFrame:
    """Every document with its source_size, its source's target and the copies that the mix takes of it.

    Expected copies are in proportion to `preference` (by default equal) within
    a source, up to `max_copies`.  The drawing depends on nothing but `seed` and
    the columns named.  A source that misses its target by more than `tolerance`
    goes through its ranking again with the documents that still fit.
    Documents without a source form one, which comes last; null or
    empty texts have size 0 and don't count towards a target.  A repeated row is a document each time.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = docs.columns
    group = F.when(F.col(source).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source).cast("string")))
    drawn_by = F.xxhash64(F.col(key), F.lit(seed))
    rows = docs.select(F.struct(*columns).alias("row"), group.alias("group"), F.col(key).alias("key"), F.col(size).alias("size"),
                       (F.lit(1.0) if preference is None else preference).alias("preference"),
                       F.pmod(drawn_by, F.lit(PARTS)).cast("int").alias("part"),
                       ((F.pmod(F.shiftright(drawn_by, 8), F.lit(1 << 52)) + 0.5) / float(1 << 52)).alias("random")).checkpoint()
    targets = source_targets(rows, max_copies=max_copies).checkpoint()

    weighted = rows.select("group", "part", (F.col("size") * F.col("preference")).alias("weight"),
                           (F.col("size") * float(max_copies)).alias("cap"))
    levels = fill_levels(weighted, targets.select("group", F.col("target").alias("budget"))).select("group", "level")
    expected = F.least(F.lit(float(max_copies)), F.col("level") * F.col("preference"))
    chance = F.col("expected") - F.col("copies")
    odds = F.col("random") / (1 - F.col("random")) * (1 - F.col("chance"))
    rows = (_with_group_values(rows, targets.join(levels, "group")).withColumn("expected", expected)
            .withColumn("copies", F.floor("expected")).withColumn("chance", chance)
            # odds over inclusion odds, q, as q / (1 + q), which keeps the order and lies between 0 and 1
            .withColumn("rank", F.when(F.col("copies") == max_copies, 1.0).otherwise(odds / (odds + F.col("chance"))))
            .drop("level", "expected", "chance", "random", "preference").checkpoint())
    while True:
        rows = _draw(rows.drop("drawn"), tolerance).checkpoint()
        if rows.where("drawn").isEmpty():
            return rows.select("row.*", "source_size", "target", F.col("copies").cast("int").alias("copies"))
