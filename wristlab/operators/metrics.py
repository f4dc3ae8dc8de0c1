"""Agreement and classification metrics for ordinal predictions.

Quadratic weighted kappa is computed from per-(truth, prediction) counts in
closed form.  With ranks r (a value's rank among all values seen as truth or
prediction, starting at 0), O the pair counts and E = row total x column
total / n:

    sum w O = sum (rt - rp)^2
    sum w E = sum rt^2 + sum rp^2 - 2 (sum rt)(sum rp) / n

so no grid of class pairs is ever built.  Counts are reduced with partial
aggregation first; the rank table holds one row per distinct label value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wristlab.functions import columns as C


def pair_counts(df: DataFrame, truth: str, pred: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows per (groups..., t, p); rows with a NULL truth or prediction are left out."""
    return (df.where(F.col(truth).isNotNull() & F.col(pred).isNotNull())
            .groupBy(*groups, F.col(truth).cast("long").alias("t"), F.col(pred).cast("long").alias("p"))
            .agg(F.count(F.lit(1)).alias("c")))


def kappa_from_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """groups..., qwk from a (groups..., t, p, c) count table."""
    groups = list(groups)
    values = (counts.select(*groups, F.col("t").alias("v"))
              .unionByName(counts.select(*groups, F.col("p").alias("v"))).distinct())
    order = Window.partitionBy(*groups).orderBy("v") if groups else Window.orderBy("v")
    ranks = values.withColumn("r", (F.dense_rank().over(order) - 1).cast("double"))
    rt = ranks.select(*groups, F.col("v").alias("t"), F.col("r").alias("rt"))
    rp = ranks.select(*groups, F.col("v").alias("p"), F.col("r").alias("rp"))
    ranked = counts.join(rt, [*groups, "t"]).join(rp, [*groups, "p"])
    c = F.col("c").cast("double")
    sums = ranked.groupBy(*groups).agg(
        F.sum(c).alias("n"),
        F.sum(c * F.pow(F.col("rt") - F.col("rp"), 2)).alias("wo"),
        F.sum(c * F.col("rt")).alias("st"), F.sum(c * F.col("rt") * F.col("rt")).alias("stt"),
        F.sum(c * F.col("rp")).alias("sp"), F.sum(c * F.col("rp") * F.col("rp")).alias("spp"))
    we = F.col("stt") + F.col("spp") - 2 * F.col("st") * F.col("sp") / F.col("n")
    return sums.select(*groups, F.when(we != 0, 1 - F.col("wo") / we).alias("qwk"))


def quadratic_kappa(df: DataFrame, truth: str, pred: str, groups: Sequence[str] = ()) -> DataFrame:
    """Quadratic weighted kappa of integer predictions against the truth, per group."""
    return kappa_from_counts(pair_counts(df, truth, pred, groups), groups)


def _class_grid(counts: DataFrame) -> DataFrame:
    """Every (truth, predicted) pair of classes seen on either side.

    The class set is collected into one small array (bounded by the number
    of distinct labels) and exploded twice, so no join is needed.
    """
    classes = counts.select(F.col("t").alias("v")).unionByName(counts.select(F.col("p").alias("v"))) \
        .agg(F.array_sort(F.collect_set("v")).alias("vs"))
    return (classes.select(F.explode("vs").alias("truth"), "vs")
            .select("truth", F.explode("vs").alias("predicted")))


def confusion_matrix(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Counts per (truth, predicted) over the classes seen on either side, zero cells included."""
    counts = pair_counts(df, truth, pred)
    grid = _class_grid(counts)
    cells = counts.select(F.col("t").alias("truth"), F.col("p").alias("predicted"), "c")
    return grid.join(cells, ["truth", "predicted"], "left").select(
        F.col("truth").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("c", F.lit(0)).cast("long").alias("n"))


def class_totals(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Per class seen on either side: true positives, true count and predicted count."""
    counts = pair_counts(df, truth, pred)
    t = counts.groupBy(F.col("t").alias("cls")).agg(
        F.sum("c").alias("true_n"), F.sum(F.when(F.col("t") == F.col("p"), F.col("c"))).alias("tp"))
    p = counts.groupBy(F.col("p").alias("cls")).agg(F.sum("c").alias("pred_n"))
    return t.join(p, "cls", "full").select(
        "cls",
        F.coalesce("tp", F.lit(0)).cast("double").alias("tp"),
        F.coalesce("true_n", F.lit(0)).cast("double").alias("true_n"),
        F.coalesce("pred_n", F.lit(0)).cast("double").alias("pred_n"))


def weighted_f1(df: DataFrame, truth: str, pred: str) -> DataFrame:
    """Support-weighted mean of per-class F1 = 2 TP / (true count + predicted count)."""
    tot = class_totals(df, truth, pred)
    f1 = F.when(F.col("true_n") + F.col("pred_n") > 0,
                2 * F.col("tp") / (F.col("true_n") + F.col("pred_n"))).otherwise(F.lit(0.0))
    return tot.agg((F.sum(F.col("true_n") * f1) / F.sum("true_n")).alias("weighted_f1"))


def classification_report(df: DataFrame, truth: str, pred: str,
                          names: Sequence[str] = C.CLASS_NAMES) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages.

    Undefined ratios are 0.  Class values 0..len(names)-1 are labelled by
    name, any other value by its number.
    """
    tot = class_totals(df, truth, pred)
    prec = F.when(F.col("pred_n") > 0, F.col("tp") / F.col("pred_n")).otherwise(F.lit(0.0))
    rec = F.when(F.col("true_n") > 0, F.col("tp") / F.col("true_n")).otherwise(F.lit(0.0))
    per = tot.select("cls", prec.alias("precision"), rec.alias("recall"), "true_n", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(F.lit(0.0)))
    label = F.col("cls").cast("string")
    for i, name in enumerate(names):
        label = F.when(F.col("cls") == i, F.lit(name)).otherwise(label)
    classes = per.select(label.alias("label"), "precision", "recall", "f1",
                         F.col("true_n").cast("long").alias("support"))
    n = F.sum("true_n")
    summary = per.agg(
        n.alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("true_n")) / n).alias("wp"),
        (F.sum(F.col("recall") * F.col("true_n")) / n).alias("wr"),
        (F.sum(F.col("f1") * F.col("true_n")) / n).alias("wf"))
    def summary_row(label, precision, recall, f1):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1.alias("f1"),
                        F.col("n").cast("long").alias("support"))
    none = F.lit(None)
    rows = summary.select(F.explode(F.array(
        summary_row("accuracy", none, none, F.col("correct") / F.col("n")),
        summary_row("macro avg", F.col("mp"), F.col("mr"), F.col("mf")),
        summary_row("weighted avg", F.col("wp"), F.col("wr"), F.col("wf")),
    )).alias("r")).select("r.*")
    return classes.unionByName(rows)


def fold_kappas(df: DataFrame, truth: str, pred: str, fold: str, folds: int) -> DataFrame:
    """Training and validation kappa per fold, plus their means (fold NULL).

    Fold f's validation rows are its own; its training rows are all others.
    Each fold is reduced to pair counts once, and the counts (not the rows)
    are copied to the other folds to form the training side.
    """
    counts = pair_counts(df, truth, pred, [fold]).withColumnRenamed(fold, "_g")
    valid = counts.select(F.col("_g").cast("int").alias("fold"), F.lit("validation").alias("role"), "t", "p", "c")
    others = F.filter(F.sequence(F.lit(0), F.lit(folds - 1)), lambda f: f != F.col("_g"))
    train = (counts.select(F.explode(others).alias("fold"), "t", "p", "c")
             .groupBy("fold", "t", "p").agg(F.sum("c").alias("c"))
             .select(F.col("fold").cast("int"), F.lit("train").alias("role"), "t", "p", "c"))
    per_fold = kappa_from_counts(valid.unionByName(train), ["fold", "role"])
    means = per_fold.groupBy("role").agg(F.avg("qwk").alias("qwk")).select(
        F.lit(None).cast("int").alias("fold"), "role", "qwk")
    return per_fold.select("fold", "role", "qwk").unionByName(means)


def agreement(kappas: DataFrame, kappa: str = "qwk") -> DataFrame:
    """Add the verbal agreement band of each kappa value."""
    return kappas.withColumn("band", C.agreement_band(kappa))
