"""From continuous scores to ordinal classes: blending, rounding, cut search.

`cut_search` scores every strictly increasing set of cuts drawn from a grid
by quadratic weighted kappa.  The scored rows are reduced once to counts per
(truth, grid bucket), where a row's bucket is the number of grid points at or
below its score.  For cut i the rows at or above it are those with bucket
> i, so the confusion matrix of any cut set follows from cumulative counts.
The work per candidate is fixed by the grid and the number of classes, not by
the data size, and candidates are spread over tasks like any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wristlab.functions import columns as C

# The ensemble's model weights, in model order.
ENSEMBLE_WEIGHTS = (2.0, 1.0, 3.0)

# Cut grid of the threshold search: 0, 0.05, ..., 3.
GRID_STEP, GRID_MAX = 0.05, 3.0

# Candidate cuts of the objective report.
OBJECTIVE_VALUES = (0.5, 1.0, 1.5, 2.0, 2.5)


def weighted_blend(columns: Sequence[str], weights: Sequence[float] = ENSEMBLE_WEIGHTS) -> Column:
    """sum(w * score) / sum(w), skipping zero weights."""
    used = [(c, float(w)) for c, w in zip(columns, weights) if w != 0]
    total = sum(w for _, w in used)
    expr = None
    for c, w in used:
        term = F.lit(w) * F.col(c).cast("double")
        expr = term if expr is None else expr + term
    return expr / F.lit(total)


def uniform_grid(step: float = GRID_STEP, top: float = GRID_MAX) -> list[float]:
    """0, step, ..., top as the nearest doubles to those decimals."""
    n = round(top / step)
    inv = round(1 / step)
    return [i / inv for i in range(n + 1)]


def _sum(arr: Column, zero: Column) -> Column:
    return F.aggregate(arr, zero, lambda acc, x: acc + x)


def _dot(a: Column, b: Column) -> Column:
    return _sum(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0))


def cut_search(df: DataFrame, truth: str, score: str, grid: Sequence[float], n_cuts: int = 3) -> DataFrame:
    """Kappa of every strictly increasing `n_cuts`-subset of `grid` used as cuts.

    Returns t1..tk and qwk.  Rows with a NULL truth or score are left out.
    The distinct truth labels and their counts (one small row per class)
    are the only values brought to the driver; they turn the kappa of a
    candidate into plain arithmetic over a few columns.
    """
    grid = [float(g) for g in grid]
    G = len(grid)
    spark = df.sparkSession
    grid_arr = F.array(*[F.lit(g) for g in grid])
    rows = df.where(F.col(truth).isNotNull() & F.col(score).isNotNull()).select(
        F.col(truth).cast("long").alias("t"),
        F.size(F.filter(grid_arr, lambda g: g <= F.col(score).cast("double"))).alias("j"))
    cells = rows.groupBy("t", "j").agg(F.count(F.lit(1)).alias("c")).cache()
    totals = {r["t"]: r["c"] for r in cells.groupBy("t").agg(F.sum("c").alias("c")).collect()}
    labels = sorted(totals)
    if not labels:
        return spark.createDataFrame([], ", ".join(f"t{k} double" for k in range(1, n_cuts + 1)) + ", qwk double")
    # Rows of class t at or above grid point i: cells with bucket j > i, one column per label.
    above = (cells.where(F.col("j") > 0)
             .select("t", "c", F.explode(F.sequence(F.lit(0), F.col("j") - 1)).alias("i")))
    cum = (spark.range(G).select(F.col("id").cast("int").alias("i"))
           .join(above.groupBy("i").pivot("t", labels).agg(F.sum("c")), "i", "left")
           .select("i", *[F.coalesce(F.col(str(v)), F.lit(0)).cast("double").alias(f"c{j}")
                          for j, v in enumerate(labels)]))
    idx = spark.range(1).select(F.explode(F.sequence(F.lit(0), F.lit(G - 1))).alias("i1"))
    for k in range(2, n_cuts + 1):
        prev = F.col(f"i{k - 1}")
        idx = idx.where(prev < G - 1).select("*", F.explode(F.sequence(prev + 1, F.lit(G - 1))).alias(f"i{k}"))
    # The candidates come from one generator row; spread them over the cluster.
    cand = idx.repartition(spark.sparkContext.defaultParallelism)
    for k in range(1, n_cuts + 1):
        part = cum.select(F.col("i").alias(f"i{k}"), *[F.col(f"c{j}").alias(f"g{k}_{j}")
                                                       for j in range(len(labels))])
        cand = cand.join(F.broadcast(part), f"i{k}")
    cuts = [F.element_at(grid_arr, F.col(f"i{k}") + 1).alias(f"t{k}") for k in range(1, n_cuts + 1)]
    return cand.select(*cuts, _kappa_of_cuts(labels, [float(totals[v]) for v in labels], n_cuts).alias("qwk"))


def _kappa_of_cuts(labels: Sequence[int], tot: Sequence[float], n_cuts: int) -> Column:
    """Kappa of one candidate from columns g{k}_{j} (rows of label j at or above cut k).

    Ranks follow the values seen as truth or prediction: a predicted class
    that is no truth label shifts the ranks above it only when it is used.
    """
    classes = n_cuts + 1
    L = range(len(labels))
    g = [[F.col(f"g{k}_{j}") for j in L] for k in range(1, n_cuts + 1)]
    m = [[F.lit(tot[j]) - g[0][j] for j in L]]
    m += [[g[k][j] - g[k + 1][j] for j in L] for k in range(n_cuts - 1)]
    m += [[g[-1][j] for j in L]]
    P = [sum(m[k][1:], m[k][0]) for k in range(classes)]
    extra = [k for k in range(classes) if k not in labels]

    def rank(x: int) -> Column:
        base = float(sum(1 for u in labels if u < x))
        used = [F.when(P[k] > 0, 1.0).otherwise(0.0) for k in extra if k < x]
        return sum(used, F.lit(base))
    r_truth = [rank(v) for v in labels]
    r_class = [rank(k) for k in range(classes)]
    n = float(sum(tot))
    st = sum(tot[j] * r_truth[j] for j in L)
    stt = sum(tot[j] * r_truth[j] * r_truth[j] for j in L)
    sp = sum(P[k] * r_class[k] for k in range(classes))
    spp = sum(P[k] * r_class[k] * r_class[k] for k in range(classes))
    stp = sum(r_class[k] * sum(m[k][j] * r_truth[j] for j in L) for k in range(classes))
    wo = stt + spp - 2 * stp
    we = stt + spp - 2 * st * sp / F.lit(n)
    return F.when(we != 0, 1 - wo / we)


def best_cuts(search: DataFrame, n_cuts: int = 3) -> DataFrame:
    """The cut set with the highest kappa, ties to the smallest cuts in order."""
    ts = [f"t{k}" for k in range(1, n_cuts + 1)]
    return search.where(F.col("qwk").isNotNull()).agg(
        F.max_by(F.struct(*ts, "qwk"), F.struct("qwk", *[-F.col(t) for t in ts])).alias("b")
    ).select("b.*")


def classes_with_cuts(score: str | Column, cuts: DataFrame, n_cuts: int = 3) -> Column:
    """Class of each score under the cuts held by a one-row DataFrame (scalar subqueries)."""
    return C.class_from_cuts(score, [cuts.select(f"t{k}").scalar() for k in range(1, n_cuts + 1)])
