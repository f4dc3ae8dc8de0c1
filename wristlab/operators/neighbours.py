"""Nearest-neighbour imputation of missing numeric values.

Each missing cell of a row is filled with the mean of that column over the
`k` nearest donor rows that have it.  Distance is Euclidean over the
coordinates both rows have, scaled up by (all columns / shared columns) so
that rows sharing few coordinates are not favoured; rows sharing none are
never neighbours.  A cell whose row shares no coordinate with any donor
holding the column falls back to the donor mean of that column.

The search is exact.  Missing coordinates make the distance non-metric, so no
index can prune donors safely; instead the work is tiled like a blocked
matrix product.  Queries and donors are dealt into tiles of at most
`tile_rows` rows, every (query tile, donor tile) pair meets in one cogroup
task, and that task computes the tile's distances with numpy matrix products
and emits only its `k` best candidates per missing cell.  Memory per task is
bounded by the tile size whatever the table size or key skew, and the rows
that leave a task are bounded by `k` per cell, never by the number of pairs.
A windowed merge then keeps the overall `k` best per cell.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wristlab.functions.columns import nan_to_null
from wristlab.operators.profiling import to_long
from wristlab.session import materialize

NEIGHBOURS = 5
TILE_ROWS = 2048

_CANDIDATES = "_row long, _col int, _dist double, _donor long, _value double"


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    if len(vectors) == 0:
        return np.empty((0, width))
    return np.array([np.asarray(v, dtype=float) for v in vectors], dtype=float).reshape(len(vectors), width)


def _smallest(sub: np.ndarray, take: int) -> np.ndarray:
    """Column positions of the `take` smallest values of each row, in order.

    Equal values keep their column order, as a stable sort would, but only
    rows with a tie across the cut are fully sorted; the rest use a linear
    partial selection.
    """
    if take >= sub.shape[1]:
        return np.argsort(sub, axis=1, kind="stable")
    part = np.argpartition(sub, take - 1, axis=1)[:, :take]
    vals = np.take_along_axis(sub, part, axis=1)
    best = np.take_along_axis(part, np.lexsort((part, vals), axis=1), axis=1)
    cut = np.take_along_axis(sub, best[:, -1:], axis=1)
    tied = np.flatnonzero(np.isfinite(cut[:, 0]) & ((sub <= cut).sum(axis=1) > take))
    if len(tied):
        best[tied] = np.argsort(sub[tied], axis=1, kind="stable")[:, :take]
    return best


def tile_candidates(queries: pd.DataFrame, donors: pd.DataFrame, width: int, k: int) -> pd.DataFrame:
    """The `k` nearest donors in one tile for every missing cell of every query.

    `queries` holds `_row` and `_vec`, `donors` holds `_donor` and `_vec`;
    vectors carry NaN for missing values.  Ties in distance go to the donor
    with the smaller key.
    """
    empty = pd.DataFrame({"_row": pd.Series([], dtype="int64"), "_col": pd.Series([], dtype="int32"),
                          "_dist": pd.Series([], dtype="float64"), "_donor": pd.Series([], dtype="int64"),
                          "_value": pd.Series([], dtype="float64")})
    if queries.empty or donors.empty:
        return empty
    donors = donors.sort_values("_donor", kind="stable")
    q, d = _matrix(queries["_vec"], width), _matrix(donors["_vec"], width)
    qm, dm = ~np.isnan(q), ~np.isnan(d)
    q0, d0 = np.where(qm, q, 0.0), np.where(dm, d, 0.0)
    qmf, dmf = qm.astype(float), dm.astype(float)
    shared = qmf @ dmf.T
    squared = (q0 * q0) @ dmf.T - 2.0 * (q0 @ d0.T) + qmf @ (d0 * d0).T
    with np.errstate(divide="ignore", invalid="ignore"):
        dist = np.sqrt(np.maximum(squared, 0.0) * (width / shared))
    dist[shared == 0] = np.inf

    row_keys, donor_keys = queries["_row"].to_numpy(), donors["_donor"].to_numpy()
    parts = []
    for j in np.flatnonzero((~qm).any(axis=0)):
        receivers, holders = np.flatnonzero(~qm[:, j]), np.flatnonzero(dm[:, j])
        if len(receivers) == 0 or len(holders) == 0:
            continue
        sub = dist[np.ix_(receivers, holders)]
        take = min(k, len(holders))
        best = _smallest(sub, take)
        best_dist = np.take_along_axis(sub, best, axis=1)
        keep = np.isfinite(best_dist)
        if not keep.any():
            continue
        rec = np.broadcast_to(receivers[:, None], best.shape)[keep]
        don = holders[best[keep]]
        parts.append(pd.DataFrame({
            "_row": row_keys[rec].astype("int64"),
            "_col": np.full(len(rec), j, dtype="int32"),
            "_dist": best_dist[keep],
            "_donor": donor_keys[don].astype("int64"),
            "_value": d[don, j],
        }))
    return pd.concat(parts, ignore_index=True) if parts else empty


def knn_impute(rows: DataFrame, donors: DataFrame, columns: Sequence[str], k: int = NEIGHBOURS,
               tile_rows: int = TILE_ROWS, ids: Sequence[str] = ("id",)) -> DataFrame:
    """Every row of `rows` in long form (ids..., column, value), gaps filled from `donors`.

    Present values pass through unchanged.  Rows with repeated ids are kept
    apart: each row gets its own key, fixed by writing the keyed copy once.
    """
    columns, ids = list(columns), list(ids)
    width = len(columns)
    vec = F.array(*[F.col(c) for c in columns])
    numbers = [nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]

    keyed = materialize(rows.select(*ids, *numbers).withColumn("_row", F.monotonically_increasing_id()))
    pool = materialize(
        donors.select(*numbers).select(vec.alias("_vec"))
        .where(F.exists("_vec", lambda x: x.isNotNull()))
        .withColumn("_donor", F.monotonically_increasing_id()))
    queries = keyed.select("_row", vec.alias("_vec")).where(F.exists("_vec", lambda x: x.isNull()))

    query_tiles = max(1, math.ceil(queries.count() / tile_rows))
    donor_tiles = max(1, math.ceil(pool.count() / tile_rows))

    # Each query visits every donor tile and each donor every query tile, so
    # one (query tile, donor tile) group holds at most tile_rows of each.
    q = (queries.withColumn("_qt", F.pmod(F.xxhash64("_row"), F.lit(query_tiles)))
         .withColumn("_dt", F.explode(F.sequence(F.lit(0), F.lit(donor_tiles - 1)).cast("array<long>"))))
    d = (pool.withColumn("_dt", F.pmod(F.xxhash64("_donor"), F.lit(donor_tiles)))
         .withColumn("_qt", F.explode(F.sequence(F.lit(0), F.lit(query_tiles - 1)).cast("array<long>"))))

    def per_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return tile_candidates(left, right, width, k)

    candidates = (q.select("_qt", "_dt", "_row", "_vec").groupBy("_qt", "_dt")
                  .cogroup(d.select("_qt", "_dt", "_donor", "_vec").groupBy("_qt", "_dt"))
                  .applyInPandas(per_tile, _CANDIDATES))

    nearest = Window.partitionBy("_row", "_col").orderBy("_dist", "_donor")
    names = F.array(*[F.lit(c) for c in columns])
    filled = (candidates.withColumn("_rank", F.row_number().over(nearest))
              .where(F.col("_rank") <= k)
              .groupBy("_row", "_col").agg(F.avg("_value").alias("_knn"))
              .select("_row", F.element_at(names, F.col("_col") + 1).alias("column"), "_knn"))

    means = to_long(pool.select(*[F.col("_vec")[i].alias(c) for i, c in enumerate(columns)])
                    .withColumn("_none", F.lit(0)), columns, ids=("_none",)) \
        .groupBy("column").agg(F.avg("value").alias("_mean"))

    long = to_long(keyed, columns, ids=(*ids, "_row"))
    return (long.join(filled, ["_row", "column"], "left")
            .join(F.broadcast(means), "column", "left")
            .select(*ids, "column", F.coalesce("value", "_knn", "_mean").alias("value")))
