"""Whitening of embeddings: components of unit variance without correlation.

Equal vectors are grouped first.  Each distinct vector then enters the covariance
once, weighted by its count, and is whitened once; the rows get their values by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.session import materialize

FREQUENT = 1000   # vectors of at least a thousandth of all rows, so at most a thousand vectors, are joined apart
KEY = ["__key", "__key2"]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _weighted_sums(vectors: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of `terms(x, counts)`, arrays of one length, over all vectors: first in each task, then by position in Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((terms(_matrix(b.column(0)), b.column(1).to_numpy()) for b in batches if b.num_rows), 0)
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    sums = vectors.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("cell")["value"].to_numpy()


def covariance(vectors: DataFrame, mean: np.ndarray, n: int) -> np.ndarray:
    """Covariance of `vectors`, rows of (vector, count), centred before the products."""
    def products(x: np.ndarray, counts: np.ndarray) -> np.ndarray:
        centred = x - mean
        return ((centred * counts[:, None]).T @ centred).ravel()
    return _weighted_sums(vectors, products, "double").reshape(len(mean), -1) / n


def principal_axes(cov: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors in columns; those of value 0 are left out."""
    values, axes = np.linalg.eigh(cov)
    kept = [i for i in reversed(range(len(values))) if values[i] > len(values) * np.finfo(float).eps * values[-1]][:components]
    return values[kept], axes[:, kept] * np.where(axes[np.abs(axes).argmax(0), range(len(axes))] < 0, -1, 1)[kept]


def whiten(rows: DataFrame, vector: str, components: int) -> DataFrame:
    """Add n, deviation, whitened, explained and identity_error to all rows that have a vector of whole numbers.

    whitened: the projections of the centred vector on the first `components`
    axes of the covariance, over the roots of their eigenvalues; fewer if the
    vectors span fewer dimensions.  explained: each axis' share of the variance.
    n: number of vectors.  deviation: the exact sum of squares of n times the
    centred vector, null if it exceeds a long.  identity_error: how far the
    covariance of all whitened vectors is from the identity at most.

    Rows whose vector is null, empty or of another length than most are left
    out.  If all vectors are equal, no axis exists and whitened is empty.
    """
    keys = [F.xxhash64(vector).alias(KEY[0]), F.xxhash64(F.lit(1), vector).alias(KEY[1])]
    rows = rows.where(F.size(vector) > 0)
    vectors = materialize(rows.groupBy(F.col(vector).cast("array<long>").alias("x")).agg(F.count("*").alias("count")))
    lengths = vectors.groupBy(F.size("x").alias("length")).agg(F.sum("count").alias("n"))
    length, n = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0)
    vectors = vectors.where(F.size("x") == length)

    sums = _weighted_sums(vectors, lambda x, counts: counts @ x, "long")
    mean = sums / max(n, 1)
    cov = covariance(vectors, mean, n) if n else np.zeros((0, 0))
    values, axes = principal_axes(cov, components) if n else (np.zeros(0), cov)
    explained = (values / np.trace(cov)).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, length), np.int64)
            white = (x - mean) @ axes / np.sqrt(values)
            fits = ((n * (x - mean)) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-12)
            yield pa.record_batch({
                "x": batch.column(0), "count": batch.column(1), "deviation": pa.array(((n * x - sums) ** 2).sum(1), mask=~fits),
                "whitened": pa.ListArray.from_arrays(np.arange(len(x) + 1) * len(values), white.ravel())})

    white = materialize(vectors.mapInArrow(project, "x array<long>, count long, deviation long, whitened array<double>").select(
        F.xxhash64("x").alias(KEY[0]), F.xxhash64(F.lit(1), "x").alias(KEY[1]), "count", "deviation", "whitened"))
    error = 0.0
    if len(values):
        pairs = white.select("whitened", "count")
        centre = _weighted_sums(pairs, lambda x, counts: counts @ x, "double") / n
        error = float(np.abs(covariance(pairs, centre, n) - np.eye(len(values))).max())

    frequent = F.col("count") * FREQUENT >= n
    often, rest = F.broadcast(white.where(frequent)), white.where(~frequent)
    rows = rows.select("*", *keys)
    found = rows.join(often, KEY).unionByName(rows.join(often, KEY, "left_anti").join(rest, KEY))
    return found.drop(*KEY, "count").withColumns({
        "n": F.lit(n).cast("long"), "explained": F.array(*map(F.lit, explained)).cast("array<double>"),
        "identity_error": F.lit(error)})
