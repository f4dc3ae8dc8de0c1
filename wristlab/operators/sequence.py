"""Order-dependent work per subject without putting a subject in one task.

A window partitioned by subject alone sends a whole recording to one task;
one long-term wearer can hold a large share of all rows.  These operators
split each subject into bounded chunks instead:

* `with_position` numbers a subject's rows 0, 1, 2, ... in step order.  Rows
  are grouped by (id, step chunk); since (id, step) identifies a row, a chunk
  holds at most `chunk_steps` rows.  Chunk row counts are aggregated, turned
  into running offsets over the (small) per-chunk table and added to a
  row number inside the chunk.
* `with_key_values` adds per-subject values, such as thresholds, to a subject's
  rows chunk by chunk.
* `with_chunk_history` hands each chunk the row count and the last few rows of
  the chunks before it, so that values which look back over a fixed number of
  rows (lags, trailing means) can be completed at the beginning of a chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wristlab.session import materialize

DEFAULT_CHUNK_STEPS = 1 << 20


def with_position(df: DataFrame, key: str = "id", order: str = "step", out: str = "pos",
                  chunk_steps: int = DEFAULT_CHUNK_STEPS, tiebreak: Sequence[str] = (),
                  per_key: DataFrame | None = None) -> DataFrame:
    """Add `out` = 0-based rank of each row within `key` by (`order`, *`tiebreak`).

    `order` is an integer column; a chunk covers `chunk_steps` consecutive
    values of it, so it is bounded when (`key`, `order`) is unique.  The
    columns of `per_key`, which has at most one row per key, are added too.
    """
    chunked = df.withColumn("_sc", F.floor(F.col(order) / F.lit(chunk_steps)))
    local = chunked.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, "_sc").orderBy(order, *tiebreak)))
    counts = chunked.groupBy(key, "_sc").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(F.sum("_cnt").over(
            Window.partitionBy(key).orderBy("_sc").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)),
    ).drop("_cnt")
    if per_key is not None:
        offsets = offsets.join(per_key, key, "left")
    return (local.join(offsets, [key, "_sc"])
            .withColumn(out, (F.col("_off") + F.col("_rn") - 1).cast("long"))
            .drop("_sc", "_rn", "_off"))


def with_key_values(df: DataFrame, per_key: DataFrame, key: str = "id", chunk: str = "chunk") -> DataFrame:
    """Add the columns of `per_key`, which has at most one row per key, to all rows.

    The values are first copied to the key's chunks, so that the rows are
    joined, and read by later groupings, in chunks and never by key alone.
    The copies are saved, so their size is known: Spark broadcasts them if
    they are small and shuffles the rows by chunk if not.
    """
    return df.join(materialize(df.select(key, chunk).distinct().join(per_key, key, "left")), [key, chunk])


def with_chunk_history(rows: DataFrame, history: Sequence[str], lookback: int, key: str = "id", chunk: str = "chunk",
                       row: str = "chunk_row", at_end: str = "chunk_end", per_key: DataFrame | None = None) -> DataFrame:
    """Add what came before a row's chunk: `rows_before` and `last_before`.

    `rows_before` counts the key's rows in earlier chunks.  `last_before` holds
    the `history` columns of the last `lookback` of them as structs, the nearest first.
    Both are saved with one row per chunk, see `with_key_values`.  `row` numbers the rows of a chunk from 0, and `at_end` marks its last
    `lookback` rows, from which alone each chunk is summed up.  The columns of
    `per_key`, which has at most one row per key, are added too.
    """
    ends = rows.where(F.col(at_end)).groupBy(key, chunk).agg(
        (F.max(row) + 1).alias("_rows"), F.sort_array(F.collect_list(F.struct(row, *history))).alias("_last"))
    order = Window.partitionBy(key).orderBy(chunk)
    chunks = ends.select(
        key, chunk,
        F.coalesce(F.sum("_rows").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("rows_before"),
        # every chunk has a row, so `lookback` chunks hold enough of them
        F.slice(F.reverse(F.flatten(F.collect_list("_last").over(order.rowsBetween(-lookback, -1)))), 1, lookback).alias("last_before"))
    if per_key is not None:
        chunks = chunks.join(per_key, key, "left")
    return rows.join(materialize(chunks), [key, chunk])
