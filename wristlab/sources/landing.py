"""The landing area: validating delivered samples and tracking uploaded files.

Delivered wrist samples are validated row by row; invalid rows go to a
quarantine output with the first rule they break, valid rows are
de-duplicated and land in a clean table partitioned by subject.  The upload
listing is merged into a current-files table holding the latest upload of
each path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from wristlab.session import ensure_checkpoint_dir, parts_for, shared_copy, spread
from wristlab.sources import snapshots
from wristlab.sources.samples import typed_samples
from wristlab.sources.tables import SAMPLE_FLOAT_COLUMNS

NS_PER_DAY = 86_400_000_000_000


def validation_rules() -> list[tuple[str, Column]]:
    """Validation rules in the order they are reported: (reason, condition that must hold)."""
    finite = [(c, F.col(c).isNotNull() & ~F.col(c).isin(float("inf"), float("-inf"))) for c in ("x", "y", "z")]
    return [
        ("non_wear not 0 or 1", F.col("non_wear").isin(0, 1)),
        ("weekday outside 1-7", F.col("weekday").between(1, 7)),
        ("quarter outside 1-4", F.col("quarter").between(1, 4)),
        ("time_of_day outside the day", (F.col("time_of_day") >= 0) & (F.col("time_of_day") < NS_PER_DAY)),
        ("anglez outside -90..90", F.col("anglez").between(-90.0, 90.0)),
        *[(f"{c} missing or not finite", cond) for c, cond in finite],
    ]


def with_reason(typed: DataFrame) -> DataFrame:
    """Add `reason`: the first broken rule, NULL for a valid row (a NULL check counts as broken)."""
    reason = None
    for text, ok in validation_rules():
        broken = ~F.coalesce(ok, F.lit(False))
        reason = F.when(broken, F.lit(text)) if reason is None else reason.when(broken, F.lit(text))
    return typed.withColumn("reason", reason)


def split_samples(raw: DataFrame, save_invalid: Callable[[DataFrame], None] | None = None,
                  ranged: bool = False) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): distinct valid rows, and invalid rows with their reason.

    If `save_invalid` is given, it must write the invalid rows it is called with;
    the same pass then counts the valid ones, which otherwise takes a pass of its own.
    With `ranged`, clean rows lie in the ranges that `write_clean` needs;
    without it they are hashed by (id, step), ready for a join.
    """
    checked = with_reason(typed_samples(raw))
    valid, invalid = F.col("reason").isNull(), F.col("reason").isNotNull()
    n_valid = None
    if save_invalid:
        seen = Observation()
        save_invalid(checked.observe(seen, F.count_if(valid).alias("valid")).where(invalid))
        n_valid = seen.get["valid"]
    rows = checked.where(valid).drop("reason")
    parted = _in_ranges(rows, n_rows=n_valid) if ranged else spread(rows, "id", "step", n_rows=n_valid)
    return _once(parted), checked.where(invalid)


def _once(rows: DataFrame) -> DataFrame:
    """The distinct rows, with 0.0 for -0.0, of samples whose copies lie in one part.

    They come sorted by (id, step), so that the join or write after it needs no
    sort of its own; hash tables for `distinct` would take memory besides that sort.
    """
    plain = rows.withColumns({c: F.col(c) + F.lit(0.0) for c in SAMPLE_FLOAT_COLUMNS})
    copies = Window.partitionBy(*rows.columns).orderBy("step")
    return plain.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") == 1).drop("copy")


def _in_ranges(rows: DataFrame, partitions: int | None = None, n_rows: int | None = None) -> DataFrame:
    """`rows` in ranges of (id, step): a large subject is written by several tasks, and each task touches few subject folders."""
    n = partitions or max(parts_for(rows, n_rows), int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.repartitionByRange(n, "id", "step")


def write_clean(clean: DataFrame, path: str, partitions: int | None = None, mode: str = "overwrite",
                ranged: bool = False) -> None:
    """Overwrite the clean table, partitioned by subject, or add to it with `mode` "append".

    Rows that are not `ranged` by `split_samples` are put in ranges here.  These
    are drawn from a copy, so that the rows are cleaned once.
    """
    if ranged:
        clean.write.mode(mode).partitionBy("id").parquet(path)
        return
    with shared_copy(clean) as rows:
        _in_ranges(rows, partitions).write.mode(mode).partitionBy("id").parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder (shared storage on a cluster)."""
    return os.path.join(ensure_checkpoint_dir(spark), "wristlab-output", f"{name}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------- uploaded files

def subject_ids_from_paths(listing: DataFrame) -> DataFrame:
    """Subjects with a recording: the text after the last 'id=' up to the next '/'.

    One row per distinct id text with the number of distinct paths carrying it.
    """
    tail = F.substring_index(F.col("path"), "id=", -1)
    sid = F.substring_index(tail, "/", 1)
    return (listing.where(F.col("path").contains("id="))
            .select(sid.alias("id"), "path")
            .groupBy("id").agg(F.count_distinct("path").alias("n_paths")))


UPLOAD_IDS = "upload_ids"
CURRENT_FILE_COLUMNS = ("path", "file_id", "id", "split", "uploaded_at", "size_bytes", "checksum")


def merge_latest_files(current: DataFrame | None, uploads: DataFrame) -> DataFrame:
    """Merge a batch of uploads into the current-files table.

    Per path the latest upload wins (a NULL time ranks below every time, ties
    go to the larger file_id).  upload_ids lists the uploads seen and n_uploads
    counts them, so merging batches in any split or order, or a batch once
    more, gives the same table.
    """
    batch = uploads.select(*CURRENT_FILE_COLUMNS, F.array("file_id").alias(UPLOAD_IDS))
    both = batch if current is None else current.select(*CURRENT_FILE_COLUMNS, UPLOAD_IDS).unionByName(batch)
    rank = F.struct(F.col("uploaded_at").isNotNull(), F.col("uploaded_at"), F.col("file_id"))
    latest = both.groupBy("path").agg(
        F.max_by(F.struct(*CURRENT_FILE_COLUMNS[1:]), rank).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(UPLOAD_IDS)))).alias(UPLOAD_IDS))
    return latest.select("path", *[F.col(f"r.{c}").alias(c) for c in CURRENT_FILE_COLUMNS[1:]],
                         F.size(UPLOAD_IDS).cast("long").alias("n_uploads"), UPLOAD_IDS)


def upsert_current_files(spark: SparkSession, uploads: DataFrame, table: str) -> DataFrame:
    """Merge `uploads` into the saved table at `table` and publish the result as its new version."""
    return snapshots.publish(merge_latest_files(snapshots.current(spark, table), uploads), table).drop(UPLOAD_IDS)
