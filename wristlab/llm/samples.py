"""Bounded training samples that don't depend on how rows are dealt to tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(id_column: str, buckets: int) -> Column:
    """A fixed bucket 0 .. buckets - 1 for each id, from the CRC-32 of its text; that of an empty text for null."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit(""))) % buckets


def about(rows: DataFrame, group: str, limit: int) -> DataFrame:
    """About `limit` rows of each group, or all if it has fewer, picked by a hash of the row.

    `group` is a column of few distinct values.  Rows are picked where they
    lie, so a large group is never gathered.
    """
    sizes = {r[group]: r["count"] for r in rows.groupBy(group).count().collect()}
    if not sizes:
        return rows
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() if k is not None for x in (k, limit / n)]) \
        if set(sizes) - {None} else F.create_map()
    drawn = F.pmod(F.xxhash64(*[c for c in rows.columns if c != group], F.lit(7)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(F.col(group).isNotNull() & (drawn < F.element_at(share, F.col(group))))
