"""Near-duplicate documents by SimHash fingerprints and covering hash tables."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.llm.components import connected_components
from wristlab.llm.words import ascii_words

BITS = 64
ALL = (1 << BITS) - 1


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, each counted as often as it occurs; 0 without a word."""
    words = ascii_words(text)
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - shingle + 1)
    starts, stops = [0, *ends[:n - 1].tolist()], (ends[-n:] - 1).tolist()
    joined, digest = b" ".join(words), partial(xxhash.xxh64_intdigest, seed=42)
    hashes = np.fromiter((digest(joined[a:b]) for a, b in zip(starts, stops)), "<u8", n)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        ones += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                              bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def covering_masks(radius: int, bits: int = BITS) -> list[int]:
    """Masks of which at least one avoids any given `radius` bits.

    Each bit gets a non-zero vector of radius + 1 binary digits; the mask of a
    non-zero vector v holds the bits whose vectors have an odd product with v.
    Any `radius` vectors leave some v orthogonal to all of them, so two words
    that differ in at most `radius` bits agree on the whole of one mask.
    """
    size = (1 << (radius + 1)) - 1
    return [sum(1 << b for b in range(bits) if ((b % size + 1) & v).bit_count() % 2) for v in range(1, size + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def fingerprints(texts: pa.Array, shingle: int = 3) -> pa.Array:
    """The SimHash of every text as a signed number; one text at a time is copied out of the column."""
    return pa.array((_signed(simhash(t.as_py(), shingle)) for t in texts), pa.int64())


def _keyed(prints: DataFrame, masks: list[int]) -> DataFrame:
    """One row per fingerprint and mask: (print, mask, bucket), where the bucket hashes the masked bits."""
    mask = F.explode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask")
    return prints.select("print", mask).withColumn("bucket", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))))


def _split(rows: DataFrame, parts: list[int]) -> DataFrame:
    """Put each row into one narrower bucket per part, which also fixes the part's bits.

    The parts are disjoint, cover all bits and outnumber the bits in which a
    pair may differ, so each pair still shares one of the buckets.
    """
    part = F.explode(F.array(*[F.lit(_signed(p)) for p in parts])).alias("part")
    rows = rows.select("print", "mask", part).select("print", F.col("mask").bitwiseOR(F.col("part")).alias("mask"))
    return rows.withColumn("bucket", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))))


def spanning_links(prints: np.ndarray, radius: int) -> list[dict]:
    """Links from every fingerprint to the first of its component, among those within `radius` bits.

    Each fingerprint is compared with those not reached yet, so a dense group
    costs little more than one pass and gives one link per member.
    """
    left, out = np.unique(prints.astype(np.int64)), []
    while len(left) > 1:
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            near = np.bitwise_count((left ^ queue.pop()).view(np.uint64)) <= radius
            if near.any():
                queue.extend(left[near])
                out.extend({"a": int(x), "b": int(root)} for x in left[near])
                left = left[~near]
    return out


def fingerprint_links(prints: DataFrame, radius: int = 3, bucket_limit: int = 2000) -> DataFrame:
    """Links (a, b) that connect all fingerprints reachable by steps of at most `radius` bits.

    `prints` has distinct longs in column print.  A bucket above
    `bucket_limit` is split twice by further bits, after which at most about
    2^18 fingerprints can share one; no pair within the radius is lost.
    """
    n = radius + 1
    interleaved = [sum(1 << b for b in range(j, BITS, n)) for j in range(n)]
    consecutive = [sum(1 << b for b in range(BITS) if b * n // BITS == j) for j in range(n)]
    rows, done = _keyed(prints, covering_masks(radius)), []
    for parts in (interleaved, consecutive):
        large = rows.groupBy("bucket").count().where(F.col("count") > bucket_limit).select("bucket").checkpoint()
        if large.isEmpty():
            break
        done.append(rows.join(large, "bucket", "left_anti").select("print", "bucket"))
        rows = _split(rows.join(large, "bucket", "left_semi"), parts)
    for more in done:
        rows = rows.select("print", "bucket").union(more)

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def spanned(groups: pd.Series) -> pd.Series:
        return groups.map(lambda g: spanning_links(np.asarray(g), radius))

    groups = rows.groupBy("bucket").agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    return groups.select(F.explode(spanned("prints")).alias("l")).select("l.*")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 3, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Fingerprint every document and group those linked by close fingerprints.

    Returns (id, fingerprint, component_id), one row per input row: the
    fingerprint in 16 hex digits and the smallest id reachable over links of
    at most `radius` differing bits, the row's own included.  Null and empty
    texts have fingerprint zero and link like any other.  Repeated rows give
    repeated results; a null id is never the smallest unless its whole
    component has no id.  Copies share a fingerprint, so links are sought
    between distinct fingerprints only.
    """
    fingerprint = F.arrow_udf(lambda texts: fingerprints(texts, shingle), "long")
    rows = docs.select(F.col(id_column).alias("id"), fingerprint(F.col(text_column)).alias("print")).checkpoint()
    prints = rows.groupBy("print").agg(F.min("id").alias("first")).checkpoint()
    roots = connected_components(fingerprint_links(prints.select("print"), radius))
    members = prints.join(roots.withColumnRenamed("node", "print"), "print", "left")
    members = members.withColumn("root", F.coalesce("root", "print"))
    least = members.groupBy("root").agg(F.min("first").alias("component_id"))
    found = members.join(least, "root").select("print", "component_id")
    return rows.join(found, "print").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group, with all its columns.

    Of several rows with one doc_id a single one stays.  A row without a
    doc_id can't be told from others by it: it stays unless its text repeats.
    """
    groups = near_duplicate_groups(docs, shingle, radius)
    gone = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti")
    own = F.when(F.col("doc_id").isNull(), F.coalesce(F.xxhash64("text"), F.lit(0))).otherwise(0)
    return kept.withColumn("__own", own).dropDuplicates(["doc_id", "__own"]).select(docs.columns)
