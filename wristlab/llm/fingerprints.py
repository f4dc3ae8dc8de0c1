"""Document fingerprints: the smallest hashes of a text's word shingles.

A fingerprint is an array of at most k distinct hashes in ascending order.
Fingerprints of parts merge into that of the whole, and two of them estimate
how much the shingle sets share.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

K = 128


def fingerprint(text: Column, k: int = K, shingle: int = 5) -> Column:
    """The `k` smallest distinct hashes of the text's lower-cased word shingles.

    A text of fewer words than `shingle` counts as one shingle; null and
    texts without a word have the empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def of_shingles(h: Column) -> Column:
        return F.when(F.size(h) < shingle, F.transform(F.slice(h, 1, 1), lambda _: F.xxhash64(h))).otherwise(
            F.transform(F.slice(h, 1, F.greatest(F.size(h) - (shingle - 1), F.lit(0))),
                        lambda x, i: F.xxhash64(x, *[F.get(h, i + j) for j in range(1, shingle)])))

    # the one-element array names the word hashes, so that they are computed once
    shingles = F.flatten(F.transform(F.array(hashes), of_shingles))
    return F.slice(F.array_sort(F.array_distinct(shingles)), 1, k)


def merge(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together (shingles across the seam aside)."""
    return F.slice(F.array_sort(F.array_union(a, b)), 1, k)


def _shared(a: Column, b: Column, k: int) -> tuple[Column, Column]:
    both = merge(a, b, k)
    return F.size(F.array_intersect(both, F.array_intersect(a, b))), F.size(both)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of all shingles of either text that both have; 1 for two empty texts."""
    shared, total = _shared(a, b, k)
    return F.when(total == 0, 1.0).otherwise(shared / total)


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles, exact below `k`."""
    share = (F.element_at(a, k).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / share)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """The hashes in hex, 16 digits each."""
    return F.lower(F.concat_ws("", F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0"))))
