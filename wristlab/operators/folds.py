"""Class-stratified fold assignment.

Rows of each class are ordered by a seeded hash of their id and dealt to
folds in turn, so fold sizes within a class differ by at most one and the
same seed gives the same folds.  The rank inside a class uses the chunked
`with_position`, so a large class never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.operators.sequence import with_position

HASH_CHUNK = 1 << 44


def stratified_folds(rows: DataFrame, label: str, k: int = 5, seed: int = 10, key: str = "id") -> DataFrame:
    """Add `fold` in 0..k-1 to labelled rows, balanced within each class."""
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = with_position(hashed, key=label, order="_h", out="_rank", chunk_steps=HASH_CHUNK,
                           tiebreak=[key])
    return ranked.select(*rows.columns, F.pmod(F.col("_rank"), F.lit(k)).cast("int").alias("fold"))
