"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them.

    With `both_ways` only larger neighbours move (large star); otherwise each
    node sees its smaller neighbours alone (small star).  The smallest
    neighbour is an aggregate joined back, so a node with very many links is
    never gathered in one place.
    """
    if both_ways:
        near = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(least, "a")
    if both_ways:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                               F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        moved = moved.select("l.*")
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    Takes links (a, b) and returns (node, root), one row per node that has a
    link to another node.  Large-star and small-star steps alternate until the
    links no longer change; each step is checkpointed, so a lost executor
    never replays earlier steps.
    """
    links = links.where("a != b").select("a", "b").distinct().checkpoint()
    before = None
    while True:
        links = _stars(_stars(links, True), False).checkpoint()
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
