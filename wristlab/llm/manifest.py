"""Merkle manifest of a table: one digest per row, a hash tree per group and one root over the groups.

Two consecutive nodes become the SHA-256 of their digests (as hex text), a lone last
node that of its own digest, until one node remains.  A changed, missing or
additional row changes the root, and a row's proof shows that the row belongs to
the tree without reading any other.

Rows find their places in the tree by rank queries instead of a sort.  The ids of
a group form a bitmap, kept as its non-empty 64-bit words, and a directory of
counts says how many rows lie before each word; the bits below a row's own do the
rest.  Nodes are then gathered by place into slot arrays of bounded length, each
of which is one subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wristlab.llm.ordering import numbered
from wristlab.session import ensure_checkpoint_dir

LEVELS = 10   # levels of one subtree, so a slot array holds up to 1,024 nodes
PATH = "array<struct<left: boolean, digest: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns' values, each as its length in bytes, a colon and the text, or `-` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, path: Column) -> Column:
    """The root that a row's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256))


def _counts_before(words: DataFrame) -> DataFrame:
    """Add `before` and `total`: the group's rows in lower words and in all.

    Sums run inside blocks of 2^19 words, then over blocks and over blocks of
    blocks, so that no task orders more than 2^20 entries of a directory.
    """
    def running(rows: DataFrame, parent: list[str], child: str, out: str) -> DataFrame:
        before = Window.partitionBy(*parent).orderBy(child).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn(out, F.coalesce(F.sum("n").over(before), F.lit(0)))

    words = words.withColumn("mid", F.shiftright("word", 19)).withColumn("high", F.shiftright("word", 38))
    mids = words.groupBy("group", "high", "mid").agg(F.sum("n").alias("n"))
    highs = mids.groupBy("group", "high").agg(F.sum("n").alias("n"))
    highs = running(highs, ["group"], "high", "b2").withColumn("total", F.sum("n").over(Window.partitionBy("group")))
    mids = running(mids, ["group", "high"], "mid", "b1").drop("n").join(highs.drop("n"), ["group", "high"])
    return running(words, ["group", "mid"], "word", "b0").join(mids.drop("high"), ["group", "mid"]).select(
        "group", "word", "ids", "n", (F.col("b0") + F.col("b1") + F.col("b2")).alias("before"), "total")


def with_places(rows: DataFrame, key: str) -> DataFrame:
    """Add `place`, the 0-based rank of each row in its `group` by `key` and digest, and `total`, the group's size.

    Null keys come first, as the smallest long.  Rows that share a key are
    ordered by their digest.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    number = F.coalesce(F.col(key).cast("long"), F.lit(-2 ** 63))
    rows = rows.withColumn("word", F.shiftright(number, 6)).withColumn("bit", number.bitwiseAND(63).cast("int"))
    words = rows.groupBy("group", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("ids"), F.count("*").alias("n"))
    words = _counts_before(words).checkpoint()
    repeats = F.col("n") > F.bit_count("ids")
    found = rows.join(words, ["group", "word"])
    below = F.bit_count(F.col("ids").bitwiseAND(F.expr("~shiftleft(-1L, bit)")))
    placed = found.withColumn("place", F.col("before") + below)
    if not words.where(repeats).isEmpty():
        order = Window.partitionBy("group", "word").orderBy("bit", "digest")
        placed = placed.where(~repeats).unionByName(
            found.where(repeats).withColumn("place", F.col("before") + F.row_number().over(order) - 1))
    return placed.drop("word", "bit", "ids", "n", "before")


def _parents(nodes: Column) -> Column:
    """The next level: digests of every two consecutive nodes, the last one alone if their number is odd."""
    pairs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / 2).cast("int"))
    return F.transform(pairs, lambda i: F.sha2(F.concat(F.get(nodes, 2 * i), F.coalesce(F.get(nodes, 2 * i + 1), F.lit(""))), 256))


def _siblings(levels: Column, slot: Column) -> Column:
    """A slot's sibling on every level of its subtree, an empty digest where it has none."""
    def step(nodes: Column, level: Column) -> Column:
        at = F.floor(slot / F.pow(F.lit(2), level)).cast("int")
        left = at % 2 == 1
        return F.struct(left.alias("left"), F.coalesce(F.get(nodes, F.when(left, at - 1).otherwise(at + 1)), F.lit("")).alias("digest"))
    return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)


def _subtrees(nodes: DataFrame, done: int, payload: list[str]) -> DataFrame:
    """Gather nodes into slot arrays and reduce each by up to LEVELS levels, fewer at the top of the tree."""
    left = F.when(F.max("total") > 1, F.length(F.bin(F.max("total") - 1))).otherwise(0) - done
    slots = nodes.groupBy("group", F.shiftright("place", LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *payload)), lambda a, b: (a["place"] - b["place"]).cast("int"))
        .alias("slots"), F.max("total").alias("total"),
        F.greatest(F.lit(0), F.least(F.lit(LEVELS), left)).cast("int").alias("steps"))
    steps = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.col("steps"))
    levels = F.aggregate(steps, F.array(F.col("slots.digest")), lambda made, _: F.concat(made, F.array(_parents(F.element_at(made, -1)))))
    return slots.withColumn("levels", levels).drop("steps").checkpoint()


def _trees(nodes: DataFrame, payload: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """All subtrees from the leaves up, and the root of every group as (group, digest)."""
    subtrees, done = [], 0
    while True:
        subtrees.append(_subtrees(nodes, done, [] if done else payload))
        nodes = subtrees[-1].select("group", F.col("block").alias("place"), "total",
                                    F.element_at("levels", -1)[0].alias("digest"))
        done += LEVELS
        if (nodes.agg(F.max("total")).first()[0] or 0) <= 1 << done:
            return subtrees, nodes.select("group", "digest")


def _with_paths(subtrees: list[DataFrame], above: DataFrame, payload: list[str]) -> DataFrame:
    """The payload of every leaf with its path to the top and the columns of `above`, one row per group."""
    kept = [c for c in above.columns if c not in ("group", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for i, blocks in reversed(list(enumerate(subtrees))):
        names = ["digest", *payload] if i == 0 else []
        one = lambda s: F.struct(
            s["place"].alias("block"), *[s[n] for n in names],
            F.concat(_siblings(F.col("levels"), s["place"].bitwiseAND((1 << LEVELS) - 1)), F.col("path")).alias("path"))
        above = blocks.join(above, ["group", "block"]).select(
            "group", *kept, F.explode(F.transform("slots", one)).alias("leaf")).select("group", *kept, "leaf.*")
    return above.drop("block")


def merkle_proofs(rows: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """Each row's place in the manifest: all columns of `rows`, then subroot, root and path.

    Rows of a `group` are leaves in ascending order of the integer `key`; the
    groups' subroots, null first, then by the bytes of their text, are the
    leaves of the upper tree.  `path` lists the siblings from the leaf to the
    root (see `fold`), with an empty digest where a node has none.  A repeated
    row is a leaf each time.  An empty table has no rows and no root.
    """
    columns = rows.columns
    payload = F.struct(*[F.col(c) for c in columns]).alias("row")
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("group"),
                         F.col(key).alias("key"), F.col(digest).alias("digest"), payload)
    subtrees, subroots = _trees(with_places(leaves, "key").drop("key"), ["row"])
    groups = numbered(subroots, "place", F.col("group")).select(
        F.lit("").alias("group"), "place", "digest", F.col("group").alias("name")).checkpoint()
    upper, roots = _trees(groups.withColumn("total", F.lit(groups.count())), ["name"])
    top = roots.select("group", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    tops = _with_paths(upper, top, ["name"]).select(F.col("name").alias("group"), F.col("digest").alias("subroot"), "root", "path")
    return _with_paths(subtrees, tops, ["row"]).select("row.*", "subroot", "root", "path")
