"""Benchmark passages in documents, found by greedy string tiling.

A benchmark item leaks into a document if long common stretches of words, which
may come in another order, cover most of the item.  The stretches start from
seeds, which are short runs of equal words, joined by their hashes.  Texts are
told apart by their digest, so copies are compared once.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.llm.words import number_words, text_blocks
from wristlab.session import materialize

MIN_MATCH = 5
MIN_COVERAGE = 0.8
#: Stands between stretches of a document that are not neighbours; no word has this number.
BREAK = 0
#: The filter has 2^27 bits (16 MB) at any size of the benchmark: 2^21 numbers of 64 bits.
FILTER_NUMBERS = 1 << 21
BLOCK_CHARS = 1_000_000   # of text whose words a task hashes at a time
LEAK_COLUMNS = ("item_id", "coverage", "tiles")


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased runs of letters and digits of all texts, and how many each text has."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), r"[^\p{L}\p{N}]+", " ")
    numbers, sizes, words = number_words(plain, lower=False)
    return hash_array(words.to_numpy(zero_copy_only=False), categorize=False)[numbers], sizes


class Stretches:
    """Karp-Rabin hashes of the stretches of any length, from running sums over the words."""
    BASE = 0x5851F42D4C957F2D

    def __init__(self, words: np.ndarray):
        powers = np.full((2, len(words) + 1), 1, np.uint64)
        powers[0, 1:], powers[1, 1:] = self.BASE, pow(self.BASE, -1, 1 << 64)
        up, self.down = np.cumprod(powers, axis=1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:-1])])

    def hashes(self, size: int) -> np.ndarray:
        """One hash for each place where `size` words begin."""
        count = max(len(self.sums) - size, 0)
        return (self.sums[size:] - self.sums[:count]) * self.down[:count]


def _free_starts(free: np.ndarray, size: int) -> np.ndarray:
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:max(len(taken) - size, 0)])


def tile(item: np.ndarray, doc: np.ndarray, min_match: int, need: int = 0) -> tuple[int, int]:
    """Mark the longest common stretches first, each word at most once on either side.

    Of equally long stretches, the first in the item takes the first free place
    in the document.  Returns the words of the item that are covered and the
    number of stretches, or zeros if fewer than `need` words can be covered.
    Memory is in proportion to the two texts, however often they repeat.
    """
    free_item, free_doc, covered, tiles = np.ones(len(item), bool), doc != BREAK, 0, 0
    in_item, in_doc = Stretches(item), Stretches(doc)

    def common(size: int):
        """Where free stretches of the item that the document has too begin; then all free ones of the document."""
        a, b = _free_starts(free_item, size), _free_starts(free_doc, size)
        of_a, of_b = in_item.hashes(size)[a], in_doc.hashes(size)[b]
        shared = np.isin(of_a, of_b)
        return a[shared], of_a[shared], b, of_b

    reach = np.zeros(len(item) + 1, np.int64)
    seeds = common(min_match)[0]
    reach[seeds] += 1
    reach[seeds + min_match] -= 1
    if (np.cumsum(reach)[:-1] > 0).sum() < need:
        return 0, 0
    longest = min(len(item), len(doc))
    while longest >= min_match:
        low, size = min_match - 1, longest  # the longest common stretch has more than `low` words, if there is one
        while low < longest:
            if len(common(size)[0]):
                low = size
            else:
                longest = size - 1
            size = (low + longest + 1) // 2
        if low < min_match:
            break
        a, of_a, b, of_b = common(low)
        used, places = np.isin(of_b, of_a), defaultdict(list)
        for place, code in zip(b[used][::-1].tolist(), of_b[used][::-1].tolist()):
            places[code].append(place)
        for start, code in zip(a.tolist(), of_a.tolist()):
            # stretches marked since are as long as this one, so they can only overlap it at an end
            if not (free_item[start] and free_item[start + low - 1]):
                continue
            spots = places[code]
            while spots and not (free_doc[spots[-1]] and free_doc[spots[-1] + low - 1]):
                spots.pop()
            if spots:
                free_doc[spots[-1]:spots[-1] + low] = free_item[start:start + low] = False
                covered, tiles = covered + low, tiles + 1
        longest = low - 1
    return covered, tiles


def words_needed(size: int, min_coverage: float) -> int:
    return max(math.ceil(min_coverage * size - 1e-9), 1)


def _lists(values: np.ndarray, owners: np.ndarray, rows: int) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def _numbers(value) -> np.ndarray:
    return value.values.to_numpy(zero_copy_only=False).view(np.uint64)


def _item_words(texts: pa.Array) -> pa.ListArray:
    words, sizes = word_hashes(texts)
    return _lists(words, np.repeat(np.arange(len(sizes)), sizes), len(sizes))


def _item_seeds(items: pa.Array, min_match: int) -> pa.Array:
    return pa.array([Stretches(w).hashes(min(len(w), min_match)).view(np.int64) for w in map(_numbers, items)], pa.list_(pa.int64()))


def _shared_parts(texts: pa.Array, sizes_of_seeds: list[int], bits: np.ndarray) -> pa.StructArray:
    """The distinct seeds of each text that pass the filter, and the words below them with breaks between."""
    words, sizes = word_hashes(texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(words))
    stretches, below, seeds, owners = Stretches(words), np.zeros(len(words) + 1, np.int64), [], []
    for n in sizes_of_seeds:
        codes = stretches.hashes(n)
        held = bits[codes >> np.uint64(43)] >> (codes >> np.uint64(37) & np.uint64(63)) & np.uint64(1)
        at = np.flatnonzero((held > 0) & (left[:len(codes)] >= n))
        below[at] += 1
        below[at + n] -= 1
        seeds.append(codes[at])
        owners.append(owner[at])
    codes, whose = np.concatenate(seeds), np.concatenate(owners)
    order = np.lexsort((codes, whose))
    codes, whose = codes[order], whose[order]
    first = np.ones(len(codes), bool)
    first[1:] = (np.diff(codes) != 0) | (np.diff(whose) != 0)
    kept = np.flatnonzero(np.cumsum(below)[:-1] > 0)
    begins = np.flatnonzero((np.diff(kept, prepend=-2) != 1) | (np.diff(owner[kept], prepend=-1) != 0))
    parts, holders = np.insert(words[kept], begins, BREAK), np.insert(owner[kept], begins, owner[kept][begins])
    return pa.StructArray.from_arrays([_lists(codes[first], whose[first], len(sizes)), _lists(parts, holders, len(sizes))],
                                      ["seeds", "words"])


def _rarest_seeds(seeds: pa.Array, sizes: pa.Array, min_match: int, min_coverage: float) -> pa.Array:
    """The seeds of each item of which every document with a leak must hold one, chosen to occur in few documents.

    A leak leaves at most size - need words uncovered.  So among any
    size - need + 1 neighbouring words one is covered, by a stretch with a seed
    that touches them.
    """
    out = []
    for rows, size in zip(seeds, sizes.to_pylist()):
        codes, docs = (rows.values.field(f).to_numpy(zero_copy_only=False) for f in ("seed", "docs"))
        n, span = min(size, min_match), size - words_needed(size, min_coverage) + 1
        begin = np.arange(size - span + 1)
        low, high = np.maximum(begin - n + 1, 0), np.minimum(begin + span, len(codes))
        total = np.concatenate([[0], np.cumsum(docs)])
        best = np.argmin(total[high] - total[low])
        out.append(np.unique(codes[low[best]:high[best]]))
    return pa.array(out, pa.list_(pa.int64()))


def _tiled(items: pa.Array, docs: pa.Array, min_match: int, min_coverage: float) -> pa.Array:
    out = []
    for item, doc in zip(map(_numbers, items), map(_numbers, docs)):
        need = words_needed(len(item), min_coverage)
        covered, tiles = tile(item, doc, min(len(item), min_match), need)
        out.append({"coverage": covered / len(item), "tiles": tiles} if covered >= need else None)
    return pa.array(out, pa.struct({"coverage": pa.float64(), "tiles": pa.int32()}))


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """One bit for each possible beginning of a seed's hash."""
    found = seeds.groupBy(F.shiftrightunsigned("seed", 43).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(seed, 37) & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_NUMBERS, np.uint64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bits


def leaking_texts(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(text_id, item_id, coverage, tiles): the benchmark items that leak into each distinct text; text_id is its MD5.

    Stretches of at least `min_match` words must cover a share of
    `min_coverage` of the item's words; an item of fewer words counts if it
    occurs whole.  Letter case and marks between words don't matter.  Null and
    empty texts hold nothing, items without a word are nowhere, repeated items
    are each reported.

    Only a filter of fixed size is sent to all tasks.  It picks the parts of the
    documents that may share words with the benchmark; these are joined with it
    by seeds, then tiled pair by pair.
    """
    numbers, context = "array<long>", docs.sparkSession.sparkContext
    named = materialize(benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.arrow_udf(lambda texts: _item_words(texts), numbers)("text").alias("item"))
                        .where(F.size("item") > 0).withColumn("item_key", F.md5(F.concat_ws(" ", F.col("item").cast("array<string>")))))
    items = named.dropDuplicates(["item_key"]).select("item_key", "item")
    seeds_of = F.arrow_udf(lambda words: _item_seeds(words, min_match), numbers)
    places = materialize(items.select("item_key", F.size("item").alias("size"), F.posexplode(seeds_of("item")).alias("place", "seed")))
    sizes = [r[0] for r in places.select(F.least("size", F.lit(min_match))).distinct().collect()] or [min_match]
    bits = context.broadcast(_seed_filter(places))

    parts = F.arrow_udf(lambda texts: pa.concat_arrays(
        [_shared_parts(texts[a:b], sizes, bits.value) for a, b in text_blocks(texts, BLOCK_CHARS) or [(0, 0)]]),
        f"seeds {numbers}, words {numbers}")
    shared = materialize(docs.select(F.md5("text").alias("text_id"), parts("text").alias("part")).select("text_id", "part.*")
                         .where(F.size("seeds") > 0).dropDuplicates(["text_id"]))
    seeds = shared.select("text_id", F.explode("seeds").alias("seed"))
    rarest = F.arrow_udf(lambda s, size: _rarest_seeds(s, size, min_match, min_coverage), numbers)
    chosen = places.join(seeds.groupBy("seed").agg(F.count("*").alias("docs")), "seed", "left").groupBy("item_key", "size").agg(
        F.array_sort(F.collect_list(F.struct("place", "seed", F.coalesce("docs", F.lit(0)).alias("docs")))).alias("seeds")).select(
        "item_key", F.explode(rarest("seeds", "size")).alias("seed"))
    pairs = seeds.join(chosen, "seed").select("text_id", "item_key").distinct()
    tiled = F.arrow_udf(lambda i, d: _tiled(i, d, min_match, min_coverage), "coverage double, tiles int")
    found = pairs.join(items, "item_key").join(shared.select("text_id", "words"), "text_id").select(
        "text_id", "item_key", tiled("item", "words").alias("leak")).where("leak is not null")
    return materialize(found.join(named.select("item_key", "item_id"), "item_key").select("text_id", "item_id", "leak.*"))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_match: int = MIN_MATCH,
                    min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and benchmark item that leaks into its text, with item_id, coverage and tiles.

    The rules are those of `leaking_texts`.  Columns of `docs` named like the
    new ones are replaced; all others stay.
    """
    leaks = leaking_texts(docs, benchmark, min_match, min_coverage)
    return docs.join(leaks, F.md5(docs["text"]) == leaks["text_id"]).select(
        *[docs[c] for c in docs.columns if c not in LEAK_COLUMNS], *[leaks[c] for c in LEAK_COLUMNS])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents into which no benchmark item leaks, with all their columns."""
    leaks = leaking_texts(docs, benchmark)
    return docs.join(leaks, F.md5(docs["text"]) == leaks["text_id"], "left_anti")
