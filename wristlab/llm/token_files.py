"""Token ids of documents in grammar-compressed shards.

Every shard is one row of a Parquet table.  It holds the ids of consecutive
documents, compressed by a Re-Pair grammar: frequent pairs of neighbouring
symbols become new symbols, again and again.  Rules and the length of what
each symbol stands for are stored, so a document, or a stretch of one, is
decoded without the rest of the shard.
"""

from __future__ import annotations

import os
import re
import zlib
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wristlab.llm.words import Growing, WordNumbers, number_words, ragged, segment_sums, text_blocks

END_ID = 1
SHARD_TOKENS = 1 << 20
CACHED_WORDS = 400_000
MIX = np.int64(0x1E3779B97F4A7C15)  # spreads pairs over the slots in which they are counted
SLOTS = 1 << 20
PLAIN = re.compile(r"([^\W\d_]+)([!#$%&*+,./:;=?@|-]*)")

SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, doc_symbols array<long>, "
                "first_rule int, rules binary, rule_lengths binary, symbols binary")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space and ignores case.

    Such a tokenizer treats each run between ASCII white space on its own, so
    every distinct run is encoded once and remembered.
    """

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the executor's cores are taken by other tasks
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.special = "|".join(re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self._reset()

    def _reset(self):
        self.words, self.ids, self.sizes = WordNumbers(), Growing(np.uint32), Growing(np.int64)

    @lru_cache(maxsize=20_000)
    def _marks(self, marks: str) -> list[int]:
        return self.tokenizer.encode(marks, add_special_tokens=False).ids

    def _learn_fresh(self):
        fresh, self.words.fresh = self.words.fresh, []
        written, pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.model.tokenize
        sizes, ids, other = np.zeros(len(fresh), np.int64), [], []
        for i, word in enumerate(fresh):
            plain = PLAIN.fullmatch(word)
            # a lower-case word needs no normalising, and marks after it are tokens of their own
            if plain and (word.isascii() or (word == word.lower() and is_normalized("NFC", word) and plain[1].isalpha())):
                letters, before = plain[1], len(ids)
                ids += [t.id for t in pieces(letters if letters.isascii() else written(letters)[0][0])]
                if plain[2]:
                    ids += self._marks(plain[2])
                sizes[i] = len(ids) - before
            else:
                other.append(i)
        if other:
            coded = [x.ids for x in self.tokenizer.encode_batch_fast([fresh[i] for i in other], add_special_tokens=False)]
            begins = np.repeat((np.cumsum(sizes))[other], [len(x) for x in coded])
            ids = np.insert(np.array(ids, np.uint32), begins, [i for x in coded for i in x])
            sizes[other] = [len(x) for x in coded]
        self.sizes.extend(sizes)
        self.ids.extend(ids)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; none for null."""
        if len(self.words) > CACHED_WORDS:
            self._reset()
        # a text that spells out a special token is encoded whole, for the token's case counts
        whole = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, self.special), False)) if self.special else []
        numbers, counts, words = number_words(texts)
        numbers = self.words.numbers(words.to_pylist())[numbers]
        self._learn_fresh()
        sizes, flat = self.sizes.values, self.ids.values
        found = flat[ragged((np.cumsum(sizes) - sizes)[numbers], sizes[numbers])]
        out = np.split(found, np.cumsum(segment_sums(sizes[numbers], counts).astype(np.int64))[:-1])
        for i in whole:
            out[i] = np.array(self.tokenizer.encode(texts[int(i)].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


@lru_cache(maxsize=1)
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEncoder(tokenizer_path)


def build_grammar(ids: np.ndarray, last: np.ndarray, min_count: int = 32):
    """Replace frequent pairs by new symbols until no pair occurs `min_count` times.

    `last` marks the final id of each document; no pair reaches across it.
    Every pass takes all pairs about a sixteenth as frequent as the most
    frequent one, or more.  Returns (symbols, last, first_rule, rules): symbol
    first_rule + i stands for the two symbols of rules[i].
    """
    symbols, first_rule = ids.astype(np.int64), int(ids.max()) + 1 if len(ids) else 0
    rules, top, floor = np.empty((0, 2), np.int64), first_rule, len(ids)
    while len(symbols) > 1:
        pairs = (symbols[:-1] << 32) | symbols[1:]
        # a pair is rare if its slot is rare, which spares most pairs the sort
        slots = (pairs * MIX >> 40) & (SLOTS - 1)
        in_slot = np.bincount(slots[~last[:-1]], minlength=SLOTS)
        floor = max(min_count, min(floor, int(in_slot.max()) // 16))
        at = np.flatnonzero((in_slot >= floor)[slots] & ~last[:-1])
        kinds, counts = np.unique(pairs[at], return_counts=True)
        kinds = kinds[counts >= floor]
        if not len(kinds):
            if floor == min_count:
                break
            floor //= 16  # only slots that rare pairs share were so frequent
            continue
        # of pairs that share a slot one is replaced now, the others in a later pass
        kinds = kinds[np.unique((kinds * MIX >> 40) & (SLOTS - 1), return_index=True)[1]]
        holder = np.full(SLOTS, -1, np.int32)
        holder[(kinds * MIX >> 40) & (SLOTS - 1)] = np.arange(len(kinds))
        place = holder[slots[at]]
        hit = (place >= 0) & (kinds[place] == pairs[at])
        at, place = at[hit], place[hit]
        # of overlapping pairs every second one is replaced, from the left
        begins = np.diff(at, prepend=-2) != 1
        run = np.arange(len(at)) - np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
        at, place = at[run % 2 == 0], place[run % 2 == 0]
        symbols[at] = top + place
        last[at] = last[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        rules = np.concatenate([rules, np.stack([kinds >> 32, kinds & 0xFFFFFFFF], axis=1)])
        top += len(kinds)
    return symbols, last, first_rule, rules


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.zeros(len(rules), np.int64)
    while len(left := np.flatnonzero(lengths == 0)):
        sides = rules[left]
        known = np.where(sides < first_rule, 1, lengths[np.maximum(sides - first_rule, 0)])
        done = (known > 0).all(axis=1)
        lengths[left[done]] = known[done].sum(axis=1)
    return lengths


def expand(symbols: np.ndarray, first_rule: int, rules: np.ndarray) -> np.ndarray:
    """The ids that a stretch of symbols stands for."""
    symbols = symbols.astype(np.int64)
    while (new := symbols >= first_rule).any():
        at = np.cumsum(new + 1) - (new + 1)
        out = np.empty(len(symbols) + int(new.sum()), np.int64)
        out[at[~new]] = symbols[~new]
        sides = rules[symbols[new] - first_rule]
        out[at[new]], out[at[new] + 1] = sides[:, 0], sides[:, 1]
        symbols = out
    return symbols


def expand_shard(symbols: np.ndarray, first_rule: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All ids of a shard: every rule is expanded once, then copied to where its symbol stands."""
    ids = np.concatenate([np.arange(first_rule), expand(first_rule + np.arange(len(rules)), first_rule, rules)])
    sizes = np.concatenate([np.ones(first_rule, np.int64), lengths])
    return ids[ragged((np.cumsum(sizes) - sizes)[symbols], sizes[symbols])]


def decode_stretch(symbols, first_rule: int, rules, lengths, start: int, stop: int) -> np.ndarray:
    """Ids start .. stop of a document, expanding only the symbols that hold them."""
    sizes = np.where(symbols < first_rule, 1, lengths[np.maximum(symbols.astype(np.int64) - first_rule, 0)]
                     if len(lengths) else 1)
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skipped = ends[a - 1] if a else 0
    return expand(symbols[a:b], first_rule, rules)[start - skipped:stop - skipped]


def _shard_row(part: int, shard: int, doc_ids: list, ids: list[np.ndarray]) -> dict:
    sizes = np.array([len(x) for x in ids], np.int64)
    flat, last = np.concatenate(ids), np.zeros(sizes.sum(), bool)
    last[np.cumsum(sizes) - 1] = True
    symbols, last, first_rule, rules = build_grammar(flat, last)
    return {"part": part, "shard": shard, "n_tokens": int(sizes.sum()), "doc_ids": doc_ids, "doc_tokens": sizes,
            "doc_symbols": np.diff(np.flatnonzero(last), prepend=-1), "first_rule": first_rule,
            "rules": rules.astype("<u4").tobytes(), "rule_lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
            "symbols": symbols.astype("<u4").tobytes()}


def write_token_shards(docs: DataFrame, path: str, tokenizer_path: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text and write the ids to `path` in ascending doc_id order.

    A null text counts as empty; every document ends in END_ID.  Null ids come
    first, rows with equal ids in the order of their text's hash.  Rows are
    dealt to ranges of doc_id, and every range writes its own shards.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select("doc_id", "text").repartitionByRange(n, *order).sortWithinPartitions(*order)

    def shards(batches):
        encoder, part, shard, doc_ids, ids, size = word_encoder(tokenizer_path), TaskContext.get().partitionId(), 0, [], [], 0
        for rows in (b[i:j] for b in batches for i, j in text_blocks(b.column("text"))):
            for doc_id, x in zip(rows.column("doc_id").to_pylist(), encoder.encode(rows.column("text"))):
                doc_ids.append(doc_id)
                ids.append(np.append(x, np.uint32(END_ID)))
                size += len(x) + 1
                if size >= shard_tokens:
                    yield _as_batch(_shard_row(part, shard, doc_ids, ids))
                    shard, doc_ids, ids, size = shard + 1, [], [], 0
        if ids:
            yield _as_batch(_shard_row(part, shard, doc_ids, ids))

    rows.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def _as_batch(row: dict) -> pa.RecordBatch:
    kinds = {"part": pa.int32(), "shard": pa.int32(), "n_tokens": pa.int64(), "first_rule": pa.int32()}
    kinds |= dict.fromkeys(("doc_ids", "doc_tokens", "doc_symbols"), pa.list_(pa.int64()))
    return pa.record_batch({k: pa.array([v], kinds.get(k, pa.binary())) for k, v in row.items()})


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the shards: doc_id, start, n_tokens and ids_crc32.

    `start` counts the ids of all documents before it.  `ids_crc32` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = shards.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per written range
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_tokens")
    starts = sizes.withColumn("within", within).join(parts.withColumn("before", before), "part").select(
        "part", "shard", (F.col("before") + F.col("within")).alias("shard_start"))

    def documents(frames):
        for frame in frames:
            for s in frame.itertuples():
                symbols, rules = np.frombuffer(s.symbols, "<u4"), np.frombuffer(s.rules, "<u4").reshape(-1, 2)
                ids = expand_shard(symbols, s.first_rule, rules, np.frombuffer(s.rule_lengths, "<u4")).astype("<u4")
                ends = np.cumsum(s.doc_tokens)
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in s.doc_ids], "Int64"),
                    "start": ends - s.doc_tokens, "n_tokens": s.doc_tokens,
                    "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(ends - s.doc_tokens, ends)],
                    "part": s.part, "shard": s.shard})

    found = shards.mapInPandas(documents, "doc_id long, start long, n_tokens long, ids_crc32 long, part int, shard int")
    return found.join(starts, ["part", "shard"]).select(
        "doc_id", (F.col("start") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32")
