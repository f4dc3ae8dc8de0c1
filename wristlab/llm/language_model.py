"""Log-bilinear language model, trained by noise-contrastive estimation.

The model predicts a token's symbol from the two tokens before it.  The most
frequent words and the end of a text have symbols of their own; all other
words share CLASSES symbols by their last two letters, and are told apart by
their frequency within the class.  Each class keeps the share of one count for
words never seen, so the probabilities of all tokens add up to one.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.llm.words import number_words, text_blocks

TOP_WORDS, CLASSES = 200, 55
END = TOP_WORDS + CLASSES
SYMBOLS = END + 1
DIMENSIONS = 16
NOISE = 4
BATCH = 8192
#: Each part of about so many tokens is learned on its own; the mean of all parts is where the next round starts.
PART_TOKENS, ROUNDS = 1_000_000, 3
#: Words more frequent than one in so many are looked up in memory; there can't be more of them than that.
COMMON = 1_000_000
PARTS = {"words": (SYMBOLS, DIMENSIONS), "first": (DIMENSIONS, DIMENSIONS), "second": (DIMENSIONS, DIMENSIONS),
         "targets": (SYMBOLS, DIMENSIONS), "bias": (SYMBOLS,)}


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in all texts, with A-Z lower-cased."""
    def counted(batches):
        for batch in batches:
            numbers, _, words = number_words(batch.column(0))
            counts = np.bincount(numbers, minlength=len(words))
            yield pa.record_batch({"word": words.cast(pa.string()), "n": pa.array(counts)}).filter(pa.array(counts > 0))

    return docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def ending_class(word):
    """The class 0 .. CLASSES - 1 of a word that has no symbol of its own."""
    return F.crc32(F.right(word, F.lit(2))) % CLASSES


def _ending_classes(words: pa.Array) -> np.ndarray:
    ends = pc.utf8_slice_codeunits(words, -2, None).dictionary_encode()
    classes = np.array([zlib.crc32(e.encode()) % CLASSES for e in ends.dictionary.to_pylist()], np.int64)
    return classes[ends.indices.to_numpy(zero_copy_only=False)] if len(classes) else np.zeros(0, np.int64)


@dataclass
class Counts:
    """What the scoring of any text needs of the corpus counts."""
    tokens: int
    distinct: int
    ends: int
    words: pa.Array
    counts: np.ndarray
    top: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    def symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and count of each word; the count is 0 for those not common."""
        place = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False)
        known = place >= 0
        symbols = TOP_WORDS + _ending_classes(words)
        symbols[known] = np.where(self.top[place[known]] >= 0, self.top[place[known]], symbols[known])
        counts = np.zeros(len(words), np.int64)
        counts[known] = self.counts[place[known]]
        return symbols, counts

    def symbol_shares(self) -> np.ndarray:
        sizes = np.zeros(SYMBOLS)
        own = self.top >= 0
        sizes[self.top[own]] = self.counts[own]
        sizes[TOP_WORDS:END], sizes[END] = self.class_tokens, self.ends
        return (sizes + 0.5) / (sizes + 0.5).sum()


def corpus_counts(counts: DataFrame, n_texts: int) -> Counts:
    """Collect the totals and the common words from the table of word counts."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.where(F.col("n") > (total + n_texts) / COMMON).toPandas().sort_values(["n", "word"], ascending=[False, True])
    names, sizes = common["word"].tolist(), common["n"].to_numpy(np.int64)
    top = np.where(np.arange(len(names)) < TOP_WORDS, np.arange(len(names)), -1)
    class_tokens, class_words = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    for c, n, words in counts.groupBy(ending_class(F.col("word"))).agg(F.sum("n"), F.count("*")).collect():
        class_tokens[c], class_words[c] = n, words
    own = _ending_classes(pa.array(names[:TOP_WORDS], pa.large_string()))
    np.subtract.at(class_tokens, own, sizes[:TOP_WORDS])
    np.subtract.at(class_words, own, 1)
    return Counts(total + n_texts, distinct + (n_texts > 0), n_texts, pa.array(names, pa.large_string()), sizes, top,
                  class_tokens, class_words)


def contexts(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens of texts with their two predecessors; an end follows every text and precedes the first word."""
    ends = np.cumsum(sizes + 1) - 1
    tokens = np.full(len(symbols) + len(sizes), END, np.int64)
    inside = np.ones(len(tokens), bool)
    inside[ends] = False
    tokens[inside] = symbols
    before = np.concatenate([[END], tokens[:-1]]) if len(tokens) else tokens
    second = np.concatenate([[END], before[:-1]]) if len(tokens) else tokens
    second[before == END] = END
    return tokens, before, second


def start_state(shares: np.ndarray) -> np.ndarray:
    """The first weights and, after them, the sums of their squared steps, all in one row."""
    draw = np.random.default_rng(1)
    weights = {"words": draw.normal(0, 0.3, PARTS["words"]), "first": np.eye(DIMENSIONS), "second": np.eye(DIMENSIONS),
               "targets": draw.normal(0, 0.05, PARTS["targets"]), "bias": np.log(shares)}
    flat = np.concatenate([weights[k].ravel() for k in PARTS])
    return np.concatenate([flat, np.full(len(flat), 1e-8)])


def named_parts(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(shape)) for shape in PARTS.values()])
    return {k: part.reshape(PARTS[k]) for k, part in zip(PARTS, np.split(flat, ends[:-1]))}


def _pair_scores(w: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return w["words"] @ w["first"] @ w["targets"].T, w["words"] @ w["second"] @ w["targets"].T


class Trainer:
    """Improves the weights on batches of tokens, each told apart from NOISE random symbols."""

    def __init__(self, shares: np.ndarray, state: np.ndarray, seed: int, rate: float = 0.05):
        self.w, self.squares = map(named_parts, np.split(state, 2))
        self.rate, self.draw = rate, np.random.default_rng(seed)
        self.noise, self.steps = np.log(NOISE * shares), shares.cumsum()

    def learn(self, tokens: np.ndarray, before: np.ndarray, second: np.ndarray) -> None:
        for i in range(0, len(tokens), BATCH):
            t, b, s = tokens[i:i + BATCH], before[i:i + BATCH], second[i:i + BATCH]
            random = np.minimum(np.searchsorted(self.steps, self.draw.random(NOISE * len(t))), SYMBOLS - 1)
            self._step(np.concatenate([t, random]), np.tile(b, NOISE + 1), np.tile(s, NOISE + 1), len(t))

    def state(self) -> np.ndarray:
        return np.concatenate([side[k].ravel() for side in (self.w, self.squares) for k in PARTS])

    def _step(self, t, b, s, real: int) -> None:
        w = self.w
        one, two = _pair_scores(w)
        margin = one[b, t] + two[s, t] + w["bias"][t] - self.noise[t]
        error = -1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        error[:real] += 1
        error /= real
        # errors add up per pair of symbols, after which all gradients are small matrix products
        by_first = np.bincount(b * SYMBOLS + t, error, SYMBOLS ** 2).reshape(SYMBOLS, SYMBOLS)
        by_second = np.bincount(s * SYMBOLS + t, error, SYMBOLS ** 2).reshape(SYMBOLS, SYMBOLS)
        pull_first, pull_second = by_first @ w["targets"], by_second @ w["targets"]
        steps = {"words": pull_first @ w["first"].T + pull_second @ w["second"].T,
                 "first": w["words"].T @ pull_first, "second": w["words"].T @ pull_second,
                 "targets": by_first.T @ (w["words"] @ w["first"]) + by_second.T @ (w["words"] @ w["second"]),
                 "bias": np.bincount(t, error, SYMBOLS)}
        for k, g in steps.items():
            self.squares[k] = self.squares[k] + g * g
            w[k] = w[k] + self.rate * g / np.sqrt(self.squares[k])


def train(docs: DataFrame, counts: Counts, rounds: int = ROUNDS) -> dict[str, np.ndarray]:
    """Train on every token, in rounds: all parts start from the last mean, and their mean by tokens is the next one.

    Small partitions are read together and large ones cut, so that parts are
    about equally long however the table is stored.
    """
    shares, shared = counts.symbol_shares(), docs.sparkSession.sparkContext.broadcast(counts)
    texts, state = docs.select("text").coalesce(max(counts.tokens // PART_TOKENS, 1)), start_state(shares)

    def learned(start: np.ndarray, seed: int):
        def parts(batches):
            trainer, seen, total, tokens_seen = Trainer(shares, start, seed), 0, np.zeros(len(start)), 0
            for block in (b.column(0)[i:j] for b in batches for i, j in text_blocks(b.column(0))):
                numbers, sizes, words = number_words(block)
                tokens = contexts(shared.value.symbols(words)[0][numbers], sizes)
                trainer.learn(*tokens)
                seen += len(tokens[0])
                if seen >= PART_TOKENS:
                    total, tokens_seen = total + trainer.state() * seen, tokens_seen + seen
                    trainer, seen = Trainer(shares, start, seed), 0
            total, tokens_seen = total + trainer.state() * seen, tokens_seen + seen
            if tokens_seen:
                yield pa.record_batch({"at": pa.array(np.arange(len(total))), "sum": pa.array(total),
                                       "seen": pa.array(np.full(len(total), tokens_seen))})
        return parts

    for turn in range(rounds):
        sums = texts.mapInArrow(learned(state, turn), "at long, sum double, seen long").groupBy("at").agg(
            (F.sum("sum") / F.sum("seen")).alias("mean")).toPandas()
        if len(sums):
            state = sums.sort_values("at")["mean"].to_numpy()
    return named_parts(np.split(state, 2)[0])


@dataclass
class LanguageModel:
    """Log10 probabilities from sums over pairs of symbols, and the norm of each context."""
    first: np.ndarray
    second: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, w: dict[str, np.ndarray]) -> LanguageModel:
        first, second = _pair_scores(w)
        first = first + w["bias"]
        grown_first, grown_second = np.exp(first), np.exp(second)
        return cls(first, second, np.log(grown_first @ grown_second.T))

    def logs(self, tokens, before, second) -> np.ndarray:
        return (self.first[before, tokens] + self.second[second, tokens] - self.norms[before, second]) / np.log(10)


SCORED = "n_tokens long, known long, base double, model double, rare array<struct<word:string,n:long>>"


def _scored(texts: pa.Array, c: Counts, m: LanguageModel) -> pa.StructArray:
    """Everything about the texts but the counts of their rare words, which are listed."""
    numbers, sizes, words = number_words(texts)
    symbols, counts = c.symbols(words)
    tokens, before, second = contexts(symbols[numbers], sizes)
    rows, distinct = len(sizes), max(len(words), 1)
    owner = np.repeat(np.arange(rows), sizes)
    logs = np.log10(counts + 1)
    # within a class, a word has its count's share
    group = symbols - TOP_WORDS
    inner = np.where(group >= 0, logs - np.log10(c.class_tokens + c.class_words + 1)[np.maximum(group, 0)], 0)
    rare = counts[numbers] == 0
    pairs, n = np.unique(owner[rare] * np.int64(distinct) + numbers[rare], return_counts=True)
    whose, which = np.divmod(pairs, distinct)
    ends = np.concatenate([[0], np.cumsum(np.bincount(whose, minlength=rows))])
    entries = pa.StructArray.from_arrays([words.take(pa.array(which)).cast(pa.string()), pa.array(n)], ["word", "n"])
    by_symbol = np.bincount(np.repeat(np.arange(rows), sizes + 1), m.logs(tokens, before, second), rows)
    columns = {"n_tokens": pa.array(sizes + 1),
               "known": pa.array(np.bincount(owner[~rare], minlength=rows) + int(c.ends > 0)),
               "base": pa.array(np.bincount(owner, logs[numbers], rows) + np.log10(c.ends + 1)),
               "model": pa.array(by_symbol + np.bincount(owner, inner[numbers], rows)),
               "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)}
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def score_texts(docs: DataFrame, word_counts: DataFrame, counts: Counts, model: LanguageModel) -> DataFrame:
    """Replace text by n_tokens, n_known, train_tokens, base_score and score.

    `base_score` is the log10 probability by add-one word frequencies, `score`
    that by the model.  A null text is empty: its only token is the end.
    Common words are looked up in memory, rare ones by a join with
    `word_counts`.  Columns named like the new ones are replaced; all others
    stay.
    """
    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    shared = docs.sparkSession.sparkContext.broadcast((counts, model))
    score = F.arrow_udf(lambda texts: pa.concat_arrays(
        [_scored(texts[a:b], *shared.value) for a, b in text_blocks(texts) or [(0, 0)]]), SCORED)
    kept = [c for c in docs.columns if c not in ("text", *added)]
    # the row numbers must be the same in both branches, also after an executor is lost
    rows = docs.select(F.struct(*kept).alias("doc"), score("text").alias("found"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    rare = rows.select("row", F.explode("found.rare").alias("r")).select("row", "r.word", F.col("r.n").alias("times"))
    sums = rare.join(word_counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs"))
    logs, n_tokens = F.coalesce("logs", F.lit(0.0)), F.col("found.n_tokens")
    return rows.join(sums, "row", "left").select(
        "doc.*", n_tokens, (F.col("found.known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"),
        (F.col("found.base") + logs - n_tokens * float(np.log10(counts.tokens + counts.distinct + 1))).alias("base_score"),
        (F.col("found.model") + logs).alias("score"))


def learn_and_score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score `docs` by a model of the texts of `training`."""
    word_counts = count_words(training).checkpoint()
    counts = corpus_counts(word_counts, training.count())
    return score_texts(docs, word_counts, counts, LanguageModel.of(train(training, counts)))
