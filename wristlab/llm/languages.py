"""Language identification: known words first, character n-grams for the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.llm.samples import about
from wristlab.llm.words import number_words, segment_sums

ORDERS = (5, 4, 3, 2, 1)
UNDETERMINED = "und"


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number the lower-cased runs of letters of all texts, as `number_words` does."""
    letters = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")
    return number_words(letters, lower=False)


def ngram_keys(words: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character n-grams of every word, marked at both ends, and their number for each word."""
    sizes = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    flat = np.frombuffer("".join(f"\x02{w}\x03" for w in words.to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
    if len(flat) < n:
        return np.empty(0, np.uint64), np.zeros(len(sizes), np.int64)
    keys = np.zeros(len(flat) - n + 1, np.uint64)
    for i in range(n):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + flat[i:i + len(keys)] + np.uint64(1)
    counts, ends = np.maximum(sizes - n + 1, 0), np.cumsum(sizes)
    inside = np.ones(len(flat), bool)
    for i in range(1, n):
        at = ends - i
        inside[at[at >= 0]] = False
    return keys[inside[:len(keys)]], counts


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams, one column per language."""
    languages: list[str]
    words: pa.Array
    word_logs: np.ndarray
    ngrams: dict[int, tuple[np.ndarray, np.ndarray]]

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """A log-likelihood per word and language.

        A known word has its own frequency.  An unseen one takes the mean over
        its known n-grams of the longest length of which it has any.
        """
        out = np.zeros((len(words), len(self.languages)), np.float32)
        known = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy(zero_copy_only=False)
        out[known >= 0] = self.word_logs[known[known >= 0]]
        left = np.flatnonzero(known < 0)
        for n in ORDERS:
            if not len(left):
                break
            keys, logs = self.ngrams[n]
            found, counts = ngram_keys(words.take(pa.array(left)), n)
            place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
            hit = keys[place] == found if len(keys) else np.zeros(len(found), bool)
            hits = segment_sums(hit.astype(np.int64), counts)
            sums = segment_sums(logs[place[hit]], hits.astype(np.int64))
            some = hits > 0
            out[left[some]] = sums[some] / hits[some, None]
            left = left[~some]
        return out


def _log_shares(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (counts.sum(axis=0) + 0.1 * len(counts))).astype(np.float32)


def learn_languages(docs: DataFrame, docs_per_language: int = 1000) -> LanguageModel:
    """Learn from about `docs_per_language` documents (text, lang) of each language.

    Rows without a language are left out.  Words are counted on the cluster;
    the model holds the words seen at least twice in the sample.
    """
    rows = about(docs.where("lang is not null").select("lang", "text"), "lang", docs_per_language)
    words = F.split(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}]+", " "), " ")
    counts = rows.select("lang", F.explode(words).alias("word")).where("word != ''").groupBy("lang", "word").count()
    table = counts.toPandas().pivot_table(index="word", columns="lang", values="count", fill_value=0, aggfunc="sum")
    languages, seen = list(map(str, table.columns)), table.to_numpy(np.float64).reshape(len(table), table.shape[1])
    names = pa.array(table.index.astype(str).tolist(), pa.large_string())
    ngrams = {}
    for n in ORDERS:
        keys, sizes = ngram_keys(names, n)
        kinds, inverse = np.unique(keys, return_inverse=True)
        weights = np.repeat(seen, sizes, axis=0)
        sums = np.stack([np.bincount(inverse, w, len(kinds)) for w in weights.T], axis=1) if languages else np.zeros((len(kinds), 0))
        ngrams[n] = kinds, _log_shares(sums)
    often = seen.sum(axis=1) > 1
    return LanguageModel(languages, names.filter(pa.array(often)), _log_shares(seen)[often], ngrams)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score, the share of the likelihood that the language has among all.

    Texts that are null or have no letter are `und` with score 0, and so is
    every text if the model has seen no language.  Columns of those names are
    replaced; all other columns stay.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        m = shared.value
        numbers, sizes, words = letter_words(pa.array(texts, pa.large_string(), from_pandas=True))
        if not m.languages:
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0})
        totals = segment_sums(m.word_scores(words)[numbers], sizes)
        shares = np.exp(totals - totals.max(axis=1, keepdims=True))
        best = totals.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.where(sizes > 0, np.array(m.languages, object)[best], UNDETERMINED),
                             "score": np.where(sizes > 0, 1 / shares.sum(axis=1), 0.0)})

    return docs.select(F.struct(*kept).alias("doc"), predict("text").alias("found")).select(
        "doc.*", "found.lang_pred", "found.score")
