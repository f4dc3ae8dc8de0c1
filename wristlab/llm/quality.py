"""Document quality by the votes of similar labelled documents.

Documents become latent-semantic vectors: log-scaled term frequencies, weighted
by rarity and projected on the strongest directions of the labelled sample.
Every document is compared with every vector of the sample, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.llm.samples import about
from wristlab.llm.words import number_words, text_blocks

DIMENSIONS = 32
BLOCK = 512
BLOCK_CHARS = 1_000_000   # of text that a task splits at a time, for which it needs some 30 MB
REPEAT = " repeat "


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Number the terms of all texts: runs of letters or digits, and the marks between them.

    A stretch of up to four terms that repeats the stretch before it counts as
    the term REPEAT, for every time.
    """
    apart = pc.replace_substring_regex(pc.fill_null(texts, ""), r"([^\p{L}\p{N}\s]+)", r" \1 ")
    numbers, sizes, words = number_words(apart)
    owner, repeats = np.repeat(np.arange(len(sizes)), sizes), np.zeros(len(numbers), bool)
    for p in range(1, 5):
        same = (numbers[p:] == numbers[:-p]) & (owner[p:] == owner[:-p])
        runs = np.convolve(same, np.ones(p, int))[:len(same)] if len(same) else same
        repeats[p:] |= runs == p
    return np.where(repeats, len(words), numbers), sizes, pa.concat_arrays([words, pa.array([REPEAT], words.type)])


@dataclass
class QualityModel:
    terms: pa.Array
    rarity: np.ndarray
    directions: np.ndarray
    neighbours: np.ndarray
    labels: np.ndarray
    prior: float

    def term_weights(self, texts: pa.Array):
        """Unit-length term vectors of the texts, a block of rows at a time."""
        numbers, sizes, words = terms(texts)
        # terms outside the model share its last column
        place = pc.fill_null(pc.index_in(words, self.terms), len(self.terms)).to_numpy(zero_copy_only=False)[numbers]
        ends, width = np.concatenate([[0], np.cumsum(sizes)]), len(self.terms) + 1
        for i in range(0, len(sizes), BLOCK):
            block = sizes[i:i + BLOCK]
            cells = np.repeat(np.arange(len(block)) * width, block) + place[ends[i]:ends[i + len(block)]]
            x = np.log1p(np.bincount(cells, minlength=len(block) * width).reshape(-1, width)).astype(np.float32) * self.rarity
            yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)

    def vectors(self, texts: pa.Array):
        for x in self.term_weights(texts):
            v = x @ self.directions
            yield v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: pa.Array, k: int) -> np.ndarray:
        out, k = [np.empty(0)], min(k, len(self.labels))
        for v in self.vectors(texts):
            if not k:
                out.append(np.full(len(v), self.prior))
                continue
            cosines = v @ self.neighbours.T
            near = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 4
            total = weights.sum(axis=1)
            votes = (weights * self.labels[near]).sum(axis=1)
            out.append(np.where(total > 0, votes / np.maximum(total, 1e-12), self.prior))
        return np.clip(np.concatenate(out), 0, 1)


def learn_quality(docs: DataFrame, labels: DataFrame, per_label: int = 1000, max_terms: int = 4000) -> QualityModel:
    """Learn from about `per_label` documents of each label (doc_id, quality 0 or 1).

    Documents with several labels take the largest; null labels and labels
    without a document are left out.  With no labelled document every score
    is 0.5.
    """
    picked = about(labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
                   .agg(F.max("quality").alias("quality")), "quality", per_label)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").orderBy(
        "doc_id", F.xxhash64("text")).select("text", "quality").toPandas()
    texts, marks = pa.array(rows["text"], pa.large_string(), from_pandas=True), rows["quality"].to_numpy(np.float32)
    numbers, sizes, words = terms(texts)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    held = np.bincount(np.unique(owner * max(len(words), 1) + numbers) % max(len(words), 1), minlength=len(words))
    top = np.sort(np.argsort(-held, kind="stable")[:max_terms])
    model = QualityModel(words.take(pa.array(top)), np.append(np.log(1 + len(rows) / np.maximum(held[top], 1)), 1).astype(np.float32),
                         np.zeros((len(top) + 1, DIMENSIONS), np.float32), np.zeros((0, DIMENSIONS), np.float32),
                         marks, float(marks.mean()) if len(marks) else 0.5)
    if len(rows):
        x = np.concatenate(list(model.term_weights(texts)))
        basis = np.random.default_rng(0).standard_normal((x.shape[1], 2 * DIMENSIONS)).astype(np.float32)
        for _ in range(4):  # power steps turn the random directions towards the strongest
            basis = np.linalg.qr(x.T @ (x @ basis))[0]
        strongest = np.linalg.svd(x @ basis, full_matrices=False)[2][:DIMENSIONS]
        model.directions = np.ascontiguousarray(basis @ strongest.T)
        model.neighbours = np.concatenate(list(model.vectors(texts)))
    return model


def scores_by_block(texts: pa.Array, model: QualityModel, k: int) -> np.ndarray:
    """The model's scores of all texts, of which it gets about BLOCK_CHARS characters at a time."""
    return np.concatenate([np.empty(0), *(model.scores(texts[a:b], k) for a, b in text_blocks(texts, BLOCK_CHARS))])


def score_quality(docs: DataFrame, model: QualityModel, k: int = 15) -> DataFrame:
    """Add column quality_score: the share of good labels among the `k` nearest, weighted by similarity.

    Null and empty texts resemble nothing and get the share of good labels in
    the sample.  A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.arrow_udf(lambda texts: pa.array(scores_by_block(texts, shared.value, k)), "double")
    return docs.withColumn("quality_score", score("text"))
