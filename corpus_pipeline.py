"""Turns a table of raw documents into training pieces, in five stages.

Each stage is a function of (spark, docs, tables_dir); its result is written as
Parquet and read back as the next stage's documents.  Stages lower the number of
rows that the session hands to Python at a time, as whole texts are large.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.llm.decontamination import drop_contaminated
from wristlab.llm.pieces import with_pieces
from wristlab.llm.quality import learn_quality, score_quality
from wristlab.llm.queries import KEPT_QUALITY, tokenizer_file
from wristlab.llm.secrets import redact_secrets
from wristlab.llm.simhash import drop_near_duplicates
from wristlab.session import ensure_checkpoint_dir

BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1000   # whole texts that a task hands to Python at a time; each core holds several copies of them


def _small_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to TEXTS_PER_BATCH, unless it is smaller already."""
    if not 0 < int(spark.conf.get(BATCH)) <= TEXTS_PER_BATCH:
        spark.conf.set(BATCH, TEXTS_PER_BATCH)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    _small_batches(spark)
    model = learn_quality(docs, _table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where(F.col("quality_score") >= KEPT_QUALITY).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    _small_batches(spark)
    ensure_checkpoint_dir(spark)
    return drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    _small_batches(spark)
    return drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a marker."""
    _small_batches(spark)
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the sampled pieces of every text."""
    _small_batches(spark)
    return with_pieces(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table documents and return the last one's result."""
    folder = os.path.join(ensure_checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = _table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
