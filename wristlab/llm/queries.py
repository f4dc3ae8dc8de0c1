"""Jobs that apply the corpus operators to whole tables: functions of (spark, tables_dir)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.llm.decontamination import benchmark_leaks
from wristlab.llm.language_model import learn_and_score
from wristlab.llm.languages import identify_languages, learn_languages
from wristlab.llm.mixing import mix_sources, word_count
from wristlab.llm.pieces import decode_pieces, encode_pieces
from wristlab.llm.quality import learn_quality, score_quality
from wristlab.llm.samples import bucket
from wristlab.llm.secrets import find_secrets, spans_text
from wristlab.llm.simhash import near_duplicate_groups
from wristlab.llm.token_files import read_token_documents, write_token_shards
from wristlab.llm.web_pages import extract_main_text
from wristlab.llm.whitening import whiten
from wristlab.session import ensure_checkpoint_dir

KEPT_QUALITY = 0.3
LONG_DOCUMENT = 1000


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled pieces of every document and whether they decode to its exact text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("pieces", encode_pieces(model))
    return docs.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                       F.col("text").eqNullSafe(decode_pieces(model)).alias("lossless"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    ensure_checkpoint_dir(spark)
    return extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document; a fifth of the documents is held out of the training."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), bucket("doc_id", 5) == 0
    model = learn_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEPT_QUALITY).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to shards below the checkpoint folder and read their digests back."""
    path = os.path.join(ensure_checkpoint_dir(spark), f"tokens-{uuid.uuid4().hex}")
    write_token_shards(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_documents(spark, path)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a third of the documents is held out of the training."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), bucket("doc_id", 3) == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    ensure_checkpoint_dir(spark)
    return near_duplicate_groups(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that leaks into a document: doc_id, item_id, the share covered and the stretches."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return benchmark_leaks(docs, _table(spark, tables_dir, "benchmark")).drop("text")


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document; a seventh of the documents is held out of the training."""
    ensure_checkpoint_dir(spark)
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), bucket("doc_id", 7) == 2
    return learn_and_score(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets of every document, by place."""
    found = find_secrets(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secret_spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("secret_spans")).alias("spans"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes of every document.

    Documents over 1,000 words are drawn less often, by the root of their
    length, so that a few long texts don't fill a source's share.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    preference = F.sqrt(LONG_DOCUMENT / F.greatest("size", F.lit(LONG_DOCUMENT)))
    return mix_sources(docs, "source", "size", "doc_id", preference).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding, taken on a grid of 1/1024 so that equal ones can be grouped."""
    on_grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000)
    usable = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    rows = _table(spark, tables_dir, "embeddings").where(usable).select("vec_id", on_grid.alias("x"))
    return whiten(rows, "x", 8).select(
        "vec_id", F.posexplode("whitened"), "n", "deviation", "explained", "identity_error").select(
        "vec_id", (F.col("pos") + 1).alias("component"), "n", "deviation", F.col("col").alias("whitened"),
        F.get("explained", F.col("pos")).alias("explained"), "identity_error")
