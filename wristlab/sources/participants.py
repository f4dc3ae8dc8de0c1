"""Participant tables: typed loading, the combined train/test table, column groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wristlab.functions import columns as C
from wristlab.sources.tables import SEASON_COLUMNS, read_table

LABEL = "sii"
SCORE = "pciat_total"

# Integer-coded categorical participant columns.
CATEGORICAL_COLUMNS = ("sex", "fgc_srl_zone", "fgc_srr_zone", "bia_frame_num",
                       "bia_activity_level_num", "internet_hours")


def load_participants(spark: SparkSession, root: str) -> DataFrame:
    return typed_participants(read_table(spark, root, "participants"))


def load_participants_test(spark: SparkSession, root: str) -> DataFrame:
    return typed_participants(read_table(spark, root, "participants_test"))


def typed_participants(df: DataFrame) -> DataFrame:
    """NaN in double columns read as NULL; everything else unchanged."""
    return df.select(*[
        C.nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
        for f in df.schema.fields])


def labelled(df: DataFrame) -> DataFrame:
    """Training rows that carry the label."""
    return df.where(F.col(LABEL).isNotNull())


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Integer and double columns (the id is text and never numeric)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.DoubleType, T.IntegerType, T.LongType, T.FloatType))]


def combine_participants(train: DataFrame, test: DataFrame) -> DataFrame:
    """One table of both splits with a `split` column and normalised season text.

    Test rows get NULL in the train-only columns.
    """
    both = (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True))
    ordered = ["id", "split", *[c for c in train.columns if c != "id"]]
    return both.select(*[
        C.season_text(c).alias(c) if c in SEASON_COLUMNS else F.col(c) for c in ordered])


def load_combined(spark: SparkSession, root: str) -> DataFrame:
    return combine_participants(load_participants(spark, root), load_participants_test(spark, root))
