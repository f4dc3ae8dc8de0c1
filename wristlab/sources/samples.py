"""Wrist-sample preparation: typed, de-duplicated and worn-only views.

Devices re-deliver some samples; rows with the same id and step are copies and count once.  NaN
readings are treated as missing, and float channels are widened to double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.functions import columns as C
from wristlab.session import spread
from wristlab.sources.tables import SAMPLE_FLOAT_COLUMNS, WRIST_SAMPLES_SCHEMA, read_table

SAMPLE_COLUMNS = tuple(f.name for f in WRIST_SAMPLES_SCHEMA.fields)
CHUNK_STEPS = 1 << 18   # a chunk without gaps is about what one task is given


def typed_samples(raw: DataFrame) -> DataFrame:
    """NaN -> NULL and float channels widened to double; column names and order kept."""
    return raw.select(*[
        C.nan_to_null(c).cast("double").alias(c) if c in SAMPLE_FLOAT_COLUMNS else F.col(c)
        for c in SAMPLE_COLUMNS])


def distinct_samples(raw: DataFrame) -> DataFrame:
    """One row per delivered sample; only columns that are used later are shuffled."""
    return spread(typed_samples(raw), "id", "step").dropDuplicates(["id", "step"])


def chunked_samples(raw: DataFrame, chunk_steps: int = CHUNK_STEPS) -> DataFrame:
    """`distinct_samples` with `chunk`, the block of `chunk_steps` steps a sample lies in.

    The rows are shuffled by (id, chunk), so that windows and groupings by
    these columns need no further shuffle, and a long recording is spread
    over many tasks, each of which gets a bounded number of rows.
    """
    rows = typed_samples(raw).withColumn("chunk", F.floor(F.col("step") / F.lit(chunk_steps)))
    return spread(rows, "id", "chunk").dropDuplicates(["id", "chunk", "step"])


def worn_samples(raw: DataFrame) -> DataFrame:
    """Distinct worn samples with the derived per-row columns the features use.

    Adds chunk, m (acceleration magnitude), hour, night and period.  The wear
    filter comes before the de-duplication, so it is pushed into the Parquet scan.
    """
    worn = chunked_samples(raw.where(F.col("non_wear") == 0))
    return worn.select(
        "*",
        C.magnitude().alias("m"),
        C.hour_of_day().alias("hour"),
    ).withColumns({
        "night": C.is_night("hour"),
        "period": C.day_period("hour"),
    })


def load_samples(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wrist_samples")


def load_worn(spark: SparkSession, root: str) -> DataFrame:
    """The worn-sample view of the table under `root`."""
    return worn_samples(load_samples(spark, root))
