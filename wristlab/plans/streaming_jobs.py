"""Streaming jobs run over the sample files present under `root`, then read back.

The sample feed is every Parquet file named `wrist_samples*.parquet` in the
folder, so files that land later are picked up by the next run with the same
checkpoint.  Without explicit paths, outputs and checkpoints go to fresh
folders under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wristlab.sources.landing import scratch_path
from wristlab.streaming import samples as stream


def sample_source(root: str) -> str:
    return os.path.join(root, "wrist_samples*.parquet")


def incremental_sample_ingest(spark: SparkSession, root: str, table: str | None = None,
                              quarantine: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Stream the delivered samples into the clean table; return the table."""
    table = table or scratch_path(spark, "clean_stream")
    quarantine = quarantine or scratch_path(spark, "quarantine_stream")
    checkpoint = checkpoint or scratch_path(spark, "ingest_checkpoint")
    stream.ingest_samples(spark, sample_source(root), table, quarantine, checkpoint)
    return stream.read_clean_table(spark, table)


def streaming_daily_wear(spark: SparkSession, root: str, table: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Per-subject daily worn and not-worn counts kept current from the stream."""
    table = table or scratch_path(spark, "daily_wear")
    checkpoint = checkpoint or scratch_path(spark, "daily_wear_checkpoint")
    stream.daily_wear(spark, sample_source(root), table, checkpoint)
    return spark.read.parquet(table).select("id", "relative_day", "worn", "not_worn")


def streaming_hourly_profile(spark: SparkSession, root: str, table: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Per-subject hourly mean movement kept current from the stream."""
    table = table or scratch_path(spark, "hourly_profile")
    checkpoint = checkpoint or scratch_path(spark, "hourly_checkpoint")
    stream.hourly_profile(spark, sample_source(root), table, checkpoint)
    return spark.read.parquet(table).select("id", "hour", "mean_magnitude", "n_rows")
