"""Structured Streaming jobs over arriving wrist-sample files.

* `ingest_samples` keeps the clean sample table current.  Each micro-batch is
  validated, invalid rows are written to a per-batch quarantine folder
  (overwritten, so a replayed batch never duplicates them), and valid
  distinct rows are anti-joined against the clean table on (id, step) before
  they are appended.  No streaming state is kept, repeats arriving in later
  batches are still dropped, and a replayed batch appends nothing twice.
* `daily_wear` and `hourly_profile` maintain keyed aggregate tables.  Repeats
  are dropped by streaming de-duplication on (id, step) (the key of a
  delivered sample), the aggregation state lives in the checkpoint, and each
  batch rewrites the keyed table from the complete aggregate.  No watermark
  is set, because rows of any lateness must count.

Every job keeps its progress in `checkpoint`; restarting with the same
checkpoint resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.functions import columns as C
from wristlab.sources.landing import split_samples, write_clean
from wristlab.sources.samples import SAMPLE_COLUMNS, typed_samples
from wristlab.sources.tables import WRIST_SAMPLES_SCHEMA, saved_table

CLEAN_SCHEMA = (
    "step bigint, x double, y double, z double, enmo double, anglez double, non_wear int, light double, "
    "battery double, time_of_day bigint, weekday int, quarter int, relative_day int, id string")


def sample_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Wrist samples arriving as Parquet files matching `source` (a folder or a glob)."""
    reader = spark.readStream.schema(WRIST_SAMPLES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    """The clean sample table (id as text), empty when it does not exist yet."""
    if saved_table(spark, table) is None:
        df = spark.createDataFrame([], CLEAN_SCHEMA)
    else:
        df = spark.read.option("basePath", table).schema(CLEAN_SCHEMA).parquet(table)
    return df.select(*SAMPLE_COLUMNS)


def _run(query, until_stopped: bool) -> None:
    if until_stopped:
        query.awaitTermination()


def ingest_samples(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Stream arriving samples into the clean table partitioned by id.

    With `available_now`, all files present are processed and the call
    returns when done; otherwise the running query is returned.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        def save_invalid(bad: DataFrame) -> None:
            (bad.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}"))

        new_table = saved_table(batch.sparkSession, table) is None
        clean, _ = split_samples(batch, save_invalid, ranged=new_table)
        if not new_table:
            existing = read_clean_table(batch.sparkSession, table).select("id", "step")
            clean = clean.join(existing, ["id", "step"], "left_anti")
        write_clean(clean, table, mode="append", ranged=new_table)

    writer = (sample_stream(spark, source, files_per_batch).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    _run(query, available_now)
    return query


def _keyed_table_writer(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return write


def _aggregate_stream(spark: SparkSession, source: str, aggregate, table: str, checkpoint: str,
                      files_per_batch: int | None, available_now: bool):
    stream = typed_samples(sample_stream(spark, source, files_per_batch)).dropDuplicates(["id", "step"])
    writer = (aggregate(stream).writeStream.outputMode("complete")
              .foreachBatch(_keyed_table_writer(table)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    _run(query, available_now)
    return query


def daily_wear_counts(samples: DataFrame) -> DataFrame:
    """Worn and not-worn sample counts per subject and day offset."""
    return samples.groupBy("id", "relative_day").agg(
        F.count_if(F.col("non_wear") == 0).alias("worn"),
        F.count_if(F.coalesce(F.col("non_wear") != 0, F.lit(True))).alias("not_worn"))


def hourly_means(samples: DataFrame) -> DataFrame:
    """Mean movement and row count per subject and hour of day over worn samples."""
    worn = samples.where(F.col("non_wear") == 0).select(
        "id", C.hour_of_day().alias("hour"), C.magnitude().alias("m"))
    return worn.groupBy("id", "hour").agg(F.avg("m").alias("mean_magnitude"),
                                          F.count(F.lit(1)).alias("n_rows"))


def daily_wear(spark: SparkSession, source: str, table: str, checkpoint: str,
               files_per_batch: int | None = None, available_now: bool = True):
    """Keep the (id, relative_day) wear-count table current as samples arrive."""
    return _aggregate_stream(spark, source, daily_wear_counts, table, checkpoint, files_per_batch, available_now)


def hourly_profile(spark: SparkSession, source: str, table: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True):
    """Keep the (id, hour) mean-movement table current as samples arrive."""
    return _aggregate_stream(spark, source, hourly_means, table, checkpoint, files_per_batch, available_now)
