"""Saved tables that are replaced safely.

A table is a folder of numbered versions.  A new version is written in full
beside the others; an empty file with its number, created last, makes it the
current one.  A stop at any point leaves the version before it readable, and
readers that have begun with it can finish.  Older versions stay until their
owner removes them.  A table has one writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

PUBLISHED = "_published"


def _folder(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def _versions(spark: SparkSession, table: str) -> list[str]:
    """Names of the published versions, oldest first: a number of fixed width and the folder with the data."""
    files, place = _folder(spark, f"{table}/{PUBLISHED}")
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def current(spark: SparkSession, table: str) -> DataFrame | None:
    """The version published last, or None if there is none."""
    versions = _versions(spark, table)
    return spark.read.parquet(f"{table}/{versions[-1].split('.')[1]}") if versions else None


def publish(rows: DataFrame, table: str) -> DataFrame:
    """Save `rows` as the new version of `table` and read it back; `rows` may come from the version before."""
    spark = rows.sparkSession
    number, data = len(_versions(spark, table)), f"data-{uuid.uuid4().hex}"
    rows.write.parquet(f"{table}/{data}")
    files, marker = _folder(spark, f"{table}/{PUBLISHED}/{number:012d}.{data}")
    files.create(marker, False).close()
    return spark.read.parquet(f"{table}/{data}")
