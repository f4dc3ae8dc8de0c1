"""Tracing subjects through the tables that should know them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FLAGS = ("in_train", "in_test", "filed_train", "filed_test")
COUNTS = ("n_files", "n_samples", "n_worn")


def reconcile_subjects(train: DataFrame, test: DataFrame, files: DataFrame, samples: DataFrame) -> DataFrame:
    """One row per id found in any of the four tables, with where it is known and why it has or lacks features.

    The tables are reduced to flags and counts, stacked and added up by id, so
    no table is joined to another.  Repeated uploads of a path and repeated
    deliveries of a sample count once.
    """
    def known(rows: DataFrame, **values) -> DataFrame:
        filled = {**dict.fromkeys(FLAGS, F.lit(False)), **dict.fromkeys(COUNTS, F.lit(0)), **values}
        return rows.select("id", *[filled[c].cast("boolean").alias(c) for c in FLAGS], *[filled[c].cast("long").alias(c) for c in COUNTS])

    paths = files.groupBy("id", "path").agg(F.bool_or(F.col("split") == "train").alias("train"), F.bool_or(F.col("split") == "test").alias("test"))
    steps = samples.groupBy("id", "step").agg(F.max((F.col("non_wear") == 0).cast("int")).alias("worn"))
    stacked = reduce(DataFrame.unionByName, [
        known(train, in_train=F.lit(True)), known(test, in_test=F.lit(True)),
        known(paths, filed_train=F.col("train"), filed_test=F.col("test"), n_files=F.lit(1)),
        known(steps, n_samples=F.lit(1), n_worn=F.coalesce("worn", F.lit(0)))])
    subjects = stacked.groupBy("id").agg(*[F.bool_or(c).alias(c) for c in FLAGS], *[F.sum(c).alias(c) for c in COUNTS])
    misfiled = (F.col("filed_train") & ~F.col("in_train")) | (F.col("filed_test") & ~F.col("in_test"))
    status = (F.when(~F.col("in_train") & ~F.col("in_test"), "unknown")
              .when((F.col("n_files") == 0) & (F.col("n_samples") == 0), "no_recording")
              .when(F.col("n_samples") == 0, "not_delivered")
              .when(F.col("n_files") == 0, "not_listed")
              .when(F.col("n_worn") == 0, "never_worn")
              .otherwise("usable"))
    return subjects.select("id", "in_train", "in_test", *COUNTS, misfiled.alias("misfiled"), status.alias("status"))
