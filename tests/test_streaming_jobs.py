"""Streaming jobs: results after all input equal the batch answers, across
batches, repeats in later files, and a stop and restart from saved progress."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from wristlab.plans import streaming_jobs
from wristlab.plans.reference import reference_sql
from wristlab.session import shared_copy
from wristlab.sources import landing
from wristlab.sources.tables import WRIST_SAMPLES_SCHEMA, read_table
from wristlab.streaming import samples as stream


@pytest.fixture(scope="module")
def feed(spark):
    """The odd sample table cut into six files in shuffled order; a slice of rows
    is delivered again in a later file."""
    src = data_root("odd")
    raw = read_table(spark, src, "wrist_samples").withColumn("_r", F.rand(seed=3))
    parts = raw.randomSplit([1.0] * 6, seed=11)
    repeats = parts[0].where(F.col("_r") < 0.05)
    parts[5] = parts[5].unionByName(repeats)
    folder = tempfile.mkdtemp(prefix="feed-")
    paths = []
    for i, part in enumerate(parts):
        path = os.path.join(folder, f"part{i}")
        part.drop("_r").coalesce(1).write.parquet(path)
        paths.append(next(os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")))
    return src, paths


def landing_folder(paths, upto):
    """A folder holding the first `upto` delivered files."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for i, p in enumerate(paths[:upto]):
        os.symlink(p, os.path.join(folder, f"wrist_samples_{i}.parquet"))
    return folder


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="stream-"), name)


def test_ingest_with_restart(spark, feed):
    src, paths = feed
    table, quarantine, ckpt = fresh("clean"), fresh("quarantine"), fresh("ckpt")
    first = landing_folder(paths, 3)
    stream.ingest_samples(spark, os.path.join(first, "*.parquet"), table, quarantine, ckpt, files_per_batch=1)
    for i in range(3, 6):
        os.symlink(paths[i], os.path.join(first, f"wrist_samples_{i}.parquet"))
    stream.ingest_samples(spark, os.path.join(first, "*.parquet"), table, quarantine, ckpt, files_per_batch=2)
    df = stream.read_clean_table(spark, table)
    names, rows = duck(src, reference_sql("clean_samples"))
    assert_same_rows(df, names, rows, key=["id", "step"])


@pytest.mark.parametrize("job,sql,key", [
    (stream.daily_wear, "streaming_daily_wear", ["id", "relative_day"]),
    (stream.hourly_profile, "hourly_profile", ["id", "hour"]),
])
def test_aggregates_with_restart(spark, feed, job, sql, key):
    src, paths = feed
    table, ckpt = fresh("table"), fresh("ckpt")
    folder = landing_folder(paths, 2)
    job(spark, os.path.join(folder, "*.parquet"), table, ckpt, files_per_batch=1)
    for i in range(2, 6):
        os.symlink(paths[i], os.path.join(folder, f"wrist_samples_{i}.parquet"))
    job(spark, os.path.join(folder, "*.parquet"), table, ckpt, files_per_batch=3)
    names, rows = duck(src, reference_sql(sql))
    df = spark.read.parquet(table).select(*names)
    assert_same_rows(df, names, rows, key=key, rel=1e-9)


def test_registered_jobs_match_batch_answers(spark):
    root = data_root("sf0.001")
    for name, sql, key in (("incremental_sample_ingest", "clean_samples", ["id", "step"]),
                           ("streaming_daily_wear", "streaming_daily_wear", ["id", "relative_day"]),
                           ("streaming_hourly_profile", "hourly_profile", ["id", "hour"])):
        df = getattr(streaming_jobs, name)(spark, root)
        names, rows = duck(root, reference_sql(sql))
        assert_same_rows(df, names, rows, key=key)


def test_ingest_writes_few_files_per_subject(spark):
    """A task writes the subjects of its range alone, not a file for every subject."""
    rows = spark.range(4000).select(
        F.concat(F.lit("s"), F.col("id") % 40).alias("id"), F.col("id").alias("step"),
        *[F.lit(0.5).cast("float").alias(c) for c in ("x", "y", "z", "enmo", "anglez")], F.lit(0).alias("non_wear"),
        *[F.lit(1.0).cast("float").alias(c) for c in ("light", "battery")], F.lit(0).cast("long").alias("time_of_day"),
        F.lit(1).alias("weekday"), F.lit(1).alias("quarter"), F.lit(1).alias("relative_day"))
    source, table = fresh("many"), fresh("clean")
    rows.write.parquet(source)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream.ingest_samples(spark, source, table, fresh("quarantine"), fresh("ckpt"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    clean = stream.read_clean_table(spark, table)
    assert clean.count() == 4000
    assert len(clean.inputFiles()) <= 40 + int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_odd_rows_in_a_new_and_a_filled_table(spark, tmp_path):
    """Copies count once, negative zeros are plain ones, and readings that differ under one key all stay."""
    # Rows made up for the test.
    base = dict(id="4e000123", step=1, x=0.1, y=0.2, z=0.9, enmo=0.5, anglez=10.0, non_wear=0, light=5.0,
                battery=4000.0, time_of_day=0, weekday=1, quarter=1, relative_day=1)
    first = [base, base, dict(base, light=float("nan")), dict(base, light=None), dict(base, step=2, anglez=-0.0),
             dict(base, step=2, anglez=0.0), dict(base, step=None), dict(base, id=None), dict(base, step=9, weekday=8)]
    later = [base, dict(base, step=3, enmo=-0.0), dict(base, step=3, enmo=0.0), dict(base, step=9, weekday=8)]
    table, quarantine, ckpt = (str(tmp_path / name) for name in ("clean", "quarantine", "ckpt"))
    seen = []
    for rows in (first, later):
        spark.createDataFrame(rows, WRIST_SAMPLES_SCHEMA).write.mode("append").parquet(str(tmp_path / "source"))
        stream.ingest_samples(spark, str(tmp_path / "source"), table, quarantine, ckpt)
        seen.append(sorted(map(str, stream.read_clean_table(spark, table).select("id", "step", "enmo", "anglez", "light").collect())))
    row = "Row(id={}, step={}, enmo={}, anglez={}, light={})".format
    new = [row("'4e000123'", 1, 0.5, 10.0, 5.0), row("'4e000123'", 1, 0.5, 10.0, None), row("'4e000123'", 2, 0.5, 0.0, 5.0),
           row("'4e000123'", None, 0.5, 10.0, 5.0), row(None, 1, 0.5, 10.0, 5.0)]
    assert seen == [sorted(new), sorted([*new, row("'4e000123'", 3, 0.0, 10.0, 5.0)])]
    assert spark.read.parquet(quarantine).count() == 2


def test_a_new_table_takes_one_shuffle_and_no_copy(spark, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(landing, "shared_copy", lambda rows: copies.append(rows) or shared_copy(rows))
    table, quarantine, ckpt = (str(tmp_path / name) for name in ("clean", "quarantine", "ckpt"))
    stream.ingest_samples(spark, streaming_jobs.sample_source(data_root("odd")), table, quarantine, ckpt)
    assert not copies
    clean, _ = landing.split_samples(read_table(spark, data_root("odd"), "wrist_samples"), ranged=True)
    assert clean._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
