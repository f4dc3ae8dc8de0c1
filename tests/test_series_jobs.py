"""Series jobs against their plain-SQL statements on the sample tables."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from wristlab import session
from wristlab.operators import series
from wristlab.plans import series_jobs
from wristlab.plans.reference import reference_sql
from wristlab.sources import samples

KEYS = {
    "period_stats": ["id"],
    "activity_threshold": ["id"],
    "sleep_quality": ["id"],
    "position_changes": ["id"],
    "intensity_shares": ["id"],
    "peaks_per_day": ["id"],
    "hourly_profile": ["id", "hour"],
    "circadian_rhythm": ["id"],
    "quantile_entropy": ["id"],
    "weekend_contrast": ["id"],
    "wear_stats": ["id"],
    "light_exposure": ["id"],
    "battery_usage": ["id"],
    "coverage": ["id"],
    "weekday_regularity": ["id"],
    "shape_moments": ["id", "channel"],
    "linear_trend": ["id", "channel"],
    "direction_changes": ["id"],
    "sustained_activity": ["id"],
    "daily_distance": ["id", "day"],
    "monthly_distance": ["id", "month"],
    "sample_time": ["id", "step"],
    "duplicate_samples": ["id"],
    "longest_wear_streak": ["id"],
    "cohort_activity_summary": ["age_band", "sii"],
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_job_matches_sql(spark, scale, name):
    root = data_root(scale)
    df = getattr(series_jobs, name)(spark, root)
    names, rows = duck(root, reference_sql(name))
    assert_same_rows(df, names, rows, key=KEYS[name], rel=1e-6)


# Single-feature jobs whose columns reappear in the whole feature table.
PARTS = ["period_stats", "sleep_quality", "intensity_shares", "peaks_per_day", "circadian_rhythm",
         "quantile_entropy", "weekend_contrast", "light_exposure", "battery_usage", "coverage",
         "weekday_regularity", "direction_changes", "sustained_activity"]


def test_feature_table_agrees_with_single_jobs(spark):
    root = data_root("odd")
    whole = {r["id"]: r.asDict() for r in series_jobs.series_features(spark, root).collect()}
    assert len(whole) > 0
    for name in PARTS:
        for r in getattr(series_jobs, name)(spark, root).collect():
            row = whole[r["id"]]
            for k, v in r.asDict().items():
                assert close(v, row[k]), (name, k, v, row[k])
    shapes = {(r["id"], r["channel"]): r for r in series_jobs.shape_moments(spark, root).collect()}
    trends = {(r["id"], r["channel"]): r for r in series_jobs.linear_trend(spark, root).collect()}
    for i, row in whole.items():
        assert close(row["x_skewness"], shapes[(i, "x")]["skewness"])
        assert close(row["x_kurtosis"], shapes[(i, "x")]["kurtosis"])
        assert close(row["x_trend"], trends[(i, "x")]["trend"])
        assert row["wear_time_ratio"] == 1.0 and row["wear_consistency"] == 1


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if not isinstance(a, float) and not isinstance(b, float):
        return a == b
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def test_small_chunks_give_the_same_sequence_features(spark):
    """Chunk boundaries (many per subject, some chunks shorter than the trailing mean) must not change ordered features."""
    from wristlab.operators import series
    from wristlab.sources.samples import chunked_samples, load_samples, load_worn
    worn = load_worn(spark, data_root("odd"))
    for fn, steps in product((series.position_changes, series.sustained_activity, series.direction_changes,
                              series.battery_usage), (997, 13, 5)):
        a = sorted(map(tuple, fn(worn).collect()))
        b = sorted(map(tuple, fn(worn, chunk_steps=steps).collect()))
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert all(close(u, v) if isinstance(u, float) else u == v for u, v in zip(x, y)), (fn, x, y)
    samples = load_samples(spark, data_root("odd"))
    a, *others = [sorted(map(tuple, series.longest_wear_streak(chunked_samples(samples, steps)).collect()))
                  for steps in (1 << 20, 997, 13, 5)]
    assert all(b == a for b in others)


def test_series_features_saved_as_csv(spark):
    import os
    import tempfile
    out = os.path.join(tempfile.mkdtemp(prefix="features-"), "features")
    df = series_jobs.series_features(spark, data_root("sf0.001"), out=out)
    back = series_jobs.saved_series_features(spark, out)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
    assert len(df.columns) == 50
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("accuracy", [2_000, 40])
def test_selected_quantiles_equal_buffered(spark, accuracy):
    """Ranks inside brackets, narrow ones too, give the quantiles of Spark's exact percentile, which buffers each group."""
    from wristlab.operators.quantiles import exact_quantiles
    from wristlab.sources.samples import load_worn
    worn = load_worn(spark, data_root("odd")).select("id", "m", "light")
    long = worn.selectExpr("id", "'m' AS channel", "m AS v").unionByName(
        worn.selectExpr("id", "'light' AS channel", "light AS v"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.95, 1.0]
    a = sorted(map(tuple, exact_quantiles(long, ["id", "channel"], "v", probs, accuracy=accuracy).collect()))
    buffered = long.groupBy("id", "channel").agg(F.percentile("v", F.array(*map(F.lit, probs))).alias("vs"), F.count("v").alias("n"))
    b = sorted((r["id"], r["channel"], q, v, r["n"]) for r in buffered.where("n > 0").collect() for q, v in zip(probs, r["vs"]))
    assert len(a) == len(b) > 0
    for x, y in zip(a, b):
        assert x[:2] == y[:2] and x[2] == y[2] and x[4] == y[4] and close(x[3], y[3]), (x, y)


def test_quantiles_of_one_large_group_with_ties(spark):
    """A group far larger than its brackets, half of it one value, spread over blocks."""
    import numpy as np
    from wristlab.operators.quantiles import exact_quantiles
    rows = spark.range(200_000).selectExpr("'a' AS k", "id % 7 AS block", "IF(id % 2 = 0, 0.5D, pmod(xxhash64(id), 1000003) / 1000003D) AS v")
    probs = [0.0, 0.001, 0.2, 0.25, 0.5, 0.74, 0.75, 0.9, 0.95, 1.0]
    got = {r["q"]: r["value"] for r in exact_quantiles(rows, ["k"], "v", probs, spread="block").collect()}
    want = np.quantile([r["v"] for r in rows.collect()], probs)
    assert sorted(got) == probs and all(close(got[q], float(w)) for q, w in zip(probs, want))


# Jobs that drop or count repeated samples, which a task holds in memory.
BOUNDED = [
    "coverage", "duplicate_samples", "sample_time", "wear_stats", "peaks_per_day", "monthly_distance",
    "direction_changes", "sustained_activity", "cohort_activity_summary", "daily_distance", "weekday_regularity",
    "longest_wear_streak", "intensity_shares", "quantile_entropy", "activity_threshold",
]


@pytest.mark.parametrize("name", BOUNDED)
def test_more_samples_fill_more_tasks(spark, monkeypatch, name):
    """Rows are shuffled into parts of bounded size, and the result is the same."""
    parts = []

    def counted(df, *keys):
        out = session.spread(df, *keys)
        parts.append(out.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return out

    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    for module in (samples, series, series_jobs):
        monkeypatch.setattr(module, "spread", counted)
    root = data_root("sf0.001")
    df = getattr(series_jobs, name)(spark, root)
    names, rows = duck(root, reference_sql(name))
    assert_same_rows(df, names, rows, key=KEYS[name], rel=1e-6)
    assert parts and max(parts) < 1000   # of about 4,000; a block of steps is never divided


def test_a_recording_without_gaps_fills_no_task(spark):
    from wristlab.sources.samples import SAMPLE_COLUMNS, chunked_samples
    dense = spark.range(1_200_000).select(*[
        F.format_string("%08d", F.col("id") % 1).alias(c) if c == "id" else F.col("id").alias(c) if c == "step" else F.lit(0).alias(c) for c in SAMPLE_COLUMNS])
    sizes = chunked_samples(dense).groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert sizes[1] == 1_200_000
    assert sizes[0] <= 600_000


def test_feature_aggregates_are_compiled(spark):
    """A plan marks compiled steps with a star; Spark leaves out those with too many fields."""
    rows = spark.range(40).select(
        F.lit("a").alias("id"), F.col("id").alias("step"), F.lit(1).alias("weekday"), F.lit(0).alias("non_wear"), F.lit(2).alias("relative_day"),
        (F.col("id") * 720_000_000_000).alias("time_of_day"), F.lit(1).alias("quarter"),
        *[(F.col("id") % 7).cast("float").alias(c) for c in ("x", "y", "z", "enmo", "anglez", "light", "battery")])
    worn = session.materialize(series.in_step_order(samples.worn_samples(rows).select(*series.FEATURE_INPUTS)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = series.subject_features(worn)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    steps = [line.strip(" :+-|") for line in plan.splitlines() if " HashAggregate(" in line]
    assert steps and all(step.startswith("*(") for step in steps)
