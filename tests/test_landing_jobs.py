"""Landing-area jobs: SQL agreement, rerun safety, merge order and incremental refresh."""

import os
import tempfile
from datetime import timezone

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root, duck
from wristlab.operators.reconciliation import reconcile_subjects
from wristlab.plans import landing_jobs, series_jobs
from wristlab.plans.reference import reference_sql
from wristlab.session import shared_copy
from wristlab.sources import landing, snapshots
from wristlab.sources.tables import WRIST_SAMPLES_SCHEMA, read_table


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="landing-"), name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", [("series_ids", ["id"]), ("latest_series_files", ["path"])])
def test_matches_sql(spark, scale, name, key):
    root = data_root(scale)
    df = getattr(landing_jobs, name)(spark, root)
    names, rows = duck(root, reference_sql(name))
    assert_same_rows(df, names, rows, key=key)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clean_samples_matches_sql_and_reruns(spark, scale):
    root = data_root(scale)
    out, bad = fresh("clean"), fresh("quarantine")
    df = landing_jobs.clean_samples(spark, root, out=out, quarantine=bad)
    names, rows = duck(root, reference_sql("clean_samples"))
    assert_same_rows(df, names, rows, key=["id", "step"])
    first = df.count()
    assert first == df.select("id", "step").distinct().count()
    again = landing_jobs.clean_samples(spark, root, out=out, quarantine=bad)
    assert again.count() == first
    assert any(d.startswith("id=") for d in os.listdir(out))
    raw = read_table(spark, root, "wrist_samples").count()
    quarantined = spark.read.parquet(bad)
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert quarantined.count() + duck(root, "SELECT count(*) FROM (SELECT * FROM wrist_samples) s "
                                            "WHERE non_wear IN (0, 1) AND weekday BETWEEN 1 AND 7 "
                                            "AND quarter BETWEEN 1 AND 4 AND time_of_day >= 0 "
                                            "AND time_of_day < 86400000000000 AND anglez BETWEEN -90 AND 90 "
                                            "AND isfinite(x) AND isfinite(y) AND isfinite(z) "
                                            "AND lower(CAST(x AS VARCHAR) || CAST(y AS VARCHAR) || CAST(z AS VARCHAR)) "
                                            "NOT LIKE '%nan%'")[1][0][0] == raw


def test_clean_samples_are_written_without_a_copy(spark, tmp_path, monkeypatch):
    copies = []
    monkeypatch.setattr(landing, "shared_copy", lambda rows: copies.append(rows) or shared_copy(rows))
    # Rows made up for the test: copies, zeros of both signs, other readings under the same key, and one invalid row.
    base = dict(id="00731946", step=1, x=0.1, y=0.2, z=0.9, enmo=0.0, anglez=10.0, non_wear=0, light=5.0,
                battery=4000.0, time_of_day=0, weekday=1, quarter=1, relative_day=-3)
    rows = [base, base, dict(base, enmo=-0.0), dict(base, light=None), dict(base, light=float("nan")), dict(base, step=None),
            dict(base, id=None), dict(base, weekday=8)]
    spark.createDataFrame(rows, WRIST_SAMPLES_SCHEMA).write.parquet(str(tmp_path / "wrist_samples.parquet"))
    clean = landing_jobs.clean_samples(spark, str(tmp_path), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert sorted(map(str, clean.select("id", "step", "enmo", "light").collect())) == [
        "Row(id='00731946', step=1, enmo=0.0, light=5.0)", "Row(id='00731946', step=1, enmo=0.0, light=None)",
        "Row(id='00731946', step=None, enmo=0.0, light=5.0)", "Row(id=None, step=1, enmo=0.0, light=5.0)"]
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "bad")).collect()] == ["weekday outside 1-7"]
    assert not copies


def test_validation_reasons(spark):
    # Rows made up for the test: one valid sample and one breaking each rule.
    base = dict(id="00731946", step=1, x=0.1, y=0.2, z=0.9, enmo=0.0, anglez=10.0, non_wear=0, light=5.0,
                battery=4000.0, time_of_day=0, weekday=1, quarter=1, relative_day=-3)
    bad = [dict(base, step=2, non_wear=2), dict(base, step=3, weekday=8), dict(base, step=4, quarter=0),
           dict(base, step=5, time_of_day=86_400_000_000_000), dict(base, step=6, anglez=91.0),
           dict(base, step=7, x=float("nan")), dict(base, step=8, y=float("inf")), dict(base, step=9, z=None)]
    schema = ("id string, step bigint, x float, y float, z float, enmo float, anglez float, non_wear int, "
              "light float, battery float, time_of_day bigint, weekday int, quarter int, relative_day int")
    df = spark.createDataFrame([base, base, *bad], schema)
    clean, quarantine = landing.split_samples(df)
    got = clean.collect()
    assert len(got) == 1 and got[0]["id"] == "00731946"
    reasons = {r["step"]: r["reason"] for r in quarantine.collect()}
    assert reasons == {2: "non_wear not 0 or 1", 3: "weekday outside 1-7", 4: "quarter outside 1-4",
                       5: "time_of_day outside the day", 6: "anglez outside -90..90",
                       7: "x missing or not finite", 8: "y missing or not finite", 9: "z missing or not finite"}


def test_latest_files_any_batch_order(spark):
    root = data_root("sf0.1")
    listing = read_table(spark, root, "series_files")
    whole = sorted(map(tuple, landing.merge_latest_files(None, listing).collect()))
    parts = listing.randomSplit([1.0, 1.0, 1.0], seed=7)
    for order in ([0, 1, 2], [2, 0, 1]):
        current = None
        for i in order:
            current = landing.merge_latest_files(current, parts[i])
        assert sorted(map(tuple, current.collect())) == whole
    table = fresh("current_files")
    for i in (1, 0, 2):
        landing.upsert_current_files(spark, parts[i], table)
    assert sorted(map(tuple, snapshots.current(spark, table).select(*landing.CURRENT_FILE_COLUMNS, "n_uploads", landing.UPLOAD_IDS)
                      .collect())) == whole


def test_feature_refresh_equals_full_build(spark):
    root = data_root("odd")
    table = fresh("features")
    listing = read_table(spark, root, "series_files")
    times = sorted(r[0] for r in listing.select("uploaded_at").where("uploaded_at IS NOT NULL").collect())
    cutoff = times[len(times) // 2]
    first = landing_jobs.subject_feature_refresh(spark, root, table=table)
    assert first.count() > 0
    refreshed = landing_jobs.subject_feature_refresh(spark, root, table=table, since=cutoff)
    full = series_jobs.series_features(spark, root).join(listing.select("id").distinct(), "id", "left_semi")
    a = sorted(map(tuple, refreshed.select(*full.columns).collect()))
    b = sorted(map(tuple, full.collect()))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert all((u is None and v is None) or u == v or abs(u - v) < 1e-9 for u, v in zip(x, y))


def test_merging_a_listing_again_changes_nothing(spark, tmp_path):
    from wristlab.plans.landing_jobs import latest_series_files
    table = str(tmp_path / "current")
    first = sorted(map(str, latest_series_files(spark, data_root("sf0.001"), table).collect()))
    assert sorted(map(str, latest_series_files(spark, data_root("sf0.001"), table).collect())) == first


def test_refresh_keeps_a_table_with_other_columns(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException
    from wristlab.plans.landing_jobs import subject_feature_refresh
    table = str(tmp_path / "features")
    snapshots.publish(spark.createDataFrame([("a", 1), ("b", 2)], "id string, other int"), table)
    with pytest.raises(AnalysisException):
        subject_feature_refresh(spark, data_root("sf0.001"), table)
    assert snapshots.current(spark, table).count() == 2


def test_schema_alignment_reads_the_files(spark, tmp_path):
    from wristlab.plans.participant_jobs import align_schemas
    for name, columns in (("participants", "id string, new_item int, sii int"), ("participants_test", "id string")):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r["column"]: r["kept"] for r in align_schemas(spark, str(tmp_path)).collect()}
    assert found == {"id": True, "new_item": False, "sii": True}


def test_a_stopped_write_leaves_the_table_whole(spark, tmp_path):
    """A new version made from the old one, whose write fails in the middle, changes nothing for readers."""
    table = str(tmp_path / "table")
    assert snapshots.current(spark, table) is None
    first = snapshots.publish(spark.range(10), table)
    broken = first.repartition(4).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.publish(broken, table)
    assert snapshots.current(spark, table).count() == 10
    snapshots.publish(snapshots.current(spark, table).where("id < 3"), table)
    assert snapshots.current(spark, table).count() == 3 and first.count() == 10


def test_refreshed_rows_are_those_uploaded_since(spark, tmp_path):
    root, table = data_root("sf0.001"), str(tmp_path / "features")
    uploads = duck(root, "SELECT id, max(coalesce(uploaded_at, TIMESTAMP '9999-01-01')) AS at FROM series_files GROUP BY id")[1]
    latest = sorted(at.replace(tzinfo=timezone.utc) for _, at in uploads if at.year < 9999)
    everyone = {r["id"]: r for r in landing_jobs.subject_feature_refresh(spark, root, table).collect()}
    cutoff = latest[len(latest) // 2]   # the time of an upload, which counts as new
    fresh_ids = {i for i, at in uploads if at.replace(tzinfo=timezone.utc) >= cutoff}
    found = {r["id"]: r for r in landing_jobs.subject_feature_refresh_since(spark, root, table, cutoff).collect()}
    assert set(found) == fresh_ids & set(everyone) and 0 < len(found) < len(everyone)
    saved = {r["id"]: r for r in snapshots.current(spark, table).collect()}
    assert set(saved) == set(everyone)
    assert all(saved[i] == everyone[i] for i in set(everyone) - fresh_ids)
    assert all(r["wear_time_ratio"] == 1 and r["wear_consistency"] == 1 for r in found.values())


def test_subjects_are_traced_through_all_tables(spark):
    # Subjects made up for the test, one for every status.
    frame = spark.createDataFrame
    train, test = frame([("a",), ("b",), ("c",), ("d",), ("e",)], "id string"), frame([("f",), ("a",)], "id string")
    files = frame([("a", "p1", "train"), ("a", "p1", "train"), ("a", "p2", "test"), ("c", "p3", "test"), ("e", "p4", "train"), ("g", "p5", "train")],
                  "id string, path string, split string")
    samples = frame([("a", 1, 0), ("a", 1, 0), ("a", 2, 1), ("d", 1, 0), ("e", 5, 1), ("A", 1, 0)], "id string, step long, non_wear int")
    assert sorted(map(tuple, reconcile_subjects(train, test, files, samples).collect())) == [
        ("A", False, False, 0, 1, 1, False, "unknown"), ("a", True, True, 2, 2, 1, False, "usable"),
        ("b", True, False, 0, 0, 0, False, "no_recording"), ("c", True, False, 1, 0, 0, True, "not_delivered"),
        ("d", True, False, 0, 1, 1, False, "not_listed"), ("e", True, False, 1, 1, 0, False, "never_worn"),
        ("f", False, True, 0, 0, 0, False, "no_recording"), ("g", False, False, 1, 0, 0, True, "unknown")]


def test_every_subject_is_traced_once(spark):
    root = data_root("odd")
    found = landing_jobs.subject_reconciliation(spark, root).collect()
    ids = duck(root, "SELECT id FROM participants UNION SELECT id FROM participants_test UNION SELECT id FROM series_files "
                     "UNION SELECT id FROM wrist_samples")[1]
    assert sorted(r["id"] for r in found) == sorted(i for i, in ids)
    assert sum(r["n_samples"] for r in found) == duck(root, "SELECT count(*) FROM (SELECT DISTINCT id, step FROM wrist_samples)")[1][0][0]
