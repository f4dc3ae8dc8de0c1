"""Participant jobs against their plain-SQL statements, plus laws for the rest."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck
from wristlab.operators.codebook import codebook_counts
from wristlab.operators.label_audit import audit_labels
from wristlab.plans import participant_jobs
from wristlab.plans.reference import reference_sql

KEYS = {
    "participant_load": ["id", "split"],
    "age_band": ["id", "split"],
    "ratio_features": ["id", "split"],
    "score_band": ["id"],
    "align_schemas": ["column"],
    "column_roles": ["field"],
    "data_dictionary_check": ["field"],
    "missing_profile": ["column"],
    "correlation_matrix": ["a", "b"],
    "target_correlation": ["column"],
    "class_counts": ["pair", "a", "b"],
    "score_by_class": ["sii", "pciat_total"],
    "score_histogram": ["sex", "bin"],
    "density_curve": ["sex", "point"],
    "dispersion_screen": ["column"],
    "winsorize": ["id", "column"],
    "zero_to_mean": ["id", "column"],
    "impute_mean": ["id", "column"],
    "impute_mode": ["id", "column"],
    "impute_knn": ["id", "column"],
    "minmax_scale": ["id", "column"],
    "standard_scale": ["id", "column"],
    "robust_scale": ["id", "column"],
    "feature_selection": ["feature"],
}


def test_missing_profile_is_ordered(spark):
    rows = participant_jobs.missing_profile(spark, data_root("sf0.01")).collect()
    pcts = [r["pct_missing"] for r in rows]
    assert pcts == sorted(pcts, reverse=True)


def test_target_correlation_is_ordered(spark):
    rows = participant_jobs.target_correlation(spark, data_root("sf0.01")).collect()
    rs = [r["r"] for r in rows]
    present = [r for r in rs if r is not None]
    assert present == sorted(present, reverse=True)
    assert rs[:len(present)] == present


def test_stratified_folds_balance_and_repeat(spark):
    root = data_root("sf0.1")
    first = participant_jobs.stratified_folds(spark, root)
    counts = first.groupBy("sii", "fold").count().collect()
    per_class = {}
    for r in counts:
        per_class.setdefault(r["sii"], []).append(r["count"])
    for sii, cs in per_class.items():
        cs = cs + [0] * (5 - len(cs))
        assert max(cs) - min(cs) <= 1, (sii, cs)
    again = participant_jobs.stratified_folds(spark, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    n_labelled = duck(root, "SELECT count(*) FROM participants WHERE sii IS NOT NULL")[1][0][0]
    assert first.count() == n_labelled == first.select("id").distinct().count()


def test_participant_load_writes_and_reruns(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="participants-"), "combined")
    root = data_root("odd")
    a = participant_jobs.participant_load(spark, root, out=out).count()
    b = participant_jobs.participant_load(spark, root, out=out).count()
    assert a == b == spark.read.parquet(out).count()
    seasons = {r[0] for r in spark.read.parquet(out).select("enroll_season").distinct().collect()}
    assert seasons <= {"Spring", "Summer", "Fall", "Winter", None}


def test_feature_selection_saves_manifest(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="manifest-"), "manifest")
    rows = participant_jobs.feature_selection(spark, data_root("sf0.01"), manifest_path=out).collect()
    saved = [json.loads(line) for f in os.listdir(out) if f.endswith(".json")
             for line in open(os.path.join(out, f)) if line.strip()]
    assert len(saved) == 1
    assert sorted(saved[0]["numerical"]) == sorted(r["feature"] for r in rows if r["role"] == "numeric")
    assert sorted(saved[0]["categorical"]) == sorted(r["feature"] for r in rows if r["role"] == "categorical")
    assert "age" not in saved[0]["numerical"] and not any(f.startswith("pciat") for f in saved[0]["numerical"])


def test_pair_correlations_edge_cases(spark):
    from wristlab.operators.profiling import correlation_matrix
    # Made-up rows: a constant column, pairs sharing one row, none or two rows.
    df = spark.createDataFrame([(1.0, 0.1, None, 5.0), (2.0, 0.1, None, None), (3.0, 0.1, 7.0, 1.0),
                                (4.0, 0.1, None, None)], "a double, b double, c double, d double")
    got = {(r["a"], r["b"]): (r["r"], r["n"]) for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert got == {("a", "b"): (None, 4), ("a", "c"): (None, 1), ("a", "d"): (-1.0, 2),
                   ("b", "c"): (None, 1), ("b", "d"): (None, 2), ("c", "d"): (None, 1)}


def test_answers_are_decoded_and_counted(spark):
    # Answers and a dictionary made up for the test.
    frame = spark.createDataFrame
    dictionary = frame([("s", " season ", "Spring, Summer,", None), ("s", "season", "Spring, Summer,", None), ("z", "zone", "0, 1", "0=Needs work, 1 = a=b"),
                        ("t", "only_train", "1,2", None), ("x", "gone", "0", None), ("n", "free", None, None)],
                       "instrument string, field string, field_values string, value_labels string")
    train = frame([(" SPRING", 1.0, 2, 7.0), ("autumn ", 1.5, None, 7.0), ("", None, 9, 7.0), ("summer", 0.0, 1, 7.0)],
                  "season string, zone double, only_train int, free double")
    test = frame([("Spring", 1.0), (None, None)], "season string, zone double")
    assert sorted(map(tuple, codebook_counts(dictionary, train, test).collect())) == [
        ("only_train", "1", None, True, 1, None), ("only_train", "2", None, True, 1, None), ("only_train", "9", None, False, 1, None),
        ("season", "Spring", None, True, 1, 1), ("season", "Summer", None, True, 1, 0), ("season", "autumn", None, False, 1, 0),
        ("zone", "0", "Needs work", True, 1, 0), ("zone", "1", "a=b", True, 1, 1), ("zone", "1.5", None, False, 1, 0)]


def test_counted_answers_add_up(spark):
    root = data_root("odd")
    totals = {}
    for r in participant_jobs.codebook_counts(spark, root).collect():
        totals[r["field"]] = totals.get(r["field"], 0) + r["n_train"]
    assert len(totals) == 34
    for field, n in totals.items():
        assert n == duck(root, f"SELECT count(*) FROM participants WHERE trim(CAST({field} AS VARCHAR)) <> ''")[1][0][0]


def test_labels_are_checked_against_answers(spark):
    # Answers made up for the test: n items of value v, the others missing or outside 0 to 5.
    def row(name, n, v, sii, total=None, rest=None):
        return (name, sii, total, *[v] * n, *[rest] * (20 - n))
    rows = [row("none", 20, 1, None), row("empty", 0, 0, 2, rest=9), row("low", 20, 1, 1), row("total", 20, 1, 0, 21), row("open", 18, 1, 0, 18),
            row("wide", 14, 2, 1, rest=-1), row("sure", 20, 4, 3, 80)]
    items = [f"q{i}" for i in range(20)]
    people = spark.createDataFrame(rows, "id string, sii int, total int, " + ", ".join(f"{i} int" for i in items))
    assert [tuple(r) for r in audit_labels(people, items, "sii", "total").collect()] == [
        ("none", None, 0, 20, 20, 0, 0, "unlabelled"), ("empty", 2, 20, 0, 100, 0, 3, "unsupported"), ("low", 1, 0, 20, 20, 0, 0, "contradicted"),
        ("total", 0, 0, 20, 20, 0, 0, "contradicted"), ("open", 0, 2, 18, 28, 0, 0, "certain"), ("wide", 1, 6, 28, 58, 0, 2, "uncertain"),
        ("sure", 3, 0, 80, 80, 3, 3, "certain")]
