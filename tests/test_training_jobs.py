"""Training jobs, checked by their laws (trained models have no exact SQL answer)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root, duck
from wristlab.operators import metrics
from wristlab.plans import training_jobs as T

ROOT = "sf0.1"


@pytest.fixture(scope="module")
def prepared(spark):
    return T._prepared(spark, data_root(ROOT))


def test_training_table_shape(spark):
    root = data_root(ROOT)
    table = T.training_table(spark, root)
    n_labelled = duck(root, "SELECT count(*) FROM participants WHERE sii IS NOT NULL")[1][0][0]
    assert table.count() == n_labelled == table.select("id").distinct().count()
    cols = set(table.columns)
    assert "age" not in cols
    assert not any(c.startswith("pciat") for c in cols)
    assert {"bfp_bmi", "hydration_status", "x_trend", "movement_entropy"} <= cols


def test_clean_features_blocks(spark, prepared):
    rows, _, numeric, categorical = prepared
    assert rows.columns[:2 + len(categorical)] == ["id", "sii", *categorical]
    dtypes = dict(rows.dtypes)
    assert all(dtypes[c] == "bigint" for c in categorical)
    assert all(dtypes[c] == "double" for c in numeric)


def test_cross_validated_training_laws(spark):
    root = data_root(ROOT)
    oof = T.cross_validated_training(spark, root).cache()
    n_labelled = duck(root, "SELECT count(*) FROM participants WHERE sii IS NOT NULL")[1][0][0]
    assert oof.count() == n_labelled == oof.select("id").distinct().count()
    per = oof.groupBy("sii", "fold").count().collect()
    by_class = {}
    for r in per:
        by_class.setdefault(r["sii"], []).append(r["count"])
    for cs in by_class.values():
        cs = cs + [0] * (5 - len(cs))
        assert max(cs) - min(cs) <= 1
    tuned = metrics.quadratic_kappa(oof, "sii", "oof_class").first()["qwk"]
    default = metrics.quadratic_kappa(
        oof.withColumn("p", F.when(F.col("oof_score") < 0.5, 0).when(F.col("oof_score") < 1.5, 1)
                       .when(F.col("oof_score") < 2.5, 2).otherwise(3)), "sii", "p").first()["qwk"]
    assert tuned > 0.1
    assert tuned >= default - 1e-12


def test_test_predictions_cover_every_test_row(spark):
    root = data_root(ROOT)
    out = os.path.join(tempfile.mkdtemp(prefix="submission-"), "submission")
    preds = T.test_predictions(spark, root, out=out)
    got = {r["id"]: r["sii"] for r in preds.collect()}
    ids = [r[0] for r in duck(root, "SELECT id FROM participants_test")[1]]
    assert sorted(got) == sorted(ids)
    assert set(got.values()) <= {0, 1, 2, 3}
    back = spark.read.option("header", True).csv(out)
    assert back.columns == ["id", "sii"] and back.count() == len(ids)


def test_training_curve_laws(spark):
    curve = T.training_curve(spark, data_root("sf0.01"), rounds=30).collect()
    assert [r["round"] for r in curve] == list(range(1, 31))
    assert all(r["rmse"] > 0 for r in curve)
    assert curve[-1]["rmse"] < curve[0]["rmse"]


def test_parameter_search_saves_best(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="params-"), "best")
    table = T.parameter_search(spark, data_root("sf0.01"), n_trials=6, folds=2, rungs=((2, 1), (6, 2)), out=out).collect()
    assert sorted(r["trial"] for r in table) == list(range(6)) and sum(r["best"] for r in table) == 1
    text = "".join(open(os.path.join(out, f)).read() for f in os.listdir(out) if f.startswith("part-"))
    best = json.loads(text)
    chosen = [r for r in table if r["best"]][0]
    assert {name: chosen[name] for name in best} == best
    assert chosen["fitted_rounds"] == 6 and sorted(r["fitted_rounds"] for r in table) == [2, 2, 2, 2, 6, 6]
    assert all((r["qwk"] is not None) <= (r["fitted_rounds"] == 6) and 1 <= r["rounds"] <= r["fitted_rounds"] for r in table)


def test_trials_are_drawn_within_their_ranges(spark):
    trials = T.sample_trials(spark, 400).collect()
    assert trials == T.sample_trials(spark, 400).collect()
    for name in T.SETTINGS:
        for family, space in T.SEARCH_SPACE.items():
            drawn, (low, high) = [t[name] for t in trials if t["family"] == family], space[name]
            assert low <= min(drawn) and max(drawn) <= high
            assert low == high or len(set(drawn)) > 3 and max(drawn) > low + 0.6 * (high - low)
    with pytest.raises(ValueError):
        T.sample_trials(spark, 3, families=["linear"])


def test_clean_clips_and_replaces_zeros(spark):
    """Twenty-one values made up for the test, 0 to 19 and 1000: the 5th and 95th percentiles are 1 and 19."""
    values = [*map(float, range(20)), 1000.0]
    df = spark.createDataFrame([(str(i), 0, 1, v, 0.0 if i % 2 else 10.0) for i, v in enumerate(values)],
                               "id string, sii int, k int, wide double, even double")
    got = {r["id"]: r for r in T.clean(df, ["wide", "even"], ["k"]).collect()}
    assert got["0"]["wide"] == 1.0 and got["20"]["wide"] == 19.0 and got["7"]["wide"] == 7.0
    mean = 10.0 * 11 / 21
    assert abs(got["1"]["even"] - mean) < 1e-12 and got["0"]["even"] == 10.0


def test_fold_statistics_ignore_own_fold(spark):
    from wristlab.operators.preprocess import fold_statistics
    # Rows made up for the test: fold 0 holds an extreme value that only other folds may see.
    rows = [("a", 0, 100.0, 1), ("b", 1, 1.0, 2), ("c", 1, 3.0, 2), ("d", 2, 5.0, 3), ("e", 2, None, None)]
    df = spark.createDataFrame(rows, "id string, fold int, v double, k int")
    stats = {(r["fold"], r["column"]): r for r in fold_statistics(df, "fold", ["v"], ["k"], 3).collect()}
    assert stats[(0, "v")]["mean"] == 3.0 and stats[(0, "v")]["hi"] == 5.0
    assert stats[(1, "v")]["mean"] == 52.5 and stats[(1, "v")]["lo"] == 5.0
    assert stats[(0, "k")]["mode"] == 2 and stats[(2, "k")]["mode"] == 2
    changed = spark.createDataFrame([("a", 0, -7.0, 9), *rows[1:]], "id string, fold int, v double, k int")
    again = {(r["fold"], r["column"]): r for r in fold_statistics(changed, "fold", ["v"], ["k"], 3).collect()}
    assert again[(0, "v")] == stats[(0, "v")] and again[(0, "k")] == stats[(0, "k")]
