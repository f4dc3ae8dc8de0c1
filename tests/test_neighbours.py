"""Nearest-neighbour imputation against a brute-force search over every pair."""

import math

import pytest

from conftest import data_root
from wristlab.operators.neighbours import knn_impute
from wristlab.operators.profiling import to_long
from wristlab.plans import participant_jobs
from wristlab.sources.participants import double_columns, labelled, load_participants

COLUMNS = ["a", "b", "c", "d"]
NAN = float("nan")

# Made-up rows for the test: repeated ids, a repeated donor, NaN next to NULL,
# a row with nothing present, a row sharing no coordinate with any donor,
# a column no donor has, and ties in distance.
ROWS = [
    ("r1", 1.0, 2.0, None, None),
    ("r2", 1.5, None, 3.0, None),
    ("r2", 1.5, None, 3.0, None),
    ("r3", None, None, None, None),
    ("r4", 10.0, 20.0, 30.0, None),
    ("r5", NAN, 4.0, 1.0, None),
    ("r6", 2.0, 2.0, 2.0, None),
    ("r7", 0.0, 0.0, 0.0, None),
]
DONORS = [
    (1.0, 1.0, 1.0, None),
    (2.0, 2.0, None, None),
    (2.0, 2.0, None, None),
    (3.0, None, 5.0, None),
    (None, 4.0, 2.0, None),
    (0.0, 0.0, 9.0, None),
    (5.0, 6.0, 7.0, None),
    (1.0, None, None, None),
    (None, None, None, None),
    (-1.0, -1.0, -1.0, None),
]


def _missing(v):
    return v is None or (isinstance(v, float) and math.isnan(v))


def brute_force(rows, donors, k):
    width = len(COLUMNS)
    donors = [d for d in donors if not all(_missing(v) for v in d)]
    means = []
    for j in range(width):
        have = [d[j] for d in donors if not _missing(d[j])]
        means.append(sum(have) / len(have) if have else None)
    out = []
    for row in rows:
        rid, vals = row[0], row[1:]
        for j, name in enumerate(COLUMNS):
            if not _missing(vals[j]):
                out.append((rid, name, vals[j]))
                continue
            scored = []
            for key, d in enumerate(donors):
                if _missing(d[j]):
                    continue
                both = [i for i in range(width) if not _missing(vals[i]) and not _missing(d[i])]
                if not both:
                    continue
                sq = sum((vals[i] - d[i]) ** 2 for i in both)
                scored.append((math.sqrt(sq * width / len(both)), key, d[j]))
            scored.sort()
            best = scored[:k]
            out.append((rid, name, sum(v for _, _, v in best) / len(best) if best else means[j]))
    return sorted(out, key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0.0))


def _frame(spark, rows, with_id):
    schema = ("id string, " if with_id else "") + ", ".join(f"{c} double" for c in COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("k,tile_rows", [(5, 2048), (5, 3), (2, 2), (1, 4)])
def test_matches_brute_force(spark, k, tile_rows):
    rows, donors = _frame(spark, ROWS, True), _frame(spark, DONORS, False)
    got = knn_impute(rows, donors, COLUMNS, k=k, tile_rows=tile_rows)
    assert got.columns == ["id", "column", "value"]
    got = sorted((tuple(r) for r in got.collect()), key=lambda r: (r[0], r[1], r[2] is None, r[2] or 0.0))
    want = brute_force(ROWS, DONORS, k)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2]
        if w[2] is None:
            assert g[2] is None, (g, w)
        else:
            assert math.isclose(g[2], w[2], rel_tol=1e-9, abs_tol=1e-9), (g, w)


def test_job_fills_every_gap_a_donor_can_fill(spark):
    root = data_root("sf0.01")
    p = load_participants(spark, root)
    cols = double_columns(p)
    got = participant_jobs.impute_knn(spark, root)
    assert got.count() == p.count() * len(cols)
    fillable = {r["column"] for r in
                to_long(labelled(p), cols)
                .where("value IS NOT NULL").select("column").distinct().collect()}
    gaps = got.where("value IS NULL").select("column").distinct().collect()
    assert not fillable & {r["column"] for r in gaps}
    present = to_long(p, cols).where("value IS NOT NULL")
    assert present.join(got, ["id", "column", "value"], "left_anti").count() == 0


def test_many_small_tiles_equal_one_tile(spark):
    p = load_participants(spark, data_root("sf0.01"))
    cols = double_columns(p)
    one = knn_impute(p, labelled(p), cols, tile_rows=4096)
    many = knn_impute(p, labelled(p), cols, tile_rows=3)
    a = {(r["id"], r["column"]): r["value"] for r in one.collect()}
    b = {(r["id"], r["column"]): r["value"] for r in many.collect()}
    assert a.keys() == b.keys()
    for key, v in a.items():
        w = b[key]
        assert (v is None and w is None) or math.isclose(v, w, rel_tol=1e-9, abs_tol=1e-9), (key, v, w)


def test_partial_selection_matches_stable_sort():
    import numpy as np
    from wristlab.operators.neighbours import _smallest
    rng = np.random.default_rng(3)
    for take in (1, 3, 5, 12):
        # Small integers force ties across the cut; some cells are unreachable.
        sub = rng.integers(0, 6, size=(200, 12)).astype(float)
        sub[rng.random(sub.shape) < 0.2] = np.inf
        want = np.argsort(sub, axis=1, kind="stable")[:, :take]
        got = _smallest(sub, take)
        finite = np.isfinite(np.take_along_axis(sub, want, axis=1))
        assert (np.where(finite, got, -1) == np.where(finite, want, -1)).all()
