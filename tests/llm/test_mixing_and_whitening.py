"""Mixed sources and whitened vectors on small invented rows, against plain versions."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from wristlab.llm.mixing import mix_sources, source_targets, word_count
from wristlab.llm.ordering import numbered
from wristlab.llm.whitening import whiten

DOCS = "doc_id long, site string, words long, copies string, target string, part string"


def targets_by_hand(sizes):
    """Share the total by weights 1, 2, 3, ..., resharing what exceeds three times a source."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, open_, left, out = {s: i % 3 + 1 for i, s in enumerate(order)}, set(order), sum(sizes.values()), {}
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        if not full:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: 3 * sizes[s] for s in full}
        left, open_ = left - sum(3 * sizes[s] for s in full), open_ - full
    return out


def mixed(spark, rows, **options):
    docs = spark.createDataFrame(rows, DOCS)
    return mix_sources(docs, "site", "words", "doc_id", **options).toDF(*docs.columns, "source_size", "t", "c").collect()


def test_words_are_runs_without_ascii_white_space(spark):
    texts = [("a b\tc d \x0b e\x1cf",), ("",), (None,), (" \n ",), ("x" * 100_000,)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(word_count(F.col("t"))).collect()] == [4, 0, 0, 0, 1]


def test_numbers_follow_the_order_over_many_parts(spark):
    values = [random.Random(1).randrange(300) for _ in range(2000)] + [None]
    found = numbered(spark.createDataFrame([(v,) for v in values], "v int").repartition(13), "place", F.col("v")).collect()
    assert sorted(r["place"] for r in found) == list(range(2001))
    assert [r["v"] for r in sorted(found, key=lambda r: r["place"])] == sorted(values, key=lambda v: (v is not None, v))


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10_000, "c": 20, "é": 500, "z": 0, None: 700}, {"a": 5}, {"a": 0}, {}])
def test_targets_share_the_excess_of_small_sources(spark, sizes):
    rows = [("1" if s is None else "0" + s, n, i) for i, (s, n) in enumerate(sizes.items())]
    found = source_targets(spark.createDataFrame(rows, "group string, size long, part int")).collect()
    want = targets_by_hand(sizes)
    assert {r["group"]: r["target"] for r in found} == {
        "1" if s is None else "0" + s: pytest.approx(t) for s, t in want.items()}


def test_mix_meets_its_targets_with_whole_documents(spark):
    draw = random.Random(5)
    rows = [(i, draw.choice(["hot"] * 6 + ["b", "c", "d", None]), int(draw.lognormvariate(4, 1.5)), "x", "y", "z") for i in range(4000)]
    rows += [(4000 + i, "small", n, None, None, None) for i, n in enumerate([3, 1, 4, 0])] + [rows[0], (None, None, None, None, None, None)]
    long_first = F.sqrt("words")
    for preference in (None, long_first + 1):
        found = mixed(spark, rows, preference=preference)
        assert len(found) == len(rows)
        size, taken = defaultdict(int), defaultdict(int)
        for r in found:
            assert 0 <= r["c"] <= 3
            size[r["site"]] += r["words"] or 0
            taken[r["site"]] += r["c"] * (r["words"] or 0)
        want = targets_by_hand(size)
        for r in found:
            assert (r["source_size"], r["t"]) == (size[r["site"]], pytest.approx(want[r["site"]]))
        assert all(0.99 * t - 2 <= taken[s] <= t + 1e-6 for s, t in want.items())
        assert sorted(map(str, found)) == sorted(map(str, mixed(spark, rows[::-1], preference=preference)))


def test_preferred_documents_are_drawn_more_often(spark):
    rows = [(i, "ab"[i % 2], 10, None, None, None) for i in range(6000)]
    found = mixed(spark, rows, preference=F.when(F.col("doc_id") % 3 == 0, 2.0).otherwise(1.0))
    copies = defaultdict(list)
    for r in found:
        copies[r["site"], r["doc_id"] % 3 == 0].append(r["c"])
    for site, rate in (("a", 2 / 3), ("b", 4 / 3)):
        assert np.mean(copies[site, True]) == pytest.approx(2 * rate * 3 / 4, abs=0.06)
        assert np.mean(copies[site, False]) == pytest.approx(rate * 3 / 4, abs=0.06)


def test_an_empty_table_has_an_empty_mix(spark):
    assert mixed(spark, []) == []


# whitening

VECTORS = "vec_id long, x array<long>, n string, label int"


@pytest.mark.parametrize("dims, rank, rows", [(12, 12, 900), (5, 3, 60)])
def test_whitened_vectors_are_those_of_a_plain_decomposition(spark, dims, rank, rows):
    draw = np.random.default_rng(dims)
    distinct = (draw.normal(size=(rows // 3, rank)) * 2.0 ** np.arange(rank) @ draw.integers(-9, 9, (rank, dims))).round()
    if rank < dims:
        distinct = draw.integers(-50, 50, (rows // 3, rank)) @ draw.integers(-9, 9, (rank, dims))
    x = distinct[np.minimum(draw.geometric(0.02, rows), rows // 3) - 1].astype(int) + 100_000
    x[:rows // 3] = x[0]   # a third of all rows are copies of one vector
    data = [(i, v, "a", None) for i, v in enumerate(x.tolist())]
    odd = [(-1, None, None, None), (-2, [], None, None), (-3, [1, 2], None, None), (None, x[5].tolist(), None, 1)]
    x = np.vstack([x, x[5]])
    found = whiten(spark.createDataFrame(data + odd, VECTORS).withColumnRenamed("n", "note"), "x", 8).collect()
    assert len(found) == len(x)
    found = sorted(found, key=lambda r: (r["vec_id"] is None, r["vec_id"]))

    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    kept = min(8, rank)
    white = (centred @ axes / np.sqrt(np.maximum(values, 1e-9)))[:, ::-1][:, :kept]
    got = np.array([r["whitened"] for r in found])
    signs = np.sign((got * white).sum(0))
    np.testing.assert_allclose(got * signs, white, atol=1e-6)
    total = x.sum(0)
    for r, v in zip(found, x):
        assert r["n"] == n and r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, total))
        assert r["explained"] == pytest.approx((values[::-1] / values.sum())[:kept].tolist())
        assert r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [5, 6], None, None)] * 3])
def test_vectors_without_spread_have_no_component(spark, rows):
    found = whiten(spark.createDataFrame(rows, VECTORS).drop("n"), "x", 8).collect()
    assert [(r["n"], r["deviation"], r["whitened"]) for r in found] == [(3, 0, [])] * (len(rows) if len(rows) == 3 else 0)
