"""Search against brute force: ranking, repeated keys, ties, unrankable rows, filters, cells."""

from __future__ import annotations

import numpy as np
import pytest

from driftless.operators import ivf, search as so

DIM = 8


def _index(spark, rng, n=300):
    vecs = rng.normal(size=(n, DIM)).astype(np.float32)
    rows = []
    for i, v in enumerate(vecs):
        rows.append((int(i % 250), [float(x) for x in v], f"t{i % 7}", ["fr", "it", None][i % 3], float(i % 50)))
    # Odd rows: a zero vector, a short vector, a NaN element, a NULL vector, an exact copy.
    rows += [(900, [0.0] * DIM, "z", "fr", 1.0), (901, [1.0] * (DIM - 1), "s", "fr", 1.0),
             (902, [float("nan")] + [1.0] * (DIM - 1), "n", "fr", 1.0), (903, None, "x", "fr", 1.0),
             (904, rows[0][1], "copy", "fr", 1.0)]
    df = spark.createDataFrame(rows, "wine_id bigint, vector array<float>, description string, country string, price float")
    return df.repartition(4), rows


def _brute(rows, q, k, keep=lambda r: True):
    best = {}
    qn = np.asarray(q, dtype=np.float64)
    qn = qn / np.linalg.norm(qn)
    for key, v, *_ in rows:
        if v is None or len(v) != DIM:
            continue
        a = np.asarray(v, dtype=np.float64)
        if not np.isfinite(a).all() or not a.any():
            continue
        if not keep(_):
            continue
        d = round(float(1 - a @ qn / np.linalg.norm(a)), 12)
        best[key] = min(best.get(key, d), d)
    return sorted(best.items(), key=lambda kv: (kv[1], kv[0]))[:k]


def test_exact_topk_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    index, rows = _index(spark, rng)
    qs = [(i, [float(x) for x in rng.normal(size=DIM)], k) for i, k in enumerate([1, 5, 17, 400])]
    qs.append((99, [0.0] * DIM, 3))  # a zero query gives no rows
    queries = spark.createDataFrame(qs, "probe_id bigint, query_vector array<float>, k int")
    got = so.top_k(index, queries, DIM).collect()
    by_q = {}
    for r in got:
        by_q.setdefault(r["qid"], []).append((r["rank"], r["wine_id"], r["distance"]))
    assert 99 not in by_q
    for qid, qv, k in qs[:-1]:
        exp = _brute(rows, qv, k)
        hits = sorted(by_q[qid])
        assert [h[0] for h in hits] == list(range(1, len(exp) + 1))
        assert [h[1] for h in hits] == [e[0] for e in exp]
        assert np.allclose([h[2] for h in hits], [e[1] for e in exp], atol=1e-9)


def test_filters_apply_before_ranking(spark):
    rng = np.random.default_rng(4)
    index, rows = _index(spark, rng)
    qv = [float(x) for x in rng.normal(size=DIM)]
    queries = spark.createDataFrame(
        [(1, qv, 5, "it", None), (2, qv, 5, None, 3.0), (3, qv, 5, "nowhere", None)],
        "probe_id bigint, query_vector array<float>, k int, country_filter string, max_price double",
    )
    got = so.top_k(index, queries, DIM, filters=True).collect()
    it = [r["wine_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["qid"] == 1]
    exp = _brute([r for r in rows if r[3] == "it"], qv, 5)
    assert it == [e[0] for e in exp]
    cheap = [r["wine_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["qid"] == 2]
    assert cheap == [e[0] for e in _brute([r for r in rows if r[4] <= 3.0], qv, 5)]
    assert not [r for r in got if r["qid"] == 3]


def test_all_cells_equals_exact(spark):
    rng = np.random.default_rng(5)
    index, rows = _index(spark, rng)
    cent, members = ivf.train_centroids(index, cells=4, dim=DIM)
    assert members.sum() == sum(1 for r in rows if r[1] is not None and len(r[1]) == DIM
                                and np.isfinite(r[1]).all() and any(r[1]))
    celled = ivf.assign(index, cent, DIM)
    qv = [float(x) for x in rng.normal(size=DIM)]
    queries = spark.createDataFrame([(1, qv, 10)], "probe_id bigint, query_vector array<float>, k int")
    allcells = so.top_k(celled, queries, DIM, cells={1: [0, 1, 2, 3]}).collect()
    exact = so.top_k(index, queries, DIM).collect()
    assert sorted((r["rank"], r["wine_id"]) for r in allcells) == sorted((r["rank"], r["wine_id"]) for r in exact)
    one = so.top_k(celled, queries, DIM, cells={1: [0]}).collect()
    assert all(r["wine_id"] in {x["wine_id"] for x in celled.where("cell = 0").collect()} for r in one)


def test_ivf_fixed_point(spark):
    rng = np.random.default_rng(6)
    index, _ = _index(spark, rng)
    cent, members = ivf.train_centroids(index, cells=5, dim=DIM)
    assert np.allclose(np.linalg.norm(cent, axis=1), 1.0)
    assert (members > 0).all()
    mat = np.array([r["vector"] for r in ivf.training_rows(index, DIM).collect()], dtype=np.float64)
    cell, _ = ivf.nearest_cell(mat, cent)
    for c in range(5):
        mean = mat[cell == c].mean(axis=0)
        assert np.allclose(cent[c], mean / np.linalg.norm(mean), atol=1e-4)
        assert (cell == c).sum() == members[c]


def test_health_accepts_ties(spark):
    v = [1.0] + [0.0] * (DIM - 1)
    index = spark.createDataFrame([(5, v, "a"), (3, v, "b"), (7, [0.0, 1.0] + [0.0] * (DIM - 2), "c")],
                                  "wine_id bigint, vector array<float>, description string")
    probes = spark.createDataFrame(
        [(1, v, 5), (2, v, 7), (3, None, 3), (4, [0.0] * DIM, 3)],
        "probe_id bigint, query_vector array<float>, expected_wine_id bigint",
    )
    got = {r["probe_id"]: r for r in so.health(index, probes, DIM).collect()}
    assert got[1]["top_wine_id"] == 3 and got[1]["healthy"] is True
    assert got[2]["healthy"] is False
    assert got[3]["top_wine_id"] is None and got[3]["healthy"] is False
    assert got[4]["distance"] is None and got[4]["healthy"] is False


@pytest.mark.parametrize("k", [0, 1])
def test_empty_and_tiny_k(spark, k):
    index = spark.createDataFrame([(1, [1.0] * DIM)], "wine_id bigint, vector array<float>")
    queries = spark.createDataFrame([(1, [1.0] * DIM, k)], "probe_id bigint, query_vector array<float>, k int")
    assert len(so.top_k(index, queries, DIM).collect()) == k


def test_cosine_distance_column(spark):
    from pyspark.sql import functions as F

    from driftless.functions import cosine_distance

    a, b = [1.0, 2.0, 0.0], [2.0, 1.0, 1.0]
    df = spark.createDataFrame([(a, b), (a, [0.0, 0.0, 0.0])], "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine_distance(F.col("a"), F.col("b"))).collect()]
    want = 1 - np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b))
    assert abs(got[0] - want) < 1e-12 and got[1] is None


def test_two_level_merge_equals_one_level(spark):
    rng = np.random.default_rng(8)
    index, _ = _index(spark, rng)
    qs = [(i, [float(x) for x in rng.normal(size=DIM)], k) for i, k in enumerate([3, 10, 40])]
    queries = spark.createDataFrame(qs, "probe_id bigint, query_vector array<float>, k int")
    one = sorted(tuple(r) for r in so.top_k(index, queries, DIM, merge_buckets=1, carry_text=True).collect())
    two = sorted(tuple(r) for r in so.top_k(index, queries, DIM, merge_buckets=7, carry_text=True).collect())
    assert one == two
