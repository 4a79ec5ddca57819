"""Vector searches against brute force."""

import numpy as np
import pytest

from fumewatch.llm import ball_tree_search, kmeans_tree_search
from fumewatch.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def rows(n, repeated=0):
    random = np.random.default_rng(3)
    vectors = [(i, [float(np.float32(x)) for x in random.normal(size=6)], "x") for i in range(n)]
    return vectors + [(n + i, vectors[0][1], "x") for i in range(repeated)]


def brute(table, queries, k):
    ids, x = np.array([r[0] for r in table]), np.array([r[1] for r in table])
    out = {}
    for q in queries:
        products = (x * x[ids == q]).sum(1)
        order = [i for i in np.lexsort((ids, -products)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(products[i])) for i in order]
    return out


def test_exact_search_with_ties_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(ball_tree_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(ball_tree_search, "BLOCK_QUERIES", 20)
    table = [(i, [float(np.floor(4 * x)) for x in v], s) for i, v, s in rows(350, repeated=40)]
    vectors = usable_vectors(spark.createDataFrame([*table, table[7]], SCHEMA))
    found = ball_tree_search.exact_top_k(vectors, vectors.filter("vec_id % 7 = 0"), 5).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
    assert got == brute(table, [i for i, _, _ in table if i % 7 == 0], 5)


def test_products_beyond_double_precision():
    a, b = np.array([[2.0**40, 1.0]]), np.array([[2.0**20, 1.0], [2.0**40, 0.0]])
    assert ball_tree_search.exact_products(a, b).tolist() == [[2**60 + 1, 2**63 - 1]]


def test_approximate_search_reaches_its_recall(spark):
    table = rows(1500, repeated=30)
    vectors = usable_vectors(spark.createDataFrame(table, SCHEMA), nonzero=True)
    found = kmeans_tree_search.approximate_top_k(vectors, vectors.filter("vec_id % 20 = 0"), 10).collect()
    truth = brute(table, [i for i, _, _ in table if i % 20 == 0], 10)
    hits = sum(r.vec_id in {v for v, _ in truth[r.query_id]} for r in found)
    assert hits >= 0.9 * sum(map(len, truth.values()))


def test_approximate_search_finds_k_beside_small_leaves(spark):
    random = np.random.default_rng(4)
    centres = [([9.0, 0.0, 0.0], 600), ([0.0, 9.0, 0.0], 4)]
    points = [(np.array(c) + random.normal(size=3) / 10).tolist() for c, n in centres for _ in range(n)]
    vectors = usable_vectors(spark.createDataFrame([(i, p, "x") for i, p in enumerate(points)], SCHEMA))
    found = kmeans_tree_search.approximate_top_k(vectors, vectors.filter("vec_id < 150 or vec_id = 600"), 20, recall=0.5)
    assert {r["count"] for r in found.groupBy("query_id").count().collect()} == {20}


@pytest.mark.parametrize("search", [ball_tree_search.exact_top_k, kmeans_tree_search.approximate_top_k])
def test_unusable_vectors_take_no_part(spark, search):
    odd = [(1, None, ""), (2, [1.0, None], ""), (3, [1.0, float("nan")], ""), (4, [float("inf"), 0.0], ""), (None, [1.0, 1.0], ""), (5, [0.0, 0.0], "")]
    vectors = usable_vectors(spark.createDataFrame([*odd, (6, [1.0, 2.0], ""), (7, [1.0, 1.0], "")], SCHEMA), nonzero=True)
    assert [(r.query_id, r.vec_id, r.score) for r in search(vectors, vectors.filter("vec_id = 6"), 3).collect()] == [(6, 7, 3)]
    assert search(vectors.limit(0), vectors.limit(0), 3).count() == 0


@pytest.mark.parametrize("search", [ball_tree_search.exact_top_k, kmeans_tree_search.approximate_top_k])
def test_vectors_meet_those_of_their_own_length(spark, search):
    mixed = [(1, [1.0, 2.0], ""), (2, [3.0], ""), (3, [5.0, 1.0], ""), (4, [2.0], ""), (5, [1.0, 1.0, 1.0], "")]
    vectors = usable_vectors(spark.createDataFrame(mixed, SCHEMA))
    assert sorted((r.query_id, r.vec_id, r.score) for r in search(vectors, vectors, 3).collect()) == [(1, 3, 7), (2, 4, 6), (3, 1, 7), (4, 2, 6)]
