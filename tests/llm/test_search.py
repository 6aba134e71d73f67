"""Top-k search and connected components against exhaustive versions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from panelfeed.llm import topk
from panelfeed.llm.graph import components
from panelfeed.llm.topk import scaled, top_k


def best(rows, k):
    """Every query's k highest inner products, by comparing all pairs."""
    out = set()
    for q, own in rows.items():
        if q % 3 == 0:
            found = sorted((-int(np.dot(own, v)), i) for i, v in rows.items() if i != q and len(v) == len(own))
            out |= {(q, rank, i, -score) for rank, (score, i) in enumerate(found[:k], 1)}
    return out


def test_search_equals_exhaustive(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 60)
    random = np.random.default_rng(4)
    vectors = [random.normal(0, 0.2, 20).astype(np.float32).tolist() for _ in range(400)]
    vectors += [vectors[0]] * 9 + [[0.5, 0.5]] * 2 + [[]]
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19]
    rows = [(i, v, "x") for i, v in enumerate([*vectors, *odd])] + [(None, vectors[0], "x")]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, score string")
    df = df.withColumn("vector", scaled(F.col("embedding")))
    got = {tuple(r) for r in top_k(df, F.col("vec_id") % 3 == 0, 5).collect()}
    assert got == best({i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v in enumerate(vectors)}, 5)
    assert top_k(df.limit(0), F.col("vec_id") % 3 == 0, 5).count() == 0


def test_bounds_rule_out_most_pairs_and_none_of_the_best():
    vectors = np.random.default_rng(5).normal(0, 32, (3000, 64)).astype(np.int64)
    queries = vectors[:50]
    product = queries @ vectors.T
    least = np.sort(product, axis=1)[:, -6]
    query, row = topk.possible_pairs(np.ones(product.shape, bool), topk.segment_levels(queries),
                                     topk.segment_levels(vectors), least - 1e-3)
    assert {*zip(*np.nonzero(product >= least[:, None]))} <= {*zip(query, row)}
    assert len(query) < product.size / 3


def test_equal_scores_go_to_the_smaller_id_across_steps():
    rows = np.tile(np.array([[3, -1, 2]]), (1000, 1))
    ids = np.arange(1000)[::-1].copy()
    query, found, score = topk.search_block(rows[:2], np.array([0, 5000]), rows, ids, 3)
    assert [*zip(query, found, score)] == [(0, 1, 14), (0, 2, 14), (0, 3, 14), (1, 0, 14), (1, 1, 14), (1, 2, 14)]


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 101), (7, 7), (200, 201), (200, 201), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 99: 99, 100: 99, 101: 99, 200: 200, 201: 200}
    assert components(spark.createDataFrame([], "a int, b int")).count() == 0
