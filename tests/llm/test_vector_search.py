"""Both vector searches against brute force, with ties, copies and unusable rows."""

import numpy as np
import pytest

from shelfwise.llm.block_neighbours import nearest
from shelfwise.llm.metric_tree import exact_top_k, quantised


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(3000, 8)).round(1)
    points[500:1500] = points[7]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points) if i != 40] + [(11, points[11].tolist(), "again")]
    rows += [(None, [1.0] * 8, None), (5001, None, None), (5002, [0.0] * 8, None), (5003, [float("nan")] * 8, None), (5004, [None] * 8, None), (5005, [9.0], None), (40, [], None)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def _brute(points, ids, query, k):
    scores = (points * points[query]).sum(axis=1)
    order = np.lexsort((ids, -scores))
    return [(int(ids[i]), scores[i]) for i in order if ids[i] not in (query, 40)][:k]


def test_neighbours_equal_brute_force(vectors):
    points, table = vectors
    ids = np.arange(len(points))
    rows = nearest(table, table.where("vec_id % 100 = 0"), 20).orderBy("query_id", "rank").collect()
    for query in range(0, 3000, 100):
        got = [(r.vec_id, r.score) for r in rows if r.query_id == query]
        want = _brute(points, ids, query, 20)
        assert [g[0] for g in got] == [w[0] for w in want] and np.allclose([g[1] for g in got], [w[1] for w in want])
    assert nearest(table.limit(0), table, 3).count() == 0


def test_tree_search_equals_brute_force(spark, vectors):
    points, table = vectors
    whole = np.floor(points * 256)
    candidates = quantised(table)
    assert candidates.where("vec_id in (5001, 5003, 5004)").count() == 0
    candidates = candidates.where("vec_id < 5000")
    rows = exact_top_k(candidates, candidates.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect()
    for query in range(0, 3000, 100):
        got = [(r.vec_id, r.score) for r in rows if r.query_id == query]
        assert got == [(i, int(s)) for i, s in _brute(whole, np.arange(len(points)), query, 5)]
