"""Nearest neighbours against a comparison of all pairs."""

import numpy as np

from chatsieve.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, id long, v string, list int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 1, "x", 0) for i, v in enumerate(vectors)], SCHEMA)


def nearest(vectors, query, k):
    usable = {i: np.array(v, float) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    if query not in usable:
        return []
    found = sorted((float(np.sqrt(((v - usable[query]) ** 2).sum())), i) for i, v in usable.items() if i != query)
    return found[:k]


def compare(spark, vectors, k, asked):
    rows = table(spark, vectors)
    found = {}
    for r in neighbours.nearest_vectors(rows, rows.where(rows.vec_id % asked == 0), k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = total = 0
    for query in range(0, len(vectors), asked):
        expected, own = nearest(vectors, query, k), found.get(query, [])
        assert len(own) == len(expected) and own == sorted(own) and query not in [i for _, i in own]
        assert np.allclose([d for d, i in own], [float(np.linalg.norm(np.subtract(vectors[query], vectors[i]))) for _, i in own])
        hits += len({i for _, i in own} & {i for _, i in expected})
        total += len(expected)
    return hits / total


def test_recall_in_small_lists_and_blocks(spark, monkeypatch):
    for name, value in {"LIST_ROWS": 100, "BLOCK_ROWS": 64, "STEP_ROWS": 32}.items():
        monkeypatch.setattr(neighbours, name, value)
    random = np.random.default_rng(3)
    vectors = np.concatenate((random.normal(size=(1500, 32)), random.normal(size=(1500, 32)) * 0.3 + 2)).astype(np.float32).tolist()
    assert compare(spark, vectors, 10, 50) >= 0.9


def test_equal_and_unusable_vectors(spark):
    vectors = [[1.0, 0.0, 2.0]] * 40 + [None, [0.0, 0.0, 0.0], [1.0, None, 0.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0]]
    vectors += [[1.0, 0.0, 2.5], [3.0, 1.0, 0.0], [1.0, 0.0, 2.0]]
    assert compare(spark, vectors, 5, 1) == 1
    assert compare(spark, vectors[38:], 20, 1) == 1
    assert neighbours.nearest_vectors(table(spark, [None]), table(spark, vectors), 3).collect() == []
    assert neighbours.nearest_vectors(table(spark, vectors[:1]), table(spark, []), 3).collect() == []
