"""Nearest vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from recordflow.llm import vector_tree
from recordflow.llm.vector_tree import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score int"


def brute_force(rows, k):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and len(v) == 8 and None not in v]
    usable = [(i, v) for i, v in usable if np.isfinite(v).all() and v.any()]
    for i, q in usable:
        if i % 20 == 0:
            best = sorted((-sum(float(a) * float(b) for a, b in zip(q, v)), j) for j, v in usable if j != i)[:k]
            yield from ((i, r + 1, j, round(-s, 9)) for r, (s, j) in enumerate(best))


def search(spark, rows, k=20):
    frame = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA)
    found = nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=k).collect()
    return sorted((*r[:3], round(r["score"], 9)) for r in found)


def test_small_table_is_exact(spark):
    """A table that fits one leaf is searched whole; a third of the vectors are the same."""
    rng = np.random.default_rng(3)
    rows = [(i, [1.0] * 8 if i % 3 == 0 else rng.normal(size=8).astype(np.float32).tolist()) for i in range(120)]
    rows += [(140, None), (160, [0.0] * 8), (180, [None] * 8), (200, [float("nan")] * 8), (220, [1.0]), (None, [1.0] * 8), (240, [float("inf")] * 8)]
    assert search(spark, rows) == sorted(brute_force(rows, 20))
    assert search(spark, rows[:3]) == sorted(brute_force(rows[:3], 20))
    assert search(spark, []) == []


def test_recall_of_a_deep_tree(spark, monkeypatch):
    monkeypatch.setattr(vector_tree, "LEAF_ROWS", 40)
    monkeypatch.setattr(vector_tree, "BLOCK_ROWS", 30)
    monkeypatch.setattr(vector_tree, "HELD_ROWS", 300)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=8) + 2 * np.eye(8)[i % 8]).astype(np.float32).tolist()) for i in range(2000)]
    got, want = search(spark, rows, 10), set((q, j) for q, _, j, _ in brute_force(rows, 10))
    assert len(got) == 1000
    assert len({(q, j) for q, _, j, _ in got} & want) >= 0.9 * len(want)


def test_queries_in_small_leaves_go_on_to_others(spark, monkeypatch):
    """Every query finds as many neighbours as asked for, even if calibration settles on one leaf."""
    monkeypatch.setattr(vector_tree, "LEAF_ROWS", 40)
    monkeypatch.setattr(vector_tree.VectorTree, "calibrate", lambda *_: 1)
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=8) / 20 + 3 * np.eye(8)[i % 7 if i > 2 else 7]).astype(np.float32).tolist()) for i in range(400)]
    rows += [rows[0]] * 30  # the query's own id, which is no candidate
    got = search(spark, rows, 20)
    assert {q: sum(1 for r in got if r[0] == q) for q in range(0, 400, 20)} == dict.fromkeys(range(0, 400, 20), 20)
