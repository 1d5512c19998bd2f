"""Neighbour search against all inner products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carnet.llm.cross_polytope import CrossPolytopes, nearest_neighbours
from carnet.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, embedding array<float>, rank string, score int"


def brute_force(rows, k, asks):
    """{query id: [(vector id, score)]}, each id once at its best."""
    sound = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and None not in v and np.isfinite(v).all() and np.any(v)}
    want = {}
    for i, v in sound:
        if asks(i):
            best = want.setdefault(i, {})
            for j, w in sound:
                if j != i and len(w) == len(v):
                    best[j] = max(best.get(j, -np.inf), float(np.dot(np.array(v, float), np.array(w, float))))
    return {i: sorted(best.items(), key=lambda x: (-x[1], x[0]))[:k] for i, best in want.items() if best}


def ranked(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(got[r.query_id])
    return got


def vectors(n, size, seed=5):
    return np.random.default_rng(seed).standard_normal((n, size)).astype(np.float32)


def test_odd_vectors_ties_copies_and_few_rows(spark):
    grid = [[float(a), float(b), 1.0] for a in range(3) for b in range(3)]  # many equal products
    rows = [(i, grid[i % 9], "x", i) for i in range(60)]
    rows += [(60, None, "x", 1), (61, [], "x", 1), (62, [0.0, 0.0, 0.0], "x", 1), (63, [1.0, None, 0.0], "x", 1),
             (64, [float("nan"), 1.0, 1.0], "x", 1), (65, [float("inf"), 1.0, 1.0], "x", 1), (None, grid[0], "x", 1),
             (80, [1.0, 2.0], "x", 1), (81, [2.0, -1.0], "x", 1), (100, [5.0], "x", 1), rows[0], rows[20], (20, [3.0, 3.0, 3.0], "x", 0)]
    got = ranked(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=20, recall=1.0))
    assert got == brute_force(rows, 20, lambda i: i % 20 == 0)
    assert got[80] == [(81, 0.0)] and 100 not in got and 60 not in got


@pytest.mark.parametrize("block_rows", [4096, 50])
def test_recall_on_lengths_far_apart(spark, block_rows):
    x = vectors(1500, 24)
    x[::3] = x[1::3] + 0.3 * x[::3]
    x *= np.exp(np.random.default_rng(1).uniform(-3, 3, (1500, 1))).astype(np.float32)
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(x)]
    want = brute_force(rows, 10, lambda i: i % 20 == 0)
    got = ranked(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=10, block_rows=block_rows))
    assert got.keys() == want.keys() and all(len(got[q]) == 10 for q in want)
    hits = [pair in got[q] or (pair[0] in dict(got[q]) and np.isclose(dict(got[q])[pair[0]], pair[1])) for q in want for pair in want[q]]
    assert np.mean(hits) >= 0.9


def test_a_table_without_vectors_or_queries(spark):
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, [1.0, 2.0], "x", 1), (2, [1.0, 1.0], "x", 1)], SCHEMA)
    assert nearest_neighbours(alone, F.lit(False)).count() == 0


def test_cells_of_several_axes_are_probed_best_first():
    x = vectors(50, 6).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    code = CrossPolytopes(6, tables=3, depth=2)
    probes = code.cells(x, code.axes**2)
    assert (probes[:, :, :1] == code.cells(x, 1)).all()
    assert all(len(set(cells)) == code.axes**2 for row in probes.tolist() for cells in row)
    close = code.cells(x + 0.02 * vectors(50, 6, 6), 1)
    rank = (probes == close).argmax(axis=2)
    assert rank.mean() < code.axes**2 / 20


def test_every_twentieth_vector_of_the_table_asks(spark, tmp_path):
    rows = [(i, v.tolist(), "x", 1) for i, v in enumerate(vectors(100, 8))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = nearest_embeddings(spark, str(tmp_path))
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert {(r.query_id, r.n) for r in found.groupBy("query_id").agg(F.count("*").alias("n")).collect()} == {(i, 20) for i in range(0, 100, 20)}
