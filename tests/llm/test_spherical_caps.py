"""Embedding near duplicates against all cosines."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from carnet.llm.spherical_caps import ProductCodes, embedding_duplicates
from test_simhash import components

SCHEMA = "vec_id long, embedding array<float>, label int, class string, cap int"


def brute_force(rows):
    links = {r[0]: 0 for r in rows}
    pairs = []
    sound = [(i, np.array(v, float), g) for i, v, g, *_ in rows
             if g is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    for n, (i, v, g) in enumerate(sound):
        for j, w, h in sound[:n]:
            if g == h and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                links[i] += 1
                links[j] += 1
                pairs.append((i, j))
    return links, components(sorted(links), pairs)


@pytest.mark.parametrize("block_rows", [512, 8])
def test_links_and_components_equal_brute_force(spark, block_rows):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(600):
        if i % 3 and i > 3:  # a near copy of an earlier vector, or an exact one
            v = np.array(rows[rng.integers(max(0, i - 40), i)][1]) + rng.standard_normal(64) * rng.choice([0, 0.2, 0.45])
        else:
            v = rng.standard_normal(64)
        rows.append((i, [float(x) for x in v.astype(np.float32)], i % 2, "x", 1))
    links, groups = brute_force(rows)
    got = embedding_duplicates(spark.createDataFrame(rows, SCHEMA), block_rows=block_rows).collect()
    assert len(got) == len(rows) and sum(links.values()) > 300
    assert all(r.n_links <= links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.98 * sum(links.values())
    assert sum(r.component_id == groups[r.vec_id] for r in got) >= 0.98 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


@pytest.mark.parametrize("vectors", [2_000, 200_000, 5_000_000])
@pytest.mark.parametrize("cosine", [0.98, 0.93])
def test_different_vectors_share_a_filter_at_every_size(vectors, cosine):
    rng = np.random.default_rng(7)
    one, across = rng.standard_normal((2, 2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    across -= (across * one).sum(axis=1, keepdims=True) * one
    across /= np.linalg.norm(across, axis=1, keepdims=True)
    codes = ProductCodes(64, vectors)
    passed = [codes.decode(v) for v in (one, cosine * one + np.sqrt(1 - cosine**2) * across)]
    shared = [bool(set(a) & set(b)) for a, b in zip(*(p.tolist() for p in passed))]
    assert np.mean(shared) >= 0.995


@pytest.mark.parametrize("size", [1, 2, 3])
def test_short_vectors_share_a_filter(spark, size):
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in rng.standard_normal(size).astype(np.float32)], 1, "", 0) for i in range(300)]
    links, groups = brute_force(rows)
    got = embedding_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.n_links for r in got) >= 0.98 * sum(links.values()) > 0
    assert all(r.n_links <= links[r.vec_id] for r in got)


def test_odd_vectors_link_with_nothing(spark):
    good, nan = [1.0, 2.0, 3.0], float("nan")
    rows = [(9, good), (4, good), (4, good), (1, None), (2, []), (3, [0.0, 0.0, 0.0]), (5, [1.0, None, 3.0]), (6, [nan, 2.0, 3.0]),
            (7, [float("inf"), 1.0, 1.0]), (8, [1.0, 2.0])]
    df = spark.createDataFrame([(i, v, 1, "", 0) for i, v in rows] + [(10, good, None, "", 0), (11, good, 2, "", 0)], SCHEMA)
    got = sorted(tuple(r) for r in embedding_duplicates(df).collect())
    single = [(i, 0, i, True) for i in (1, 2, 3, 5, 6, 7, 8, 10, 11)]
    assert got == sorted([*single, (4, 2, 4, True), (4, 2, 4, True), (9, 2, 4, False)])
    assert embedding_duplicates(df.where(F.lit(False))).count() == 0
