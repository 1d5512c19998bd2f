"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from carnet.llm.lexical_search import Segment, search
from carnet.llm.queries import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(t.translate(LOWER) for t in TERM.findall(text or ""))


def scored(docs, items, k=20):
    """{item: [(document, score)]} by the formula, all documents read for each item."""
    counted = [(i, terms(text)) for i, text in docs if terms(text)]
    n, length = len(counted), sum(c.total() for _, c in counted)
    out = {}
    for item, text in items:
        found = []
        for doc, own in counted:
            m = 100 - 25 + 25 * own.total() * n // length
            score = 0
            for term, times in terms(text).items():
                df = sum(term in c for _, c in counted)
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                score += times * weight * (10**9 * own[term] // (1000 * own[term] + 12 * m))
            if score > 0:
                found.append((doc, score))
        if found:
            out[item] = sorted(found, key=lambda x: (-x[1], x[0] is None, x[0] or 0))[:k]
    return out


def ranked(df):
    got = {}
    for r in sorted(df.collect(), key=lambda r: (r.item_id, r["rank"])):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    return got


@pytest.fixture
def tables(spark):
    rng = random.Random(4)
    words = ["le", "la", "ÉCOLE", "école", "b2", "x_y", "don't", "中文", *[f"w{i}" for i in range(40)]]
    text = lambda n: rng.choice([" ", ", ", "\x1c", "\t"]).join(rng.choice(words[: rng.choice([4, 12, 48])]) for _ in range(n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(1000 + i, "le B2 école") for i in range(60)]  # equal scores beyond the twentieth
    docs += [(2000, None), (2001, ""), (2002, "?! _"), (None, "le b2 w3 w3"), (2003, "w1 " * 20_000), docs[0], docs[0]]
    items = [(i, text(15)) for i in range(20)] + [(20, "b2 École"), (21, None), (22, ""), (23, "unseen"), (24, "le"), (25, "LE le le b2")]
    df = lambda rows, name: spark.createDataFrame([(*r, 1, "x") for r in rows], f"{name} long, text string, score int, query string")
    return docs, items, df(docs, "doc_id"), df(items, "item_id")


@pytest.mark.parametrize("segment, at_once", [(2_000_000, 2000), (300, 7)])
def test_ranking_equals_a_full_scan(tables, segment, at_once):
    docs, items, documents, queries = tables
    got = ranked(search(documents.repartition(3), queries, queries_at_once=at_once, segment_postings=segment))
    want = scored(docs, items)
    assert got == want and 21 not in got and 23 not in got


def test_the_search_stops_before_the_end_of_its_lists(monkeypatch):
    rng = np.random.default_rng(2)
    n = 20_000
    tfs = [[int(x)] * 2 for x in rng.geometric(0.5, n)]
    tfs[77] = [400, 400]
    table = pa.table({"id": range(n), "n": [500] * n, "terms": [[b"a", b"b"]] * n, "tfs": tfs})
    segment = Segment(table, n, 500 * n)
    rounds = []
    unique = np.unique
    monkeypatch.setattr(np, "unique", lambda x: rounds.append(len(x)) or unique(x))
    docs, scores = segment.best([(b"a", 5), (b"b", 3)], 1, 0)
    assert docs.tolist() == [77] and len(scores) == 1 and sum(rounds) < 200


def test_tables_without_rows(spark, tables, tmp_path):
    _, _, documents, queries = tables
    assert search(documents.limit(0), queries).count() == 0
    assert search(documents, queries.limit(0)).count() == 0
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    queries.write.parquet(str(tmp_path / "benchmark.parquet"))
    assert search_documents(spark, str(tmp_path)).columns == ["item_id", "rank", "doc_id", "score"]
