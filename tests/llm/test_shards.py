"""Hilbert shards: the curve visits every cell by single steps, and runs are equal and tight."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from carnet.llm import shards


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 3), (3, 2), (3, 1), (1, 4)])
def test_curve_is_one_path_of_neighbours(spark, dimensions, bits):
    cells = list(product(range(1 << bits), repeat=dimensions))
    df = spark.createDataFrame(cells, ", ".join(f"c{i} int" for i in range(dimensions)))
    index = shards.hilbert_index([F.col(c) for c in df.columns], bits)
    path = [tuple(r)[1:] for r in sorted(df.select(index.alias("h"), "*").collect())]
    assert [tuple(r)[0] for r in sorted(df.select(index.alias("h"), "*").collect())] == list(range(len(cells)))
    assert all(sum(abs(a - b) for a, b in zip(x, y)) == 1 for x, y in zip(path, path[1:]))


def test_runs_are_equal_gapless_and_narrow(spark):
    rows = [(i, f"l{i % 4}" if i % 9 else None, float(i * 7919 % 1000) if i % 11 else float("nan"), "x") for i in range(1003)]
    rows += [(5000, "l1", None, None)] * 500  # one repeated row holds a third
    df = spark.createDataFrame(rows, "doc_id long, lang string, size double, shard string")
    placed = shards.hilbert_shards(df, ["lang", "size"], shards=8, tie="doc_id").toPandas()
    assert len(placed) == len(rows) and sorted(placed.doc_id) == sorted(r[0] for r in rows)
    counts = placed.groupby("shard").slot.agg(["count", "min", "max"])
    assert list(counts.index) == list(range(8))
    assert counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] == counts["count"] - 1).all() and not placed.duplicated(["shard", "slot"]).any()
    assert placed.groupby("shard").lang.nunique().mean() < 3
    assert shards.hilbert_shards(df.limit(0), ["lang", "size"], 8).count() == 0


def test_long_common_starts_still_narrow_the_shards(spark):
    start = "https://example.org/archive/of/pages/"
    rows = [(i, f"{start}{i * 7919 % 2000:05d}" if i % 50 else None, float(i % 97)) for i in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, url string, size double")
    placed = shards.hilbert_shards(df, ["url", "size"], shards=16, tie="doc_id").toPandas().dropna()
    spans = placed.assign(at=placed.url.str[len(start):].astype(int)).groupby("shard")["at"].agg(lambda v: v.max() - v.min())
    assert spans.mean() < 2000 / 3
    alone = shards.hilbert_shards(df, ["url"], shards=4).toPandas().dropna().groupby("shard").url.agg(["min", "max"])
    assert all(alone["min"].iloc[i + 1] > alone["max"].iloc[i] for i in range(3))
