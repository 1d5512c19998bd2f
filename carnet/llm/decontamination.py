"""Benchmark passages in training documents, found by spaced seeds that tolerate substituted words.

A seed is a mask over a run of words that ignores fixed positions. The positions of a run of
``SPAN`` words fall into four interleaved classes, and each of the six seeds looks at two of
them. So if at most two words of the run were replaced, at least one seed sees none of them,
and the hashes of test and training text agree. Each hit is then verified word by word along the whole
test item. Items shorter than a run are matched by one hash of all their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet.llm.batches import WordCache, slices

SPAN, CLASSES, SUBSTITUTED = 12, 4, 2
#: Items of fewer words only count where they are a document's whole text: in running text they prove nothing.
FEWEST_WORDS = 5
#: Positions that each seed looks at.
SEEDS = [[p for p in range(SPAN) if p % CLASSES in kept] for kept in combinations(range(CLASSES), CLASSES - SUBSTITUTED)]
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, p + 1, 1 << 64) | 1 for p in range(SPAN)], dtype=np.uint64)
#: Documents only send seed hashes that a Bloom filter of the test items' hashes lets through: each
#: hash is noted by three stretches of so many of its bits.
FILTER_BITS, PROBES = 24, (0, 20, 40)

#: Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")


def _word_hash(string: str) -> int:
    """Hash of a word without case and punctuation; zero if nothing is left."""
    word = "".join(c for c in string.casefold() if c.isalnum())
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) or 1 if word else 0


def _words(text: str | None, cache: WordCache) -> np.ndarray:
    """Hashes of the text's words; in scripts without spaces each character is one."""
    if text and _UNSPACED.search(text):
        text = _UNSPACED.sub(r" \g<0> ", text)
    strings = (text or "").split()
    hashes = np.fromiter(map(cache.__getitem__, strings), dtype=np.uint64, count=len(strings))
    return hashes[hashes != 0]


def _seed_hashes(words: np.ndarray) -> np.ndarray:
    """One row for each seed, one column for each run of ``SPAN`` words."""
    runs = max(0, len(words) - SPAN + 1)
    out = np.zeros((len(SEEDS), runs), dtype=np.uint64)
    for part in range(CLASSES):
        of_class = np.zeros(runs, dtype=np.uint64)
        for p in range(part, SPAN, CLASSES):
            of_class += (words[p : p + runs] ^ (words[p : p + runs] >> np.uint64(29))) * _FACTORS[p]
        for row, seed in enumerate(SEEDS):
            if part in seed:
                out[row] += of_class
    return _mixed(out) + np.arange(len(SEEDS), dtype=np.uint64)[:, None]


def _short_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words that may be a whole test item."""
    runs = len(words) - size + 1 if size >= FEWEST_WORDS else int(len(words) == size)
    out = np.zeros(max(0, runs), dtype=np.uint64)
    for p in range(size if len(out) else 0):
        out += (words[p : p + runs] ^ (words[p : p + runs] >> np.uint64(29))) * _FACTORS[p]
    return _mixed(out) + np.uint64(len(SEEDS) + size)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def _hashed(df: DataFrame, noted: np.ndarray | None, short: list[int] = []) -> DataFrame:
    """(row, id, words, hits) of each text with hits: its word hashes, and (at, seed hash) of its runs, of noted ones if given.

    ``short`` are the lengths of test items that are shorter than a run.
    """
    shared = df.sparkSession.sparkContext.broadcast(noted)
    source = df.select("row", "id", "text")
    hit = pa.list_(pa.struct([("at", pa.int32()), ("hash", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, marks = WordCache(_word_hash), shared.value
        for batch in (piece for b in batches for piece in slices(b)):
            rows, words, hits = [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                own = _words(value, cache)
                hashes = _seed_hashes(own)
                found = [(np.tile(np.arange(hashes.shape[1]), len(SEEDS)), hashes.ravel())]
                for size in short if marks is not None else [len(own)] if 0 < len(own) < SPAN else []:
                    found.append((np.arange(len(x := _short_hashes(own, size))), x))
                at, hashes = map(np.concatenate, zip(*found))
                if marks is not None:
                    met = _noted(hashes, marks)
                    at, hashes = at[met], hashes[met]
                if len(at):
                    rows.append(row)
                    words.append(own.view(np.int64))
                    hits.append([{"at": a, "hash": h} for a, h in zip(at.tolist(), hashes.view(np.int64).tolist())])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("row", "id")), pa.array(words, pa.list_(pa.int64())), pa.array(hits, hit)], names=["row", "id", "words", "hits"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"row long, id {kind}, words array<long>, hits array<struct<at: int, hash: long>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, doc_word, item_words, overlap_words) for each benchmark item that a document holds.

    A document holds an item if ``SPAN`` words in a row agree, but for ``SUBSTITUTED`` of them at most.
    An item of fewer words must agree as a whole, and be the whole text if it has fewer than ``FEWEST_WORDS``.
    Case and punctuation don't count. overlap_words counts the item's words in such runs, and
    doc_word is where the item would begin, in words of the document; of several places the fullest is given.
    Null and empty texts hold nothing. Clean documents have no row.
    """
    items = _hashed(_numbered(benchmark, item_id, text), None).checkpoint()
    tests = items.select(F.col("row").alias("item_row"), F.explode("hits").alias("t"))
    slots = F.explode(F.array(*[F.shiftrightunsigned("t.hash", p).bitwiseAND((1 << FILTER_BITS) - 1) for p in PROBES]))
    noted = np.zeros(1 << FILTER_BITS, dtype=bool)
    noted[tests.select(slots.alias("slot")).distinct().toPandas()["slot"].to_numpy(dtype=np.int64)] = True  # at most one row a slot
    short = [r[0] for r in items.select(F.size("words")).distinct().where(F.col("size(words)") < SPAN).collect()]  # fewer than ``SPAN``
    found = _hashed(_numbered(docs, doc_id, text), noted, short).checkpoint()
    hits = found.select(F.col("row").alias("doc_row"), F.explode("hits").alias("d"))
    places = (
        hits.join(tests, F.col("d.hash") == F.col("t.hash"))
        .select("doc_row", "item_row", (F.col("d.at") - F.col("t.at")).alias("doc_word")).distinct()
    )
    agrees = F.transform("item", lambda word, i: F.coalesce(word == F.get("doc", F.col("doc_word") + i), F.lit(False)))
    runs = F.expr(f"""filter(sequence(0, greatest(size(item) - {SPAN}, 0)),
        start -> size(filter(slice(agrees, start + 1, {SPAN}), x -> x)) >= {SPAN - SUBSTITUTED})""")
    covered = F.size(F.array_distinct(F.flatten(F.transform(runs, lambda start: F.sequence(start, start + SPAN - 1)))))
    whole = F.when(F.forall("agrees", lambda x: x), F.size("item")).otherwise(0)
    overlap = F.when(F.size("item") < SPAN, whole).otherwise(covered)
    pairs = (
        places.join(items.select(F.col("row").alias("item_row"), F.col("id").alias("item_id"), F.col("words").alias("item")), "item_row")
        .join(found.select(F.col("row").alias("doc_row"), F.col("id").alias("doc_id"), F.col("words").alias("doc")), "doc_row")
        .withColumn("agrees", agrees)
        .select("doc_row", "doc_id", "item_row", "item_id", "doc_word", F.size("item").alias("item_words"), overlap.alias("overlap_words"))
        .where(F.col("overlap_words") >= F.least(F.col("item_words"), F.lit(SPAN)))
    )
    fullest = F.max(F.struct("overlap_words", (-F.col("doc_word")).alias("back"), "doc_id", "item_id", "item_words")).alias("best")
    return pairs.groupBy("doc_row", "item_row").agg(fullest).select(
        "best.doc_id", "best.item_id", (-F.col("best.back")).alias("doc_word"), "best.item_words", "best.overlap_words")


def _noted(hashes: np.ndarray, marks: np.ndarray) -> np.ndarray:
    found = np.ones_like(hashes, dtype=bool)
    for probe in PROBES:
        found[found] = marks[(hashes[found] >> np.uint64(probe)) & np.uint64(len(marks) - 1)]
    return found


def _numbered(df: DataFrame, name: str, text: str) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias("row"), F.col(name).alias("id"), F.col(text).alias("text"))

