"""Ranked search by words, stopped early by the Best Position Algorithm.

Documents are indexed in segments. In a segment each query word has an impact list: the documents that hold
it, highest score first. A query reads its words' lists side by side from the top. Each document that
turns up is looked up in the other lists at once (direct access), which gives its full score and also marks its place
there as seen. The best position of a list is the last one before its first unseen place, so it can lie well below the last
one read. No unseen document can score more than the sum of the scores at the best positions; once that sum is
strictly below the k-th score found, the search is over. Equal scores are therefore never missed.

Frequencies are counted over all documents before. Scores are whole numbers, so they don't depend on any order of adding.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carnet.llm.batches import WordCache, slices
from carnet.session import scratch_dir

#: Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Documents only keep terms that this many bits, set by the queries' terms, let through.
FILTER_BITS = 24
FIRST_READ = 32


def terms(text: str | None) -> list[bytes]:
    """The text's terms in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _counts(df: DataFrame, text: str, name: str, marks: np.ndarray | None) -> DataFrame:
    """(id, n, terms, tfs) of each text with terms: how many there are, and those that ``marks`` lets through with their frequencies."""
    shared = df.sparkSession.sparkContext.broadcast(marks)  # of fixed size
    source = df.select(F.col(name).alias("id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        noted = WordCache(lambda term: bits is None or bool(bits[_slot(term)]))
        for batch in (piece for b in batches for piece in slices(b)):
            kept, sizes, words, tfs = [], [], [], []
            for row, value in enumerate(batch.column("text").to_pylist()):
                if found := Counter(terms(value)):
                    kept.append(row)
                    sizes.append(found.total())
                    own = [term for term in found if noted[term]]
                    words.append(own)
                    tfs.append([found[term] for term in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(kept, pa.int64())), pa.array(sizes, pa.int64()), pa.array(words, pa.list_(pa.binary())),
                 pa.array(tfs, pa.list_(pa.int64()))], names=["id", "n", "terms", "tfs"])

    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, n long, terms array<binary>, tfs array<long>")


def _slot(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term) >> (64 - FILTER_BITS)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", query_id: str = "item_id", text: str = "text",
    queries_at_once: int = 2000, segment_postings: int = 2_000_000,
) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for each row of ``queries``, best first.

    A document scores w * (10^9 tf div (1000 tf + 12 m)) for each term of the query, repeats included, where w falls
    with the number of documents that hold the term and m grows with the document's length. Equal scores go by doc_id, null
    last. Documents that score nothing are left out; queries without terms, or null, find none. Repeated rows
    are documents, or queries, of their own. About ``queries_at_once`` queries are sent to every task together,
    and a task indexes about ``segment_postings`` entries at a time.
    """
    spark, folder = docs.sparkSession, scratch_dir(docs.sparkSession, "postings")
    asked = _counts(queries, text, query_id, None).withColumn("query", F.monotonically_increasing_id()).checkpoint()
    wanted = asked.select("query", "id", F.inline(F.arrays_zip(F.col("terms").alias("term"), F.col("tfs").alias("times"))))
    marks = np.zeros(1 << FILTER_BITS, dtype=bool)
    marks[wanted.select("term").distinct().mapInArrow(_slots, "slot long").distinct().toPandas()["slot"].to_numpy(np.int64)] = True  # at most one row a slot
    _counts(docs, text, doc_id, marks).write.parquet(folder)
    postings = spark.read.parquet(folder)

    total, length = postings.agg(F.count(F.lit(1)), F.sum("n")).first()
    held = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("df") + 1))).cast("long")
    weighted = wanted.join(held, "term").select("query", "term", (weight * F.col("times")).alias("weight")).where("weight > 0")
    blocks = max(1, -(-asked.count() // queries_at_once))
    weighted = weighted.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks))).checkpoint()

    found = None
    for number in range(blocks):
        lists: dict[int, list[tuple[bytes, int]]] = {}
        for query, term, w in weighted.where(F.col("block") == number).select("query", "term", "weight").collect():
            lists.setdefault(query, []).append((bytes(term), w))
        part = _ranked(postings, lists, total, length or 1, k, segment_postings)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", F.col("id").alias("item_id")), "query").select("item_id", "rank", "doc_id", "score")


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_slot(t) for t in batch.column("term").to_pylist()], pa.int64())], names=["slot"])


def _ranked(postings: DataFrame, queries: dict[int, list[tuple[bytes, int]]], total: int, length: int, k: int, segment_postings: int) -> DataFrame:
    """(query, doc_id, score): the best documents of each task for each query."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)
    kind = postings.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query: (np.zeros(0, np.int64), pa.nulls(0)) for query in shared.value}
        for segment in _segments(batches, segment_postings):
            index = Segment(segment, total, length)
            for query, lists in shared.value.items():
                scores, ids = best[query]
                rows, new = index.best(lists, k, int(scores[-1]) if len(scores) == k else 0)
                if len(rows):
                    ids = pa.concat_arrays([ids.cast(index.ids.type), index.ids.take(pa.array(rows))])
                    scores = np.concatenate([scores, new])
                    order = pc.sort_indices(pa.table({"s": scores, "i": ids}), sort_keys=[("s", "descending"), ("i", "ascending")])[:k]
                    best[query] = scores[order.to_numpy()], ids.take(order)
        for query, (scores, ids) in best.items():
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), query)), ids, pa.array(scores)], names=["query", "doc_id", "score"])

    return postings.mapInArrow(run, f"query long, doc_id {kind}, score long")


def _segments(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """Documents together until they hold ``most`` postings."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch.column("terms").flatten())
        if n >= most:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if held:
        yield pa.Table.from_batches(held)


class Segment:
    """Impact lists of some documents: for each term its documents and their scores, to be read in order or by document."""

    def __init__(self, docs: pa.Table, total: int, length: int):
        docs = docs.combine_chunks()
        self.ids = docs["id"].combine_chunks() if docs.num_rows else pa.nulls(0)
        lists = docs["terms"].combine_chunks()
        names = lists.flatten().dictionary_encode()
        self.place = {bytes(term): i for i, term in enumerate(names.dictionary.to_pylist())}
        term = names.indices.to_numpy()
        doc = np.repeat(np.arange(docs.num_rows), lists.value_lengths().to_numpy())
        tf = docs["tfs"].combine_chunks().flatten().to_numpy()
        m = 100 - 25 + 25 * docs["n"].to_numpy() * total // length
        score = 1_000_000_000 * tf // (1000 * tf + 12 * m[doc])
        ranked = np.lexsort((doc, -score, term))
        self.doc, self.score = doc[ranked], score[ranked]
        self.by_doc = np.lexsort((self.doc, term[ranked]))  # postings of each term by document, for direct access
        self.sorted_doc = self.doc[self.by_doc]
        self.ends = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(self.place)))])

    def best(self, lists: list[tuple[bytes, int]], k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents and their scores, of those that score ``least`` or more; ties at the end all stay."""
        words = [(self.ends[i], self.ends[i + 1], w) for term, w in lists if (i := self.place.get(term)) is not None]
        seen = [np.zeros(end - start + 1, dtype=bool) for start, end, _ in words]  # one more, never seen, ends the list
        position = [0] * len(words)
        met = np.zeros(len(self.ids), dtype=bool)
        docs, scores, read, step = np.zeros(0, np.int64), np.zeros(0, np.int64), 0, FIRST_READ
        while words:
            new = np.unique(np.concatenate([self.doc[min(start + read, end) : min(start + read + step, end)] for start, end, _ in words]))
            new = new[~met[new]]
            met[new] = True
            own = np.zeros(len(new), dtype=np.int64)
            limit = 0
            for i, (start, end, weight) in enumerate(words):
                at = np.minimum(start + np.searchsorted(self.sorted_doc[start:end], new), end - 1)
                hit = self.sorted_doc[at] == new
                found = self.by_doc[at[hit]]
                own[hit] += weight * self.score[found]
                seen[i][found - start] = True
                position[i] += int(seen[i][position[i] :].argmin())
                if position[i] < end - start:  # nothing unseen scores more than the last place before the gap
                    limit += weight * int(self.score[start + max(position[i] - 1, 0)])
            docs, scores = np.concatenate([docs, new]), np.concatenate([scores, own])
            if len(scores) > k:
                last = np.partition(scores, len(scores) - k)[len(scores) - k]
                docs, scores = docs[scores >= last], scores[scores >= last]
                least = max(least, int(last))
            read, step = read + step, step * 2
            if limit < max(least, 1):
                break
        good = scores >= max(least, 1)
        return docs[good], scores[good]
