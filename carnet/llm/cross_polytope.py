"""Nearest neighbours by inner product, found with cross-polytope hashing.

A unit vector is turned by a fast pseudo-rotation (random signs and a Hadamard transform, three
times) and hashed to the signed axis that it is nearest to. Several independent tables make up for each
other's misses, and a query also probes the cells of the axes that come next for it. What shares a cell with
it is ranked by the inner product of the original vectors in double precision.

Inner products become angles by one more dimension: a vector is scaled by the largest norm
and filled up to length one, a query gets zero there. Vectors of about the same norm have tables of their own, so
that a few long ones don't push all others into one cell.

How many cells to probe is measured: the true neighbours of a bounded sample of queries are found by
comparing them with every vector, and the fewest probes that reach the wanted recall are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carnet.session import scratch_dir

MOST_PROBES, PAIRS_AT_ONCE, HELD_PAIRS = 1024, 1 << 20, 1 << 20


class CrossPolytopes:
    """``tables`` hashes of vectors of ``size`` dimensions, each of ``depth`` signed axes in a row."""

    def __init__(self, size: int, tables: int, depth: int, seed: int = 42):
        self.size, self.tables, self.depth = size, tables, depth
        self.axes = 2 << max(1, math.ceil(math.log2(size + 1)))
        self.signs = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (tables, depth, 3, self.axes // 2))

    def _cosines(self, unit: np.ndarray, table: int, step: int) -> np.ndarray:
        """Cosine of each vector with each signed axis after the turn."""
        turned = np.zeros((len(unit), self.axes // 2), dtype=np.float32)
        turned[:, : unit.shape[1]] = unit
        for signs in self.signs[table, step]:
            turned *= signs
            half = 1
            while half < turned.shape[1]:
                pair = turned.reshape(len(unit), -1, 2, half)
                turned = np.stack([pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]], axis=2).reshape(len(unit), -1)
                half *= 2
            turned /= np.float32(math.sqrt(turned.shape[1]))
        return np.concatenate([turned, -turned], axis=1)

    def cells(self, unit: np.ndarray, probes: int) -> np.ndarray:
        """For each vector and table the ``probes`` best cells, best first (all, if there are fewer)."""
        found = []
        for table in range(self.tables):
            cells, gaps = np.zeros((len(unit), 1), dtype=np.int64), np.zeros((len(unit), 1), dtype=np.float32)
            for step in range(self.depth):
                cosines = self._cosines(unit, table, step)
                apart = (cosines.max(axis=1, keepdims=True) - cosines) ** 2
                axes = _smallest(apart, probes)
                gaps = (gaps[:, :, None] + np.take_along_axis(apart, axes, axis=1)[:, None]).reshape(len(unit), -1)
                cells = (cells[:, :, None] * self.axes + axes[:, None]).reshape(len(unit), -1)
                best = _smallest(gaps, probes)
                gaps, cells = np.take_along_axis(gaps, best, axis=1), np.take_along_axis(cells, best, axis=1)
            found.append(cells + table * self.axes**self.depth)
        return np.stack(found, axis=1)


def _smallest(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` smallest values of each row in ascending order."""
    if count == 1:
        return values.argmin(axis=1)[:, None]
    return np.argsort(values, axis=1, kind="stable")[:, :count]


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding",
    tables: int = 8, recall: float = 0.95, sample: int = 256, block_rows: int = 4096,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of largest inner product for each row where ``is_query`` holds.

    A query is compared with all rows but those of its own id, and gets all of them if there are
    fewer than ``k``. Ties go to the smaller id. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do rows without id; vectors of different lengths don't meet. Equal vectors
    are searched once. Repeated rows count once; an id with several vectors is ranked by the best of them.

    ``recall`` is the share of true neighbours to find, as measured on ``sample`` queries. Cells of more than
    ``block_rows`` vectors or queries are dealt out in blocks, each of which meets each.
    """
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = (
        vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("vector"), is_query.alias("asks"))
        .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    )
    most = k + 1  # one of them may be the query itself
    nth = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v))
    classes = (
        rows.select("vec_id", "vector", nth.alias("nth")).where(F.col("nth") <= most)
        .groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
        .select(F.monotonically_increasing_id().alias("class"), F.col("ids")[0].cast("long").alias("first"), "ids", "vector",
                norm.alias("norm"), F.round(F.log2(norm)).cast("int").alias("band")).checkpoint()
    )
    asked = rows.where("asks").join(classes.select("class", "vector"), "vector").select(F.col("vec_id").alias("query_id"), "class").distinct().checkpoint()
    queries = classes.join(asked.select("class").distinct(), "class", "left_semi")
    ranked = None
    for size, n in classes.groupBy(F.size("vector")).count().collect():  # vectors of one table have one length, as a rule
        same = F.size("vector") == size
        part = _nearest(classes.where(same), queries.where(same), size, n, most, tables, recall, sample, block_rows)
        ranked = part if ranked is None else ranked.unionByName(part)
    if ranked is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).where(F.lit(False))
    near = ranked.join(classes.select(F.col("class").alias("near"), "ids"), "near").select("class", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(near, "class").where("vec_id != query_id").repartition("query_id")
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )


def _nearest(classes, queries, size, n, most, tables, recall, sample, block_rows) -> DataFrame:
    """(class, near, first, score): the best ``most`` classes for each class of ``queries``, all of vectors of one length."""
    blocks = math.ceil(n / block_rows)
    dealt = classes.select("class", "first", "vector", F.array(F.pmod(F.xxhash64("class"), F.lit(blocks))).alias("cells"))
    everywhere = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")).alias("cells")
    few = queries.orderBy(F.xxhash64("class"), "class").limit(sample).select("class", "first", "vector", everywhere)
    known = _best_of_cells(dealt, few, most, block_rows)
    norms = {r["band"]: (i, r["norm"]) for i, r in enumerate(classes.groupBy("band").agg(F.max("norm").alias("norm")).collect())}
    code, probes = _calibrated(few, known, classes, norms, size, n, tables, recall, block_rows)

    homes = _with_cells(classes, lambda x, own, bands: code.cells(_lengthened(x, own, bands, norms), 1)[:, :, 0] + _table_block(code, bands, norms))
    spread = np.arange(len(norms)) * code.tables * code.axes**code.depth
    probed = _with_cells(queries, lambda x, own, bands: (
        code.cells(x / own[:, None], probes).reshape(len(x), 1, -1) + spread[:, None]).reshape(len(x), -1))
    found = _best_of_cells(homes, probed, most, block_rows).checkpoint()
    short = found.groupBy("class").count().where(F.col("count") >= min(most, n))
    rest = queries.join(short, "class", "left_anti").select("class", "first", "vector", everywhere).checkpoint()
    if rest.isEmpty():
        return found
    return found.join(rest.select("class"), "class", "left_anti").unionByName(_best_of_cells(dealt, rest, most, block_rows))


def _calibrated(few, known, classes, norms, size, n, tables, recall, block_rows) -> tuple[CrossPolytopes, int]:
    """The hash with the smallest cells, and the fewest probes, that find the share ``recall`` of known neighbours."""
    pairs = (
        known.join(few.select("class", F.col("vector").alias("query")), "class")
        .join(classes.select(F.col("class").alias("near"), "vector", "norm", "band"), "near").where("class != near")
        .select("query", "vector", "norm", "band").toPandas()  # at most ``sample`` times ``most`` rows
    )
    axes = CrossPolytopes(size, 1, 1).axes
    for depth in range(max(1, int(math.log(max(1.0, n / block_rows), axes))), 0, -1):
        code = CrossPolytopes(size, tables, depth)
        if pairs.empty:
            return code, 1
        asked = np.array(pairs["query"].tolist(), dtype=np.float64)
        homes = code.cells(_lengthened(np.array(pairs["vector"].tolist(), dtype=np.float64), pairs["norm"].to_numpy(), pairs["band"].to_numpy(), norms), 1)
        most = axes if depth == 1 else MOST_PROBES
        hit = np.concatenate([
            code.cells(part / np.linalg.norm(part, axis=1, keepdims=True), most) == home
            for part, home in zip(*(np.array_split(x, 1 + len(asked) // 256) for x in (asked, homes)))])
        needed = np.sort(np.where(hit.any(axis=2), hit.argmax(axis=2), most).min(axis=1))
        probes = int(needed[math.ceil(recall * len(needed)) - 1]) + 1
        if probes <= most:
            return code, probes
    raise AssertionError("a single axis has every vector in one of its cells")


def _lengthened(vectors: np.ndarray, own: np.ndarray, bands: np.ndarray, norms: dict) -> np.ndarray:
    """Vectors scaled by the largest norm of their band, with one more component that fills them up to length one."""
    share = np.minimum(1.0, own / np.array([norms[b][1] for b in bands.tolist()]))
    return np.concatenate([vectors / own[:, None] * share[:, None], np.sqrt(1 - share**2)[:, None]], axis=1)


def _table_block(code: CrossPolytopes, bands: np.ndarray, norms: dict) -> np.ndarray:
    return np.array([norms[b][0] for b in bands.tolist()])[:, None] * code.tables * code.axes**code.depth


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _with_cells(classes: DataFrame, cells) -> DataFrame:
    """(class, first, vector, cells) of each class, ``cells`` computed from vectors, norms and bands."""
    source = classes.select("class", "first", "vector", "norm", "band")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 2048) for b in batches for i in range(0, b.num_rows, 2048)):
            found = cells(_matrix(batch.column("vector")), batch.column("norm").to_numpy(), batch.column("band").to_numpy())
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * found.shape[1])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.ListArray.from_arrays(ends, pa.array(found.ravel()))], names=["class", "first", "vector", "cells"])

    kind = source.schema["vector"].dataType.simpleString()
    return source.mapInArrow(run, f"class long, first long, vector {kind}, cells array<long>")


def _best_of_cells(data: DataFrame, queries: DataFrame, most: int, block_rows: int) -> DataFrame:
    """(class, near, first, score): for each query the ``most`` best of the data that share one of its cells."""
    data, queries = data.checkpoint(), queries.checkpoint()
    sizes = data.select(F.explode("cells").alias("cell"), F.lit(1).alias("d"), F.lit(0).alias("q")).unionByName(
        queries.select(F.explode("cells").alias("cell"), F.lit(0).alias("d"), F.lit(1).alias("q")))
    path = scratch_dir(data.sparkSession, "full_cells")
    (sizes.groupBy("cell").agg(*[F.ceil(F.sum(c) / block_rows).alias(c) for c in "dq"])
     .where("d > 1 or q > 1").write.parquet(path))
    full = data.sparkSession.read.parquet(path)  # written, so that the joins see how small it is

    def dealt(side: DataFrame, asks: bool) -> DataFrame:
        own, other = ("q", "d") if asks else ("d", "q")
        blocks = [F.greatest(F.coalesce(c, F.lit(1)), F.lit(1)).cast("long") for c in (own, other)]
        return (
            side.withColumn("cell", F.explode("cells")).join(full, "cell", "left")
            .select("cell", "class", "first", "vector", F.pmod(F.xxhash64("class", "cell"), blocks[0]).alias(own),
                    F.explode(F.sequence(F.lit(0).cast("long"), blocks[1] - 1)).alias(other))
            .select(F.xxhash64("cell", "d", "q").alias("key"), F.lit(asks).alias("asks"), "cell", "class", "first", "vector")
        )

    met = dealt(data, False).unionByName(dealt(queries, True)).repartition("key").sortWithinPartitions("key", "cell", "asks")
    found = met.mapInArrow(lambda batches: _compare(batches, most), "class long, near long, first long, score double")
    order = Window.partitionBy("class").orderBy(F.desc("score"), "first", "near")
    return (
        found.repartition("class").groupBy("class", "near").agg(F.min("first").alias("first"), F.max("score").alias("score"))
        .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= most).drop("nth")
    )


def _compare(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Ranks the vectors of each cell for the queries that follow them; a query met in several cells is merged."""
    held, n, cell, block = [], 0, None, []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, cells = batch.column("key").to_numpy(), batch.column("cell").to_numpy()
        asks = batch.column("asks").to_numpy(zero_copy_only=False)
        names, firsts, vectors = batch.column("class").to_numpy(), batch.column("first").to_numpy(), _matrix(batch.column("vector"))
        edges = np.flatnonzero((np.diff(keys) != 0) | (np.diff(cells) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if (keys[start], cells[start]) != cell:
                cell, block = (keys[start], cells[start]), []
            if not asks[start]:
                block.append((names[start:end], firsts[start:end], vectors[start:end]))
                continue
            if not block:
                continue
            if len(block) > 1:
                block = [tuple(map(np.concatenate, zip(*block)))]
            near, first, matrix = block[0]
            step = max(1, PAIRS_AT_ONCE // len(near))
            for low in range(start, end, step):
                asked = vectors[low : min(low + step, end)]
                scores = asked @ matrix.T
                if len(near) > most:
                    last = np.partition(scores, len(near) - most, axis=1)[:, len(near) - most, None]
                    i, j = np.nonzero(scores >= last - 1e-9 * np.abs(last))
                else:
                    i, j = (x.ravel() for x in np.indices(scores.shape))
                exact = (asked[i] * matrix[j]).sum(axis=1)  # the same for a pair wherever it meets
                held.append((names[low + i], near[j], first[j], exact))
                n += len(i)
                if n > HELD_PAIRS:
                    held = [_merged(held, most)]
                    n = len(held[0][0])
                    if n > HELD_PAIRS // 2:
                        yield _pairs(held[0])
                        held, n = [], 0
    if held:
        yield _pairs(_merged(held, most))


def _merged(held: list[tuple], most: int) -> tuple:
    """The ``most`` best pairs of each query, each pair once."""
    query, near, first, score = map(np.concatenate, zip(*held))
    order = np.lexsort((near, first, -score, query))
    query, near, first, score = (x[order] for x in (query, near, first, score))
    new = np.append(True, (np.diff(query) != 0) | (np.diff(near) != 0))
    query, near, first, score = (x[new] for x in (query, near, first, score))
    starts = np.flatnonzero(np.append(True, np.diff(query) != 0))
    kept = np.arange(len(query)) - np.repeat(starts, np.diff(np.append(starts, len(query)))) < most
    return query[kept], near[kept], first[kept], score[kept]


def _pairs(columns: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["class", "near", "first", "score"])
