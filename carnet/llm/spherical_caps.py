"""Near duplicates among embeddings by spherical-cap filters.

A filter is a direction; a vector passes it if its cosine with the direction exceeds a
threshold, that is, if it lies in a spherical cap. Two close vectors often share a cap, two
unrelated ones hardly ever. With one threshold for all, some vectors would pass hardly any filter,
and more of them the more filters there are; so each vector has its own, which a fixed number of
directions exceed. The directions form structured random product codes: each is
put together from one random codeword for each half of the (randomly turned) dimensions.
So all directions that a vector passes are found from the cosines with the codewords alone
(list decoding), not with every direction. Several independent codes make up for each other's misses.

Vectors are joined on the filters they share, in two steps. First only a short sketch of each vector goes to
its filters: the sides of ``SKETCH_BITS`` random planes on which it lies. Most vectors turn out to have no likely partner in
a filter and leave it. The others follow with all their components, and every pair in a filter is verified by its
cosine in double precision. The number of directions grows with the number of vectors, so
that a filter holds about as many at any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carnet.llm.batches import whole_keys
from carnet.llm.components import connected_components, find, unite
from carnet.session import scratch_dir

SKETCH_BITS = 128


class ProductCodes:
    """Random filter directions for unit vectors of ``size`` dimensions, in ``codes`` independent product codes.

    Every vector passes its ``per_vector`` best filters, the same number in each code, and ``vectors``
    is the number of vectors to spread over filters of about ``per_filter`` each.
    """

    def __init__(self, size: int, vectors: int, per_vector: int = 24, per_filter: int = 16, codes: int = 4, seed: int = 42):
        self.passed = math.ceil(per_vector / codes)
        self.words = max(2, math.ceil(math.sqrt(self.passed * vectors / per_filter)))
        rng = np.random.default_rng(seed)
        self.codes = []
        for _ in range(codes):
            turn = np.linalg.qr(rng.standard_normal((size, size)))[0]
            self.codes.append([self._codewords(rng, half) for half in (turn[:, : size // 2], turn[:, size // 2 :]) if half.size])

    def _codewords(self, rng: np.random.Generator, half: np.ndarray) -> np.ndarray:
        """Random directions within the dimensions of ``half``, as columns; no two are equal, so that none tie."""
        words = rng.standard_normal((self.words, half.shape[1]))
        words /= np.linalg.norm(words, axis=1, keepdims=True)
        return half @ np.unique(words, axis=0).T

    def decode(self, unit: np.ndarray) -> np.ndarray:
        """The filters that each unit vector passes, one row per vector."""
        found = []
        for number, halves in enumerate(self.codes):
            caps, sums = np.zeros((len(unit), 1), dtype=np.int64), np.zeros((len(unit), 1))
            for half in halves:
                cosines = unit @ half
                words = _largest(cosines, self.passed)
                sums = (sums[:, :, None] + np.take_along_axis(cosines, words, axis=1)[:, None]).reshape(len(unit), -1)
                caps = (caps[:, :, None] * self.words + words[:, None]).reshape(len(unit), -1)
            found.append(np.take_along_axis(caps, _largest(sums, self.passed), axis=1) + number * self.words**2)
        return np.concatenate(found, axis=1)


def _largest(values: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values of each row, or of all if there are fewer."""
    count = min(count, values.shape[1])
    return np.argpartition(-values, count - 1, axis=1)[:, :count]


def embedding_duplicates(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    min_cosine: float = 0.93, per_vector: int = 24, block_rows: int = 512,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors are linked when their labels are equal and not null and their cosine is at least
    ``min_cosine``. n_links counts the other vectors linked directly, component_id is the
    smallest vec_id reachable over links, and kept marks it. Vectors that are null, empty or
    zero or hold null or non-finite components link with nothing; vectors of different lengths
    neither. Equal vectors of a label are compared as one and counted as often as they occur.

    ``per_vector`` filters are passed by each vector; more of them miss fewer links.
    The members of a filter are compared in blocks of about ``block_rows``.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    classes = (
        rows.where(sound).groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("class", F.monotonically_increasing_id()).checkpoint()
    )
    shape = classes.groupBy("label", F.size("vector").alias("size")).count().groupBy("size").agg(F.max("count").alias("most"))
    found = None
    for size, most in shape.collect():  # vectors of one table have one length, as a rule
        part = _links(classes.where(F.size("vector") == size), ProductCodes(size, most, per_vector), min_cosine, block_rows)
        found = part if found is None else found.unionByName(part)
    alone = lambda df: df.select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if found is None:
        return alone(rows)
    found = found.checkpoint()
    counts = found.groupBy(F.col("class").alias("counted")).agg(F.sum("n").alias("n"))
    nodes = connected_components(found, "class", "near")
    groups = (
        classes.join(counts, F.col("class") == F.col("counted"), "left").join(nodes, F.col("class") == F.col("node"), "left")
        .select("label", "vector", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("component"))
    )
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "component").select("label", "vector", "n_links", "component_id")
    grouped = rows.where(sound).join(named, ["label", "vector"]).select(
        "vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))
    return grouped.unionByName(alone(rows.where(~sound)))


def _links(classes: DataFrame, code: ProductCodes, min_cosine: float, block_rows: int) -> DataFrame:
    """(class, n, near): linked vectors to add up by class, and links that join all that is linked."""
    sketched = _written(classes.select("class", "label", "vector").mapInArrow(
        lambda batches: _sketch(batches, code), T.StructType([
            classes.schema["class"], classes.schema["label"], *[T.StructField(f"side{i}", T.LongType()) for i in range(SKETCH_BITS // 64)],
            T.StructField("caps", T.ArrayType(T.LongType()))])))
    # a filter and a label make one name; should two ever share a name, their members only meet in vain
    members = sketched.withColumn("cap", F.explode(F.transform("caps", lambda cap: F.xxhash64("label", cap)))).drop("caps", "label")
    most = _most_sides(min_cosine)
    likely = _in_blocks(members, members, block_rows).drop("block", "meets_itself").mapInArrow(
        lambda batches: _with_likely_partner(batches, most), "class long, cap long")
    partners = _written(likely.groupBy("class").agg(F.collect_set("cap").alias("caps")))
    near = classes.select("label", "class", "copies", "vector").join(partners, "class").withColumn("cap", F.explode("caps"))
    ordered = _in_blocks(near, partners.select(F.explode("caps").alias("cap")), block_rows)
    return ordered.mapInArrow(lambda batches: _verify(batches, min_cosine), "class long, n long, near long")


def _written(df: DataFrame) -> DataFrame:
    """``df`` written once and read back, so that its size is known when joins are planned."""
    path = scratch_dir(df.sparkSession, "caps")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _in_blocks(members: DataFrame, caps: DataFrame, block_rows: int) -> DataFrame:
    """``members`` sorted by ``key``, which names those that meet: all of a filter or, of a large one, two of its blocks.

    ``caps`` holds the column cap of the same rows, to count them.
    """
    full = _written(
        caps.groupBy(F.col("cap").alias("full_cap")).count().where(F.col("count") > block_rows)
        .select("full_cap", F.ceil(F.col("count") / block_rows).alias("blocks")))
    dealt = (
        members.join(full, F.col("cap") == F.col("full_cap"), "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))  # each block meets each
        .withColumn("key", F.xxhash64("cap", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("meets_itself", F.col("block") == F.col("other"))
    )
    return dealt.drop("full_cap", "blocks", "other").repartition("key").sortWithinPartitions("key")


def _most_sides(min_cosine: float) -> int:
    """How many sketch bits may differ for a pair to be likely.

    A plane parts two vectors with probability angle / pi. Six standard deviations above the mean miss
    about one link in a million.
    """
    parted = math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    return math.ceil(SKETCH_BITS * parted + 6 * math.sqrt(SKETCH_BITS * parted * (1 - parted)))


def _sketch(batches: Iterator[pa.RecordBatch], code: ProductCodes) -> Iterator[pa.RecordBatch]:
    """class, label, the sides of the planes as whole numbers, and the filters passed."""
    rows, planes = max(1, (1 << 22) // code.words), None
    for batch in (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows)):
        unit = _unit_vectors(batch.column("vector"))
        if planes is None:
            planes = np.random.default_rng(43).standard_normal((unit.shape[1], SKETCH_BITS))
        sides = np.packbits(unit @ planes > 0, axis=1).view(np.int64)
        passed = code.decode(unit)
        ends = np.arange(batch.num_rows + 1, dtype=np.int32) * passed.shape[1]
        caps = pa.ListArray.from_arrays(pa.array(ends), pa.array(passed.ravel()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("class"), batch.column("label"), *[pa.array(side.copy()) for side in sides.T], caps],
            names=["class", "label", *[f"side{i}" for i in range(sides.shape[1])], "caps"])


def _with_likely_partner(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The members of each filter whose sketch differs from another member's in ``most`` bits or fewer."""
    for table in whole_keys(batches, "key"):
        keys, names, caps = (table[c].to_numpy() for c in ("key", "class", "cap"))
        sides = np.stack([table[f"side{i}"].to_numpy() for i in range(SKETCH_BITS // 64)]).view(np.uint64)
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        likely = np.zeros(len(keys), dtype=bool)
        for start, end in zip(edges, edges[1:]):
            if end - start > 1:
                group = sides[:, start:end]
                differ = np.bitwise_count(group[:, :, None] ^ group[:, None]).sum(axis=0, dtype=np.uint16)
                likely[start:end] = (differ <= most).sum(axis=1) > 1  # each is equal to itself
        if likely.any():
            yield pa.RecordBatch.from_arrays([pa.array(names[likely]), pa.array(caps[likely])], names=["class", "cap"])


def _unit_vectors(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # so that no square over- or underflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _verify(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Compares the members of each filter; a pair counts only in the first filter that it shares."""
    for table in whole_keys(batches, "key"):
        table = table.combine_chunks()
        keys, cap, names, copies, block = (table[c].to_numpy() for c in ("key", "cap", "class", "copies", "block"))
        inside = table["meets_itself"].to_numpy()
        label = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        unit = _unit_vectors(table["vector"].combine_chunks())
        lists = table["caps"].combine_chunks()
        ends, caps = lists.offsets.to_numpy(), lists.values.to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
        out: list[tuple] = []
        for start, end in zip(edges, edges[1:]):
            if end - start < 2:
                continue
            group = slice(start, end)
            close = np.triu(unit[group] @ unit[group].T >= min_cosine, 1)
            if not close.any():
                continue
            same = lambda v: v[group, None] == v[None, group]
            close &= same(label) & same(cap) & (same(block) == inside[start])
            of = np.repeat(np.arange(end - start), np.diff(ends[start : end + 1]))
            listed = caps[ends[start] : ends[end]]
            earlier, at = np.unique(listed[listed < cap[start]], return_inverse=True)
            passes = np.zeros((end - start, len(earlier)), dtype=np.float32)
            passes[of[listed < cap[start]], at] = 1
            close &= passes @ passes.T == 0
            i, j = np.nonzero(close)
            parent = np.arange(end - start)
            unite(parent, i, j)
            n = close @ copies[group] + copies[group] @ close
            linked = np.flatnonzero(n)
            out.append((names[group][linked], n[linked], names[group][find(parent, linked)]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*out)], names=["class", "n", "near"])
