"""Near duplicates by SimHash: fingerprints linked at few differing bits, found by a self-join of their binary trie.

The trie of all distinct fingerprints is traversed in pairs of nodes. A pair carries the
number of bits in which its two prefixes differ, and is dropped once that exceeds the error
budget of its depth. The budgets are those of the cyclic pigeonhole: if two 64-bit
fingerprints differ in at most 3 bits, then one of the four rotations by 16 bits has no
difference in its first 16 bits, at most one in its first 32, and at most two in its first 48.
So each fingerprint stands in four tries, and the node at depth 16 is the key that Spark
shuffles on; the traversal below it runs in one task over sorted fingerprints.

A node that holds more than ``node_limit`` fingerprints is dealt out at depth 32 or 48
instead. A fingerprint then also visits the nodes that differ from its own within the
budget. At depth 48 a node cannot hold more than 65,536 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet.llm.batches import whole_keys, with_text_columns
from carnet.llm.components import connected_components, find, unite

BITS, BLOCK, SEED = 64, 16, 42
MOST_BITS = BITS // BLOCK - 1
PAIRS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer; zero without words.

    Only A-Z are lower-cased, and only ASCII white space parts words. Shingles count as often
    as they occur; a text of fewer words is one shingle. A bit is set if it is in over half the hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, SEED) for x in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start : start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """``docs`` with the column ``simhash`` (long)."""
    return with_text_columns(docs, text, "simhash long", lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3, node_limit: int = 20_000
) -> DataFrame:
    """(doc_id, simhash, component_id) for every document.

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links, the document's own included.
    Null and empty texts have fingerprint zero and are linked like any other. Equal
    fingerprints are joined as one, so copies add no work. Repeated rows stay.
    """
    marked = fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle=shingle)
    marked = marked.select("doc_id", "simhash").checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    nodes = connected_components(linked_fingerprints(distinct.select("simhash"), max_bits, node_limit), "a", "b")
    grouped = distinct.join(nodes, F.col("simhash") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of = grouped.join(smallest, "component").select(F.col("simhash").alias("fp"), "component_id")
    return marked.join(of.checkpoint(), F.col("simhash") == F.col("fp")).select("doc_id", "simhash", "component_id")


def linked_fingerprints(distinct: DataFrame, max_bits: int = MOST_BITS, node_limit: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within ``max_bits`` bits.

    Not every pair is returned: what one task finds linked comes out as links to one of them.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    turns = F.array(*[F.struct(F.lit(r).alias("turn"), _rotated(r).alias("bits")) for r in range(BITS // BLOCK)])
    tries = distinct.select("simhash", F.inline(turns))
    large = (
        tries.groupBy("turn", F.shiftrightunsigned("bits", 32).alias("p32")).count()
        .groupBy(F.col("turn").alias("large_turn"), F.shiftrightunsigned("p32", 16).alias("p16"))
        .agg(F.sum("count").alias("n"), F.max("count").alias("most")).where(F.col("n") > node_limit)
        .select("large_turn", "p16", F.when(F.col("most") > node_limit, 48).otherwise(32).alias("cut"))
    )
    # at most one row for each of the 65,536 prefixes of the four tries, so it can always be broadcast
    same = (F.col("turn") == F.col("large_turn")) & (F.shiftrightunsigned("bits", 48) == F.col("p16"))
    placed = tries.join(F.broadcast(large), same, "left").withColumn("cut", F.coalesce("cut", F.lit(BLOCK)))
    masks = F.lit(None)
    for depth in (16, 32, 48):
        masks = F.when(F.col("cut") == depth, F.array(*[F.lit(m).cast("long") for m in visits(depth, max_bits)])).otherwise(masks)
    prefix = F.expr(f"shiftrightunsigned(bits, {BITS} - cut)")
    nodes = (
        placed.select("simhash", "turn", "bits", "cut", F.explode(masks).alias("mask"))
        .withColumn("node", prefix.bitwiseXOR(F.col("mask")))
        .where((F.col("mask") == 0) | (F.col("node") < prefix))  # of two nodes, only the larger visits the other
        .select(
            (F.shiftleft(F.col("turn") * 4 + (F.col("cut") / BLOCK).cast("long"), 48) + F.col("node")).alias("key"),
            (F.col("mask") != 0).alias("visits"), "bits", "simhash",
        )
    )
    ordered = nodes.repartition("key").sortWithinPartitions("key", "visits", "bits")
    return ordered.mapInArrow(lambda batches: _traverse(batches, max_bits), "a long, b long")


def _rotated(turn: int):
    if not turn:
        return F.col("simhash")
    return F.shiftleft("simhash", BLOCK * turn).bitwiseOR(F.shiftrightunsigned("simhash", BITS - BLOCK * turn))


def visits(depth: int, max_bits: int = MOST_BITS) -> list[int]:
    """Masks of ``depth`` bits by which two prefixes may differ within the budgets, no difference first."""
    blocks = depth // BLOCK
    masks = []
    for errors in range(min(max_bits, blocks - 1) + 1):
        for places in combinations(range(depth), errors):
            if all(sum(p < BLOCK * (k + 1) for p in places) <= k for k in range(blocks)):
                masks.append(sum(1 << (depth - 1 - p) for p in places))
    return masks


def _traverse(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    for table in whole_keys(batches, "key"):
        keys, visiting = table["key"].to_numpy(), table["visits"].to_numpy(zero_copy_only=False)
        bits, names = table["bits"].to_numpy().view(np.uint64), table["simhash"].to_numpy()
        parent = np.arange(len(keys))
        tries = keys >> 48
        edges = [0, *(np.flatnonzero(np.diff(tries)) + 1), len(keys)]
        for start, end in zip(edges, edges[1:]):
            depth = int(tries[start] & 3) * BLOCK
            first = _first_pairs(keys, visiting, bits, start, end, depth)
            for i, j in _close_pairs(bits, first, depth, max_bits):
                unite(parent, i, j)
        root = find(parent, np.arange(len(keys)))
        linked = np.flatnonzero(root != np.arange(len(keys)))
        yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[root[linked]])], names=["a", "b"])


def _first_pairs(keys, visiting, bits, start, end, depth) -> np.ndarray:
    """Rows a0, a1, b0, b1, difference: each node with itself, and with the nodes that visit it."""
    prefix = bits[start:end] >> np.uint64(BITS - depth)
    new = (np.diff(keys[start:end]) != 0) | (np.diff(prefix) != 0)
    low = start + np.concatenate([[0], np.flatnonzero(new) + 1])
    high = np.append(low[1:], end)
    home = np.flatnonzero(~visiting[low])
    own = np.stack([low[home], high[home], low[home], high[home], np.zeros_like(home)])
    guest = np.flatnonzero(visiting[low])
    at = np.searchsorted(keys[low[home]], keys[low[guest]])
    met = at < len(home)
    met[met] = keys[low[home[at[met]]]] == keys[low[guest[met]]]
    guest, host = guest[met], home[at[met]]
    apart = np.bitwise_count(prefix[low[guest] - start] ^ prefix[low[host] - start]).astype(np.int64)
    return np.concatenate([own, np.stack([low[host], high[host], low[guest], high[guest], apart])], axis=1)


def _close_pairs(bits: np.ndarray, first: np.ndarray, depth: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows within ``max_bits``, found by going down the trie from the node pairs ``first``."""
    waiting = [(depth, first)]
    while waiting:
        level, pairs = waiting.pop()
        a0, a1, b0, b1, apart = pairs
        itself = a0 == b0
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        leaf = single & ~itself
        if leaf.any():
            i, j = a0[leaf], b0[leaf]
            close = np.bitwise_count(bits[i] ^ bits[j]) <= max_bits
            yield i[close], j[close]
        pairs = pairs[:, ~single]
        if not pairs.size or level == BITS:
            continue
        if pairs.shape[1] > PAIRS_AT_ONCE:
            waiting += [(level, part) for part in np.array_split(pairs, 1 + pairs.shape[1] // PAIRS_AT_ONCE, axis=1)]
            continue
        a0, a1, b0, b1, apart = pairs
        itself = a0 == b0
        am, bm = _first_one(bits, a0, a1, BITS - 1 - level), _first_one(bits, b0, b1, BITS - 1 - level)
        below = np.concatenate([
            np.stack([a0, am, b0, bm, apart]), np.stack([am, a1, bm, b1, apart]),
            np.stack([a0, am, bm, b1, apart + 1]), np.stack([am, a1, b0, bm, apart + 1])[:, ~itself],
        ], axis=1)
        budget = min(max_bits, level // BLOCK)
        waiting.append((level + 1, below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= budget)]))


def _first_one(bits: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """For each range of rows that agree in all higher bits: the first row in which ``bit`` is set."""
    low, high = low.copy(), high.copy()
    while (searched := low < high).any():
        middle = (low + high) >> 1
        one = (bits[np.minimum(middle, len(bits) - 1)] >> np.uint64(bit)) & np.uint64(1) == 1
        high = np.where(searched & one, middle, high)
        low = np.where(searched & ~one, middle + 1, low)
    return low
