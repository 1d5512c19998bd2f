"""SimHash near duplicates against brute force over all pairs."""

import random

import pytest
import xxhash
from pyspark.sql import functions as F

from carnet.llm import simhash


def components(ids, linked):
    """Smallest id reachable, by repeated passes over all links."""
    of = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(of[a], of[b])
            if of[a] != low or of[b] != low:
                of[a] = of[b] = low
                changed = True
    return of


def test_fingerprint_counts_every_shingle():
    words = "the Cat sat the cat SAT the cat sat É é".split()
    low = [w.replace("É", "É") if w == "É" else w.lower() for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(low[i : i + 3]).encode(), 42) for i in range(len(low) - 2)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    assert simhash.fingerprint("\t".join(words)) % 2**64 == expected
    assert simhash.fingerprint("Ab  c\n") % 2**64 == xxhash.xxh64_intdigest(b"ab c", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("node_limit", [20_000, 30, 4])
def test_links_equal_brute_force_at_every_depth(spark, node_limit):
    rng = random.Random(7)
    prints = set()
    while len(prints) < 900:
        base = rng.getrandbits(64) if rng.random() < 0.5 else (0xABCD << 48) | (rng.getrandbits(5) << 32) | rng.getrandbits(32)
        for _ in range(rng.randint(1, 6)):
            prints.add(base)
            for _ in range(rng.randint(1, 4)):
                base ^= 1 << rng.randrange(64)
    prints = sorted(x - 2**64 if x >> 63 else x for x in prints)
    pairs = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if ((a ^ b) % 2**64).bit_count() <= 3]
    found = simhash.linked_fingerprints(spark.createDataFrame([(x,) for x in prints], "simhash long"), node_limit=node_limit).collect()
    assert all(((a ^ b) % 2**64).bit_count() for a, b in found)
    assert components(prints, found) == components(prints, pairs)


def test_odd_rows(spark):
    rows = [(5, "a b c d"), (3, "A b  c D"), (9, None), (8, ""), (7, "other words stand here"), (7, "other words stand here"),
            (1, "x " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("x")).withColumn("component", F.lit(1))
    got = sorted((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(1, 1), (3, 3), (5, 3), (7, 7), (7, 7), (8, 8), (9, 8)]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
