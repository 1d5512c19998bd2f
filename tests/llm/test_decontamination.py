"""Benchmark passages are found with substituted words, and clean documents have no row."""

import random

from pyspark.sql import functions as F

from carnet.llm import decontamination


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def test_any_two_substitutions_are_found(spark):
    rng = random.Random(5)
    items = [words(rng, n) for n in (12, 15, 40, 60)]
    docs, expected = [], set()
    for n in range(80):
        item = n % 4
        passage = list(items[item])
        start = rng.randrange(len(passage) - 11)
        for at in rng.sample(range(start, start + 12), 2):
            passage[at] = "replaced"
        part = passage[start : start + 12] if n % 8 < 4 else passage
        text = " ".join(words(rng, rng.randrange(60)) + [w.upper() + "," for w in part] + words(rng, rng.randrange(60)))
        docs.append((n, text, 1))
        expected.add((n, item))
    docs += [(100 + n, " ".join(words(rng, 300)), 1) for n in range(20)]
    docs += [(200, " ".join(items[2][:11]), 1), (201, None, 1), (202, "", 1), (203, "... !!! ???", 1), (204, " ".join(items[3] * 500), 1)]
    docs += [(0, docs[0][1], 1)]
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, "too short")], "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    found = decontamination.contaminated(frame, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected | {(204, 3)}
    assert all(12 <= r.overlap_words <= r.item_words for r in found) and len(found) == len(expected) + 2
    assert decontamination.contaminated(frame.where(F.lit(False)), bench).count() == 0
    assert decontamination.contaminated(frame, bench.where(F.lit(False))).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Which sea is the deepest?"), (2, "Name it"), (3, "水是由哪两种元素组成的化合物呢"), (4, "one two three four five six seven eight nine ten eleven")]
    docs = [(1, "He asked: which SEA is the deepest, and left"), (2, "which sea is the very deepest"), (3, "Name it!"), (4, "Name it after her"),
            (5, "问题：水是由哪两种元素组成的化合物呢？"), (6, "水是生命之源"), (7, items[3][1]), (8, items[3][1].replace("six", "6"))]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    found = decontamination.contaminated(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (5, 3), (7, 4)]
    assert all(r.overlap_words == r.item_words or r.item_words >= 12 for r in found)
