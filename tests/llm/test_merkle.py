"""Merkle manifests against trees built level by level in memory."""

import hashlib
import os
import zlib

import pytest
from pyspark.sql import functions as F

from carnet.llm.merkle import folded, read_proofs, write_manifest
from carnet.llm.queries import prove_documents


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def siblings(tree, at):
    found = []
    for level in tree[:-1]:
        start = at - at % 16
        found.append(("".join(level[start:at]), "".join(level[at + 1 : start + 16])))
        at //= 16
    return found


def expected(leaves):
    """[(group, order, leaf, subroot, root, steps)] from (group, order, leaf) triples."""
    groups = sorted({g for g, *_ in leaves}, key=lambda g: (g is not None, (g or "").encode()))
    ordered = {g: sorted((x for x in leaves if x[0] == g), key=lambda x: (x[1] is not None, x[1] or 0, x[2])) for g in groups}
    trees = [levels([x[2] for x in ordered[g]]) for g in groups]
    top = levels([tree[-1][0] for tree in trees])
    return [(g, order, leaf, trees[i][-1][0], top[-1][0], siblings(trees[i], at) + siblings(top, i))
            for i, g in enumerate(groups) for at, (_, order, leaf) in enumerate(ordered[g])]


@pytest.mark.parametrize("sizes", [
    [1], [2], [16, 17], [256, 257, 1], [4097, 300], [3] * 20,
])
def test_proofs_equal_those_of_the_whole_tree(spark, tmp_path, sizes):
    names = [None, "", "Z", "a", "é", *[f"s{i}" for i in range(20)]]
    leaves = [(names[g], i * 7 % n if i else None, sha(f"{g}/{i}")) for g, n in enumerate(sizes) for i in range(n)]
    leaves.append(leaves[-1])  # a repeated row
    df = spark.createDataFrame(leaves, "tree string, at long, digest string").repartition(5)
    write_manifest(df, str(tmp_path / "m"), group="tree", order="at", digest="digest")
    proofs = read_proofs(spark, str(tmp_path / "m")).withColumn("again", folded(F.col("leaf"), F.col("steps"))).collect()
    key = lambda x: str(x)
    got = [(r.row.tree, r.row["at"], r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.steps]) for r in proofs]
    assert sorted(got, key=key) == sorted(expected(leaves), key=key)
    assert all(r.again == r.root for r in proofs)


def test_an_empty_table_has_no_proofs_and_a_null_digest_fails(spark, tmp_path):
    empty = spark.createDataFrame([], "g string, o long, d string")
    write_manifest(empty, str(tmp_path / "e"), "g", "o", "d")
    assert read_proofs(spark, str(tmp_path / "e")).count() == 0
    with pytest.raises(Exception, match="no digest"):
        write_manifest(spark.createDataFrame([("a", 1, None)], empty.schema), str(tmp_path / "n"), "g", "o", "d")


def test_changed_documents_fail(spark, tmp_path):
    texts = ["Éa Capital", "lower", None, "", "ABC" * 5000]
    rows = [(i, texts[i % 5], None if i % 7 else "fr", "ab"[i % 2], None if i % 3 else i) for i in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    for r in prove_documents(spark, str(tmp_path)).collect():
        doc_id, text, lang, source, n_chars = rows[r.doc_id]
        assert r.leaf == sha("".join(map(written, (doc_id, source, lang, n_chars, text))))
        changed = zlib.crc32(str(doc_id).encode()) % 5 == 0 and any("A" <= c <= "Z" for c in text or "")
        assert r.verified == (r.folded_root == r.root) == (not changed)
