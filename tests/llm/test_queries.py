"""Each job over a corpus against a plain version of what it returns."""

import hashlib
import re
import zlib

import pytest
import xxhash
from tokenizers import Tokenizer

from carnet.llm import queries


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def docs(spark, tables):
    return {r.doc_id: r for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}


def tokenizer(folder, name):
    found = Tokenizer.from_file(f"{folder}/{name}")
    found.no_truncation()
    found.no_padding()
    return found


def test_token_counts(spark, tables, docs, tokenizer_dir):
    library = tokenizer(tokenizer_dir, "word_bpe_49k.json")
    for r in queries.count_document_tokens(spark, tables).collect():
        text = docs[r.doc_id].text or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 2048)


def test_encoding_digests(spark, tables, docs, tokenizer_dir):
    library = tokenizer(tokenizer_dir, "byte_bpe_50k.json")
    for r in queries.encode_documents(spark, tables).collect():
        ids = library.encode(docs[r.doc_id].text or "", add_special_tokens=False).ids
        written = b"".join(i.to_bytes(4, "little") for i in ids)
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), *(hashlib.sha256(x).hexdigest() for x in (written, decoded)))


def test_language_split_and_accuracy(spark, tables, docs):
    judged = queries.identify_languages(spark, tables).collect()
    assert len(judged) == len(docs)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in judged)
    unseen = [r for r in judged if r.held_out and docs[r.doc_id].lang and re.search(r"[^\W\d_]", docs[r.doc_id].text or "")]
    assert sum(r.lang_pred == docs[r.doc_id].lang for r in unseen) >= 0.97 * len(unseen) > 50


def test_shards_have_equal_counts_and_no_gaps(spark, tables, docs):
    placed = queries.shard_documents(spark, tables).collect()
    slots = {}
    for r in placed:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 16, zlib.crc32(text), "rows", None)
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(40)) and len(placed) == len(docs)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_fingerprints_and_groups_of_near_duplicates(spark, tables, docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(r.text) for i, r in docs.items()}
    group = {i: i for i in docs}

    def find(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = sorted((find(i), find(j)))
                group[b] = a
    got = queries.near_duplicate_documents(spark, tables).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{prints[i]:016x}", find(i)) for i in ids}
