"""Token counts and ids against the tokenizers library on whole texts."""

import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from carnet.llm import bpe, token_counts

# invented texts with odd white space, control characters, special strings and mixed scripts
TEXTS = [
    None, "", " ", "\n\n", "Hello  world", "a\n\n b\tc \r\n", "it's we'll DON'T 'sx", "été Été ΟΔΟΣ ὈΔΥΣΣΕΎΣ İstanbul",
    "x\x1cy \x1f z", "a b　c d\x85e", "<|endoftext|>", "one <|endoftext|> two<|startoftext|>THREE", "<|endoftext|", "価格は12345円です。🙂🙂",
    "tail ", "  lead", "a ́ b", "﻿mark ​ zero", "1 22 333 4,444.55", "!!! ??? ...", "a" * 3000, "ab " * 20_000, "\x00 \x7f",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, N_Tokens string")


def library(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_counts_equal_the_library(docs, tokenizer_dir):
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    tokenizer = library(path)
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, path, limit=100).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (rows[i].n_bytes, rows[i].n_tokens, rows[i].over_limit) == (len((text or "").encode()), n, n > 100), text
    assert token_counts.token_counts(docs.limit(0), path).count() == 0


def test_ids_equal_the_library_and_decode(docs, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    tokenizer = library(path)
    encoded = bpe.decode(bpe.encode(docs, path), path)
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    for r in encoded.collect():
        ids = tokenizer.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids, TEXTS[r.doc_id]
        assert r.decoded_text == tokenizer.decode(ids, skip_special_tokens=False) == (TEXTS[r.doc_id] or "")
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
    assert bpe.encode(docs.limit(0), path).count() == 0
