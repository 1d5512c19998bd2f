"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark deals out the texts; each task splits its texts into words, encodes every distinct
word once into a table of word and ids, and joins the ids back in the order of the words.
Decoding joins ids with the table of their pieces. The word table is kept per task: one
table for the whole corpus would need every word occurrence, with its position, to be
shuffled twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carnet.llm.batches import WordCache, with_text_columns
from carnet.llm.vocabulary import SEPARATORS, read_definition, special_strings

#: A word takes the one space before it. Of other white space, all but the last character stands together.
_S = rf"[^\S{SEPARATORS}]"
_N = rf"[\S{SEPARATORS}]"
WORDS = re.compile(rf"{_S}+(?!{_N})| ?{_N}+|{_S}+")


class WordTableCodec:
    """encode() gives ids as little-endian unsigned 32-bit integers; decode() turns them into text."""

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        self.special = special_strings(definition)
        self.marks = {x.content: i for i, x in tokenizer.get_added_tokens_decoder().items()}
        self.words = WordCache(lambda w: np.array(tokenizer.encode(w, add_special_tokens=False).ids, dtype="<u4").tobytes())
        letters = byte_letters()
        self.pieces = {
            i: bytes(letters[c] for c in piece) if all(c in letters for c in piece) else piece.encode()
            for piece, i in tokenizer.get_vocab(with_added_tokens=True).items()
        }

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if any(m in text for m in self.marks):
            parts = self.special.split(text)
            return b"".join(np.array([self.marks[p]], dtype="<u4").tobytes() if i % 2 else self.encode(p) for i, p in enumerate(parts))
        return b"".join(map(self.words.__getitem__, WORDS.findall(text)))

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).decode("utf-8", "replace")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary, by rule: visible Latin-1
    characters stand for themselves, the other bytes for the letters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _with_codec(docs: DataFrame, tokenizer: str, column: str, fields: str, values: Callable) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer))  # bounded by the vocabulary

    def worker():
        codec = WordTableCodec(shared.value)
        return lambda rows: [list(x) for x in zip(*(values(codec, row) for row in rows))]

    return with_text_columns(docs, column, fields, worker)


def encode(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with token_ids (binary, 4 bytes an id, little-endian) and n_tokens; null texts count as empty."""
    def values(codec, row):
        ids = codec.encode(row)
        return ids, len(ids) // 4

    return _with_codec(docs, tokenizer, text, "token_ids binary, n_tokens long", values)


def decode(encoded: DataFrame, tokenizer: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with decoded_text; null ids count as none."""
    return _with_codec(encoded, tokenizer, token_ids, "decoded_text string", lambda codec, ids: (codec.decode(ids or b""),))


def round_trip_digests(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with n_tokens and the SHA-256 of the ids and of the text decoded from them, in one pass."""
    def values(codec, row):
        ids = codec.encode(row)
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids).encode()).hexdigest()

    return _with_codec(docs, tokenizer, text, "n_tokens long, ids_sha256 string, decoded_sha256 string", values)
