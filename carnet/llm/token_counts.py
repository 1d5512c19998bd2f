"""Exact token counts with a shortcut for words that are one token.

A vocabulary entry is proven to encode alone as one token by encoding every entry once,
before the job starts. In the job, pieces of a text found in that set count as one token;
only the others go through the merges. Counts of whole words are kept while a task runs, so a
frequent word costs one dictionary look-up.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carnet.llm.batches import WordCache, with_text_columns
from carnet.llm.vocabulary import SEPARATORS, read_definition, special_strings

_SPACE = re.compile(rf"[^\S{SEPARATORS}]+")


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary entries, without their word-end mark, that the merges build as one token."""
    end = _word_end(definition)
    tokenizer = Tokenizer.from_str(definition)
    words = [t.removesuffix(end) for t in tokenizer.get_vocab(with_added_tokens=False) if t.endswith(end)]
    return frozenset(w for w in words if w and len(tokenizer.model.tokenize(w)) == 1)


def _word_end(definition: str) -> str:
    end = json.loads(definition)["model"].get("end_of_word_suffix")
    if not end:
        raise ValueError("the tokenizer must mark word ends and drop white space")
    return end


class TokenCounter:
    """Counts the tokens of texts as the library's encode() does without adding special tokens."""

    def __init__(self, definition: str, whole: frozenset[str]):
        tokenizer = Tokenizer.from_str(definition)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.merge, self.whole, self.special = tokenizer.model.tokenize, whole, special_strings(definition)
        self.marks = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        self.words = WordCache(self._word)

    def _word(self, word: str) -> int:
        pieces = [p for p, _ in self.split(self.normalize(word))]
        return sum(1 if p in self.whole else len(self.merge(p)) for p in pieces)

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(m in text for m in self.marks):
            parts = self.special.split(text)
            return len(parts) // 2 + sum(map(self.count, parts[::2]))
        words = _SPACE.split(text) if any(c in text for c in SEPARATORS) else text.split()
        return sum(map(self.words.__getitem__, words))


def token_counts(docs: DataFrame, tokenizer: str, text: str = "text", limit: int = 2048) -> DataFrame:
    """``docs`` with n_bytes (UTF-8), n_tokens and over_limit (n_tokens > ``limit``).

    ``tokenizer`` is the path of a .json file whose words end in a mark. A null text counts as
    empty: 0 bytes, 0 tokens. Strings of special tokens inside a text count as one token each.
    """
    definition = read_definition(tokenizer)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((definition, whole_tokens(definition)))  # bounded by the vocabulary

    def worker():
        counter = TokenCounter(*shared.value)

        def compute(texts: list[str | None]) -> list[list]:
            counts = [counter.count(t) for t in texts]
            return [[len((t or "").encode()) for t in texts], counts, [n > limit for n in counts]]

        return compute

    return with_text_columns(docs, text, "n_bytes long, n_tokens long, over_limit boolean", worker)
