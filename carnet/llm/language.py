"""Language identification by known words first, then by shorter and shorter pieces of unknown ones.

The model is a table of log frequencies by language for words and for character n-grams,
counted by Spark over a bounded sample of labelled documents. A word found in the table
scores by itself. Any other word is cut into its longest n-grams that the table knows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carnet.llm.batches import CACHED_WORDS, with_text_columns

UNDETERMINED, MOST_VALUES = "und", 8_000_000
LONGEST, _LETTERS = 5, re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """``evidence`` has a row for each word and each n-gram: how much more frequent it is in each language than on average, as a logarithm."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    evidence: np.ndarray


def fit(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", sample: int = 8_000, entries: int = 30_000) -> LanguageModel:
    """A model from about ``sample`` documents with text and label, chosen by a hash of ``key``.

    Every language has the same share of the sample, or all its documents if it has fewer. It also has the same
    share of the table: its ``entries`` most frequent words and as many n-grams, fewer only if there are so many
    languages that the table would hold more than ``MOST_VALUES`` values.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = dict(sorted(rows.groupBy("lang").count().collect()))
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, round(min(1.0, sample / len(sizes) / n) * 1_000_000))])
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < shares[F.col("lang")])
    words = (
        chosen.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("piece")).where("piece != ''")
        .groupBy("lang", "piece").agg(F.count("*").alias("n")).checkpoint()
    )
    cut = F.expr(f"""flatten(transform(sequence(1, {LONGEST}), size -> transform(
        filter(sequence(1, length(piece) + 2), at -> at + size <= length(piece) + 3),
        at -> substring(concat('^', piece, '$'), at, size))))""")
    # of all words: in scripts without spaces nearly every clause occurs once
    grams = words.select("lang", "n", F.explode(cut).alias("piece")).groupBy("lang", "piece").agg(F.sum("n").alias("n")).checkpoint()
    entries = max(1, min(entries, MOST_VALUES // len(sizes) ** 2))
    tables = [_table(counts, list(sizes), entries) for counts in (words.where("n > 1"), grams)]
    rows_of = [{piece: i for i, piece in enumerate(pieces)} for pieces, _ in tables]
    first = len(rows_of[0])
    return LanguageModel(list(sizes), rows_of[0], {piece: i + first for piece, i in rows_of[1].items()}, np.concatenate([logs for _, logs in tables]))


def _table(counts: DataFrame, languages: list[str], entries: int) -> tuple[list[str], np.ndarray]:
    """The most frequent pieces of each language, and the log frequency of each in every language, less the mean over them."""
    totals = {r[0]: r[1] for r in counts.groupBy("lang").agg(F.sum("n")).collect()}
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "piece")
    frequent = counts.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= entries).select("piece").distinct()
    found = counts.join(frequent, "piece").groupBy("piece").pivot("lang", languages).agg(F.first("n")).toPandas()
    seen = found[languages].fillna(0).to_numpy(np.float64)
    size = np.array([totals.get(lang, 0) for lang in languages], dtype=np.float64)
    logs = np.log((seen + 0.5) / (size + 0.5 * max(1, len(found))))
    return found["piece"].tolist(), (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32)


def _words(string: str) -> list[str]:
    """Runs of letters in lower case; fractions and Roman numerals that are one character are no letters."""
    runs = _LETTERS.findall(string.lower())
    return runs if all(map(str.isalpha, runs)) else "".join(c if c.isalpha() else " " for c in string.lower()).split()


class _Scorer:
    """Sums the evidence of a text's words. Each distinct string between white space is worked out once."""

    def __init__(self, model: LanguageModel):
        self.model, self.none = model, np.zeros(len(model.languages), dtype=np.float32)
        self._restart()

    def _restart(self) -> None:
        self.evidence = np.zeros((1024, len(self.none) + 1), dtype=np.float32)  # the last column counts words
        scorer = self

        class Places(dict):
            def __missing__(self, string: str) -> int:
                self[string] = place = len(self)
                if place == len(scorer.evidence):
                    scorer.evidence = np.concatenate([scorer.evidence, np.zeros_like(scorer.evidence)])
                words = _words(string)
                scorer.evidence[place, :-1] = sum(map(scorer.word, words), scorer.none)
                scorer.evidence[place, -1] = len(words)
                return place

        self.places = Places()

    def word(self, word: str) -> np.ndarray:
        if (known := self.model.words.get(word)) is not None:
            return self.model.evidence[known]
        marked = f"^{word}$"
        for size in range(LONGEST, 0, -1):
            found = [g for i in range(len(marked) - size + 1) if (g := self.model.grams.get(marked[i : i + size])) is not None]
            if found and (size > 1 or any(c in self.model.grams for c in word)):
                return self.model.evidence[found].mean(axis=0)
        return self.none

    def predict(self, text: str | None) -> tuple[str, float]:
        if len(self.places) > CACHED_WORDS:
            self._restart()
        strings = (text or "").split()
        at = np.fromiter(map(self.places.__getitem__, strings), dtype=np.int64, count=len(strings))
        total = self.evidence[at].sum(axis=0, dtype=np.float64)
        if not total[-1] or not self.model.languages:
            return UNDETERMINED, 0.0
        share = np.exp(total[:-1] - total[:-1].max())
        return self.model.languages[int(share.argmax())], float(share.max() / share.sum())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score``, the share of the evidence that speaks for it (0 to 1).

    A text that is null or has no letters gets "und" and 0; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by ``MOST_VALUES``

    def worker():
        scorer = _Scorer(shared.value)
        return lambda texts: [list(x) for x in zip(*map(scorer.predict, texts))]

    return with_text_columns(docs, text, f"`{lang_pred}` string, `{score}` double", worker)
