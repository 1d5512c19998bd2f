"""Personal data and secrets in texts: fixed patterns, widened by boosted trees over candidate spans.

Spans of four kinds (email, ip, card, phone) follow from fixed patterns and always stay.
Beside them, generous generators propose further spans, which may overlap: long digit groups and
strings that look like keys or passwords. A candidate that a word before it names, such as "password=",
is added whatever it looks like, unless it may be plain prose or code. Boosted trees score the others by their format
and by the characters around them, and those above a calibrated threshold are added.

The trees are fitted on a bounded sample of candidates that label themselves: a string named by a word
such as "password" is a secret, a digit group named by one such as "phone" is personal, and so is a phone
number that a fixed pattern confirms, written without its + and separators. Those words and
checks are not among the features, so the trees find such spans where nothing names them.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carnet.llm.batches import with_text_columns
from carnet.llm.boosting import BoostedTrees

KINDS = ("email", "ip", "card", "phone", "number", "secret")
Span = tuple[int, int, str]

_EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
EMAIL, EMAIL_AFRESH = re.compile(_EMAIL), re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL}")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT, _WORD = re.compile(r"[0-9]"), re.compile(r"[A-Za-z]?[a-z]+")

DIGIT_GROUP = re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
KEY_LIKE = re.compile(r"(?<![A-Za-z0-9_/+.@-])[A-Za-z0-9_/+-]{12,}+(?![.@])")
_SECRET_NAME = r"(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?"
NAMED_SECRET = re.compile(_SECRET_NAME + "$", re.IGNORECASE)
AFTER_NAME = re.compile(_SECRET_NAME + r"([^\s\"'<>]++)", re.IGNORECASE)
#: A digit, or a capital that does not just begin a word.
_UNLIKE_WORDS = re.compile(r"[0-9]|(?<=[A-Za-z/+_-])[A-Z]")

NAMED_NUMBER = re.compile(
    r"\b(?:(?:tele|cell)?phone|tel|mobile|cell|fax|whatsapp|ssn|social security|passport|national id|t[eé]l[eé]phone|tel[eé]fono|telefon|m[oó]vil|dni)"
    r"(?:\s(?:number|no|nr|is)\b)*[\s.:#=\"'(+-]{1,4}$", re.IGNORECASE)

#: Beginnings of the access keys of common services.
KNOWN_KEY = re.compile(r"AKIA|ASIA|ghp_|glpat-|xox[bp]-|sk_live_")


def luhn(digits: str) -> bool:
    """Whether the digits pass the check of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost matches. A match can begin inside a run of its characters only where the last one ended."""
    at = 0
    while found := (EMAIL.match(text, at) if at else None) or EMAIL_AFRESH.search(text, at):
        yield found.start(), found.end(), "email"
        at = found.end()


def base_spans(text: str) -> list[Span]:
    """Spans (start, end, kind) of the fixed patterns, by start and then kind; code points, end exclusive."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((*m.span(), "card"))
        if "+" in text:
            spans += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans, key=_order)


def _order(span: Span) -> tuple:
    return span[0], KINDS.index(span[2]), span[1]


def candidates(text: str) -> list[Span]:
    """Spans that might be personal: digit groups, all strings named as secrets, and those of 12 characters or more with a digit or an inner capital."""
    spans = [(*m.span(), "number") for m in DIGIT_GROUP.finditer(text)]
    secrets = {m.span() for m in KEY_LIKE.finditer(text) if _UNLIKE_WORDS.search(m[0])}
    for m in AFTER_NAME.finditer(text):
        if value := m[1].rstrip(".,;:!?)]}"):
            secrets.add((m.start(1), m.start(1) + len(value)))
    return spans + [(*span, "secret") for span in sorted(secrets)]


def named(text: str, span: Span) -> bool:
    """Whether a word before the span tells that it is a secret, or a personal number.

    A call is code. An ordinary word after a colon and a space, without quotes, may be prose ("the secret: never
    give up") or the name of a type, so the colon proves nothing there.
    """
    start, end, kind = span
    before = text[max(0, start - 32) : start]
    if kind == "number":
        return bool(NAMED_NUMBER.search(before))
    if "(" in text[start : end + 1] and before[-1:] not in ("'", '"') or before.endswith(": ") and _WORD.fullmatch(text, start, end):
        return False
    return bool(NAMED_SECRET.search(before))


def features(text: str, span: Span) -> list[float]:
    """Format of the span and characters around it."""
    start, end, kind = span
    inner, before, after = text[start:end], text[max(0, start - 2) : start], text[end : end + 1]
    size, counts = len(inner), Counter(inner)
    digits, capitals = sum(map(str.isdigit, inner)), sum(map(str.isupper, inner))
    spread = -sum(n / size * math.log2(n / size) for n in counts.values())
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(inner, inner[1:]))
    groups = re.findall(r"[0-9]+", inner)
    return [
        kind == "secret", size, digits, digits / size, capitals / size, spread, spread / max(1.0, math.log2(size)), switches / size, len(groups),
        max(map(len, groups), default=0), len(re.findall(r"[^A-Za-z0-9]", inner)) / size, before.endswith(("=", ":")), before.endswith(('"', "'")),
        after in ('"', "'") and after != "", before[-1:].isalnum(), after.isalnum(),
    ]


@dataclass
class PersonalDataModel:
    """Boosted trees and, for each kind of candidate, the score from which it counts; none if it counts only where it is named."""

    trees: BoostedTrees | None
    least: dict[str, float]

    def spans(self, text: str | None) -> list[Span]:
        """Base spans, and named or accepted candidates that overlap neither those nor a better candidate."""
        if not text:
            return []
        kept = base_spans(text)
        proposed = candidates(text)
        if proposed:
            taken = _Taken(text, kept)
            sure = [s for s in proposed if named(text, s)]
            ranked = [(math.inf, s) for s in sorted(sure, key=lambda s: (s[0], -s[1]))]
            unsure = sorted({s for s in proposed if self.trees and s[2] in self.least} - set(sure))
            if unsure:
                scores = self.trees.predict(np.array([features(text, s) for s in unsure], dtype=float))
                ranked += sorted(zip(scores.tolist(), unsure), key=lambda x: (-x[0], x[1]))
            for score, span in ranked:
                if (score == math.inf or score >= self.least[span[2]]) and not taken.meets(span):
                    taken.add(span)
                    kept.append(span)
            kept.sort(key=_order)
        return kept


class _Taken:
    """Characters of a text that spans cover."""

    def __init__(self, text: str, spans: list[Span]):
        self.covered = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self.covered[span[0] : span[1]] = b"\1" * (span[1] - span[0])

    def meets(self, span: Span) -> bool:
        return 1 in self.covered[span[0] : span[1]]


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 20_000, precision: float = 0.98) -> PersonalDataModel:
    """A model from the candidates of about ``sample`` documents, chosen by a hash of ``key``.

    Three quarters of the candidates grow the trees. On the rest, each kind gets the lowest threshold
    whose accepted candidates are right in ``precision`` of cases; a kind without one adds nothing.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    share = min(1.0, sample / max(1, rows.count()))
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < round(share * 1_000_000))
    examples = with_text_columns(chosen.select("text"), "text", "examples array<array<double>>", lambda: lambda texts: [[_examples(t or "") for t in texts]])
    found = examples.select(F.explode("examples")).limit(4 * sample).collect()
    table = np.array(sorted(r[0] for r in found), dtype=float)
    if len(table):  # an unnamed number written like the named ones may well be one of them, so it teaches nothing
        shape, label = table[:, -2], table[:, -1]
        unclear = (label == 0) & (shape > 0) & np.isin(shape, shape[label == 1])
        table = np.delete(table[~unclear], -2, axis=1)
    if not len(table) or len(set(table[:, -1])) < 2:
        return PersonalDataModel(None, {})
    held = np.arange(len(table)) % 4 == 3
    x, y = table[:, :-1], table[:, -1]
    trees = BoostedTrees().fit(x[~held], y[~held])
    scores, least = trees.predict(x[held]), {}
    for kind in ("number", "secret"):
        own = x[held][:, 0] == (kind == "secret")
        order = np.argsort(-scores[own])
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        last = np.diff(scores[own][order], append=-1) < 0  # equal scores are accepted together
        if len(good := np.flatnonzero((right >= precision) & last)):
            least[kind] = max(0.5, float(scores[own][order][good[-1]]))
    return PersonalDataModel(trees, least)


def _examples(text: str) -> list[list[float]]:
    """Features of each candidate, a number for the way its digits are grouped (0 if they are not), and 1 if it is known to be personal or secret, else 0."""
    spans, base = candidates(text), base_spans(text)
    confirmed, out = _Taken(text, base), []
    for span in spans:
        start, end, kind = span
        if kind == "number" and confirmed.meets(span):
            continue  # never to be added; phone numbers follow in another form
        shape = _DIGIT.sub("9", text[start:end]) if kind == "number" else ""
        known = named(text, span) or kind == "secret" and bool(KNOWN_KEY.match(text, start))
        out.append([*map(float, features(text, span)), float(crc32(shape.encode()) if shape.strip("9") else 0), float(known)])
    for start, end, kind in base:
        if kind == "phone":
            digits = "".join(_DIGIT.findall(text[start:end]))
            bare = text[max(0, start - 2) : start] + digits + text[end : end + 1]
            at = min(2, start)
            out.append([*map(float, features(bare, (at, at + len(digits), "number"))), 0.0, 1.0])
    return out


def find_personal_data(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with a count for each base kind, base_sha256 and spans.

    spans lists kind:start:end of all spans, joined by commas; base_sha256 is the digest of the base
    ones in that form. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def worker():
        def values(value: str | None) -> tuple:
            base = base_spans(value or "")
            counts = Counter(kind for *_, kind in base)
            return (*(counts[k] for k in KINDS[:4]), hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(shared.value.spans(value)))

        return lambda texts: [list(x) for x in zip(*map(values, texts))]

    return with_text_columns(docs, text, "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", worker)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def redact(docs: DataFrame, model: PersonalDataModel, text: str = "text") -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets; of overlapping spans, by the first one's."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def clean(value: str | None) -> str | None:
        parts, at = [], 0
        for start, end, kind in shared.value.spans(value):
            if start >= at:
                parts += [value[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    return with_text_columns(docs, text, f"`{text}` string", lambda: lambda texts: [list(map(clean, texts))]).select(*docs.columns)
