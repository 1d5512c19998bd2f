"""Text expressions: white-space stripping, first word, whole-value maps, number shapes.

Everything here returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters that Python's str.strip() removes: tab, line feed,
# U+000B, U+000C, carriage return, U+001C to U+001F, space, U+0085, no-break
# space U+00A0, U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CHARS = (
    "\t\n\u000b\u000c\r\u001c\u001d\u001e\u001f \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# A decimal number: optional sign, digits with optional point and fraction or a
# point and fraction, optional exponent. Anything else (NaN, inf, 12,5, 1d) is not.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space, as ``str.strip()`` does.

    ``trim`` only removes spaces; this removes the whole Unicode white-space set
    above. Null stays null and a blank value becomes the empty string.
    """
    col = _col(c)
    ws = list(WHITESPACE_CHARS)
    # most values carry no surrounding white space: a set lookup on the first and
    # last character is far cheaper than trimming against a character list
    padded = F.substring(col, 1, 1).isin(ws) | F.substring(col, -1, 1).isin(ws)
    return F.when(padded, F.btrim(col, F.lit(WHITESPACE_CHARS))).otherwise(col)


def first_word(c: str | Column) -> Column:
    """Text before the first white-space character (the whole text when there is none)."""
    # every white-space character becomes a space (a per-character map, no regex),
    # then the text before the first space is taken
    spaced = F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.substring_index(spaced, " ", 1)


def map_whole_values(c: str | Column, mapping: Mapping[str, Iterable[str]]) -> Column:
    """Replace whole values by exact, case-sensitive match; unlisted values pass through.

    ``mapping`` goes from the canonical value to its variant spellings.
    """
    col = _col(c)
    canonical = {variant: value for value, variants in reversed([*mapping.items()]) for variant in variants}
    if not canonical:
        return col
    # a lookup takes far less generated code than a comparison per spelling
    return F.coalesce(F.element_at(F.create_map(*[F.lit(text) for pair in canonical.items() for text in pair]), col), col)


def null_if_in(c: str | Column, tokens: Iterable[str]) -> Column:
    """Null when the whole value is one of ``tokens``, else the value unchanged."""
    col = _col(c)
    tokens = list(tokens)
    if not tokens:
        return col
    return F.when(~F.array_contains(F.array(*[F.lit(t) for t in tokens]), col), col)


def is_decimal_text(c: str | Column) -> Column:
    """True when the whole text is a decimal number (see ``DECIMAL_PATTERN``)."""
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer_text(c: str | Column) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)
