"""Column expressions shared by the operators. All are built-in Spark functions."""

from carnet.functions.dates import DAY_FIRST_FORMATS, ENGLISH_MONTHS, parse_mixed_date, utc_day, week_monday
from carnet.functions.numeric import half_even_ratio, mean_round2, parse_decimal, round2, strict_number
from carnet.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    WHITESPACE_CHARS,
    first_word,
    is_decimal_text,
    is_integer_text,
    map_whole_values,
    null_if_in,
    strip_ws,
)

__all__ = [
    "DAY_FIRST_FORMATS",
    "DECIMAL_PATTERN",
    "ENGLISH_MONTHS",
    "INTEGER_PATTERN",
    "WHITESPACE_CHARS",
    "mean_round2",
    "first_word",
    "half_even_ratio",
    "is_decimal_text",
    "is_integer_text",
    "map_whole_values",
    "null_if_in",
    "parse_decimal",
    "parse_mixed_date",
    "round2",
    "strict_number",
    "strip_ws",
    "utc_day",
    "week_monday",
]
