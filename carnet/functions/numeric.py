"""Numeric expressions: strict text-to-number parsing and half-even rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carnet.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN, _col


def round2(c: str | Column) -> Column:
    """Round a double to 2 places as ``rint(x * 100) / 100``: half to even on x * 100.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` rounds
    the decimal value half to even; both can differ from the scaled rule.
    """
    return F.rint(_col(c).cast("double") * 100) / 100


def parse_decimal(c: str | Column) -> Column:
    """Text to double, null for anything that is not a plain decimal number.

    The pattern guard keeps out what ``try_cast`` would accept but is not a
    number here (``NaN``, ``Infinity``, ``1d``, ``0x1p3``); an exponent too large
    for a double also gives null, so no value is ever NaN or infinite.
    """
    col = _col(c)
    # the pattern admits only plain decimals, so the cast runs once and only on them;
    # an exponent beyond the double range is the one case left to null
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    # nullif evaluates its argument once, so the parse is not repeated
    return F.nullif(F.nullif(value, F.lit(float("inf"))), F.lit(float("-inf")))


def strict_number(c: str | Column, type_name: str, column_name: str) -> Column:
    """Parse text exactly as written into ``type_name``; a non-null value that does
    not parse fails the job with an error naming the column and the value."""
    col = _col(c)
    pattern = INTEGER_PATTERN if type_name in ("int", "bigint") else DECIMAL_PATTERN
    value = col.try_cast(type_name)
    bad = col.isNotNull() & (~col.rlike(pattern) | value.isNull())
    message = F.concat(F.lit(f"column {column_name}: value does not parse as {type_name}: "), col)
    return F.when(bad, F.raise_error(message).cast(type_name)).otherwise(value)


def half_even_ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half to even at ``scale`` places, exactly.

    ``numerator`` must be an exact decimal (a sum of decimals) and ``denominator``
    an integer count. Rounding works on the integer quotient and remainder, so a
    mean that sits exactly on a tie rounds to even and one a hair off it does not,
    whatever the number of rows. Null when the denominator is 0 or null.
    """
    # Shift the numerator to an integer: numerators here carry at most 6 places.
    n_int = (numerator * F.lit(10**6)).cast("decimal(38,0)")
    a = F.abs(n_int) * F.lit(10**scale)
    d = (denominator.cast("decimal(38,0)") * F.lit(10**6)).cast("decimal(38,0)")
    # a - (a mod d) is a multiple of d, so this division is exact.
    q = ((a - F.pmod(a, d)) / d).cast("decimal(38,0)")
    r = a - q * d
    bump = F.when((r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1)), F.lit(1)).otherwise(F.lit(0))
    rounded = (q + bump).cast("double") / F.lit(float(10**scale))
    signed = F.when(n_int < 0, -rounded).otherwise(rounded)
    return F.when(denominator.isNull() | (denominator == 0), F.lit(None).cast("double")).otherwise(signed)


def mean_round2(c: str | Column) -> Column:
    """Mean of the non-null values, rounded half to even at 2 places, as an aggregate.

    The mean is exact while every value is a decimal of at most 6 places below 1e12, as marks
    are. A group that holds any other value gets the mean of its doubles.
    """
    col = _col(c).cast("double")
    exact = col.try_cast("decimal(18,6)")
    odd = F.count_if(col.isNotNull() & ~F.coalesce(exact.cast("double") == col, F.lit(False)))
    return F.when(odd == 0, half_even_ratio(F.sum(exact), F.count(col))).otherwise(round2(F.avg(col)))
