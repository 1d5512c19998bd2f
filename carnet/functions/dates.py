"""Date expressions: mixed-format parsing and time-zone-independent calendar days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from carnet.functions.text import _col

# Full English month names, January to December.
ENGLISH_MONTHS = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)
_MONTHS_ALT = "|".join(ENGLISH_MONTHS)

# The written forms of an enrollment date, tried in this order; the first that
# gives a valid calendar date wins. Each pairs a shape guard (day and month of one
# or two digits, a four-digit year) with the Spark datetime pattern that parses it.
DAY_FIRST_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
    (r"^[0-9]{1,2} (" + _MONTHS_ALT + r") [0-9]{4}$", "d MMMM yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "M-d-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
)


def parse_mixed_date(c: str | Column, formats: Sequence[tuple[str, str]] = DAY_FIRST_FORMATS) -> Column:
    """Parse text written in any of ``formats`` into a date; null when none fits.

    ``try_to_date`` rejects impossible dates (31/02/2023) but is lenient about
    digit counts and month-name case, so each format is guarded by its shape.
    """
    col = _col(c)
    return F.coalesce(*[F.when(col.rlike(shape), F.try_to_date(col, fmt)) for shape, fmt in formats])


def utc_day(c: str | Column) -> Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / micros_per_day).cast("int"))


def week_monday(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")
