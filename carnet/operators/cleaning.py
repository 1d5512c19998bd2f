"""Cleaning operators: deduplication, stripping, value maps, placeholders, typing.

Each operator is a plain ``DataFrame -> DataFrame`` function that takes column names
as arguments, so it composes with ``DataFrame.transform``. None collects rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carnet.functions import first_word, map_whole_values, null_if_in, parse_decimal, parse_mixed_date, strip_ws
from carnet.functions.dates import DAY_FIRST_FORMATS

_RN = "__rn"


def _first_per_group(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each group of ``group_cols`` under ``order_by``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key is cut to one row per input partition map-side and
    never has to travel or sort whole.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(_RN, F.row_number().over(window)).where(F.col(_RN) == 1).drop(_RN)


#: From so many rows on, a key is cut to one row per input partition before the shuffle.
_MANY_ROWS = 50_000


def _frequent(df: DataFrame, key: Column) -> list[int]:
    """Values of the number ``key`` held by many rows, from a sketch of bounded size."""
    top = df.select(key.alias("key")).agg(F.expr("approx_top_k(key, 1000, 65536)")).first()[0]
    return [r["item"] for r in top or [] if r["count"] > _MANY_ROWS]


#: A mark for each key that comes again is kept in at most so many words of 64 bits.
_WORDS_LOG2 = 20
_HASH = "__hash"


def _first_of_few(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """``_first_per_group`` where most groups are single rows, which then stay where they are.

    Only hashes of the keys are shuffled to find those that come again. They set bits in a table of bounded size, which is
    broadcast. A row whose bit is not set is alone in its group. The others, among them a few single rows that share a
    bit, are shuffled as they come and sorted in their small partitions. Only rows of frequent keys are cut
    by a group limit before that, since it sorts, and so spills, every row it gets.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*group_cols))
    word, bit = F.shiftrightunsigned(_HASH, 64 - _WORDS_LOG2), F.col(_HASH).bitwiseAND(63).cast("int")
    again = hashed.select(_HASH).repartition(_HASH).groupBy(_HASH).count().where("count > 1")
    marks = F.broadcast(again.groupBy(word.alias("__word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast({_HASH} & 63 as int))")).alias("__bits")))
    marked = (word == F.col("__word")) & (F.bit_get("__bits", bit) == 1)
    single, rest = (hashed.join(marks, marked, how) for how in ("left_anti", "left_semi"))
    frequent = _frequent(df, F.xxhash64(*group_cols))
    few = rest.where(~F.col(_HASH).isin(frequent)) if frequent else rest
    out = _first_per_group(few.repartition(*group_cols), group_cols, order_by).unionByName(single)
    if frequent:
        out = out.unionByName(_first_per_group(rest.where(F.col(_HASH).isin(frequent)), group_cols, order_by))
    return out.drop(_HASH)


def drop_duplicate_rows(df: DataFrame, data_cols: Sequence[str], order_by: Sequence[str | Column], few: bool = False) -> DataFrame:
    """One row per distinct combination of ``data_cols`` (null equal to null),
    carrying the other columns of its earliest copy under ``order_by``. ``few``: most rows have no copy."""
    return (_first_of_few if few else _first_per_group)(df, data_cols, order_by)


def keep_first_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], few: bool = False) -> DataFrame:
    """The first row per key in ``order_by`` order; all-null keys form one group. ``few``: most keys have one row."""
    return (_first_of_few if few else _first_per_group)(df, keys, order_by)


def strip_strings(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Strip leading and trailing white space from every text column (or ``cols``)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: strip_ws(c) for c in cols})


def map_values(df: DataFrame, mappings: Mapping[str, Mapping[str, Iterable[str]]]) -> DataFrame:
    """Replace whole values per column by exact match; unlisted values pass through."""
    return df.withColumns({c: map_whole_values(c, m) for c, m in mappings.items()})


def null_sentinels(df: DataFrame, tokens_by_col: Mapping[str, Iterable[str]]) -> DataFrame:
    """Turn per-column placeholder values into null."""
    return df.withColumns({c: null_if_in(c, t) for c, t in tokens_by_col.items()})


def coerce_numeric(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Text to double; anything that is not a plain decimal number becomes null."""
    return df.withColumns({c: parse_decimal(c) for c in cols})


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Null values outside inclusive bounds; rows stay and nothing is clamped."""
    return df.withColumns({c: F.when(F.col(c).between(lo, hi), F.col(c)) for c, (lo, hi) in bounds.items()})


def standardize_dates(df: DataFrame, col: str, formats: Sequence[tuple[str, str]] = DAY_FIRST_FORMATS) -> DataFrame:
    """Parse a column of mixed-format date text; null where no format fits."""
    return df.withColumn(col, parse_mixed_date(col, formats))


def first_token_label(name: str | Column, lookup: Mapping[str, Iterable[str]]) -> Column:
    """The label whose word list holds the lower-cased first word of ``name``, else null."""
    token = F.lower(first_word(name))
    expr = None
    for label, words in lookup.items():
        cond = token.isin(list(words))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def label_by_first_token(
    df: DataFrame, src: str, target: str, lookup: Mapping[str, Iterable[str]], overwrite: bool = True
) -> DataFrame:
    """Set ``target`` from the first word of ``src`` looked up in ``lookup``.

    With ``overwrite`` (the default) a hit replaces any recorded value; without it
    only missing values are filled. A miss, a blank or a null name leaves it as is.
    """
    label = first_token_label(src, lookup)
    value = F.coalesce(label, F.col(target)) if overwrite else F.coalesce(F.col(target), label)
    return df.withColumn(target, value)


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Upper-case every column name, as a warehouse load expects."""
    return df.toDF(*[c.upper() for c in df.columns])


def filter_select(df: DataFrame, predicate: Column | None = None, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows matching ``predicate`` with a subset of columns."""
    out = df if predicate is None else df.where(predicate)
    return out if cols is None else out.select(*cols)
