"""Imputation operators: global modes, group medians and group modes, row means.

Group statistics are aggregated once and joined back instead of being computed
with a window: a window partitioned by a low-cardinality key such as a grade level
would push a quarter of the table through one task, while an aggregate combines
partial state map-side and leaves a table of one row per group. The join back is
left to the optimizer, which broadcasts the statistics when their measured size
allows and otherwise shuffles, splitting skewed keys with adaptive execution.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet.functions import round2

_KEY = "__group_key"


def exact_median(c: str) -> Column:
    """Exact median: the middle value, or the mean of the two middle values.

    Built from two exact discrete percentiles (the lower and upper middle). Both
    keep a counter per distinct value, merged map-side, so a hot group costs one
    small map per task rather than all of its rows.
    """
    lower = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}`)")
    upper = F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY `{c}` DESC)")
    return (lower + upper) / 2


def global_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row: each column's most frequent non-null value, smallest on a tie."""
    return df.agg(*[F.mode(c, True).alias(c) for c in cols])


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's most frequent value over all rows.

    The modes are one aggregate pass giving a single row, used as literals; a
    column without values stays null.
    """
    modes = global_modes(df, cols).first()
    types = dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c]).cast(types[c])) for c in cols})


def group_medians(df: DataFrame, by: str, cols: Sequence[str], prefix: str = "") -> DataFrame:
    """Exact medians of ``cols`` per non-null value of ``by``."""
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[exact_median(c).alias(prefix + c) for c in cols])
    )


def approx_group_medians(df: DataFrame, by: str, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Near medians of ``cols`` per group, from fixed-size quantile sketches.

    Use when groups hold too many distinct values for exact medians: the rank
    error is at most 1/accuracy of the group's size and the state per group is
    bounded whatever the data.
    """
    return (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(*[F.percentile_approx(c, 0.5, accuracy).alias(c) for c in cols])
    )


def fill_from_groups(df: DataFrame, stats: DataFrame, by: str, cols: Sequence[str]) -> DataFrame:
    """Left-join per-group values back on ``by`` and fill nulls of ``cols`` with them.

    A row whose key is null matches nothing and keeps its nulls; non-null values
    never change. Column order is kept.
    """
    renamed = stats.select(F.col(by).alias(_KEY), *[F.col(c).alias(f"__fill_{c}") for c in cols])
    joined = df.join(renamed, df[by] == renamed[_KEY], "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__fill_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )


def impute_group_median(
    df: DataFrame, cols_by: Mapping[str, str], approximate: bool = False, finish: Callable[[DataFrame], DataFrame] = lambda stats: stats
) -> DataFrame:
    """Fill nulls with the median of the row's group: ``cols_by`` maps column -> group key.

    Columns sharing a key are aggregated together, so each key costs one pass.
    All statistics come from the input rows, before any of them is filled. ``finish`` may write
    them to a table and read it back: their true size is then known when the join is planned.
    """
    by_key: dict[str, list[str]] = {}
    for c, by in cols_by.items():
        by_key.setdefault(by, []).append(c)
    stats = {
        by: (approx_group_medians(df, by, cols) if approximate else group_medians(df, by, cols))
        for by, cols in by_key.items()
    }
    out = df
    for by, cols in by_key.items():
        out = fill_from_groups(out, finish(stats[by]), by, cols)
    return out


def group_modes(df: DataFrame, by: str, col: str) -> DataFrame:
    """Most frequent non-null ``col`` per non-null value of ``by``, smallest on a tie."""
    return df.where(F.col(by).isNotNull()).groupBy(by).agg(F.mode(col, True).alias(col))


def impute_group_mode(
    df: DataFrame, col: str, by: str, stats_from: DataFrame | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda stats: stats,
) -> DataFrame:
    """Fill nulls of ``col`` with its mode within the row's ``by`` group.

    ``stats_from`` takes the modes from another frame with the same ``by`` and
    ``col`` values (an earlier, shorter plan of the same rows). ``finish`` is as in ``impute_group_median``.
    """
    modes = group_modes(stats_from if stats_from is not None else df, by, col)
    return fill_from_groups(df, finish(modes), by, [col])


def row_mean(cols: Sequence[str]) -> Column:
    """Mean of ``cols`` on each row, summed left to right; null if any is null."""
    total = F.col(cols[0])
    for c in cols[1:]:
        total = total + F.col(c)
    return total / len(cols)


def recompute_row_mean(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Overwrite ``target`` with the row mean of ``cols``, rounded half-even to 2 places."""
    return df.withColumn(target, round2(row_mean(cols)))


def impute_row_mean(df: DataFrame, target: str, cols: Sequence[str]) -> DataFrame:
    """Fill only null ``target`` values with the rounded row mean of ``cols``."""
    return df.withColumn(target, F.coalesce(F.col(target), round2(row_mean(cols))))
