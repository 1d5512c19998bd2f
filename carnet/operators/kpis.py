"""KPI operators: pass rates, shares, group means, rollups and top-k per group.

All are single-pass conditional aggregates (``count_if`` next to ``count``), which
Spark combines map-side; their outputs are one row per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carnet.functions import mean_round2, round2


def _rate(admis: Column, total: Column) -> Column:
    """round2(admis / total * 100); null when total is 0."""
    return F.when(total > 0, round2(admis / total * 100))


def pass_rate(df: DataFrame, by: str, success: Column, count_status: str | None = None,
              dropna: bool = True, names: tuple[str, str, str] = ("total_eleves", "admis", "taux_reussite_pct"),
              ) -> DataFrame:
    """Per value of ``by``: rows counted, matching rows and their percentage.

    ``count_status`` names the column whose non-null rows make the denominator;
    None counts all rows. With ``dropna`` rows whose group is null are left out.
    """
    total_name, admis_name, rate_name = names
    src = df.where(F.col(by).isNotNull()) if dropna else df
    total = F.count(count_status) if count_status else F.count(F.lit(1))
    return (
        src.groupBy(by)
        .agg(total.alias(total_name), F.count_if(success).alias(admis_name))
        .withColumn(rate_name, _rate(F.col(admis_name), F.col(total_name)))
    )


def success_rate(df: DataFrame, dims: Sequence[str], success: Column, count_col: str | None = None) -> DataFrame:
    """Pass rate for every non-null value of each of ``dims``, in one scan.

    Grouping sets compute every dimension from a single read of the input, with
    one partial aggregate per task; ``grouping`` tells which dimension a row
    belongs to. ``count_col`` None counts all rows in the denominator.
    """
    total = F.count(count_col) if count_col else F.count(F.lit(1))
    out = df.groupingSets([[F.col(d)] for d in dims], *dims).agg(
        total.alias("total"),
        F.count_if(success).alias("admis"),
        *[F.grouping(d).alias(f"__g_{d}") for d in dims],
    )
    dimension = None
    value = None
    for d in dims:
        cond = F.col(f"__g_{d}") == 0
        dimension = F.when(cond, F.lit(d)) if dimension is None else dimension.when(cond, F.lit(d))
        value = F.when(cond, F.col(d)) if value is None else value.when(cond, F.col(d))
    return (
        out.select(dimension.alias("dimension"), value.cast("string").alias("value"), "total", "admis")
        .where(F.col("value").isNotNull())
        .withColumn("taux_reussite_pct", _rate(F.col("admis"), F.col("total")))
    )


def outcome_counts(df: DataFrame, col: str, outcomes: Sequence[str]) -> DataFrame:
    """Exactly one row per listed outcome, with its count and share of all rows.

    One aggregate of conditional counts, then unpivoted; an outcome that never
    occurs keeps a zero row.
    """
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(col) == o).alias(f"__c{i}") for i, o in enumerate(outcomes)])
    stacked = agg.select(
        "__n",
        F.inline(F.array(*[F.struct(F.lit(o).alias(col), F.col(f"__c{i}").alias("nombre_eleves"))
                           for i, o in enumerate(outcomes)])),
    )
    return stacked.select(
        col, "nombre_eleves",
        F.when(F.col("__n") > 0, round2(F.col("nombre_eleves") / F.col("__n") * 100)).alias("taux_pct"),
    )


def share_of_total(df: DataFrame, by: str, count_name: str = "nombre_eleves", pct_name: str = "taux_pct") -> DataFrame:
    """Each observed group (null included) with its count and percentage of all rows.

    The total is a one-row scalar subquery over the same grouped rows, which
    stays small whatever the number of groups; no unpartitioned window is used.
    """
    counts = df.groupBy(by).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.withColumn(pct_name, round2(F.col(count_name) * 100 / total))


def group_means(df: DataFrame, by: str, cols_names: Sequence[tuple[str, str]], dropna: bool = True,
                counts: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Exact decimal means per group, rounded half-even to 2 places, in one aggregate.

    ``cols_names`` pairs each source column with its output name; ``counts`` adds
    non-null counts (source column, output name) ahead of the means.
    """
    src = df.where(F.col(by).isNotNull()) if dropna else df
    aggs = [F.count(c).alias(name) for c, name in counts]
    return src.groupBy(by).agg(*aggs, *[mean_round2(c).alias(name) for c, name in cols_names])


def rollup_rates(df: DataFrame, levels: Sequence[str], success: Column, count_status: str) -> DataFrame:
    """Pass rates for each prefix of ``levels`` and the grand total (a rollup).

    ``level`` is the number of grouping columns; ungrouped columns are null.
    """
    k = len(levels)
    out = df.rollup(*levels).agg(
        F.count(count_status).alias("total_eleves"),
        F.count_if(success).alias("admis"),
        F.grouping_id(*levels).alias("__gid"),
    )
    level = F.lit(k)
    for i in range(k):
        level = level - F.col("__gid").bitwiseAND(1 << i).cast("boolean").cast("int")
    return out.select(
        level.cast("int").alias("level"), *levels, "total_eleves", "admis",
        _rate(F.col("admis"), F.col("total_eleves")).alias("taux_reussite_pct"),
    )


def top_k_per_group(df: DataFrame, group: str, order_by: Sequence[Column], k: int, rank_name: str = "rank_no") -> DataFrame:
    """The first ``k`` rows of each group under ``order_by``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark keep only k rows per group in each
    task before the shuffle, so a hot group never moves whole.
    """
    window = Window.partitionBy(group).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(window)).where(F.col(rank_name) <= k)


def sort_by_metric(df: DataFrame, metric: str, tie_break: Sequence[str] = ()) -> DataFrame:
    """Sort by a measure descending, nulls last, then the tie-break columns."""
    return df.orderBy(F.desc_nulls_last(metric), *tie_break)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, null included."""
    return df.select(col).distinct()


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (a top-n: Spark keeps n rows per task, then merges)."""
    return df.orderBy(*order_by).limit(n)
