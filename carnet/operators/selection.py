"""Exact medians of continuous columns, where nearly every row holds a value of its own.

``imputation.group_medians`` keeps one counter for each distinct value of a group. That is little for marks
with one decimal, but as much as the group itself for measured or computed values. Here each pass over the rows
narrows, for every large group, the range that holds its two middle values: a quantile sketch of fixed size proposes
the range and exact counts say where it lies. Only the few values left in the range are then put in order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_CUTS = 256
_SKETCH_ACCURACY = 10_000


def _counted(rows: DataFrame) -> DataFrame:
    """Per group and column: how many values lie below, on and inside its range, and cuts through those inside.

    A null ``low`` or ``high`` leaves that side open.
    """
    v, low, high = F.col("v"), F.col("low"), F.col("high")
    inside = F.coalesce(v > low, F.lit(True)) & F.coalesce(v < high, F.lit(True)) & v.isNotNull()
    steps = [i / _CUTS for i in range(1, _CUTS)]
    return rows.groupBy("g", "c", "low", "high").agg(
        F.count("v").alias("n"), F.count_if(v < low).alias("below"), F.count_if(v == low).alias("on_low"),
        F.count_if(inside).alias("inside"), F.percentile_approx(F.when(inside, v), steps, _SKETCH_ACCURACY).alias("cuts"))


def _narrowed(groups: DataFrame) -> DataFrame:
    """A range of about four cuts around the middle values.

    It leaves at least one cut to each side, many times the largest error of the sketch.
    """
    cut = lambda rank: (rank - F.col("below") - F.col("on_low")) * _CUTS / F.col("inside")
    first, last = F.floor(cut(F.expr("(n + 1) div 2"))).cast("int") - 1, F.ceil(cut(F.expr("n div 2 + 1"))).cast("int") + 1
    return groups.select(
        "g", "c", F.when(first < 1, F.col("low")).otherwise(F.get("cuts", first - 1)).alias("low"),
        F.when(last >= _CUTS, F.col("high")).otherwise(F.get("cuts", last - 1)).alias("high"))


def continuous_group_medians(
    df: DataFrame, by: str, cols: Sequence[str], written: Callable[[DataFrame], DataFrame], prefix: str = "", held: int = 100_000,
) -> DataFrame:
    """Exact medians of ``cols`` (as doubles) per non-null value of ``by``, with bounded state for groups of any size.

    Returns what ``imputation.group_medians`` does: one row per group, null where it has no value. NaN counts as null.
    ``written`` stores a frame and reads it back. A group with more than ``held`` values takes one more pass
    for about every factor of 64 above that, and at most ``held`` distinct values and two more are sorted for it.
    """
    kept = written(df.where(F.col(by).isNotNull()).select(F.col(by).alias("g"), *[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)]))
    values = kept.select("g", F.inline(F.array(*[
        F.struct(F.lit(i).alias("c"), F.nanvl(f"v{i}", F.lit(None).cast("double")).alias("v")) for i in range(len(cols))])))
    none = F.lit(None).cast("double")
    groups = written(_counted(values.withColumns({"low": none, "high": none})))
    settled = groups.where(F.col("inside") <= held)
    while not (large := groups.where(F.col("inside") > held)).isEmpty():
        groups = written(_counted(values.join(_narrowed(large), ["g", "c"])))
        settled = settled.unionByName(groups.where(F.col("inside") <= held))
    settled = settled.drop("cuts")
    near = values.join(settled, ["g", "c"]).where(
        F.coalesce(F.col("v") >= F.col("low"), F.col("v").isNotNull()) & F.coalesce(F.col("v") <= F.col("high"), F.lit(True)))
    upto = F.sum("times").over(Window.partitionBy("g", "c").orderBy("v")) + F.col("below")
    ranked = near.groupBy("g", "c", "n", "below", "v").agg(F.count("*").alias("times")).withColumn("upto", upto)
    middle = lambda rank: F.min(F.when(F.col("upto") >= F.expr(rank), F.col("v")))
    medians = ranked.groupBy("g", "c").agg(((middle("(n + 1) div 2") + middle("n div 2 + 1")) / 2).alias("median"))
    every = medians.unionByName(settled.select("g", "c", none.alias("median")))
    return every.groupBy(F.col("g").alias(by)).agg(
        *[F.max(F.when(F.col("c") == i, F.col("median"))).alias(prefix + c) for i, c in enumerate(cols)])
