"""Shards along a Hilbert curve, so that files can be skipped by any of several columns.

Each column is cut into cells of about equal row counts, the cells' place on the Hilbert
curve orders the rows, and the order is cut into runs of equal length. Neighbours on the
curve are neighbours in every column, so each shard covers a small range of each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def hilbert_index(cells: list[Column], bits: int) -> Column:
    """Place on the Hilbert curve of a grid of 2^``bits`` cells a side, for integer cell numbers."""
    n = len(cells)
    if not 0 < n * bits < 63:
        raise ValueError("dimensions times bits must be 1 to 62")
    steps = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])
    places = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])

    def turn(axes: Column, step: Column) -> Column:
        """Mirror or swap the part of the axes below the bit q, by whether axis i has that bit."""
        below, first, own = step.q - 1, axes[0], F.get(axes, step.i)
        swap = first.bitwiseXOR(own).bitwiseAND(below)
        change = F.when(own.bitwiseAND(step.q) != 0, below).otherwise(swap)
        also = own.bitwiseAND(step.q) == 0
        return F.transform(axes, lambda v, k: F.when((k == 0) | (also & (k == step.i)), v.bitwiseXOR(change)).otherwise(v))

    axes = F.array(*[c.cast("long") for c in cells])
    turned = F.aggregate(steps, axes, turn) if bits > 1 else axes
    summed = F.transform(turned, lambda _, k: F.aggregate(F.slice(turned, 1, k + 1), F.lit(0).cast("long"), lambda a, v: a.bitwiseXOR(v)))

    def finish(gray: Column) -> Column:
        last = F.element_at(gray, -1)
        fix = F.aggregate(
            F.array(*[F.lit(1 << b).cast("long") for b in range(bits)]), F.lit(0).cast("long"),
            lambda a, q: F.when(last.bitwiseAND(q) != 0, a.bitwiseXOR(q - 1)).otherwise(a))
        return F.aggregate(
            places, F.lit(0).cast("long"),
            lambda a, p: a * 2 + F.when(F.get(gray, p.i).bitwiseXOR(fix).bitwiseAND(p.q) != 0, 1).otherwise(0))

    return F.element_at(F.transform(F.array(summed), finish), 1)  # of one array, so that it is computed once


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def _ordered(df: DataFrame, name: str) -> Column:
    """What the column's cells are cut by: whole texts in byte order, null as the empty one; else numbers, null first and NaN last."""
    if _is_text(df, name):
        return F.coalesce(df[name], F.lit(""))
    return F.coalesce(F.nanvl(df[name].cast("double"), F.lit(float("inf"))), F.lit(float("-inf")))


def _text_bounds(values: DataFrame, cells: int) -> list[str]:
    """The texts that cut the rows of the single column ``value`` into ``cells`` of about equal count.

    Rows are counted by text first, so that a frequent one costs no more than a rare one. The distinct texts are put in order
    by ranges, and only the row counts of these ranges are added up in one place.
    """
    ordered = (
        values.groupBy("value").agg(F.count("*").alias("rows")).repartitionByRange("value")
        .withColumn("part", F.spark_partition_id()).checkpoint()
    )
    parts = ordered.groupBy("part").agg(F.sum("rows").alias("rows")).selectExpr(
        "part", "sum(rows) over (order by part) - rows as before", "sum(rows) over () as total")
    upto = F.sum("rows").over(Window.partitionBy("part").orderBy("value")) + F.col("before")
    placed = ordered.join(F.broadcast(parts), "part").withColumn("upto", upto)  # one row for each partition
    cuts = placed.agg(*[F.min(F.when(F.col("upto") * cells >= F.col("total") * i, F.col("value"))).alias(f"cut{i}") for i in range(1, cells)])
    return [cut for cut in cuts.first() if cut is not None]


def _cell(value: Column, bounds: list[float] | list[str]) -> Column:
    """How many of the bounds lie below the value."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(v) for v in bounds]), lambda bound: bound < value))


def hilbert_shards(df: DataFrame, dimensions: list[str], shards: int, bits: int = 5, tie: str | None = None) -> DataFrame:
    """``df`` with shard (0 to ``shards`` - 1) and slot (gapless from 0 in each shard).

    Shards differ by one row at most. Rows in the same cells follow the column ``tie``; equal
    rows may stand in any order. Nulls take the lowest cell. The input is shuffled once, by
    range; only the row counts of its partitions are added up in one place.
    """
    inner = [i / (1 << bits) for i in range(1, 1 << bits)]
    numbers = [d for d in dimensions if not _is_text(df, d)]
    found = df.agg(*[F.percentile_approx(_ordered(df, d), inner, 10_000) for d in numbers]).first() if numbers else []
    bounds = dict(zip(numbers, found)) | {
        d: _text_bounds(df.select(_ordered(df, d).alias("value")), 1 << bits) for d in dimensions if _is_text(df, d)}
    cells = [_cell(_ordered(df, d), bounds[d]) for d in dimensions]
    everything = df.select(F.struct(*[df[c] for c in df.columns]).alias("row"), hilbert_index(cells, bits).alias("curve"))
    order = ["curve", *([F.col("row")[tie]] if tie else [])]
    placed = (
        everything.repartitionByRange(*order).sortWithinPartitions(*order)
        .select("row", F.monotonically_increasing_id().alias("place")).checkpoint()
    )
    part, within = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    counted = placed.groupBy(part.alias("part")).count().selectExpr(
        "part", "sum(count) over (order by part) - count as before", "sum(count) over () as total")
    ranked = placed.join(F.broadcast(counted), part == F.col("part"))  # one row for each partition
    ranked = ranked.withColumn("rank", F.col("before") + within).withColumn("shard_", F.expr(f"int(rank * {shards} div total)"))
    first = F.expr(f"(shard_ * total + {shards - 1}) div {shards}")
    taken = {"shard", "slot"}
    return ranked.select(
        *[F.col("row")[c].alias(c) for c in df.columns if c.lower() not in taken],
        F.col("shard_").alias("shard"), (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """One folder for each shard, rows in slot order; replaces what stands at ``path``."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.mode("overwrite").partitionBy("shard").parquet(path))
