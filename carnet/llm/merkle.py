"""A Merkle manifest of a dataset: one root that any changed row changes, and a short proof for each row.

The rows of each group form a tree of their own, and the roots of the groups, in the groups' order,
form the tree above them. Each node is the SHA-256 of up to ``FAN`` nodes below it, written as lowercase hex.

Only every ``KEPT``-th level is stored. A proof needs the others too: they are worked out again for one aligned
subtree at a time from the stored nodes at its foot, give their siblings to the proofs, and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carnet.session import scratch_dir

FAN, KEPT = 16, 2
SUBTREE = FAN**KEPT


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and its text, or as - if it is null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def write_manifest(rows: DataFrame, folder: str, group: str, order: str, digest: str) -> None:
    """Writes the manifest of ``rows`` to the new folder ``folder``, all their columns kept beside their digests.

    Leaves of a group ascend by ``order``, nulls first, then by ``digest``; repeated rows are leaves of their own.
    Groups ascend as text by their UTF-8 bytes, null first. Rows whose digest is null fail the job.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    known = F.coalesce(F.col(digest), F.raise_error(F.lit("a row has no digest")))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), known.alias("digest"), F.struct("*").alias("row"))
    _write_trees(_numbered(leaves, "order", "digest").drop("order"), f"{folder}/groups")
    subroots = _subroots(_levels(rows.sparkSession, f"{folder}/groups"))
    above = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest", F.struct("tree").alias("row"))
    _write_trees(_numbered(above, "order").drop("order"), f"{folder}/top")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """(row, leaf, subroot, root, steps) for every row of a manifest.

    steps lead from the leaf to the root: each has the siblings to the ``left`` and ``right``
    of the node at that level, as one string each.
    """
    top = _levels(spark, f"{folder}/top")
    root = _subroots(top).select(F.lit("").alias("tree"), F.array().cast("array<struct<left: string, right: string>>").alias("steps"),
                                 F.struct(F.col("digest").alias("root")).alias("ends"))
    groups = _steps(top, root).select(
        "row.tree", "steps", F.struct(F.col("digest").alias("subroot"), "ends.root").alias("ends"))
    return _steps(_levels(spark, f"{folder}/groups"), groups).select("row", F.col("digest").alias("leaf"), "ends.subroot", "ends.root", "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings of its proof."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _numbered(leaves: DataFrame, *order: str) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree from 0, and ``count``, the leaves of that tree.

    A tree may hold any share of the rows: it is cut into ranges, and only their row counts are added up.
    """
    keys = ["tree", *order, "_row"]
    known = leaves.withColumn("_row", F.monotonically_increasing_id()).checkpoint()  # ranges are sampled from it
    placed = known.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("_row").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("place", 33)
    counts = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    ranges = counts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("count"))
    path = scratch_dir(leaves.sparkSession, "ranges")
    ranges.write.parquet(path)  # so that the join sees how small they are
    ranges = leaves.sparkSession.read.parquet(path)
    return (
        placed.withColumn("part", part).join(ranges, ["tree", "part"])
        .withColumn("at", F.col("place") + F.col("shift")).drop("place", "part", "shift")
    )


def _above(count: Column) -> Column:
    """Nodes one level above ``count`` nodes; a single one stays as it is."""
    return F.ceil(count / FAN).cast("long")


def _write_trees(leaves: DataFrame, folder: str) -> None:
    """Stores the leaves and every ``KEPT``-th level above them, up to the root of the largest tree."""
    leaves.write.parquet(f"{folder}/0")
    spark = leaves.sparkSession
    for level in range(1, _height(spark, folder) + 1):
        blocks = _subtrees(spark.read.parquet(f"{folder}/{level - 1}"))
        nodes, count = F.col("runs"), F.col("count")
        digests = F.transform(nodes, lambda run: _parent(run["digest"]))
        whole = F.when(_above(count) > 1, _parent(digests)).otherwise(digests[0])
        blocks.select("tree", F.col("block").alias("at"), _above(_above(count)).alias("count"), whole.alias("digest")).write.parquet(f"{folder}/{level}")


def _height(spark: SparkSession, folder: str) -> int:
    """How many levels are stored above the leaves."""
    most, height = spark.read.parquet(f"{folder}/0").agg(F.max("count")).first()[0] or 1, 0
    while most > 1:
        most, height = -(-most // SUBTREE), height + 1
    return height


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    return [spark.read.parquet(f"{folder}/{level}") for level in range(_height(spark, folder) + 1)]


def _subroots(levels: list[DataFrame]) -> DataFrame:
    """(tree, digest) of the node that remains of each tree."""
    single = [level.where("count = 1").select("tree", "digest") for level in levels]
    found = single[0]
    for part in single[1:]:
        found = found.unionByName(part)
    return found


def _parent(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _subtrees(level: DataFrame) -> DataFrame:
    """(tree, block, count, runs): the nodes at the foot of each aligned subtree, in runs of siblings."""
    kept = [c for c in ("at", "digest", "row") if c in level.columns]
    blocks = level.where("count > 1").groupBy("tree", F.expr(f"at div {SUBTREE}").alias("block")).agg(
        F.first("count").alias("count"), F.array_sort(F.collect_list(F.struct(*kept)), lambda a, b: (a["at"] - b["at"]).cast("int")).alias("nodes"))
    starts = F.sequence(F.lit(1), F.size("nodes"), F.lit(FAN))
    return blocks.select("tree", "block", "count", F.transform(starts, lambda start: F.slice("nodes", start, FAN)).alias("runs"))


def _step(nodes: Column, place: Column) -> Column:
    """The siblings of the node at ``place`` (from 0) among ``nodes``."""
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), place), "").alias("left"),
                    F.array_join(F.slice(nodes, place + 2, F.lit(FAN)), "").alias("right"))


def _steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of all trees with the steps to the root, given those of each tree's own root (tree, steps, ends)."""
    known = None
    for level in reversed(levels):
        kept = ["tree", "at", "digest", *(["row"] if "row" in level.columns else [])]
        found = level.where("count = 1").join(above, "tree").select(*kept, "steps", "ends")
        if known is not None:
            upper = known.select("tree", F.col("at").alias("block"), "steps", "ends")
            inner = F.transform("runs", lambda run: _parent(run["digest"]))
            runs = _subtrees(level).withColumn("inner", inner).join(upper, ["tree", "block"]).select(
                "tree", "count", "inner", "steps", "ends", F.posexplode("runs").alias("place", "run"))
            higher = F.when(_above(F.col("count")) > 1, F.concat(F.array(_step(F.col("inner"), F.col("place"))), "steps")).otherwise(F.col("steps"))
            nodes = runs.select("tree", "ends", higher.alias("steps"), F.col("run.digest").alias("siblings"), F.posexplode("run").alias("place", "node"))
            own = F.concat(F.array(_step(F.col("siblings"), F.col("place"))), "steps")
            found = found.unionByName(nodes.select("tree", *[F.col("node")[c].alias(c) for c in kept[1:]], own.alias("steps"), "ends"))
        known = found
    return known
