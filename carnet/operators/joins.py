"""Join operators: dimension enrichment and orphan-key detection.

No join here is hinted. The dimension side is an aggregate-free scan whose size
grows with the data, so the optimizer decides at run time: it broadcasts a side
whose measured size is under the broadcast threshold, and otherwise runs a
sort-merge join whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, on: str, columns: Sequence[str] | None = None,
           dim_key: str | None = None) -> DataFrame:
    """Left equi-join ``fact`` to ``dim`` on ``fact[on] == dim[dim_key or on]``.

    Keys compare with SQL equality, so a null key matches nothing. Unmatched rows
    get nulls; a repeated dimension key multiplies the fact row. The output keeps
    the fact's columns in order, then the chosen dimension columns.
    """
    dim_key = dim_key or on
    if columns is None:
        columns = [c for c in dim.columns if c != dim_key]
    key_alias = "__dim_key"
    right = dim.select(F.col(dim_key).alias(key_alias), *columns)
    joined = fact.join(right, fact[on] == right[key_alias], "left")
    return joined.select(*[fact[c] for c in fact.columns], *[right[c] for c in columns])


def orphan_keys(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None,
                relation: str | None = None) -> DataFrame:
    """Distinct values of ``child[on]`` equal to no ``parent`` key, with their row counts.

    Counts are pre-aggregated per key before the anti join, so the join sees one
    row per distinct key however skewed the child is. A null key has no parent.
    """
    parent_key = parent_key or on
    counts = child.groupBy(F.col(on).alias("key_value")).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(parent_key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    orphans = counts.join(keys, counts["key_value"] == keys["__pk"], "left_anti")
    return orphans.select(F.lit(relation or on).alias("relation"), "key_value", "n")
