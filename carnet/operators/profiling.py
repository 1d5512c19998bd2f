"""Profiling and data-quality aggregations.

Each profile is one aggregate per table: every column's counters are computed in
the same pass (``count_if`` per column) and unpivoted afterwards, so the cost is a
single scan however many columns are profiled. Nothing is collected to the driver
except the table's schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet.functions import DECIMAL_PATTERN, INTEGER_PATTERN, ENGLISH_MONTHS, parse_decimal, round2, strip_ws


def _stack(agg_row: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn one aggregate row into one row per struct."""
    return agg_row.select(F.inline(F.array(*structs)))


def table_shape(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """One row per column: its name, 1-based position, type, and the table's row and column counts."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    count = df.agg(F.count(F.lit(1)).alias("row_count"))
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"), F.lit(types[c]).alias("data_type"),
            F.col("row_count").alias("row_count"), F.lit(len(cols)).alias("column_count"),
        )
        for i, c in enumerate(cols)
    ]
    return _stack(count, structs)


def null_counts(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Nulls per column and their percentage of all rows, zero counts included."""
    agg = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(f"__null_{i}") for i, c in enumerate(cols)])
    structs = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            F.col(f"__null_{i}").alias("null_count"),
            F.when(F.col("__n") > 0, round2(F.col(f"__null_{i}") * 100 / F.col("__n"))).alias("null_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return _stack(agg, structs)


def row_fingerprint(cols: Sequence[str]) -> list[Column]:
    """Two independent hashes of a row. Hashing skips nulls, so their places are hashed too."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return [F.xxhash64(F.lit(seed), nulls, *cols).alias(f"hash{seed}") for seed in (1, 2)]


def quality_counts(df: DataFrame, table_name: str, cols: Sequence[str], key: str) -> DataFrame:
    """Rows, columns, exact duplicate rows, duplicate keys and columns holding nulls.

    Duplicates are rows beyond the first among equal rows (null equal to null),
    counted as rows minus distinct groups. Each distinct count is a grouped
    aggregate with map-side combining, never a collect. Whole rows are told apart by a
    fingerprint of 128 bits, so that only 16 bytes of each are shuffled.
    """
    base = df.select(*cols)
    # distinct counts as scalar subqueries: each is a grouped aggregate reduced to one number
    distinct_rows = base.select(*row_fingerprint(cols)).distinct().agg(F.count(F.lit(1))).scalar()
    distinct_keys = base.select(key).distinct().agg(F.count(F.lit(1))).scalar()
    totals = base.agg(
        F.count(F.lit(1)).alias("row_count"),
        sum(F.max(F.col(c).isNull().cast("int")) for c in cols).alias("null_columns"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
        (F.col("row_count") - distinct_rows).alias("duplicate_rows"),
        (F.col("row_count") - distinct_keys).alias("duplicate_keys"),
        F.col("null_columns").cast("int").alias("null_columns"),
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each value of each column, null included, as stored."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def non_numeric_tokens(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-null values that are not numbers once surrounding white space is removed."""
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("token")) for c in cols])))
    return (
        long.where(F.col("token").isNotNull() & ~strip_ws("token").rlike(DECIMAL_PATTERN))
        .distinct()
    )


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, sample std, min, interpolated quartiles, max and missing count per column.

    Raw text converts after stripping surrounding white space; non-numbers are
    missing. Quartiles are exact (linear interpolation at position (n-1)q).
    """
    parsed = df.select(*[parse_decimal(strip_ws(c)).alias(c) for c in cols])
    aggs = []
    for i, c in enumerate(cols):
        aggs += [
            F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"), F.stddev_samp(c).alias(f"std{i}"),
            F.min(c).alias(f"min{i}"), F.percentile(c, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
            F.max(c).alias(f"max{i}"), F.count_if(F.col(c).isNull()).alias(f"nulls{i}"),
        ]
    agg = parsed.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"), F.col(f"q{i}")[0].alias("p25"), F.col(f"q{i}")[1].alias("p50"),
            F.col(f"q{i}")[2].alias("p75"), F.col(f"max{i}").alias("max"), F.col(f"nulls{i}").alias("null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return _stack(agg, structs)


def range_violations(df: DataFrame, bounds: Mapping[str, tuple[float, float]]) -> DataFrame:
    """Values strictly below and strictly above each column's bounds (numbers only)."""
    parsed = df.select(*[parse_decimal(strip_ws(c)).alias(c) for c in bounds])
    aggs = []
    for i, (c, (lo, hi)) in enumerate(bounds.items()):
        aggs += [F.count_if(F.col(c) < lo).alias(f"below{i}"), F.count_if(F.col(c) > hi).alias(f"above{i}")]
    agg = parsed.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"),
            F.col(f"below{i}").alias("below"), F.col(f"above{i}").alias("above"),
        )
        for i, (c, (lo, hi)) in enumerate(bounds.items())
    ]
    return _stack(agg, structs)


# Written-shape classes of a date, tested in order; the last takes everything else.
DATE_SHAPE_CLASSES = ("YYYY-MM-DD", "DD/MM/YYYY", "DD Month YYYY", "Autre / Inconnu")


def date_shape_class(c: str | Column) -> Column:
    """Shape class of date text, first match wins, without validating the date."""
    s = strip_ws(c)
    months = "(" + "|".join(ENGLISH_MONTHS) + ")"
    return (
        F.when(s.contains("-") & s.rlike("^[0-9]{4}"), F.lit(DATE_SHAPE_CLASSES[0]))
        .when(s.contains("/"), F.lit(DATE_SHAPE_CLASSES[1]))
        .when(s.rlike(months), F.lit(DATE_SHAPE_CLASSES[2]))
        .otherwise(F.lit(DATE_SHAPE_CLASSES[3]))
    )


def date_format_census(df: DataFrame, col: str) -> DataFrame:
    """Count of values per shape class; exactly one row per class, zero counts included."""
    cls = date_shape_class(col)
    agg = df.agg(*[F.count_if(cls == F.lit(k)).alias(f"c{i}") for i, k in enumerate(DATE_SHAPE_CLASSES)])
    return _stack(agg, [F.struct(F.lit(k).alias("format_class"), F.col(f"c{i}").alias("n")) for i, k in enumerate(DATE_SHAPE_CLASSES)])


def skewness_advice(df: DataFrame, cols: Sequence[str], threshold: float = 0.5) -> DataFrame:
    """Bias-corrected sample skewness per column, and impute-by advice.

    Spark's ``skewness`` is the population form g1; the sample form multiplies it
    by sqrt(n(n-1))/(n-2). Null below 3 values, 0 for a constant column. Advice is
    MEAN when |skewness| is under ``threshold``, else MEDIAN (null included).
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"n{i}"), F.skewness(c).alias(f"g{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        skew = (
            F.when(F.col(f"n{i}") < 3, F.lit(None).cast("double"))
            .when(F.col(f"lo{i}") == F.col(f"hi{i}"), F.lit(0.0))
            .otherwise(F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2))
        )
        structs.append(F.struct(F.lit(c).alias("column_name"), skew.alias("skewness")))
    out = _stack(agg, structs)
    return out.withColumn(
        "advice", F.when(F.abs(F.col("skewness")) < threshold, F.lit("MEAN")).otherwise(F.lit("MEDIAN"))
    )


def infer_column_types(df: DataFrame, table_name: str, cols: Sequence[str], na_tokens: Sequence[str]) -> DataFrame:
    """The type a type-inferring CSV reader would give each column, and its missing count.

    bigint when every non-missing value is an integer, else double when every one
    is a decimal number, else string; a column with no value is double.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for i, c in enumerate(cols):
        missing = F.col(c).isNull() | F.col(c).isin(list(na_tokens))
        aggs += [
            F.count_if(missing).alias(f"na{i}"),
            F.count_if(~missing & ~F.col(c).rlike(INTEGER_PATTERN)).alias(f"nonint{i}"),
            F.count_if(~missing & ~F.col(c).rlike(DECIMAL_PATTERN)).alias(f"nonnum{i}"),
        ]
    agg = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        inferred = (
            # no value to decide on: the reader falls back to double
            F.when(F.col(f"na{i}") == F.col("__total"), F.lit("double"))
            .when(F.col(f"nonnum{i}") > 0, F.lit("string"))
            .when(F.col(f"nonint{i}") > 0, F.lit("double"))
            .otherwise(F.lit("bigint"))
        )
        structs.append(F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
            inferred.alias("inferred_type"), F.col(f"na{i}").alias("na_count"),
        ))
    return _stack(agg, structs)
