"""Statistical aggregations: correlations, histograms, densities, quantiles, ranking quality.

Global bounds (minimum, maximum, counts) are one-row aggregates: that single row
is brought to the driver and used as literals, so no row-level data reaches the
driver and no join is needed to attach them.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet.functions import round2


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; null below two rows
    or when either is constant (a zero sum of squares)."""
    sxy = F.regr_sxy(F.col(y), F.col(x))
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    return F.when((sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def correlation(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Rounded Pearson correlation for each (x, y) pair, all in one pass."""
    agg = df.agg(*[pearson(x, y).alias(f"r{i}") for i, (x, y) in enumerate(pairs)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), round2(F.col(f"r{i}")).alias("r"))
        for i, (x, y) in enumerate(pairs)
    ])))


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """All ordered pairs of ``cols`` with pairwise-complete Pearson correlation; null as for ``pearson``.

    One pass adds up plain sums and products, once for each pattern of nulls: rows of one pattern are complete for the
    same pairs, so a column's own sums serve all its pairs. What is left, at most a row a pattern, is put together by
    pair. Values are first shifted by about their mean, which changes no result but keeps the sums accurate.
    """
    each, pairs = range(len(cols)), list(itertools.combinations_with_replacement(range(len(cols)), 2))
    values = df.select(*[F.col(c).cast("double").alias(f"v{i}") for i, c in enumerate(cols)])
    middle = values.limit(1000).agg(*[F.avg(f"v{i}") for i in each]).first()
    mask = " || ".join(f"if(v{i} is null, '1', '0')" for i in each)
    shifted = values.selectExpr(f"{mask} as nulls", *[f"v{i} - {middle[i] or 0.0!r}D as v{i}" for i in each])
    sums = shifted.groupBy("nulls").agg(F.expr("double(count(*)) as n"), *[
        F.expr(f"{f}(v{i}) as {f}{i}") for i in each for f in ("sum", "min", "max")], *[F.expr(f"sum(v{i} * v{j}) as p{i}_{j}") for i, j in pairs])
    of_pairs = ", ".join(
        f"struct({i} as i, {j} as j, n, sum{i} as sx, sum{j} as sy, p{i}_{i} as sxx, p{j}_{j} as syy, p{i}_{j} as sxy, "
        f"min{i} as lx, max{i} as hx, min{j} as ly, max{j} as hy)" for i, j in pairs)
    total = sums.selectExpr(f"inline(array({of_pairs}))").where("sxy is not null").groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")], *[F.min(c).alias(c) for c in ("lx", "ly")], *[F.max(c).alias(c) for c in ("hx", "hy")])
    r = "case when lx < hx and ly < hy then (sxy - sx * sy / n) / sqrt((sxx - sx * sx / n) * (syy - sy * sy / n)) end as r"
    grid = df.sparkSession.createDataFrame([(x, y, min(i, j), max(i, j)) for i, x in enumerate(cols) for j, y in enumerate(cols)], "x string, y string, i int, j int")
    return grid.join(total.selectExpr("i", "j", r), ["i", "j"], "left").select("x", "y", round2(F.col("r")).alias("r"))


def _bin(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Equal-width bin 1..bins of v between lo and hi; the maximum falls in the last bin."""
    return F.least(F.lit(bins), (F.lit(1) + F.floor(F.lit(bins) * (v - lo) / (hi - lo))).cast("int"))


def _widen(lo, hi):
    """Bounds widened by 0.5 each way when they are equal."""
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 20, finish: Callable[[DataFrame], DataFrame] = lambda counts: counts) -> DataFrame:
    """Counts of each column's non-null values in ``bins`` equal-width bins, empty bins included.

    The rows are read once, whatever the number of columns: they are counted by distinct value, combined
    map-side. ``finish`` may write these counts to a table and read them back; bounds (one row for each
    column, used as literals) and bins both follow from them. Empty bins
    come from a generated grid per column, so a column with values has exactly
    ``bins`` rows and a column without values has none.
    """
    spark = df.sparkSession
    long = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols]))).where(F.col("v").isNotNull())
    values = finish(long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n")))
    found = {c: _widen(lo, hi) for c, lo, hi in values.groupBy("column_name").agg(F.min("v"), F.max("v")).collect()}
    present = [c for c in cols if c in found]
    if not present:
        return spark.createDataFrame([], "column_name string, bin int, bin_lo double, bin_hi double, n bigint")
    lo = _pick(F.col("column_name"), {c: F.lit(found[c][0]) for c in present})
    hi = _pick(F.col("column_name"), {c: F.lit(found[c][1]) for c in present})
    counts = values.groupBy("column_name", _bin(F.col("v"), lo, hi, bins).alias("bin")).agg(F.sum("n").alias("n"))
    grid = spark.createDataFrame([(c, k) for c in present for k in range(1, bins + 1)], "column_name string, bin int")
    width = (hi - lo) / bins
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1) * width).alias("bin_lo"),
        (lo + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
    )


def _pick(key: Column, values: dict) -> Column:
    """The value for ``key`` from a small literal table of columns."""
    expr = None
    for k, v in values.items():
        expr = F.when(key == F.lit(k), v) if expr is None else expr.when(key == F.lit(k), v)
    return expr


def scatter_density(df: DataFrame, pairs: Sequence[tuple[str, str]], bins: int = 20) -> DataFrame:
    """Counts of complete (x, y) rows per cell of a bins x bins grid, non-empty cells only.

    Each pair is binned over its own complete rows. As for ``histogram``, one
    aggregate gives all bounds and one grouped count gives all cells.
    """
    aggs = []
    for i, (x, y) in enumerate(pairs):
        ok = F.col(x).isNotNull() & F.col(y).isNotNull()
        aggs += [F.min(F.when(ok, F.col(x))).alias(f"xlo{i}"), F.max(F.when(ok, F.col(x))).alias(f"xhi{i}"),
                 F.min(F.when(ok, F.col(y))).alias(f"ylo{i}"), F.max(F.when(ok, F.col(y))).alias(f"yhi{i}")]
    row = df.agg(*aggs).first()
    present = [i for i in range(len(pairs)) if row[f"xlo{i}"] is not None]
    if not present:
        return df.sparkSession.createDataFrame([], "x_col string, y_col string, x_bin int, y_bin int, n bigint")
    xb = {i: _widen(float(row[f"xlo{i}"]), float(row[f"xhi{i}"])) for i in present}
    yb = {i: _widen(float(row[f"ylo{i}"]), float(row[f"yhi{i}"])) for i in present}
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col(pairs[i][0]).cast("double").alias("xv"), F.col(pairs[i][1]).cast("double").alias("yv"))
        for i in present
    ]))).where(F.col("xv").isNotNull() & F.col("yv").isNotNull())
    key = F.col("pair")
    xlo = _pick(key, {i: F.lit(xb[i][0]) for i in present})
    xhi = _pick(key, {i: F.lit(xb[i][1]) for i in present})
    ylo = _pick(key, {i: F.lit(yb[i][0]) for i in present})
    yhi = _pick(key, {i: F.lit(yb[i][1]) for i in present})
    counts = long.groupBy("pair", _bin(F.col("xv"), xlo, xhi, bins).alias("x_bin"),
                          _bin(F.col("yv"), ylo, yhi, bins).alias("y_bin")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        _pick(key, {i: F.lit(pairs[i][0]) for i in present}).alias("x_col"),
        _pick(key, {i: F.lit(pairs[i][1]) for i in present}).alias("y_col"),
        "x_bin", "y_bin", "n",
    )


def _spread_weights(df: DataFrame, col: str, lo: float, width: float) -> DataFrame:
    """The rows' weights moved to points ``width`` apart: each row is shared by the two points beside it, more to the nearer one."""
    place = (F.col(col).cast("double") - F.lit(lo)) / F.lit(width)
    cells = (
        df.where(F.col(col).isNotNull()).select(F.floor(place).alias("cell"), (place - F.floor(place)).alias("past"))
        .groupBy("cell").agg(F.count("*").alias("rows"), F.sum("past").alias("past"))
    )
    return cells.select(F.inline(F.array(
        F.struct((F.lit(lo) + F.col("cell") * F.lit(width)).alias("v"), (F.col("rows") - F.col("past")).alias("w")),
        F.struct((F.lit(lo) + (F.col("cell") + 1) * F.lit(width)).alias("v"), F.col("past").alias("w")))))


def density_curve(df: DataFrame, col: str, points: int = 200, bins: int = 20, per_bandwidth: int | None = None) -> DataFrame:
    """Gaussian kernel density of ``col`` on an even grid from its minimum to maximum.

    Bandwidth is s * n^(-1/5) with s the sample standard deviation. Values are
    first counted per distinct value, so the kernel sum runs over distinct values
    (weighted by their counts) times grid points, not rows. ``scaled`` matches the
    density to a ``bins``-bin histogram of counts. No rows below 2 values or when
    all values are equal. The four statistics come from one aggregate row.

    For continuous columns, which hardly repeat a value, set ``per_bandwidth``: the rows then count as lying on
    points that many to a bandwidth apart, and the kernel sum runs over these. Each density is off by at most
    1 / (8 * per_bandwidth^2) of the kernel's height, 1 / (bandwidth * sqrt(2 * pi)).
    """
    st = df.agg(F.count(col).alias("n"), F.stddev_samp(col).alias("s"), F.min(col).alias("lo"),
                F.max(col).alias("hi")).first()
    schema = "k int, x double, density double, scaled double"
    if st["n"] < 2 or not st["s"]:
        return df.sparkSession.createDataFrame([], schema)
    n, s, lo, hi = st["n"], float(st["s"]), float(st["lo"]), float(st["hi"])
    h = s * n ** -0.2
    if per_bandwidth:
        weights = _spread_weights(df, col, lo, h / per_bandwidth)
    else:
        weights = df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("w"))
    grid_x = F.lit(lo) + (F.col("k") - 1) * F.lit((hi - lo) / (points - 1))
    contributions = (
        weights.select("v", "w", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("k"))
        .withColumn("x", grid_x)
        .withColumn("z", (F.col("x") - F.col("v")) / F.lit(h))
    )
    density = (
        contributions.groupBy("k", "x")
        .agg(F.sum(F.col("w") * F.exp(-F.col("z") * F.col("z") / 2)).alias("__kernel"))
        .withColumn("density", F.col("__kernel") / F.lit(n * h * math.sqrt(2 * math.pi)))
    )
    return density.select(
        F.col("k").cast("int").alias("k"), "x", "density",
        (F.col("density") * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    )


def quantiles_by_group(df: DataFrame, by: str, col: str, qs: Sequence[float] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Exact, linearly interpolated quantiles of ``col`` per non-null group, and the group's count."""
    q = F.percentile(col, F.array(*[F.lit(float(x)) for x in qs]))
    out = df.where(F.col(by).isNotNull()).groupBy(by).agg(F.count(col).alias("n"), q.alias("__q"))
    return out.select(by, "n", *[F.col("__q")[i].alias(f"p{int(round(x * 100))}") for i, x in enumerate(qs)])


def approx_quantiles_by_group(df: DataFrame, by: str, col: str, qs: Sequence[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a bounded-size sketch (rank error 1/accuracy)."""
    out = (
        df.where(F.col(by).isNotNull() & F.col(col).isNotNull())
        .groupBy(by)
        .agg(F.percentile_approx(col, F.array(*[F.lit(float(x)) for x in qs]), accuracy).alias("__v"))
    )
    return out.select(by, F.inline(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"), F.col("__v").alias("value"))))


def ranking_auc(df: DataFrame, score: str, positive: Column) -> DataFrame:
    """Probability that a positive row outscores a negative one (ties count half).

    Equivalent to comparing every positive-negative pair, but computed from
    counts per distinct score: each score's positives are credited with the
    negatives scored below it plus half those tied with it. Pairs are never
    formed; the running count is a window over distinct scores only.
    """
    from pyspark.sql import Window

    per_score = df.groupBy(F.col(score).alias("s")).agg(
        F.count_if(positive).alias("pos"), F.count_if(~positive).alias("neg")
    )
    below = Window.orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    credited = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    twice_u = F.sum(F.col("pos").cast("decimal(38,0)") * (F.col("neg_below") * 2 + F.col("neg")).cast("decimal(38,0)"))
    out = credited.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), twice_u.alias("__2u"))
    return out.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
        F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
               F.col("__2u").cast("double") / 2 / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))).alias("auc"),
    )


def heavy_hitters(df: DataFrame, col: str, share: float) -> DataFrame:
    """Values of ``col`` (non-null) held by at least ``share`` of all rows, with their counts.

    Counts are exact: a grouped count combines map-side to one row per value
    per task, which is as small as any sketch for a key with bounded distinct
    values, and exact counts meet any error bound.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__rows"))
    return counts.where(F.col("__rows") >= total * share).select(col, F.col("__rows").cast("double").alias("approx_rows"))
