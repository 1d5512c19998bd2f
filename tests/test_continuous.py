"""Statistics of continuous columns, against plain computations over the same values."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carnet.operators import stats
from carnet.operators.selection import continuous_group_medians
from carnet.plans import jobs


@pytest.fixture
def written(spark, tmp_path):
    count = iter(range(1000))

    def store(df):
        path = f"{tmp_path}/{next(count)}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    return store


def test_medians_are_exact_however_values_are_spread(spark, written):
    rng = np.random.default_rng(1)
    nan = float("nan")
    groups = {
        "even": rng.uniform(-1, 1, 30_000), "wide": np.exp(rng.normal(0, 40, 30_001)) * rng.choice([-1, 1], 30_001),
        "hot": np.r_[np.full(14_000, 0.5), rng.uniform(0.5, 1, 14_000)],  # the two middle values are 0.5 and the next above
        "hot above": np.r_[rng.uniform(0, 0.5, 14_000), np.full(14_000, 0.5)],
        "one value": np.full(20_000, 7.0), "few": np.array([3.0, 1.0, nan, 2.0, 10.0]), "none": np.array([nan, nan]),
    }
    pdf = pd.concat([pd.DataFrame({"g": g, "x": v, "y": -v[::-1]}) for g, v in groups.items()])
    df = spark.createDataFrame(pdf).unionByName(spark.createDataFrame([(None, 1.0, 1.0), ("few", None, 4.0)], "g string, x double, y double"))
    got = {r.g: (r.m_x, r.m_y) for r in continuous_group_medians(df, "g", ["x", "y"], written, "m_", held=50).collect()}
    assert set(got) == set(groups) and got.pop("none") == (None, None)
    for g, (x, y) in got.items():
        assert x == np.nanmedian(groups[g]), g
        assert y == np.nanmedian(np.r_[-groups[g], 4.0] if g == "few" else -groups[g]), g
    assert continuous_group_medians(df.limit(0), "g", ["x"], written).count() == 0


def test_medians_of_a_million_distinct_values_a_group(spark, written):
    n = 1_000_003  # prime, so that the multiples of 7919 are a permutation of 0 to n - 1
    df = spark.range(2 * n).selectExpr("id div {n} as g".format(n=n), "pow(double(id * 7919 % {n}), 3) - id div {n} as x".format(n=n))
    got = {r.g: r.x for r in continuous_group_medians(df, "g", ["x"], written).collect()}
    assert got == {0: float(n // 2) ** 3, 1: float(n // 2) ** 3 - 1}


def direct_density(values, at):
    """Density at each point summed over all values, and the height of one kernel."""
    h = values.std(ddof=1) * len(values) ** -0.2
    height = 1 / (h * math.sqrt(2 * math.pi))
    return np.exp(-(((at[:, None] - values) / h) ** 2) / 2).mean(axis=1) * height, height


def test_spread_density_stays_within_its_bound(spark):
    values = np.random.default_rng(2).gamma(2, 3, 5000)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "x double")
    got = stats.density_curve(df, "x", points=50, per_bandwidth=8).orderBy("k").toPandas()
    exact, height = direct_density(values, got.x.to_numpy())
    assert len(got) == 50 and np.abs(got.density - exact).max() <= height / (8 * 8**2)


def test_modelled_risk_jobs(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    scores = jobs.risk_model_scores(spark, source).select("src_file", "src_line", "p")
    regions = jobs.master_table(spark, source).select("src_file", "src_line", "region").where(F.col("region").isNotNull()).distinct()
    expected = scores.join(regions, ["src_file", "src_line"]).toPandas().groupby("region").p.median()
    got = jobs.modelled_risk_by_region(spark, source).toPandas()
    assert list(got.median_p) == sorted(got.median_p, reverse=True)
    assert got.set_index("region").median_p.to_dict() == pytest.approx(expected.to_dict(), rel=1e-9)
    curve = jobs.modelled_risk_density(spark, source).toPandas()
    p = scores.toPandas().p.to_numpy()
    exact, height = direct_density(p, curve.x.to_numpy())
    assert len(curve) == 200 and np.abs(curve.density - exact).max() <= height / (8 * 32**2)
