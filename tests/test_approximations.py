"""Jobs without an exact SQL reference, checked against brute-force computations or their bounds."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from carnet.plans import jobs
from oracle import duckdb_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_distinct_id_sketch_within_bounds(spark, source):
    _, exact = duckdb_rows(source, "SELECT CAST(timezone('UTC', landed_at) AS DATE), count(DISTINCT student_id) "
                                   "FROM students_raw GROUP BY 1")
    exact = dict(exact)
    approx = {r["landing_day"]: r["approx_ids"] for r in jobs.approx_distinct_students(spark, source).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        bound = 0.01 if n < 1000 else 0.05
        assert abs(approx[day] - n) <= bound * max(n, 1), (day, n, approx[day])


def test_deciles_within_one_percent_rank(spark, source):
    silver = jobs.silver_students(spark, source).select("grade_level", "average_score").toPandas()
    got = jobs.approx_score_quantiles(spark, source).toPandas()
    for _, r in got.iterrows():
        values = silver.loc[(silver.grade_level == r.grade_level) & silver.average_score.notna(), "average_score"].to_numpy()
        n = len(values)
        assert (values < r.value).sum() <= r.q * n + 0.01 * n
        assert (values > r.value).sum() <= (1 - r.q) * n + 0.01 * n


def test_approximate_median_fill_is_a_near_median(spark, source):
    before = jobs.impute_mode(spark, source).toPandas()
    after = jobs.approx_group_median_impute(spark, source).toPandas()
    merged = before.merge(after, on=["src_file", "src_line"], suffixes=("_b", "_a"))
    for col, key in (("age", "grade_level"), ("math_score", "grade_level"), ("attendance_pct", "school_id")):
        filled = merged[merged[f"{col}_b"].isna() & merged[f"{col}_a"].notna()]
        for group, rows in filled.groupby(f"{key}_b"):
            values = merged.loc[(merged[f"{key}_b"] == group) & merged[f"{col}_b"].notna(), f"{col}_b"].to_numpy()
            v = rows[f"{col}_a"].unique()
            assert len(v) == 1
            n = len(values)
            assert (values < v[0]).sum() <= 0.51 * n and (values > v[0]).sum() <= 0.51 * n
        unchanged = merged[merged[f"{col}_b"].notna()]
        assert (unchanged[f"{col}_b"] == unchanged[f"{col}_a"]).all()


def _newton(x, y):
    X = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    return beta


def test_logistic_fit_matches_local_newton(spark, source):
    feats = ["average_score", "attendance_pct", "study_hours_per_day"]
    rows = jobs.silver_students(spark, source).where(F.col("status").isNotNull())
    for f in feats:
        rows = rows.where(F.col(f).isNotNull())
    pdf = rows.select(*feats, (F.col("status") != "Admis").cast("int").alias("y")).toPandas()
    expected = _newton(pdf[feats].to_numpy(dtype=float), pdf["y"].to_numpy(dtype=float))
    got = {r["term"]: r for r in jobs.risk_logistic_fit(spark, source).collect()}
    for name, b in zip(["intercept", *feats], expected):
        assert got[name]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-9)
        assert got[name]["n"] == len(pdf)
    scores = jobs.risk_model_scores(spark, source).toPandas()
    assert len(scores) == jobs.silver_students(spark, source).dropna(subset=feats).count()
    assert scores["p"].between(0, 1).all()


def test_density_matches_direct_sum(spark, source):
    values = np.array([r[0] for r in jobs.silver_students(spark, source).select("average_score").dropna().collect()])
    n, s = len(values), values.std(ddof=1)
    h = s * n ** -0.2
    lo, hi = values.min(), values.max()
    got = jobs.density_curve(spark, source).orderBy("k").toPandas()
    assert len(got) == 200
    for k in (1, 57, 128, 200):
        g = lo + (k - 1) * (hi - lo) / 199
        dens = np.exp(-((g - values) / h) ** 2 / 2).sum() / (n * h * math.sqrt(2 * math.pi))
        row = got[got.k == k].iloc[0]
        assert row.x == pytest.approx(g) and row.density == pytest.approx(dens, rel=1e-9)
        assert row.scaled == pytest.approx(dens * n * (hi - lo) / 20, rel=1e-9)
