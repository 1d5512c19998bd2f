"""Versions of records, rejected values, past rates, expected passes and the CSV handoff, each against a plainer way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import utc_day
from carnet.plans import jobs, tracing
from oracle import diff, normalise


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_student_history(spark, source):
    assert (problem := diff(tracing.student_history(spark, source), source, tracing.STUDENT_VERSIONS_SQL)) is None, problem


def test_rejected_values_agree_with_the_cleaning_report(spark, source):
    rejected = tracing.rejected_values(spark, source)
    report = jobs.cleaning_report(spark, source).where(F.col("step").isin(*tracing.REJECTING_STEPS))
    assert normalise(rejected.groupBy("step", "column_name").count().collect()) == normalise(report.collect())
    raw = {(r.src_file, r.src_line): r for r in spark.read.parquet(f"{source}/students_raw.parquet").collect()}
    assert all(raw[r.src_file, r.src_line][r.column_name] == r.value is not None for r in rejected.collect())


def test_backfilled_rates_are_those_of_the_rows_landed_by_then(spark, source, tmp_path):
    found = tracing.kpi_region_backfill(spark, source).collect()
    raw = spark.read.parquet(f"{source}/students_raw.parquet")
    first, last = raw.agg(F.min(utc_day("landed_at")), F.max(utc_day("landed_at"))).first()
    assert {r.refresh_day for r in found} <= {first + dt.timedelta(i) for i in range((last - first).days + 1)}
    for name in ("schools_raw", "regions_raw"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for day in (first, first + (last - first) / 2, last):
        raw.where(utc_day("landed_at") <= F.lit(day)).write.mode("overwrite").parquet(f"{tmp_path}/students_raw.parquet")
        assert normalise([r[1:] for r in found if r.refresh_day == day]) == normalise(jobs.kpi_region(spark, str(tmp_path)).collect())


def test_expected_passes(spark, source):
    rows = jobs.silver_students(spark, source).toPandas().dropna(subset=["status"])
    rows["passes"] = rows.status == "Admis"
    rows["expected"] = rows.groupby(["grade_level", "parent_education", "internet_access"], dropna=False).passes.transform("mean")
    schools = rows.groupby("school_id").agg(n=("passes", "size"), passes=("passes", "sum"), expected=("expected", "sum"))
    found = jobs.school_expected_passes(spark, source).toPandas().set_index("school_id")
    assert set(found.index) == set(schools.index)
    for r in schools.itertuples():
        own = found.loc[r.Index]
        assert (own.total_eleves, own.admis) == (r.n, r.passes) and own.admis_attendus == pytest.approx(r.expected)
        assert own.ecart_pct == pytest.approx((r.passes - r.expected) * 100 / r.n, abs=0.00501)


def test_handoff_returns_the_silver_students(spark, source):
    silver = jobs.silver_students(spark, source).select(*rules.STUDENT_COLUMNS).replace("", None)
    loaded = jobs.silver_handoff(spark, source)
    assert loaded.dtypes == silver.dtypes
    assert normalise(loaded.collect(), 17) == normalise(silver.collect(), 17)
