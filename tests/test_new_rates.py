"""School risk, enrolment cohorts and regional marks against sums over the silver rows."""

import pytest

from carnet.plans import jobs


@pytest.fixture(scope="module")
def source(data_dir):
    return f"{data_dir}/sf0.001"


def test_school_risk_profile(spark, source):
    silver = jobs.silver_students(spark, source).toPandas().dropna(subset=["school_id"])
    levels = jobs.risk_scores(spark, source).toPandas().merge(silver[["src_file", "src_line", "school_id"]], on=["src_file", "src_line"])
    for r in jobs.school_risk_profile(spark, source).collect():
        own = levels[levels.school_id == r.school_id]
        assert r.total == len(own) == r.risque_faible + r.risque_modere + r.risque_eleve
        assert r.risque_eleve == (own.risk_level == "Risque élevé").sum()
        assert own.risk_score.isna().all() if r.mean_risk_score is None else abs(r.mean_risk_score - own.risk_score.mean()) < 0.00501


def test_enrollment_cohort_rates(spark, source):
    rows = jobs.standardize_dates(spark, source).select("enrollment_date", "status").toPandas().dropna(subset=["enrollment_date"])
    cohorts = jobs.enrollment_cohort_rates(spark, source).toPandas()
    assert all(d.weekday() == 0 for d in cohorts.week_start) and not cohorts.week_start.duplicated().any()
    assert cohorts.total_eleves.sum() == rows.status.notna().sum() and cohorts.admis.sum() == (rows.status == "Admis").sum()


def test_region_score_distribution(spark, source):
    master = jobs.master_table(spark, source).select("region", "average_score").toPandas()
    rates = {r.region: r.taux_reussite_pct for r in jobs.kpi_region(spark, source).collect()}
    found = jobs.region_score_distribution(spark, source).collect()
    assert {r.region for r in found} == set(master.region.dropna()) == set(rates)
    for r in found:
        marks = master[master.region == r.region].average_score
        assert r.n == marks.count() and r.p50 == pytest.approx(marks.median()) and r.taux_reussite_pct == rates[r.region]
