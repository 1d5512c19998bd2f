"""The gold layer: master table, risk scores and KPI tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import round2
from carnet.operators import joins, kpis, scoring

def passed() -> Column:
    """True when the status is exactly the pass outcome."""
    return F.col("status") == F.lit(rules.PASSED)


def master_table(students: DataFrame, schools: DataFrame, regions: DataFrame) -> DataFrame:
    """Students left-joined to their school, then to the school's region.

    Columns: the student columns (with lineage), the school's ten non-key
    columns, then the region's eight non-key columns.
    """
    with_school = joins.enrich(students, schools, "school_id", [c for c in rules.SCHOOL_COLUMNS if c != "school_id"])
    return joins.enrich(with_school, regions, "region", [c for c in rules.REGION_COLUMNS if c != "region"])


def scored(master: DataFrame, decimals: int | None = 2) -> DataFrame:
    """Add ``risk_score`` and its band ``risk_level`` (a null score is banded low)."""
    out = scoring.risk_score(master, rules.RISK_TERMS, decimals)
    return scoring.risk_level(out, "risk_score", rules.RISK_BANDS, rules.RISK_DEFAULT)


def kpi_rate(master: DataFrame, dim: str) -> DataFrame:
    """Pass rate by one dimension: students with a status, passes, percentage."""
    return kpis.pass_rate(master, dim, passed(), count_status="status").select(dim, "total_eleves", "admis", "taux_reussite_pct")


def kpi_region(master: DataFrame) -> DataFrame:
    return kpis.sort_by_metric(kpi_rate(master, "region"), "taux_reussite_pct", ["region"])


def kpi_parent_education(master: DataFrame) -> DataFrame:
    """Pass rate by parents' education, every student in the denominator."""
    return kpis.pass_rate(master, "parent_education", passed(), count_status=None).select(
        "parent_education", "total_eleves", "admis", "taux_reussite_pct")


def kpi_global(master: DataFrame) -> DataFrame:
    return kpis.outcome_counts(master, "status", rules.OUTCOMES)


def status_share(master: DataFrame) -> DataFrame:
    return kpis.share_of_total(master, "status")


ENGAGEMENT = (("attendance_pct", "moyenne_assiduite"), ("study_hours_per_day", "moyenne_heures_etude"),
              ("average_score", "moyenne_score"))


def kpi_engagement(master: DataFrame) -> DataFrame:
    return kpis.group_means(master, "status", ENGAGEMENT)


def kpi_risk(scored_master: DataFrame) -> DataFrame:
    return kpis.group_means(
        scored_master, "risk_level",
        (("average_score", "moyenne_score"), ("attendance_pct", "moyenne_assiduite"),
         ("study_hours_per_day", "moyenne_heures_etude")),
        counts=(("student_id", "nombre_eleves"),),
    )


def success_rate(master: DataFrame) -> DataFrame:
    return kpis.success_rate(master, rules.SUCCESS_DIMENSIONS, passed())


def kpi_rollup(master: DataFrame) -> DataFrame:
    levels = ("region", "school_type", "milieu")
    complete = master.where(F.col("region").isNotNull() & F.col("school_type").isNotNull() & F.col("milieu").isNotNull())
    return kpis.rollup_rates(complete, levels, passed(), "status")


def risk_band_confusion(scored_master: DataFrame) -> DataFrame:
    return scored_master.groupBy("risk_level", "status").agg(F.count(F.lit(1)).alias("n"))


def risk_by_region(scored_master: DataFrame) -> DataFrame:
    level = F.col("risk_level")
    out = scored_master.groupBy("region").agg(
        F.count_if(level == "Risque faible").alias("risque_faible"),
        F.count_if(level == "Risque modéré").alias("risque_modere"),
        F.count_if(level == "Risque élevé").alias("risque_eleve"),
        F.count(F.lit(1)).alias("total"),
    )
    return out.withColumn("share_eleve_pct", round2(F.col("risque_eleve") * 100 / F.col("total")))


# The nine KPI tables of the gold layer, by table name.
KPI_TABLES = {
    "kpi_global": kpi_global,
    "kpi_region": kpi_region,
    "kpi_type": lambda m: kpi_rate(m, "school_type"),
    "kpi_milieu": lambda m: kpi_rate(m, "milieu"),
    "kpi_level": lambda m: kpi_rate(m, "grade_level"),
    "kpi_gender": lambda m: kpi_rate(m, "gender"),
    "kpi_internet": lambda m: kpi_rate(m, "internet_access"),
    "kpi_engagement": kpi_engagement,
    "kpi_risk": kpi_risk,
}

# Headers of the published KPI CSV files: total, admis, taux_% for the rate tables.
CSV_HEADERS = {
    "total_eleves": "total",
    "taux_reussite_pct": "taux_%",
    "moyenne_assiduite": "attendance_pct",
    "moyenne_heures_etude": "study_hours_per_day",
    "moyenne_score": "average_score",
}

# Columns of the dashboard export: the scored master without lineage.
BI_COLUMNS = (
    rules.STUDENT_COLUMNS
    + tuple(c for c in rules.SCHOOL_COLUMNS if c != "school_id")
    + tuple(c for c in rules.REGION_COLUMNS if c != "region")
    + ("risk_score", "risk_level")
)
