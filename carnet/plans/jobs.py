"""Jobs over the landed tables: each takes a session and the folder holding
``students_raw``, ``schools_raw`` and ``regions_raw`` and returns a DataFrame.

A job that needs imputed columns writes its cleaned rows to scratch when called; ``release_scratch`` in
``carnet.session`` removes them. All else is a lazy plan. Cleaning steps are exposed one by one so that each stage of the
chain can be inspected, profiled or reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import mean_round2, round2, utc_day, week_monday
from carnet.operators import joins, kpis, profiling, scoring, stats
from carnet.operators.cleaning import first_token_label
from carnet.operators.selection import continuous_group_medians
from carnet.plans import gold, students
from carnet.session import checkpoint_root, output_dir, scratch_dir
from carnet.sources.tables import read_table, regions_raw, schools_raw, students_raw

RAW_TABLES = ("students_raw", "schools_raw", "regions_raw")


# ---------------------------------------------------------------- the cleaning chain

def _checkpointed(spark: SparkSession):
    """Materialise a frame once as a Parquet table in the session's shared checkpoint folder.

    Later passes read it back column-pruned: each statistic of the imputation
    reads only its key and measure columns instead of whole rows.
    """

    def materialize(df: DataFrame) -> DataFrame:
        path = scratch_dir(spark, "students")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return materialize


def _through(spark: SparkSession, source_dir: str, step: str) -> DataFrame:
    return students.students_through(students_raw(spark, source_dir), step, _checkpointed(spark))


def drop_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicate student rows removed, each kept at its earliest arrival."""
    return _through(spark, source_dir, "drop_duplicate_rows")


def keep_first_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first-arrived row of each student id."""
    return _through(spark, source_dir, "keep_first_by_key")


def strip_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "strip_strings")


def map_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "map_values")


def null_sentinels(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "null_sentinels")


def coerce_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "coerce_numeric")


def null_out_of_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "null_out_of_range")


def standardize_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "standardize_dates")


def gender_from_first_name(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "gender_from_first_name")


def impute_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "impute_mode")


def impute_group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "impute_group_median")


def approx_group_median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group-median imputation from bounded quantile sketches, for groups too large for exact medians."""
    return students.approx_impute_group_median(_through(spark, source_dir, "impute_mode"), _checkpointed(spark))


def impute_scholarship_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "impute_scholarship_mode")


def recompute_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return _through(spark, source_dir, "recompute_average")


def fill_missing_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Like ``recompute_average`` but keeps every stored average, filling only missing ones."""
    return students.fill_missing_average(_through(spark, source_dir, "impute_scholarship_mode"))


def _silver(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """Silver students as a plan, worked out only as far as ``columns`` need it (all, if none is named)."""
    return students.silver_students(students_raw(spark, source_dir), _checkpointed(spark), columns or None)


def _written(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    path = f"{output_dir(spark, source_dir, 'silver')}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def silver_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver student table, written and read back."""
    return _written(spark, source_dir, "students_silver", _silver(spark, source_dir))


def silver_schools(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver school table, written and read back."""
    return _written(spark, source_dir, "schools_silver", students.silver_schools(schools_raw(spark, source_dir)))


def silver_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver table of regional statistics, written and read back."""
    return _written(spark, source_dir, "regions_silver", students.silver_regions(regions_raw(spark, source_dir)))


def _schools(spark: SparkSession, source_dir: str) -> DataFrame:
    return students.silver_schools(schools_raw(spark, source_dir))


def _regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return students.silver_regions(regions_raw(spark, source_dir))


# ---------------------------------------------------------------- gold

def _master(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    return gold.master_table(_silver(spark, source_dir, *columns), _schools(spark, source_dir), _regions(spark, source_dir))


def master_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver students with their school and its region."""
    return _master(spark, source_dir)


#: The student columns that a risk score is made of.
RISK_INPUTS = ("average_score", "attendance_pct", "study_hours_per_day")


def _scored_master(spark: SparkSession, source_dir: str, *columns: str) -> DataFrame:
    """The master table with ``risk_score`` and ``risk_level``, of students only ``columns`` and what these take."""
    return gold.scored(_master(spark, source_dir, "school_id", *RISK_INPUTS, *columns))


def risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    out = gold.scored(_silver(spark, source_dir, "student_id", *RISK_INPUTS))
    return out.select("src_file", "src_line", "student_id", "risk_score", "risk_level")


def kpi_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_region(_master(spark, source_dir, "school_id", "status"))


def kpi_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rate(_master(spark, source_dir, "school_id", "status"), "school_type")


def kpi_milieu(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rate(_master(spark, source_dir, "school_id", "status"), "milieu")


def kpi_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rate(_master(spark, source_dir, "school_id", "grade_level", "status"), "grade_level")


def kpi_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rate(_master(spark, source_dir, "school_id", "gender", "status"), "gender")


def kpi_internet(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rate(_master(spark, source_dir, "school_id", "internet_access", "status"), "internet_access")


def kpi_parent_education(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_parent_education(_master(spark, source_dir, "school_id", "parent_education", "status"))


def kpi_global(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_global(_master(spark, source_dir, "school_id", "status"))


def status_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.status_share(_master(spark, source_dir, "school_id", "status"))


def kpi_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_engagement(_master(spark, source_dir, "school_id", "status", "average_score", "attendance_pct", "study_hours_per_day"))


def kpi_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_risk(_scored_master(spark, source_dir, "student_id"))


def success_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.success_rate(_master(spark, source_dir, "school_id", "status", *[c for c in rules.SUCCESS_DIMENSIONS if c in rules.STUDENT_COLUMNS]))


def kpi_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.kpi_rollup(_master(spark, source_dir, "school_id", "status"))


def risk_band_confusion(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.risk_band_confusion(_scored_master(spark, source_dir, "status"))


def risk_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return gold.risk_by_region(_scored_master(spark, source_dir))


def risk_score_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well the fixed risk score ranks non-passing students above passing ones."""
    rows = _scored_master(spark, source_dir, "status").where(F.col("risk_score").isNotNull() & F.col("status").isNotNull())
    return stats.ranking_auc(rows, "risk_score", F.col("status") != F.lit(rules.PASSED))


def region_gap_national(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed regional pass rate against the published national rate."""
    observed = kpi_region(spark, source_dir).select("region", "taux_reussite_pct")
    out = joins.enrich(observed, _regions(spark, source_dir), "region", ["taux_reussite_national_pct"])
    return out.withColumn("ecart_pct", round2(F.col("taux_reussite_pct") - F.col("taux_reussite_national_pct")))


def school_pass_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate per school id from the silver students alone (no join, orphan ids included)."""
    return kpis.pass_rate(_silver(spark, source_dir, "school_id", "status"), "school_id", gold.passed(), count_status="status").select(
        "school_id", "total_eleves", "admis", "taux_reussite_pct")


def school_expected_passes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passes of each school against those of students alike in level, parents' education and internet access elsewhere.

    Schools differ in whom they teach; the gap to the expected passes compares them more fairly than raw rates do.
    """
    intake = ("grade_level", "parent_education", "internet_access")
    rows = _silver(spark, source_dir, "school_id", "status", *intake).where(F.col("status").isNotNull())
    counts = rows.groupBy("school_id", *intake).agg(F.count(F.lit(1)).alias("n"), F.count_if(gold.passed()).alias("passes"))
    alike = counts.groupBy(*[F.col(c).alias(f"{c}_alike") for c in intake]).agg((F.sum("passes") / F.sum("n")).alias("rate"))
    same = [F.col(c).eqNullSafe(F.col(f"{c}_alike")) for c in intake]
    schools = counts.where(F.col("school_id").isNotNull()).join(alike, same).groupBy("school_id").agg(
        F.sum("n").alias("total_eleves"), F.sum("passes").alias("admis"), F.sum(F.col("n") * F.col("rate")).alias("admis_attendus"))
    return schools.withColumn("ecart_pct", round2((F.col("admis") - F.col("admis_attendus")) * 100 / F.col("total_eleves")))


def school_risk_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Students in each risk band and the mean risk score per school, to direct support to where risk is concentrated."""
    rows = gold.scored(_silver(spark, source_dir, "school_id", "average_score", "attendance_pct", "study_hours_per_day"))
    names = dict(zip(("risque_faible", "risque_modere", "risque_eleve"), ("Risque faible", "Risque modéré", "Risque élevé")))
    profile = rows.where(F.col("school_id").isNotNull()).groupBy("school_id").agg(
        *[F.count_if(F.col("risk_level") == level).alias(name) for name, level in names.items()],
        F.count(F.lit(1)).alias("total"), mean_round2("risk_score").alias("mean_risk_score"))
    return profile.select("school_id", *names, "total", round2(F.col("risque_eleve") * 100 / F.col("total")).alias("share_eleve_pct"), "mean_risk_score")


def enrollment_cohort_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass rate by week of enrolment, to see whether enrolling late lowers outcomes. Filled-in dates don't count."""
    dated = _through(spark, source_dir, "standardize_dates").where(F.col("enrollment_date").isNotNull())
    return kpis.pass_rate(dated.withColumn("week_start", week_monday("enrollment_date")), "week_start", gold.passed(), count_status="status").select(
        "week_start", "total_eleves", "admis", "taux_reussite_pct")


def region_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quartiles of the average mark beside the pass rate per region: equal rates can hide different marks."""
    master = _master(spark, source_dir, "school_id", "status", "average_score")
    marks = stats.quantiles_by_group(master, "region", "average_score")
    return marks.join(gold.kpi_rate(master, "region").select("region", "taux_reussite_pct"), "region", "left")


def top_schools_per_region(spark: SparkSession, source_dir: str, k: int = 5, min_students: int = 30) -> DataFrame:
    """The ``k`` best pass rates per region among schools with ``min_students`` students with a status."""
    rates = school_pass_rates(spark, source_dir).where(F.col("total_eleves") >= min_students)
    regions_of = (
        _schools(spark, source_dir).where(F.col("region").isNotNull())
        .select(F.col("school_id").alias("__sid"), "region").distinct()
    )
    ranked = rates.join(regions_of, rates["school_id"] == regions_of["__sid"], "inner")
    top = kpis.top_k_per_group(
        ranked, "region",
        [F.desc_nulls_last("taux_reussite_pct"), F.desc("total_eleves"), F.asc("school_id")], k,
    )
    return top.select("region", F.col("rank_no").cast("int"), "school_id", "total_eleves", "admis", "taux_reussite_pct")


def school_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrolment of each registered school against its capacity and teachers."""
    schools = (
        _schools(spark, source_dir).groupBy("school_id")
        .agg(F.max("capacity").alias("capacity"), F.max("num_teachers").alias("num_teachers"))
    )
    enrolled = _silver(spark, source_dir, "school_id").groupBy(F.col("school_id").alias("__sid")).agg(
        F.count(F.lit(1)).alias("enrolled"))
    out = schools.join(enrolled, schools["school_id"] == enrolled["__sid"], "left")
    n = F.coalesce(F.col("enrolled"), F.lit(0)).cast("long")
    return out.select(
        "school_id", n.alias("enrolled"), "capacity", "num_teachers",
        F.when(F.col("capacity") != 0, round2(n * 100 / F.col("capacity"))).alias("utilisation_pct"),
        F.when(F.col("num_teachers") != 0, round2(n / F.col("num_teachers"))).alias("eleves_par_enseignant"),
    )


def at_risk_roster(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest risk scores per school, for follow-up."""
    scored_students = gold.scored(_silver(spark, source_dir, "student_id", "full_name", "school_id", "average_score", "attendance_pct", "study_hours_per_day")).where(
        F.col("school_id").isNotNull() & F.col("risk_score").isNotNull())
    top = kpis.top_k_per_group(
        scored_students, "school_id",
        [F.desc("risk_score"), F.asc_nulls_last("student_id"), F.asc("src_file"), F.asc("src_line")], k,
    )
    return top.select("school_id", F.col("rank_no").cast("int"), "student_id", "full_name", "risk_score", "risk_level")


def orphan_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Student school ids with no school, and school regions with no region row."""
    by_school = joins.orphan_keys(_silver(spark, source_dir, "school_id"), _schools(spark, source_dir),
                                  "school_id", relation="school_id")
    by_region = joins.orphan_keys(_schools(spark, source_dir), _regions(spark, source_dir),
                                  "region", relation="region")
    return by_school.unionByName(by_region)


# ---------------------------------------------------------------- statistics of the chain

def group_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exact grade-level medians that imputation fills with."""
    from carnet.operators.imputation import group_medians

    return group_medians(_through(spark, source_dir, "gender_from_first_name"), "grade_level",
                         rules.MEDIAN_BY_GRADE, prefix="median_")


def group_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scholarship values within each parent-education group, nulls ignored, as the scholarship's imputation finds them."""
    columns = ("parent_education", "scholarship")
    df = students.students_through(students_raw(spark, source_dir), "impute_mode", _checkpointed(spark), columns)
    return (
        df.where(F.col("parent_education").isNotNull() & F.col("scholarship").isNotNull())
        .groupBy("parent_education", "scholarship").agg(F.count(F.lit(1)).alias("n"))
    )


def correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.correlation(_silver(spark, source_dir, "average_score", "attendance_pct", "study_hours_per_day"),
                             [("attendance_pct", "average_score"), ("study_hours_per_day", "average_score")])


def correlation_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.correlation_matrix(_silver(spark, source_dir, *rules.CORRELATION_COLUMNS), rules.CORRELATION_COLUMNS)


def histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.histogram(_through(spark, source_dir, "null_out_of_range"), rules.HISTOGRAM_COLUMNS, bins=20, finish=_checkpointed(spark))


def density_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.density_curve(_silver(spark, source_dir, "average_score"), "average_score", points=200, bins=20)


def scatter_density(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.scatter_density(_silver(spark, source_dir, "average_score", "attendance_pct", "study_hours_per_day"),
                                 [("attendance_pct", "average_score"), ("study_hours_per_day", "average_score")], bins=20)


def score_quartiles_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return stats.quantiles_by_group(_silver(spark, source_dir, "grade_level", "average_score"), "grade_level", "average_score")


def approx_score_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    deciles = [round(0.1 * i, 1) for i in range(1, 10)]
    return stats.approx_quantiles_by_group(_silver(spark, source_dir, "grade_level", "average_score"), "grade_level", "average_score", deciles)


def skewness_advice(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.skewness_advice(_through(spark, source_dir, "null_out_of_range"), rules.SKEW_COLUMNS)


def enrollment_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    df = _silver(spark, source_dir, "enrollment_date", "status").where(F.col("enrollment_date").isNotNull())
    return df.groupBy(week_monday("enrollment_date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(gold.passed()).alias("admis"))


def gender_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recorded genders that the first-name dictionary contradicts."""
    df = _through(spark, source_dir, "standardize_dates")
    name_gender = first_token_label("full_name", rules.FIRST_NAME_GENDER)
    return (
        df.select(F.col("gender").alias("recorded_gender"), name_gender.alias("name_gender"))
        .where(F.col("name_gender").isNotNull() & F.col("recorded_gender").isNotNull()
               & (F.col("recorded_gender") != F.col("name_gender")))
        .groupBy("recorded_gender", "name_gender").agg(F.count(F.lit(1)).alias("n"))
    )


def id_collisions_after_strip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver student ids held by several rows, with the raw ids behind them.

    Silver rows are the first-arrived raw rows with stripped ids, so the raw id
    of each silver row is the unstripped id of that same row; no join back to
    the raw table is needed.
    """
    from carnet.functions import strip_ws

    first = _through(spark, source_dir, "keep_first_by_key")
    return (
        first.select(strip_ws("student_id").alias("student_id"), F.col("student_id").alias("raw_id"))
        .where(F.col("student_id").isNotNull())
        .groupBy("student_id")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("raw_id")).alias("raw_ids"))
        .where(F.col("n") > 1)
    )


def risk_logistic_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logistic model of not passing on average mark, attendance and study hours.

    Runs the fit when called (a few aggregate passes) and returns one row per term.
    """
    features = ["average_score", "attendance_pct", "study_hours_per_day"]
    rows = _model_rows(spark, _silver(spark, source_dir, "status", "average_score", "attendance_pct", "study_hours_per_day"), features)
    coefs = scoring.fit_logistic(rows, features, "__y")
    n = rows.count()
    terms = ["intercept", *features]
    values = coefs if coefs is not None else [None] * len(terms)
    return spark.createDataFrame(
        [(t, v, n) for t, v in zip(terms, values)], "term string, coefficient double, n bigint")


def _model_rows(spark: SparkSession, silver: DataFrame, features: list[str]) -> DataFrame:
    """Complete rows with the 0/1 label, written once to the checkpoint folder
    so that each Newton pass reads them instead of re-running the cleaning chain."""
    complete = silver.where(F.col("status").isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    labelled = complete.select(*features, (F.col("status") != F.lit(rules.PASSED)).cast("int").alias("__y"))
    checkpoint_root(spark)
    return labelled.checkpoint(eager=True)


def risk_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each complete silver row scored by the learned logistic model, beside the fixed risk score."""
    features = ["average_score", "attendance_pct", "study_hours_per_day"]
    silver = _silver(spark, source_dir, "student_id", "status", "average_score", "attendance_pct", "study_hours_per_day")
    coefs = scoring.fit_logistic(_model_rows(spark, silver, features), features, "__y")
    rows = gold.scored(silver)
    for f in features:
        rows = rows.where(F.col(f).isNotNull())
    p = scoring.logistic_probability(features, coefs) if coefs is not None else F.lit(None).cast("double")
    return rows.select("src_file", "src_line", "student_id", p.alias("p"), "risk_score")


def _modelled_risk(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Complete ``rows`` with ``p``, the probability of not passing by the logistic model fitted to them."""
    features = list(RISK_INPUTS)
    kept = _checkpointed(spark)(rows)
    coefs = scoring.fit_logistic(_model_rows(spark, kept, features), features, "__y")
    p = scoring.logistic_probability(features, coefs) if coefs is not None else F.lit(None).cast("double")
    return kept.dropna(subset=features).withColumn("p", p)


def modelled_risk_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median modelled risk of not passing per region, highest first: the typical student, whom a few extreme cases don't move.

    A student counts once per region, however often the registry lists the school.
    """
    risk = _modelled_risk(spark, _silver(spark, source_dir, "school_id", "status", *RISK_INPUTS).select("school_id", "status", *RISK_INPUTS))
    placed = risk.join(_schools(spark, source_dir).select("school_id", "region").distinct(), "school_id")
    medians = continuous_group_medians(placed, "region", ["p"], _checkpointed(spark), prefix="median_")
    return medians.orderBy(F.desc("median_p"), "region")


def modelled_risk_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Density of the modelled risk of not passing, to choose the thresholds of risk bands."""
    risk = _modelled_risk(spark, _silver(spark, source_dir, "status", *RISK_INPUTS).select("status", *RISK_INPUTS))
    return stats.density_curve(risk, "p", points=200, bins=20, per_bandwidth=32)


# ---------------------------------------------------------------- raw-data profiles

def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {t: read_table(spark, source_dir, t) for t in RAW_TABLES}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profiling.table_shape(raw[t], t, rules.TABLE_COLUMNS[t]) for t in RAW_TABLES])


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profiling.null_counts(raw[t], t, rules.TABLE_COLUMNS[t]) for t in RAW_TABLES])


def quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profiling.quality_counts(raw[t], t, rules.TABLE_COLUMNS[t], rules.TABLE_KEYS[t]) for t in RAW_TABLES])


def infer_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return _union_all([profiling.infer_column_types(raw[t], t, rules.TABLE_COLUMNS[t], rules.CSV_NA_TOKENS)
                       for t in RAW_TABLES])


def value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.value_counts(students_raw(spark, source_dir), rules.CATEGORY_COLUMNS)


def non_numeric_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.non_numeric_tokens(students_raw(spark, source_dir), rules.TOKEN_COLUMNS)


def describe_numeric(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.describe_numeric(students_raw(spark, source_dir), rules.DESCRIBE_COLUMNS)


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.range_violations(students_raw(spark, source_dir), rules.AUDIT_RANGES)


def date_format_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.date_format_census(students_raw(spark, source_dir), "enrollment_date")


def landing_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landings per UTC day: files, rows, re-appended rows, distinct and missing ids."""
    raw = students_raw(spark, source_dir).withColumn("landing_day", utc_day("landed_at"))
    return raw.groupBy("landing_day").agg(
        F.count_distinct("src_file").alias("files"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.count(F.lit(1)) - F.count_distinct("src_file", "src_line")).alias("repeated_rows"),
        F.count_distinct("student_id").alias("distinct_ids"),
        F.count_if(F.col("student_id").isNull()).alias("null_ids"),
    )


def approx_distinct_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct student ids landed per day, estimated with a HyperLogLog sketch (ids get a prefix, as the sketch skips empty ones)."""
    ids = F.hll_sketch_agg(F.concat(F.lit("#"), "student_id"), F.lit(16))
    return students_raw(spark, source_dir).groupBy(utc_day("landed_at").alias("landing_day")).agg(
        F.hll_sketch_estimate(ids).cast("double").alias("approx_ids"))


def approx_frequent_values(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """School ids holding at least ``share`` of raw student rows."""
    return stats.heavy_hitters(students_raw(spark, source_dir), "school_id", share)


# ---------------------------------------------------------------- jobs that write
# Each replaces its outputs under ``output_dir`` and returns what a reader of them sees.

def _raw_tables(spark: SparkSession, source_dir: str):
    from carnet.plans.layers import RawTables

    return RawTables(students_raw(spark, source_dir), schools_raw(spark, source_dir), regions_raw(spark, source_dir))


def bronze_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the raw tables as bronze and report each table's shape."""
    from carnet.plans.layers import bronze_ingest as ingest

    return ingest(spark, _raw_tables(spark, source_dir), output_dir(spark, source_dir, "bronze"))


def silver_handoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """The silver tables as CSV for the next stage; returns the students as it will load them.

    All three are loaded under their declared types, which fails on another header or a value that does not fit.
    """
    from carnet.sources.csv import read_csv_typed, write_csv

    target, loaded = output_dir(spark, source_dir, "handoff"), {}
    tables = {"regions": _regions(spark, source_dir), "schools": _schools(spark, source_dir),
              "students": _silver(spark, source_dir).select(*rules.STUDENT_COLUMNS)}
    for name, df in tables.items():
        write_csv(df, f"{target}/{name}")
        loaded[name] = read_csv_typed(spark, f"{target}/{name}", df.schema, empty_as_null=True)
        if name != "students":
            loaded[name].write.format("noop").mode("overwrite").save()
    return loaded["students"]


def gold_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write silver, then the scored master, nine KPI tables and the export; returns the master."""
    from carnet.plans import layers

    target = output_dir(spark, source_dir, "gold")
    silver = layers.silver_build(spark, _raw_tables(spark, source_dir), target)
    return layers.gold_build(spark, silver, target)


def bi_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dashboard CSV export, read back with the master's types."""
    from carnet.plans import layers

    target = output_dir(spark, source_dir, "export")
    silver = layers.silver_build(spark, _raw_tables(spark, source_dir), target)
    master = layers.gold_build(spark, silver, target)
    return layers.read_bi_export(spark, f"{target}/gold_csv/bi_export", layers.bi_schema(master))


def warehouse_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reload silver into the catalog and rebuild the master and six KPI tables there."""
    from carnet.plans import layers

    home = output_dir(spark, source_dir, "warehouse")
    silver = layers.silver_build(spark, _raw_tables(spark, source_dir), home)
    return layers.warehouse_publish(spark, silver, home)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole refresh, raw to published tables; returns the published regional KPI."""
    from carnet.plans import layers

    out = layers.full_refresh(spark, _raw_tables(spark, source_dir), output_dir(spark, source_dir, "refresh"))
    return kpis.sort_by_metric(out, "taux_reussite_pct", ["region"])


def incremental_students_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge landing days one at a time into a bronze table keyed by id, open to all as ``bronze.students_merged``."""
    from carnet.streaming.incremental import incremental_merge, publish_merged

    target = output_dir(spark, source_dir, "merge")
    merged = incremental_merge(spark, students_raw(spark, source_dir), target)
    if merged.inputFiles():
        publish_merged(spark, target, "bronze", "students_merged")
    return merged


# ---------------------------------------------------------------- reports on the cleaning chain

def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values changed or removed by each cleaning step, per column (only non-zero counts).

    The cleaning steps after deduplication work row by row, so every step's
    before and after values sit side by side in one row and all counts come from
    a single aggregate, with no join back by lineage. For the two conversions a
    change is a value turned null; a successful conversion is not counted.
    """
    raw = students_raw(spark, source_dir)
    df = students.keep_first_by_key(raw.select(*rules.STUDENT_COLUMNS, *rules.LINEAGE_COLUMNS))
    nulling_steps = {"coerce_numeric", "standardize_dates"}
    steps = students.CLEANING_STEPS[1:]
    for i, name in enumerate(steps):
        # snapshot of every column as it is before step i
        df = df.withColumns({f"__b{i}_{c}": F.col(c) for c in rules.STUDENT_COLUMNS})
        df = dict(students.STEPS)[name](df)
    counters = []
    for i, name in enumerate(steps):
        for c in rules.STUDENT_COLUMNS:
            b = F.col(f"__b{i}_{c}")
            a = F.col(f"__b{i + 1}_{c}") if i + 1 < len(steps) else F.col(c)
            changed = (b.isNotNull() & a.isNull()) if name in nulling_steps else ~b.eqNullSafe(a)
            counters.append((name, c, F.count_if(changed)))
    agg = df.agg(*[n.alias(f"__n{k}") for k, (_, _, n) in enumerate(counters)])
    per_column = agg.select(F.inline(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(c).alias("column_name"), F.col(f"__n{k}").alias("n"))
        for k, (step, c, _) in enumerate(counters)
    ]))).where(F.col("n") > 0)
    # three row counts, each a one-row aggregate used as a literal
    n_raw = raw.count()
    n_dedup = raw.select(*profiling.row_fingerprint(rules.STUDENT_COLUMNS)).distinct().count()
    n_first = raw.select("student_id").distinct().count()
    removed = spark.createDataFrame(
        [("drop_duplicate_rows", "*", n_raw - n_dedup), ("keep_first_by_key", "*", n_dedup - n_first)],
        "step string, column_name string, n bigint")
    return removed.unionByName(per_column)


IMPUTED_COLUMNS = ("gender", "parent_education", "enrollment_date", "age", "math_score", "french_score",
                   "study_hours_per_day", "attendance_pct", "scholarship", "average_score")


def imputation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per imputed column: nulls before imputation, nulls filled, nulls left.

    Null flags are taken on the cleaned rows and carried through imputation as
    extra columns, so one aggregate over the silver rows gives all counts.
    """
    cleaned = _through(spark, source_dir, "gender_from_first_name")
    flagged = cleaned.withColumns({f"__was_null_{c}": F.col(c).isNull() for c in IMPUTED_COLUMNS})
    silver = students.impute_students(_checkpointed(spark)(flagged), materialize=_checkpointed(spark))
    aggs = []
    for i, c in enumerate(IMPUTED_COLUMNS):
        was = F.col(f"__was_null_{c}")
        aggs += [F.count_if(was).alias(f"b{i}"), F.count_if(was & F.col(c).isNotNull()).alias(f"f{i}"),
                 F.count_if(F.col(c).isNull()).alias(f"s{i}")]
    agg = silver.agg(*aggs)
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"b{i}").alias("nulls_before"),
                 F.col(f"f{i}").alias("filled"), F.col(f"s{i}").alias("still_null"))
        for i, c in enumerate(IMPUTED_COLUMNS)
    ])))
