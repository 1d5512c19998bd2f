"""Plan shape: Spark-native expressions, partial aggregation, no whole-table windows."""

import re

from carnet import session
from carnet.plans import jobs


def _plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_silver_or_kpis(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    for job in (jobs.silver_students, jobs.kpi_region, jobs.success_rate, jobs.histogram):
        plan = _plan(job(spark, source))
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_first_row_per_id_is_limited_before_the_shuffle(spark, data_dir):
    plan = _plan(jobs.keep_first_by_key(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def _unpartitioned_windows(plan):
    """Windows that list only their functions and their order, not a partitioning."""
    return [line for line in plan.splitlines() if " Window [" in line and line.count("], [") < 2]


def test_no_unpartitioned_window_over_rows(spark, data_dir):
    numbers = spark.range(9).selectExpr("id", "id % 3 as k")
    assert _unpartitioned_windows(_plan(numbers.selectExpr("row_number() over (order by id) as n")))
    assert not _unpartitioned_windows(_plan(numbers.selectExpr("row_number() over (partition by k order by id) as n")))
    for job in (jobs.silver_students, jobs.kpi_region, jobs.at_risk_roster, jobs.top_schools_per_region):
        plan = _plan(job(spark, f"{data_dir}/sf0.001"))
        assert not _unpartitioned_windows(plan)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from oracle import normalise

    source = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = normalise(jobs.kpi_engagement(spark, source).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = normalise(jobs.kpi_engagement(spark, source).collect())
    assert a == b


def test_grade_statistics_are_broadcast(spark, data_dir):
    """Students are not shuffled by their few grades, even where only small tables may be broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    plans = [_plan(job(spark, f"{data_dir}/sf0.01")) for job in (jobs.score_quartiles_by_level, jobs.approx_group_median_impute, jobs.imputation_report)]
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert all("BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans)


def test_pass_rates_write_no_scratch(spark, data_dir):
    before = len(session._scratch)
    jobs.kpi_region(spark, f"{data_dir}/sf0.001").collect()
    assert len(session._scratch) == before


def test_cleaning_report_counts_duplicates_without_shuffling_whole_rows(spark, data_dir, monkeypatch):
    frame, counted = type(spark.range(1)), []
    count = frame.count
    monkeypatch.setattr(frame, "count", lambda df: counted.append(df) or count(df))
    jobs.cleaning_report(spark, f"{data_dir}/sf0.001")
    distinct = [df for df in counted if "Aggregate" in df._jdf.queryExecution().optimizedPlan().toString()]
    assert distinct and all(len(df.columns) <= 2 for df in distinct)


def test_generated_cleaning_code_can_be_compiled(spark, data_dir, capsys):
    """The JVM only interprets methods above 8,000 bytes."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    jobs.gender_from_first_name(spark, f"{data_dir}/sf0.001").explain("codegen")
    spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
