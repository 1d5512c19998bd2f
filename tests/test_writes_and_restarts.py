"""Writing jobs: round trips, atomic replacement, restarts and reruns."""

import datetime as dt
import os
import tempfile
import time

import pytest

from carnet import rules, session
from carnet.operators.kpis import group_means
from carnet.plans import jobs, students
from carnet.streaming import incremental
from carnet.streaming.incremental import incremental_merge, merge_day, merged_table, publish_merged
from oracle import normalise


def _new_dir():
    return tempfile.mkdtemp(prefix="carnet-test-")


def _typed_database(spark):
    """In a new folder for each run, as stored tables outlive the session."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS carnet_typed_db LOCATION '{_new_dir()}'")


def _typed_table(spark, name, fmt="parquet"):
    """A warehouse table made by hand, with one row."""
    _typed_database(spark)
    spark.sql(f"CREATE TABLE carnet_typed_db.{name} (ID INT COMMENT 'the key', MARK DECIMAL(5,2), DAY DATE) USING {fmt} "
              "COMMENT 'made by hand' TBLPROPERTIES ('team' = 'results')")
    spark.sql(f"INSERT INTO carnet_typed_db.{name} VALUES (1, 9.5, DATE'2024-01-01')")


def _definition(spark, name):
    lines = [tuple(r) for r in spark.sql(f"DESCRIBE EXTENDED carnet_typed_db.{name}").collect()]
    return [r for r in lines if r[0] in ("ID", "MARK", "DAY", "Provider", "Type", "Comment", "Table Properties")]


def test_incremental_merge_resumes_and_equals_keep_first(spark, data_dir):
    source = f"{data_dir}/odd"
    raw = spark.read.parquet(f"{source}/students_raw.parquet")
    target = _new_dir()
    partial = incremental_merge(spark, raw, target, stop_after=1)
    assert partial.count() > 0
    # a stopped day leaves an uncommitted folder behind; the restart redoes it
    final = incremental_merge(spark, raw, target)
    again = incremental_merge(spark, raw, target)
    expected = normalise(students.keep_first_by_key(raw.select(*rules.STUDENT_COLUMNS, *rules.LINEAGE_COLUMNS)).collect())
    assert normalise(final.collect()) == expected
    assert normalise(again.collect()) == expected


def _landed(rows):
    """Student rows with only an id, a name, a file and an hour of landing."""
    blank = dict.fromkeys(rules.STUDENT_COLUMNS)
    return [{**blank, "student_id": i, "full_name": n, "src_file": f, "src_line": 2, "landed_at": dt.datetime(2024, 1, d, 8)} for i, n, f, d in rows]


def test_late_files_are_merged_and_win_by_arrival(spark):
    schema = ", ".join(f"{c} string" for c in rules.STUDENT_COLUMNS) + ", src_file string, src_line bigint, landed_at timestamp"
    early = _landed([("A", "day 1", "f1", 1), ("B", "day 3", "f3", 3)])
    late = _landed([("B", "day 2", "f2", 2), ("C", "day 1", "f1b", 1), ("A", "day 1 too", "f1b", 1)])
    target = _new_dir()
    incremental_merge(spark, spark.createDataFrame(early, schema), target)
    merged = incremental_merge(spark, spark.createDataFrame(early + late, schema), target)
    assert sorted((r.student_id, r.full_name) for r in merged.collect()) == [("A", "day 1"), ("B", "day 2"), ("C", "day 1")]


def test_a_day_rewrites_only_the_buckets_of_its_students(spark):
    schema = ", ".join(f"{c} string" for c in rules.STUDENT_COLUMNS) + ", src_file string, src_line bigint, landed_at timestamp"
    rows = _landed([(f"S{i}", "first", "f1", 1) for i in range(200)] + [(None, "no id", "f1", 1)])
    later = _landed([("S7", "later", "f2", 2), ("new", "later", "f2", 2)])
    target = _new_dir()
    before = incremental_merge(spark, spark.createDataFrame(rows, schema), target, buckets=8)
    after = incremental_merge(spark, spark.createDataFrame(rows + later, schema), target, buckets=8)
    assert len(set(before.inputFiles()) - set(after.inputFiles())) in (1, 2)
    assert after.count() == after.select("student_id").distinct().count() == 202 and before.count() == 201
    assert after.where("student_id = 'S7'").first().full_name == "first"
    publish_merged(spark, target, "carnet_test_db", "students_merged")
    assert normalise(spark.table("carnet_test_db.students_merged").collect()) == normalise(after.collect())


def test_a_stop_between_commit_and_table_loses_nothing(spark):
    schema = ", ".join(f"{c} string" for c in rules.STUDENT_COLUMNS) + ", src_file string, src_line bigint, landed_at timestamp"
    raw = spark.createDataFrame(_landed([("A", "day 1", "f1", 1), ("B", "day 2", "f2", 2)]), schema)
    target = _new_dir()
    merge_day(spark, raw, target, dt.date(2024, 1, 1))  # stopped before the table was written
    assert merged_table(spark, target) is None
    assert sorted(r.student_id for r in incremental_merge(spark, raw, target).collect()) == ["A", "B"]


def test_a_backlog_of_days_takes_few_jobs_and_one_commit_a_day(spark, monkeypatch):
    schema = ", ".join(f"{c} string" for c in rules.STUDENT_COLUMNS) + ", src_file string, src_line bigint, landed_at timestamp"
    jobs_run = {}
    for days in (3, 12):
        raw = spark.createDataFrame(_landed([("A", f"day {d}", f"f{d}", d) for d in range(days, 0, -1)]), schema)
        target = _new_dir()
        spark.sparkContext.setJobGroup(f"merge of {days}", "")
        assert [r.full_name for r in incremental_merge(spark, raw, target).collect()] == ["day 1"]
        jobs_run[days] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"merge of {days}"))
        assert len(os.listdir(f"{target}/commits")) == days
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs_run[12] < jobs_run[3] + 9

    # a stop while days are being committed: the first stays, the others are merged by the next run
    target, finish = _new_dir(), incremental._finish
    monkeypatch.setattr(incremental, "_finish", lambda spark, folder: finish(spark, folder) if "-01/" in folder else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental_merge(spark, raw, target)
    monkeypatch.undo()
    assert incremental.pending_files(spark, raw, target).count() == 11
    assert [r.full_name for r in incremental_merge(spark, raw, target).collect()] == ["day 1"]


def test_one_huge_mark_does_not_stop_the_means(spark):
    # 10.125 and 10.135 are ties at two places; 1e13 is a made-up outlier
    rows = [("a", 10.12), ("a", 10.13), ("b", 10.13), ("b", 10.14), ("c", 1e13), ("c", 0.0), ("d", None)]
    means = dict(group_means(spark.createDataFrame(rows, "g string, v double"), "g", [("v", "m")]).collect())
    assert means == {"a": 10.12, "b": 10.14, "c": 5e12, "d": None}


def test_scratch_is_removed(spark, data_dir):
    jobs.kpi_engagement(spark, f"{data_dir}/sf0.001").collect()
    made = [p.removeprefix("file:") for p in session._scratch]
    assert made and all(map(os.path.isdir, made))
    session.release_scratch(spark)
    assert not any(map(os.path.exists, made)) and not session._scratch


def test_full_refresh_rerun_gives_same_tables(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    first = normalise(jobs.full_refresh(spark, source).collect())
    second = normalise(jobs.full_refresh(spark, source).collect())
    assert first == second == normalise(jobs.kpi_region(spark, source).collect())
