"""Hand-written edge cases for the operators and the student rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import half_even_ratio, parse_decimal, parse_mixed_date, round2, strip_ws
from carnet.operators import cleaning, imputation, kpis, profiling, stats
from carnet.plans import gold, students


def col_values(df, c):
    return [r[0] for r in df.select(c).collect()]


def test_strip_removes_unicode_white_space_but_keeps_inner(spark):
    df = spark.createDataFrame([("\t Omar  El　",), ("   ",), (None,), ("\u001cX ",)], "s string")
    assert col_values(df.select(strip_ws("s").alias("s")), "s") == ["Omar  El", "", None, "X"]


def test_decimal_parsing_is_strict(spark):
    raw = ["12.5", "1e1", "12,5", "1d", "NaN", "inf", "-3", ".5", "12.", "14.5.1", "", "1e400", None]
    df = spark.createDataFrame([(v,) for v in raw], "s string")
    got = col_values(df.select(parse_decimal("s").alias("v")), "v")
    assert got == [12.5, 10.0, None, None, None, None, -3.0, 0.5, 12.0, None, None, None, None]


def test_value_maps_are_exact(spark):
    df = spark.createDataFrame([("Reçu", "seize"), ("RECALE", "dix-sept"), ("recalé", "nr")], "status string, age string")
    out = cleaning.map_values(df, {"status": rules.STATUS_MAP, "age": rules.AGE_WORDS_MAP}).collect()
    assert [tuple(r) for r in out] == [("Admis", "16"), ("RECALE", "17"), ("Recalé", "nr")]


def test_out_of_range_values_become_null(spark):
    df = spark.createDataFrame([(13.0,), (14.0,), (19.0,), (20.0,), (16.5,)], "age double")
    assert col_values(cleaning.null_out_of_range(df, {"age": (14.0, 19.0)}), "age") == [None, 14.0, 19.0, None, 16.5]


def test_mixed_dates_day_first(spark):
    raw = ["2023-09-01", "01/09/2023", "1 September 2023", "31/02/2023", "09-05-2023", "09-21-2023",
           "01/09/23", "2023/09/01", "15 septembre 2023", "001/09/2023", "2023-09-31"]
    df = spark.createDataFrame([(v,) for v in raw], "s string")
    got = col_values(df.select(parse_mixed_date("s").alias("d")), "d")
    d = dt.date
    assert got == [d(2023, 9, 1), d(2023, 9, 1), d(2023, 9, 1), None, d(2023, 5, 9), d(2023, 9, 21),
                   None, None, None, None, None]


def test_gender_from_first_name_overwrites_or_fills(spark):
    df = spark.createDataFrame([("Sara X", "M"), ("  ", "F"), (None, "M"), ("aïcha B", None), ("OMAR\tB", None)],
                               "full_name string, gender string")
    over = cleaning.label_by_first_token(df, "full_name", "gender", rules.FIRST_NAME_GENDER, overwrite=True)
    fill = cleaning.label_by_first_token(df, "full_name", "gender", rules.FIRST_NAME_GENDER, overwrite=False)
    assert col_values(over, "gender") == ["F", "F", "M", None, "M"]
    assert col_values(fill, "gender") == ["M", "F", "M", None, "M"]


def test_mode_fill_takes_smallest_on_tie(spark):
    df = spark.createDataFrame([("Oui",), ("Non",), (None,)], "s string")
    assert col_values(imputation.impute_mode(df, ["s"]), "s") == ["Oui", "Non", "Non"]


def test_group_median_fill_and_untouched_groups(spark):
    df = spark.createDataFrame(
        [("a", 16.0), ("a", 17.0), ("a", None), ("b", None), ("b", None), (None, None), (None, 3.0)],
        "g string, v double")
    out = imputation.impute_group_median(df, {"v": "g"})
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("a", 16.0), ("a", 17.0), ("a", 16.5), ("b", None), ("b", None), (None, None), (None, 3.0)], key=str)


def test_row_mean_recompute_and_fill(spark):
    df = spark.createDataFrame([(10.0, 10.0, 10.0, 10.0, 10.0, 15.0), (10.0, None, 10.0, 10.0, 10.0, None)],
                               "a double, b double, c double, d double, e double, avg double")
    cols = ["a", "b", "c", "d", "e"]
    assert col_values(imputation.recompute_row_mean(df, "avg", cols), "avg") == [10.0, None]
    assert col_values(imputation.impute_row_mean(df, "avg", cols), "avg") == [15.0, None]


def test_round2_is_half_even_on_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.575,), (1.015,), (-0.125,), (None,)], "x double")
    assert col_values(df.select(round2("x").alias("r")), "r") == [0.12, 0.57, 1.01, -0.12, None]


def test_exact_mean_rounds_decimal_ties_to_even(spark):
    # 13.935 is an exact decimal tie: the double arithmetic would round it down
    df = spark.createDataFrame([("g", 13.93), ("g", 13.94), ("h", 1.0), ("h", 2.0), ("h", 2.0), ("z", None)],
                               "k string, v double")
    out = {r["k"]: r["m"] for r in kpis.group_means(df, "k", [("v", "m")]).collect()}
    assert out == {"g": 13.94, "h": 1.67, "z": None}
    neg = spark.createDataFrame([(-0.125,)], "v double").agg(
        half_even_ratio(F.sum(F.col("v").cast("decimal(18,6)")), F.count("v")).alias("m")).first()["m"]
    assert neg == -0.12


def test_pass_rate_drops_null_group_and_gives_zero(spark):
    df = spark.createDataFrame([("A", "Admis"), ("A", None), ("B", "Recalé"), (None, "Admis")], "region string, status string")
    out = {r["region"]: tuple(r)[1:] for r in gold.kpi_rate(df, "region").collect()}
    assert out == {"A": (1, 1, 100.0), "B": (1, 0, 0.0)}
    all_rows = kpis.success_rate(df, ["region"], F.col("status") == "Admis").collect()
    assert {r["value"]: r["taux_reussite_pct"] for r in all_rows} == {"A": 50.0, "B": 0.0}


def test_outcomes_keep_zero_rows_and_share_keeps_observed(spark):
    df = spark.createDataFrame([("Admis",), ("Ajourné",), (None,), ("Admis",)], "status string")
    glob = {r["status"]: (r["nombre_eleves"], r["taux_pct"]) for r in gold.kpi_global(df).collect()}
    assert glob == {"Admis": (2, 50.0), "Ajourné": (1, 25.0), "Recalé": (0, 0.0)}
    share = {r["status"]: r["nombre_eleves"] for r in gold.status_share(df).collect()}
    assert share == {"Admis": 2, "Ajourné": 1, None: 1}


def test_date_census_classes(spark):
    df = spark.createDataFrame([("2023/09/01",), ("01-09-2023",), (None,), (" 2023-09-04",), ("4 September 2023",)], "d string")
    out = {r["format_class"]: r["n"] for r in profiling.date_format_census(df, "d").collect()}
    assert out == {"YYYY-MM-DD": 1, "DD/MM/YYYY": 1, "DD Month YYYY": 1, "Autre / Inconnu": 2}


def test_describe_and_skewness(spark):
    df = spark.createDataFrame([("1",), ("2",), ("4",), ("10",), ("x",), (None,)], "v string")
    d = profiling.describe_numeric(df, ["v"]).first()
    assert (d["n"], d["p25"], d["p50"], d["p75"], d["null_count"]) == (4, 1.75, 3.0, 5.5, 2)
    num = df.select(parse_decimal("v").alias("v"))
    s = profiling.skewness_advice(num, ["v"]).first()
    assert s["skewness"] == pytest.approx(1.469335, abs=1e-6) and s["advice"] == "MEDIAN"
    const = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "v double")
    assert profiling.skewness_advice(const, ["v"]).first()["skewness"] == 0.0


def test_correlation_pairwise_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 7.0), (2.0, 3.0, 7.0), (3.0, 2.0, 7.0), (None, 9.0, 7.0)], "x double, y double, k double")
    out = {(r["x"], r["y"]): r["r"] for r in stats.correlation(df, [("x", "y"), ("x", "k")]).collect()}
    assert out == {("x", "y"): 0.5, ("x", "k"): None}


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (20.0,), (None,)], "v double")
    rows = stats.histogram(df, ["v"], bins=20).orderBy("bin").collect()
    assert len(rows) == 20 and rows[0]["n"] == 1 and rows[-1]["n"] == 1 and sum(r["n"] for r in rows) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert stats.histogram(empty, ["v"]).count() == 0


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0.9, True), (0.5, True), (0.5, False), (0.1, False)], "s double, pos boolean")
    r = stats.ranking_auc(df, "s", F.col("pos")).first()
    # pairs: (0.9>0.5), (0.9>0.1), (0.5=0.5 tie), (0.5>0.1) -> 3.5 / 4
    assert (r["n_pos"], r["n_neg"], r["auc"]) == (2, 2, 0.875)


def test_keep_first_uses_arrival_order_not_physical_order(spark):
    ts = dt.datetime(2023, 9, 1)
    rows = [("STU1", "late copy", "b.csv", 2, ts + dt.timedelta(days=3)),
            ("STU1", "first", "a.csv", 9, ts),
            ("STU1 ", "spaced id", "a.csv", 3, ts),
            (None, "n1", "c.csv", 2, ts), (None, "n2", "c.csv", 3, ts)]
    df = spark.createDataFrame(rows, "student_id string, full_name string, src_file string, src_line long, landed_at timestamp")
    out = {r["student_id"]: r["full_name"] for r in students.keep_first_by_key(df).collect()}
    assert out == {"STU1": "first", "STU1 ": "spaced id", None: "n1"}


def test_schools_promotion_fails_on_bad_number(spark):
    cols = rules.SCHOOL_COLUMNS
    good = dict(zip(cols, ["SCH1", "Lycée A", "Public", "Urbain", "P", "R", "300", None, "5.5", "Oui", "1990"]))
    df = spark.createDataFrame([tuple(good[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    assert students.silver_schools(df).first()["capacity"] == 300
    bad = spark.createDataFrame([tuple({**good, "capacity": "3OO"}[c] for c in cols)], ", ".join(f"{c} string" for c in cols))
    with pytest.raises(Exception, match="capacity"):
        students.silver_schools(bad).collect()


def test_distinct_values_keep_null_and_preview_follows_order(spark):
    df = spark.createDataFrame([("b", 2), ("a", 1), (None, 3), ("a", 4)], "k string, pos int")
    assert sorted(col_values(kpis.distinct_values(df, "k"), "k"), key=str) == sorted(["a", "b", None], key=str)
    assert col_values(kpis.preview(df, 2, ["pos"]), "k") == ["a", "b"]


def test_first_rows_of_rare_copies_sort_only_after_the_shuffle(spark, monkeypatch):
    rows = [(None, 3), (None, 1), ("often", 2), ("often", 1), ("often", 5), ("once", 4)]
    df = spark.createDataFrame(rows, "k string, at int")
    rare = cleaning.keep_first_by_key(df, ["k"], ["at"], few=True)
    _, shuffle, below = rare._jdf.queryExecution().sparkPlan().toString().partition("Exchange")
    assert shuffle and "WindowGroupLimit" not in below and "Sort" not in below
    monkeypatch.setattr(cleaning, "_MANY_ROWS", 1)  # null and "often" now count as frequent
    often = cleaning.keep_first_by_key(df, ["k"], ["at"], few=True)
    for first in (rare, often):
        assert {tuple(r) for r in first.collect()} == {(None, 1), ("often", 1), ("once", 4)} and first.count() == 3
    assert "Union" in often._jdf.queryExecution().optimizedPlan().toString()


def test_rows_of_single_keys_are_not_shuffled(spark):
    df = spark.range(3000).selectExpr("if(id < 2900, id, 7) as k", "id as at", "repeat(cast(id as string), 9) as text")
    first = cleaning.keep_first_by_key(df, ["k"], ["at"], few=True)
    assert sorted(r["at"] for r in first.collect()) == [*range(2900)]
    plan = first._jdf.queryExecution().optimizedPlan()
    shuffled = [node for node in _nodes(spark, plan) if node.nodeName() == "RepartitionByExpression" and "text" in node.output().mkString()]
    counted = [spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows(spark._jsparkSession, node).count() for node in shuffled]
    assert counted and max(counted) < 200


def _nodes(spark, plan):
    children = plan.children()
    return [plan, *[node for i in range(children.size()) for node in _nodes(spark, children.apply(i))]]
