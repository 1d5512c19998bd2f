"""Jobs that trace students and rates through time: versions of a record, rejected values, past regional rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import round2, utc_day
from carnet.plans import gold, students
from carnet.sources.tables import regions_raw, schools_raw, students_raw

REJECTING_STEPS = ("null_sentinels", "coerce_numeric", "null_out_of_range", "standardize_dates")
CHECKED_COLUMNS = (*rules.NUMERIC_STUDENT_COLUMNS, "enrollment_date")

STUDENT_VERSIONS_SQL = f"""
WITH landed AS (
    SELECT *, row({", ".join(rules.STUDENT_COLUMNS)}) AS record FROM students_raw WHERE student_id IS NOT NULL
), compared AS (
    SELECT *, lag(record) OVER arrival AS previous, row_number() OVER arrival AS place FROM landed
    WINDOW arrival AS (PARTITION BY student_id ORDER BY landed_at, src_file, src_line)
)
SELECT student_id, row_number() OVER arrival AS version, landed_at AS valid_from, lead(landed_at) OVER arrival AS valid_to,
       {", ".join(rules.STUDENT_COLUMNS[1:])}, src_file, src_line
FROM compared WHERE place = 1 OR record IS DISTINCT FROM previous
WINDOW arrival AS (PARTITION BY student_id ORDER BY landed_at, src_file, src_line)
"""


def student_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each student's record with the time it held, to trace corrections that silver leaves out.

    A row that equals the one before it starts no version; one that returns to earlier values does.
    Rows without an id have no history.
    """
    arrival = Window.partitionBy("student_id").orderBy(*rules.ARRIVAL_ORDER)
    record = F.struct(*rules.STUDENT_COLUMNS[1:])
    starts = (
        students_raw(spark, source_dir).where(F.col("student_id").isNotNull())
        .withColumn("previous", F.lag(record).over(arrival)).where(~record.eqNullSafe(F.col("previous")))
    )
    return starts.select(
        "student_id", F.row_number().over(arrival).cast("long").alias("version"), F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(arrival).alias("valid_to"), *rules.STUDENT_COLUMNS[1:], "src_file", "src_line")


def rejected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each value that cleaning turned into null, as it landed, with the step, file and line, for its sender to correct."""
    first = students.keep_first_by_key(students_raw(spark, source_dir).select(*rules.STUDENT_COLUMNS, *rules.LINEAGE_COLUMNS))
    df = students.map_values(students.strip_strings(first.withColumn("landed", F.struct(*CHECKED_COLUMNS))))
    for name in REJECTING_STEPS:
        df = dict(students.STEPS)[name](df.withColumns({f"{c} before {name}": F.col(c).isNotNull() for c in CHECKED_COLUMNS}))

    def rejecting_step(column: str):
        held = [F.col(f"{column} before {name}") for name in REJECTING_STEPS] + [F.col(column).isNotNull()]
        return F.coalesce(*[F.when(had & ~has, name) for name, had, has in zip(REJECTING_STEPS, held, held[1:])])

    checked = F.array(*[
        F.struct(F.lit(c).alias("column_name"), rejecting_step(c).alias("step"), F.col(f"landed.{c}").alias("value")) for c in CHECKED_COLUMNS
    ])
    rejected = df.select("src_file", "src_line", "student_id", "school_id", F.inline(F.filter(checked, lambda x: x["step"].isNotNull())))
    return rejected.select("src_file", "src_line", "column_name", "student_id", "school_id", "step", "value")


def kpi_region_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The regional pass rates as of each day from the first landing to the last.

    A student's first row stays the first however much lands later, so one pass over the
    final table gives each day's additions, and their running sums give every past table.
    """
    raw = students_raw(spark, source_dir)
    last_day = raw.agg(F.max(utc_day("landed_at"))).first()[0]
    master = gold.master_table(
        students.silver_students(raw, columns=("school_id", "status")),
        students.silver_schools(schools_raw(spark, source_dir)), students.silver_regions(regions_raw(spark, source_dir)))
    added = master.where(F.col("region").isNotNull()).groupBy("region", utc_day("landed_at").alias("day")).agg(
        F.count("status").alias("n"), F.count_if(gold.passed()).alias("passes"))
    so_far = Window.partitionBy("region").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(so_far), 1), F.lit(last_day).cast("date"))
    tables = added.select("region", "day", until.alias("until"), F.sum("n").over(so_far).alias("total_eleves"), F.sum("passes").over(so_far).alias("admis"))
    rate = F.when(F.col("total_eleves") > 0, round2(F.col("admis") / F.col("total_eleves") * 100))
    return tables.select(
        F.explode(F.sequence("day", "until")).alias("refresh_day"), "region", "total_eleves", "admis", rate.alias("taux_reussite_pct"))
