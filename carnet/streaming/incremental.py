"""Incremental, resumable merge of landed files into a bronze table with one row per student id.

Each landing day is committed first, oldest day first: its new files and their rows. A commit counts only once
its ``_COMMITTED`` marker exists, which is written last, so each day commits entirely or not at all, and what a
stop left behind is never read. The days of a backlog are written together, so that their number hardly matters. A file that lands late, for a day that was merged long ago, gets a further
commit of that day.

The table itself lies in buckets by a hash of the id. Once the days are committed, each bucket that they touch is
written anew with the earliest row per id; the others stay as they are. A list of the buckets' folders, completed by a
marker like a commit, makes up one state of the table. So first arrival wins in whatever order files turn up, no
day is read twice, and a reader of one state is not disturbed by the next.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet import rules
from carnet.functions import utc_day
from carnet.operators.cleaning import keep_first_by_key

MARKER = "_COMMITTED"
COLUMNS = [*rules.STUDENT_COLUMNS, *rules.LINEAGE_COLUMNS]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _finished(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and have their marker, by name."""
    fs, marked = _fs(spark, f"{pattern}/{MARKER}")
    return sorted(found.getPath().getParent().toString() for found in fs.globStatus(marked) or [])


def _finish(spark: SparkSession, folder: str) -> None:
    fs, marker = _fs(spark, f"{folder}/{MARKER}")
    fs.create(marker, True).close()


def _state(spark: SparkSession, target: str) -> str | None:
    """Folder of the table's newest state."""
    return (_finished(spark, f"{target}/states/*") or [None])[-1]


def _new_commits(spark: SparkSession, target: str) -> list[str]:
    """Folders of the commits that the table's newest state doesn't hold yet."""
    found, state = _finished(spark, f"{target}/commits/landing_day=*/*"), _state(spark, target)
    held = {r[0] for r in spark.read.parquet(f"{state}/commits").collect()} if state else set()  # one row a commit
    return [c for c in found if c.rsplit("/", 1)[-1] not in held]


def pending_files(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """(src_file, landed_at, landing_day) of the landed files that neither the table nor a commit holds."""
    landed, state = raw.select("src_file", "landed_at").distinct(), _state(spark, target)
    done = [f"{c}/files" for c in _new_commits(spark, target)] + ([f"{state}/files"] if state else [])
    if done:
        landed = landed.join(spark.read.parquet(*done), ["src_file", "landed_at"], "left_anti")
    return landed.withColumn("landing_day", utc_day("landed_at"))


def merge_day(spark: SparkSession, raw: DataFrame, target: str, day: dt.date) -> None:
    """Commit the files of one landing day that are not merged yet."""
    merge_days(spark, raw, target, [day])


def merge_days(spark: SparkSession, raw: DataFrame, target: str, days: Sequence[dt.date]) -> None:
    """Commit the files landed from the first to the last of ``days`` that are not merged yet: one write for all, one commit a day."""
    start, end = (dt.datetime.combine(d, dt.time(0), tzinfo=dt.timezone.utc) for d in (min(days), max(days) + dt.timedelta(days=1)))
    rows = raw.where((F.col("landed_at") >= F.lit(start)) & (F.col("landed_at") < F.lit(end)))
    name = uuid.uuid4().hex[:12]
    written = f"{target}/writing/{name}"
    pending_files(spark, rows, target).repartition("landing_day").write.partitionBy("landing_day").parquet(f"{written}/files")
    new = rows.join(spark.read.parquet(f"{written}/files").select("src_file", "landed_at"), ["src_file", "landed_at"], "left_semi")
    dated = new.select(*COLUMNS, utc_day("landed_at").alias("landing_day"))
    dated.hint("rebalance", F.col("landing_day")).write.partitionBy("landing_day").parquet(f"{written}/rows")
    fs, path = _fs(spark, written)
    for day in sorted(days):
        folder = f"{target}/commits/landing_day={day.isoformat()}/{name}"
        fs.mkdirs(_fs(spark, folder)[1])
        for part in ("files", "rows"):
            if not fs.rename(_fs(spark, f"{written}/{part}/landing_day={day.isoformat()}")[1], _fs(spark, f"{folder}/{part}")[1]):
                raise OSError(f"could not move the {part} of {day} to {folder}")
        _finish(spark, folder)
    fs.delete(path, True)


def compact(spark: SparkSession, target: str, buckets: int = 32) -> None:
    """Bring the commits since the table's last state into its buckets.

    The number of ``buckets`` is set by the first state. One task writes each, so choose it for about a gigabyte a bucket.
    """
    commits, state = _new_commits(spark, target), _state(spark, target)
    if not commits:
        return
    places = {r["bucket"]: r["folder"] for r in spark.read.parquet(f"{state}/buckets").collect()} if state else dict.fromkeys(range(buckets))
    bucket = F.pmod(F.xxhash64("student_id"), F.lit(len(places))).cast("int")
    rows = spark.read.parquet(*[f"{c}/rows" for c in commits]).select(*COLUMNS)
    touched = [r[0] for r in rows.select(bucket).distinct().collect()]
    if held := [places[b] for b in touched if places[b]]:
        rows = rows.unionByName(spark.read.parquet(*held))
    number = int(state.rsplit("/", 1)[-1].split("-")[0]) + 1 if state else 0
    folder = f"{target}/states/{number:08d}-{uuid.uuid4().hex[:12]}"
    dealt = rows.withColumn("bucket", bucket).repartition(len(places), "bucket")
    keep_first_by_key(dealt, ["bucket", "student_id"], list(rules.ARRIVAL_ORDER)).write.partitionBy("bucket").parquet(f"{folder}/rows")

    places |= {b: f"{folder}/rows/bucket={b}" for b in touched}
    spark.createDataFrame(sorted(places.items()), "bucket int, folder string").coalesce(1).write.parquet(f"{folder}/buckets")
    before = [f"{state}/{{}}"] if state else []
    names = spark.createDataFrame([(c.rsplit("/", 1)[-1],) for c in commits], "commit string")
    files = spark.read.parquet(*[f"{c}/files" for c in commits])
    for name, new in (("commits", names), ("files", files)):
        old = [spark.read.parquet(p.format(name)) for p in before]
        (new.unionByName(old[0]) if old else new).coalesce(1).write.parquet(f"{folder}/{name}")  # names only
    _finish(spark, folder)


def merged_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The merged table in its newest state, one row per student id; None before the first."""
    if not (state := _state(spark, target)):
        return None
    return spark.read.parquet(*_folders(spark, state)).select(*COLUMNS)


def _folders(spark: SparkSession, state: str) -> list[str]:
    return [r["folder"] for r in spark.read.parquet(f"{state}/buckets").where("folder is not null").collect()]


def publish_merged(spark: SparkSession, target: str, database: str, name: str) -> None:
    """Let the view ``database.name`` show the newest state, so that any reader of the catalog can open it."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    columns = ", ".join(f"`{c}`" for c in COLUMNS)
    parts = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in _folders(spark, _state(spark, target)))
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {parts}")


def incremental_merge(spark: SparkSession, raw: DataFrame, target: str, stop_after: int | None = None, buckets: int = 32,
                      days_at_once: int = 100) -> DataFrame:
    """Merge every landed file not yet in ``target``, oldest landing day first; returns the merged table.

    ``stop_after`` merges at most that many days in this call (to spread the work
    or to exercise a restart). ``days_at_once`` are written together: as many have to be written again after a stop.
    """
    target = target.rstrip("/")
    days = pending_files(spark, raw, target).select("landing_day").distinct().orderBy("landing_day").limit(stop_after or 1_000_000)
    pending = [day for day, in days.collect()]
    for first in range(0, len(pending), days_at_once):
        merge_days(spark, raw, target, pending[first:first + days_at_once])
    compact(spark, target, buckets)
    merged = merged_table(spark, target)
    return raw.select(*COLUMNS).where(F.lit(False)) if merged is None else merged
