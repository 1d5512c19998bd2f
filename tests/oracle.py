"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("students_raw", "schools_raw", "regions_raw")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalise(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Collect with timestamps as UTC wall time, whatever the session zone."""
    from pyspark.sql import functions as F
    from pyspark.sql.types import TimestampType

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.date_format(F.to_utc_timestamp(F.col(f.name), df.sparkSession.conf.get("spark.sql.session.timeZone")),
                                      "yyyy-MM-dd'T'HH:mm:ss").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = [tuple(r) for r in df.select(*cols).collect()]
    return df.columns, rows


def diff(spark_df, source_dir: str, sql: str, digits: int = 10) -> str | None:
    """None when equal as multisets of rows (floats to ``digits`` significant digits), else a message."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(source_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalise(s_rows, digits), normalise(d_rows, digits)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_s = [r for r in a if r not in sb][:5]
    only_d = [r for r in b if r not in sa][:5]
    return f"rows differ: spark {len(a)} vs duckdb {len(b)}; only spark {only_s}; only duckdb {only_d}"
