"""Reading the landed tables and writing layer tables as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carnet.rules import TABLE_KEYS
from carnet.sources.csv import read_csv_typed


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir`` (``{source_dir}/{name}.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def students_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "students_raw")


def schools_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "schools_raw")


def regions_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "regions_raw")


def require_columns(df: DataFrame, table_name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Fail with an error naming the column when a required column is missing."""
    required = columns if columns is not None else (TABLE_KEYS[table_name],)
    for c in required:
        if c not in df.columns:
            raise ValueError(f"table {table_name} lacks required column {c!r}")
    return df


def read_typed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A layer table under its declared column names, order and types.

    CSV is read as ``write_csv`` wrote it and fails on a value that does not fit;
    other formats are cast to the schema by name.
    """
    if fmt == "csv":
        return read_csv_typed(spark, path, schema)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
