"""From raw documents to token ids: the stages that clean a corpus for training, in order.

Each stage takes (spark, docs, tables folder) and returns the documents that it keeps; the
last returns their token ids. ``run`` writes each stage's result as Parquet under the folder in
spark.checkpoint.dir and reads it again, so that a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm import bpe, decontamination, language, personal_data, simhash
from carnet.llm.batches import free_name
from carnet.llm.vocabulary import tokenizer_path
from carnet.session import scratch_dir
from carnet.sources.tables import read_table


def keep_identified(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told; null texts and those without letters go."""
    found, score = free_name(docs, "_lang_pred"), free_name(docs, "_score")
    judged = language.identify(docs, language.fit(docs), lang_pred=found, score=score)
    return judged.where(F.col(found) != language.UNDETERMINED).select(*docs.columns)


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` written with a row number, and its column: ids may be null or repeated, and a number must not change when a task is repeated."""
    row, path = free_name(docs, "_row"), f"{scratch_dir(spark, 'numbered')}/documents"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path), row


def _without(numbered: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """``numbered`` without the rows in ``dropped``, whose numbers are written first: the join then sees how few they are."""
    spark, path = numbered.sparkSession, f"{scratch_dir(numbered.sparkSession, 'dropped')}/rows"
    dropped.toDF(row).write.parquet(path)
    return numbered.join(spark.read.parquet(path), row, "left_anti").drop(row)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of smallest id of each group whose fingerprints differ in three bits at most."""
    numbered, row = _numbered(spark, docs)
    groups = simhash.near_duplicates(numbered, doc_id=row).select(F.col("doc_id").alias("row"), "component_id")
    named = numbered.select(F.col(row).alias("row"), "doc_id").join(groups, "row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    others = named.join(named.groupBy("component_id").agg(first), "component_id").where(F.col("row") != F.col("first.row"))
    return _without(numbered, row, others.select("row"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    numbered, row = _numbered(spark, docs)
    leaks = decontamination.contaminated(numbered, read_table(spark, tables, "benchmark"), doc_id=row)
    return _without(numbered, row, leaks.select("doc_id").distinct())


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, personal data and secrets in their texts replaced by their kind."""
    redacted = personal_data.redact(docs, personal_data.fit(docs))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, token_ids and n_tokens of each document."""
    return bpe.encode(docs.select("doc_id", "text"), tokenizer_path("byte_bpe_50k.json")).select("doc_id", "token_ids", "n_tokens")


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs, folder = read_table(spark, tables, "documents"), scratch_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
