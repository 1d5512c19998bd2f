"""One function of (spark, tables folder) for each operator, over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carnet.llm import (
    bpe, chat, cross_polytope, decontamination, html_text, language, lexical_search, merkle, personal_data, shards, simhash,
    spherical_caps, token_counts,
)
from carnet.llm.vocabulary import tokenizer_path
from carnet.session import scratch_dir
from carnet.sources.tables import read_table


def count_document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, to plan training budgets and find texts over the context length."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    counted = token_counts.token_counts(docs, tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def encode_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to prove a lossless encoding."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    coded = bpe.round_trip_digests(docs, tokenizer_path("byte_bpe_50k.json"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Forty shards of equal row counts, ordered so that language, source and size each prune files."""
    docs = read_table(spark, tables, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "lang", "source")
    placed = shards.hilbert_shards(docs, ["lang", "source", "size"], shards=40, tie="doc_id")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in three bits at most."""
    groups = simhash.near_duplicates(read_table(spark, tables, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors of the same label whose cosine is at least 0.93, with each vector's number of links."""
    return spherical_caps.embedding_duplicates(read_table(spark, tables, "embeddings"))


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of each document, learnt from the labels of three quarters of them; held_out marks the others."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = language.fit(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def format_chats(conversations: DataFrame) -> DataFrame:
    """Digests, read back from the formatted conversations, that prove nothing was lost or trained on twice."""
    return chat.read_back(chat.format_conversations(chat.threads(conversations))).withColumnRenamed("tree", "conv_id")


def extract_page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of each page, without menus, adverts, comments and markup."""
    pages = read_table(spark, tables, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the words they share."""
    return decontamination.contaminated(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data and secrets in each document: counts by kind and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return personal_data.find_personal_data(docs, personal_data.fit(docs)).drop("text")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return cross_polytope.nearest_neighbours(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)


def prove_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Proofs of all documents against one root, checked with a fifth of them changed: these must fail.

    The change puts the text in lower case (A-Z), so a changed document without capitals still holds.
    """
    docs, folder = read_table(spark, tables, "documents"), scratch_dir(spark, "manifest")
    digest = lambda text: merkle.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    capitals = "".join(map(chr, range(65, 91)))
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(changed, digest(F.translate("text", capitals, capitals.lower()))).alias("changed_leaf"))
    merkle.write_manifest(leaves, folder, group="source", order="doc_id", digest="leaf")
    proofs = merkle.read_proofs(spark, folder)
    siblings = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        merkle.folded(F.coalesce("row.changed_leaf", "leaf"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def search_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their words."""
    return lexical_search.search(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
