"""The pipeline's stages keep clean documents and take effect."""

import corpus_pipeline
from carnet.llm.bpe import decode


def test_stages_take_effect(spark, data_dir, tokenizer_dir, tmp_path):
    tables = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id < 60").select("doc_id", "text", "lang", "source", "n_chars")
    leak = spark.read.parquet(f"{tables}/benchmark.parquet").first().text
    sample = docs.first().text
    # invented rows: no letters, no text, a copy, a leak, personal data
    odd = [(900, "12 !!"), (901, None), (902, sample), (903, f"Intro words. {leak} End."), (904, "Write to the office of the station at a@b.co and the"), (904, "Write to the office of the station at a@b.co and the")]
    rows = spark.createDataFrame([(i, t, None, "x", len(t or "")) for i, t in odd], docs.schema)
    docs.unionByName(rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    texts = {r.doc_id: r.decoded_text for r in decode(result, f"{tokenizer_dir}/byte_bpe_50k.json").collect()}
    assert result.count() == len(texts) and texts[904] == "Write to the office of the station at <email> and the"
    assert not {900, 901, 902, 903} & texts.keys() and len(texts) > 40


def test_clean_documents_with_null_or_repeated_ids_stay(spark):
    texts = ["The harbour was quiet before the first boats came in", "Seven engineers measured the old bridge twice last week",
             "Bread needs time, warmth and a little patience to rise", "Nobody had told the orchestra about the second concert"]
    rows = [(None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (9, texts[3]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=lambda r: r[1]) == sorted(rows[:4], key=lambda r: r[1])


def test_leaks_are_dropped_row_by_row(spark, tmp_path):
    """Documents that share an id with a leak stay; a leak without id goes. The columns clash with names used inside."""
    item = "Which sea is the deepest of all"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"Quiz: {item}?", 1, "a"), (1, "A clean text about boats", 2, "b"), (None, item, 3, "c"), (None, "Another clean text", 4, "d"), (2, None, 5, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row long, _lang_pred string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and sorted(r._row for r in kept.collect()) == [2, 4, 5]
    alike = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert alike.columns == docs.columns and alike.count() == 5


def test_an_empty_corpus_passes_every_stage(spark, data_dir, tmp_path):
    for name in ("documents", "benchmark"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
