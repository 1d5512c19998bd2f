"""Language prediction on held-out documents, on unseen words, and on texts without letters."""

import random

import pytest
from pyspark.sql import functions as F

from carnet.llm import language


@pytest.fixture(scope="module")
def docs(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="module")
def model(docs):
    return language.fit(docs.where("doc_id % 4 != 2"))


def test_held_out_accuracy(docs, model):
    judged = language.identify(docs.where("doc_id % 4 = 2"), model).where("lang is not null").toPandas()
    assert (judged.lang_pred == judged.lang).mean() >= 0.97 and judged.score.between(0, 1).all()


def test_unseen_words_fall_back_to_shorter_pieces(docs, model):
    spared = language.LanguageModel(model.languages, {}, {g: v for g, v in model.grams.items() if len(g) < 4}, model.evidence)
    judged = language.identify(docs.where("doc_id % 4 = 2"), spared).where("lang is not null and n_chars > 100").toPandas()
    assert (judged.lang_pred == judged.lang).mean() >= 0.9


def test_odd_texts(spark, docs, model):
    rows = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 34 !? ½ x² Ⅷ".replace("x", ""), 5), (4, "字 и", 5), (5, "the of and " * 50_000, 5)], "doc_id long, text string, score int")
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify(rows, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] in model.languages and got[5][0] == "en"
    untaught = language.fit(docs.where(F.lit(False)))
    assert {r.lang_pred for r in language.identify(rows, untaught).collect()} == {"und"}
    assert language.identify(rows.limit(0), model).count() == 0


def test_rare_languages_and_those_without_spaces_are_learnt(spark, docs):
    """Two invented languages: one has few documents, the other writes whole clauses without spaces."""
    rng = random.Random(3)
    clause = lambda letters, n: "".join(rng.choices(letters, k=n))
    rows = [(10_000 + i, " ".join(clause("bwxq", 5) for _ in range(30)), "rare") for i in range(20)]
    rows += [(20_000 + i, "。".join(clause("甲乙丙丁戊己庚辛壬癸", 12) for _ in range(20)), "joined") for i in range(200)]
    labelled = docs.select("doc_id", "text", "lang").unionByName(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    model = language.fit(labelled.where("doc_id % 4 != 2"), sample=400)
    judged = language.identify(labelled.where("doc_id % 4 = 2 and doc_id >= 10000"), model).collect()
    assert len(judged) == 55 and all(r.lang_pred == r.lang for r in judged)
