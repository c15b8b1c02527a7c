"""Held-out accuracy, and n-gram counts against a direct count."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from salesmart.llm import language_id
from salesmart.llm.language_id import gram_counts, language_of, languages_job, learn_languages


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = languages_job(spark, sf001).join(truth, "doc_id")
    right, rows, low, high = found.where("held_out").agg(
        F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")
    ).first()
    assert rows > 100 and right / rows > 0.97
    assert 0 <= low and high <= 1


def test_pieces_of_a_long_text_count_like_the_whole(monkeypatch):
    text = "Ein paar Wörter, ñandú und mehr. " * 20
    whole = gram_counts(text)
    assert whole.sum() == 3 * len(text) - 3
    for size in (3, 7, 64):
        monkeypatch.setattr(language_id, "_PIECE", size)
        assert (gram_counts(text) == whole).all()


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en"), (2, "der hund und die katze", "de"), (2, "der hund und die katze", "de"),
            (3, None, "de"), (4, "", None), (5, "123 !?", "en"), (None, "the dog", None), (6, "und " * 300_000, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, score string")
    model = learn_languages(docs)
    assert model.languages == ["de", "en"] and np.allclose(np.exp(model.weights).sum(axis=0), 1)
    found = Counter((r[0], r[1].lang) for r in docs.select("doc_id", language_of(spark, F.col("text"), model)).collect())
    assert found == Counter({(1, "en"): 1, (2, "de"): 2, (3, "und"): 1, (4, "und"): 1, (5, "und"): 1, (None, "en"): 1, (6, "de"): 1})
    nothing = learn_languages(docs.limit(0))
    assert nothing.languages == []
    assert {tuple(r[0]) for r in docs.select(language_of(spark, F.col("text"), nothing)).collect()} == {("und", 0.0)}
