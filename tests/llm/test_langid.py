"""Held-out accuracy of the language model, and what it does with texts that have no language."""

from __future__ import annotations

from pyspark.sql import functions as F

from rollfeat.llm import langid
from rollfeat.sources.tables import read_table


def test_held_out_accuracy(spark, mid_dir):
    langs = read_table(spark, mid_dir, "documents").select("doc_id", "lang")
    rows = langid.language_predictions_job(spark, mid_dir).join(langs, "doc_id").toPandas()
    held = rows[rows.held_out]
    assert len(rows) == langs.count() and 200 < len(held) < 500
    assert (held.lang_pred == held.lang).mean() >= 0.97
    accepted = held[held.accepted]
    assert len(accepted) >= 0.8 * len(held) and (accepted.lang_pred == accepted.lang).mean() >= 0.98
    assert rows.score.between(0, 1).all()


def test_texts_without_letters_and_clashing_columns(spark):
    """Made-up training texts in two alphabets."""
    docs = spark.createDataFrame([(i, "abc bca cab " * 5 if i % 2 else "xyz zyx yzx " * 5, "a" if i % 2 else "x") for i in range(40)]
                                 + [(50, None, "a"), (51, "", None), (52, "123 -", "x"), (53, "é", None)], "doc_id long, text string, lang string")
    model = langid.fit(docs)
    rows = {r.doc_id: r for r in langid.predict_language(docs.withColumn("score", F.lit("x")).withColumn("row", F.lit(1)), model).collect()}
    assert all(rows[i].lang_pred == "ax"[i % 2 == 0] for i in range(40))
    assert [(rows[i].lang_pred, rows[i].score) for i in (50, 51, 52)] == [("und", 0.0)] * 3
    assert rows[53].lang_pred in ("a", "x") and rows[53].row == 1


def test_copies_of_a_text_are_learnt_from_once(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(langid, "train", lambda texts, langs: learnt.extend(zip(langs, texts)))
    rows = [("the same text", "a")] * 3000 + [(f"text {i}", "a") for i in range(20)]
    langid.fit(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(learnt) == sorted({(lang, text) for text, lang in rows})


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert langid.predict_language(docs, langid.fit(docs)).collect() == []
