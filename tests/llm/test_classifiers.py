"""Trained classifiers against labels they never saw."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import language, text_quality, toxicity


def test_toxicity_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = toxicity.labels_table(spark, folder)
    rows = toxicity.run_score_toxicity(spark, folder).join(labels, "doc_id").where("held_out and toxic is not null")
    count = {(r.toxic, r.predicted): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert count[1, 1] / (count[1, 1] + count.get((1, 0), 0)) > 0.85
    assert count[0, 0] / (count[0, 0] + count.get((0, 1), 0)) > 0.97
    none = labels.limit(0)
    assert toxicity.score_toxicity(odd_docs, none).where("score = 0 and predicted = 0").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, none).count() == 0


def test_features_of_odd_texts():
    lexicon = toxicity.Lexicon({"idiot ": 5.0})
    assert toxicity.describe(None, lexicon) == toxicity.describe("?!", lexicon) == [0.0] * 12
    near, far = (toxicity.describe(t, lexicon) for t in ("you idiot", "an idiot"))
    assert near[8] > far[8] == 0.0


def test_language_on_held_out_documents(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = language.run_identify_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = {r.doc_id: r for r in language.identify_languages(odd_docs).collect()}
    assert {odd[i].lang_pred for i in (0, 1, 2, 10)} == {"und"} and odd[4].lang_pred == "en"
    assert language.identify_languages(no_docs).count() == 0


def test_superscripts_and_fractions_are_no_letters():
    assert not language.has_letter("½ ² 5 ①") and language.has_letter("5 µ")


def test_codewords_differ():
    for n in (1, 2, 4, 6, 40):
        code = language.codewords(n)
        assert len({tuple(row) for row in code}) == n == len(code)


def test_quality_on_held_out_labels(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = text_quality.run_score_quality(spark, folder).join(labels, "doc_id").where("held_out and quality is not null")
    count = {(r.quality, r.predicted): r["count"] for r in rows.groupBy("quality", "predicted").count().collect()}
    assert count[1, 1] / (count[1, 1] + count.get((1, 0), 0)) > 0.98
    assert count[0, 0] / (count[0, 0] + count.get((0, 1), 0)) > 0.9
    none = labels.limit(0)
    assert text_quality.score_quality(odd_docs, none).where("score = 0.5 and held_out is not null").count() == odd_docs.count()
    assert text_quality.score_quality(no_docs, none).count() == 0


def test_stretches_of_a_long_text_give_the_same_features(monkeypatch):
    text = "Größe 한국 ab ab ab " * 40
    whole, score = text_quality.features(text), text_quality.score_text(text, np.arange(2 * text_quality.BUCKETS + 1, dtype=np.float32) / 1e6)
    monkeypatch.setattr(text_quality, "STRETCH", 7)
    parts = text_quality.features(text)
    assert (whole[0] == parts[0]).all() and np.allclose(whole[1], parts[1]) and whole[1].sum() == pytest.approx(1)
    table = np.arange(2 * text_quality.BUCKETS + 1, dtype=np.float32) / 1e6
    assert text_quality.score_text(text, table) == pytest.approx(score)
