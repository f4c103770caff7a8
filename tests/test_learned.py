import os

import pytest
from pyspark.ml.linalg import DenseMatrix

from trendlens.plans import learned as L
from trendlens.sources.tables import Tables


def test_learned_sentiment_beats_chance_and_covers_distinct_comments(spark, data_root, scratch):
    t = Tables(spark, f"{data_root}/sf0.1")
    trained = L.train(t.labelled, "sentiment")
    assert trained.accuracy >= 0.70
    L.save(trained, f"{scratch}/model")
    assert os.path.isdir(f"{scratch}/model") and os.path.isdir(f"{scratch}/model_metrics")
    small = Tables(spark, f"{data_root}/sf0.01").comments
    out = L.predict(trained, small)
    distinct = small.where("text_display is not null").select("video_id", "author_display_name", "published_at", "text_display").distinct()
    assert out.count() == distinct.count()
    assert {r.sentiment for r in out.select("sentiment").distinct().collect()} <= set(L.SENTIMENT_LABELS)


def test_learned_emotion_reaches_held_out_accuracy(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    trained = L.train(t.labelled, "emotion")
    assert trained.accuracy >= 0.55


@pytest.mark.parametrize("texts", [["good day", "bad night"], ["good day", "good day"], ["good day"]])
def test_emotion_model_weighs_only_words_that_vary(spark, texts):
    rows = [(5 * i + 1, t, "en", "Positive", ["Joy", "Anger"][i]) for i, t in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "sample_id bigint, text string, lang string, sentiment string, emotion string")
    trained = L.train(labelled, "emotion")
    weights = trained.model.stages[-1].coefficientMatrix
    if len(set(texts)) > 1:
        assert isinstance(weights, DenseMatrix) and weights.numCols == 8
    schema = "video_id string, author_display_name string, published_at timestamp, text_display string"
    got = L.predict(trained, spark.createDataFrame([("v", "a", None, "good day"), ("v", "a", None, "unknown")], schema)).collect()
    assert {r.text_display: r.emotion for r in got}["good day"] == "Joy" or texts == ["good day", "good day"]
    assert all(r.emotion in L.EMOTION_LABELS for r in got) and len(got) == 2
