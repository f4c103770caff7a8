from pyspark.sql import functions as F

from trendlens.operators.lexicon import with_emotion, with_sentiment
from trendlens.operators.lexicon_models import Factory, emotion_model_factory, sentiment_model_factory
from trendlens.operators.scoring import scored, tokens_with_analyzer
from trendlens.operators.summarize import ExtractiveSummarizer
from trendlens.plans import comment_reports as cm
from trendlens.sources.tables import Tables


class Flaky:
    """A made-up model for the test: fails on any text containing 'boom'."""

    def __call__(self, texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("model failure")
        return [t.upper() for t in texts]


def test_failing_rows_are_isolated(spark):
    df = spark.createDataFrame([("ok one",), ("boom here",), (None,), ("fine",)], "t string")
    rows = df.select("t", scored(F.col("t"), Factory(Flaky())).alias("r")).collect()
    got = {r.t: (r.r.value, r.r.error) for r in rows}
    assert got["ok one"] == ("OK ONE", None)
    assert got["fine"] == ("FINE", None)
    assert got["boom here"][0] is None and "model failure" in got["boom here"][1]
    assert got[None] == (None, None)


def test_supplied_lexicon_models_match_native_labels(spark, sf001):
    t = Tables(spark, sf001)
    out = cm.score_with_models(
        t.comments, Factory(ExtractiveSummarizer()), sentiment_model_factory(t.sentiment_terms), emotion_model_factory(t.emotion_terms)
    )
    native = with_emotion(with_sentiment(t.comments, t.sentiment_terms), t.emotion_terms, total_col=None)
    short = "text_display is not null and size(split(trim(text_display), ' ')) < 400"
    a = sorted(map(tuple, out.where(short).select("video_id", "created_at", "text_display", "sentiment", "emotion").collect()), key=str)
    b = sorted(map(tuple, native.where(short).select("video_id", "created_at", "text_display", "sentiment", "emotion").collect()), key=str)
    assert a == b
    assert out.where("errors is not null").count() == 0
    assert out.where("text_display is null and (sentiment is not null or emotion is not null)").count() == 0


def test_supplied_analyzer_tokens(spark):
    # Made-up analyzer for the test: splits on spaces and keeps words of two or more letters.
    df = spark.createDataFrame([("v1", "명사 명사 a!"), ("v2", None)], "video_id string, text string")
    toks = tokens_with_analyzer(df, "text", Factory(lambda s: [w for w in s.split() if len(w) > 1]), keep=["video_id"])
    assert sorted(map(tuple, toks.collect())) == [("v1", "명사"), ("v1", "명사")]


class BrokenSummarizer:
    """A made-up summarizer for the test that always fails."""

    def __call__(self, texts):
        raise RuntimeError("summary failed")


def test_failed_summary_gives_null_labels_for_that_row_only(spark):
    terms = spark.createDataFrame([("good", 1)], "term string, weight int")
    emotions = spark.createDataFrame([("good", "Joy", 1)], "term string, label string, weight int")
    long_text = " ".join(["good"] * 600)
    rows = [("v", long_text), ("v", "good"), ("v", None)]
    df = spark.createDataFrame(rows, "video_id string, text_display string").withColumn("created_at", F.current_timestamp())
    out = {r.text_display: r for r in cm.score_with_models(
        df, Factory(BrokenSummarizer()), sentiment_model_factory(terms), emotion_model_factory(emotions)
    ).collect()}
    assert out[long_text].sentiment is None and out[long_text].emotion is None
    assert "summary failed" in out[long_text].errors
    assert (out["good"].sentiment, out["good"].emotion, out["good"].errors) == ("Positive", "Joy", None)
    assert out[None].sentiment is None and out[None].errors is None
