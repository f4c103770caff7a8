from datetime import datetime, timezone

from pyspark.sql import functions as F

from trendlens.functions.text import clean_text
from trendlens.operators.lexicon import with_emotion
from trendlens.plans import marts
from trendlens.sinks import tables as sink

NOW = datetime(2026, 4, 1, 12, 0, 0, 987654, tzinfo=timezone.utc)
COMMENT_DDL = (
    "video_id string, text_display string, author_display_name string, published_at timestamp, "
    "like_count bigint, created_at timestamp, updated_at timestamp"
)


def ts(h, m=0, s=0):
    return datetime(2026, 3, 2, h, m, s, tzinfo=timezone.utc)


def test_latest_hour_keeps_every_row_of_that_hour(spark):
    # Made-up comment rows for the test: stamps around an hour boundary and a NULL.
    rows = [("v", f"t{i}", "@a", ts(9), 1, c, c) for i, c in enumerate([ts(9, 59, 59), ts(10), ts(10, 40), None])]
    df = spark.createDataFrame(rows, COMMENT_DDL)
    out = marts.comment_analysis_mart(df, NOW).collect()
    assert sorted(r.text_display for r in out) == ["t1", "t2"]
    assert all(r.created_at == r.updated_at == datetime(2026, 4, 1, 12, 0, 0) for r in out)


def test_comment_numbering_orders_ties_and_nulls(spark):
    # Made-up comments for the test: equal publish times, a NULL time, NULL authors.
    c = ts(10, 5)
    rows = [
        ("v", "x", "@b", ts(9), 1, c, c), ("v", "y", "@a", ts(9), 1, c, c),
        ("v", "z", None, ts(9), 1, c, c), ("v", "w", "@a", None, 1, c, c), ("u", "q", "@a", ts(8), 1, c, c),
    ]
    out = {(r.video_id, r.text_display): r.comment_id for r in marts.comment_analysis_mart(spark.createDataFrame(rows, COMMENT_DDL), NOW).collect()}
    assert out == {("v", "y"): 1, ("v", "x"): 2, ("v", "z"): 3, ("v", "w"): 4, ("u", "q"): 1}


def test_categories_are_written_only_once(spark, scratch):
    first = spark.createDataFrame([("1", "Film")], "category_id string, category_name string")
    second = spark.createDataFrame([("1", "Film"), ("2", "Autos")], "category_id string, category_name string")
    path = f"{scratch}/video_category"
    assert sink.create_once(first, path) is True
    assert sink.create_once(second, path) is False
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("1", "Film")]


def test_emotion_ties_go_to_the_first_label(spark):
    # Made-up lexicon and texts for the test.
    terms = spark.createDataFrame([("yay", "Joy", 2), ("aww", "Love", 2), ("meh", "Joy", -5)], "term string, label string, weight int")
    texts = spark.createDataFrame([("yay aww",), ("aww",), ("meh",), ("",), (None,)], "text_display string")
    got = {r.text_display: (r.emotion, r.best_total) for r in with_emotion(texts, terms).collect()}
    assert got == {"yay aww": ("Joy", 2), "aww": ("Love", 2), "meh": ("Neutral", 0), "": ("Neutral", 0), None: (None, None)}


def test_cleaning_deletes_and_never_decodes(spark):
    cases = {
        "x<br>y": "xy", "it&#39;s": "its", "&#<i>39;z": "z", "<b></b>": "",
        "a<>b": "a<>b", "a &amp; b &#x27;": "a &amp; b &#x27;", "　hi\t": "hi", None: "",
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.c for r in df.select("t", clean_text(F.col("t")).alias("c")).collect()}
    assert got == cases
