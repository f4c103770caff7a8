"""Marts published by name: complete at any moment, and profiled exactly."""

from datetime import datetime, timezone

import pytest

from trendlens.plans import marts
from trendlens.sinks import tables as sink
from trendlens.sources.tables import Tables

NOW = datetime(2026, 4, 1, 12, 0, 0, 5, tzinfo=timezone.utc)
NAMES = ["video_metadata", "comment_analysis", "word_token"]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_counts_what_readers_see(spark, data_root, scratch, scale):
    profile = {(r.table_name, r.column_name): tuple(r)[2:] for r in marts.publish_marts(spark, f"{data_root}/{scale}", scratch, NOW).collect()}
    for name in NAMES:
        rows = spark.table(name).collect()
        for column in spark.table(name).columns:
            values = [r[column] for r in rows if r[column] is not None]
            assert profile.pop((name, column)) == (len(rows), len(rows) - len(values), len(set(values)))
    assert not profile and "sentiment" in spark.table("comment_analysis").columns


def test_marts_equal_those_built_one_by_one_and_stay_on_a_rerun(spark, sf001, scratch):
    t = Tables(spark, sf001)
    single = {
        "video_metadata": marts.build_video_metadata(spark, sf001, f"{scratch}/a", NOW),
        "comment_analysis": marts.label_comments(spark, sf001, f"{scratch}/a", NOW),
        "word_token": marts.build_word_tokens(spark, sf001, f"{scratch}/a", NOW),
    }
    for _ in range(2):
        found = marts.publish_all(t.videos, t.comments, t.categories, t.sentiment_terms, t.emotion_terms, f"{scratch}/b", NOW)
        for name, want in single.items():
            got = spark.table(name)
            assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty() and not want.isEmpty()
    assert found.labelled_rows == single["comment_analysis"].count()


@pytest.mark.parametrize("stop_at", ["write", "log", "switch"])
def test_a_stop_leaves_a_complete_table_under_the_name(spark, scratch, monkeypatch, stop_at):
    sink.publish(spark.range(3), scratch, "stopped")
    with monkeypatch.context() as patched:
        def stop(*_, **__):
            raise RuntimeError("stopped")

        target = {"write": (type(spark.range(1).write), "parquet"), "log": (sink, "_versions"), "switch": (type(spark), "sql")}[stop_at]
        patched.setattr(*target, stop)
        with pytest.raises(RuntimeError):
            sink.publish(spark.range(5), scratch, "stopped")
    assert spark.table("stopped").count() == 3
    sink.publish(spark.range(5), scratch, "stopped")
    assert spark.table("stopped").count() == sink.current(spark, scratch, "stopped").count() == 5


def test_a_table_of_an_earlier_layout_is_replaced(spark, scratch):
    spark.range(2).write.parquet(f"{scratch}/old")
    spark.catalog.createTable("earlier", path=f"{scratch}/old", source="parquet")
    sink.publish(spark.range(4), scratch, "earlier")
    assert spark.table("earlier").count() == 4


def test_empty_tables_list_their_columns(spark, scratch):
    sink.publish(spark.createDataFrame([], "a string, b int"), scratch, "nothing")
    assert sorted(map(tuple, marts.column_profile(spark, ["nothing"]).collect())) == [("nothing", "a", 0, 0, 0), ("nothing", "b", 0, 0, 0)]
