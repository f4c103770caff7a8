"""Word clouds from nouns that a dictionary tells apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.comments import distinct_comments
from trendlens.operators.morphology import analyzer_factory
from trendlens.operators.scoring import tokens_with_analyzer
from trendlens.sources.tables import Tables


def noun_cloud(videos: DataFrame, comments: DataFrame, dictionary: DataFrame) -> DataFrame:
    """How often each noun occurs in titles and in comments.

    A comment counts once however many runs stored it, and a title once per video.
    Only different texts are analyzed, since titles recur in every run and spam
    under many videos. Nouns of one character are left out.
    """
    titles = videos.select("video_id", F.col("title").alias("text")).distinct().withColumn("source", F.lit("title"))
    written = distinct_comments(comments.withColumn("like_count", F.lit(0))).select(
        "video_id", F.col("text_display").alias("text"), F.lit("comment").alias("source")
    )
    texts = titles.unionByName(written).where("text is not null").groupBy("source", "text").count()
    nouns = tokens_with_analyzer(texts, "text", analyzer_factory(dictionary), "noun", keep=["source", "count"])
    return nouns.groupBy("source", "noun").agg(F.sum("count").alias("occurrences"))


def run_noun_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return noun_cloud(t.videos, t.comments, t.read("morpheme"))
