"""Reports over the latest-hour marts: previews, run-log counts, sentiment
shares and word clouds."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.ranking import rank_at_most
from trendlens.operators.tokens import explode_tokens
from trendlens.plans import marts
from trendlens.plans.comment_reports import _tokens_sql, labelled_sql
from trendlens.session import run_clock
from trendlens.sources.tables import Tables

# The latest-hour comment mart, numbered and labelled, as DuckDB CTEs ending in
# ``lab``; shared by the DuckDB SQL of the reports below.
_LATEST_MART_SQL = labelled_sql("""
  SELECT video_id, text_display, author_display_name, like_count, published_at,
         row_number() OVER (PARTITION BY video_id ORDER BY published_at NULLS LAST, author_display_name NULLS LAST,
                            text_display NULLS LAST, like_count NULLS LAST) AS comment_id
  FROM video_comment
  WHERE date_trunc('hour', created_at) = (SELECT date_trunc('hour', max(created_at)) FROM video_comment)""")

_LATEST_VIDEO_MART_SQL = """
vm AS (
  SELECT v.video_id, v.title, c.category_name
  FROM popular_video v LEFT JOIN video_category c ON v.category_id = c.category_id
  WHERE date_trunc('hour', v.created_at) = (SELECT date_trunc('hour', max(created_at)) FROM popular_video))"""

PREVIEW_LABELLED_ROWS_SQL = "WITH " + _LATEST_MART_SQL + """
SELECT video_id, comment_id::BIGINT AS comment_id, text_display, author_display_name, like_count, published_at,
       sentiment, emotion
FROM lab ORDER BY video_id, comment_id LIMIT 20
"""

COUNT_LABELLED_ROWS_SQL = "WITH " + _LATEST_MART_SQL + """
SELECT count(*)::BIGINT AS labelled_rows, count(*) FILTER (WHERE sentiment IS NULL)::BIGINT AS null_sentiment,
       count(*) FILTER (WHERE emotion IS NULL)::BIGINT AS null_emotion
FROM lab
"""

SENTIMENT_SHARE_PER_VIDEO_SQL = "WITH " + _LATEST_MART_SQL + """,
p AS (SELECT video_id, count(*)::BIGINT AS comments,
             count(*) FILTER (WHERE sentiment = 'Positive')::BIGINT AS positive,
             count(*) FILTER (WHERE sentiment = 'Negative')::BIGINT AS negative,
             count(*) FILTER (WHERE sentiment = 'Neutral')::BIGINT AS neutral,
             count(*) FILTER (WHERE sentiment IS NULL)::BIGINT AS unlabelled
      FROM lab GROUP BY video_id)
SELECT *, CASE WHEN positive + negative + neutral > 0 THEN positive / (positive + negative + neutral) END AS positive_share,
          CASE WHEN positive + negative + neutral > 0 THEN (positive - negative) / (positive + negative + neutral) END AS net_sentiment
FROM p
"""

WORD_CLOUD_COUNTS_SQL = "WITH " + _LATEST_VIDEO_MART_SQL.strip() + """,
cm AS (SELECT text_display FROM video_comment
       WHERE date_trunc('hour', created_at) = (SELECT date_trunc('hour', max(created_at)) FROM video_comment)),
t AS (SELECT 'title' AS source, unnest(""" + _tokens_sql("title") + """) AS word FROM vm
      UNION ALL SELECT 'comment', unnest(""" + _tokens_sql("text_display") + """) FROM cm)
SELECT source, word, count(*)::BIGINT AS occurrences FROM t GROUP BY source, word
"""

WORD_CLOUD_PER_CATEGORY_SQL = "WITH " + _LATEST_VIDEO_MART_SQL.strip() + """,
cm AS (SELECT video_id, text_display FROM video_comment
       WHERE date_trunc('hour', created_at) = (SELECT date_trunc('hour', max(created_at)) FROM video_comment)),
tt AS (SELECT category_name, unnest(""" + _tokens_sql("title") + """) AS word FROM vm),
ct AS (SELECT video_id, unnest(""" + _tokens_sql("text_display") + """) AS word FROM cm),
cc AS (SELECT vm.category_name, ct.word FROM ct JOIN vm ON ct.video_id = vm.video_id
       UNION ALL SELECT NULL, ct.word FROM ct WHERE ct.video_id NOT IN (SELECT video_id FROM vm)),
a AS (SELECT category_name, word, count(*)::BIGINT AS occurrences FROM (SELECT * FROM tt UNION ALL SELECT * FROM cc) GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (PARTITION BY category_name ORDER BY occurrences DESC))::INTEGER AS rank FROM a)
SELECT * FROM r WHERE rank <= 30
"""

PREVIEW_COLUMNS = [
    "video_id", "comment_id", "text_display", "author_display_name", "like_count",
    "published_at", "sentiment", "emotion",
]


def preview_rows(labelled: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` labelled rows by (video_id, comment_id): a top-k, so each
    task keeps only its own first n before the final merge."""
    return labelled.orderBy("video_id", "comment_id").limit(n).select(*PREVIEW_COLUMNS)


def labelled_counts(labelled: DataFrame) -> DataFrame:
    """Labelled rows and rows left without a label, for the run log."""
    return labelled.agg(
        F.count("*").alias("labelled_rows"),
        F.count_if(F.col("sentiment").isNull()).alias("null_sentiment"),
        F.count_if(F.col("emotion").isNull()).alias("null_emotion"),
    )


def sentiment_share_per_video(labelled: DataFrame) -> DataFrame:
    """How each video's labelled comments split across the three sentiments."""
    per = labelled.groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_if(F.col("sentiment") == "Positive").alias("positive"),
        F.count_if(F.col("sentiment") == "Negative").alias("negative"),
        F.count_if(F.col("sentiment") == "Neutral").alias("neutral"),
        F.count_if(F.col("sentiment").isNull()).alias("unlabelled"),
    )
    total = F.col("positive") + F.col("negative") + F.col("neutral")
    return per.withColumns({
        "positive_share": F.when(total > 0, F.col("positive") / total),
        "net_sentiment": F.when(total > 0, (F.col("positive") - F.col("negative")) / total),
    })


def word_cloud_counts(word_tokens: DataFrame) -> DataFrame:
    """Token rows per (source, word) of a word-token table."""
    tagged = word_tokens.select(
        F.when(F.col("title_word").isNotNull(), "title").otherwise("comment").alias("source"),
        F.coalesce("title_word", "comment_word").alias("word"),
    ).where(F.col("word").isNotNull())
    return tagged.groupBy("source", "word").agg(F.count("*").alias("occurrences"))


def word_cloud_per_category(video_mart: DataFrame, comment_mart: DataFrame, k: int = 30) -> DataFrame:
    """The k most frequent title and comment nouns per category of the marts.

    Comment tokens are first counted per (video, word); only those counts are
    joined to the video's categories, so the join carries one row per distinct
    word of a video rather than one per token.
    """
    titles = explode_tokens(video_mart, "title", "word", ["category_name"]).groupBy("category_name", "word").agg(
        F.count("*").alias("n")
    )
    per_video = explode_tokens(comment_mart, "text_display", "word", ["video_id"]).groupBy("video_id", "word").agg(
        F.count("*").alias("c")
    )
    cats = video_mart.select("video_id", "category_name")
    video_ids = cats.select("video_id").distinct()
    with_cat = per_video.join(cats, "video_id").select("category_name", "word", "c")
    # Comments of videos without a mart row count under a NULL category.
    orphans = per_video.join(video_ids, "video_id", "left_anti").select(F.lit(None).cast("string").alias("category_name"), "word", "c")
    comments = with_cat.unionByName(orphans).groupBy("category_name", "word").agg(F.sum("c").alias("n"))
    both = titles.unionByName(comments).groupBy("category_name", "word").agg(F.sum("n").cast("long").alias("occurrences"))
    return rank_at_most(both, "occurrences", k, ["category_name"]).select("category_name", "word", "occurrences", "rank")


def _labelled(spark: SparkSession, tables_dir: str, now: datetime | None) -> DataFrame:
    t = Tables(spark, tables_dir)
    now = now or run_clock()
    return marts.labelled_mart(marts.comment_analysis_mart(t.comments, now), t.sentiment_terms, t.emotion_terms, now)


def run_preview_labelled_rows(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    return preview_rows(_labelled(spark, tables_dir, now))


def run_count_labelled_rows(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    return labelled_counts(_labelled(spark, tables_dir, now))


def run_sentiment_share_per_video(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    return sentiment_share_per_video(_labelled(spark, tables_dir, now))


def run_word_cloud_counts(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    return word_cloud_counts(marts.word_tokens(spark, tables_dir, now))


def run_word_cloud_per_category(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    now = now or run_clock()
    return word_cloud_per_category(
        marts.video_metadata_mart(t.videos, t.categories, now), marts.comment_analysis_mart(t.comments, now)
    )


