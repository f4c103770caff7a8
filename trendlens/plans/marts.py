"""The latest-hour marts and the tables derived from them.

``video_metadata`` holds the videos of the newest snapshot hour with their
category name; ``comment_analysis`` the comments of the newest hour, numbered
per video from oldest to newest, later labelled with a sentiment and an emotion;
``word_token`` the noun tokens of the mart titles and comment texts.

Each mart finds the newest hour of its own history table and keeps every row of
that hour, so two runs in one hour both count and nothing is deduplicated. Only
that hour is read (the range filter reaches the Parquet scan) and only that hour
is shuffled, so a rebuild costs one hour of data however long the history grows.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.time import ts_lit, whole_seconds
from trendlens.operators.joins import small_side
from trendlens.operators.lexicon import with_emotion, with_sentiment
from trendlens.operators.snapshots import in_hour, latest_snapshot
from trendlens.operators.tokens import explode_tokens
from trendlens.session import run_clock, warehouse_dir
from trendlens.sinks import tables as sink
from trendlens.sources.tables import Tables

VIDEO_METADATA_COLUMNS = [
    "video_id", "title", "category_name", "thumbnail_url", "comment_count",
    "like_count", "view_count", "published_at", "created_at", "updated_at",
]
COMMENT_ANALYSIS_COLUMNS = [
    "video_id", "comment_id", "text_display", "author_display_name",
    "like_count", "published_at", "created_at", "updated_at",
]
LABELLED_COLUMNS = COMMENT_ANALYSIS_COLUMNS + ["sentiment", "emotion"]
log = logging.getLogger(__name__)
WORD_TOKEN_COLUMNS = ["comment_word", "title_word", "created_at", "updated_at"]


def _stamped(df: DataFrame, now: datetime) -> DataFrame:
    stamp = ts_lit(whole_seconds(now))
    return df.withColumns({"created_at": stamp, "updated_at": stamp})


def video_metadata_mart(
    videos: DataFrame, categories: DataFrame, now: datetime, hour: datetime | None = None
) -> DataFrame:
    """Videos of the newest (or the given) snapshot hour with their category name.

    Left join on the exact ``category_id`` string: a repeated category id
    multiplies the video, no match gives a NULL name. Stamps are ``now`` cut to
    whole seconds.
    """
    rows = latest_snapshot(videos) if hour is None else in_hour(videos, hour)
    names = small_side(categories.select("category_id", "category_name"))
    joined = rows.drop("created_at", "updated_at").join(names, "category_id", "left")
    return _stamped(joined, now).select(*VIDEO_METADATA_COLUMNS)


def comment_analysis_mart(
    comments: DataFrame, now: datetime, hour: datetime | None = None
) -> DataFrame:
    """Comments of the newest snapshot hour, numbered per video.

    ``comment_id`` counts each video's rows 1, 2, 3 ... by ``published_at``
    (NULL last), ties broken by author, text and like count, all ascending with
    NULL last. The window shuffles one hour of comments by video.
    """
    rows = latest_snapshot(comments) if hour is None else in_hour(comments, hour)
    order = Window.partitionBy("video_id").orderBy(
        F.col("published_at").asc_nulls_last(),
        F.col("author_display_name").asc_nulls_last(),
        F.col("text_display").asc_nulls_last(),
        F.col("like_count").asc_nulls_last(),
    )
    numbered = rows.withColumn("comment_id", F.row_number().over(order).cast("long"))
    return _stamped(numbered.drop("created_at", "updated_at"), now).select(*COMMENT_ANALYSIS_COLUMNS)


def labelled_mart(
    mart: DataFrame, sentiment_terms: DataFrame, emotion_terms: DataFrame, now: datetime
) -> DataFrame:
    """Add ``sentiment`` and ``emotion`` to every mart row from the raw text.

    NULL text gives NULL labels; empty text is still labelled. ``updated_at`` is
    ``now`` at full precision, ``created_at`` ``now`` cut to whole seconds.
    """
    labelled = with_sentiment(mart, sentiment_terms, "text_display", "_score", "sentiment")
    labelled = with_emotion(labelled, emotion_terms, "text_display", "emotion", None)
    return labelled.withColumns(
        {"created_at": ts_lit(whole_seconds(now)), "updated_at": ts_lit(now)}
    ).select(*LABELLED_COLUMNS)


def word_token_table(video_mart: DataFrame, comment_mart: DataFrame, now: datetime) -> DataFrame:
    """Noun tokens of mart titles (``title_word``) and raw comment texts
    (``comment_word``) in one table; duplicates and case kept, nothing counted."""
    comment_words = explode_tokens(comment_mart, "text_display", "comment_word")
    title_words = explode_tokens(video_mart, "title", "title_word")
    union = comment_words.unionByName(title_words, allowMissingColumns=True)
    stamp = ts_lit(now)
    return union.withColumns({"created_at": stamp, "updated_at": stamp}).select(*WORD_TOKEN_COLUMNS)


# Jobs over a folder of tables. Each writes its table into the warehouse folder
# (``spark.sql.warehouse.dir`` unless given) and returns the stored rows.


def build_video_metadata(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Rebuild and publish ``video_metadata``; return the stored rows."""
    t = Tables(spark, tables_dir)
    mart = video_metadata_mart(t.videos, t.categories, now or run_clock())
    return sink.publish(mart, warehouse or warehouse_dir(spark), "video_metadata")


def build_comment_analysis(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Rebuild and publish ``comment_analysis``; return the stored rows."""
    t = Tables(spark, tables_dir)
    mart = comment_analysis_mart(t.comments, now or run_clock())
    return sink.publish(mart, warehouse or warehouse_dir(spark), "comment_analysis")


def publish_labelled(mart: DataFrame, sentiment_terms: DataFrame, emotion_terms: DataFrame, warehouse: str, now: datetime) -> tuple[DataFrame, int]:
    """Label a comment mart and publish it as ``comment_analysis``; returns the
    stored rows and their number, which is counted while they are written."""
    counted = Observation("comment_analysis")
    labelled = labelled_mart(mart, sentiment_terms, emotion_terms, now).observe(counted, F.count(F.lit(1)).alias("rows"))
    stored = sink.publish(labelled, warehouse, "comment_analysis")
    log.info("comment_analysis labelled: %d rows", counted.get["rows"])
    return stored, counted.get["rows"]


def label_comments(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Rebuild the table ``comment_analysis``, then read it and replace it by its
    labelled rows. Until those are complete, readers find the unlabelled ones."""
    now, warehouse = now or run_clock(), warehouse or warehouse_dir(spark)
    t = Tables(spark, tables_dir)
    build_comment_analysis(spark, tables_dir, warehouse, now)
    mart = sink.current(spark, warehouse, "comment_analysis").select(*COMMENT_ANALYSIS_COLUMNS)
    return publish_labelled(mart, t.sentiment_terms, t.emotion_terms, warehouse, now)[0]


def word_tokens(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The word-token rows of the newest titles and comments, not stored."""
    now = now or run_clock()
    t = Tables(spark, tables_dir)
    return word_token_table(video_metadata_mart(t.videos, t.categories, now), comment_analysis_mart(t.comments, now), now)


def build_word_tokens(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Rebuild and publish ``word_token``; the marts it is made from stay as they are."""
    return sink.publish(word_tokens(spark, tables_dir, now), warehouse or warehouse_dir(spark), "word_token")


@dataclass
class Marts:
    """The stored rows of the three marts and the number of labelled comments."""

    video_metadata: DataFrame
    comment_analysis: DataFrame
    word_token: DataFrame
    labelled_rows: int


def publish_all(
    videos: DataFrame, comments: DataFrame, categories: DataFrame, sentiment_terms: DataFrame, emotion_terms: DataFrame,
    warehouse: str, now: datetime,
) -> Marts:
    """Rebuild and publish all marts from one history with one ``now``. The tokens are
    made from the stored marts, so the newest hour is read and numbered once."""
    video_mart = sink.publish(video_metadata_mart(videos, categories, now), warehouse, "video_metadata")
    comment_mart, rows = publish_labelled(comment_analysis_mart(comments, now), sentiment_terms, emotion_terms, warehouse, now)
    tokens = sink.publish(word_token_table(video_mart, comment_mart, now), warehouse, "word_token")
    return Marts(video_mart, comment_mart, tokens, rows)


PROFILE = "table_name string, column_name string, rows bigint, nulls bigint, distinct_values bigint"


def column_profile(spark: SparkSession, names: list[str]) -> DataFrame:
    """One row per column of the named tables, as readers of the names see them: rows,
    nulls and different values. An empty table still lists its columns."""
    profile = spark.createDataFrame([], PROFILE)
    for name in names:
        table = spark.table(name)
        figures = table.agg(
            F.count("*").alias("rows"),
            *[F.struct(F.count(c).alias("filled"), F.count_distinct(c).alias("distinct")).alias(f"of_{c}") for c in table.columns],
        )
        columns = F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                (F.col("rows") - F.col(f"of_{c}.filled")).alias("nulls"), F.col(f"of_{c}.distinct").alias("distinct_values"),
            )
            for c in table.columns
        ])
        profile = profile.unionByName(figures.select(F.explode(columns).alias("c")).select("c.*"))
    return profile


def publish_marts(
    spark: SparkSession, tables_dir: str, warehouse: str | None = None, now: datetime | None = None
) -> DataFrame:
    """Rebuild and publish all marts, then profile what readers of their names see."""
    t = Tables(spark, tables_dir)
    publish_all(
        t.videos, t.comments, t.categories, t.sentiment_terms, t.emotion_terms,
        warehouse or warehouse_dir(spark), now or run_clock(),
    )
    return column_profile(spark, ["video_metadata", "comment_analysis", "word_token"])
