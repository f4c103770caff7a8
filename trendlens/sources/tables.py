"""Declared schemas of the service's tables and a reader for a folder of them.

A folder holds one Parquet dataset per table, named ``<table>.parquet``. Reads
always use the declared schema, so nothing is inferred and a column that drifts
in type fails loudly instead of silently changing the plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import prepare

STAMPS = "created_at timestamp, updated_at timestamp"

SCHEMAS: dict[str, str] = {
    "api_response": (
        "response_id bigint, entity string, request_url string, "
        "params array<struct<name: string, value: string>>, video_id string, "
        "status int, body string, fetched_at timestamp"
    ),
    "thread_response": (
        "response_id bigint, entity string, request_url string, "
        "params array<struct<name: string, value: string>>, video_id string, "
        "status int, body string, fetched_at timestamp"
    ),
    "popular_video": (
        "video_id string, title string, thumbnail_url string, category_id string, "
        "view_count bigint, comment_count bigint, like_count bigint, "
        f"published_at timestamp, {STAMPS}"
    ),
    "video_comment": (
        "video_id string, text_display string, author_display_name string, "
        f"published_at timestamp, like_count bigint, {STAMPS}"
    ),
    "video_category": f"category_id string, category_name string, {STAMPS}",
    "sentiment_term": "term string, weight int",
    "emotion_term": "term string, label string, weight int",
    "morpheme": "surface string, tag string, cost int",
    "labelled_comment": (
        "sample_id bigint, text string, lang string, sentiment string, emotion string"
    ),
    "video_metadata": (
        "video_id string, title string, category_name string, thumbnail_url string, "
        "comment_count bigint, like_count bigint, view_count bigint, "
        f"published_at timestamp, {STAMPS}"
    ),
    "comment_analysis": (
        "video_id string, comment_id bigint, text_display string, "
        "author_display_name string, like_count bigint, published_at timestamp, "
        f"{STAMPS}"
    ),
    "word_token": f"comment_word string, title_word string, {STAMPS}",
}

VIDEO_COLUMNS = [
    "video_id", "title", "thumbnail_url", "category_id", "view_count",
    "comment_count", "like_count", "published_at", "created_at", "updated_at",
]
COMMENT_COLUMNS = [
    "video_id", "text_display", "author_display_name", "published_at",
    "like_count", "created_at", "updated_at",
]
CATEGORY_COLUMNS = ["category_id", "category_name", "created_at", "updated_at"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass
class Tables:
    """Lazy accessors for the tables of one folder."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        prepare(self.spark)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def responses(self) -> DataFrame:
        return self.read("api_response")

    @property
    def videos(self) -> DataFrame:
        return self.read("popular_video")

    @property
    def comments(self) -> DataFrame:
        return self.read("video_comment")

    @property
    def categories(self) -> DataFrame:
        return self.read("video_category")

    @property
    def sentiment_terms(self) -> DataFrame:
        return self.read("sentiment_term")

    @property
    def emotion_terms(self) -> DataFrame:
        return self.read("emotion_term")

    @property
    def labelled(self) -> DataFrame:
        return self.read("labelled_comment")
