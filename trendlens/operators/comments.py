"""Comment identity and the collapse of re-stored comments.

The comment API gives no id, and every run re-stores the newest comments of
each video. A comment is therefore identified by the tuple below, NULL equal to
NULL in each part (Spark's grouping already treats NULLs as equal).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY = ["video_id", "author_display_name", "published_at", "text_display"]


def distinct_comments(comments: DataFrame) -> DataFrame:
    """One row per comment identity with its greatest like count.

    Partial aggregation runs before the shuffle, so the copies of a comment are
    merged where they are read; the shuffle key is the whole identity, which
    spreads even a hot video over all partitions.
    """
    return comments.groupBy(*IDENTITY).agg(F.max("like_count").alias("like_count"))


def comment_history(comments: DataFrame) -> DataFrame:
    """One row per identity with its first and last sighting and like counts."""
    latest = F.max(F.struct(F.col("created_at"), F.col("like_count")))
    return comments.groupBy(*IDENTITY).agg(
        latest["like_count"].alias("like_count"),
        F.max("like_count").alias("max_like_count"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count_distinct("created_at").alias("seen_runs"),
    )
