"""Small-memory estimates over the comment history.

Distinct commenters use HyperLogLog sketches: one sketch per (video, hour) is
built in a single pass, and the per-video figure is the union of that video's
hour sketches, so the raw rows are never read twice. Like-count quantiles use
KLL sketches per video, which are exact while a video has at most ``k``
comments and keep a bounded rank error beyond. Both are mergeable, so partial
sketches are combined map-side before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.time import hour_floor
from trendlens.operators.comments import distinct_comments
from trendlens.operators.tokens import explode_tokens
from trendlens.sources.tables import Tables

# HLL log2 of the number of buckets: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14
# KLL accuracy parameter: exact up to 1000 values, rank error well under 1% beyond.
KLL_K = 1000
# Words a frequent-items sketch tracks: 3/4 of 2^16 slots, an error of 3.5 / 2^16.
TRACKED_WORDS = 49152


def approx_distinct_commenters(comments: DataFrame) -> DataFrame:
    """Estimated distinct authors per (video, snapshot hour) and per video."""
    rows = comments.where(F.col("created_at").isNotNull())
    per_hour = rows.groupBy("video_id", hour_floor(F.col("created_at")).alias("snapshot_hour")).agg(
        F.hll_sketch_agg("author_display_name", HLL_LG_K).alias("sketch"), F.count("*").alias("row_count")
    )
    per_hour = per_hour.persist()
    per_video = per_hour.groupBy("video_id").agg(
        F.hll_union_agg("sketch").alias("sketch"), F.sum("row_count").alias("row_count")
    ).select("video_id", F.lit(None).cast("timestamp").alias("snapshot_hour"), "sketch", "row_count")
    both = per_hour.unionByName(per_video)
    return both.select(
        "video_id", "snapshot_hour",
        F.hll_sketch_estimate("sketch").cast("long").alias("approx_authors"),
        F.col("row_count").cast("long").alias("row_count"),
    )


def approx_like_quantiles(comments: DataFrame) -> DataFrame:
    """Estimated p50, p90 and p99 of like counts over each video's distinct comments."""
    likes = distinct_comments(comments).where(F.col("like_count").isNotNull())
    per = likes.groupBy("video_id").agg(
        F.kll_sketch_agg_bigint("like_count", KLL_K).alias("sketch"), F.count("*").alias("comments")
    )
    def quantile(p: float):
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).cast("long")

    return per.select(
        "video_id", "comments", quantile(0.5).alias("p50"), quantile(0.9).alias("p90"), quantile(0.99).alias("p99")
    )


def approx_top_words(comments: DataFrame, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all comment tokens (every stored row).

    One pass fills a frequent-items sketch of fixed size per task and merges
    them. Its counts are never too low, and too high by at most 0.01% of all tokens.
    """
    tokens = explode_tokens(comments, "text_display", "token").select(F.lower("token").alias("word"))
    found = tokens.agg(
        F.expr(f"approx_top_k(word, {math.ceil(2 / share)}, {TRACKED_WORDS})").alias("top"), F.count("*").alias("total")
    )
    return found.select("total", F.explode("top").alias("t")).where(F.col("t.count") >= F.lit(share) * F.col("total")).select(
        F.col("t.item").alias("word"), F.col("t.count").alias("approx_count")
    )


def run_approx_distinct_commenters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_commenters(Tables(spark, tables_dir).comments)


def run_approx_like_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_like_quantiles(Tables(spark, tables_dir).comments)


def run_approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(Tables(spark, tables_dir).comments)


