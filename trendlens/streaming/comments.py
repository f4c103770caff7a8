"""Streaming reports over the comment history read as a stream.

Each comment is counted once however many runs re-store it: a streaming
``dropDuplicates`` on the comment identity keeps the identities seen so far in
the checkpointed state store (no watermark, since runs stored late must still
count), and only first sightings flow on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.operators.comments import IDENTITY
from trendlens.sinks import tables as sink


RATE_KEYS = ["video_id", "window_start"]


def _first_sightings(comments: DataFrame) -> DataFrame:
    return comments.where(F.col("published_at").isNotNull()).dropDuplicates(IDENTITY)


def start_comment_rate_sliding(
    comments: DataFrame, path: str, checkpoint: str, size: str = "60 minutes", slide: str = "15 minutes"
) -> StreamingQuery:
    """Distinct new comments per video in sliding windows of publish time.

    Update mode: each micro-batch emits the windows it changed, which
    replace these windows in the sink (``RATE_KEYS``).
    """
    counts = (
        _first_sightings(comments)
        .groupBy("video_id", F.window("published_at", size, slide).alias("w"))
        .agg(F.count("*").alias("comments"))
        .select("video_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "comments")
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sink.record_changes(batch, path, RATE_KEYS, epoch)

    return (
        counts.writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def joined_sessions(parts: DataFrame, gap_minutes: int) -> DataFrame:
    """Whole sessions from ``parts`` of sessions (video_id, first, last, comments,
    names), which were cut at full hours.

    Only the times of the parts are put in order per video; the names are counted
    by session and author, in many tasks also for a video with very many comments.
    """
    video = Window.partitionBy("video_id").orderBy("first")
    apart = F.col("first") >= F.lag("last").over(video) + F.expr(f"INTERVAL {gap_minutes} MINUTES")
    begins = F.when(F.coalesce(apart, F.lit(True)), F.col("first"))
    times = parts.select("video_id", "first", "last", "comments").withColumn("begins", begins)
    times = times.withColumn("session_start", F.last("begins", ignorenulls=True).over(video))
    times = times.select(F.col("video_id").alias("video"), F.col("first").alias("part"), "last", "comments", "session_start")
    same_part = F.col("video_id").eqNullSafe(F.col("video")) & (F.col("first") == F.col("part"))
    authors = (
        parts.select("video_id", "first", "names").join(times.select("video", "part", "session_start"), same_part)
        .select("video_id", "session_start", F.explode("names").alias("name")).distinct()
        .groupBy("video_id", "session_start").agg(F.count("*").alias("authors"))
    )
    whole = times.withColumnRenamed("video", "video_id").select("video_id", "session_start", "last", "comments")
    return whole.unionByName(authors, allowMissingColumns=True).groupBy("video_id", "session_start").agg(
        (F.max("last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        F.sum("comments").alias("comments"), F.coalesce(F.sum("authors"), F.lit(0)).cast("long").alias("authors"),
    )


def start_comment_bursts(comments: DataFrame, path: str, checkpoint: str, gap_minutes: int = 10) -> StreamingQuery:
    """Session windows of distinct comments per video: a comment joins the
    session when it comes less than ``gap_minutes`` after the previous one.

    The stream keeps sessions per video and hour, so the comments of a popular
    video are spread over many tasks and no session's state grows beyond an hour.
    Sessions that go on past a full hour are joined when the result is written.

    Spark merges sessions whose gap equals the session gap, so the window gap is
    one microsecond (the timestamp unit) shorter. Session windows accept late
    rows only in complete mode, so every trigger writes the full set of sessions
    and the sink is replaced per batch.
    """
    gap = f"{gap_minutes * 60 - 1} seconds 999999 microseconds"
    parts = (
        _first_sightings(comments)
        .groupBy("video_id", F.date_trunc("hour", "published_at").alias("hour"), F.session_window("published_at", gap).alias("s"))
        .agg(
            F.min("published_at").alias("first"), F.max("published_at").alias("last"),
            F.count("*").alias("comments"), F.collect_set("author_display_name").alias("names"),
        )
        .select("video_id", "first", "last", "comments", "names")
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sink.overwrite(batch, f"{path}_parts")
        stored = batch.sparkSession.read.schema(batch.schema).parquet(f"{path}_parts")
        sink.overwrite(joined_sessions(stored, gap_minutes), path)

    return (
        parts.writeStream.outputMode("complete").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def start_dedup_comments(comments: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """One row per comment identity with its earliest stored run and like count.

    A streaming aggregation keeps, per identity, the row with the smallest
    ``created_at`` (the greatest like count among rows at that stamp). A late
    run with an older stamp replaces its identity's row in the sink, so a reader
    never sees two rows for one comment.
    """
    first = F.min(F.struct(F.col("created_at"), F.col("like_count").isNull().alias("no_like"), (-F.col("like_count")).alias("neg_like")))
    rows = comments.groupBy(*IDENTITY).agg(first.alias("f")).select(
        *IDENTITY, F.col("f.created_at").alias("first_created_at"), (-F.col("f.neg_like")).alias("first_like_count")
    )

    def per_batch(batch: DataFrame, epoch: int) -> None:
        sink.record_changes(batch, path, IDENTITY, epoch)

    return (
        rows.writeStream.outputMode("update").foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
