"""Streaming reports over the chart history read as a stream.

Chart runs arrive out of time order, and a late snapshot can change which
snapshots are consecutive. Each micro-batch therefore records its facts in a
table partitioned by batch (rewritten whole on replay), then recomputes the
result for the keys it touched and replaces only those in the sink. Hourly
counts read the recorded facts of the touched days; view spikes read those of
all days, since a video's previous snapshot may lie far back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlens.functions.time import hour_floor
from trendlens.operators.joins import small_side
from trendlens.sinks import tables as sink

EPOCH = "epoch"
SPIKE_KEYS = ["video_id"]
COUNT_KEYS = ["window_start", "category_name"]


def _record(facts: DataFrame, path: str, epoch: int, *within: str) -> DataFrame:
    """Write this batch's facts into partitions of its own, below those of the
    columns ``within``; return all facts."""
    (
        facts.withColumn(EPOCH, F.lit(epoch)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*within, EPOCH).parquet(path)
    )
    return facts.sparkSession.read.parquet(path).drop(EPOCH)


def start_view_spike_alerts(
    videos: DataFrame, path: str, checkpoint: str, ratio: float = 1.5
) -> StreamingQuery:
    """Alerts when a video's views grow by ``ratio`` between consecutive snapshots."""
    facts_path = f"{path}__snapshots"

    def per_batch(batch: DataFrame, epoch: int) -> None:
        snaps = batch.where(F.col("created_at").isNotNull() & F.col("view_count").isNotNull()).groupBy(
            "video_id", "created_at"
        ).agg(F.max("view_count").alias("view_count"))
        everything = _record(snaps, facts_path, epoch)
        touched = snaps.select("video_id").distinct()
        history = everything.join(touched, "video_id").groupBy("video_id", "created_at").agg(F.max("view_count").alias("view_count"))
        order = Window.partitionBy("video_id").orderBy("created_at")
        alerts = (
            history.select(
                "video_id", "created_at", "view_count",
                F.lag("created_at").over(order).alias("prev_created_at"),
                F.lag("view_count").over(order).alias("prev_view_count"),
            )
            .where((F.col("prev_view_count") > 0) & (F.col("view_count") >= ratio * F.col("prev_view_count")))
            .withColumn("growth", F.col("view_count") / F.col("prev_view_count"))
            .select("video_id", "created_at", "prev_created_at", "view_count", "prev_view_count", "growth")
        )
        sink.record_changes(alerts, path, SPIKE_KEYS, epoch, replaced=touched)

    return (
        videos.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )


def start_hourly_category_counts(
    videos: DataFrame, categories: DataFrame, path: str, checkpoint: str
) -> StreamingQuery:
    """Per (hour, category name): distinct videos, joined rows and distinct runs.

    The chart stream is joined to the static category table on the exact id
    (left join; a repeated id multiplies rows). Late rows update their hour.
    """
    names = small_side(categories.select("category_id", "category_name"))
    joined = videos.where(F.col("created_at").isNotNull()).join(names, "category_id", "left")
    facts_path = f"{path}__facts"
    keys = COUNT_KEYS

    def per_batch(batch: DataFrame, epoch: int) -> None:
        facts = batch.groupBy(
            hour_floor(F.col("created_at")).alias("window_start"), "category_name", "video_id", "created_at"
        ).agg(F.count("*").alias("n")).withColumn("day", F.to_date("window_start"))
        days = [r["day"] for r in facts.select("day").distinct().collect()]
        everything = _record(facts, facts_path, epoch, "day").where(F.col("day").isin(days))
        touched = facts.select(*keys).distinct()
        cond = None
        for k in keys:
            term = everything[k].eqNullSafe(touched[k])
            cond = term if cond is None else cond & term
        counts = everything.join(touched, cond, "left_semi").groupBy(*keys).agg(
            F.count_distinct("video_id").alias("videos"),
            F.sum("n").cast("long").alias("joined_rows"),
            F.count_distinct("created_at").alias("runs"),
        )
        sink.record_changes(counts, path, keys, epoch)

    return (
        joined.writeStream.outputMode("append").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
