"""Forecasts of a video's views from its snapshots.

A video keeps gaining views at about its last pace, slowing down as it ages. How
much of the pace remains is learned from all pairs of consecutive snapshots, as a
linear model of the logarithm of the growth, which wrong counters don't sway (Huber
loss).
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.session import new_model_dir, new_run_dir
from trendlens.sources import responses as rs
from trendlens.sources.tables import Tables

STATE = "struct<at: timestamp, views: bigint, published_at: timestamp, pace: double>"
FEATURES = ["steady", "slowing", "unpaced"]
# A forecast with a greater median error is reported with a warning.
MOST_MEDIAN_ERROR = 0.05


def _hours(start: Column, end: Column) -> Column:
    return (end.cast("double") - start.cast("double")) / 3600


def view_states(videos: DataFrame) -> DataFrame:
    """Each moment a video was stored with views: its views, and its pace in views an
    hour since the moment before (null at the first). Views only fall where a counter
    was wrong, so no pace is below 0."""
    moments = videos.where("view_count > 0").groupBy("video_id", F.col("created_at").alias("at")).agg(
        F.max("view_count").alias("views"), F.max("published_at").alias("published_at")
    )
    earlier = Window.partitionBy("video_id").orderBy("at")
    pace = (F.col("views") - F.lag("views").over(earlier)) / _hours(F.lag("at").over(earlier), F.col("at"))
    return moments.withColumn("pace", F.when(pace < 0, 0.0).otherwise(pace))


def with_last_state(moments: DataFrame, states: DataFrame) -> DataFrame:
    """``moments`` (video_id, at, views) that follow a state of their video, with the
    newest one before them as ``last`` and the features of the growth since then."""
    # At equal times a moment sorts before the states, so it never sees its own.
    rows = moments.select("video_id", "at", "views", F.lit(None).cast(STATE).alias("state")).unionByName(
        states.select(
            "video_id", "at", F.lit(None).cast("bigint").alias("views"),
            F.struct("at", "views", "published_at", "pace").alias("state"),
        )
    )
    before = Window.partitionBy("video_id").orderBy("at", F.col("state").isNotNull()).rowsBetween(Window.unboundedPreceding, -1)
    gap = _hours(F.col("last.at"), F.col("at"))
    age = F.greatest(_hours(F.col("last.published_at"), F.col("last.at")), F.lit(0.0))
    share = F.coalesce(gap / (gap + age), F.lit(0.0))
    steady = F.coalesce(F.log1p(F.col("last.pace") * gap / F.col("last.views")), F.lit(0.0))
    return rows.withColumn("last", F.last("state", ignorenulls=True).over(before)).where(
        "state is null and last is not null"
    ).select(
        "video_id", "at", "views", "last", steady.alias("steady"), (steady * share).alias("slowing"),
        F.when(F.col("last.pace").isNull(), share).otherwise(0.0).alias("unpaced"),
    )


def train(states: DataFrame) -> PipelineModel | None:
    """The growth between consecutive states; None where no video was stored at two
    moments."""
    pairs = with_last_state(states.select("video_id", "at", "views"), states)
    pairs = pairs.withColumn("growth", F.log(F.col("views") / F.col("last.views")))
    if pairs.isEmpty():
        return None
    regression = LinearRegression(featuresCol="features", labelCol="growth", fitIntercept=False, loss="huber")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(pairs)


def forecast_views(videos: DataFrame, charts: DataFrame, model_dir: str | None = None) -> DataFrame:
    """The views of videos on newly landed charts as forecast from ``videos``, the
    stored history, beside the views they turned out to have.

    ``charts`` are typed chart items (video_id, view_count, fetched_at). Those without
    views, and those of videos not stored before, have no forecast and no row. The
    trained model is saved in ``model_dir``, which must not exist yet, or in a new
    folder of the warehouse; the median error is logged.
    """
    spark = videos.sparkSession
    states = view_states(videos)
    model = train(states)
    landed = charts.where("view_count > 0").groupBy("video_id", F.col("fetched_at").alias("at")).agg(
        F.max("view_count").alias("views")
    )
    rows = with_last_state(landed, states)
    log = logging.getLogger(__name__)
    if model is None:
        log.warning("no video was stored twice; views are forecast to stay as they are")
        rows = rows.withColumn("prediction", F.lit(0.0))
    else:
        model.save(model_dir or new_model_dir(spark, "forecast_views"))
        rows = model.transform(rows)
    result = rows.select(
        "video_id", F.col("at").alias("fetched_at"), F.col("last.at").alias("last_seen"), F.col("last.views").alias("last_views"),
        (F.col("last.views") * F.exp(F.greatest("prediction", F.lit(0.0)))).alias("predicted_views"),
        F.col("views").alias("actual_views"),
    )
    path = new_run_dir(spark, "forecast")
    result.write.parquet(path)
    result = spark.read.schema(result.schema).parquet(path)
    error = result.agg(F.percentile_approx(F.abs(F.col("predicted_views") / F.col("actual_views") - 1), 0.5)).first()[0]
    if error is not None:
        report = log.info if error <= MOST_MEDIAN_ERROR else log.warning
        report("median error of the forecast views: %.4f", error)
    return result


def run_forecast_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_views(t.videos, rs.flatten_videos(t.responses))
