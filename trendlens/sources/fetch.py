"""Issuing one run's API requests through a supplied transport.

Requests are rows: ``entity, request_url, params, video_id``. A transport is a
callable ``(url, params) -> (status, body)`` built by a picklable factory once
per task; requests are spread over tasks and fetched in Arrow batches with
``mapInPandas``, so a run's comment requests go out in parallel. The API key
belongs to the transport and never enters a table. Requests may have a further
column ``note`` (string) with what a transport needs beyond the request, such as
an entity tag or an answer on record; the transport then takes it as a third
argument. Notes don't enter the result.

A run fetches the most-popular chart, then one comment-thread request per
accepted chart item (a video listed twice is requested twice; a rejected item
gets no request), then the category list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import repeat

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_run_dir
from trendlens.sources import responses as rs

Transport = Callable[..., tuple[int, str]]
REQUEST_SCHEMA = "entity string, request_url string, params array<struct<name: string, value: string>>, video_id string"
FETCHED_SCHEMA = REQUEST_SCHEMA + ", status int, body string, fetched_at timestamp"


def chart_requests(spark: SparkSession, url: str, region: str, max_results: int = 10) -> DataFrame:
    params = [("part", "snippet,statistics"), ("chart", "mostPopular"), ("maxResults", str(max_results)), ("regionCode", region)]
    return spark.createDataFrame([("video", url, params, None)], REQUEST_SCHEMA)


def category_requests(spark: SparkSession, url: str, region: str) -> DataFrame:
    return spark.createDataFrame([("category", url, [("part", "snippet"), ("regionCode", region)], None)], REQUEST_SCHEMA)


def comment_requests(videos: DataFrame, url: str, max_results: int = 100) -> DataFrame:
    """One comment-thread request per accepted chart row, duplicates kept."""
    params = F.array(
        F.struct(F.lit("part").alias("name"), F.lit("snippet").alias("value")),
        F.struct(F.lit("videoId").alias("name"), F.col("video_id").alias("value")),
        F.struct(F.lit("maxResults").alias("name"), F.lit(str(max_results)).alias("value")),
        F.struct(F.lit("textFormat").alias("name"), F.lit("html").alias("value")),
    )
    return videos.select(F.lit("comment").alias("entity"), F.lit(url).alias("request_url"), params.alias("params"), "video_id")


def fetch(requests: DataFrame, transport_factory: Callable[[], Transport], tasks: int | None = None) -> DataFrame:
    """Fetch every request; one landed response row per request."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()
        for batch in batches:
            statuses, bodies, stamps = [], [], []
            notes = zip(batch.pop("note")) if "note" in batch else repeat(())
            for url, params, note in zip(batch["request_url"], batch["params"], notes):
                pairs = [(p["name"], p["value"]) for p in params] if params is not None else []
                try:
                    status, body = transport(url, pairs, *note)
                except Exception as exc:
                    status, body = 599, f"transport error: {type(exc).__name__}: {exc}"
                statuses.append(int(status))
                bodies.append(body)
                stamps.append(pd.Timestamp(datetime.now(timezone.utc)))
            yield batch.assign(status=statuses, body=bodies, fetched_at=stamps)

    spread = requests.repartition(tasks) if tasks else requests
    fetched = spread.mapInPandas(run, FETCHED_SCHEMA)
    rid = F.xxhash64("entity", "request_url", F.to_json("params"), "video_id", "fetched_at")
    return fetched.select(
        rid.alias("response_id"), "entity", "request_url", "params", "video_id", "status", "body", "fetched_at"
    )


def fetch_run(
    spark: SparkSession,
    transport_factory: Callable[[], Transport],
    video_url: str,
    comment_url: str,
    category_url: str,
    region: str,
    tasks: int | None = None,
) -> DataFrame:
    """All responses of one run: chart, comments of accepted videos, categories."""
    charts, categories = chart_requests(spark, video_url, region), category_requests(spark, category_url, region)
    return fetch_charts(charts, categories, comment_url, transport_factory, tasks)


def fetch_charts(
    charts: DataFrame,
    categories: DataFrame,
    comment_url: str,
    transport_factory: Callable[[], Transport],
    tasks: int | None = None,
    notes: DataFrame | None = None,
) -> DataFrame:
    """All responses to any number of chart requests, to the comment requests that
    follow from their accepted videos, and to category requests.

    ``notes`` (video_id, note; one row per video) go with the comment requests.
    The responses are stored under the shared folder and read back, so no request
    is sent again when the result is used more than once.
    """
    spark = charts.sparkSession
    run = new_run_dir(spark, "fetch")

    def land(responses: DataFrame, name: str) -> DataFrame:
        responses.write.parquet(f"{run}/{name}")
        return spark.read.schema(responses.schema).parquet(f"{run}/{name}")

    landed = land(fetch(charts, transport_factory), "charts")
    requests = comment_requests(rs.flatten_videos(landed).select("video_id"), comment_url)
    if notes is not None:
        requests = requests.join(notes, "video_id", "left").select(*requests.columns, "note")
    comments = fetch(requests, transport_factory, tasks)
    return landed.unionByName(land(comments.unionByName(fetch(categories, transport_factory)), "others"))
