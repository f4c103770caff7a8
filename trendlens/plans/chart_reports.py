"""Reports over the chart history (``popular_video``) and the category table.

All of them are plain aggregations and windows. Windows partition by video or
by snapshot hour; a hot video appears once per run, so a video's partition
holds one row per run it appeared in, which stays small however many runs the
history spans. Each report has DuckDB SQL beside it that states its result
independently; the tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.time import HOUR, floor_hour_value, hour_floor, hours_as_double, hours_between, ts_lit
from trendlens.operators.joins import small_side
from trendlens.operators.snapshots import latest_hour
from trendlens.plans.marts import video_metadata_mart
from trendlens.session import run_clock, warehouse_dir
from trendlens.sinks import tables as sink
from trendlens.sources.tables import Tables


def _stamped(df: DataFrame) -> DataFrame:
    return df.where(F.col("created_at").isNotNull())


# --- latest_snapshot_hour -------------------------------------------------

LATEST_SNAPSHOT_HOUR_SQL = """
WITH h AS (
  SELECT 'popular_video' AS table_name, date_trunc('hour', max(created_at)) AS latest_hour FROM popular_video
  UNION ALL
  SELECT 'video_comment', date_trunc('hour', max(created_at)) FROM video_comment
), rows AS (
  SELECT 'popular_video' AS table_name, created_at FROM popular_video
  UNION ALL
  SELECT 'video_comment', created_at FROM video_comment
)
SELECT h.table_name, h.latest_hour,
       count(r.created_at)::BIGINT AS rows_in_hour,
       count(DISTINCT r.created_at)::BIGINT AS runs_in_hour
FROM h LEFT JOIN rows r
  ON r.table_name = h.table_name AND date_trunc('hour', r.created_at) = h.latest_hour
GROUP BY h.table_name, h.latest_hour
"""


def latest_snapshot_hour(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Per history table: its newest snapshot hour, rows and runs in that hour."""
    parts = []
    for name, df in (("popular_video", videos), ("video_comment", comments)):
        hour = latest_hour(df)
        if hour is None:
            part = df.sparkSession.createDataFrame(
                [(name, None, 0, 0)],
                "table_name string, latest_hour timestamp, rows_in_hour bigint, runs_in_hour bigint",
            )
        else:
            part = (
                df.where((F.col("created_at") >= ts_lit(hour)) & (F.col("created_at") < ts_lit(hour + HOUR)))
                .agg(F.count("*").alias("rows_in_hour"), F.count_distinct("created_at").alias("runs_in_hour"))
                .select(
                    F.lit(name).alias("table_name"), ts_lit(hour).alias("latest_hour"),
                    "rows_in_hour", "runs_in_hour",
                )
            )
        parts.append(part)
    return parts[0].unionByName(parts[1])


def run_latest_snapshot_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return latest_snapshot_hour(t.videos, t.comments)


# --- hourly_snapshot_counts -----------------------------------------------

HOURLY_SNAPSHOT_COUNTS_SQL = """
WITH v AS (
  SELECT date_trunc('hour', created_at) AS snapshot_hour,
         count(DISTINCT created_at) AS video_runs, count(*) AS video_rows,
         count(DISTINCT video_id) AS distinct_videos
  FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1
), c AS (
  SELECT date_trunc('hour', created_at) AS snapshot_hour,
         count(*) AS comment_rows, count(DISTINCT video_id) AS commented_videos
  FROM video_comment WHERE created_at IS NOT NULL GROUP BY 1
)
SELECT coalesce(v.snapshot_hour, c.snapshot_hour) AS snapshot_hour,
       coalesce(video_runs, 0)::BIGINT AS video_runs, coalesce(video_rows, 0)::BIGINT AS video_rows,
       coalesce(distinct_videos, 0)::BIGINT AS distinct_videos,
       coalesce(comment_rows, 0)::BIGINT AS comment_rows,
       coalesce(commented_videos, 0)::BIGINT AS commented_videos,
       coalesce(video_runs, 0) > 1 AS rerun
FROM v FULL OUTER JOIN c ON v.snapshot_hour = c.snapshot_hour
"""


def hourly_snapshot_counts(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Runs, rows and videos stored per snapshot hour in both histories."""
    v = _stamped(videos).groupBy(hour_floor(F.col("created_at")).alias("snapshot_hour")).agg(
        F.count_distinct("created_at").alias("video_runs"),
        F.count("*").alias("video_rows"),
        F.count_distinct("video_id").alias("distinct_videos"),
    )
    c = _stamped(comments).groupBy(hour_floor(F.col("created_at")).alias("snapshot_hour")).agg(
        F.count("*").alias("comment_rows"),
        F.count_distinct("video_id").alias("commented_videos"),
    )
    zero = F.lit(0).cast("long")
    return v.join(c, "snapshot_hour", "full").select(
        "snapshot_hour",
        F.coalesce("video_runs", zero).alias("video_runs"),
        F.coalesce("video_rows", zero).alias("video_rows"),
        F.coalesce("distinct_videos", zero).alias("distinct_videos"),
        F.coalesce("comment_rows", zero).alias("comment_rows"),
        F.coalesce("commented_videos", zero).alias("commented_videos"),
        (F.coalesce("video_runs", zero) > 1).alias("rerun"),
    )


def run_hourly_snapshot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return hourly_snapshot_counts(t.videos, t.comments)


# --- missing_snapshot_hours -----------------------------------------------

MISSING_SNAPSHOT_HOURS_SQL = """
WITH hours AS (SELECT DISTINCT date_trunc('hour', created_at) AS h FROM popular_video WHERE created_at IS NOT NULL),
bounds AS (SELECT min(h) AS lo, max(h) AS hi FROM hours),
grid AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS h FROM bounds WHERE lo IS NOT NULL),
missing AS (SELECT g.h FROM grid g LEFT JOIN hours s ON g.h = s.h WHERE s.h IS NULL),
numbered AS (
  SELECT h, h - to_hours(row_number() OVER (ORDER BY h)) AS grp FROM missing
)
SELECT h AS missing_hour, min(h) OVER (PARTITION BY grp) AS gap_start,
       (count(*) OVER (PARTITION BY grp))::INTEGER AS gap_hours
FROM numbered
"""


def missing_snapshot_hours(videos: DataFrame) -> DataFrame:
    """Whole hours between the first and last stored hour with no chart rows.

    Gaps are found from the stored hours alone: each pair of consecutive stored
    hours more than one hour apart bounds one gap, which is then expanded into
    its missing hours. Work grows with the number of stored hours, not with the
    length of the calendar.
    """
    hours = _stamped(videos).select(hour_floor(F.col("created_at")).alias("h")).distinct()
    order = Window.orderBy("h")
    # One global ordering of the distinct stored hours: one row per hour of
    # history, a few thousand rows per year, so a single partition is bounded.
    gaps = (
        hours.withColumn("next_h", F.lead("h").over(order))
        .where(F.col("next_h") > F.col("h") + F.expr("INTERVAL 1 HOUR"))
        .select(
            (F.col("h") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
            (hours_between(F.col("next_h"), F.col("h")) - 1).alias("gap_hours"),
        )
    )
    return gaps.select(
        F.explode(
            F.sequence(F.col("gap_start"), F.col("gap_start") + F.make_dt_interval(hours=F.col("gap_hours") - 1), F.expr("INTERVAL 1 HOUR"))
        ).alias("missing_hour"),
        "gap_start",
        F.col("gap_hours").cast("int"),
    )


def run_missing_snapshot_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_snapshot_hours(Tables(spark, tables_dir).videos)


# --- orphan_category_videos -----------------------------------------------

ORPHAN_CATEGORY_VIDEOS_SQL = """
SELECT v.video_id, v.category_id, count(*)::BIGINT AS snapshots, max(v.created_at) AS last_seen
FROM popular_video v
WHERE NOT EXISTS (SELECT 1 FROM video_category c WHERE c.category_id = v.category_id)
GROUP BY v.video_id, v.category_id
"""


def orphan_category_videos(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """(video, category id) pairs whose id has no category row, NULL ids included."""
    ids = small_side(categories.select("category_id").distinct())
    return (
        videos.join(ids, "category_id", "left_anti")
        .groupBy("video_id", "category_id")
        .agg(F.count("*").alias("snapshots"), F.max("created_at").alias("last_seen"))
    )


def run_orphan_category_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return orphan_category_videos(t.videos, t.categories)


# --- duplicate_category_ids -----------------------------------------------

DUPLICATE_CATEGORY_IDS_SQL = """
SELECT category_id, count(*)::BIGINT AS copies,
       coalesce(list_sort(list_distinct(list(category_name) FILTER (WHERE category_name IS NOT NULL))), []) AS names
FROM video_category GROUP BY category_id HAVING count(*) >= 2
"""


def duplicate_category_ids(categories: DataFrame) -> DataFrame:
    """Category ids stored more than once, with their distinct names sorted."""
    return (
        categories.groupBy("category_id")
        .agg(F.count("*").alias("copies"), F.array_sort(F.collect_set("category_name")).alias("names"))
        .where(F.col("copies") >= 2)
    )


def run_duplicate_category_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_category_ids(Tables(spark, tables_dir).categories)


# --- category_share_latest ------------------------------------------------

def category_share(mart: DataFrame) -> DataFrame:
    """Videos, mart rows and views per category name of a video mart."""
    per = mart.groupBy("category_name").agg(
        F.count_distinct("video_id").alias("videos"),
        F.count("*").alias("mart_rows"),
        F.coalesce(F.sum("view_count"), F.lit(0).cast("long")).alias("views"),
    )
    total = Window.partitionBy()
    # One row per category: a few dozen rows share the unpartitioned window.
    grand = F.sum("views").over(total)
    return per.withColumn("view_share", F.when(grand != 0, F.col("views") / grand))


CATEGORY_SHARE_LATEST_SQL = """
WITH mart AS (
  SELECT v.video_id, c.category_name, v.view_count
  FROM popular_video v LEFT JOIN video_category c ON v.category_id = c.category_id
  WHERE date_trunc('hour', v.created_at) = (SELECT date_trunc('hour', max(created_at)) FROM popular_video)
), per AS (
  SELECT category_name, count(DISTINCT video_id)::BIGINT AS videos, count(*)::BIGINT AS mart_rows,
         coalesce(sum(view_count), 0)::BIGINT AS views
  FROM mart GROUP BY category_name
)
SELECT category_name, videos, mart_rows, views,
       CASE WHEN sum(views) OVER () <> 0 THEN views / sum(views) OVER () END AS view_share
FROM per
"""


def run_category_share_latest(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return category_share(video_metadata_mart(t.videos, t.categories, now or run_clock()))


# --- top_videos_per_hour --------------------------------------------------

TOP_VIDEOS_PER_HOUR_SQL = """
WITH per AS (
  SELECT date_trunc('hour', created_at) AS snapshot_hour, video_id, max(view_count) AS views
  FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, (rank() OVER (PARTITION BY snapshot_hour ORDER BY views DESC NULLS LAST))::INTEGER AS rank FROM per
)
SELECT snapshot_hour, video_id, views, rank FROM ranked WHERE rank <= 5
"""


def top_videos_per_hour(videos: DataFrame, k: int = 5) -> DataFrame:
    """Per snapshot hour the videos ranked by views, ties sharing a rank, rank <= k."""
    per = _stamped(videos).groupBy(hour_floor(F.col("created_at")).alias("snapshot_hour"), "video_id").agg(
        F.max("view_count").alias("views")
    )
    order = Window.partitionBy("snapshot_hour").orderBy(F.col("views").desc_nulls_last())
    return per.withColumn("rank", F.rank().over(order)).where(F.col("rank") <= k)


def run_top_videos_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_videos_per_hour(Tables(spark, tables_dir).videos)


# --- view_count_deltas ----------------------------------------------------

def collapsed_snapshots(videos: DataFrame) -> DataFrame:
    """One row per (video, run stamp) with the greatest of each counter."""
    return _stamped(videos).groupBy("video_id", "created_at").agg(
        F.max("view_count").alias("view_count"),
        F.max("like_count").alias("like_count"),
        F.max("comment_count").alias("comment_count"),
    )


VIEW_COUNT_DELTAS_SQL = """
WITH s AS (
  SELECT video_id, created_at, max(view_count) AS v, max(like_count) AS l, max(comment_count) AS c
  FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *, lag(created_at) OVER (PARTITION BY video_id ORDER BY created_at) AS prev_created_at,
         lag(v) OVER (PARTITION BY video_id ORDER BY created_at) AS pv,
         lag(l) OVER (PARTITION BY video_id ORDER BY created_at) AS pl,
         lag(c) OVER (PARTITION BY video_id ORDER BY created_at) AS pc
  FROM s
)
SELECT video_id, created_at, prev_created_at, (v - pv)::BIGINT AS view_delta, (l - pl)::BIGINT AS like_delta,
       (c - pc)::BIGINT AS comment_delta,
       (v - pv) / (epoch_us(created_at) - epoch_us(prev_created_at)) * 3600000000.0 AS views_per_hour
FROM w WHERE prev_created_at IS NOT NULL
"""


def view_count_deltas(videos: DataFrame) -> DataFrame:
    """Counter growth between consecutive snapshots of each video."""
    s = collapsed_snapshots(videos)
    order = Window.partitionBy("video_id").orderBy("created_at")
    lagged = s.select(
        "video_id", "created_at",
        F.lag("created_at").over(order).alias("prev_created_at"),
        (F.col("view_count") - F.lag("view_count").over(order)).alias("view_delta"),
        (F.col("like_count") - F.lag("like_count").over(order)).alias("like_delta"),
        (F.col("comment_count") - F.lag("comment_count").over(order)).alias("comment_delta"),
    ).where(F.col("prev_created_at").isNotNull())
    return lagged.withColumn(
        "views_per_hour", F.col("view_delta") / hours_as_double(F.col("created_at"), F.col("prev_created_at"))
    )


def run_view_count_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return view_count_deltas(Tables(spark, tables_dir).videos)


# --- video_trend_history --------------------------------------------------

VIDEO_TREND_HISTORY_SQL = """
WITH h AS (SELECT DISTINCT video_id, date_trunc('hour', created_at) AS hr FROM popular_video WHERE created_at IS NOT NULL),
g AS (SELECT video_id, hr, hr - to_hours(row_number() OVER (PARTITION BY video_id ORDER BY hr)) AS grp FROM h),
s AS (SELECT video_id, grp, count(*) AS len FROM g GROUP BY 1, 2),
agg AS (SELECT video_id, min(hr) AS first_hour, max(hr) AS last_hour, count(*)::BIGINT AS hours_trending FROM h GROUP BY 1),
st AS (SELECT video_id, count(*)::BIGINT AS stretches, max(len)::BIGINT AS longest_stretch_hours FROM s GROUP BY 1),
pk AS (SELECT video_id, max(view_count) AS peak_views FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1)
SELECT agg.video_id, first_hour, last_hour, hours_trending, stretches, longest_stretch_hours, peak_views
FROM agg JOIN st USING (video_id) JOIN pk USING (video_id)
"""


def video_trend_history(videos: DataFrame) -> DataFrame:
    """Hours on the chart, stretches of consecutive hours and peak views per video.

    Consecutive hours share ``hour - row_number`` (the gaps-and-islands trick),
    so stretches come from one window and two aggregations.
    """
    rows = _stamped(videos)
    peaks = rows.groupBy("video_id").agg(F.max("view_count").alias("peak_views"))
    hours = rows.select("video_id", hour_floor(F.col("created_at")).alias("hr")).distinct()
    order = Window.partitionBy("video_id").orderBy("hr")
    islands = hours.withColumn(
        "grp", F.unix_micros("hr") - F.row_number().over(order) * F.lit(3_600_000_000)
    )
    stretches = islands.groupBy("video_id", "grp").agg(
        F.min("hr").alias("s_first"), F.max("hr").alias("s_last"), F.count("*").alias("len")
    )
    per_video = stretches.groupBy("video_id").agg(
        F.min("s_first").alias("first_hour"),
        F.max("s_last").alias("last_hour"),
        F.sum("len").alias("hours_trending"),
        F.count("*").alias("stretches"),
        F.max("len").alias("longest_stretch_hours"),
    )
    return per_video.join(peaks, "video_id").select(
        "video_id", "first_hour", "last_hour", F.col("hours_trending").cast("long"),
        "stretches", "longest_stretch_hours", "peak_views",
    )


def run_video_trend_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_trend_history(Tables(spark, tables_dir).videos)


# --- time_to_trend --------------------------------------------------------

TIME_TO_TREND_SQL = """
SELECT video_id, min(published_at) AS published_at, min(created_at) AS first_seen,
       (epoch_us(min(created_at)) - epoch_us(min(published_at))) / 3600000000.0 AS hours_to_trend
FROM popular_video GROUP BY video_id HAVING min(created_at) IS NOT NULL
"""


def time_to_trend(videos: DataFrame) -> DataFrame:
    """Hours from publication to a video's first appearance on the chart."""
    per = videos.groupBy("video_id").agg(
        F.min("published_at").alias("published_at"), F.min("created_at").alias("first_seen")
    ).where(F.col("first_seen").isNotNull())
    return per.withColumn("hours_to_trend", hours_as_double(F.col("first_seen"), F.col("published_at")))


def run_time_to_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_to_trend(Tables(spark, tables_dir).videos)


# --- chart_churn ----------------------------------------------------------

CHART_CHURN_SQL = """
WITH s AS (SELECT DISTINCT date_trunc('hour', created_at) AS h, video_id FROM popular_video WHERE created_at IS NOT NULL),
hours AS (SELECT DISTINCT h FROM s),
pairs AS (SELECT h, lag(h) OVER (ORDER BY h) AS prev_hour FROM hours)
SELECT p.h AS snapshot_hour, p.prev_hour,
  (SELECT count(*) FROM s a WHERE a.h = p.h AND a.video_id NOT IN (SELECT video_id FROM s b WHERE b.h = p.prev_hour))::BIGINT AS entered,
  (SELECT count(*) FROM s b WHERE b.h = p.prev_hour AND b.video_id NOT IN (SELECT video_id FROM s a WHERE a.h = p.h))::BIGINT AS exited,
  (SELECT count(*) FROM s a WHERE a.h = p.h AND a.video_id IN (SELECT video_id FROM s b WHERE b.h = p.prev_hour))::BIGINT AS stayed,
  ((epoch_us(p.h) - epoch_us(p.prev_hour)) / 3600000000)::INTEGER AS hours_between
FROM pairs p WHERE p.prev_hour IS NOT NULL
"""


def chart_churn(videos: DataFrame) -> DataFrame:
    """Videos entering, leaving and staying between consecutive stored hours.

    Each (video, hour) membership is matched with the same video's membership in
    the previous stored hour by an equi-join on (video, previous hour); no pairs
    of hours or videos are formed beyond that.
    """
    members = _stamped(videos).select("video_id", hour_floor(F.col("created_at")).alias("h")).distinct()
    # The distinct stored hours form one small ordered list (one row per hour).
    hours = members.select("h").distinct()
    prev = hours.withColumn("prev_hour", F.lag("h").over(Window.orderBy("h")))
    prev_of = small_side(prev)
    cur = members.join(prev_of, "h")  # adds prev_hour to each membership
    here = cur.select("video_id", "h", "prev_hour")
    before = members.select("video_id", F.col("h").alias("prev_hour"), F.lit(True).alias("was_there"))
    entered_stayed = (
        here.where(F.col("prev_hour").isNotNull())
        .join(before, ["video_id", "prev_hour"], "left")
        .groupBy("h", "prev_hour")
        .agg(
            F.sum(F.when(F.col("was_there").isNull(), 1).otherwise(0)).cast("long").alias("entered"),
            F.sum(F.when(F.col("was_there"), 1).otherwise(0)).cast("long").alias("stayed"),
        )
    )
    # A video of hour p that is absent from the hour after p has exited.
    next_of = prev.where(F.col("prev_hour").isNotNull()).select(F.col("prev_hour").alias("h"), F.col("h").alias("next_hour"))
    after = members.select("video_id", F.col("h").alias("next_hour"), F.lit(True).alias("is_there"))
    exited = (
        members.join(small_side(next_of), "h")
        .join(after, ["video_id", "next_hour"], "left")
        .groupBy(F.col("next_hour").alias("h"))
        .agg(F.sum(F.when(F.col("is_there").isNull(), 1).otherwise(0)).cast("long").alias("exited"))
    )
    return (
        prev.where(F.col("prev_hour").isNotNull())
        .join(entered_stayed.drop("prev_hour"), "h", "left")
        .join(exited, "h", "left")
        .select(
            F.col("h").alias("snapshot_hour"), "prev_hour",
            F.coalesce("entered", F.lit(0).cast("long")).alias("entered"),
            F.coalesce("exited", F.lit(0).cast("long")).alias("exited"),
            F.coalesce("stayed", F.lit(0).cast("long")).alias("stayed"),
            hours_between(F.col("h"), F.col("prev_hour")).alias("hours_between"),
        )
    )


def run_chart_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chart_churn(Tables(spark, tables_dir).videos)


# --- engagement_rank_per_category -----------------------------------------

def engagement_rank(mart: DataFrame) -> DataFrame:
    """Rank a video mart's videos within each category by likes per view."""
    per = mart.groupBy("category_name", "video_id").agg(
        F.max("view_count").alias("view_count"), F.max("like_count").alias("like_count")
    )
    rate = F.when(
        F.col("like_count").isNotNull() & F.col("view_count").isNotNull() & (F.col("view_count") != 0),
        F.col("like_count").cast("double") / F.col("view_count").cast("double"),
    )
    order = Window.partitionBy("category_name").orderBy(F.col("like_rate").desc_nulls_last())
    return per.withColumn("like_rate", rate).withColumn("like_rank", F.dense_rank().over(order))


ENGAGEMENT_RANK_PER_CATEGORY_SQL = """
WITH mart AS (
  SELECT v.video_id, c.category_name, v.view_count, v.like_count
  FROM popular_video v LEFT JOIN video_category c ON v.category_id = c.category_id
  WHERE date_trunc('hour', v.created_at) = (SELECT date_trunc('hour', max(created_at)) FROM popular_video)
), per AS (
  SELECT category_name, video_id, max(view_count) AS view_count, max(like_count) AS like_count
  FROM mart GROUP BY 1, 2
), r AS (
  SELECT *, CASE WHEN like_count IS NOT NULL AND view_count IS NOT NULL AND view_count <> 0
                 THEN like_count::DOUBLE / view_count::DOUBLE END AS like_rate FROM per
)
SELECT category_name, video_id, view_count, like_count, like_rate,
       (dense_rank() OVER (PARTITION BY category_name ORDER BY like_rate DESC NULLS LAST))::INTEGER AS like_rank
FROM r
"""


def run_engagement_rank_per_category(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return engagement_rank(video_metadata_mart(t.videos, t.categories, now or run_clock()))


# --- videos_without_comments ----------------------------------------------

VIDEOS_WITHOUT_COMMENTS_SQL = """
WITH s AS (
  SELECT video_id, created_at, max(comment_count) AS comment_count,
         bool_and(comment_count IS NULL) AS comments_off
  FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1, 2
)
SELECT s.video_id, s.created_at, s.comment_count, s.comments_off FROM s
WHERE NOT EXISTS (
  SELECT 1 FROM video_comment c WHERE c.video_id = s.video_id
    AND c.created_at >= s.created_at AND c.created_at < s.created_at + INTERVAL 5 MINUTE)
"""

RUN_WINDOW_MINUTES = 5


def videos_without_comments(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Video snapshots whose run stored no comment for the video.

    A run stores its comments within five minutes after its videos. The match is
    an equi-join on (video, 5-minute bucket) against the comment runs of the
    same and the next bucket, then a range check, so no video is paired with
    comment runs outside its own few minutes.
    """
    snaps = _stamped(videos).groupBy("video_id", "created_at").agg(
        F.max("comment_count").alias("comment_count"),
        F.bool_and(F.col("comment_count").isNull()).alias("comments_off"),
    )
    bucket_us = RUN_WINDOW_MINUTES * 60 * 1_000_000
    runs = _stamped(comments).select("video_id", F.col("created_at").alias("c_at")).distinct()
    runs = runs.withColumn("bucket", F.floor(F.unix_micros("c_at") / bucket_us))
    probe = snaps.withColumn("b0", F.floor(F.unix_micros("created_at") / bucket_us)).select(
        "video_id", "created_at", F.explode(F.array(F.col("b0"), F.col("b0") + 1)).alias("bucket")
    )
    matched = (
        probe.join(runs, ["video_id", "bucket"])
        .where((F.col("c_at") >= F.col("created_at")) & (F.col("c_at") < F.col("created_at") + F.expr(f"INTERVAL {RUN_WINDOW_MINUTES} MINUTES")))
        .select("video_id", "created_at")
        .distinct()
    )
    return snaps.join(matched, ["video_id", "created_at"], "left_anti").select(
        "video_id", "created_at", "comment_count", "comments_off"
    )


def run_videos_without_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return videos_without_comments(t.videos, t.comments)


# --- latest_video_state ---------------------------------------------------

LATEST_VIDEO_STATE_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC NULLS LAST,
        view_count DESC NULLS LAST, like_count DESC NULLS LAST, comment_count DESC NULLS LAST,
        title DESC NULLS LAST, thumbnail_url DESC NULLS LAST, category_id DESC NULLS LAST,
        published_at DESC NULLS LAST) AS rn,
    min(created_at) OVER (PARTITION BY video_id) AS first_seen,
    max(created_at) OVER (PARTITION BY video_id) AS last_seen,
    count(*) OVER (PARTITION BY video_id) AS snapshots
  FROM popular_video
)
SELECT video_id, title, thumbnail_url, category_id, view_count, comment_count, like_count, published_at,
       first_seen, last_seen, snapshots::BIGINT AS snapshots
FROM ranked WHERE rn = 1
"""

_STATE_FIELDS = ["title", "thumbnail_url", "category_id", "view_count", "comment_count", "like_count", "published_at"]


def latest_video_state(videos: DataFrame) -> DataFrame:
    """One current row per video: its newest snapshot plus first/last seen.

    Computed as a single aggregation with ``max`` over an ordered struct, so
    partial aggregation runs map-side and a video's many snapshots never have to
    meet in one task. The same aggregation merges a new batch into an existing
    state (see ``merge_video_state``).
    """
    return _state_of(_as_state_rows(videos))


def _as_state_rows(videos: DataFrame) -> DataFrame:
    return videos.select(
        "video_id",
        F.struct(
            F.col("created_at").isNotNull().alias("has_stamp"),
            F.col("created_at"),
            # Greatest counters win among duplicate listings of one run; NULL
            # counters lose (false < true).
            F.col("view_count").isNotNull().alias("v_ok"), F.col("view_count"),
            F.col("like_count").isNotNull().alias("l_ok"), F.col("like_count"),
            F.col("comment_count").isNotNull().alias("c_ok"), F.col("comment_count"),
            *[F.col(c) for c in ["title", "thumbnail_url", "category_id", "published_at"]],
        ).alias("best"),
        F.col("created_at").alias("first_seen"),
        F.col("created_at").alias("last_seen"),
        F.lit(1).cast("long").alias("snapshots"),
    )


def _state_of(rows: DataFrame) -> DataFrame:
    agg = rows.groupBy("video_id").agg(
        F.max("best").alias("best"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("snapshots").alias("snapshots"),
    )
    return agg.select("video_id", *[F.col(f"best.{c}").alias(c) for c in _STATE_FIELDS], "first_seen", "last_seen", "snapshots")


def merge_video_state(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge new chart rows into a ``latest_video_state`` result.

    Equal to recomputing over the old rows plus the batch: the state rows are
    turned back into partial aggregates and combined with the batch's.
    """
    as_rows = state.select(
        "video_id",
        F.struct(
            F.col("last_seen").isNotNull().alias("has_stamp"), F.col("last_seen").alias("created_at"),
            F.col("view_count").isNotNull().alias("v_ok"), F.col("view_count"),
            F.col("like_count").isNotNull().alias("l_ok"), F.col("like_count"),
            F.col("comment_count").isNotNull().alias("c_ok"), F.col("comment_count"),
            *[F.col(c) for c in ["title", "thumbnail_url", "category_id", "published_at"]],
        ).alias("best"),
        "first_seen", "last_seen", "snapshots",
    )
    return _state_of(as_rows.unionByName(_as_state_rows(batch)))


def update_video_dimension(videos: DataFrame, warehouse: str) -> DataFrame:
    """Merge the state of all videos in ``videos``, a whole history, into the
    stored table ``video_dimension`` by video_id; returns the rows of these videos.

    Videos that the history no longer holds keep their last state. A rerun gives
    the same table.
    """
    state = latest_video_state(videos)
    stored = sink.current(videos.sparkSession, warehouse, "video_dimension")
    ids = videos.select(F.col("video_id").alias("_id")).distinct()
    same = F.col("video_id").eqNullSafe(F.col("_id"))
    if stored is not None:
        state = stored.join(ids, same, "left_anti").unionByName(state)
    return sink.publish(state, warehouse, "video_dimension").join(ids, same, "left_semi")


def run_latest_video_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return update_video_dimension(Tables(spark, tables_dir).videos, warehouse_dir(spark))


# --- video_title_history --------------------------------------------------

VIDEO_TITLE_HISTORY_SQL = """
WITH s AS (SELECT video_id, created_at, max(title) AS title FROM popular_video WHERE created_at IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, lag(title) OVER w AS prev_title, row_number() OVER w AS rn FROM s WINDOW w AS (PARTITION BY video_id ORDER BY created_at)),
starts AS (SELECT video_id, created_at AS valid_from, title FROM m WHERE rn = 1 OR prev_title IS DISTINCT FROM title)
SELECT video_id, title, valid_from, lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from) AS valid_to,
       lead(valid_from) OVER (PARTITION BY video_id ORDER BY valid_from) IS NULL AS is_current
FROM starts
"""


def video_title_history(videos: DataFrame) -> DataFrame:
    """Validity intervals of each video's title; a returning title opens a new period."""
    s = _stamped(videos).groupBy("video_id", "created_at").agg(F.max("title").alias("title"))
    order = Window.partitionBy("video_id").orderBy("created_at")
    starts = s.withColumn("prev_title", F.lag("title").over(order)).withColumn("rn", F.row_number().over(order)).where(
        (F.col("rn") == 1) | ~F.col("prev_title").eqNullSafe(F.col("title"))
    )
    periods = Window.partitionBy("video_id").orderBy("created_at")
    return starts.select(
        "video_id", "title", F.col("created_at").alias("valid_from"),
        F.lead("created_at").over(periods).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def run_video_title_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_title_history(Tables(spark, tables_dir).videos)


# --- duplicate_history_rows -----------------------------------------------

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT 'popular_video' AS table_name, video_id, created_at, count(*)::BIGINT AS copies
FROM popular_video GROUP BY ALL_COLUMNS_V HAVING count(*) >= 2
UNION ALL
SELECT 'video_comment', video_id, created_at, count(*)::BIGINT
FROM video_comment GROUP BY ALL_COLUMNS_C HAVING count(*) >= 2
""".replace(
    "ALL_COLUMNS_V", "video_id, title, thumbnail_url, category_id, view_count, comment_count, like_count, published_at, created_at, updated_at"
).replace(
    "ALL_COLUMNS_C", "video_id, text_display, author_display_name, published_at, like_count, created_at, updated_at"
)


def duplicate_history_rows(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Groups of history rows identical in every column, with their copy count."""
    def dups(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy(*df.columns).agg(F.count("*").alias("copies")).where(F.col("copies") >= 2)
            .select(F.lit(name).alias("table_name"), "video_id", "created_at", "copies")
        )
    return dups(videos, "popular_video").unionByName(dups(comments, "video_comment"))


def run_duplicate_history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return duplicate_history_rows(t.videos, t.comments)


# --- video_metadata_as_of -------------------------------------------------

def run_video_metadata_as_of(
    spark: SparkSession, tables_dir: str, hour: datetime | None = None, now: datetime | None = None
) -> DataFrame:
    """The video mart as it was for ``hour`` (default: the newest stored hour)."""
    t = Tables(spark, tables_dir)
    if hour is None:
        hour = latest_hour(t.videos)
        if hour is None:
            return video_metadata_mart(t.videos, t.categories, now or run_clock())
    return video_metadata_mart(t.videos, t.categories, now or run_clock(), floor_hour_value(hour))


# --- title_hashtags -------------------------------------------------------

HASHTAG = r"#([\p{L}\p{N}_]+)"

TITLE_HASHTAGS_SQL = r"""
WITH vt AS (SELECT DISTINCT video_id, title FROM popular_video),
tags AS (SELECT DISTINCT video_id, lower(unnest(regexp_extract_all(title, '#([\p{L}\p{N}_]+)', 1))) AS tag FROM vt),
ids AS (SELECT DISTINCT video_id, category_id FROM popular_video),
named AS (
  SELECT t.video_id, c.category_name, t.tag
  FROM tags t JOIN ids i ON t.video_id = i.video_id
  LEFT JOIN video_category c ON i.category_id = c.category_id
)
SELECT category_name, tag, count(DISTINCT video_id)::BIGINT AS videos FROM named GROUP BY 1, 2
"""


def title_hashtags(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct videos per (category name, hashtag) over all stored titles.

    A video's tags (from any of its titles) count under every category of any of
    its stored category ids; the pairing is per video, so it stays small.
    """
    tags = (
        videos.select("video_id", "title").distinct()
        .select("video_id", F.explode(F.regexp_extract_all("title", F.lit(HASHTAG), 1)).alias("tag"))
        .select("video_id", F.lower("tag").alias("tag"))
        .distinct()
    )
    ids = videos.select("video_id", "category_id").distinct()
    names = small_side(categories.select("category_id", "category_name"))
    return (
        tags.join(ids, "video_id")
        .join(names, "category_id", "left")
        .groupBy("category_name", "tag")
        .agg(F.count_distinct("video_id").alias("videos"))
    )


def run_title_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return title_hashtags(t.videos, t.categories)
