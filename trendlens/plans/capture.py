"""What the hourly runs captured of the comments: gaps in time, and threads put
together again from their pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.time import hours_as_double
from trendlens.operators.intervals import gaps_between
from trendlens.sources import responses as rs
from trendlens.sources.tables import Tables

# --- comment gaps ---------------------------------------------------------

COMMENT_CAPTURE_GAPS_SQL = """
WITH runs AS (
  SELECT video_id, created_at AS ended, min(published_at) AS began
  FROM video_comment GROUP BY 1, 2 HAVING min(published_at) <= created_at
), reached AS (
  SELECT video_id, began, max(ended) OVER (
    PARTITION BY video_id ORDER BY began, ended ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start
  FROM runs
)
SELECT video_id, gap_start, began AS gap_end, (epoch_us(began) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM reached WHERE began > gap_start
"""


def comment_capture_gaps(comments: DataFrame) -> DataFrame:
    """Times between captured comments of a video in which no run captured any.

    A run keeps only a video's newest comments, so it covers the time from the oldest
    of them up to the run. Each run is reduced to that interval before the shuffle;
    what is sorted per video is its runs, not its comments. Later runs may close a gap
    between earlier ones.
    """
    runs = comments.groupBy("video_id", F.col("created_at").alias("ended")).agg(F.min("published_at").alias("began"))
    gaps = gaps_between(runs.where("began <= ended"), "video_id", "began", "ended")
    return gaps.withColumn("gap_hours", hours_as_double(F.col("gap_end"), F.col("gap_start")))


def run_comment_capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_capture_gaps(Tables(spark, tables_dir).comments)


# --- reply threads --------------------------------------------------------

_TEXT = "CASE WHEN json_type({0}, '{1}') <> 'NULL' THEN json_extract_string({0}, '{1}') END"
_AT = (
    "CASE WHEN json_type({0}, '{1}') = 'VARCHAR' AND regexp_full_match(json_extract_string({0}, '{1}'), "
    r"'\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?(Z|[+-]00:?00)') "
    "THEN try_cast(json_extract_string({0}, '{1}') AS TIMESTAMPTZ) END"
)
_NUMBER = (
    "CASE WHEN json_type({0}, '{1}') IN ('BIGINT', 'UBIGINT') OR (json_type({0}, '{1}') = 'VARCHAR' AND "
    "regexp_full_match(json_extract_string({0}, '{1}'), '[0-9]+')) THEN try_cast(json_extract_string({0}, '{1}') AS BIGINT) END"
)
_TOP = "$.snippet.topLevelComment"

COMMENT_REPLY_THREADS_SQL = f"""
WITH landed AS (
  SELECT DISTINCT response_id, entity, video_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM thread_response
), items AS (
  SELECT * EXCLUDE (doc), unnest(range(json_array_length(doc, '$.items')::BIGINT)) AS pos,
    unnest(json_extract(doc, '$.items[*]')) AS item
  FROM landed WHERE json_type(doc, '$.items') = 'ARRAY'
), threads AS (
  SELECT {_TEXT.format("item", _TOP + ".id")} AS thread_id, * FROM items WHERE entity = 'thread'
), found AS (
  SELECT thread_id, unnest(json_extract(item, '$.replies.comments[*]')) AS reply FROM threads
  UNION ALL
  SELECT {_TEXT.format("item", "$.snippet.parentId")}, item FROM items WHERE entity = 'reply'
), replies AS (
  SELECT thread_id, {_TEXT.format("reply", "$.id")} AS reply_id,
    {_TEXT.format("reply", "$.snippet.authorDisplayName")} AS author, {_AT.format("reply", "$.snippet.publishedAt")} AS published_at
  FROM found
), counted AS (
  SELECT thread_id, count(DISTINCT reply_id) AS landed_replies, count(DISTINCT author) AS repliers,
    min(published_at) AS first_reply_at, max(published_at) AS last_reply_at
  FROM replies WHERE reply_id IS NOT NULL GROUP BY 1
), newest AS (
  SELECT * FROM threads WHERE thread_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY thread_id ORDER BY fetched_at DESC, response_id DESC, pos DESC) = 1
)
SELECT thread_id, video_id, {_TEXT.format("item", _TOP + ".snippet.textDisplay")} AS text_display,
  {_TEXT.format("item", _TOP + ".snippet.authorDisplayName")} AS author_display_name,
  {_NUMBER.format("item", "$.snippet.totalReplyCount")} AS reported_replies,
  coalesce(landed_replies, 0) AS landed_replies, coalesce(repliers, 0) AS repliers, first_reply_at, last_reply_at
FROM newest LEFT JOIN counted USING (thread_id)
"""


def comment_reply_threads(responses: DataFrame) -> DataFrame:
    """One row per top-level comment that landed: its newest text, author and reported
    replies, and the replies found for it in any page.

    Replies land inside their thread and in pages of their own, many times over. Each
    item becomes one row per thread it tells about, as the comment itself or as a
    reply. All figures are maxima, minima and distinct counts, which a response that
    is delivered twice doesn't change, so bodies are neither deduplicated nor shuffled.
    A thread with very many replies is first merged by reply and author.
    """
    def text(of: str, path: str):
        return rs.as_text(rs.path_of(of, path))

    top = "snippet.topLevelComment"
    items = rs.parsed(responses.where(F.col("entity").isin("thread", "reply"))).select(
        "entity", "video_id", "fetched_at", "response_id", F.posexplode("items").alias("pos", "item")
    )
    inside = F.when(F.col("entity") == "thread", F.expr("try_variant_get(item, '$.replies.comments', 'array<variant>')")).otherwise(
        F.array("item")
    )
    newest = F.struct(
        "fetched_at", "response_id", "pos", "video_id", text("item", f"{top}.snippet.textDisplay").alias("text_display"),
        text("item", f"{top}.snippet.authorDisplayName").alias("author_display_name"),
        rs.as_counter(rs.path_of("item", "snippet.totalReplyCount")).alias("reported_replies"),
    )
    is_thread = F.col("entity") == "thread"
    threads = items.where(is_thread).select(text("item", f"{top}.id").alias("thread_id"), newest.alias("newest"))
    replies = items.select(
        F.when(is_thread, text("item", f"{top}.id")).otherwise(text("item", "snippet.parentId")).alias("thread_id"),
        F.explode(inside).alias("reply"),
    ).select(
        "thread_id", text("reply", "id").alias("reply_id"), text("reply", "snippet.authorDisplayName").alias("author"),
        rs.as_instant(rs.path_of("reply", "snippet.publishedAt")).alias("published_at"),
    ).where("reply_id is not null")
    merged = replies.groupBy("thread_id", "reply_id", "author").agg(
        F.min("published_at").alias("first"), F.max("published_at").alias("last")
    )
    both = threads.unionByName(merged, allowMissingColumns=True).where("thread_id is not null")
    found = both.groupBy("thread_id").agg(
        F.max("newest").alias("newest"), F.count_distinct("reply_id").alias("landed_replies"),
        F.count_distinct("author").alias("repliers"), F.min("first").alias("first_reply_at"), F.max("last").alias("last_reply_at"),
    )
    return found.where("newest is not null").select(
        "thread_id", "newest.video_id", "newest.text_display", "newest.author_display_name", "newest.reported_replies",
        "landed_replies", "repliers", "first_reply_at", "last_reply_at",
    )


def run_comment_reply_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_reply_threads(Tables(spark, tables_dir).read("thread_response"))
