"""Reports over the comment history (``video_comment``).

Most reports count each comment once: every run re-stores the newest comments
of each video, so the history holds many copies of one comment. The collapse to
distinct comments is an aggregation keyed by the whole comment identity, which
spreads even the hottest video over all partitions. Text features are native
regex expressions evaluated in the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.text import (
    SUMMARY_GATE_WORDS, WS_CLASS, clean_text, normalized_text, word_count,
)
from trendlens.functions.time import hour_floor
from trendlens.operators.comments import IDENTITY, comment_history, distinct_comments
from trendlens.operators.joins import small_side
from trendlens.operators.lexicon import with_emotion, with_sentiment
from trendlens.operators.ranking import rank_at_most, sample_per_group
from trendlens.operators.tokens import explode_tokens
from trendlens.sinks import tables as sink
from trendlens.session import ensure_checkpoint_dir, warehouse_dir
from trendlens.sources.tables import SCHEMAS, Tables

# DuckDB spelling of the white-space class and the cleaning steps, shared by the
# DuckDB SQL below.
_WS_SQL = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"
_CLEAN_SQL = (
    "coalesce(regexp_replace(regexp_replace(regexp_replace(text_display, '<[^>]+>', '', 'g'), "
    "'&#[0-9]+;', '', 'g'), '\\A" + _WS_SQL + "+|" + _WS_SQL + "+\\z', '', 'g'), '')"
)
_WORDS_SQL = "regexp_extract_all(clean_text, '[^" + _WS_SQL[1:-1] + "]+')"


def _sql(template: str) -> str:
    return template.replace("{CLEAN}", _CLEAN_SQL).replace("{WORDS}", _WORDS_SQL).replace("{WS}", _WS_SQL)


# --- clean_comment_text ---------------------------------------------------

CLEAN_COMMENT_TEXT_SQL = _sql("SELECT video_id, created_at, text_display, {CLEAN} AS clean_text FROM video_comment")


def clean_comment_text(comments: DataFrame) -> DataFrame:
    """Every comment row with its cleaned text."""
    return comments.select("video_id", "created_at", "text_display", clean_text(F.col("text_display")).alias("clean_text"))


def run_clean_comment_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_comment_text(Tables(spark, tables_dir).comments)


# --- comment_word_count ---------------------------------------------------

COMMENT_WORD_COUNT_SQL = _sql("""
WITH c AS (SELECT video_id, created_at, text_display, {CLEAN} AS clean_text FROM video_comment)
SELECT video_id, created_at, text_display, len({WORDS})::INTEGER AS word_count,
       len({WORDS}) > 512 AS needs_summary
FROM c
""")


def comment_word_count(comments: DataFrame) -> DataFrame:
    """Words of every cleaned comment and whether it needs a summary."""
    n = word_count(clean_text(F.col("text_display")))
    return comments.select(
        "video_id", "created_at", "text_display", n.alias("word_count"), (n > SUMMARY_GATE_WORDS).alias("needs_summary")
    )


def run_comment_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_word_count(Tables(spark, tables_dir).comments)


# --- classify_sentiment_lexicon / classify_emotion_lexicon ----------------

_LEXICON_WORDS_SQL = """
c AS (SELECT row_number() OVER () AS rid, video_id, created_at, text_display, {CLEAN} AS clean_text FROM video_comment),
w AS (SELECT rid, {WORDS} AS ws FROM c),
m AS (SELECT rid, CASE WHEN len(ws) > 512 THEN ws[1:256] ELSE ws END AS ws FROM w),
u AS (SELECT rid, unnest(ws) AS word FROM m)"""

CLASSIFY_SENTIMENT_LEXICON_SQL = _sql("WITH " + _LEXICON_WORDS_SQL + """,
s AS (SELECT u.rid, sum(t.weight) AS score FROM u JOIN sentiment_term t ON lower(u.word) = lower(t.term) GROUP BY u.rid)
SELECT c.video_id, c.created_at, c.text_display,
       CASE WHEN c.text_display IS NULL THEN NULL ELSE coalesce(s.score, 0) END::BIGINT AS score,
       CASE WHEN c.text_display IS NULL THEN NULL WHEN coalesce(s.score, 0) > 0 THEN 'Positive'
            WHEN coalesce(s.score, 0) < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment
FROM c LEFT JOIN s ON c.rid = s.rid
""")

CLASSIFY_EMOTION_LEXICON_SQL = _sql("WITH " + _LEXICON_WORDS_SQL + """,
t AS (SELECT u.rid, e.label, sum(e.weight) AS total FROM u JOIN emotion_term e ON lower(u.word) = lower(e.term) GROUP BY 1, 2),
b AS (SELECT rid, label, total, row_number() OVER (PARTITION BY rid ORDER BY total DESC, label) AS rn FROM t)
SELECT c.video_id, c.created_at, c.text_display,
       CASE WHEN c.text_display IS NULL THEN NULL WHEN b.total > 0 THEN b.label ELSE 'Neutral' END AS emotion,
       CASE WHEN c.text_display IS NULL THEN NULL WHEN b.total > 0 THEN b.total ELSE 0 END::BIGINT AS best_total
FROM c LEFT JOIN b ON c.rid = b.rid AND b.rn = 1
""")


def classify_sentiment_lexicon(comments: DataFrame, terms: DataFrame) -> DataFrame:
    labelled = with_sentiment(comments.select("video_id", "created_at", "text_display"), terms)
    return labelled.select("video_id", "created_at", "text_display", "score", "sentiment")


def classify_emotion_lexicon(comments: DataFrame, terms: DataFrame) -> DataFrame:
    labelled = with_emotion(comments.select("video_id", "created_at", "text_display"), terms)
    return labelled.select("video_id", "created_at", "text_display", "emotion", "best_total")


def run_classify_sentiment_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return classify_sentiment_lexicon(t.comments, t.sentiment_terms)


def run_classify_emotion_lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return classify_emotion_lexicon(t.comments, t.emotion_terms)


# --- extract_nouns --------------------------------------------------------

_TOKENS_SQL = (
    "list_filter(list_transform(regexp_extract_all({TEXT}, '[^" + _WS_SQL[1:-1] + "]+'), "
    "lambda p: regexp_replace(regexp_replace(p, '[^\\p{L}\\p{N}_]', '', 'g'), "
    "'^(.+?)(에서|으로|까지|이|가|은|는|을|를|의|에|도|로|와|과|만)$', '\\1')), lambda t: length(t) > 1)"
)


def _tokens_sql(text: str) -> str:
    return _TOKENS_SQL.replace("{TEXT}", text)


EXTRACT_NOUNS_SQL = (
    "SELECT video_id, created_at, unnest(" + _tokens_sql("text_display") + ") AS token FROM video_comment"
)


def extract_nouns(comments: DataFrame) -> DataFrame:
    """Noun-like tokens of every raw comment text, with the video key."""
    return explode_tokens(comments, "text_display", "token", ["video_id", "created_at"])


def run_extract_nouns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_nouns(Tables(spark, tables_dir).comments)


# --- distinct_comments_latest ---------------------------------------------

DISTINCT_COMMENTS_LATEST_SQL = """
WITH r AS (SELECT video_id, author_display_name, published_at, text_display, created_at, max(like_count) AS lc
           FROM video_comment GROUP BY ALL),
l AS (SELECT *, row_number() OVER (PARTITION BY video_id, author_display_name, published_at, text_display
                                   ORDER BY created_at DESC) AS rn FROM r)
SELECT video_id, author_display_name, published_at, text_display,
       max(lc) FILTER (WHERE rn = 1) AS like_count, max(lc) AS max_like_count,
       min(created_at) AS first_seen, max(created_at) AS last_seen, count(DISTINCT created_at)::BIGINT AS seen_runs
FROM l GROUP BY video_id, author_display_name, published_at, text_display
"""


def distinct_comments_latest(comments: DataFrame) -> DataFrame:
    """One row per distinct comment with its latest and greatest like count."""
    return comment_history(comments)


def run_distinct_comments_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_comments_latest(Tables(spark, tables_dir).comments)


# --- most_active_authors --------------------------------------------------

MOST_ACTIVE_AUTHORS_SQL = """
WITH d AS (SELECT video_id, author_display_name, published_at, text_display, max(like_count) AS lc
           FROM video_comment WHERE author_display_name IS NOT NULL AND author_display_name <> '' GROUP BY ALL),
a AS (SELECT author_display_name, count(*)::BIGINT AS comments, count(DISTINCT video_id)::BIGINT AS videos,
             coalesce(sum(coalesce(lc, 0)), 0)::BIGINT AS total_likes FROM d GROUP BY 1),
r AS (SELECT *, (rank() OVER (ORDER BY comments DESC))::INTEGER AS rank FROM a)
SELECT * FROM r WHERE rank <= 100
"""


def most_active_authors(comments: DataFrame, k: int = 100) -> DataFrame:
    """Authors by distinct comments written (top k by competition rank)."""
    named = comments.where(F.col("author_display_name").isNotNull() & (F.col("author_display_name") != ""))
    per = distinct_comments(named).groupBy("author_display_name").agg(
        F.count("*").alias("comments"),
        F.count_distinct("video_id").alias("videos"),
        F.coalesce(F.sum(F.coalesce("like_count", F.lit(0))), F.lit(0)).cast("long").alias("total_likes"),
    )
    return rank_at_most(per, "comments", k).select("author_display_name", "comments", "videos", "total_likes", "rank")


def run_most_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_active_authors(Tables(spark, tables_dir).comments)


# --- copy_paste_comments --------------------------------------------------

COPY_PASTE_COMMENTS_SQL = _sql("""
WITH n AS (SELECT video_id, author_display_name, lower(regexp_replace({CLEAN}, '{WS}+', ' ', 'g')) AS norm_text
           FROM video_comment WHERE text_display IS NOT NULL)
SELECT norm_text, count(DISTINCT video_id)::BIGINT AS videos, count(DISTINCT author_display_name)::BIGINT AS authors,
       count(*)::BIGINT AS row_count
FROM n WHERE norm_text <> '' GROUP BY norm_text HAVING count(DISTINCT video_id) >= 3
""")


def copy_paste_comments(comments: DataFrame, min_videos: int = 3) -> DataFrame:
    """Normalized comment texts posted under at least ``min_videos`` videos."""
    norm = comments.where(F.col("text_display").isNotNull()).select(
        "video_id", "author_display_name", normalized_text(F.col("text_display")).alias("norm_text")
    ).where(F.col("norm_text") != "")
    return (
        norm.groupBy("norm_text")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.count_distinct("author_display_name").alias("authors"),
            F.count("*").alias("row_count"),
        )
        .where(F.col("videos") >= min_videos)
    )


def run_copy_paste_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return copy_paste_comments(Tables(spark, tables_dir).comments)


# --- comment_mentions -----------------------------------------------------

# '@' not preceded by a letter or digit, then letters, digits, '_', '-', '.'.
MENTION = r"(?<![\p{L}\p{N}])@([\p{L}\p{N}_.\-]+)"


def comment_mentions(comments: DataFrame) -> DataFrame:
    """@-mentions per (video, handle) over distinct comments."""
    d = distinct_comments(comments)
    handles = d.select(
        *IDENTITY,
        F.explode(F.regexp_extract_all(clean_text(F.col("text_display")), F.lit(MENTION), 1)).alias("h"),
    ).select(*IDENTITY, F.lower(F.regexp_replace("h", r"\.+$", "")).alias("handle")).where(F.col("handle") != "")
    per_comment = handles.groupBy(*IDENTITY, "handle").agg(F.count("*").alias("n"))
    return per_comment.groupBy("video_id", "handle").agg(
        F.sum("n").cast("long").alias("mentions"), F.count("*").alias("comments")
    )


def run_comment_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_mentions(Tables(spark, tables_dir).comments)


# --- comment_time_codes ---------------------------------------------------

TIME_CODE = r"(?<![0-9:])[0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?(?![0-9:])"


def _offset_seconds(code):
    parts = F.split(code, ":")
    n = F.size(parts)
    a = parts.getItem(0).cast("int")
    b = parts.getItem(1).cast("int")
    c = F.when(n == 3, parts.getItem(2).cast("int"))
    valid = F.when(n == 2, (a < 60) & (b < 60)).otherwise((b < 60) & (c < 60))
    offset = F.when(n == 2, a * 60 + b).otherwise(a * 3600 + b * 60 + c)
    return F.when(valid, offset)


def comment_time_codes(comments: DataFrame, bucket_seconds: int = 10) -> DataFrame:
    """Time codes (m:ss, h:mm:ss) per video in ten-second buckets."""
    d = distinct_comments(comments)
    codes = d.select(
        *IDENTITY,
        F.explode(F.regexp_extract_all(clean_text(F.col("text_display")), F.lit(TIME_CODE), 0)).alias("code"),
    ).select(*IDENTITY, _offset_seconds(F.col("code")).alias("offset")).where(F.col("offset").isNotNull())
    bucketed = codes.withColumn("bucket_start", (F.floor(F.col("offset") / bucket_seconds) * bucket_seconds).cast("int"))
    per_comment = bucketed.groupBy(*IDENTITY, "bucket_start").agg(F.count("*").alias("n"))
    return per_comment.groupBy("video_id", "bucket_start").agg(
        F.sum("n").cast("long").alias("codes"), F.count("*").alias("comments")
    )


def run_comment_time_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_time_codes(Tables(spark, tables_dir).comments)


# --- comment_links --------------------------------------------------------

# A whole link, so that a URL inside another link's query string is no link of its own.
LINK = r"(?i)https?://[^" + WS_CLASS + r"\"'<>]*"
LINK_HOST = "^[^/]*//([^/?#:]*)"

COMMENT_LINKS_SQL = _sql("""
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment),
h AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display,
             lower(regexp_extract(unnest(regexp_extract_all(text_display, '(?i)https?://[^\\t-\\r\\x1c-\\x1f\\x{85}\\p{Z}"''<>]*')),
                                  '^[^/]*//([^/?#:]*)', 1)) AS host
      FROM d)
SELECT host, count(*)::BIGINT AS comments, count(DISTINCT author_display_name)::BIGINT AS authors,
       count(DISTINCT video_id)::BIGINT AS videos
FROM h WHERE host <> '' GROUP BY host
""")


def comment_links(comments: DataFrame) -> DataFrame:
    """Link hosts in raw comment text with distinct comments, authors and videos."""
    d = comments.select(*IDENTITY).distinct()
    hosts = d.select(
        *IDENTITY, F.explode(F.regexp_extract_all("text_display", F.lit(LINK), 0)).alias("link")
    ).select(*IDENTITY, F.lower(F.regexp_extract("link", LINK_HOST, 1)).alias("host")).where(F.col("host") != "").distinct()
    return hosts.groupBy("host").agg(
        F.count("*").alias("comments"),
        F.count_distinct("author_display_name").alias("authors"),
        F.count_distinct("video_id").alias("videos"),
    )


def run_comment_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_links(Tables(spark, tables_dir).comments)


# --- comment_length_stats -------------------------------------------------

COMMENT_LENGTH_STATS_SQL = _sql("""
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment WHERE text_display IS NOT NULL),
c AS (SELECT video_id, {CLEAN} AS clean_text FROM d),
w AS (SELECT video_id, len({WORDS}) AS words FROM c)
SELECT video_id, count(*)::BIGINT AS comments, avg(words)::DOUBLE AS mean_words,
       quantile_disc(words, 0.5)::INTEGER AS p50_words, quantile_disc(words, 0.9)::INTEGER AS p90_words,
       max(words)::INTEGER AS max_words, avg(CASE WHEN words > 512 THEN 1.0 ELSE 0.0 END)::DOUBLE AS long_share,
       avg(CASE WHEN words = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS empty_share
FROM w GROUP BY video_id
""")


def comment_length_stats(comments: DataFrame) -> DataFrame:
    """Word-count summary per video over distinct comments.

    Exact percentiles come from a per-video histogram of word counts (one row per
    distinct count), so a video with millions of comments never has to hold
    them in one buffer.
    """
    d = comments.where(F.col("text_display").isNotNull()).select(*IDENTITY).distinct()
    w = d.select("video_id", word_count(clean_text(F.col("text_display"))).alias("words"))
    hist = w.groupBy("video_id", "words").agg(F.count("*").alias("n"))
    order = Window.partitionBy("video_id").orderBy("words").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("video_id")
    cum = hist.withColumn("cum", F.sum("n").over(order)).withColumn("total", F.sum("n").over(total))
    return cum.groupBy("video_id").agg(
        F.first("total").alias("comments"),
        (F.sum(F.col("words") * F.col("n")) / F.sum("n")).cast("double").alias("mean_words"),
        F.min(F.when(F.col("cum") >= 0.5 * F.col("total"), F.col("words"))).cast("int").alias("p50_words"),
        F.min(F.when(F.col("cum") >= 0.9 * F.col("total"), F.col("words"))).cast("int").alias("p90_words"),
        F.max("words").cast("int").alias("max_words"),
        (F.sum(F.when(F.col("words") > SUMMARY_GATE_WORDS, F.col("n")).otherwise(0)) / F.sum("n")).cast("double").alias("long_share"),
        (F.sum(F.when(F.col("words") == 0, F.col("n")).otherwise(0)) / F.sum("n")).cast("double").alias("empty_share"),
    ).withColumn("comments", F.col("comments").cast("long"))


def run_comment_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_length_stats(Tables(spark, tables_dir).comments)


# --- script_mix_per_video -------------------------------------------------

HANGUL = "[가-힣ᄀ-ᇿ㄰-㆏]"
LATIN = "[A-Za-z]"

SCRIPT_MIX_PER_VIDEO_SQL = _sql("""
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment),
c AS (SELECT video_id, {CLEAN} AS clean_text FROM d),
n AS (SELECT video_id, len(regexp_extract_all(clean_text, '[\\x{AC00}-\\x{D7A3}\\x{1100}-\\x{11FF}\\x{3130}-\\x{318F}]')) AS h,
             len(regexp_extract_all(clean_text, '[A-Za-z]')) AS l FROM c),
s AS (SELECT video_id, CASE WHEN h > l THEN 'hangul' WHEN l > h THEN 'latin' WHEN h = l AND h > 0 THEN 'mixed' ELSE 'none' END AS script FROM n)
SELECT video_id, script, count(*)::BIGINT AS comments, count(*) / sum(count(*)) OVER (PARTITION BY video_id) AS share
FROM s GROUP BY video_id, script
""")


def script_mix_per_video(comments: DataFrame) -> DataFrame:
    """Share of each video's distinct comments written mostly in Hangul or Latin."""
    d = comments.select(*IDENTITY).distinct()
    clean = clean_text(F.col("text_display"))
    h = F.regexp_count(clean, F.lit(HANGUL))
    lat = F.regexp_count(clean, F.lit(LATIN))
    script = (
        F.when(h > lat, "hangul").when(lat > h, "latin").when((h == lat) & (h > 0), "mixed").otherwise("none")
    )
    per = d.select("video_id", script.alias("script")).groupBy("video_id", "script").agg(F.count("*").alias("comments"))
    return per.withColumn("share", F.col("comments") / F.sum("comments").over(Window.partitionBy("video_id")))


def run_script_mix_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    return script_mix_per_video(Tables(spark, tables_dir).comments)


# --- comment_hour_profile -------------------------------------------------

COMMENT_HOUR_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment WHERE published_at IS NOT NULL),
h AS (SELECT range::INTEGER AS hour_of_day FROM range(24))
SELECT h.hour_of_day,
  (SELECT count(*) FROM d WHERE hour(d.published_at) = h.hour_of_day)::BIGINT AS comments_utc,
  (SELECT count(*) FROM d WHERE hour(d.published_at + INTERVAL 9 HOUR) = h.hour_of_day)::BIGINT AS comments_kst
FROM h
"""


def comment_hour_profile(comments: DataFrame) -> DataFrame:
    """Distinct comments per hour of day in UTC and in Korean time (UTC+9)."""
    d = comments.where(F.col("published_at").isNotNull()).select(*IDENTITY).distinct()
    utc = F.hour("published_at")
    kst = F.hour(F.col("published_at") + F.expr("INTERVAL 9 HOURS"))
    counts = d.select(
        F.explode(F.array(F.struct(F.lit("utc").alias("zone"), utc.alias("h")), F.struct(F.lit("kst").alias("zone"), kst.alias("h")))).alias("z")
    ).groupBy("z.h").pivot("z.zone", ["utc", "kst"]).count()
    hours = comments.sparkSession.range(24).select(F.col("id").cast("int").alias("hour_of_day"))
    return hours.join(F.broadcast(counts), hours.hour_of_day == counts.h, "left").select(
        "hour_of_day",
        F.coalesce("utc", F.lit(0)).cast("long").alias("comments_utc"),
        F.coalesce("kst", F.lit(0)).cast("long").alias("comments_kst"),
    )


def run_comment_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_hour_profile(Tables(spark, tables_dir).comments)


# --- comment_velocity -----------------------------------------------------

COMMENT_VELOCITY_SQL = """
WITH runs AS (SELECT video_id, created_at, count(*)::BIGINT AS fetched, max(published_at) AS newest_published
              FROM video_comment WHERE created_at IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(created_at) OVER (PARTITION BY video_id ORDER BY created_at) AS prev_created_at FROM runs)
SELECT p.video_id, p.created_at, p.prev_created_at, p.fetched,
  (SELECT count(*) FROM video_comment c WHERE c.video_id = p.video_id AND c.created_at = p.created_at
     AND c.published_at IS NOT NULL AND (p.prev_created_at IS NULL OR c.published_at > p.prev_created_at))::BIGINT AS new_comments,
  p.newest_published
FROM p
"""


def comment_velocity(comments: DataFrame) -> DataFrame:
    """Per video and run, comments published since the video's previous run."""
    rows = comments.where(F.col("created_at").isNotNull())
    per_pub = rows.groupBy("video_id", "created_at", "published_at").agg(F.count("*").alias("n"))
    # The newest earlier run of the video; all rows of one run share it.
    earlier = Window.partitionBy("video_id").orderBy(F.unix_micros("created_at")).rangeBetween(Window.unboundedPreceding, -1)
    new = F.col("published_at").isNotNull() & (F.col("_prev").isNull() | (F.col("published_at") > F.col("_prev")))
    return per_pub.withColumn("_prev", F.max("created_at").over(earlier)).groupBy("video_id", "created_at").agg(
        F.first("_prev").alias("prev_created_at"),
        F.sum("n").cast("long").alias("fetched"),
        F.sum(F.when(new, F.col("n")).otherwise(0)).cast("long").alias("new_comments"),
        F.max("published_at").alias("newest_published"),
    )


def run_comment_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return comment_velocity(Tables(spark, tables_dir).comments)


# --- top_comment_words ----------------------------------------------------

def distinct_comment_tokens(comments: DataFrame) -> DataFrame:
    """Lower-cased noun tokens of every distinct comment, with its identity."""
    d = comments.select(*IDENTITY).distinct()
    return explode_tokens(d, "text_display", "token", IDENTITY).withColumn("word", F.lower("token")).drop("token")


TOP_COMMENT_WORDS_SQL = (
    """
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment),
t AS (SELECT row_number() OVER () AS cid, video_id, text_display FROM d),
w AS (SELECT cid, video_id, lower(unnest(""" + _tokens_sql("text_display") + """)) AS word FROM t),
a AS (SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT cid)::BIGINT AS comments,
             count(DISTINCT video_id)::BIGINT AS videos FROM w GROUP BY word),
r AS (SELECT *, (rank() OVER (ORDER BY occurrences DESC))::INTEGER AS rank FROM a)
SELECT * FROM r WHERE rank <= 100
"""
)


def top_comment_words(comments: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent lower-cased noun tokens over distinct comments.

    Each distinct comment's tokens are exploded once, each tagged as an
    occurrence and, for its first appearance in the comment, as a containing
    comment; one aggregation per word then gives all three counts without
    shuffling comment text per token.
    """
    from trendlens.functions.text import noun_tokens

    d = comments.select(*IDENTITY).distinct()
    toks = d.select("video_id", F.transform(noun_tokens(F.col("text_display")), lambda t: F.lower(t)).alias("toks"))
    tagged = toks.select(
        "video_id",
        F.explode(
            F.concat(
                F.transform("toks", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occ"), F.lit(0).alias("first"))),
                F.transform(F.array_distinct("toks"), lambda w: F.struct(w.alias("word"), F.lit(0).alias("occ"), F.lit(1).alias("first"))),
            )
        ).alias("t"),
    ).select("video_id", "t.word", "t.occ", "t.first")
    per_word = tagged.groupBy("word").agg(
        F.sum("occ").cast("long").alias("occurrences"),
        F.sum("first").cast("long").alias("comments"),
        F.count_distinct(F.when(F.col("first") == 1, F.col("video_id"))).alias("videos"),
    )
    return rank_at_most(per_word, "occurrences", k).select("word", "occurrences", "comments", "videos", "rank")


def run_top_comment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_comment_words(Tables(spark, tables_dir).comments)


# --- video_keywords_tfidf -------------------------------------------------

VIDEO_KEYWORDS_TFIDF_SQL = (
    """
WITH d AS (SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment),
w AS (SELECT video_id, lower(unnest(""" + _tokens_sql("text_display") + """)) AS word FROM d),
tf AS (SELECT video_id, word, count(*)::BIGINT AS tf FROM w GROUP BY 1, 2),
df AS (SELECT word, count(*)::BIGINT AS df FROM tf GROUP BY 1),
n AS (SELECT count(DISTINCT video_id) AS n FROM tf),
s AS (SELECT tf.video_id, tf.word, tf.tf, df.df, tf.tf * ln(n.n / df.df) AS tfidf FROM tf JOIN df USING (word), n),
r AS (SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY tfidf DESC, word))::INTEGER AS rank FROM s)
SELECT * FROM r WHERE rank <= 10
"""
)


def video_keywords_tfidf(comments: DataFrame, k: int = 10) -> DataFrame:
    """Each video's k most characteristic comment words by TF-IDF."""
    toks = distinct_comment_tokens(comments)
    # Stored once: the document frequencies and the number of videos come from it too.
    ensure_checkpoint_dir(comments.sparkSession)
    tf = toks.groupBy("video_id", "word").agg(F.count("*").alias("tf")).checkpoint()
    df_ = tf.groupBy("word").agg(F.count("*").alias("df"))
    n_docs = tf.select(F.count_distinct("video_id")).first()[0] or 0
    scored = tf.join(df_, "word").withColumn("tfidf", F.col("tf") * F.log(F.lit(float(n_docs)) / F.col("df")))
    order = Window.partitionBy("video_id").orderBy(F.col("tfidf").desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "video_id", "word", "tf", "df", "tfidf", "rank"
    )


def run_video_keywords_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_keywords_tfidf(Tables(spark, tables_dir).comments)


# --- sentiment and emotion breakdowns -------------------------------------

def labelled_distinct_comments(comments: DataFrame, sentiment_terms: DataFrame | None = None, emotion_terms: DataFrame | None = None) -> DataFrame:
    """Distinct comments with lexicon labels (labels depend on the text only)."""
    d = comments.select(*IDENTITY).distinct()
    if sentiment_terms is not None:
        d = with_sentiment(d, sentiment_terms)
    if emotion_terms is not None:
        d = with_emotion(d, emotion_terms, total_col=None)
    return d


def video_categories_latest(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Each video's category names from its newest chart row's category id."""
    latest = videos.groupBy("video_id").agg(F.max(F.struct("created_at", "category_id")).alias("m")).select(
        "video_id", F.col("m.category_id").alias("category_id")
    )
    names = small_side(categories.select("category_id", "category_name"))
    return latest.join(names, "category_id", "left").select("video_id", "category_name")


def labelled_sql(source: str) -> str:
    """DuckDB CTEs ending in ``lab``: the rows of ``source`` (a SELECT with the
    comment columns) with lexicon ``score``, ``sentiment`` and ``emotion``."""
    return _sql("""
d AS (SOURCE),
c AS (SELECT row_number() OVER () AS rid, *, {CLEAN} AS clean_text FROM d),
w AS (SELECT rid, {WORDS} AS ws FROM c),
m AS (SELECT rid, CASE WHEN len(ws) > 512 THEN ws[1:256] ELSE ws END AS ws FROM w),
u AS (SELECT rid, unnest(ws) AS word FROM m),
s AS (SELECT u.rid, sum(t.weight) AS score FROM u JOIN sentiment_term t ON lower(u.word) = lower(t.term) GROUP BY u.rid),
et AS (SELECT u.rid, e.label, sum(e.weight) AS total FROM u JOIN emotion_term e ON lower(u.word) = lower(e.term) GROUP BY 1, 2),
eb AS (SELECT rid, label, total, row_number() OVER (PARTITION BY rid ORDER BY total DESC, label) AS rn FROM et),
lab AS (
  SELECT c.* EXCLUDE (rid, clean_text),
         CASE WHEN c.text_display IS NULL THEN NULL ELSE coalesce(s.score, 0) END AS score,
         CASE WHEN c.text_display IS NULL THEN NULL WHEN coalesce(s.score, 0) > 0 THEN 'Positive'
              WHEN coalesce(s.score, 0) < 0 THEN 'Negative' ELSE 'Neutral' END AS sentiment,
         CASE WHEN c.text_display IS NULL THEN NULL WHEN eb.total > 0 THEN eb.label ELSE 'Neutral' END AS emotion
  FROM c LEFT JOIN s ON c.rid = s.rid LEFT JOIN eb ON c.rid = eb.rid AND eb.rn = 1
)""").replace("SOURCE", source)


_LABELLED_DISTINCT_SQL = labelled_sql(
    "SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment"
)

SENTIMENT_BY_CATEGORY_SQL = "WITH " + _LABELLED_DISTINCT_SQL + """,
lv AS (SELECT video_id, category_id FROM (
  SELECT video_id, category_id, row_number() OVER (PARTITION BY video_id ORDER BY created_at DESC NULLS LAST,
         category_id DESC NULLS LAST) AS rn FROM popular_video) WHERE rn = 1),
vc AS (SELECT lv.video_id, c.category_name FROM lv LEFT JOIN video_category c ON lv.category_id = c.category_id),
j AS (SELECT vc.category_name, lab.sentiment FROM lab LEFT JOIN vc ON lab.video_id = vc.video_id)
SELECT category_name, sentiment, count(*)::BIGINT AS comments,
       count(*) / sum(count(*)) OVER (PARTITION BY category_name) AS share
FROM j GROUP BY category_name, sentiment
"""

SENTIMENT_TREND_HOURLY_SQL = "WITH " + _LABELLED_DISTINCT_SQL + """,
x AS (SELECT video_id, date_trunc('hour', published_at) AS publish_hour, sentiment, score FROM lab
      WHERE published_at IS NOT NULL AND sentiment IS NOT NULL)
SELECT video_id, publish_hour, count(*)::BIGINT AS comments,
       count(*) FILTER (WHERE sentiment = 'Positive')::BIGINT AS positive,
       count(*) FILTER (WHERE sentiment = 'Negative')::BIGINT AS negative, avg(score)::DOUBLE AS mean_score
FROM x GROUP BY GROUPING SETS ((video_id, publish_hour), (publish_hour))
"""

EMOTION_DISTRIBUTION_PER_VIDEO_SQL = "WITH " + _LABELLED_DISTINCT_SQL + """,
p AS (SELECT video_id, emotion, count(*)::BIGINT AS comments FROM lab WHERE emotion IS NOT NULL GROUP BY 1, 2)
SELECT video_id, emotion, comments, comments / sum(comments) OVER (PARTITION BY video_id) AS share,
       row_number() OVER (PARTITION BY video_id ORDER BY comments DESC, emotion) = 1 AS is_top
FROM p
"""

EVALUATE_LEXICON_SENTIMENT_SQL = _sql("""
WITH g AS (
  SELECT row_number() OVER () AS rid, text AS text_display,
         upper(substr(regexp_replace(sentiment, '\\A{WS}+|{WS}+\\z', '', 'g'), 1, 1)) ||
         lower(substr(regexp_replace(sentiment, '\\A{WS}+|{WS}+\\z', '', 'g'), 2)) AS gold
  FROM labelled_comment),
c AS (SELECT rid, gold, {CLEAN} AS clean_text FROM g WHERE gold IN ('Positive', 'Negative', 'Neutral')),
w AS (SELECT rid, {WORDS} AS ws FROM c),
m AS (SELECT rid, CASE WHEN len(ws) > 512 THEN ws[1:256] ELSE ws END AS ws FROM w),
u AS (SELECT rid, unnest(ws) AS word FROM m),
s AS (SELECT u.rid, sum(t.weight) AS score FROM u JOIN sentiment_term t ON lower(u.word) = lower(t.term) GROUP BY u.rid),
p AS (SELECT c.gold, CASE WHEN coalesce(s.score, 0) > 0 THEN 'Positive' WHEN coalesce(s.score, 0) < 0 THEN 'Negative'
                          ELSE 'Neutral' END AS predicted FROM c LEFT JOIN s ON c.rid = s.rid),
grid AS (SELECT * FROM (VALUES ('Positive'), ('Negative'), ('Neutral')) a(gold),
                       (VALUES ('Positive'), ('Negative'), ('Neutral')) b(predicted)),
k AS (SELECT grid.gold, grid.predicted, count(p.gold)::BIGINT AS cases FROM grid
      LEFT JOIN p ON p.gold = grid.gold AND p.predicted = grid.predicted GROUP BY 1, 2)
SELECT gold, predicted, cases,
       CASE WHEN sum(cases) OVER (PARTITION BY gold) > 0 THEN cases / sum(cases) OVER (PARTITION BY gold) END AS recall_rate,
       CASE WHEN sum(cases) OVER (PARTITION BY predicted) > 0 THEN cases / sum(cases) OVER (PARTITION BY predicted) END AS precision_rate
FROM k
""")


def sentiment_by_category(comments: DataFrame, videos: DataFrame, categories: DataFrame, terms: DataFrame) -> DataFrame:
    """Sentiment of distinct comments per video category over the whole history."""
    lab = labelled_distinct_comments(comments, terms)
    cats = video_categories_latest(videos, categories)
    joined = lab.join(cats, "video_id", "left")
    per = joined.groupBy("category_name", "sentiment").agg(F.count("*").alias("comments"))
    return per.withColumn("share", F.col("comments") / F.sum("comments").over(Window.partitionBy("category_name")))


def run_sentiment_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment_by_category(t.comments, t.videos, t.categories, t.sentiment_terms)


def sentiment_trend_hourly(comments: DataFrame, terms: DataFrame) -> DataFrame:
    """Mood of newly written comments per publish hour, per video and overall."""
    lab = labelled_distinct_comments(comments.where(F.col("published_at").isNotNull()), terms).where(
        F.col("sentiment").isNotNull()
    )
    lab = lab.withColumn("publish_hour", hour_floor(F.col("published_at")))
    rolled = lab.rollup("publish_hour", "video_id").agg(
        F.count("*").alias("comments"),
        F.sum(F.when(F.col("sentiment") == "Positive", 1).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(F.col("sentiment") == "Negative", 1).otherwise(0)).cast("long").alias("negative"),
        F.avg("score").cast("double").alias("mean_score"),
        F.grouping_id().alias("_g"),
    )
    return rolled.where(F.col("_g") < 3).select("video_id", "publish_hour", "comments", "positive", "negative", "mean_score")


def run_sentiment_trend_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sentiment_trend_hourly(t.comments, t.sentiment_terms)


def emotion_distribution_per_video(comments: DataFrame, terms: DataFrame) -> DataFrame:
    """Emotion mix of each video's distinct comments and its most common emotion."""
    lab = labelled_distinct_comments(comments, emotion_terms=terms).where(F.col("emotion").isNotNull())
    per = lab.groupBy("video_id", "emotion").agg(F.count("*").alias("comments"))
    video = Window.partitionBy("video_id")
    top = Window.partitionBy("video_id").orderBy(F.col("comments").desc(), F.col("emotion").asc())
    return per.select(
        "video_id", "emotion", "comments",
        (F.col("comments") / F.sum("comments").over(video)).alias("share"),
        (F.row_number().over(top) == 1).alias("is_top"),
    )


def run_emotion_distribution_per_video(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return emotion_distribution_per_video(t.comments, t.emotion_terms)


# --- evaluate_lexicon_sentiment -------------------------------------------

def gold_label(col):
    from trendlens.functions.text import EDGE_WS, capitalize

    return capitalize(F.regexp_replace(col, EDGE_WS, ""))


def evaluate_lexicon_sentiment(labelled: DataFrame, terms: DataFrame) -> DataFrame:
    """Confusion matrix of the lexicon labeller against human labels."""
    cases = labelled.select(gold_label(F.col("sentiment")).alias("gold"), "text").where(
        F.col("gold").isin(*["Positive", "Negative", "Neutral"])
    )
    pred = with_sentiment(cases, terms, "text", "_score", "predicted")
    counts = pred.groupBy("gold", "predicted").agg(F.count("*").alias("cases"))
    spark = labelled.sparkSession
    grid = spark.createDataFrame(
        [(g, p) for g in ("Positive", "Negative", "Neutral") for p in ("Positive", "Negative", "Neutral")],
        "gold string, predicted string",
    )
    full = grid.join(F.broadcast(counts), ["gold", "predicted"], "left").withColumn(
        "cases", F.coalesce("cases", F.lit(0).cast("long"))
    )
    by_gold = F.sum("cases").over(Window.partitionBy("gold"))
    by_pred = F.sum("cases").over(Window.partitionBy("predicted"))
    return full.select(
        "gold", "predicted", "cases",
        F.when(by_gold > 0, F.col("cases") / by_gold).alias("recall_rate"),
        F.when(by_pred > 0, F.col("cases") / by_pred).alias("precision_rate"),
    )


def run_evaluate_lexicon_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return evaluate_lexicon_sentiment(t.labelled, t.sentiment_terms)


# --- sample_comments_stratified -------------------------------------------

def sample_comments_stratified(comments: DataFrame, terms: DataFrame, per_label: int = 100, seed: int = 7) -> DataFrame:
    """min(per_label, n) distinct comments per lexicon sentiment, uniformly at random."""
    lab = labelled_distinct_comments(comments, terms).where(F.col("sentiment").isNotNull())
    picked = sample_per_group(lab, "sentiment", per_label, seed, IDENTITY)
    return picked.select(*IDENTITY, "sentiment")


def run_sample_comments_stratified(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sample_comments_stratified(t.comments, t.sentiment_terms, seed=seed)


# --- partition_history_by_hour --------------------------------------------

PARTITION_HISTORY_BY_HOUR_SQL = "SELECT *, date_trunc('hour', created_at) AS snapshot_hour FROM video_comment"

HISTORY_BY_HOUR_SCHEMA = SCHEMAS["video_comment"] + ", snapshot_hour timestamp"


def partition_history_by_hour(comments: DataFrame, path: str) -> DataFrame:
    """Rewrite comment history partitioned by snapshot hour; return it read back.

    Rows are clustered by hour before the write so each hour lands in few files;
    a rerun overwrites the whole output instead of adding to it.
    """
    with_hour = comments.withColumn("snapshot_hour", hour_floor(F.col("created_at")))
    # Range partitioning keeps each hour in few files while still splitting a
    # large hour over several tasks.
    clustered = with_hour.repartitionByRange("snapshot_hour", "video_id")
    sink.overwrite(clustered, path, ["snapshot_hour"])
    return comments.sparkSession.read.schema(HISTORY_BY_HOUR_SCHEMA).parquet(path)


def run_partition_history_by_hour(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    path = sink.table_location(warehouse or warehouse_dir(spark), "video_comment_by_hour")
    return partition_history_by_hour(Tables(spark, tables_dir).comments, path)



# --- near_duplicate_comments ----------------------------------------------

def near_duplicate_comments(comments: DataFrame, threshold: float = 0.8, min_words: int = 5) -> DataFrame:
    """Pairs of different normalized comment texts whose 3-word shingle sets
    have Jaccard similarity of at least ``threshold``."""
    from trendlens.operators.similarity import similar_pairs

    # The explode makes the normalized text a computed column, so the conditions
    # below read it instead of normalizing the text again for each of their uses.
    norm = comments.where(F.col("text_display").isNotNull()).select(
        F.explode(F.array(normalized_text(F.col("text_display")))).alias("norm_text")
    ).distinct()
    norm = norm.withColumn("words", F.split(F.col("norm_text"), " ")).where(
        (F.col("norm_text") != "") & (F.size("words") >= min_words)
    )
    return similar_pairs(norm, "norm_text", "words", threshold)


def run_near_duplicate_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_comments(Tables(spark, tables_dir).comments)


# --- summarize_long_comments ----------------------------------------------

def run_summarize_long_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from trendlens.operators.summarize import summarize_long_comments

    return summarize_long_comments(Tables(spark, tables_dir).comments)


# --- score_with_supplied_model --------------------------------------------

def score_with_models(comments: DataFrame, summarizer, sentiment_model, emotion_model) -> DataFrame:
    """Label comments with supplied models on the executors.

    The model text is the cleaned comment, summarized by ``summarizer`` when it
    has more than 512 words; one summary serves both labels. Each label comes
    with the error of a row whose scoring failed (its label is then NULL).
    """
    from trendlens.operators.scoring import scored

    clean = clean_text(F.col("text_display"))
    base = comments.select("video_id", "created_at", "text_display", clean.alias("_clean"), word_count(clean).alias("_n"))
    long_only = F.when(F.col("_n") > SUMMARY_GATE_WORDS, F.col("_clean"))
    summary = scored(long_only, summarizer)
    with_text = base.withColumn("_summary", summary).withColumn(
        "model_text",
        F.when(F.col("text_display").isNull(), F.lit(None).cast("string"))
        .when(F.col("_n") > SUMMARY_GATE_WORDS, F.col("_summary.value"))
        .otherwise(F.col("_clean")),
    )
    s = scored(F.col("model_text"), sentiment_model)
    e = scored(F.col("model_text"), emotion_model)
    return with_text.select(
        "video_id", "created_at", "text_display", "model_text",
        s["value"].alias("sentiment"), e["value"].alias("emotion"),
        F.concat_ws("; ", F.col("_summary.error"), s["error"], e["error"]).alias("errors"),
    ).withColumn("errors", F.when(F.col("errors") != "", F.col("errors")))


def run_score_with_supplied_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every comment with the offline term-weight models shipped as
    supplied models, and the extractive summarizer for long comments."""
    from trendlens.operators.lexicon_models import Factory, emotion_model_factory, sentiment_model_factory
    from trendlens.operators.summarize import ExtractiveSummarizer

    t = Tables(spark, tables_dir)
    return score_with_models(
        t.comments, Factory(ExtractiveSummarizer()), sentiment_model_factory(t.sentiment_terms), emotion_model_factory(t.emotion_terms)
    )
