import re

import pytest

from tests.oracle import assert_matches, duck
from trendlens.plans import comment_reports as cm
from trendlens.sources.tables import Tables

CASES = [
    ("clean_comment_text", lambda t: cm.clean_comment_text(t.comments), cm.CLEAN_COMMENT_TEXT_SQL),
    ("comment_word_count", lambda t: cm.comment_word_count(t.comments), cm.COMMENT_WORD_COUNT_SQL),
    ("classify_sentiment_lexicon", lambda t: cm.classify_sentiment_lexicon(t.comments, t.sentiment_terms), cm.CLASSIFY_SENTIMENT_LEXICON_SQL),
    ("classify_emotion_lexicon", lambda t: cm.classify_emotion_lexicon(t.comments, t.emotion_terms), cm.CLASSIFY_EMOTION_LEXICON_SQL),
    ("extract_nouns", lambda t: cm.extract_nouns(t.comments), cm.EXTRACT_NOUNS_SQL),
    ("distinct_comments_latest", lambda t: cm.distinct_comments_latest(t.comments), cm.DISTINCT_COMMENTS_LATEST_SQL),
    ("most_active_authors", lambda t: cm.most_active_authors(t.comments), cm.MOST_ACTIVE_AUTHORS_SQL),
    ("copy_paste_comments", lambda t: cm.copy_paste_comments(t.comments), cm.COPY_PASTE_COMMENTS_SQL),
    ("comment_links", lambda t: cm.comment_links(t.comments), cm.COMMENT_LINKS_SQL),
    ("comment_length_stats", lambda t: cm.comment_length_stats(t.comments), cm.COMMENT_LENGTH_STATS_SQL),
    ("script_mix_per_video", lambda t: cm.script_mix_per_video(t.comments), cm.SCRIPT_MIX_PER_VIDEO_SQL),
    ("comment_hour_profile", lambda t: cm.comment_hour_profile(t.comments), cm.COMMENT_HOUR_PROFILE_SQL),
    ("comment_velocity", lambda t: cm.comment_velocity(t.comments), cm.COMMENT_VELOCITY_SQL),
    ("top_comment_words", lambda t: cm.top_comment_words(t.comments), cm.TOP_COMMENT_WORDS_SQL),
    ("video_keywords_tfidf", lambda t: cm.video_keywords_tfidf(t.comments), cm.VIDEO_KEYWORDS_TFIDF_SQL),
    ("sentiment_by_category", lambda t: cm.sentiment_by_category(t.comments, t.videos, t.categories, t.sentiment_terms), cm.SENTIMENT_BY_CATEGORY_SQL),
    ("sentiment_trend_hourly", lambda t: cm.sentiment_trend_hourly(t.comments, t.sentiment_terms), cm.SENTIMENT_TREND_HOURLY_SQL),
    ("emotion_distribution_per_video", lambda t: cm.emotion_distribution_per_video(t.comments, t.emotion_terms), cm.EMOTION_DISTRIBUTION_PER_VIDEO_SQL),
    ("evaluate_lexicon_sentiment", lambda t: cm.evaluate_lexicon_sentiment(t.labelled, t.sentiment_terms), cm.EVALUATE_LEXICON_SENTIMENT_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_comment_report_matches_sql(spark, data_root, folder, name, build, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_matches(build(Tables(spark, tables_dir)), sql, tables_dir)


# Brute-force versions in Python's re, for the features whose patterns need
# look-behind (which DuckDB's regex engine lacks).
WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85"


def py_clean(text):
    if text is None:
        return ""
    text = re.sub(r"<[^>]+>", "", text)
    text = re.sub(r"&#[0-9]+;", "", text)
    return text.strip()


def _distinct(con):
    return con.execute(
        "SELECT DISTINCT video_id, author_display_name, published_at, text_display FROM video_comment"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mentions_match_python(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    want = {}
    for video, _a, _p, text in _distinct(duck(tables_dir)):
        found = [m.group(1) for m in re.finditer(r"(?<![^\W_])@([\w\-.]+)", py_clean(text)) if True]
        handles = []
        for m in re.finditer(r"@([^\W]|[\-.])+", py_clean(text)):
            start = m.start()
            prev = py_clean(text)[start - 1] if start > 0 else ""
            if prev and (prev.isalpha() or prev.isnumeric() or prev.isdigit()) and prev != "_":
                continue
            h = m.group(0)[1:].rstrip(".").lower()
            if h:
                handles.append(h)
        del found
        for h in set(handles):
            key = (video, h)
            n, c = want.get(key, (0, 0))
            want[key] = (n + handles.count(h), c + 1)
    got = {(r.video_id, r.handle): (r.mentions, r.comments) for r in cm.comment_mentions(Tables(spark, tables_dir).comments).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_time_codes_match_python(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    pattern = re.compile(r"(?<![0-9:])([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?![0-9:])", re.ASCII)
    want = {}
    for video, _a, _p, text in _distinct(duck(tables_dir)):
        buckets = []
        for m in pattern.finditer(py_clean(text)):
            a, b, c = m.group(1), m.group(2), m.group(3)
            if c is None:
                if int(a) < 60 and int(b) < 60:
                    buckets.append((int(a) * 60 + int(b)) // 10 * 10)
            elif int(b) < 60 and int(c) < 60:
                buckets.append((int(a) * 3600 + int(b) * 60 + int(c)) // 10 * 10)
        for bk in set(buckets):
            n, k = want.get((video, bk), (0, 0))
            want[(video, bk)] = (n + buckets.count(bk), k + 1)
    got = {(r.video_id, r.bucket_start): (r.codes, r.comments) for r in cm.comment_time_codes(Tables(spark, tables_dir).comments).collect()}
    assert got == want


def test_stratified_sample_is_exact_and_repeatable(spark, sf001):
    t = Tables(spark, sf001)
    a = cm.sample_comments_stratified(t.comments, t.sentiment_terms, per_label=100, seed=3)
    b = cm.sample_comments_stratified(t.comments, t.sentiment_terms, per_label=100, seed=3)
    rows_a = sorted(map(tuple, a.collect()), key=str)
    assert rows_a == sorted(map(tuple, b.collect()), key=str)
    labelled = cm.labelled_distinct_comments(t.comments, t.sentiment_terms)
    sizes = {r.sentiment: r["count"] for r in labelled.where("sentiment is not null").groupBy("sentiment").count().collect()}
    got = {}
    for r in rows_a:
        got[r[-1]] = got.get(r[-1], 0) + 1
    assert got == {k: min(100, v) for k, v in sizes.items()}
    truth = {tuple(r[:4]): r[4] for r in labelled.select("video_id", "author_display_name", "published_at", "text_display", "sentiment").collect()}
    assert all(truth[tuple(r[:4])] == r[4] for r in rows_a)


def test_history_by_hour_round_trip(spark, sf001, scratch):
    t = Tables(spark, sf001)
    path = f"{scratch}/by_hour"
    first = cm.partition_history_by_hour(t.comments, path).count()
    out = cm.partition_history_by_hour(t.comments, path)
    assert first == t.comments.count() == out.count()
    assert out.where("snapshot_hour is not null and date_trunc('hour', created_at) != snapshot_hour").count() == 0
