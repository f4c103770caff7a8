from datetime import datetime, timezone

import pytest

from tests.oracle import assert_matches
from trendlens.plans import mart_reports as mr
from trendlens.plans import marts
from trendlens.sources.tables import Tables

NOW = datetime(2026, 4, 1, 0, 0, 0, 654321, tzinfo=timezone.utc)


def _labelled(t):
    return marts.labelled_mart(marts.comment_analysis_mart(t.comments, NOW), t.sentiment_terms, t.emotion_terms, NOW)


def _tokens(t):
    return marts.word_token_table(marts.video_metadata_mart(t.videos, t.categories, NOW), marts.comment_analysis_mart(t.comments, NOW), NOW)


CASES = [
    ("preview_labelled_rows", lambda t: mr.preview_rows(_labelled(t)), mr.PREVIEW_LABELLED_ROWS_SQL),
    ("count_labelled_rows", lambda t: mr.labelled_counts(_labelled(t)), mr.COUNT_LABELLED_ROWS_SQL),
    ("sentiment_share_per_video", lambda t: mr.sentiment_share_per_video(_labelled(t)), mr.SENTIMENT_SHARE_PER_VIDEO_SQL),
    ("word_cloud_counts", lambda t: mr.word_cloud_counts(_tokens(t)), mr.WORD_CLOUD_COUNTS_SQL),
    ("word_cloud_per_category", lambda t: mr.word_cloud_per_category(
        marts.video_metadata_mart(t.videos, t.categories, NOW), marts.comment_analysis_mart(t.comments, NOW)),
     mr.WORD_CLOUD_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mart_report_matches_sql(spark, data_root, folder, name, build, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_matches(build(Tables(spark, tables_dir)), sql, tables_dir)


def test_label_job_replaces_its_input_table(spark, sf001, scratch):
    out = marts.label_comments(spark, sf001, scratch, NOW)
    t = Tables(spark, sf001)
    expected = _labelled(t)
    assert out.count() == expected.count()
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    # Running it again reads the labelled table it wrote and keeps the row count.
    again = marts.label_comments(spark, sf001, scratch, NOW)
    assert again.count() == expected.count()
    assert set(out.columns) >= {"sentiment", "emotion"}
