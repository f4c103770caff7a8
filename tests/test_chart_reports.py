from datetime import datetime, timezone

import pytest

from tests.oracle import assert_matches
from trendlens.plans import chart_reports as cr
from trendlens.sources.tables import Tables

NOW = datetime(2026, 4, 1, 0, 0, 0, 123456, tzinfo=timezone.utc)

CASES = [
    ("latest_snapshot_hour", lambda t: cr.latest_snapshot_hour(t.videos, t.comments), cr.LATEST_SNAPSHOT_HOUR_SQL),
    ("hourly_snapshot_counts", lambda t: cr.hourly_snapshot_counts(t.videos, t.comments), cr.HOURLY_SNAPSHOT_COUNTS_SQL),
    ("missing_snapshot_hours", lambda t: cr.missing_snapshot_hours(t.videos), cr.MISSING_SNAPSHOT_HOURS_SQL),
    ("orphan_category_videos", lambda t: cr.orphan_category_videos(t.videos, t.categories), cr.ORPHAN_CATEGORY_VIDEOS_SQL),
    ("duplicate_category_ids", lambda t: cr.duplicate_category_ids(t.categories), cr.DUPLICATE_CATEGORY_IDS_SQL),
    ("top_videos_per_hour", lambda t: cr.top_videos_per_hour(t.videos), cr.TOP_VIDEOS_PER_HOUR_SQL),
    ("view_count_deltas", lambda t: cr.view_count_deltas(t.videos), cr.VIEW_COUNT_DELTAS_SQL),
    ("video_trend_history", lambda t: cr.video_trend_history(t.videos), cr.VIDEO_TREND_HISTORY_SQL),
    ("time_to_trend", lambda t: cr.time_to_trend(t.videos), cr.TIME_TO_TREND_SQL),
    ("chart_churn", lambda t: cr.chart_churn(t.videos), cr.CHART_CHURN_SQL),
    ("videos_without_comments", lambda t: cr.videos_without_comments(t.videos, t.comments), cr.VIDEOS_WITHOUT_COMMENTS_SQL),
    ("latest_video_state", lambda t: cr.latest_video_state(t.videos), cr.LATEST_VIDEO_STATE_SQL),
    ("video_title_history", lambda t: cr.video_title_history(t.videos), cr.VIDEO_TITLE_HISTORY_SQL),
    ("duplicate_history_rows", lambda t: cr.duplicate_history_rows(t.videos, t.comments), cr.DUPLICATE_HISTORY_ROWS_SQL),
    ("title_hashtags", lambda t: cr.title_hashtags(t.videos, t.categories), cr.TITLE_HASHTAGS_SQL),
    ("category_share_latest", lambda t: cr.category_share(cr.video_metadata_mart(t.videos, t.categories, NOW)), cr.CATEGORY_SHARE_LATEST_SQL),
    ("engagement_rank_per_category", lambda t: cr.engagement_rank(cr.video_metadata_mart(t.videos, t.categories, NOW)), cr.ENGAGEMENT_RANK_PER_CATEGORY_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chart_report_matches_sql(spark, data_root, folder, name, build, sql):
    tables_dir = f"{data_root}/{folder}"
    assert_matches(build(Tables(spark, tables_dir)), sql, tables_dir)


def test_latest_state_merge_equals_recompute(spark, sf001):
    t = Tables(spark, sf001)
    videos = t.videos
    cut = videos.agg({"created_at": "max"}).first()[0]
    old = videos.where(videos.created_at < cut)
    new = videos.where(~(videos.created_at < cut) | videos.created_at.isNull())
    merged = cr.merge_video_state(cr.latest_video_state(old), new)
    full = cr.latest_video_state(videos)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
