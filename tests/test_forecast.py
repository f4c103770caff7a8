import os
from datetime import datetime, timedelta
from statistics import median

from trendlens.plans.forecast import MOST_MEDIAN_ERROR, forecast_views
from trendlens.sources.responses import flatten_videos
from trendlens.sources.tables import SCHEMAS, Tables

START = datetime(2026, 1, 1)


def at(hour):
    return START + timedelta(hours=hour)


def snapshots(spark, rows):
    """Made-up snapshots from (video_id, hour, views)."""
    return spark.createDataFrame(
        [(v, None, None, None, views, None, None, START, at(h), at(h)) for v, h, views in rows], SCHEMAS["popular_video"]
    )


def charts(spark, rows):
    return spark.createDataFrame([(v, views, at(h)) for v, h, views in rows], "video_id string, view_count bigint, fetched_at timestamp")


def test_rows_and_last_snapshots(spark, scratch):
    steady = [(v, h, 1000 * k + 100 * h) for k, v in enumerate("abc", 1) for h in range(1, 9)]
    videos = snapshots(spark, [*steady, ("a", 8, 5), ("a", 9, 0), ("a", 9, None), ("once", 3, 70)])
    landed = charts(spark, [
        ("a", 10, 2000), ("a", 10, 1990), ("a", 10, 2000),  # repeated deliveries
        ("b", 4, 2400),  # the snapshot of the same moment is not an earlier one
        ("c", 1, 3100), ("new", 5, 1), ("b", 12, 0), ("b", 12, None), ("once", 6, 90),
    ])
    got = {(r.video_id, r.fetched_at): r for r in forecast_views(videos, landed, f"{scratch}/model").collect()}
    assert {k: (r.last_seen, r.last_views, r.actual_views) for k, r in got.items()} == {
        ("a", at(10)): (at(8), 1800, 2000), ("b", at(4)): (at(3), 2300, 2400), ("once", at(6)): (at(3), 70, 90),
    }
    assert abs(got["a", at(10)].predicted_views - 2000) < 20 and abs(got["b", at(4)].predicted_views - 2400) < 20
    assert os.path.isdir(f"{scratch}/model")


def test_without_pairs_views_stay(spark):
    one = snapshots(spark, [("a", 1, 10)])
    assert [r.predicted_views for r in forecast_views(one, charts(spark, [("a", 2, 11)])).collect()] == [10.0]
    assert forecast_views(one.limit(0), charts(spark, [("a", 2, 11)])).count() == 0


def test_one_wrong_counter_does_not_spoil_the_model(spark):
    rows = [(v, h, 1000 * k + 100 * h) for k, v in enumerate("abcdef", 1) for h in range(1, 9)]
    videos = snapshots(spark, [*rows, ("f", 5, 10**12)])
    [a] = forecast_views(videos, charts(spark, [("a", 10, 2000)])).collect()
    assert abs(a.predicted_views / 2000 - 1) <= MOST_MEDIAN_ERROR


def test_median_error_on_landed_charts(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.1")
    rows = forecast_views(t.videos, flatten_videos(t.responses)).collect()
    assert rows and median(abs(r.predicted_views / r.actual_views - 1) for r in rows) <= 0.05
