"""Capture gaps and reply threads, on made-up rows worked out by hand and against SQL."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches
from trendlens.operators.intervals import gaps_between
from trendlens.plans import capture
from trendlens.sources.tables import SCHEMAS


@pytest.mark.parametrize("name", ["comment_capture_gaps", "comment_reply_threads"])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reports_match_their_sql(spark, data_root, scale, name):
    folder = f"{data_root}/{scale}"
    assert_matches(getattr(capture, f"run_{name}")(spark, folder), getattr(capture, f"{name.upper()}_SQL"), folder)


def test_gaps(spark):
    start = datetime(2026, 3, 1)
    at = lambda h: None if h is None else start + timedelta(hours=h)
    runs = {  # video: (run, its comments' times)
        "closed by a later run": [(2, [1]), (10, [8]), (12, [2])],
        "touching": [(2, [0, None]), (5, [2, 4])],
        "open": [(2, [1]), (3, [1]), (9, [7, 6]), (20, [15, 18])],
        "nothing captured": [(2, [1]), (5, [None]), (6, [7]), (8, [4])],
    }
    rows = [(video, at(run), at(p)) for video, found in runs.items() for run, published in found for p in published]
    got = capture.comment_capture_gaps(spark.createDataFrame(rows + rows, "video_id string, created_at timestamp, published_at timestamp"))
    hours = lambda t: (t - start).total_seconds() / 3600
    assert sorted((r.video_id, hours(r.gap_start), hours(r.gap_end), r.gap_hours) for r in got.collect()) == [
        ("nothing captured", 2, 4, 2), ("open", 3, 6, 3), ("open", 9, 15, 6),
    ]


def test_gaps_of_random_intervals(spark):
    intervals = spark.range(400).select(
        (F.col("id") % 7).alias("k"), F.pmod(F.xxhash64("id"), F.lit(3000)).alias("a")
    ).withColumn("b", F.col("a") + F.pmod(F.xxhash64("a"), F.lit(40)))
    covered = {}
    for r in intervals.collect():
        covered.setdefault(r.k, set()).update(range(2 * r.a, 2 * r.b + 1))  # halves tell touching from apart
    want = set()
    for k, found in covered.items():
        inside = sorted(found)
        want |= {(k, a // 2, b // 2) for a, b in zip(inside, inside[1:]) if b > a + 1}
    assert {tuple(r) for r in gaps_between(intervals, "k", "a", "b").collect()} == want


def _comment(**snippet):
    return {"id": snippet.pop("id", None), "snippet": snippet}


def test_threads(spark):
    def thread(text, total, *replies, id="t1"):
        top = {"id": id, "snippet": {"textDisplay": text, "authorDisplayName": "@ann"}}
        return {"snippet": {"topLevelComment": top, "totalReplyCount": total}, "replies": {"comments": list(replies)}}

    early, late = "2026-03-29T10:00:00Z", "2026-03-29T12:00:00Z"
    first = _comment(id="r1", authorDisplayName="@bo", publishedAt=early)
    bodies = [
        ("thread", 1, [thread("old", 1, first), {"snippet": {}}]),
        ("thread", 3, [thread("new", None), thread("alone", 0, id="t2")]),
        ("reply", 2, [_comment(id="r1", parentId="t1", authorDisplayName=None), _comment(id="r2", parentId="t1", authorDisplayName="@Bo", publishedAt=late)]),
        ("reply", 2, [_comment(id="r9", parentId="never landed"), _comment(parentId="t1"), _comment(id="r8")]),
    ]
    rows = [(i, e, "u", [], "v" if e == "thread" else None, 200, json.dumps({"items": items}), datetime(2026, 3, 29, h)) for i, (e, h, items) in enumerate(bodies)]
    rows += [rows[0], (9, "thread", "u", [], "v", 200, '{"items": [{"cut', datetime(2026, 3, 30)), (10, "thread", "u", [], "v", 403, '{"error": {}}', datetime(2026, 3, 30))]
    got = {r.thread_id: tuple(r)[1:] for r in capture.comment_reply_threads(spark.createDataFrame(rows, SCHEMAS["thread_response"])).collect()}
    assert got == {
        "t1": ("v", "new", "@ann", None, 2, 2, datetime(2026, 3, 29, 10), datetime(2026, 3, 29, 12)),
        "t2": ("v", "alone", "@ann", 0, 0, 0, None, None),
    }
