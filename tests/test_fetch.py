import json

from trendlens.sources import responses as rs
from trendlens.sources.fetch import REQUEST_SCHEMA, fetch, fetch_run


class FakeApi:
    """A made-up API for the test: a chart with a duplicate and a broken item."""

    def __call__(self, url, params):
        p = dict(params)
        if url.endswith("videos"):
            good = {"id": "a", "snippet": {"title": "t", "thumbnails": {"standard": {"url": "u"}}, "categoryId": "1",
                                           "publishedAt": "2026-01-01T00:00:00Z"},
                    "statistics": {"viewCount": "1", "commentCount": "2", "likeCount": "3"}}
            broken = {"id": "b", "snippet": {"title": "t"}}
            return 200, json.dumps({"items": [good, good, broken]})
        if url.endswith("commentThreads"):
            if p["videoId"] == "a" and p["maxResults"] == "100":
                return 200, json.dumps({"items": []})
            raise RuntimeError("unexpected request")
        return 200, json.dumps({"items": [{"id": "1", "snippet": {"title": "Film"}}]})


class Factory:
    def __call__(self):
        return FakeApi()


def test_run_requests_comments_of_accepted_videos(spark):
    out = fetch_run(spark, Factory(), "x/videos", "x/commentThreads", "x/videoCategories", "kr", tasks=2)
    rows = out.collect()
    assert sorted(r.entity for r in rows) == ["category", "comment", "comment", "video"]
    assert all(r.status == 200 for r in rows)
    assert {r.video_id for r in rows if r.entity == "comment"} == {"a"}
    assert len({r.response_id for r in rows}) == 4
    assert rs.flatten_categories(out).count() == 1


def test_notes_reach_the_transport_only(spark):
    requests = spark.createDataFrame(
        [("video", "u", None, None, "tag-1"), ("video", "u", [("a", "b")], None, None)], REQUEST_SCHEMA + ", note string"
    )
    echo = lambda url, params, note: (200 if note else 404, f"{params} {note}")
    out = fetch(requests, lambda: echo)
    assert "note" not in out.columns
    assert sorted((r.status, r.body) for r in out.collect()) == [(200, "[] tag-1"), (404, "[('a', 'b')] None")]
