"""Reports that keep a table, and link hosts, on built rows with results by hand."""

from datetime import datetime

from trendlens.plans.chart_reports import latest_video_state, update_video_dimension
from trendlens.plans.comment_reports import comment_links
from trendlens.sources.responses import rejects
from trendlens.sources.tables import SCHEMAS


def test_a_url_in_a_query_string_is_part_of_its_link(spark):
    """The comments are made up for the test."""
    rows = [
        ("v1", "ann", None, "see https://A.example/go?to=http://b.example/x and HTTP://c.example:80"),
        ("v2", "bob", None, '<a href="https://a.example#top">https://a.example</a> http:///none'),
        ("v2", None, None, None),
    ]
    comments = spark.createDataFrame(rows, "video_id string, author_display_name string, published_at timestamp, text_display string")
    assert {tuple(r) for r in comment_links(comments).collect()} == {("a.example", 2, 2, 2), ("c.example", 1, 1, 1)}


def test_refused_units_are_listed_once(spark):
    """The response bodies are made up for the test, one of them deliberately broken."""
    bodies = [
        (1, "category", "{broken"),
        (2, "category", '{"error": {}}'),
        (3, "category", '{"items": []}'),
        (4, "category", '{"items": [{"id": "1", "snippet": {"title": null}}, {"id": "2", "snippet": null}, {}]}'),
        (4, "category", '{"items": [{"id": "1", "snippet": {"title": null}}, {"id": "2", "snippet": null}, {}]}'),
        (5, "video", None),
    ]
    responses = spark.createDataFrame(
        [(i, e, None, 200, None, b) for i, e, b in bodies],
        "response_id bigint, entity string, video_id string, status int, fetched_at timestamp, body string",
    )
    assert sorted(tuple(r) for r in rejects(responses).collect()) == [
        (1, "category", None, "bad_body", []),
        (2, "category", None, "no_items", []),
        (4, "category", 1, "missing_path", ["snippet.title"]),
        (4, "category", 2, "missing_path", ["id", "snippet.title"]),
        (5, "video", None, "bad_body", []),
    ]


def test_video_dimension_keeps_videos_that_left_the_history(spark, scratch):
    names = [c.split()[0] for c in SCHEMAS["popular_video"].split(", ")]

    def history(*snapshots):
        rows = [tuple({"video_id": v, "title": t, "created_at": datetime(2026, 1, 1, h)}.get(c) for c in names) for v, t, h in snapshots]
        return spark.createDataFrame(rows, SCHEMAS["popular_video"])

    first = history(("v1", "old", 1), ("v2", "kept", 1), (None, "x", 1))
    update_video_dimension(first, scratch)
    second = history(("v1", "old", 1), ("v1", "new", 2), (None, "y", 2))
    for _ in range(2):
        found = update_video_dimension(second, scratch)
        assert sorted(map(str, found.collect())) == sorted(map(str, latest_video_state(second).collect()))
    stored = {r.video_id: (r.title, r.snapshots) for r in spark.table("video_dimension").collect()}
    assert stored == {"v1": ("new", 2), "v2": ("kept", 1), None: ("y", 1)}
