import math

import pytest

from tests.oracle import duck
from trendlens.plans import sketch_reports as sk
from trendlens.plans.comment_reports import _tokens_sql
from trendlens.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_commenters_within_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    exact = duck(tables_dir).execute("""
        SELECT video_id, date_trunc('hour', created_at) AS h, count(DISTINCT author_display_name), count(*)
        FROM video_comment WHERE created_at IS NOT NULL GROUP BY GROUPING SETS ((video_id, h), (video_id))
    """).fetchall()
    want = {(v, h.replace(tzinfo=None) if h else None): (a, n) for v, h, a, n in exact}
    got = {(r.video_id, r.snapshot_hour): (r.approx_authors, r.row_count)
           for r in sk.approx_distinct_commenters(Tables(spark, tables_dir).comments).collect()}
    assert set(got) == set(want)
    for key, (a, n) in want.items():
        est, rows = got[key]
        assert rows == n
        assert (abs(est - a) <= 0.05 * a) if a >= 100 else (abs(est - a) <= 5), (key, est, a)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_like_quantiles_within_rank_bounds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    rows = duck(tables_dir).execute("""
        SELECT video_id, list(lc ORDER BY lc) FROM (
          SELECT video_id, max(like_count) AS lc FROM video_comment
          GROUP BY video_id, author_display_name, published_at, text_display) WHERE lc IS NOT NULL GROUP BY video_id
    """).fetchall()
    want = dict(rows)
    got = {r.video_id: r for r in sk.approx_like_quantiles(Tables(spark, tables_dir).comments).collect()}
    assert set(got) == set(want)
    for video, values in want.items():
        n = len(values)
        r = got[video]
        assert r.comments == n
        slack = max(1, math.floor(0.01 * n))
        for p, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (video, p, est)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_words_meet_thresholds(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    counts = dict(duck(tables_dir).execute(
        "SELECT w, count(*) FROM (SELECT lower(unnest(" + _tokens_sql("text_display") + ")) AS w FROM video_comment) GROUP BY w"
    ).fetchall())
    total = sum(counts.values())
    got = {r.word: r.approx_count for r in sk.approx_top_words(Tables(spark, tables_dir).comments).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(c - counts[w]) <= 0.0001 * total for w, c in got.items())
