import numpy as np
import pytest

from tests.oracle import assert_matches, duck
from trendlens.plans import graph_reports as gr
from trendlens.sources.tables import Tables


def _authors(tables_dir):
    rows = duck(tables_dir).execute(
        "SELECT DISTINCT video_id, author_display_name FROM video_comment"
    ).fetchall()
    videos = sorted({v for v, _ in rows})
    sets = {v: set() for v in videos}
    for v, a in rows:
        if a:
            sets[v].add(a)
    return videos, sets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_related_videos_match_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_matches(gr.related_videos(Tables(spark, tables_dir).comments), gr.RELATED_VIDEOS_SQL, tables_dir)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_union_find(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    videos, sets = _authors(tables_dir)
    parent = {v: v for v in videos}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(videos):
        for b in videos[i + 1:]:
            if len(sets[a] & sets[b]) >= 3:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in videos:
        members.setdefault(find(v), []).append(v)
    want = {v: (min(members[find(v)]), len(members[find(v)])) for v in videos}
    got = {r.video_id: (r.component, r.component_size) for r in gr.video_communities(Tables(spark, tables_dir).comments).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_pagerank_matches_dense_power_iteration(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    videos, sets = _authors(tables_dir)
    n = len(videos)
    w = np.zeros((n, n))
    for i, a in enumerate(videos):
        for j, b in enumerate(videos):
            if i != j:
                w[i, j] = len(sets[a] & sets[b])
    total = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        dangling = rank[total == 0].sum()
        contrib = np.zeros(n)
        for i in range(n):
            if total[i] > 0:
                contrib += rank[i] * w[i] / total[i]
        new = 0.15 / n + 0.85 * (contrib + dangling / n)
        done = np.abs(new - rank).max() < 1e-10
        rank = new
        if done:
            break
    got = {r.video_id: (r.pagerank, r.degree) for r in gr.video_rank_shared_audience(Tables(spark, tables_dir).comments).collect()}
    assert abs(sum(p for p, _ in got.values()) - 1.0) < 1e-9
    for i, v in enumerate(videos):
        assert abs(got[v][0] - rank[i]) < 1e-9
        assert got[v][1] == int((w[i] > 0).sum())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_communities_match_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_matches(gr.video_communities(Tables(spark, tables_dir).comments), gr.VIDEO_COMMUNITIES_SQL, tables_dir)


def test_salting_heavy_authors_keeps_counts(spark, sf001):
    from trendlens.operators.graph import shared_authors, video_authors

    pairs = video_authors(Tables(spark, sf001).comments)
    plain = sorted(map(tuple, shared_authors(pairs, heavy_videos=10**9).collect()))
    salted = sorted(map(tuple, shared_authors(pairs, heavy_videos=1, salts=7).collect()))
    assert plain == salted and plain


def test_edge_pagerank_equals_bipartite_pagerank(spark, sf001):
    from pyspark.sql import functions as F

    from trendlens.operators.graph import pagerank, pagerank_bipartite, shared_authors, video_authors

    comments = Tables(spark, sf001).comments
    pairs = video_authors(comments)
    nodes = comments.select(F.col("video_id").alias("node")).distinct()
    by_edges = {r.node: r.pagerank for r in pagerank(nodes, shared_authors(pairs).withColumnRenamed("shared", "weight")).collect()}
    by_pairs = {r.node: r.pagerank for r in pagerank_bipartite(nodes, pairs).collect()}
    assert by_edges.keys() == by_pairs.keys()
    assert all(abs(by_edges[k] - by_pairs[k]) < 1e-9 for k in by_edges)
