"""Reports over the graph of videos that share commenters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.operators.graph import connected_components, pagerank_bipartite, shared_authors, video_authors
from trendlens.sources.tables import Tables


def _nodes(comments: DataFrame) -> DataFrame:
    return comments.select(F.col("video_id").alias("node")).distinct()


def video_communities(comments: DataFrame, min_shared: int = 3) -> DataFrame:
    """Connected components of videos linked by at least ``min_shared`` authors."""
    edges = shared_authors(video_authors(comments)).where(F.col("shared") >= min_shared)
    comps = connected_components(_nodes(comments), edges)
    sizes = comps.groupBy("component").agg(F.count("*").alias("component_size"))
    return comps.join(sizes, "component").select(F.col("node").alias("video_id"), "component", "component_size")


def video_rank_shared_audience(comments: DataFrame) -> DataFrame:
    """PageRank of videos over shared-commenter edges weighted by shared authors.

    The rounds run on the (video, author) pairs; the video pairs are formed once,
    only to count each video's neighbours.
    """
    pairs = video_authors(comments)
    nodes = _nodes(comments)
    ranks = pagerank_bipartite(nodes, pairs)
    edges = shared_authors(pairs)
    degree = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).groupBy("node").count()
    return ranks.join(degree, "node", "left").select(
        F.col("node").alias("video_id"), "pagerank", F.coalesce("count", F.lit(0)).cast("long").alias("degree")
    )


def related_videos(comments: DataFrame, k: int = 5, min_shared: int = 2) -> DataFrame:
    """For each video the k videos whose commenter sets overlap its own most."""
    pairs = video_authors(comments)
    sizes = pairs.groupBy("video_id").agg(F.count("*").alias("n"))
    edges = shared_authors(pairs).where(F.col("shared") >= min_shared)
    scored = (
        edges.join(sizes.select(F.col("video_id").alias("a"), F.col("n").alias("na")), "a")
        .join(sizes.select(F.col("video_id").alias("b"), F.col("n").alias("nb")), "b")
        .withColumn("jaccard", F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared")))
    )
    both = scored.select(F.col("a").alias("video_id"), F.col("b").alias("related_video_id"), "shared", "jaccard").unionByName(
        scored.select(F.col("b").alias("video_id"), F.col("a").alias("related_video_id"), "shared", "jaccard")
    )
    order = Window.partitionBy("video_id").orderBy(F.col("jaccard").desc(), F.col("shared").desc(), F.col("related_video_id").asc())
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def run_video_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_communities(Tables(spark, tables_dir).comments)


def run_video_rank_shared_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_rank_shared_audience(Tables(spark, tables_dir).comments)


def run_related_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return related_videos(Tables(spark, tables_dir).comments)


RELATED_VIDEOS_SQL = """
WITH va AS (SELECT DISTINCT video_id, author_display_name AS author FROM video_comment
            WHERE author_display_name IS NOT NULL AND author_display_name <> ''),
n AS (SELECT video_id, count(*) AS n FROM va GROUP BY video_id),
p AS (SELECT x.video_id AS a, y.video_id AS b, count(*) AS shared FROM va x JOIN va y ON x.author = y.author
      WHERE x.video_id <> y.video_id GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT p.a AS video_id, p.b AS related_video_id, p.shared::BIGINT AS shared,
             p.shared / (na.n + nb.n - p.shared) AS jaccard
      FROM p JOIN n na ON na.video_id = p.a JOIN n nb ON nb.video_id = p.b),
r AS (SELECT *, (row_number() OVER (PARTITION BY video_id ORDER BY jaccard DESC, shared DESC, related_video_id))::INTEGER AS rank FROM s)
SELECT * FROM r WHERE rank <= 5
"""


VIDEO_COMMUNITIES_SQL = """
WITH RECURSIVE va AS (SELECT DISTINCT video_id, author_display_name AS author FROM video_comment
                      WHERE author_display_name IS NOT NULL AND author_display_name <> ''),
e AS (SELECT x.video_id AS s, y.video_id AS d FROM va x JOIN va y ON x.author = y.author AND x.video_id <> y.video_id
      GROUP BY 1, 2 HAVING count(*) >= 3),
nodes AS (SELECT DISTINCT video_id FROM video_comment),
lab(node, comp) AS (
  SELECT video_id, video_id FROM nodes
  UNION
  SELECT e.d, lab.comp FROM lab JOIN e ON e.s = lab.node
),
c AS (SELECT node, min(comp) AS comp FROM lab GROUP BY node)
SELECT node AS video_id, comp AS component, (count(*) OVER (PARTITION BY comp))::BIGINT AS component_size FROM c
"""
