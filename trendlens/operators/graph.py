"""Graphs of videos linked by the commenters they share.

Edges come from a self-join of distinct (video, author) pairs on the author,
followed by a count per video pair. Pairs are only formed inside one author's
videos, and the (video, author) pairs are deduplicated first, so an author
contributes one pair per two videos however many comments they wrote. Authors
on more than ``HEAVY_AUTHOR_VIDEOS`` videos are salted: their left rows take one
of ``SALTS`` salts by video and their right rows are copied to every salt, so
each of their video pairs is still formed exactly once, spread over ``SALTS``
tasks instead of one.

Iterative algorithms (connected components, PageRank) run as DataFrame loops.
Each round is materialized with ``checkpoint()`` in the shared checkpoint
folder, which cuts the lineage so plans stay small and a lost executor only
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.joins import small_side
from trendlens.session import ensure_checkpoint_dir

HEAVY_AUTHOR_VIDEOS = 1_000
SALTS = 32


def video_authors(comments: DataFrame) -> DataFrame:
    """Distinct (video_id, author) pairs with a non-empty author name."""
    named = comments.where(F.col("author_display_name").isNotNull() & (F.col("author_display_name") != ""))
    return named.select("video_id", F.col("author_display_name").alias("author")).distinct()


def shared_authors(pairs: DataFrame, heavy_videos: int = HEAVY_AUTHOR_VIDEOS, salts: int = SALTS) -> DataFrame:
    """(a, b, shared) for every video pair a < b with at least one shared author."""
    heavy = (
        pairs.groupBy("author").agg(F.count("*").alias("k")).where(F.col("k") > heavy_videos)
        .select("author", F.lit(True).alias("heavy"))
    )
    marked = pairs.join(small_side(heavy), "author", "left").withColumn("heavy", F.coalesce("heavy", F.lit(False)))
    left = marked.select(
        F.col("video_id").alias("a"), "author",
        F.when(F.col("heavy"), F.pmod(F.xxhash64("video_id"), F.lit(salts))).otherwise(F.lit(0)).cast("int").alias("salt"),
    )
    right = marked.select(
        F.col("video_id").alias("b"), "author",
        F.explode(F.when(F.col("heavy"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))).alias("salt"),
    )
    return (
        left.join(right, ["author", "salt"])
        .where(F.col("a") < F.col("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )


def both_directions(edges: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Undirected edges (a, b, ...) as directed (src, dst, ...) both ways."""
    extra = cols or []
    fwd = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), *extra)
    back = edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), *extra)
    return fwd.unionByName(back)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id of its component.

    Alternates two steps until nothing changes. In the large-star step every
    node links its greater neighbours to the smallest node it knows; in the
    small-star step it does so with its smaller neighbours and itself. Each
    component shrinks to a star around its smallest node, after a number of
    rounds that grows with the logarithm of its size, not with its longest path.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    stars = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    state = None
    while True:
        directed = both_directions(stars)
        lowest = directed.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = (
            directed.where(F.col("dst") > F.col("src")).join(lowest, "src")
            .select(F.col("dst").alias("a"), F.col("low").alias("b")).distinct()
        )
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        stars = (
            large.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        )
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return nodes.join(stars.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 10_000) -> DataFrame:
    """Weighted PageRank over undirected edges (a, b, weight); (node, pagerank, degree).

    rank(b) = (1-d)/N + d * (sum over neighbours a of rank(a) * w(a,b) / W(a) + D/N),
    with D the summed rank of nodes without edges, iterated until the largest
    change is below ``tol``.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"), F.lit(0).cast("long").alias("degree"))
    directed = both_directions(edges, ["weight"])
    out_weight = directed.groupBy("src").agg(F.sum("weight").alias("total"), F.count("*").alias("degree"))
    transitions = directed.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("total")).alias("p")
    ).checkpoint()
    info = nodes.join(out_weight.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce("degree", F.lit(0)).cast("long").alias("degree")
    ).checkpoint()
    ranks = info.select("node", "degree", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling = ranks.where(F.col("degree") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        contrib = transitions.join(ranks.select(F.col("node").alias("src"), "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("c")
        )
        updated = (
            ranks.join(contrib, ranks.node == contrib.dst, "left")
            .select(
                "node", "degree",
                F.col("rank").alias("old"),
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            )
            .checkpoint()
        )
        stats = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("degree") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    return ranks.select("node", F.col("rank").alias("pagerank"), "degree")


def pagerank_bipartite(
    nodes: DataFrame, pairs: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_rounds: int = 10_000
) -> DataFrame:
    """Weighted PageRank over videos linked by shared authors, without forming
    video pairs in the rounds; (node, pagerank).

    With w(u, v) the number of authors shared by u != v and W(u) = sum over u's
    authors x of (|S_x| - 1), the mass v receives is
    sum over its authors x of (R_x - rank(v) / W(v)), where
    R_x = sum over x's videos u with W(u) > 0 of rank(u) / W(u). Each round is
    therefore two aggregations over the (video, author) pairs, video to author
    and author to video, instead of a pass over all video pairs.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("pagerank"))
    va = pairs.select(F.col("video_id").alias("node"), "author").checkpoint()
    sizes = va.groupBy("author").agg(F.count("*").alias("size"))
    weights = va.join(sizes, "author").groupBy("node").agg(
        F.sum(F.col("size") - 1).alias("w"), F.count("*").alias("authors")
    )
    info = nodes.join(weights, "node", "left").select(
        "node", F.coalesce("w", F.lit(0)).cast("double").alias("w"), F.coalesce("authors", F.lit(0)).alias("authors")
    ).checkpoint()
    ranks = info.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    dangling = ranks.where(F.col("w") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        share = F.when(F.col("w") > 0, F.col("rank") / F.col("w")).otherwise(F.lit(0.0))
        per_author = va.join(ranks.select("node", share.alias("s")), "node").groupBy("author").agg(F.sum("s").alias("r"))
        received = va.join(per_author, "author").groupBy("node").agg(F.sum("r").alias("got"))
        inflow = F.coalesce(F.col("got"), F.lit(0.0)) - F.col("authors") * share
        updated = (
            ranks.join(received, "node", "left")
            .select(
                "node", "w", "authors", F.col("rank").alias("old"),
                (F.lit((1 - damping) / n) + F.lit(damping) * (F.greatest(inflow, F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
            )
            .checkpoint()
        )
        stats = updated.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(F.col("w") == 0, F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        ranks = updated.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['delta']} after {max_rounds} rounds")
    return ranks.select("node", F.col("rank").alias("pagerank"))
