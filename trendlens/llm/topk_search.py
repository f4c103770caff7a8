"""Exact nearest vectors by inner product with a pivot table.

Vectors become whole numbers, so scores are exact. The distances of every
candidate to a set of pivots are computed once per batch. For a query q and a
candidate v the triangle inequality gives |d(q, p) - d(v, p)| <= d(q, v) for
each pivot p; the greatest of these bounds d(q, v) from below, and with it the
inner product (|q|^2 + |v|^2 - d(q, v)^2) / 2 from above. Candidates are scored in
the order of that bound until it falls below the k-th best score so far.

Queries go to the candidates in blocks of limited size, so the candidates are
never shuffled; each task returns its k best per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
SCALE = 1024
QUERY_EVERY = 100
# Queries per pass over the candidates, and rows whose vectors serve as pivots.
QUERY_BLOCK = 4096
PIVOTS = 32
STEP = 256


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """(vec_id, v) without vectors that are null or hold null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col(vector).isNotNull() & finite).select("vec_id", F.col(vector).cast("array<double>").alias("v"))


def whole_numbers(vectors, scale: int, width: int | None = None) -> np.ndarray:
    """floor(scale * x) of every component; shorter vectors are filled with 0."""
    width = max([len(v) for v in vectors], default=0) if width is None else width
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = np.floor(scale * np.asarray(v, dtype=np.float64)[:width])
    return out


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of rows of whole numbers; doubles hold them exactly up to 2^53."""
    most = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(1, a.shape[1])
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def search_batch(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, pivots: np.ndarray,
    best: list[list[tuple[int, int]]], k: int,
) -> None:
    """Update ``best``, per query its k greatest (score, -id), with a batch."""
    def distances(rows):
        squares = (rows**2).sum(1)[:, None] + (pivots**2).sum(1)[None, :] - 2 * rows @ pivots.T
        return np.sqrt(np.maximum(squares, 0))

    table, to_pivots = distances(vectors), distances(queries)
    sizes = (vectors**2).sum(1)
    for i, query in enumerate(queries):
        nearest = np.abs(table - to_pivots[i]).max(axis=1, initial=0)
        own = (query**2).sum()
        # The slack covers the rounding of square roots.
        most = (own + sizes - nearest**2) / 2 + 1e-6 * (own + sizes) + 1
        kept = best[i]
        live = np.flatnonzero(most >= kept[-1][0]) if len(kept) == k else np.arange(len(ids))
        live = live[np.argsort(-most[live], kind="stable")]
        for at in range(0, len(live), STEP):
            if len(kept) == k and most[live[at]] < kept[-1][0]:
                break
            part = live[at: at + STEP]
            part = part[ids[part] != query_ids[i]]
            scores = exact_products(query[None, :], vectors[part])[0]
            if len(kept) == k:
                part, scores = part[scores >= kept[-1][0]], scores[scores >= kept[-1][0]]
            kept += zip(scores.tolist(), (-ids[part]).tolist())
            kept.sort(reverse=True)
            del kept[k:]


def top_k(candidates: DataFrame, queries: DataFrame, vector: str, k: int = K, scale: int = SCALE) -> DataFrame:
    """query_id, rank (from 1), vec_id, score: the k greatest inner products of
    each query with all other rows, ties to the smaller vec_id; all, if fewer.

    Both tables need vec_id (unique) and the vector column; other columns are
    ignored. Vectors that are null or hold null or non-finite components take no
    part; missing components of shorter vectors count as 0. Equal vectors under
    different ids are different rows. Empty tables give no rows.
    """
    spark = candidates.sparkSession
    rows, asked = usable(candidates, vector), usable(queries, vector)
    sample = [r["v"] for r in rows.limit(PIVOTS).collect()]
    total = asked.count()
    blocks = -(-total // QUERY_BLOCK)
    found = None
    for number in range(max(1, blocks)):
        # Blocks by a hash of the id: about QUERY_BLOCK queries each.
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))) == number).toPandas()
        ids = block["vec_id"].to_numpy(dtype=np.int64)
        width = max([len(v) for v in block["v"]] + [len(v) for v in sample], default=0)
        shared = spark.sparkContext.broadcast(
            (whole_numbers(list(block["v"]), scale, width), ids, whole_numbers(sample, scale, width))
        )

        def search(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            asked, asked_ids, pivots = shared.value
            best: list[list[tuple[int, int]]] = [[] for _ in asked_ids]
            for batch in batches:
                if len(batch) and len(asked_ids):
                    own = whole_numbers(list(batch["v"]), scale)
                    wide = max(own.shape[1], asked.shape[1])
                    fill = lambda a: np.pad(a, ((0, 0), (0, wide - a.shape[1])))
                    search_batch(
                        fill(asked), asked_ids, fill(own), batch["vec_id"].to_numpy(dtype=np.int64), fill(pivots), best, k
                    )
            yield pd.DataFrame(
                [(int(q), -i, s) for q, hits in zip(asked_ids, best) for s, i in hits], columns=["query_id", "vec_id", "score"]
            )

        part = rows.mapInPandas(search, "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors nearest to every hundredth embedding."""
    table = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    return top_k(table, table.where(F.col("vec_id") % QUERY_EVERY == 0), "embedding")
