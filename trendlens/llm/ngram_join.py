"""Near-duplicate documents by the exact Jaccard similarity of word n-grams.

The document by n-gram incidence matrix is multiplied with its transpose in
blocks, without forming pairs that cannot pass:

* Rows with equal n-gram sets count as one row, whatever their number.
* N-grams are dealt by hash into column blocks. Two sets of sizes a and b with
  a similarity of at least t differ in at most (1-t)/(1+t) * (a+b) n-grams, so
  with more blocks than that the two rows agree completely in some block. Each
  row is keyed by the content of its blocks, and rows that agree in none are
  discarded by their sizes alone. The number of blocks depends on a size class;
  a row also takes part in the next class, where slightly larger partners are.
* Rows that may be linked are gathered in tiles of limited size, and each tile is
  multiplied with itself as a sparse matrix, which counts all overlaps at once. A
  cluster larger than a tile is cut into strips by size; strips are multiplied
  with each other only where sizes allow links between rows not yet connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import documents, mix, row_key, stored, utf8, window_hashes, word_hashes
from trendlens.operators.graph import connected_components
from trendlens.operators.joins import small_side

WORDS = 4
PERCENT = 85
# How often a set is dealt anew to column blocks when too many stay empty.
DEALS = 8
# N-grams in one tile of the matrix product.
TILE_GRAMS = 2_000_000
# Block keys are compared in this many rounds, so that only a part of them is on disk at once.
KEY_ROUNDS = 4
# N-grams are called common by their count in about this many documents; at most
# this many of them are sent to the tasks. Neither changes any result.
COMMON_SAMPLE = 5_000
COMMON_LIMIT = 200_000


def ngram_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's n-grams, with A-Z in lower case; of
    the whole word sequence if it is shorter than ``words``; none without words."""
    hashes = word_hashes(utf8(text).lower())
    if 0 < len(hashes) < words:
        return mix(window_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(window_hashes(hashes, words))


class SizeClasses:
    """Size classes of sets, and the block keys of a set.

    ``common`` holds sorted n-grams that many documents share. It only decides
    which keys are formed, never which documents are linked.
    """

    def __init__(self, percent: int, common: np.ndarray | None = None):
        self.percent = percent
        self.common = common if common is not None and len(common) else np.zeros(1, dtype=np.uint64)
        self.first = [1]

    def of(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(self.first[-1] * 100 // self.percent + 1)
        return int(np.searchsorted(self.first, size, side="right")) - 1

    def difference(self, number: int) -> int:
        """In how many n-grams two linked sets of a class can differ at most."""
        while len(self.first) < number + 2:
            self.of(self.first[-1])
        largest = self.first[number + 1] - 1
        return 2 * largest * (100 - self.percent) // (100 + self.percent)

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of the content of blocks, for the set's own size class and
        the next.

        If two linked sets differ in at most d n-grams, they differ in at most d
        blocks, so all but d of a set's filled blocks agree, and one of its
        first d + 1 filled blocks does. Empty blocks get no key, since unrelated
        sets agree in them. A set with at most d filled blocks is dealt anew by
        another hash, and so is any partner that it could miss; the last deal
        keys the empty blocks too. Common n-grams are left out of the blocks of
        the first deal, so documents that only share a passage seldom meet.
        """
        own, found = self.of(len(grams)), []
        at = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
        rare = grams[self.common[at] != grams]
        for number in (own, own + 1):
            differ = self.difference(number)
            for deal in range(DEALS):
                salt = np.uint64((number * DEALS + deal + 1) * 0x9E3779B1)
                chosen = grams if deal else rare
                blocks = differ + 1 + (differ // 64 + (differ > 4) if deal else differ // 4 + 2)
                block = (mix(chosen + salt) % np.uint64(blocks)).astype(np.int64)
                order = np.argsort(block, kind="stable")
                filled, start = np.unique(block[order], return_index=True)
                content = np.add.reduceat(mix(chosen[order] + np.uint64(7)), start) if len(start) else start.astype(np.uint64)
                missed = len(filled) <= differ
                if missed and deal == DEALS - 1:
                    empty = np.setdiff1d(np.arange(blocks), filled)
                    filled = np.concatenate([filled, empty])
                    content = np.concatenate([content, np.zeros(len(empty), dtype=np.uint64)])
                elif not missed:
                    filled, content = filled[: differ + 1], content[: differ + 1]
                found.append(mix(content + mix(filled.astype(np.uint64) + (salt << np.uint64(32)))))
                if not missed:
                    break
        return np.concatenate(found)


def common_ngrams(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted n-grams that occur in several of about ``COMMON_SAMPLE`` documents."""
    share = min(1.0, COMMON_SAMPLE / max(1, docs.count()))

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = np.concatenate([ngram_set(text, words) for text in batch["text"]])
                yield pd.DataFrame({"gram": found.view(np.int64)})

    rows = (
        docs.select("text").sample(share, seed=1).mapInPandas(grams, "gram bigint").groupBy("gram").count()
        .where("count >= 3").orderBy(F.desc("count")).limit(COMMON_LIMIT).select("gram").toPandas()
    )
    return np.sort(rows["gram"].to_numpy(dtype=np.int64).view(np.uint64))


def _incidence(words: int, percent: int, common: np.ndarray):
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes = SizeClasses(percent, common)
        for batch in batches:
            sizes, sets, checks, keys, seen = [], [], [], [], set()
            for text in batch["text"]:
                grams = ngram_set(text, words)
                name = tuple(int(np.sum(mix(grams + np.uint64(i)), dtype=np.uint64)) - (1 << 63) for i in (1, 2))
                sizes.append(len(grams))
                sets.append(name[0])
                checks.append(name[1])
                # One row of a batch speaks for all that have the same set.
                keys.append(None if not len(grams) or name in seen else classes.keys(grams).view(np.int64))
                seen.add(name)
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "n_shingles": sizes, "set_id": sets, "set_check": checks, "blocks": keys}
            )

    return rows


def linked_rows(sets: list[np.ndarray], percent: int, groups: list[int]) -> list[tuple[int, int]]:
    """Similar pairs that connect all similar rows of a block with each other.

    Multiplies the sparse incidence matrix of the sets with its transpose, row
    by row: the overlap of a row with all others is the number of times they
    occur among the rows that hold its n-grams. Rows with an equal entry in
    ``groups`` are connected already.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(column, kind="stable")]
    first = np.cumsum(times) - times
    root = {g: g for g in groups}

    def top(group: int) -> int:
        while root[group] != group:
            root[group] = root[root[group]]
            group = root[group]
        return group

    links = []
    for row, (end, size) in enumerate(zip(ends, sizes)):
        own = column[end - size: end]
        own = own[times[own] > 1]
        if not len(own):
            continue
        many = times[own]
        at = np.arange(many.sum()) + np.repeat(first[own] - (np.cumsum(many) - many), many)
        overlap = np.bincount(holders[at], minlength=len(sets))[:row]
        for other in np.flatnonzero(overlap * (100 + percent) >= percent * (size + sizes[:row])):
            a, b = top(groups[row]), top(groups[other])
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((row, int(other)))
    return links


def _multiply(words: int, percent: int):
    def links(block: pd.DataFrame) -> pd.DataFrame:
        found = linked_rows([ngram_set(t, words) for t in block["text"]], percent, block["component"].tolist())
        nodes = block["doc_id"].to_numpy()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"], dtype="int64")

    return links


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when 100 * |common n-grams| >= percent * |all their
    n-grams|. ``component_id`` is the smallest doc_id reachable over links.

    ``docs`` needs ``doc_id`` (bigint, not null) and ``text``; other columns are
    ignored. A null text and a text without words have no n-grams and link with
    nothing; a text of fewer words is one n-gram. Repeated rows stay repeated
    and are linked. An empty table gives an empty result.
    """
    incidence = stored(
        docs.select("doc_id", "text").mapInPandas(
            _incidence(words, percent, common_ngrams(docs, words)),
            "doc_id bigint, n_shingles bigint, set_id bigint, set_check bigint, blocks array<bigint>"
        ),
        "ngram_join",
    )
    sets = stored(
        incidence.where("n_shingles > 0").groupBy("set_id", "set_check").agg(
            F.min("doc_id").alias("node"), F.first("n_shingles").alias("size")
        ),
        "ngram_join",
    )
    by_block = Window.partitionBy("block").orderBy("set_id")
    keyed = incidence.where("blocks is not null").select("set_id", F.explode("blocks").alias("block"))
    keyed = keyed.withColumn("round", F.pmod("block", F.lit(KEY_ROUNDS)))
    shared = None
    for number in range(KEY_ROUNDS):
        met = (
            keyed.where(F.col("round") == number).drop("round")
            .withColumn("before", F.lag("set_id").over(by_block)).withColumn("after", F.lead("set_id").over(by_block))
            .where("before != set_id or after != set_id")
        )
        met = stored(met.join(sets, "set_id").select("block", "node", "size"), "ngram_join")
        shared = met if shared is None else shared.unionByName(met)

    # Candidates of each other form clusters: within a block, sets between two
    # of similar size are similar in size to both.
    by_size = Window.partitionBy("block").orderBy("size", "node")
    candidates = (
        shared.select("node", "block", "size", F.lag("node").over(by_size).alias("b"), F.lag("size").over(by_size).alias("less"))
        .where((F.col("b") != F.col("node")) & (F.col("less") * 100 >= F.col("size") * percent))
        .select(F.col("node").alias("a"), "b").distinct()
    )
    nodes = shared.select("node", "size").distinct()
    clusters = connected_components(nodes, candidates).join(nodes, "node").withColumnRenamed("component", "cluster")
    # Strips are laid out over the sizes that occur in a cluster, not over its
    # rows: those of one size are spread evenly over the stretch they fill.
    whole = Window.partitionBy("cluster")
    sizes = clusters.groupBy("cluster", "size").agg(F.count("*").alias("rows")).withColumn("filled", F.col("size") * F.col("rows"))
    sizes = sizes.select(
        "cluster", "size", "filled", F.sum("filled").over(whole).alias("grams"), F.sum("rows").over(whole).alias("members"),
        (F.sum("filled").over(whole.orderBy("size")) - F.col("filled")).alias("before"),
    ).where("members > 1")
    place = F.col("before") + F.pmod(F.xxhash64("node"), F.lit(1 << 20)) / (1 << 20) * F.col("filled")
    clusters = stored(
        clusters.join(sizes, ["cluster", "size"]).select("node", "size", "cluster", "grams", F.floor(place / TILE_GRAMS).alias("strip")),
        "ngram_join",
    )
    members = small_side(clusters.withColumnRenamed("node", "doc_id"))
    texts = stored(docs.select("doc_id", "text").join(members, "doc_id").dropDuplicates(["doc_id"]), "ngram_join")
    nodes = clusters.select("node")

    # Small clusters share tiles; large ones are cut into strips by size.
    tiles = (clusters.agg(F.sum("size")).first()[0] or 0) // TILE_GRAMS + 1
    small = F.pmod(F.xxhash64("cluster"), F.lit(tiles))
    links = stored(
        texts.withColumn("component", F.col("doc_id"))
        .withColumn("tile", F.when(F.col("grams") <= TILE_GRAMS, small).otherwise(F.xxhash64("cluster", "strip")))
        .groupBy("tile").applyInPandas(_multiply(words, percent), "a bigint, b bigint"),
        "ngram_join",
    )
    parts = connected_components(nodes, links)

    # Strips of one cluster are multiplied with each other unless their sizes
    # differ too much or all their rows are connected by now.
    strips = clusters.where(F.col("grams") > TILE_GRAMS).join(parts, "node").groupBy("cluster", "strip").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min("component").alias("lo"), F.max("component").alias("hi")
    )
    later = strips.select("cluster", *[F.col(c).alias(f"{c}_2") for c in ("strip", "least", "lo", "hi")])
    pairs = stored(
        strips.join(later, "cluster").where(
            (F.col("strip") < F.col("strip_2")) & (F.col("least_2") * percent <= F.col("most") * 100)
            & (F.least("lo", "lo_2") < F.greatest("hi", "hi_2"))
        ).select("cluster", F.explode(F.array("strip", "strip_2")).alias("strip"), F.xxhash64("cluster", "strip", "strip_2").alias("tile")),
        "ngram_join",
    )
    if not pairs.isEmpty():
        more = texts.join(pairs, ["cluster", "strip"]).join(parts.withColumnRenamed("node", "doc_id"), "doc_id").groupBy(
            "tile"
        ).applyInPandas(_multiply(words, percent), "a bigint, b bigint")
        parts = connected_components(nodes, stored(links.unionByName(more), "ngram_join"))

    component = sets.join(parts, "node", "left").select(
        "set_id", "set_check", F.coalesce("component", "node").alias("component")
    )
    return incidence.join(component, ["set_id", "set_check"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near copies, that with the
    smallest doc_id, and all its columns. Documents without words all stay, but
    rows with the same doc_id and text occur once. A doc_id may be null or shared
    by different texts.

    ``words`` and ``percent`` say what a near copy is, as in ``near_duplicates``.
    The defaults also catch copies with a few scattered changes or an added
    passage, which should not be trained on twice."""
    rows = docs.select(row_key().alias("_row"), F.struct("*").alias("document"))
    groups = near_duplicates(docs.select(row_key().alias("doc_id"), "text"), words, percent)
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id"), "ngram_join")
    ids = docs.select(row_key().alias("_row"), F.col("doc_id").isNull().alias("unnamed"), "doc_id").distinct()
    first = groups.distinct().join(ids, "_row").groupBy("component_id").agg(
        F.min(F.struct("unnamed", "doc_id", "_row")).alias("first")
    )
    copies = stored(groups.select("_row").distinct().join(first.select("first._row"), "_row", "left_anti"), "ngram_join")
    repeated = stored(groups.groupBy("_row").count().where("count > 1").select("_row"), "ngram_join")
    single = rows.join(copies.union(repeated), "_row", "left_anti")
    again = rows.join(repeated, "_row", "left_semi").join(copies, "_row", "left_anti").dropDuplicates(["_row"])
    return single.unionByName(again).select("document.*")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of 4-word shingles and its group of near copies."""
    return near_duplicates(documents(spark, folder))
