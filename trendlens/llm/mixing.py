"""Mixing sources to target weights by fitting token budgets exactly.

Every source gets a target number of words and is repeated as a whole as often
as that fits. What remains is a subset-sum problem over its document lengths:
documents are counted by exact length, each length gives its proportional share,
and a bounded-knapsack search over the lengths fills what the rounding left. The
plan only says how many documents of each length to take; which ones is decided
by a seeded hash, so reruns agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import WORD, documents, row_key, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
# Budgets up to this many words are searched exactly; larger remainders are
# first reduced by taking long documents.
SEARCH_WORDS = 1 << 16
RANK_CELLS = 1024


def source_targets(totals: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``totals`` (source, total) with a target per source.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words by them. No target exceeds ``most`` times its
    source; the excess goes to the others by weight. That is the level at which
    targets min(cap, weight * level) add up to the budget: sources sorted by
    cap / weight are capped from the smallest on.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(turn) - 1) % len(weights) + 1)
    rows = totals.withColumn("weight", weight).withColumn("cap", F.col("total") * F.lit(float(most)))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn(
        "level",
        (F.lit(share) * F.sum("total").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(after),
    ).withColumn("open", F.col("level") * F.col("weight") < F.col("cap"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("cap") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    return rows.withColumn("target", F.coalesce(F.least("cap", level["level"] * F.col("weight")), F.col("cap"))).select(
        "source", "total", "target"
    )


def choose_counts(lengths: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their lengths add up to
    ``budget``, or as near below it as the search finds."""
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget <= 0 or not total:
        return [0] * len(lengths)
    # The last words stay for the search, with all documents that are left.
    head = max(0, budget - SEARCH_WORDS // 2)
    take = [min(c, c * head // total) for c in counts]
    left = budget - sum(n * k for n, k in zip(lengths, take))
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    for i in order:
        if left <= SEARCH_WORDS:
            break
        more = min(counts[i] - take[i], (left - SEARCH_WORDS // 2) // lengths[i])
        if more > 0:
            take[i] += more
            left -= more * lengths[i]
    # Bit s of `reach` is set when s words can be made of the lengths so far.
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in order:
        free, part = min(counts[i] - take[i], left // lengths[i]), 1
        while free > 0 and not reach >> left & 1:
            part = min(part, free)
            after = (reach | reach << part * lengths[i]) & mask
            if after != reach:
                steps.append((i, part, reach))
                reach = after
            free, part = free - part, part * 2
        if reach >> left & 1:
            break
    made = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> made & 1:
            take[i] += part
            made -= part * lengths[i]
    return take


def _plan(group: pd.DataFrame) -> pd.DataFrame:
    """The plan of one source from its number of documents per length."""
    budget = int(round(group["target"].iloc[0] - group["total"].iloc[0] * group["passes"].iloc[0]))
    chosen = choose_counts(group["size"].tolist(), group["count"].tolist(), budget)
    return pd.DataFrame({"source": group["source"], "size": group["size"], "take": chosen})


def _first_of_each(rows: DataFrame, keys: list[str], order: Column, ties: list[str]) -> DataFrame:
    """``rows`` with ``picked``: whether the row is among the first ``take`` of
    its keys by ``order``, a hash, and then ``ties``. Rows are ranked within cells of the hash and
    the cells are counted first, so a key with many rows is ranked by many tasks."""
    celled = rows.withColumn("_order", order).withColumn("_cell", F.pmod(F.shiftright("_order", 20), F.lit(RANK_CELLS)))
    cells = celled.groupBy(*keys, "_cell").count()
    earlier = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    match = None
    for c in [*keys, "_cell"]:
        cells = cells.withColumnRenamed(c, f"_k{c}")
        same = F.col(c).eqNullSafe(F.col(f"_k{c}"))
        match = same if match is None else match & same
    rank = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy("_order", *ties))
    return celled.join(cells, match).withColumn("picked", F.col("_before") + rank <= F.col("take"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS, seed: int = SEED,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, copies, taken.

    ``size`` is the number of words, ``copies`` how often the mix takes the
    document (0 to ``most``) and ``taken`` the words it takes of it.

    ``docs`` needs doc_id, text and source; of its other columns, those named in
    ``keep`` are returned too. A null
    text has no words and adds none; null sources form one source. Repeated rows
    are separate documents. An empty table gives an empty result.
    """
    sized = stored(
        docs.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"), *keep
        ),
        "mixing",
    )
    lengths = sized.groupBy("source", "size").count()
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("total"))
    targets = stored(
        source_targets(totals, weights, share, most).withColumn(
            "passes", F.coalesce(F.floor(F.col("target") / F.nullif("total", F.lit(0))), F.lit(0))
        ),
        "mixing",
    )
    own = targets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    plan = (
        lengths.where("size > 0").join(own, same).drop("_source").groupBy("source")
        .applyInPandas(_plan, "source string, size bigint, take bigint")
        .select(F.col("source").alias("_plan_source"), F.col("size").alias("_plan_size"), "take")
    )
    planned = F.col("source").eqNullSafe(F.col("_plan_source")) & (F.col("size") == F.col("_plan_size"))
    rows = sized.join(own, same).join(plan, planned, "left").withColumn("take", F.coalesce("take", F.lit(0)))
    rows = _first_of_each(rows, ["source", "size"], F.xxhash64(F.lit(seed), "doc_id"), ["doc_id", *keep])
    copies = F.least(F.col("passes") + F.col("picked").cast("int"), F.lit(most))
    return rows.select(
        "doc_id", "size", F.col("total").alias("source_size"), "target", copies.cast("int").alias("copies"),
        (copies * F.col("size")).cast("bigint").alias("taken"), *keep,
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes each, with all their columns. Rows that
    share both doc_id and text are taken equally often."""
    keyed = docs.select("doc_id", "text", "source", row_key().alias("_row"))
    copies = mix_sources(keyed, keep=("_row",)).groupBy("_row").agg(F.max("copies").alias("_copies")).where("_copies > 0")
    rows = docs.select(row_key().alias("_row"), F.struct("*").alias("document")).join(copies, "_row")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("document.*")


def run_mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words that a 3:1:2 mix of its source takes of it."""
    return mix_sources(documents(spark, folder))
