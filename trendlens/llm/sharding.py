"""Shards of limited size by extendible hashing.

A directory is addressed by the leading bits of a hash of each row. It starts
with one bucket; only buckets over the byte limit are split on one more bit,
until every bucket fits. Small buckets keep short addresses, so adding data
later splits few shards and moves no row of the others.

The directory is computed from sums over fine cells of hash prefixes, not from
rows: the rows are read once for the sums, and the cells are rolled up to every
depth. Cells that are still too large are refined by further bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import documents, stored

SHARD_BYTES = 8 << 20
HASH_BITS = 62
STEP_BITS = 16


def _prefix(bits: int) -> Column:
    return F.shiftrightunsigned("_hash", 64 - bits)


def shard(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, copy, depth, prefix, shard_id.

    ``shard_id`` is the bucket's address as a string of bits. The UTF-8 texts of
    a shard take at most ``max_bytes`` together; a single text over the limit is
    a shard of its own as far as its hash differs from all others.

    ``docs`` needs doc_id and text; other columns are ignored. Null and empty
    texts take no bytes. Rows that share a doc_id are numbered by ``copy`` and
    hashed with that number, so they can go to different shards. An empty table
    gives an empty result.
    """
    copies = Window.partitionBy("doc_id").orderBy("n_bytes")
    rows = stored(
        docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
        .withColumn("copy", F.row_number().over(copies) - 1)
        .withColumn("_hash", F.xxhash64("doc_id", "copy")),
        "shards",
    )
    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    # About 16 cells a shard, so most shards are found in one pass.
    bits = min(HASH_BITS, max(4, math.ceil(math.log2(max(1.0, 16 * total / max_bytes)))))
    level, leaves, open_rows = 0, None, rows
    while True:
        cells = open_rows.groupBy(_prefix(bits).alias("cell")).agg(F.sum("n_bytes").alias("bytes"))
        depths = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(level), F.lit(bits))).alias("depth"))
        buckets = depths.withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {bits} - depth)"))
        fits = buckets.groupBy("depth", "prefix").agg(F.sum("bytes").alias("bucket_bytes")).where(
            (F.col("bucket_bytes") <= max_bytes) | (F.lit(bits) >= HASH_BITS) & (F.col("depth") == bits)
        )
        # The shortest address whose bucket fits.
        found = buckets.join(fits, ["depth", "prefix"]).groupBy("cell").agg(
            F.min(F.struct("depth", "prefix")).alias("leaf")
        )
        placed = stored(
            open_rows.withColumn("cell", _prefix(bits)).join(found, "cell", "left").drop("cell"), "shards"
        )
        fitting = placed.where("leaf is not null").select("doc_id", "n_bytes", "copy", "leaf.depth", "leaf.prefix")
        leaves = fitting if leaves is None else leaves.unionByName(fitting)
        open_rows = placed.where("leaf is null").drop("leaf")
        if bits >= HASH_BITS or open_rows.isEmpty():
            break
        level, bits = bits + 1, min(HASH_BITS, bits + STEP_BITS)
    address = F.when(F.col("depth") == 0, F.lit("")).otherwise(
        F.expr("lpad(bin(prefix), depth, '0')")
    )
    return leaves.withColumn("shard_id", address)


def write_shards(docs: DataFrame, shards: DataFrame, path: str) -> None:
    """Write every row of ``docs`` once, each shard in a folder of its own named
    ``shard_id=s`` and the bits of its address.

    ``shards`` is what ``shard`` gave for the same rows. Rows that share a doc_id, null
    included, are numbered by the size of their text again; those of equal size may
    change places, which leaves every shard as large as it was.
    """
    copies = Window.partitionBy("doc_id").orderBy(F.coalesce(F.octet_length("text"), F.lit(0)))
    address = shards.select(
        F.col("doc_id").alias("_shard_doc"), F.col("copy").alias("_shard_copy"), F.concat(F.lit("s"), "shard_id").alias("shard_id")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_shard_doc")) & (F.col("_doc_copy") == F.col("_shard_copy"))
    placed = docs.drop("shard_id").withColumn("_doc_copy", F.row_number().over(copies) - 1).join(address, same)
    placed.drop("_shard_doc", "_shard_copy", "_doc_copy").repartition("shard_id").write.partitionBy("shard_id").parquet(path)


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, with shards of at most 8 MiB of text."""
    return shard(documents(spark, folder))
