"""Near-duplicate texts by shingle Jaccard similarity.

Each distinct text becomes the set of its 3-word shingles. A MinHash signature
of ``bands * rows`` values is computed with native expressions (one seeded
``xxhash64`` per hash function, minimum over the shingles). Texts whose
signatures agree on all values of some band share a bucket; only texts inside
one bucket are paired, and every candidate pair is then verified with the
exact Jaccard similarity of the shingle sets. Buckets require ``rows`` equal
minima at once, so they hold near-duplicates only, and the number of pairs
formed tracks the number of similar pairs rather than the square of any group.

With 10 bands of 5 rows a pair at Jaccard 0.8 becomes a candidate with
probability 1 - (1 - 0.8^5)^10, about 0.98; at Jaccard 0.5 about 0.27.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import ensure_checkpoint_dir

SHINGLE_WORDS = 3
BANDS = 10
ROWS_PER_BAND = 5


def shingles(words: F.Column, n: int = SHINGLE_WORDS) -> F.Column:
    """Distinct n-word shingles of a word array (empty if fewer than n words).

    Built from n shifted slices zipped together, so the work is linear in the
    number of words.
    """
    count = F.greatest(F.size(words) - n + 1, F.lit(0))
    grams = F.slice(words, 1, count)
    for k in range(1, n):
        grams = F.zip_with(grams, F.slice(words, k + 1, count), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(grams)


def band_minhash(sets: F.Column, band: F.Column, rows: int) -> F.Column:
    """The ``rows`` MinHash values of one band: for hash function i, the minimum
    of xxhash64(i, s) over the set."""
    first = band * rows
    return F.transform(
        F.sequence(first, first + (rows - 1)),
        lambda i: F.array_min(F.transform(sets, lambda s: F.xxhash64(i, s))),
    )


def jaccard(a: F.Column, b: F.Column) -> F.Column:
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def similar_pairs(
    texts: DataFrame, text_col: str, words_col: str, threshold: float,
    bands: int = BANDS, rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Pairs (text_a < text_b) of distinct texts with shingle Jaccard >= threshold.

    The shingled texts and their band keys are each used on both sides of a
    join; both are checkpointed in the shared checkpoint folder so they are
    computed once and the joins start from stored data.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    docs = (
        texts.where(F.size(words_col) >= SHINGLE_WORDS)
        .select(F.col(text_col).alias("text"), shingles(F.col(words_col)).alias("sh"))
        .withColumn("id", F.xxhash64("text"))
        .checkpoint()
    )
    # The explode makes the shingle set a computed column of each band row, so
    # it is built once per text and not re-derived inside the hash lambdas.
    keys = docs.select("id", "sh", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band")).select(
        "id", "band", F.xxhash64("band", band_minhash(F.col("sh"), F.col("band"), rows)).alias("bucket")
    ).checkpoint()
    left = keys.select(F.col("id").alias("id_a"), "band", "bucket")
    right = keys.select(F.col("id").alias("id_b"), "band", "bucket")
    candidates = left.join(right, ["band", "bucket"]).where(F.col("id_a") < F.col("id_b")).select("id_a", "id_b").distinct()
    a = docs.select(F.col("id").alias("id_a"), F.col("text").alias("text_a"), F.col("sh").alias("sh_a"))
    b = docs.select(F.col("id").alias("id_b"), F.col("text").alias("text_b"), F.col("sh").alias("sh_b"))
    verified = (
        candidates.join(a, "id_a").join(b, "id_b")
        .withColumn("jaccard", jaccard(F.col("sh_a"), F.col("sh_b")))
        .where(F.col("jaccard") >= threshold)
    )
    return verified.select(
        F.least("text_a", "text_b").alias("text_a"), F.greatest("text_a", "text_b").alias("text_b"), "jaccard"
    )
