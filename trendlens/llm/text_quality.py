"""Quality scores from learned subword embeddings.

Every word, every pair of neighbouring words and every short run of characters
of a text is hashed to a bucket, and every bucket has a small vector. A text is
the mean of its word vectors and of its character-run vectors; a softmax layer
turns that into a probability. Vectors and layer are learned together, document
by document, with stochastic gradient descent in numpy, from a bounded sample of
labelled documents.

The layer is linear in the vectors, so once trained, each bucket's vector is
replaced by what it adds to the score. A text then costs one table look-up per
word and character run, however many dimensions the vectors have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import crc32_mod, documents, utf8, window_hashes, word_hashes

# At most this many labelled documents train the model.
TRAIN_ROWS = 3_000
KEEP_AT = 0.7

# Buckets of the words and as many of the character runs.
BUCKETS = 1 << 16
RUNS = (2, 3, 4)
DIMENSIONS = 8
EPOCHS = 6
STEP = 2.0

# Characters are hashed in stretches of this length, so the temporary arrays
# stay small however long a text is.
STRETCH = 1 << 17
_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_SHIFT = np.uint64(64 - 16)
# Stands for any word that follows itself.
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _BASE) >> _SHIFT).astype(np.int64)


def word_buckets(text: str) -> np.ndarray:
    """Buckets of the words and word pairs of a text. All pairs of a word with
    itself share one, so stuttering is recognized whatever the word."""
    words = word_hashes(utf8(text))
    pairs = window_hashes(words, 2)
    pairs[words[1:] == words[:-1]] = _REPEATED
    return _bucket(np.concatenate([words, pairs]))


def run_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character runs of a text, stretch by stretch."""
    for at in range(0, len(text), STRETCH):
        part = text[at: at + STRETCH + max(RUNS) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
        hashes = codes + np.uint64(1)
        for n in range(2, max(RUNS) + 1):
            hashes = hashes[:-1] * _BASE + codes[n - 1:]
            if n in RUNS:
                yield BUCKETS + _bucket(hashes[:STRETCH] + np.uint64(n))


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of a text and their weights in its mean vector."""
    total = np.zeros(2 * BUCKETS)
    if isinstance(text, str) and text:
        words = np.bincount(word_buckets(text), minlength=BUCKETS)
        runs = np.zeros(2 * BUCKETS)
        for found in run_buckets(text):
            runs += np.bincount(found, minlength=2 * BUCKETS)
        total = runs / max(1.0, runs.sum())
        total[:BUCKETS] = words / max(1, words.sum())
    used = np.flatnonzero(total)
    return used, total[used] / 2


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 1) -> np.ndarray:
    """What each bucket adds to the log-odds of label 1; the last entry is the
    constant. ``examples`` holds the buckets, weights and label of each text."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (2 * BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer, constant = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps, done = EPOCHS * len(examples), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            used, weights, label = examples[i]
            rate = STEP * (1 - done / steps)
            done += 1
            text = weights @ vectors[used]
            odds = text @ layer + constant
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= 0.1 * rate * np.outer(text, error)
            constant -= 0.01 * rate * error
            # Long texts spread their step over many small weights.
            vectors[used] -= rate * np.outer(weights / np.sqrt((weights**2).sum()), back) if len(used) else 0
    return np.append(vectors @ (layer[:, 1] - layer[:, 0]), constant[1] - constant[0]).astype(np.float32)


def score_text(text: str | None, table: np.ndarray) -> float:
    """Probability of label 1 for a text, read from a trained table."""
    odds = float(table[-1])
    if isinstance(text, str) and text:
        words = word_buckets(text)
        total = many = 0.0
        for found in run_buckets(text):
            total += float(table[found].sum(dtype=np.float64))
            many += len(found)
        odds += (float(table[words].sum(dtype=np.float64)) / max(1, len(words)) + total / max(1.0, many)) / 2
    return float(1 / (1 + np.exp(-odds)))


def _prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [features(text) for text in batch["text"]]
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "quality": batch["quality"],
            "used": [used.astype("<i4").tobytes() for used, _ in found],
            "weights": [weights.astype("<f4").tobytes() for _, weights in found],
        })


def _train_rows(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["doc_id", "used"])
    examples = [
        (np.frombuffer(used, "<i4"), np.frombuffer(weights, "<f4"), int(label))
        for used, weights, label in zip(rows["used"], rows["weights"], rows["quality"])
    ]
    return pd.DataFrame({"model": [train(examples).tobytes()]})


def learn_quality(docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS) -> np.ndarray:
    """The trained table of bucket scores, from at most ``train_rows`` labelled
    documents in the order of a hash of their ids.

    Texts are turned into features in parallel; one task then runs the descent
    over this bounded sample. Without labels the table is all zeros.
    """
    chosen = (
        labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("doc_id", F.col("doc_id").cast("string"))
    prepared = sample.mapInPandas(_prepare, "doc_id string, quality int, used binary, weights binary")
    found = prepared.groupBy().applyInPandas(_train_rows, "model binary").first()
    return np.frombuffer(found["model"], np.float32) if found else np.zeros(2 * BUCKETS + 1, np.float32)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) per document.

    A quarter of the documents, by a checksum of the id, is held out: their
    labels are never learned from. ``docs`` needs doc_id and text, ``labels``
    doc_id and quality; other columns are ignored. Repeated rows are scored each.
    Null and empty texts get the score that the constant of the model gives; so
    does every text if there are no labels, and it is 0.5 then. A document
    without an id is not held out.
    """
    held_out = F.coalesce(crc32_mod("doc_id", 4) == 2, F.lit(False))
    table = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels.where(~held_out)))

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([score_text(text, table.value) for text in texts], dtype="float64")

    scored = docs.select("doc_id", held_out.alias("held_out"), F.pandas_udf(score, "double")("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_AT).cast("int"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality score."""
    return score_quality(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
