"""Toxicity scores from boosted trees over dense features.

Texts are described by a dozen rates: how dense insults are, how close they
stand to second-person words, capitals, punctuation and obfuscated words. The
insult lexicon is a short list of common English insults plus word beginnings
that the labelled documents show to mark toxic texts, so it follows languages
and jargon that no list knows. Gradient-boosted trees score the features and an
isotonic regression turns the scores into probabilities.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import crc32_mod, documents, stored, utf8

# At most this many labelled documents train the model.
TRAIN_ROWS = 8_000
LEXICON_ROWS = 20_000
# Words whose weights a task keeps, about 100 bytes each.
KEPT_WORDS = 100_000
REJECT_AT = 0.3
FOLDS = 2

# Common English insults.
INSULTS = (
    "asshole bastard bitch clown crap cretin cunt damn dick disgusting dumb dumbass fag fool fuck fucking "
    "garbage hate idiot idiotic imbecile jerk kill loser moron moronic pathetic pig prick retard scum scumbag "
    "shit shut slut stupid suck trash twat ugly vermin whore worthless"
).split()
# Second-person words of large European languages.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine euch ihr tu te toi ton ta tes vous votre vos tú ti tus usted "
    "ustedes vosotros".split()
)
WORDS = re.compile(r"[^\W\d_]+")
# A word with a digit or symbol between its letters, as in "id1ot" or "st*pid".
OBFUSCATED = re.compile(r"(?<!\S)[^\W\d_]++[0-9*@$!]+[^\W\d_]++(?!\S)")
STEMS = (5, 6, 7)
# Least likelihood ratio of a learned mark; chance seldom reaches it, however
# many words are tried.
EVIDENCE = 20
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!?*#$%&@")] = True


def marks(word: str) -> set[str]:
    """The word itself, ending in a blank, and its beginnings."""
    return {word + " "} | {word[:n] for n in STEMS if len(word) >= n}


class Lexicon(dict):
    """Weight of a word: the greatest of its learned marks, or of the insults."""

    def __init__(self, learned: dict[str, float]):
        super().__init__()
        self.learned = learned

    def __missing__(self, word: str) -> float:
        weight = max((self.learned.get(m, 0.0) for m in marks(word)), default=0.0)
        if len(self) < KEPT_WORDS:
            self[word] = weight
        return weight


def describe(text: str | None, lexicon: Lexicon) -> list[float]:
    """The dense features of a text; all rates are 0 for an empty one."""
    words = WORDS.findall(text.lower()) if isinstance(text, str) else []
    if not words:
        return [0.0] * 12
    weights = np.fromiter(map(lexicon.__getitem__, words), dtype=np.float64, count=len(words))
    hits = np.flatnonzero(weights)
    strong = np.flatnonzero(weights > 3)
    insults = sum(words[i] in _INSULTS for i in hits)
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - 3): i + 4]) for i in strong)
    raw = np.frombuffer(utf8(text), dtype=np.uint8)
    top = np.sort(weights[hits])[::-1]
    n = len(words)
    return [
        float(np.log1p(n)), insults / n * 100, float(insults), len(strong) / n * 100, float(len(strong)),
        float(weights.sum()) / n, float(top[0]) if len(top) else 0.0, float(top[1]) if len(top) > 1 else 0.0,
        near / n * 100, float(((raw >= 65) & (raw <= 90)).mean()), float(_PUNCTUATION[raw].mean()),
        len(OBFUSCATED.findall(text)) / n * 100,
    ]


_INSULTS = frozenset(INSULTS)


def _mark_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts: Counter = Counter()
        for text, toxic, fold in zip(batch["text"], batch["toxic"], batch["fold"]):
            words = set(WORDS.findall(text.lower())) if isinstance(text, str) else set()
            found = set().union(*map(marks, words)) if words else set()
            counts.update((m, int(toxic), int(fold)) for m in found)
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["mark", "toxic", "fold", "n"])


def learn_lexicon(sample: DataFrame) -> list[dict[str, float]]:
    """Log-odds of marks that toxic texts hold far more often: one lexicon per
    fold, learned from the other folds, and a last one from all rows."""
    sizes = {(r["toxic"], r["fold"]): r["count"] for r in sample.groupBy("toxic", "fold").count().collect()}
    counts = (
        sample.select("text", "toxic", "fold").mapInPandas(_mark_counts, "mark string, toxic int, fold int, n bigint")
        .groupBy("mark").agg(*[
            F.sum(F.when((F.col("toxic") == t) & (F.col("fold") == f), F.col("n")).otherwise(0)).alias(f"n{t}{f}")
            for t in (0, 1) for f in range(FOLDS)
        ])
    )
    toxic, clean = (sum(F.col(f"n{t}{f}") for f in range(FOLDS)) for t in (1, 0))
    rows = counts.where((toxic >= 3) & (toxic > clean)).orderBy(toxic.desc(), "mark").limit(LEXICON_ROWS).collect()
    lexicons = []
    for left_out in range(FOLDS + 1):
        folds = [f for f in range(FOLDS) if f != left_out]
        total = [sum(sizes.get((t, f), 0) for f in folds) for t in (0, 1)]
        learned = {word + " ": 5.0 for word in INSULTS}
        for r in rows:
            bad, good = (sum(r[f"n{t}{f}"] for f in folds) for t in (1, 0))
            odds = np.log((bad + 0.5) / (total[1] + 1)) - np.log((good + 0.5) / (total[0] + 1))
            expected = (bad + good) * total[1] / max(1, sum(total))
            evidence = 2 * (bad * np.log(max(bad, 1) / expected) + good * np.log(max(good, 1) / (bad + good - expected))) if bad else 0
            if odds > 2 and evidence > EVIDENCE:
                learned[r["mark"]] = max(learned.get(r["mark"], 0.0), float(odds))
        lexicons.append(learned)
    return lexicons


class ToxicityModel:
    """Lexicon, trees and calibration, learned from labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame, train_rows: int = TRAIN_ROWS):
        chosen = (
            labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_rows)
        )
        sample = stored(
            docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int")),
            "toxicity",
        )
        share = sample.agg(F.avg("toxic")).first()[0]
        self.constant = float(share or 0.0) if share in (None, 0.0, 1.0) else None
        if self.constant is not None:
            return
        lexicons = learn_lexicon(sample)
        self.shared = docs.sparkSession.sparkContext.broadcast(lexicons)
        rows = stored(sample.select("toxic", "doc_id", self.features("text", "fold").alias("features")), "toxicity")
        rows = rows.coalesce(2).select(
            F.col("toxic").cast("double").alias("label"), array_to_vector("features").alias("features"),
            (F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(4)) == 0).alias("calibrate"),
        ).cache()
        trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.2, seed=1, minInstancesPerNode=5)
        self.trees = trees.fit(rows.where("not calibrate"))
        self.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(
            self._raw(rows.where("calibrate"))
        )
        rows.unpersist()

    def features(self, text: str, fold: str | None = None):
        """Features of a text column, with the lexicon that did not see the row's fold."""
        shared = self.shared

        def rows(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
            lexicons = [Lexicon(learned) for learned in shared.value]
            for texts, folds in batches:
                yield pd.Series([describe(t, lexicons[f]) for t, f in zip(texts, folds)])

        return F.pandas_udf(rows, "array<double>")(F.col(text), F.col(fold) if fold else F.lit(FOLDS))

    def _raw(self, rows: DataFrame) -> DataFrame:
        return self.trees.transform(rows).withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, columns: list[str]) -> DataFrame:
        """The given columns of every row of ``docs`` and its score from 0 to 1."""
        row = F.struct(*columns).alias("row")
        if self.constant is not None:
            return docs.select(row, F.lit(self.constant).alias("score"))
        scored = self.calibration.transform(
            self._raw(docs.select(row, array_to_vector(self.features("text")).alias("features")))
        )
        return scored.select("row", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.3) per document.

    A quarter of the documents, by a checksum of the id, is held out: their
    labels are never learned from. ``docs`` needs doc_id and text, ``labels``
    doc_id and toxic; other columns are ignored. Null and empty texts get the
    score of a text without words. Rows without a label don't train. With no
    labels, or one class only, every score is the share of toxic labels.
    """
    held_out = crc32_mod("doc_id", 4) == 2
    model = ToxicityModel(docs, labels.where(~held_out))
    return model.score(docs, ["doc_id"]).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score below 0.3, with all their columns."""
    return ToxicityModel(docs, labels).score(docs, docs.columns).where(F.col("score") < REJECT_AT).select("row.*")


def labels_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score."""
    return score_toxicity(documents(spark, folder), labels_table(spark, folder))
