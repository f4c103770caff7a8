"""Language identification with error-correcting output codes.

Every language gets a codeword of bits that differs from the others in many
places. One binary classifier over byte n-gram frequencies predicts each bit.
A text gets the language whose codeword loses least against the predictions,
weighted by how reliable each bit is, so a few wrong bits do no harm. Texts for
which two codewords are nearly as good are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import crc32_mod, documents, utf8

# About this many documents train the classifiers, divided among the languages.
TRAIN_ROWS = 2_000
BUCKETS = 4096
SLICE_BYTES = 1 << 20
RIDGE = 1e-3
AMBIGUOUS = 0.2
UNDETERMINED = "und"


def has_letter(text: str) -> bool:
    """True if any character is a letter; superscripts and fractions are none."""
    return any(map(str.isalpha, text))


def ngram_frequencies(text: str) -> np.ndarray:
    """Relative frequencies of hashed runs of three bytes of the text in lower case."""
    raw = np.frombuffer(b" " + utf8(text.lower()) + b" ", dtype=np.uint8)
    counts = np.zeros(BUCKETS)
    for at in range(0, len(raw) - 2, SLICE_BYTES):
        part = raw[at: at + SLICE_BYTES + 2].astype(np.uint32)
        mixed = (part[:-2] * np.uint32(0x9E3779B1)) ^ (part[1:-1] * np.uint32(0x85EBCA6B)) ^ (part[2:] * np.uint32(0xC2B2AE35))
        counts += np.bincount((mixed * np.uint32(0x27D4EB2F)) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / counts.sum())


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language. Up to six languages use every division
    of the languages in two; more use the random code that separates them best."""
    if languages <= 6:
        rest = list(product((1, -1), repeat=max(0, languages - 1)))
        return np.array([(1, *bits) for bits in rest if -1 in bits] or [[1] * languages]).T
    length, best = 12 * int(np.ceil(np.log2(languages))), None
    for seed in range(50):
        code = np.random.default_rng(seed).choice((-1, 1), size=(languages, length))
        agree = code @ code.T - 2 * length * np.eye(languages)
        if best is None or agree.max() < best[0]:
            best = (agree.max(), code)
    return best[1]


class LanguageModel:
    """Bit classifiers and codewords of the languages of a training sample."""

    def __init__(self, frequencies: np.ndarray, languages: list[str]):
        self.languages = sorted(set(languages))
        self.code = codewords(len(self.languages))
        place = {name: i for i, name in enumerate(self.languages)}
        owner = np.array([place[name] for name in languages])
        bits = self.code[owner].astype(np.float64)
        # Every language weighs the same, whatever its number of rows.
        weight = np.sqrt(1.0 / np.bincount(owner)[owner])[:, None]
        self.mean = frequencies.mean(axis=0)
        rows = (frequencies - self.mean) * weight
        kernel = rows @ rows.T
        dual = np.linalg.solve(kernel + RIDGE * np.eye(len(rows)), bits * weight)
        self.weights = rows.T @ dual
        margins = (frequencies - self.mean) @ self.weights
        right = (np.sign(margins) == bits).mean(axis=0)
        self.reliability = np.maximum(right - 0.5, 0.01)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, confidence from 0 to 1, whether another is nearly as likely)."""
        if not isinstance(text, str) or not has_letter(text):
            return UNDETERMINED, 0.0, True
        margins = (ngram_frequencies(text) - self.mean) @ self.weights
        loss = (np.logaddexp(0, -4 * self.code * margins) * self.reliability).sum(axis=1) / self.reliability.sum()
        chance = np.exp(-4 * (loss - loss.min()))
        chance /= chance.sum()
        order = np.argsort(-chance, kind="stable")
        gap = chance[order[0]] - (chance[order[1]] if len(order) > 1 else 0.0)
        return self.languages[order[0]], float(chance[order[0]]), bool(gap < AMBIGUOUS)


def train(docs: DataFrame, rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """A model of the languages in ``docs`` (text, lang, doc_id); None without any."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    each = max(1, rows // len(counts))
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, each / n))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= shares[F.col("lang")] * (1 << 20))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[[has_letter(t) for t in batch["text"]]]
            yield pd.DataFrame({
                "lang": batch["lang"], "f": [ngram_frequencies(t).astype("<f4").tobytes() for t in batch["text"]]
            })

    sample = chosen.mapInPandas(frequencies, "lang string, f binary").toPandas()
    if not len(sample):
        return None
    return LanguageModel(np.stack([np.frombuffer(f, "<f4") for f in sample["f"]]), list(sample["lang"]))


def identify_languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ambiguous per document.

    A third of the documents, by a checksum of the id, is held out: the model
    never sees their language. ``docs`` needs doc_id, text and lang; other
    columns are ignored. A text that is null or has no letter is ``und`` with
    score 0, and so is every text if no language is known. Repeated rows get the
    same answer.
    """
    held_out = crc32_mod("doc_id", 3) == 1
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(~held_out)))

    def predict(texts: pd.Series) -> pd.DataFrame:
        known = model.value
        rows = [known.predict(t) if known else (UNDETERMINED, 0.0, True) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    predicted = F.pandas_udf(predict, "lang_pred string, score double, ambiguous boolean")
    return docs.select("doc_id", held_out.alias("held_out"), predicted("text").alias("p")).select("doc_id", "held_out", "p.*")


def run_identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its predicted language."""
    return identify_languages(documents(spark, folder))
