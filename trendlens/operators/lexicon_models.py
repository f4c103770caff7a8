"""Offline term-weight models in the shape of supplied models.

They score a list of texts with the same term tables the native labeller uses,
so the executor-side scoring path can run without a pretrained model. The term
tables are small dimension tables; they are collected once on the driver (after
a bounded count) and shipped inside the factory.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame

from trendlens.operators.joins import collect_bounded
from trendlens.operators.lexicon import emotion_weights, sentiment_weights

# A lexicon of this many terms takes some tens of megabytes in each Python worker.
MODEL_MAX_TERMS = 200_000

# Python's str.split white space, the same class the native expressions use.
_WORDS = re.compile(r"[^\t-\r\x1c-\x1f\x85\s]+")


@dataclass
class SentimentModel:
    weights: dict

    def __call__(self, texts: list[str]) -> list[str]:
        out = []
        for text in texts:
            score = sum(self.weights.get(w, 0) for w in _WORDS.findall(text.lower()))
            out.append("Positive" if score > 0 else "Negative" if score < 0 else "Neutral")
        return out


@dataclass
class EmotionModel:
    weights: dict
    labels: list

    def __call__(self, texts: list[str]) -> list[str]:
        out = []
        for text in texts:
            totals = [0] * len(self.labels)
            for w in _WORDS.findall(text.lower()):
                for i, v in self.weights.get(w, ()):
                    totals[i] += v
            best = max(totals) if totals else 0
            out.append(self.labels[totals.index(best)] if best > 0 else "Neutral")
        return out


@dataclass
class Factory:
    model: object

    def __call__(self):
        return self.model


def sentiment_model_factory(terms: DataFrame) -> Factory:
    rows = collect_bounded(sentiment_weights(terms), MODEL_MAX_TERMS)
    if rows is None:
        raise ValueError("sentiment lexicon too large to ship as a model")
    return Factory(SentimentModel({r["key"]: int(r["weight"] or 0) for r in rows}))


def emotion_model_factory(terms: DataFrame) -> Factory:
    rows = collect_bounded(emotion_weights(terms), MODEL_MAX_TERMS)
    if rows is None:
        raise ValueError("emotion lexicon too large to ship as a model")
    labels = sorted({r["label"] for r in rows if r["label"]})
    index = {label: i for i, label in enumerate(labels)}
    weights: dict = {}
    for r in rows:
        if r["label"] in index:
            weights.setdefault(r["key"], []).append((index[r["label"]], int(r["weight"] or 0)))
    return Factory(EmotionModel(weights, labels))
