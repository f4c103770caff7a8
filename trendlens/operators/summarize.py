"""Extractive summaries of long comments (Luhn, 1958).

Only cleaned comments of more than 512 words are summarized; shorter ones pass
unchanged. The summary keeps the best-scoring sentences, scored by the summed
frequency of their words in the comment, ties by position, that fit within 256
words, in their original order; if no sentence fits, the first 256 words. The
sentence scoring runs in an Arrow-batched pandas UDF. Only comments with enough
characters for so many words go to Python; all others stay in the JVM.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trendlens.functions.text import MODEL_INPUT_WORDS, SUMMARY_GATE_WORDS, clean_text, word_count

_SENTENCE_END = re.compile(r"(?<=[.!?。？！])\s+|\n+")


def summarize_words(text: str, limit: int = MODEL_INPUT_WORDS) -> str:
    """Extractive summary of ``text`` in at most ``limit`` words."""
    sentences = [s for s in _SENTENCE_END.split(text) if s and s.split()]
    freq = Counter(w.lower() for w in text.split())
    scored = []
    for pos, sentence in enumerate(sentences):
        ws = sentence.split()
        scored.append((-sum(freq[w.lower()] for w in ws), pos, len(ws)))
    chosen, used = [], 0
    for _, pos, n in sorted(scored):
        if used + n <= limit:
            chosen.append(pos)
            used += n
    if not chosen:
        return " ".join(text.split()[:limit])
    return " ".join(" ".join(sentences[p].split()) for p in sorted(chosen))


class ExtractiveSummarizer:
    """``summarize_words`` in the shape of a supplied model (texts -> summaries)."""

    def __init__(self, limit: int = MODEL_INPUT_WORDS) -> None:
        self.limit = limit

    def __call__(self, texts: list[str]) -> list[str]:
        return [summarize_words(t, self.limit) for t in texts]


@F.pandas_udf(StringType())
def _summary_udf(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else summarize_words(t))


def summarize_long_comments(comments: DataFrame) -> DataFrame:
    """Every comment row with its model text and whether it was summarized."""
    clean = clean_text(F.col("text_display"))
    # Cleaning only deletes, and n words take at least 2n - 1 characters.
    maybe_long = F.coalesce(F.length("text_display") > 2 * SUMMARY_GATE_WORDS, F.lit(False))

    def described(rows: DataFrame, summary: Column) -> DataFrame:
        n = word_count(F.col("_clean"))
        return rows.withColumn("_clean", clean).select(
            "video_id", "created_at", "text_display", n.alias("word_count"),
            (n > SUMMARY_GATE_WORDS).alias("summarized"), summary.alias("model_text"),
        )

    long_only = F.when(word_count(F.col("_clean")) > SUMMARY_GATE_WORDS, F.col("_clean"))
    out = described(comments.where(~maybe_long), F.col("_clean")).unionByName(
        described(comments.where(maybe_long), F.coalesce(_summary_udf(long_only), F.col("_clean")))
    )
    return out.withColumn("model_words", word_count(F.col("model_text")))
