"""Quality rules with thresholds that adapt to each language and source.

Fixed cut-offs treat a German forum like an English encyclopedia. Here every
rule takes its threshold from quantile sketches of its own group: the sketches
are built per task, merged per (language, source), and give an outer fence of
the upper quartile plus a multiple of the quartile distance. Small groups use
the merged sketches of their language. The fences are joined back and applied as
a filter. The mean length of words has a fence on both sides: it differs between
languages, and both broken-up text and runs of codes fall outside.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import documents, stored, utf8, window_hashes, word_hashes

REPEAT_WINDOW = 8
FENCE = 3.0
# Rates below these are never an outlier, however uniform their group is.
LEAST = {"symbol_rate": 0.02, "dup_line_rate": 0.5, "repeat_rate": 0.3}
# The mean length of words varies more in short texts, so its fence stands further
# out, and never closer than this many characters.
LENGTH_FENCE = 5.0
LEAST_LENGTH_FENCE = 1.0
# Groups with fewer documents take the fences of their whole language.
SMALL_GROUP = 100

COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, n_lines bigint"

_IS_SYMBOL = np.zeros(256, dtype=bool)
_IS_SYMBOL[list(b"#*$%&|<>")] = True
_WORD_CHAR = np.ones(256, dtype=bool)
_WORD_CHAR[list(b" \t\n\v\f\r")] = False
_WORD_CHAR[0x80:0xC0] = False  # continuation bytes: a code point counts once


def repeated_words(hashes: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a run of ``width`` words found at least twice."""
    runs = window_hashes(hashes, width)
    if len(runs) < 2:
        return 0
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    start = np.zeros(len(hashes) + 1, dtype=np.int64)
    twice = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(start, twice, 1)
    np.add.at(start, twice + width, -1)
    return int((np.cumsum(start)[:-1] > 0).sum())


def text_counts(text: str | None) -> tuple[int, int, int, int, int, int]:
    raw = utf8(text)
    bytes_ = np.frombuffer(raw, dtype=np.uint8)
    hashes = word_hashes(raw)
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(hashes), int(_WORD_CHAR[bytes_].sum()), int(_IS_SYMBOL[bytes_].sum()),
        len(lines) - len(set(lines)), repeated_words(hashes), len(lines),
    )


def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=[c.split()[0] for c in COUNTS.split(", ")])


def _rates() -> dict[str, Column]:
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    return {
        "symbol_rate": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "dup_line_rate": F.col("n_dup_lines") / lines,
        "repeat_rate": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def quality_rules(docs: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30% of the words in repeated runs of
    eight. Other documents are kept unless their rate of symbols, duplicate
    lines or repeated words, or the mean length of their words, lies beyond the
    fence of their language and source.

    ``docs`` needs doc_id, text, lang and source; other columns are ignored. A
    null text has no words and fails. Null languages and sources form groups of
    their own. Repeated rows are judged alike; an empty table gives no rows.
    """
    names, counts = [*LEAST, "word_length"], F.pandas_udf(_counts, COUNTS)
    rated = stored(
        docs.select("doc_id", "lang", "source", counts("text").alias("c")).select("doc_id", "lang", "source", "c.*")
        .withColumn(
            "base_failed", (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)
        ).withColumns(_rates()),
        "quality",
    )
    sketches = rated.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("size"), *[F.expr(f"kll_sketch_agg_double({n})").alias(n) for n in names]
    )
    per_language = sketches.groupBy(F.col("lang").alias("_lang")).agg(
        *[F.expr(f"kll_merge_agg_double({n})").alias(f"all_{n}") for n in names]
    )
    quartiles = [
        F.expr(f"kll_sketch_get_quantile_double(if(size < {SMALL_GROUP}, all_{n}, {n}), array(0.25D, 0.75D))").alias(n)
        for n in names
    ]
    length = F.col("word_length")
    reach = F.greatest(F.lit(LENGTH_FENCE) * (length[1] - length[0]), F.lit(LEAST_LENGTH_FENCE))
    fences = sketches.join(per_language, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "_lang", F.col("source").alias("_source"), *quartiles
    ).select(
        "_lang", "_source", (length[0] - reach).alias("shortest"), (length[1] + reach).alias("longest"),
        *[
            F.greatest(F.col(n)[1] + F.lit(FENCE) * (F.col(n)[1] - F.col(n)[0]), F.lit(LEAST[n])).alias(f"most_{n}")
            for n in LEAST
        ],
    )
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    inside = F.coalesce(F.col("word_length").between(F.col("shortest"), F.col("longest")), F.lit(True))
    for n in LEAST:
        inside = inside & (F.col(n) <= F.coalesce(F.col(f"most_{n}"), F.lit(LEAST[n])))
    return rated.join(fences, same_group, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & inside).alias("kept"), *names,
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether the rules keep it."""
    return quality_rules(documents(spark, folder))
