"""Offline sentiment and emotion labelling from term-weight tables.

A comment's words are those of its cleaned text (the first 256 when it has more
than 512, the input cap of the service's models). Each word adds the weight of
every lexicon row whose term equals it ignoring case.

Lexicons are dimension tables of a few hundred terms. When a lexicon has at
most ``MAP_MAX_TERMS`` distinct lower-cased terms it is folded into a literal
map, and each row is scored by map lookups inside a single narrow stage: no
join and no shuffle of the comment table. Spark looks keys up in a literal map
by scanning them, so a hash set of the terms first picks the words that have an
entry, and the bound is kept small. A larger lexicon takes the other
way: distinct texts are split into words, hash-joined to the lexicon on the
word and summed per text, then joined back; that path shuffles but has no size
limit and costs one hash probe per word.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.text import MODEL_INPUT_WORDS, SUMMARY_GATE_WORDS, capitalize, clean_text, words
from trendlens.operators.joins import collect_bounded

MAP_MAX_TERMS = 2_000
SENTIMENTS = ("Positive", "Negative", "Neutral")
NEUTRAL = "Neutral"
_TEXT = "_lexicon_text"
_WORDS = "_lexicon_words"


def _with_model_words(df: DataFrame, text_col: str) -> DataFrame:
    """Adds the model's words of the cleaned text as their own column, so the
    cleaning regexes run once per row however often the words are used."""
    ws = F.col(_WORDS)
    # Lower-casing the whole text first equals lower-casing each word, and
    # runs once per row instead of once per word.
    return df.withColumn(_WORDS, words(F.lower(clean_text(F.col(text_col))))).withColumn(
        _WORDS, F.when(F.size(ws) > SUMMARY_GATE_WORDS, F.slice(ws, 1, MODEL_INPUT_WORDS)).otherwise(ws)
    )


def sentiment_weights(terms: DataFrame) -> DataFrame:
    """Lower-cased term -> summed weight (terms equal ignoring case add up)."""
    return terms.groupBy(F.lower("term").alias("key")).agg(
        F.sum("weight").cast("long").alias("weight")
    )


def emotion_weights(terms: DataFrame) -> DataFrame:
    """(lower-cased term, capitalized label) -> summed weight."""
    return terms.groupBy(
        F.lower("term").alias("key"), capitalize(F.trim("label")).alias("label")
    ).agg(F.sum("weight").cast("long").alias("weight"))


def _label_of(score: Column) -> Column:
    return (
        F.when(score > 0, F.lit("Positive"))
        .when(score < 0, F.lit("Negative"))
        .otherwise(F.lit(NEUTRAL))
    )


def with_sentiment(
    df: DataFrame,
    terms: DataFrame,
    text_col: str = "text_display",
    score_col: str = "score",
    label_col: str = "sentiment",
    map_max_terms: int = MAP_MAX_TERMS,
) -> DataFrame:
    """Add ``score`` (summed weights) and ``sentiment``; NULL text gives NULLs."""
    weights = sentiment_weights(terms)
    rows = collect_bounded(weights, map_max_terms)
    text = F.col(text_col)
    if rows is not None:
        lookup = _literal_map([r["key"] for r in rows], [int(r["weight"] or 0) for r in rows], "long")
        hits = _look_up(lookup, [r["key"] for r in rows])
        score = F.aggregate(hits, F.lit(0).cast("long"), lambda acc, x: acc + x)
        score = F.when(text.isNotNull(), score)
        return (
            _with_model_words(df, text_col)
            .withColumn(score_col, score)
            .withColumn(label_col, F.when(text.isNotNull(), _label_of(F.col(score_col))))
            .drop(_WORDS)
        )
    sums = (
        _text_words(df, text_col)
        .join(weights, F.col("_word") == F.col("key"))
        .groupBy(_TEXT)
        .agg(F.sum("weight").alias("_sum"))
    )
    out = df.join(sums, text == F.col(_TEXT), "left")
    score = F.when(text.isNotNull(), F.coalesce(F.col("_sum"), F.lit(0).cast("long")))
    return (
        out.withColumn(score_col, score)
        .withColumn(label_col, F.when(text.isNotNull(), _label_of(F.col(score_col))))
        .drop(_TEXT, "_sum")
    )


def with_emotion(
    df: DataFrame,
    terms: DataFrame,
    text_col: str = "text_display",
    label_col: str = "emotion",
    total_col: str | None = "best_total",
    map_max_terms: int = MAP_MAX_TERMS,
) -> DataFrame:
    """Add the emotion whose summed weight is greatest and above 0 (ties to the
    alphabetically first label), else 'Neutral'; NULL text gives NULL."""
    weights = emotion_weights(terms)
    text = F.col(text_col)
    labels = sorted(r["label"] for r in weights.select("label").distinct().collect() if r["label"])
    keyed = weights.groupBy("key").agg(F.collect_list(F.struct("label", "weight")).alias("lw"))
    rows = collect_bounded(keyed, map_max_terms) if labels else []
    if rows is not None:
        position = {label: i for i, label in enumerate(labels)}
        keys, vectors = [], []
        for r in rows:
            vec = [0] * len(labels)
            for lw in r["lw"]:
                if lw["label"] in position:
                    vec[position[lw["label"]]] += int(lw["weight"] or 0)
            keys.append(r["key"])
            vectors.append(vec)
        zeros = F.array_repeat(F.lit(0).cast("long"), len(labels))
        lookup = _literal_map(keys, vectors, f"array<long>")
        hits = _look_up(lookup, keys)
        totals = F.col("_totals")
        best = F.coalesce(F.array_max(totals), F.lit(0).cast("long"))
        winner = F.element_at(F.lit(labels or [""]), F.array_position(totals, best).cast("int"))
        out = (
            _with_model_words(df, text_col)
            .withColumn("_totals", F.aggregate(hits, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)))
            .withColumn("_best", F.when(text.isNotNull(), best))
            .withColumn("_winner", winner)
            .drop(_WORDS, "_totals")
        )
        out = out.withColumn(
            label_col,
            F.when(text.isNull(), F.lit(None).cast("string"))
            .when(F.col("_best") > 0, F.col("_winner"))
            .otherwise(F.lit(NEUTRAL)),
        ).drop("_winner")
    else:
        per_label = _first_label_of_max(df, text_col, weights)
        out = df.join(per_label, text == F.col(_TEXT), "left")
        out = out.withColumn("_best", F.when(text.isNotNull(), F.coalesce(F.col("_max"), F.lit(0).cast("long"))))
        out = out.withColumn(
            label_col,
            F.when(text.isNull(), F.lit(None).cast("string"))
            .when(F.col("_best") > 0, F.col("_label"))
            .otherwise(F.lit(NEUTRAL)),
        ).drop(_TEXT, "_max", "_label")
    if total_col:
        out = out.withColumn(total_col, F.when(F.col(label_col) == NEUTRAL, F.lit(0).cast("long")).otherwise(F.col("_best")))
    return out.drop("_best")


def _first_label_of_max(df: DataFrame, text_col: str, weights: DataFrame) -> DataFrame:
    """Per distinct text: greatest label total and the first label reaching it."""
    from pyspark.sql import Window

    totals = (
        _text_words(df, text_col)
        .join(weights, F.col("_word") == F.col("key"))
        .groupBy(_TEXT, "label")
        .agg(F.sum("weight").alias("_total"))
    )
    order = Window.partitionBy(_TEXT).orderBy(F.col("_total").desc(), F.col("label").asc())
    return (
        totals.withColumn("_rn", F.row_number().over(order))
        .where("_rn = 1")
        .select(_TEXT, F.col("_total").alias("_max"), F.col("label").alias("_label"))
    )


def _text_words(df: DataFrame, text_col: str) -> DataFrame:
    """Each distinct non-NULL text with one row per lower-cased model word."""
    texts = df.select(F.col(text_col).alias(_TEXT)).where(F.col(_TEXT).isNotNull()).distinct()
    return _with_model_words(texts, _TEXT).select(_TEXT, F.explode(_WORDS).alias("_word"))


def _look_up(lookup: Column, keys: list[str]) -> Column:
    """The map's values for those model words that are among its keys."""
    known = F.filter(F.col(_WORDS), lambda w: w.isin(keys))
    return F.transform(known, lambda w: F.try_element_at(lookup, w))


def _literal_map(keys: list, values: list, value_type: str) -> Column:
    """A map literal passed as one JSON string; ``from_json`` of a literal is
    folded to a constant, so the plan carries the map once."""
    text = json.dumps(dict(zip(keys, values)), ensure_ascii=False)
    return F.from_json(F.lit(text), f"map<string,{value_type}>")
