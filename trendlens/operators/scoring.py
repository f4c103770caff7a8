"""Running caller-supplied models on the executors.

A model is given as a factory: a picklable callable that builds the model. The
factory runs once per Python worker task in an iterator pandas UDF, so a large
model is loaded once and then scores many Arrow batches. A model is a callable
from a list of texts to a list of outputs of the same length.

If a batch call raises, the batch is scored again row by row; rows that still
raise get a NULL value and the error text, and every other row goes on. NULL
input gives NULL output without calling the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from trendlens.functions.text import NON_WORD

Model = Callable[[list[str]], list]
ModelFactory = Callable[[], Model]

RESULT = StructType([StructField("value", StringType()), StructField("error", StringType())])


def _score_batch(model: Model, texts: pd.Series) -> pd.DataFrame:
    values: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    present = [i for i, t in enumerate(texts) if t is not None and not (isinstance(t, float) and pd.isna(t))]
    inputs = [texts.iloc[i] for i in present]
    try:
        outputs = list(model(inputs)) if inputs else []
        if len(outputs) != len(inputs):
            raise ValueError(f"model returned {len(outputs)} results for {len(inputs)} texts")
        for i, out in zip(present, outputs):
            values[i] = None if out is None else str(out)
    except Exception:
        for i in present:
            try:
                out = model([texts.iloc[i]])[0]
                values[i] = None if out is None else str(out)
            except Exception as exc:
                errors[i] = f"{type(exc).__name__}: {exc}"
    return pd.DataFrame({"value": values, "error": errors})


def scored(text: Column, factory: ModelFactory) -> Column:
    """``struct(value, error)`` of a supplied model over a text column."""

    @F.pandas_udf(RESULT)
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = factory()
        for texts in batches:
            yield _score_batch(model, texts)

    return apply(text)


def tokens_with_analyzer(df: DataFrame, text_col: str, factory: Callable[[], Callable[[str], list[str]]], token_col: str = "token", keep: list[str] | None = None) -> DataFrame:
    """One row per token that a supplied analyzer (text -> list of tokens)
    extracts, with the ``keep`` columns; NULL text gives no rows. As with the
    native tokens, non-word characters are deleted from each token and tokens
    of one character or less are dropped."""

    @F.pandas_udf(ArrayType(StringType()))
    def analyze(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        analyzer = factory()
        for texts in batches:
            yield texts.map(lambda t: None if t is None else list(analyzer(t)))

    raw = df.select(*(keep or []), F.explode(analyze(F.col(text_col))).alias(token_col))
    cleaned = raw.withColumn(token_col, F.regexp_replace(F.col(token_col), NON_WORD, ""))
    return cleaned.where(F.length(token_col) > 1)
