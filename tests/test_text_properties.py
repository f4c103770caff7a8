import random
import re
import unicodedata

import pytest
from pyspark.sql import functions as F

from trendlens.functions.text import KOREAN_PARTICLES, WS_CHARS, clean_text, noun_tokens, word_count

# Pieces of made-up comment text for the test: markup, references, every white
# space code point, Hangul with particles, Latin, digits, punctuation and emoji.
PIECES = [
    "<br>", "<b>", "</b>", "<a href=\"x\">", "</a>", "<", ">", "<>", "&#39;", "&#1234;", "&amp;", "&#x27;", "&#;",
    "한글", "명사", "집에서", "학교으로", "으로", "이가", "가", "사과를", "word", "Word", "a-b_1", "x", "42", "3:07",
    "!", "?", ".", "@user", "#tag", "😀", "❤️", "ㅋㅋㅋ", "é", "ß", "_", "__",
] + list(WS_CHARS)


def _strings(n, seed):
    rnd = random.Random(seed)
    return [None, "", " ", "　hi\t"] + ["".join(rnd.choice(PIECES) for _ in range(rnd.randint(0, 12))) for _ in range(n)]


def py_clean(text):
    if text is None:
        return ""
    text = re.sub(r"<[^>]+>", "", text)
    text = re.sub(r"&#[0-9]+;", "", text)
    return text.strip()


def py_tokens(text):
    if text is None:
        return None
    out = []
    for piece in text.split():
        rest = "".join(c for c in piece if unicodedata.category(c)[0] in "LN" or c == "_")
        ends = [p for p in KOREAN_PARTICLES if rest.endswith(p) and len(rest) > len(p)]
        if ends:
            rest = rest[: -len(max(ends, key=len))]
        if len(rest) > 1:
            out.append(rest)
    return out


@pytest.fixture(scope="module")
def evaluated(spark):
    texts = _strings(3000, 17)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select(
        "i", "t", clean_text(F.col("t")).alias("c"), word_count(clean_text(F.col("t"))).alias("n"),
        noun_tokens(F.col("t")).alias("toks"),
    ).collect()
    return sorted(rows, key=lambda r: r.i)


def test_clean_text_matches_python(evaluated):
    for r in evaluated:
        assert r.c == py_clean(r.t), repr(r.t)


def test_word_count_matches_python_split(evaluated):
    for r in evaluated:
        assert r.n == len(py_clean(r.t).split()), repr(r.t)


def test_noun_tokens_match_python(evaluated):
    for r in evaluated:
        got = None if r.toks is None else list(r.toks)
        assert got == py_tokens(r.t), repr(r.t)


def test_white_space_set_is_pythons():
    assert sorted(WS_CHARS) == sorted(chr(c) for c in range(0x110000) if chr(c).isspace())
