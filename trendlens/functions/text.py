"""Text expressions over comment and title columns.

The comment pipeline treats white space, word characters and markup exactly as
Python's ``str.strip``, ``str.split`` and ``re`` do, because that is how the
service has always cleaned and split text. Spark's ``trim`` and ``\\W`` disagree
with those on tabs, newlines and Hangul, so the classes are spelled out below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split/str.strip see it: the ASCII controls
# U+0009-U+000D and U+001C-U+001F, NEL (U+0085) and every Unicode separator
# (Zs, Zl, Zp). Written as the body of a Java regex character class.
WS_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"
WS = f"[{WS_CLASS}]"
NON_WS_RUN = f"[^{WS_CLASS}]+"
EDGE_WS = rf"\A{WS}+|{WS}+\z"
# The same 29 white-space code points as a plain string, for btrim: the ASCII
# controls, space, NEL, no-break space, ogham space mark, the spaces
# U+2000-U+200A, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Anything shaped like a markup tag: '<', one or more characters other than
# '>', then the next '>'.
TAG = r"<[^>]+>"
# A decimal character reference such as &#39; (hex references are left alone).
DECIMAL_REF = r"&#[0-9]+;"
# A character that is not a Unicode letter, number or underscore.
NON_WORD = r"[^\p{L}\p{N}_]"

# Korean particles stripped from the end of a token, as one regex alternation.
# A lazy stem makes the engine take the longest particle that leaves a
# non-empty stem.
KOREAN_PARTICLES = (
    "에서", "으로", "까지", "이", "가", "은", "는", "을", "를", "의", "에", "도", "로", "와", "과", "만",
)
PARTICLE_SUFFIX = r"\A(.+?)(?:" + "|".join(KOREAN_PARTICLES) + r")\z"

# Comments longer than this many words are summarized (or cut) before scoring.
SUMMARY_GATE_WORDS = 512
# Scoring models read at most this many words (or summary words).
MODEL_INPUT_WORDS = 256


def clean_text(text: Column) -> Column:
    """Delete tags and decimal references, then trim white space; NULL gives ''.

    Nothing is decoded: ``&amp;`` and ``&#x27;`` stay, and text between a bare
    ``<`` and a later ``>`` is lost, just as the regexes say.
    """
    no_tags = F.regexp_replace(text, TAG, "")
    no_refs = F.regexp_replace(no_tags, DECIMAL_REF, "")
    trimmed = F.btrim(no_refs, F.lit(WS_CHARS))
    return F.coalesce(trimmed, F.lit(""))


def words(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.regexp_extract_all(text, F.lit(f"({NON_WS_RUN})"), 1)


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for empty or NULL text."""
    return F.coalesce(F.regexp_count(text, F.lit(NON_WS_RUN)), F.lit(0)).cast("int")


def collapse_ws(text: Column) -> Column:
    """Replace every run of white space by one space."""
    return F.regexp_replace(text, f"{WS}+", " ")


def normalized_text(text: Column) -> Column:
    """Cleaned, white space collapsed, lower-cased: the text compared when
    looking for copied comments."""
    return F.lower(collapse_ws(clean_text(text)))


def capitalize(label: Column) -> Column:
    """First character upper case, the rest lower case (Python's capitalize)."""
    return F.concat(F.upper(F.substr(label, F.lit(1), F.lit(1))), F.lower(F.substr(label, F.lit(2))))


def noun_tokens(text: Column) -> Column:
    """Noun-like tokens of raw text: split on white space, delete non-word
    characters, strip one trailing Korean particle, keep tokens longer than one
    character. Case, digits, underscores and repeats are kept; NULL gives NULL.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"({NON_WS_RUN})"), 1)
    stems = F.transform(
        pieces,
        lambda p: F.regexp_replace(F.regexp_replace(p, NON_WORD, ""), PARTICLE_SUFFIX, "$1"),
    )
    return F.filter(stems, lambda t: F.length(t) > 1)
