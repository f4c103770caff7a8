"""Preparing the comment history for sharing outside the team."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# '@' not preceded by a letter or digit, then letters, digits, '_', '-', '.'
# without a '.' at the end.
NAMED = r"(?<![\p{L}\p{N}])@[\p{L}\p{N}_.\-]*[\p{L}\p{N}_\-]"
# Hexadecimal digits of a pseudonym: 128 bits, too many for two people to share one.
PSEUDONYM_DIGITS = 32


def _pads(secret: str) -> tuple[bytes, bytes]:
    """The inner and outer key block of HMAC-SHA256 (RFC 2104)."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


def _pseudonym(name: Column) -> Column:
    person = F.lower(F.regexp_replace(name, "^@", "")).cast("binary")
    inner = F.unhex(F.sha2(F.concat(F.col("_pads.inner"), person), 256))
    digest = F.sha2(F.concat(F.col("_pads.outer"), inner), 256)
    return F.concat(F.lit("@"), F.substring(digest, 1, PSEUDONYM_DIGITS))


def pseudonymize_comments(comments: DataFrame, secret: str) -> DataFrame:
    """``comments`` with commenters replaced by pseudonyms, also where texts mention them.

    A person is a name without its leading '@', in lower case. The pseudonym is '@'
    and a keyed hash of the person, so it is the same in every batch prepared with
    the same ``secret``, and nobody can find it from a name without the secret.
    Missing and empty names stay, as do all other columns and repeated rows.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    # A subquery keeps the secret out of the texts of plans, which end up in logs.
    pads = comments.sparkSession.createDataFrame([_pads(secret)], "inner binary, outer binary")
    author, text = F.col("author_display_name"), F.col("text_display")
    names = F.regexp_extract_all(text, F.lit(NAMED), 0)
    between = F.split(text, NAMED, -1)
    replaced = F.array_join(
        F.zip_with(between, F.transform(names, _pseudonym), lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), ""
    )
    return comments.withColumn("_pads", pads.select(F.struct("inner", "outer")).scalar()).withColumns({
        "author_display_name": F.when(author != "", _pseudonym(author)).otherwise(author),
        "text_display": F.when(F.size(names) > 0, replaced).otherwise(text),
    }).drop("_pads")
