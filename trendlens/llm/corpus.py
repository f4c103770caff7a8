"""Shared pieces of the corpus operators: reading the tables, keeping an
intermediate result on shared storage, and hashing words in bulk with numpy.

Words are runs of bytes other than space and the five ASCII control characters
from tab to carriage return, so other Unicode white space belongs to words.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import new_run_dir

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACES.encode())] = True

# Words are hashed in slices of about this many bytes, cut at white space, so
# the temporary arrays stay small however long a text is.
SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the cluster's shared folder and read back.

    Cuts the lineage, so later steps read the stored columns they need instead
    of computing ``df`` again, also after an executor is lost. The step's shuffle
    files are deleted once it is stored, so a job of many steps needs the disk of
    its largest step, not of all steps together.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """A key for documents whose doc_id may be null or repeated; only rows that
    agree in both doc_id and text share it."""
    return F.xxhash64("doc_id", "text")


def crc32_mod(column: str, modulus: int):
    """crc32 of a column's text form, modulo ``modulus``; splits off held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit can be used."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _powers or len(_powers["up"]) < n:
        size = max(n, SLICE_BYTES + 4096)
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def _slice_hashes(raw: np.ndarray) -> np.ndarray:
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_IS_SPACE[raw]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    up, down = _power_tables(len(raw) + 1)
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word of a UTF-8 text, in order."""
    raw = np.frombuffer(text, dtype=np.uint8)
    if len(raw) <= SLICE_BYTES:
        return _slice_hashes(raw)
    found, at = [], 0
    while at < len(raw):
        end = min(at + SLICE_BYTES, len(raw))
        while end < len(raw) and not _IS_SPACE[raw[end]]:
            later = np.flatnonzero(_IS_SPACE[raw[end: end + SLICE_BYTES]])
            end = end + int(later[0]) if len(later) else min(end + SLICE_BYTES, len(raw))
        found.append(_slice_hashes(raw[at:end]))
        at = end
    return np.concatenate(found)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i: i + n]
    return mix(total)


class Covered:
    """Which stretches of a text some spans (kind, start, end) cover."""

    def __init__(self, spans: list[tuple[str, int, int]]):
        ordered = sorted((start, end) for _, start, end in spans)
        self.starts = [start for start, _ in ordered]
        self.ends = list(accumulate((end for _, end in ordered), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start

    def owner(self, start: int, end: int) -> int | None:
        """The start of the last span that begins before ``end``, if it overlaps."""
        return self.starts[bisect_left(self.starts, end) - 1] if self.overlaps(start, end) else None


def utf8(text: str | None) -> bytes:
    """The text's bytes; empty for null."""
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
