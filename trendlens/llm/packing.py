"""Packing tokenized documents into training sequences by best fit.

The work goes in bulk-synchronous steps. Spark counts the documents by exact
length and ranks them within their length; the gaps at the end of sequences are
kept sorted by size. A step takes all documents of the next smaller length at
once and sweeps over the gaps from the smallest that fits upwards; where more
documents than gaps want a place, the lower ranks get it. The gaps shrink, and
the next step begins.

Documents of one length are interchangeable, and so are gaps of one size, so a
step moves runs of ranks, not rows: there are at most ``capacity`` lengths and
gap sizes however large the corpus is. The resulting table of runs places all
rows in one distributed pass.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import documents, stored
from trendlens.llm.tokens import TextEncoder

CAPACITY = 2048
END_ID = 0
RANK_CELLS = 1024

# Documents tokenized before their pieces leave the task.
AT_ONCE = 250


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its ids and an end id, cut into pieces of
    ``capacity`` ids if there are more, the first of which may be shorter."""
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([END_ID], dtype="<u4").tobytes()
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = TextEncoder(shared.value)
        for batch in batches:
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            for first in range(0, batch.num_rows, AT_ONCE):
                part = batch.slice(first, AT_ONCE).to_pydict()
                rows = []
                for doc_id, text in zip(part["doc_id"], part["text"]):
                    ids = (encode(text) if text else b"") + end
                    total, at, piece = len(ids) // 4, 0, 0
                    while at < total:
                        size = min(total, capacity) if at else (total % capacity or capacity)
                        cut = ids[4 * at: 4 * (at + size)]
                        rows.append((doc_id, piece, at, size, zlib.crc32(cut), *([np.frombuffer(cut, "<i4")] * with_ids)))
                        at, piece = at + size, piece + 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, number of documents, first sequence, offset):
    document ``first rank + i`` of a length goes to sequence ``first + i``."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # size: runs (first sequence, how many)
    runs, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        fitting = iter(sorted(g for g in gaps if g >= length))
        while left:
            gap = next(fitting, None)
            if gap is None:
                each = capacity // length
                gap, waiting = capacity, [(opened, -(-left // each))]
                opened += waiting[0][1]
            else:
                waiting = gaps.pop(gap)
            each = gap // length
            while waiting:
                first, many = waiting.pop()
                full = min(many, left // each)
                over = left - full * each if full < many else 0
                for part, size, per in ((first, full, each), (first + full, min(1, over), over)):
                    if size:
                        for i in range(per):
                            runs.append((length, rank, size, part, capacity - gap + i * length))
                            rank += size
                        left -= size * per
                        if gap - per * length:
                            gaps.setdefault(gap - per * length, []).append((part, size))
                used = full + min(1, over)
                if used < many:
                    gaps.setdefault(gap, []).append((first + used, many - used))
                if not left:
                    if waiting:
                        gaps.setdefault(gap, []).extend(waiting)
                    break
    return runs


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``.

    ``pieces`` needs doc_id, piece and length, from 1 to ``capacity``. Sequences
    are filled from offset 0 without gaps. Repeated rows are packed as often as
    they occur; an empty table gives an empty result.
    """
    cell = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_CELLS))
    celled = pieces.withColumn("_cell", cell)
    cells = celled.groupBy("length", "_cell").count()
    earlier = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = cells.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    counts = {r["length"]: r["n"] for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = np.array(best_fit(counts, capacity), dtype=np.int64).reshape(-1, 5)
    runs = runs[np.lexsort((runs[:, 1], runs[:, 0]))]
    table = pieces.sparkSession.sparkContext.broadcast(runs)

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = table.value
        found = np.zeros(len(length), dtype=np.int64)
        for size in length.unique():
            rows, (lo, hi) = (length == size).to_numpy(), np.searchsorted(runs[:, 0], [size, size + 1])
            found[rows] = lo + np.searchsorted(runs[lo:hi, 1], rank[rows], side="right") - 1
        run = runs[found]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1], "offset": run[:, 4]})

    placed = F.pandas_udf(place, "sequence_id bigint, offset bigint")
    rank = F.row_number().over(Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")) - 1
    return (
        celled.join(before, ["length", "_cell"]).withColumn("_rank", (F.col("_before") + rank).cast("bigint"))
        .withColumn("_place", placed("length", "_rank"))
        .select(*[F.col(c) for c in pieces.columns], "_place.sequence_id", "_place.offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32,
    optionally the ``ids``, and its place ``sequence_id`` and ``offset``.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty
    text is its end id alone.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, with_ids), "packing"), capacity)


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
