"""Which fields landed responses have, to notice when the service changes them."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.tables import Tables

# Kinds of JSON values in alphabetical order; a set of them is kept as bits.
KINDS = ("array", "boolean", "number", "object", "string")


class _Members(list):
    """The members of a JSON object in order; a repeated key stays repeated."""


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are only recognized, never computed, so their length doesn't matter.
_DECODER = json.JSONDecoder(
    object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0, parse_constant=_refuse
)


def _kind(value: object) -> str:
    if isinstance(value, _Members):
        return "object"
    if isinstance(value, bool):
        return "boolean"
    return {list: "array", int: "number", str: "string"}[type(value)]


def fields_of(body: str | None) -> list[tuple[str, int, int, int]]:
    """(path, occurrences, nulls, kinds as bits) of every field of a body; nothing
    for text that is not JSON or is nested too deeply to be parsed."""
    try:
        waiting = [(None, _DECODER.decode(body))]
    except (TypeError, ValueError, RecursionError):
        return []
    found: dict[str, list[int]] = {}
    while waiting:
        path, value = waiting.pop()
        if path is not None:
            counts = found.setdefault(path, [0, 0, 0])
            counts[0] += 1
            if value is None:
                counts[1] += 1
            else:
                counts[2] |= 1 << KINDS.index(_kind(value))
        if isinstance(value, _Members):
            waiting += [(key if path is None else f"{path}.{key}", inner) for key, inner in value]
        elif isinstance(value, list):
            waiting += [(f"{path or ''}[]", inner) for inner in value]
    # A key may hold half a surrogate pair, which no string column can store.
    return [(path.encode("utf-8", "replace").decode(), *counts) for path, counts in found.items()]


def _fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = ["path", "occurrences", "nulls", "kinds"]
    for batch in batches:
        fields = [[dict(zip(names, field)) for field in fields_of(body)] for body in batch["body"]]
        yield batch.drop(columns="body").assign(fields=fields)


def response_field_inventory(*tables: DataFrame) -> DataFrame:
    """One row per entity and path of a value inside the bodies of ``tables``.

    A path joins the object keys that lead to a value by '.', and '[]' stands for
    the elements of an array, as in items[].snippet.title. A response counts once
    per table however often it was delivered. Bodies that are not JSON are left out.
    """
    schema = (
        "response_id bigint, entity string, fetched_at timestamp, "
        "fields array<struct<path: string, occurrences: bigint, nulls: bigint, kinds: bigint>>"
    )
    found = None
    for table in tables:
        # Copies go after the bodies have shrunk to their fields, so no body is shuffled.
        once = table.select("response_id", "entity", "fetched_at", "body").mapInPandas(_fields, schema).dropDuplicates(["response_id"])
        found = once if found is None else found.unionByName(once)
    kinds = F.filter(
        F.array(*[F.when(F.col("kinds").bitwiseAND(1 << i) != 0, F.lit(kind)) for i, kind in enumerate(KINDS)]),
        lambda kind: kind.isNotNull(),
    )
    return found.select("entity", "fetched_at", F.inline("fields")).groupBy("entity", "path").agg(
        F.count("*").alias("responses"), F.sum("occurrences").alias("occurrences"), F.sum("nulls").alias("nulls"),
        F.bit_or("kinds").alias("kinds"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
    ).withColumn("kinds", kinds)


def run_response_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return response_field_inventory(t.responses, t.read("thread_response"))
