"""Landed API responses: parse once, flatten items, quarantine what is refused.

A landed response is one row: the request, its HTTP status and the raw body. A
response can be delivered twice; copies share ``response_id`` and are identical,
so each id is kept once. Bodies are parsed once into Spark's VARIANT type and
each element of ``items`` becomes a row with ``posexplode``.

Paths are read with ``try_variant_get``, which is SQL NULL only when a path is
missing (an absent key, or a parent that is null or not an object); a JSON null
leaf is a variant null. That is exactly the difference between an item that is
refused and an item stored with a NULL value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required item paths per entity, in the order the rejects list them, with the
# column each one fills.
VIDEO_PATHS = [
    ("id", "video_id"),
    ("snippet.title", "title"),
    ("snippet.thumbnails.standard.url", "thumbnail_url"),
    ("snippet.categoryId", "category_id"),
    ("statistics.viewCount", "view_count"),
    ("statistics.commentCount", "comment_count"),
    ("statistics.likeCount", "like_count"),
    ("snippet.publishedAt", "published_at"),
]
COMMENT_PATHS = [
    ("snippet.topLevelComment.snippet.textDisplay", "text_display"),
    ("snippet.topLevelComment.snippet.authorDisplayName", "author_display_name"),
    ("snippet.topLevelComment.snippet.publishedAt", "published_at"),
    ("snippet.topLevelComment.snippet.likeCount", "like_count"),
]
CATEGORY_PATHS = [("id", "category_id"), ("snippet.title", "category_name")]
PATHS = {"video": VIDEO_PATHS, "comment": COMMENT_PATHS, "category": CATEGORY_PATHS}
COUNTERS = {"view_count", "comment_count", "like_count"}
INSTANTS = {"published_at"}

# An ISO-8601 instant in UTC: date, 'T', time with optional fraction, then 'Z'
# or a zero offset.
ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]00:?00)$"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Each response_id once (re-delivered copies are identical rows)."""
    return responses.dropDuplicates(["response_id"])


def parsed(responses: DataFrame) -> DataFrame:
    """Adds ``doc`` (parsed body, NULL if not JSON) and ``items`` (NULL when the
    body is not an object with an items array)."""
    doc = F.expr("try_parse_json(body)")
    return responses.withColumn("doc", doc).withColumn(
        "items", F.expr("try_variant_get(doc, '$.items', 'array<variant>')")
    )


def path_of(item: str, dotted: str) -> Column:
    return F.expr(f"try_variant_get({item}, '$.{dotted}')")


def as_text(v: Column) -> Column:
    """A present leaf as text; a JSON null as NULL."""
    return F.when(
        F.schema_of_variant(v) != "VOID", F.try_variant_get(v, "$", "string")
    )


def as_counter(v: Column) -> Column:
    """A JSON integer, or a string of decimal digits, as bigint; else NULL."""
    kind = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when((kind == "STRING") & text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    )


def as_instant(v: Column) -> Column:
    """An ISO-8601 UTC text as a timestamp; else NULL."""
    text = F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
    return F.when(text.rlike(ISO_UTC), F.try_to_timestamp(text))


def items_of(responses: DataFrame, entity: str) -> DataFrame:
    """One row per item of the distinct responses of ``entity``: the response
    columns plus ``item_pos`` and ``item``."""
    rows = parsed(distinct_responses(responses.where(F.col("entity") == entity)))
    return rows.select(
        "response_id", "entity", "video_id", "status", "fetched_at",
        F.posexplode("items").alias("item_pos", "item"),
    )


def _presence(paths: list[tuple[str, str]]) -> list[Column]:
    return [path_of("item", p).isNotNull() for p, _ in paths]


def flatten(responses: DataFrame, entity: str) -> DataFrame:
    """Accepted items of ``entity`` as typed rows (all required paths present)."""
    paths = PATHS[entity]
    items = items_of(responses, entity)
    present = _presence(paths)
    accepted = items.where(all_of(present))
    cols = [F.col("response_id"), F.col("item_pos").cast("int").alias("item_pos")]
    if entity == "comment":
        cols.append(F.col("video_id"))
    for dotted, name in paths:
        v = path_of("item", dotted)
        if name in COUNTERS:
            cols.append(as_counter(v).alias(name))
        elif name in INSTANTS:
            cols.append(as_instant(v).alias(name))
        else:
            cols.append(as_text(v).alias(name))
    cols.append(F.col("fetched_at"))
    return accepted.select(*cols)


def all_of(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def flatten_videos(responses: DataFrame) -> DataFrame:
    return flatten(responses, "video")


def flatten_comments(responses: DataFrame) -> DataFrame:
    return flatten(responses, "comment").select(
        "response_id", "item_pos", "video_id", "text_display", "author_display_name",
        "published_at", "like_count", "fetched_at",
    )


def flatten_categories(responses: DataFrame) -> DataFrame:
    return flatten(responses, "category")


def rejects(responses: DataFrame) -> DataFrame:
    """Everything ingestion refuses: unparsable bodies, bodies without an items
    array, and items missing required paths (listed in declared order)."""
    units = parsed(distinct_responses(responses)).select(
        "response_id", "entity", F.col("doc").isNull().alias("bad"), F.col("items").isNull().alias("whole"),
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    missing = F.array().cast("array<string>")
    for entity, paths in PATHS.items():
        absent = F.array_compact(F.array(*[F.when(path_of("item", p).isNull(), F.lit(p)) for p, _ in paths]))
        missing = F.when((F.col("entity") == entity) & F.col("item_pos").isNotNull(), absent).otherwise(missing)
    reason = (
        F.when(F.col("whole") & F.col("bad"), "bad_body").when(F.col("whole"), "no_items")
        .when(F.size("missing") > 0, "missing_path")
    )
    return units.withColumn("missing", missing).withColumn("reason", reason).where("reason is not null").select(
        "response_id", "entity", "item_pos", "reason", "missing"
    )
