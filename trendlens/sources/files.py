"""Landed response files: JSON lines, loaded once, with broken lines kept.

A line that is a whole JSON object becomes a typed row. Any other line, one that was
cut off say, is kept as it stands together with the name of its file, so good rows and
broken lines are together as many as the lines of the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sinks import tables as sink
from trendlens.sources.tables import SCHEMAS

ROWS_SCHEMA = SCHEMAS["api_response"] + ", file_name string"
BROKEN_SCHEMA = "broken_line string, file_name string"
LOADED_SCHEMA = "file_name string"


def read_lines(spark: SparkSession, pattern: str, skip: list[str] | None = None) -> DataFrame:
    """One row per line of the files that match ``pattern``: ``file_name``, the columns
    of a response, and ``broken_line``. Files named in ``skip`` are not opened."""
    lines = spark.read.option("lineSep", "\n").text(pattern).select("value", F.col("_metadata.file_name").alias("file_name"))
    if skip:
        lines = lines.where(~F.col("file_name").isin(skip))
    # Spark's JSON reader stops after the first value; a second element in an array
    # shows whether anything else stands behind the object.
    parts = F.expr("try_variant_get(try_parse_json(concat('[', value, ',1]')), '$', 'array<variant>')")
    whole = F.coalesce((F.size(parts) == 2) & F.startswith(F.schema_of_variant(parts[0]), F.lit("OBJECT")), F.lit(False))
    row = F.when(whole, F.from_json("value", SCHEMAS["api_response"]))
    return lines.withColumns({"row": row, "broken_line": F.when(~whole, F.col("value"))}).select("file_name", "row.*", "broken_line")


def load_files(spark: SparkSession, pattern: str, store: str) -> DataFrame:
    """Load the files that are not loaded yet into ``<store>/responses`` and their broken
    lines into ``<store>/broken_lines``; returns all lines loaded so far.

    A file is entered in ``<store>/loaded`` only after both are complete. If a load stops
    before that, the next one writes the same partitions again, so no line is doubled.
    """
    rows, broken, loaded = (f"{store.rstrip('/')}/{name}" for name in ("responses", "broken_lines", "loaded"))
    done = [r[0] for r in spark.read.schema(LOADED_SCHEMA).parquet(loaded).collect()] if sink.exists(spark, loaded) else []
    lines = read_lines(spark, pattern, done).persist()
    for part, path in ((lines.where("broken_line is null").drop("broken_line"), rows), (lines.where("broken_line is not null").select("broken_line", "file_name"), broken)):
        part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_name").parquet(path)
    lines.select("file_name").distinct().write.mode("append").parquet(loaded)
    lines.unpersist()
    return loaded_lines(spark, store)


def loaded_lines(spark: SparkSession, store: str) -> DataFrame:
    """All lines of loaded files, good and broken."""
    folder = store.rstrip("/")
    good = spark.read.schema(ROWS_SCHEMA).parquet(f"{folder}/responses")
    broken = spark.read.schema(BROKEN_SCHEMA).parquet(f"{folder}/broken_lines")
    names = [c for c in good.columns if c != "file_name"]
    return good.unionByName(broken, allowMissingColumns=True).select("file_name", *names, "broken_line")
