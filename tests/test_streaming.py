import os
from datetime import datetime, timezone
from pyspark.sql import functions as F
from trendlens.sinks import tables as sink
from trendlens.streaming import comments

NOW = datetime(2026, 4, 1, 0, 0, 0, 250000, tzinfo=timezone.utc)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


def _split_files(spark, source_df, folder, table, parts=3):
    """Write a table as several files, newest rows first, to stream them in pieces."""
    ordered = source_df.withColumn("_k", F.pmod(F.xxhash64(*source_df.columns), F.lit(parts)))
    for i in reversed(range(parts)):
        ordered.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}_{i}")
        for name in os.listdir(f"{folder}/{table}_{i}"):
            if name.endswith(".parquet"):
                os.rename(f"{folder}/{table}_{i}/{name}", f"{folder}/{table}_part{i}.parquet")
    return folder


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_changes_replace_their_keys_and_touch_no_other_file(spark, scratch):
    path, schema = f"{scratch}/changes", "k string, n int"
    sink.record_changes(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema), path, ["k"], 0)
    before = _files(path)
    changed = spark.createDataFrame([("a", 5), (None, 6)], schema)
    gone = spark.createDataFrame([("a",), ("b",)], "k string")
    for _ in range(2):  # the same batch again changes nothing
        sink.record_changes(changed, path, ["k"], 1, replaced=gone)
        assert _rows(sink.latest_rows(spark, path, ["k"])) == sorted([("a", 5), (None, 6)], key=str)
    after = _files(path)
    assert before.items() <= after.items()
    sink.record_changes(changed.limit(0), path, ["k"], 2)
    assert sink.latest_rows(spark, path, ["k"]).count() == 2
