"""Time intervals per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gaps_between(intervals: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """The gaps that the closed intervals of each key leave between them: ``key``,
    gap_start and gap_end.

    In the order of their starts, an interval follows a gap exactly if it starts after
    every earlier one has ended. One sort per key and a running maximum find that,
    however the intervals overlap; no two of them are joined.
    """
    earlier = Window.partitionBy(key).orderBy(start, end).rowsBetween(Window.unboundedPreceding, -1)
    return (
        intervals.withColumn("gap_start", F.max(end).over(earlier)).where(F.col(start) > F.col("gap_start"))
        .select(key, "gap_start", F.col(start).alias("gap_end"))
    )
