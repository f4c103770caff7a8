"""Snapshot-hour selection over the append-only history tables.

History rows carry the stamp of the run that stored them. A snapshot hour is
the stamp cut down to the hour; the latest snapshot is every row of the newest
such hour, however many runs fell into it. The newest hour is found with one
single-row aggregate, and the rows are then selected with a literal range on the
stamp, which Spark pushes into the Parquet scan (row groups are skipped by their
statistics, and an hour-partitioned history is pruned to one partition).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.time import HOUR, floor_hour_value, ts_lit

SNAPSHOT_HOUR = "snapshot_hour"


def latest_hour(df: DataFrame, stamp: str = "created_at") -> datetime | None:
    """The hour-floor of the greatest non-NULL stamp, or None for no stamps."""
    if SNAPSHOT_HOUR in df.columns and stamp == "created_at":
        # An hour-partitioned history answers from its partition column.
        value = df.agg(F.max(SNAPSHOT_HOUR)).first()[0]
    else:
        value = df.agg(F.max(stamp)).first()[0]
    return None if value is None else floor_hour_value(value)


def in_hour(df: DataFrame, hour: datetime, stamp: str = "created_at") -> DataFrame:
    """Rows whose stamp lies in [hour, hour + 1h)."""
    start = floor_hour_value(hour)
    cond = (F.col(stamp) >= ts_lit(start)) & (F.col(stamp) < ts_lit(start + HOUR))
    if SNAPSHOT_HOUR in df.columns and stamp == "created_at":
        cond = cond & (F.col(SNAPSHOT_HOUR) == ts_lit(start))
    return df.where(cond)


def latest_snapshot(df: DataFrame, stamp: str = "created_at") -> DataFrame:
    """Rows of the newest snapshot hour, duplicates kept; empty if no stamps."""
    hour = latest_hour(df, stamp)
    if hour is None:
        return df.where(F.lit(False))
    return in_hour(df, hour, stamp)
