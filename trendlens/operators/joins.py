"""Join helpers with a checked broadcast side.

A side is broadcast only after counting, with a bounded ``limit``, that it has
at most ``max_rows`` rows. A larger side falls back to Spark's shuffle join,
where adaptive execution can still switch strategy once real sizes are known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables (categories, lexicons) stay far below this many rows.
BROADCAST_MAX_ROWS = 100_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows+1."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it is proven small, else unchanged."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def collect_bounded(df: DataFrame, max_rows: int) -> list | None:
    """All rows of ``df`` if there are at most ``max_rows`` of them, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None
