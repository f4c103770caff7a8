"""Top-k selections that never sort a whole table in one task.

Competition ranks ("1 + number of rows with a greater value") are filtered right
where they are computed. Spark then keeps only the first k ranks in every task
before the shuffle, so a global ranking of millions of authors sends a few rows
per task to the last sort.

Uniform samples of k rows per group use a salted two-stage top-k over a seeded
hash: each of ``salts`` sub-groups keeps its k smallest keys, then each group
keeps the k smallest of those, so no task ever holds more than a sub-group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_at_most(df: DataFrame, value: str, k: int, groups: list[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose competition rank by ``value`` (descending, NULL
    last, ties shared) within ``groups`` is at most ``k``; adds ``rank_col``."""
    order = Window.partitionBy(*(groups or [])).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(order)).where(F.col(rank_col) <= k)


def sample_per_group(df: DataFrame, group: str, k: int, seed: int, key_cols: list[str], salts: int = 64) -> DataFrame:
    """Exactly min(k, n) rows per ``group``, uniformly at random for a seed.

    Every row gets a seeded 64-bit hash of its key columns; the k rows with the
    smallest hashes (ties by the key columns) form the sample.
    """
    order_cols = [F.col("_h")] + [F.col(c).asc_nulls_first() for c in key_cols]
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]))
    keyed = keyed.withColumn("_salt", F.pmod(F.col("_h"), F.lit(salts)))
    first = keyed.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_salt").orderBy(*order_cols))).where(
        F.col("_r") <= k
    )
    second = first.withColumn("_r", F.row_number().over(Window.partitionBy(group).orderBy(*order_cols))).where(
        F.col("_r") <= k
    )
    return second.drop("_h", "_salt", "_r")
