"""Relational hand-off over JDBC.

Marts are written with ``mode("overwrite")`` (the table is replaced) and read
back in parallel: the read is split into ``num_partitions`` ranges of a numeric
or timestamp column, whose bounds come from one pushed-down ``min``/``max``
query, so each executor reads its own slice. A table that a job both reads and
replaces must be stored elsewhere first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite", batch_size: int = 10_000) -> None:
    (
        df.write.mode(mode).option("batchsize", batch_size)
        .jdbc(url=url, table=table, properties=properties)
    )


def column_bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict):
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url=url, table=query, properties=properties).first()
    return row["lo"], row["hi"]


def read_partitioned(
    spark: SparkSession, url: str, table: str, column: str, properties: dict, num_partitions: int = 8
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range slices of ``column``."""
    lo, hi = column_bounds(spark, url, table, column, properties)
    if lo is None:
        return spark.read.jdbc(url=url, table=table, properties=properties)
    # As reader options the bounds may also be dates and timestamps.
    return spark.read.format("jdbc").options(
        url=url, dbtable=table, partitionColumn=column, lowerBound=str(lo), upperBound=str(hi),
        numPartitions=num_partitions, **properties,
    ).load()
