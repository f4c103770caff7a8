"""Table writes in a warehouse folder.

Tables that are rebuilt as a whole are published in versions: complete files
first, then a switch. Histories are overwritten or appended by partition, and
dimension tables are written once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

VERSIONS = "_versions"
VERSION_SCHEMA = "version bigint, folder string"


def table_location(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet dataset is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish(df: DataFrame, warehouse: str, name: str) -> DataFrame:
    """Make ``df`` the current version of table ``name``; returns the stored rows.

    The rows go to a folder of their own, and only when they are complete does a
    new entry in the table's version log point to it. ``df`` may read the table
    it replaces; a stop at any moment leaves the old version current and whole,
    and results that still read an old version stay readable. Readers that go by
    name use a view, which one step of the catalog moves to the new version: they
    find the old rows or the new ones, and never a missing or partial table.

    Old versions are never deleted here. Let the storage's lifecycle rule remove
    folders that are older than the longest running reader.
    """
    spark = df.sparkSession
    folder = f"{table_location(warehouse, name)}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    log = f"{table_location(warehouse, VERSIONS)}/{name}"
    last = max((r["version"] for r in _versions(spark, log)), default=0)
    spark.createDataFrame([(last + 1, folder)], VERSION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE `{name}`")  # left by a version that published tables
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT * FROM parquet.`{folder}`")
    return spark.read.schema(df.schema).parquet(folder)


def _versions(spark: SparkSession, log: str) -> list:
    return spark.read.schema(VERSION_SCHEMA).parquet(log).collect() if exists(spark, log) else []


def current(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """The current version of a published table, also from other sessions; None
    if it was never published."""
    found = _versions(spark, f"{table_location(warehouse, VERSIONS)}/{name}")
    return spark.read.parquet(max(found, key=lambda r: r["version"])["folder"]) if found else None


def create_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` only if no table exists at ``path``; True if written.

    An existing table is left untouched, not merged (the category table is
    written once and then frozen).
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    df.write.mode("ignore").parquet(path)
    return True


EPOCH = "_epoch"
LIVE = "_live"


def record_changes(
    changes: DataFrame, path: str, keys: list[str], epoch: int, replaced: DataFrame | None = None
) -> None:
    """Store the rows that one micro-batch changed; they replace all earlier rows
    with the same ``keys`` (NULL equal to NULL).

    Every batch writes a folder of its own and touches no other file, so it costs
    the rows it changed, however large the table is. A batch that runs again
    writes the same folder anew. ``replaced`` names keys whose earlier rows go
    even if ``changes`` has none for them. Epochs count up within one streaming
    checkpoint, so a stream that starts from a new checkpoint needs a new path.
    """
    rows = changes.withColumn(LIVE, F.lit(True))
    if replaced is not None:
        gone = replaced.select(*keys).distinct().withColumn(LIVE, F.lit(False))
        rows = rows.unionByName(gone, allowMissingColumns=True)
    overwrite(rows, f"{path.rstrip('/')}/{EPOCH}={epoch}")


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current rows of a table kept by ``record_changes``."""
    newest = F.max(EPOCH).over(Window.partitionBy(*keys))
    return (
        spark.read.parquet(path).withColumn("_newest", newest)
        .where((F.col(EPOCH) == F.col("_newest")) & F.col(LIVE)).drop(EPOCH, LIVE, "_newest")
    )
