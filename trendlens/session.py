"""Session helpers shared by the jobs.

The caller owns the SparkSession. Jobs only pin the session time zone to UTC,
since every stamp in the data model is a UTC instant, and look up the shared
folders the cluster names in its configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; hour floors depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def run_clock() -> datetime:
    """One `now` for a whole run, read once on the driver (UTC, microseconds)."""
    return datetime.now(timezone.utc)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only
    a local session without the setting gets a folder of its own, which is then
    recorded in the session so that later calls agree.
    """
    conf = spark.sparkContext.getConf()
    found = conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage"
        )
    local = tempfile.mkdtemp(prefix="trendlens-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    base = shared_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base


def warehouse_dir(spark: SparkSession) -> str:
    """Where the jobs keep their tables: ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run's own files."""
    return f"{shared_dir(spark)}/trendlens/{purpose}/{uuid.uuid4().hex}"


def new_model_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder of the warehouse for a model trained in this run; folders sort
    by time, and earlier models stay."""
    return f"{warehouse_dir(spark)}/models/{name}/{run_clock():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
