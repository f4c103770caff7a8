import glob
import os
import tempfile

from pyspark.sql import functions as F

from trendlens.llm.corpus import SHUFFLE_CLEANUP, stored


def _shuffle_files():
    return set(glob.glob(f"{tempfile.gettempdir()}/blockmgr-*/**/shuffle_*.data", recursive=True))


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(), spark.conf.get(SHUFFLE_CLEANUP)
    rows = stored(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "test")
    assert not {f for f in _shuffle_files() - before if os.path.exists(f)}
    assert rows.count() == 7 and spark.conf.get(SHUFFLE_CLEANUP) == setting
