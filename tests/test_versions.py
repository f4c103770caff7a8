"""Published tables keep old versions whole, and ingestion survives a stop."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from trendlens.plans import mart_reports, marts
from trendlens.sinks import tables as sink

NOW = datetime(2026, 4, 1, 12, tzinfo=timezone.utc)


def test_labelled_table_stays_whole_while_others_are_rebuilt(spark, sf001, scratch):
    labelled = marts.label_comments(spark, sf001, scratch, NOW)
    rows = labelled.count()
    marts.build_word_tokens(spark, sf001, scratch, NOW)
    mart_reports.run_word_cloud_counts(spark, sf001, NOW).count()
    assert {"sentiment", "emotion"} <= set(sink.current(spark, scratch, "comment_analysis").columns)
    marts.build_comment_analysis(spark, sf001, scratch, NOW)
    assert labelled.where("sentiment is not null").count() <= rows == labelled.count()
    assert "sentiment" not in spark.table("comment_analysis").columns
    assert spark.table("word_token").count() == sink.current(spark, scratch, "word_token").count() > 0


def test_failed_publish_leaves_the_old_version(spark, scratch):
    sink.publish(spark.range(3), scratch, "numbers")
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        sink.publish(broken, scratch, "numbers")
    assert sink.current(spark, scratch, "numbers").count() == spark.table("numbers").count() == 3
    # A version can be made from the one it replaces.
    assert sink.publish(sink.current(spark, scratch, "numbers").where("id > 0"), scratch, "numbers").count() == 2
