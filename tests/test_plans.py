from datetime import datetime, timezone

from trendlens.operators.lexicon import with_emotion, with_sentiment
from trendlens.plans import comment_reports as cm
from trendlens.plans import marts
from trendlens.sources.tables import Tables

NOW = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_video_mart_broadcasts_categories_and_pushes_the_hour(spark, sf001, capsys):
    t = Tables(spark, sf001)
    plan = _plan(marts.video_metadata_mart(t.videos, t.categories, NOW), capsys)
    assert "BroadcastHashJoin" in plan
    assert "GreaterThanOrEqual(created_at" in plan and "LessThan(created_at" in plan
    assert "updated_at" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_native_text_operators_run_no_python(spark, sf001, capsys):
    t = Tables(spark, sf001)
    for df in (
        with_emotion(with_sentiment(t.comments, t.sentiment_terms), t.emotion_terms),
        cm.extract_nouns(t.comments),
        cm.clean_comment_text(t.comments),
    ):
        plan = _plan(df, capsys)
        assert "EvalPython" not in plan and "PythonUDF" not in plan
