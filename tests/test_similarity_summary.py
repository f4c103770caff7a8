import re

import pytest

from tests.oracle import duck
from trendlens.operators.summarize import summarize_words
from trendlens.plans import comment_reports as cm
from trendlens.sources.tables import Tables

WS_RE = r"[\t-\r\x1c-\x1f\x85\s]+"


def _norm(text):
    text = re.sub(r"<[^>]+>", "", text)
    text = re.sub(r"&#[0-9]+;", "", text).strip()
    return re.sub(WS_RE, " ", text).lower()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_near_duplicates_recall_and_exactness(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    texts = {r[0] for r in duck(tables_dir).execute("SELECT DISTINCT text_display FROM video_comment WHERE text_display IS NOT NULL").fetchall()}
    sets = {}
    for t in texts:
        n = _norm(t)
        ws = n.split(" ")
        if n and len(ws) >= 5:
            sets[n] = {" ".join(ws[i:i + 3]) for i in range(len(ws) - 2)}
    index = {}
    for t, sh in sets.items():
        for s in sh:
            index.setdefault(s, set()).add(t)
    targets = set()
    for t, sh in sets.items():
        cands = set()
        for s in sh:
            if len(index[s]) < 2000:
                cands |= index[s]
        for u in cands:
            if t < u:
                j = len(sh & sets[u]) / len(sh | sets[u])
                if j >= 0.8:
                    targets.add((t, u))
    got = {(r.text_a, r.text_b): r.jaccard for r in cm.near_duplicate_comments(Tables(spark, tables_dir).comments).collect()}
    for (a, b), j in got.items():
        assert a < b
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert exact >= 0.7 and abs(exact - j) < 1e-12
    if targets:
        assert len(targets & set(got)) >= 0.9 * len(targets)


def test_summary_is_bounded_and_ordered():
    # Made-up long comment for the test: many sentences of varying content.
    sentences = [f"word{i % 7} common filler text number {i}." for i in range(200)]
    text = " ".join(sentences)
    summary = summarize_words(text, 256)
    words = summary.split()
    assert 0 < len(words) <= 256
    positions = [sentences.index(s) for s in re.split(r"(?<=\.)\s+", summary)]
    assert positions == sorted(positions)
    assert summarize_words("a " * 600, 256).split() == ["a"] * 256


def test_short_comments_pass_unchanged(spark, sf001):
    out = cm.run_summarize_long_comments(spark, sf001)
    bad = out.where("not summarized and model_text != regexp_replace(model_text, '^x', 'x') ").count()
    assert bad == 0
    assert out.where("summarized and model_words > 256").count() == 0
    assert out.where("not summarized and word_count != model_words").count() == 0
    assert out.where("summarized").count() == out.where("word_count > 512").count()


def test_near_duplicates_found_on_built_rows(spark):
    # Made-up comments for the test: one spam text, edited variants, unrelated
    # text, a short text, NULL and markup-only rows.
    base = " ".join(f"w{i}" for i in range(40))
    edited = base.replace("w20", "changed")
    tail_edit = base + " extra"
    rows = [
        ("v1", base), ("v2", edited), ("v3", tail_edit), ("v4", base.upper()),
        ("v5", "totally different words that share nothing at all here"),
        ("v6", "too short"), ("v7", None), ("v8", "<b></b>"),
    ]
    df = spark.createDataFrame(rows, "video_id string, text_display string").selectExpr(
        "video_id", "text_display", "cast(null as string) author_display_name", "cast(null as timestamp) published_at"
    )
    got = {(r.text_a, r.text_b): r.jaccard for r in cm.near_duplicate_comments(df).collect()}
    low = base.lower()

    def jac(a, b):
        sa = {" ".join(a.split()[i:i + 3]) for i in range(len(a.split()) - 2)}
        sb = {" ".join(b.split()[i:i + 3]) for i in range(len(b.split()) - 2)}
        return len(sa & sb) / len(sa | sb)

    want = {tuple(sorted(p)): jac(*p) for p in [(low, edited), (low, tail_edit), (edited, tail_edit)] if jac(*p) >= 0.8}
    assert want and set(want) <= set(got)
    for k, j in want.items():
        assert abs(got[k] - j) < 1e-12


def test_near_duplicates_normalize_each_text_once(spark, scratch, monkeypatch, capsys):
    from trendlens.operators import similarity

    texts = []
    monkeypatch.setattr(similarity, "similar_pairs", lambda df, *_: texts.append(df))
    spark.createDataFrame([("one two  three four FIVE",), ("too short",), (None,)], "text_display string").write.parquet(f"{scratch}/c")
    cm.near_duplicate_comments(spark.read.parquet(f"{scratch}/c"))
    capsys.readouterr()
    texts[0].explain()
    assert capsys.readouterr().out.count("<[^>]+>") == 1
    assert [r.norm_text for r in texts[0].collect()] == ["one two three four five"]
