"""Loading files of JSON lines, with made-up and deliberately broken lines."""

import json

from pyspark.sql import functions as F

from trendlens.sources import files


def _line(i, **more):
    return json.dumps({"response_id": i, "entity": "video", "body": "{\"a\": \"é\\n\"}", "fetched_at": "2026-03-29T17:00:00.123456Z", **more}, ensure_ascii=False)


def test_files_are_loaded_once_and_broken_lines_kept(spark, tmp_path, monkeypatch):
    landed, store = tmp_path / "landed", str(tmp_path / "store")
    landed.mkdir()
    good = [_line(1, params=[{"name": "n", "value": None}]), _line(2**60, status=200)]
    broken = [_line(3)[:40], "[1]", "{} {}", "{}]", "{},{}", "", '"text"']
    (landed / "2026032917.json").write_text("\n".join([*good, *broken]) + "\n")
    pattern = f"{landed}/*.json"

    # The first load stops after the good rows; the next one repeats it.
    with monkeypatch.context() as patched:
        patched.setattr(type(spark.range(1)), "distinct", lambda self: 1 / 0)
        try:
            files.load_files(spark, pattern, store)
        except ZeroDivisionError:
            pass
    for _ in range(2):
        rows = files.load_files(spark, pattern, store).collect()
        assert sorted(r.broken_line for r in rows if r.broken_line is not None) == sorted(broken)
        typed = {r.response_id: r for r in rows if r.broken_line is None}
        assert len(rows) == 9 and set(typed) == {1, 2**60} and {r.file_name for r in rows} == {"2026032917.json"}
        assert typed[1].params[0].name == "n" and typed[1].status is None and typed[1].body == '{"a": "é\\n"}'
        assert typed[1].fetched_at.microsecond == 123456

    (landed / "2026032918.json").write_text(_line(4))
    rows = files.load_files(spark, pattern, store)
    assert rows.count() == 10 and rows.where(F.col("file_name") == "2026032918.json").count() == 1
