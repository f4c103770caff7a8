import json
from datetime import datetime

from trendlens.plans.field_inventory import fields_of, response_field_inventory
from trendlens.sources.tables import SCHEMAS, Tables

BODIES = [
    # Made-up bodies: (response_id, day, body)
    (1, 1, '{"items": [{"id": "a", "n": 1}, {"id": null}], "Items": {}}'),
    (1, 1, '{"items": [{"id": "a", "n": 1}, {"id": null}], "Items": {}}'),
    (2, 3, '{"items": [], "error": true, "n": 1.5}'),
    (3, 2, '{"items": 7, "items": "twice"}'),
    (4, 9, "<html>not JSON</html>"),
    (5, 9, '{"n": NaN}'),
    (6, 9, '"text alone has no fields"'),
]


def test_fields_of_made_up_bodies(spark):
    rows = [(i, "video", None, None, None, 200, body, datetime(2026, 1, day)) for i, day, body in BODIES]
    table = spark.createDataFrame(rows, SCHEMAS["api_response"])
    got = {r.path: tuple(r)[2:] for r in response_field_inventory(table, table.where("response_id = 2")).collect()}
    day = [None, *[datetime(2026, 1, d) for d in (1, 2, 3)]]
    assert got == {
        "items": (4, 5, 0, ["array", "number", "string"], day[1], day[3]),
        "items[]": (1, 2, 0, ["object"], day[1], day[1]),
        "items[].id": (1, 2, 1, ["string"], day[1], day[1]),
        "items[].n": (1, 1, 0, ["number"], day[1], day[1]),
        "Items": (1, 1, 0, ["object"], day[1], day[1]),
        "error": (2, 2, 0, ["boolean"], day[3], day[3]),
        "n": (2, 2, 0, ["number"], day[3], day[3]),
    }


def test_odd_bodies():
    assert fields_of(None) == fields_of("") == fields_of("[" * 200_000) == []
    assert fields_of('[[null]]') == [("[]", 1, 0, 1), ("[][]", 1, 1, 0)]
    assert fields_of('{"": {"": 1}}') == [("", 1, 0, 8), (".", 1, 0, 4)]
    assert fields_of('{"a": %s}' % ("9" * 10_000)) == [("a", 1, 0, 4)]
    assert fields_of('{"\\ud800": 1}') == [("?", 1, 0, 4)]


def test_every_top_level_field_is_counted(spark, odd):
    t = Tables(spark, odd)
    got = {(r.entity, r.path): r.responses for r in response_field_inventory(t.responses).collect()}
    want = {}
    for row in t.responses.dropDuplicates(["response_id"]).collect():
        try:
            body = json.loads(row.body)
        except ValueError:
            continue
        for key in body if isinstance(body, dict) else ():
            want[row.entity, key] = want.get((row.entity, key), 0) + 1
    assert {k: n for k, n in got.items() if k in want} == want
    assert not [k for k in got if k not in want and not set(".[") & set(k[1])]
