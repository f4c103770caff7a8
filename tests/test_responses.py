import json

import pytest

from tests.oracle import duck
from trendlens.sources import responses as rs
from trendlens.sources.tables import Tables


MISSING = object()


def _get(obj, dotted):
    for key in dotted.split("."):
        if not isinstance(obj, dict) or key not in obj or (obj[key] is None and key != dotted.split(".")[-1]):
            return MISSING
        obj = obj[key]
    return obj


def _python_flatten(tables_dir, entity):
    con = duck(tables_dir)
    seen, accepted, refused = set(), [], []
    for rid, ent, vid, body in con.execute("SELECT response_id, entity, video_id, body FROM api_response").fetchall():
        if rid in seen:
            continue
        seen.add(rid)
        try:
            doc = json.loads(body)
        except ValueError:
            if ent == entity:
                refused.append((rid, None, "bad_body"))
            continue
        items = doc.get("items") if isinstance(doc, dict) else None
        if not isinstance(items, list):
            if ent == entity:
                refused.append((rid, None, "no_items"))
            continue
        if ent != entity:
            continue
        for pos, item in enumerate(items):
            missing = [p for p, _ in rs.PATHS[entity] if _get(item, p) is MISSING]
            if missing:
                refused.append((rid, pos, tuple(missing)))
            else:
                accepted.append((rid, pos))
    return accepted, refused


@pytest.mark.parametrize("entity", ["video", "comment", "category"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accepted_plus_refused_is_everything(spark, data_root, folder, entity):
    tables_dir = f"{data_root}/{folder}"
    accepted, refused = _python_flatten(tables_dir, entity)
    t = Tables(spark, tables_dir)
    got = sorted((r.response_id, r.item_pos) for r in rs.flatten(t.responses, entity).collect())
    assert got == sorted(accepted)
    rej = rs.rejects(t.responses).where(f"entity = '{entity}'").collect()
    want = sorted((r[0], r[1], r[2] if isinstance(r[2], str) else "missing_path") for r in refused)
    assert sorted((r.response_id, r.item_pos, r.reason) for r in rej) == want
    want_missing = sorted((r[0], r[1], r[2]) for r in refused if not isinstance(r[2], str))
    assert sorted((r.response_id, r.item_pos, tuple(r.missing)) for r in rej if r.reason == "missing_path") == want_missing
