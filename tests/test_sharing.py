import hashlib
import hmac
import re

import pytest

from trendlens.plans.sharing import pseudonymize_comments
from trendlens.sources.tables import SCHEMAS, Tables

SECRET = "made up for this test"


def pseudonym(name, secret=SECRET):
    return "@" + hmac.new(secret.encode(), name.removeprefix("@").lower().encode(), hashlib.sha256).hexdigest()[:32]


@pytest.mark.parametrize("secret", [SECRET, "long " * 40])
def test_names_and_mentions(spark, secret):
    p = lambda name: pseudonym(name, secret)
    # Made-up comments: (author, text, expected author, expected text)
    rows = [
        ("@Mina", "hi @mina... and @MINA.b!", p("mina"), f"hi {p('mina')}... and {p('mina.b')}!"),
        ("mina", "@민트곰 mail a@mina.org @@x @", p("mina"), f"{p('민트곰')} mail a@mina.org @{p('x')} @"),
        (None, None, None, None),
        ("", "", "", ""),
        ("@@x", "$1 \\ @a@b @.. @-", p("@@x"), f"$1 \\ {p('a')}@b @.. {p('-')}"),
    ]
    table = spark.createDataFrame([("v", text, name, None, 1, None, None) for name, text, _, _ in rows], SCHEMAS["video_comment"])
    shared = pseudonymize_comments(table.union(table), secret)
    assert shared.schema == table.schema
    assert secret not in shared._jdf.queryExecution().toString()
    key = lambda r: (str(r[0]), str(r[1]))
    got = sorted([(r.author_display_name, r.text_display) for r in shared.collect()], key=key)
    assert got == sorted([r[2:] for r in rows] * 2, key=key)


def test_whole_table_against_python(spark, odd):
    comments = Tables(spark, odd).comments
    mention = re.compile(r"(?<![^\W_])@(?:[\w.-]*[\w-])")
    want = [
        (r.author_display_name and pseudonym(r.author_display_name),
         r.text_display and mention.sub(lambda m: pseudonym(m[0]), r.text_display), r.like_count)
        for r in comments.collect()
    ]
    got = [(r.author_display_name, r.text_display, r.like_count) for r in pseudonymize_comments(comments, SECRET).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_a_secret_is_required(spark, odd):
    with pytest.raises(ValueError):
        pseudonymize_comments(Tables(spark, odd).comments, "")
