"""Nouns by dictionary, on made-up entries worked out by hand and against a search
over all readings."""

import random

import pytest

from trendlens.operators.morphology import UNKNOWN, UNKNOWN_SYLLABLE, NounAnalyzer, analyzer_factory
from trendlens.operators.scoring import tokens_with_analyzer
from trendlens.plans.word_clouds import noun_cloud

ENTRIES = [
    ("감자", "noun", 376), ("감", "noun", 890), ("자", "noun", 700), ("가", "particle", 229), ("만", "numeral", 237),
    ("만", "particle", 237), ("물", "noun", 719), ("물만두", "noun", 500), ("이", "particle", 233), ("이", "noun", 749),
    ("이사", "noun", 458), ("사회", "noun", 337), ("진짜", "adverb", 461), ("MV", "noun", 300), ("라이브", "noun", 351),
    ("방송", "noun", 473), ("라이브 방송", "noun", 350), ("와", "interjection", 225), ("와", "particle", 152), ("명사", "noun", 500),
]


@pytest.mark.parametrize("text, nouns", [
    ("명사", ["명사"]),
    ("감자가 진짜!", ["감자"]),  # not "감", "자" and a particle
    ("물만", ["물"]), ("물만두", ["물만두"]),  # the longer entry is cheaper than its parts
    ("이사회", ["이", "사회"]),  # 749 + 337 beats 458 and an unknown syllable
    ("와 케이크와", ["케이크"]),  # a lone particle is none; the unknown noun loses its particle
    ("가나다", ["가나다"]),  # no particle at the start of a word
    ("BTS가 MV를 MVP", ["MV", "를"]),  # "를" is not in this dictionary; MVP is not MV
    ("라이브  방송 라이브", ["라이브 방송", "라이브"]),
    ("ㅋㅋㅋ 123 <br> 👍", []), ("", []),
])
def test_stated_nouns(text, nouns):
    assert NounAnalyzer(ENTRIES)(text) == nouns


def test_equal_costs_are_settled_alike_in_any_order():
    entries = [("가나", "noun", 200), ("가", "noun", 100), ("나", "noun", 100), ("다", "predicate", 50), ("다", "noun", 50)]
    for seed in range(5):
        random.Random(seed).shuffle(entries)
        assert NounAnalyzer(entries).parts("가나다") == [("가나", "noun"), ("다", "noun")]


def cheapest(entries, word):
    """Least cost over all readings of a word of syllables, by trying each."""
    def rest(at, takes_particle):
        if at == len(word):
            return 0
        costs = [UNKNOWN + UNKNOWN_SYLLABLE * n + rest(at + n, True) for n in range(1, len(word) - at + 1)]
        for surface, tag, cost in entries:
            if word.startswith(surface, at) and (tag != "particle" or takes_particle):
                costs.append(cost + rest(at + len(surface), tag in ("noun", "numeral", "particle")))
        return min(costs)

    return rest(0, False)


def test_path_is_the_cheapest_of_all():
    rng = random.Random(4)
    for _ in range(150):
        entries = list({
            (s, t): (s, t, rng.randrange(50, 1500))
            for s, t in (("".join(rng.choices("가나다라", k=rng.randint(1, 3))), rng.choice(["noun", "particle", "adverb"])) for _ in range(8))
        }.values())
        word = "".join(rng.choices("가나다라", k=6))
        costs = {(s, t): c for s, t, c in entries}
        parts = NounAnalyzer(entries).parts(word)
        assert "".join(s for s, _ in parts) == word
        assert sum(costs.get(p, UNKNOWN + UNKNOWN_SYLLABLE * len(p[0])) for p in parts) == cheapest(entries, word)


def test_long_runs_take_linear_time():
    assert NounAnalyzer(ENTRIES)("하" * 200_000) == ["하" * 200_000]


def test_clouds_count_each_comment_once(spark):
    dictionary = spark.createDataFrame(ENTRIES, "surface string, tag string, cost int")
    videos = spark.createDataFrame([("v", "감자 MV"), ("v", "감자 MV"), ("w", None)], "video_id string, title string")
    rows = [("v", "a", 1, "감자가 감자"), ("v", "a", 1, "감자가 감자"), ("w", "b", 2, "감자가 감자"), ("w", "b", 3, None), ("w", "b", 4, "물")]
    comments = spark.createDataFrame(rows, "video_id string, author_display_name string, published_at int, text_display string")
    got = sorted(map(tuple, noun_cloud(videos, comments, dictionary).collect()))
    assert got == [("comment", "감자", 4), ("title", "MV", 1), ("title", "감자", 1)]
    tokens = tokens_with_analyzer(comments, "text_display", analyzer_factory(dictionary))
    assert tokens.where("token = '감자'").count() == 6 == tokens.count()
    assert noun_cloud(videos.limit(0), comments.limit(0), dictionary.limit(0)).count() == 0
