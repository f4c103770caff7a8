"""Korean nouns by dictionary: the cheapest path through a lattice of matches.

A dictionary gives word parts with their part of speech and a cost; a lower cost
marks a likelier reading. At every character the matching parts are edges of a
lattice, and dynamic programming finds the cheapest way through a word, so "감자"
is a potato and not the noun "감" with something behind it. Syllables that no entry
covers form an unknown noun, at a cost that only pays off where the dictionary has
nothing better.

A particle stands behind a noun, a number, a foreign word or another particle of the
same word, never at its start. Of equally cheap ways the one with fewer parts wins,
then the one whose last part is longer, then the order of ``TAGS`` decides.
"""

from __future__ import annotations

import re
from functools import lru_cache

from pyspark.sql import DataFrame

from trendlens.operators.joins import collect_bounded

# Parts of speech, in the order that settles equal costs.
TAGS = ("noun", "numeral", "particle", "predicate", "adverb", "interjection")
# An unknown noun costs this much, and for each syllable.
UNKNOWN, UNKNOWN_SYLLABLE = 1000, 300
# A dictionary of this size takes some hundred megabytes in each Python worker.
MAX_ENTRIES = 500_000
KEPT_WORDS = 100_000

WORD = re.compile(r"\S+")
SYLLABLES = re.compile(r"[가-힣]")
# Letters and digits of other scripts, and single Korean letters such as ㅋㅋㅋ.
FOREIGN = re.compile(r"[^\W가-힣]+")

# What a part may follow: the start of a word, something that takes a particle, an
# unknown noun still open, or anything else.
START, NOMINAL, OPEN, OTHER = range(4)


class NounAnalyzer:
    """Lists the nouns of a text, in order and as often as they occur.

    ``entries`` are (surface, tag, cost). A surface with a space matches across one
    stretch of white space; one that begins or ends in a foreign letter matches whole
    foreign words only.
    """

    def __init__(self, entries: list[tuple[str, str, int]]):
        self.entries: dict[str, list[tuple[str, int]]] = {}
        for surface, tag, cost in sorted(entries, key=lambda e: (e[0], e[2], TAGS.index(e[1]) if e[1] in TAGS else len(TAGS))):
            self.entries.setdefault(surface, []).append((tag, cost))
        self.lengths: dict[str, list[int]] = {}
        for surface in self.entries:
            self.lengths.setdefault(surface[:1], []).append(len(surface))
        self.lengths = {first: sorted(set(sizes), reverse=True) for first, sizes in self.lengths.items()}
        self.spaced = [surface for surface in self.entries if " " in surface]
        self.of_word = lru_cache(maxsize=KEPT_WORDS)(self._nouns)

    def __call__(self, text: str) -> list[str]:
        words = WORD.findall(text)
        if self.spaced:
            joined = " ".join(words)
            if any(surface in joined for surface in self.spaced):
                return list(self._nouns(joined))
        return [noun for word in words for noun in self.of_word(word)]

    def _nouns(self, text: str) -> tuple[str, ...]:
        return tuple(surface for surface, tag in self.parts(text) if tag in ("noun", "unknown"))

    def matches(self, text: str, at: int):
        """Dictionary entries that begin at a character: end, tag and cost."""
        for size in self.lengths.get(text[at], ()):
            surface, end = text[at: at + size], at + size
            if end <= len(text) and surface in self.entries and not self._cuts_foreign_word(text, at, end):
                for tag, cost in self.entries[surface]:
                    yield end, tag, cost

    @staticmethod
    def _cuts_foreign_word(text: str, at: int, end: int) -> bool:
        return any(0 < i < len(text) and FOREIGN.match(text[i - 1]) and FOREIGN.match(text[i]) for i in (at, end))

    def parts(self, text: str) -> list[tuple[str, str]]:
        """The parts of a text and their tags on the cheapest path."""
        # For each place and state: cost, number of parts, minus the last part's
        # length, rank of its tag; then where it came from.
        best: list[dict[int, tuple]] = [{} for _ in range(len(text) + 1)]
        best[0][START] = (0, 0, 0, 0, None, None, None)

        def reach(at: int, state: int, end: int, to: int, cost: int, tag: str | None, parts: int = 1) -> None:
            total, count = best[at][state][:2]
            rank = TAGS.index(tag) if tag in TAGS else len(TAGS)
            found = (total + cost, count + parts, at - end, rank, at, state, tag)
            if to not in best[end] or found[:4] < best[end][to][:4]:
                best[end][to] = found

        for at, character in enumerate(text):
            for state in sorted(best[at]):
                for end, tag, cost in self.matches(text, at):
                    if tag != "particle" or state in (NOMINAL, OPEN):
                        reach(at, state, end, NOMINAL if tag in ("noun", "numeral", "particle") else OTHER, cost, tag)
                if SYLLABLES.match(character):
                    if state == OPEN:
                        reach(at, state, at + 1, OPEN, UNKNOWN_SYLLABLE, "more", 0)
                    else:
                        reach(at, state, at + 1, OPEN, UNKNOWN + UNKNOWN_SYLLABLE, "unknown")
                elif foreign := FOREIGN.match(text, at):
                    reach(at, state, foreign.end(), NOMINAL, UNKNOWN, None)
                else:
                    reach(at, state, at + 1, START, 0, None, 0)

        at, found, end = len(text), [], len(text)
        state = min(best[at], key=lambda s: best[at][s][:4])
        while at:
            *_, start, before, tag = best[at][state]
            if tag == "more":
                at, state = start, before
                continue
            if tag:
                found.append((text[start:end], tag))
            at, state, end = start, before, start
        return found[::-1]


class AnalyzerFactory:
    """Builds the analyzer once per task from the entries it carries."""

    def __init__(self, entries: list[tuple[str, str, int]]):
        self.entries = entries

    def __call__(self) -> NounAnalyzer:
        return NounAnalyzer(self.entries)


def analyzer_factory(dictionary: DataFrame) -> AnalyzerFactory:
    """A factory for ``tokens_with_analyzer`` from a table of surface, tag and cost.

    A dictionary is bounded by its language, not by the data; one of more than
    ``MAX_ENTRIES`` entries raises an error instead of filling every worker.
    """
    rows = collect_bounded(dictionary.where("surface != '' and tag is not null and cost is not null").select("surface", "tag", "cost"), MAX_ENTRIES)
    if rows is None:
        raise ValueError(f"dictionary has more than {MAX_ENTRIES} entries")
    return AnalyzerFactory([tuple(r) for r in rows])
