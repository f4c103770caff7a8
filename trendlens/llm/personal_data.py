"""Personal data in texts, by patterns and a semi-Markov random field.

Patterns for e-mail addresses, IP addresses, payment cards and phone numbers
give a base that is always reported. The field scores whole candidate spans of
digit groups, of any type, by features of the span: digits, groups, separators,
check digit, octets and the word before. A dynamic program over spans of limited
length chooses boundaries and types together. It learns from the base spans of a
bounded sample of the texts and adds numbers that the patterns miss.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.corpus import Covered, documents

Span = tuple[str, int, int]

TRAIN_DOCS = 4_000
TRAIN_REGIONS = 300
KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches of digits and their separators, where the field looks for spans.
REGION = re.compile(r"(?<![+(])[+(]*+[0-9](?:[\x20().+/-]{0,3}[0-9]){6,}+")
GROUP = re.compile(r"[+(]*[0-9]+\)?")
MOST_GROUPS = 6  # digit groups in one span
STRETCH = 64  # digit groups decoded at once
HINTS = re.compile(r"(phone|call|tel|fax|mobile|card|visa|credit|ip|host|server)\W*\Z", re.IGNORECASE)


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, searched from each @ outwards."""
    at, free = text.find("@"), 0
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def base_personal_data(text: str) -> list[Span]:
    """Pattern matches in the order of their kinds, each from left to right."""
    found = list(emails(text))
    found += [("ip", m.start(), m.end()) for m in IP.finditer(text) if all(_octet(p) for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(digits_of(m[0])) <= 15]
    return found


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def regions(text: str) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """(text before, digit groups as (start, end)) of every digit region."""
    for m in REGION.finditer(text):
        yield text[max(0, m.start() - 16): m.start()], [g.span() for g in GROUP.finditer(text, m.start(), m.end())]


def span_features(text: str, start: int, end: int, before: str) -> tuple[str, ...]:
    """Features of one whole span."""
    word = text[start:end]
    digits, parts = digits_of(word), re.findall(r"[0-9]+", word)
    hint = HINTS.search(before)
    return (
        "bias", f"digits {min(len(digits), 20)}", f"groups {min(len(parts), 6)}", f"plus {word[0] == '+':d}",
        "signs " + "".join(sorted(set(re.sub(r"[0-9]", "", word)))),
        f"ip {len(parts) == 4 and word.count('.') == 3 and len(word) == len(digits) + 3 and all(map(_octet, parts)):d}",
        f"card {13 <= len(digits) <= 19 and luhn(digits):d}", f"hint {hint[1].lower() if hint else ''}",
    )


class SpanField:
    """A semi-Markov random field: a region's score is the sum over its spans."""

    types = KINDS[1:]

    def __init__(self, examples: list[tuple[int, dict, list]], steps: int = 60, rate: float = 0.5, penalty: float = 1e-3):
        """``examples``: (number of groups, features by (from, to), true spans (from, to, type))."""
        names = sorted({f for _, spans, _ in examples for found in spans.values() for f in found})
        self.place = {name: i for i, name in enumerate(names)}
        self.weights = np.zeros((len(names) + 1, len(self.types)))
        seen = np.full_like(self.weights, 1e-6)
        for _ in range(steps if examples else 0):
            slope = -penalty * self.weights
            for groups, spans, true in examples:
                for (a, b), chance in self._chances(groups, spans).items():
                    slope[self._numbers(spans[a, b])] -= chance / len(examples)
                for a, b, kind in true:
                    slope[self._numbers(spans[a, b]), kind] += 1 / len(examples)
            seen += slope**2
            self.weights += rate * slope / np.sqrt(seen)

    def _numbers(self, features: tuple[str, ...]) -> list[int]:
        return [self.place.get(f, len(self.place)) for f in features]

    def _scores(self, spans: dict) -> dict:
        return {place: self.weights[self._numbers(found)].sum(axis=0) for place, found in spans.items()}

    def _chances(self, groups: int, spans: dict) -> dict:
        """Chance of every span and type; a group outside of spans scores 0."""
        scores = self._scores(spans)
        ahead, back = np.full(groups + 1, -np.inf), np.full(groups + 1, -np.inf)
        ahead[0] = back[groups] = 0.0
        for b in range(1, groups + 1):
            ways = [ahead[b - 1]] + [ahead[a] + np.logaddexp.reduce(s) for (a, e), s in scores.items() if e == b]
            ahead[b] = np.logaddexp.reduce(ways)
        for a in range(groups - 1, -1, -1):
            ways = [back[a + 1]] + [back[e] + np.logaddexp.reduce(s) for (b, e), s in scores.items() if b == a]
            back[a] = np.logaddexp.reduce(ways)
        return {(a, b): np.exp(ahead[a] + s + back[b] - ahead[groups]) for (a, b), s in scores.items()}

    def decode(self, groups: int, spans: dict) -> list[tuple[int, int, str]]:
        """The best choice of spans (from, to, type) that don't overlap."""
        by_end: dict[int, list] = {}
        for (a, b), s in self._scores(spans).items():
            by_end.setdefault(b, []).append((a, float(s.max()), int(s.argmax())))
        best, came = [0.0], [None]
        for b in range(1, groups + 1):
            options = [(best[b - 1], None)] + [(best[a] + s, (a, kind)) for a, s, kind in by_end.get(b, ())]
            value, how = max(options, key=lambda o: o[0])
            best.append(value)
            came.append(how)
        found, at = [], groups
        while at:
            if came[at] is None:
                at -= 1
            else:
                found.append((came[at][0], at, self.types[came[at][1]]))
                at = came[at][0]
        return found[::-1]


def region_spans(text: str, groups: list[tuple[int, int]], before: str) -> dict:
    """Features of every span of up to ``MOST_GROUPS`` groups with 7 digits or more."""
    found = {}
    for a in range(len(groups)):
        for b in range(a + 1, min(len(groups), a + MOST_GROUPS) + 1):
            start, end = groups[a][0], groups[b - 1][1]
            if end - start >= 7 and len(digits_of(text[start:end])) >= 7:
                found[a, b] = span_features(text, start, end, before if a == 0 else text[max(0, start - 16): start])
    return found


def train(docs: DataFrame, train_docs: int = TRAIN_DOCS) -> SpanField:
    """The field learned from up to ``TRAIN_REGIONS`` different regions of about
    ``train_docs`` documents, tagged by their base spans. Tables of numbers (regions of
    more than 18 groups) are searched but not learned from."""
    share = min(1.0, train_docs / max(1, docs.count()))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text in batch["text"]:
                if not isinstance(text, str):
                    continue
                base = {(s, e): kind for kind, s, e in base_personal_data(text) if kind != "email"}
                for before, groups in regions(text):
                    if len(groups) > 3 * MOST_GROUPS:
                        continue
                    spans, true = region_spans(text, groups, before), []
                    for a, b in spans:
                        kind = base.get((groups[a][0], groups[b - 1][1]))
                        if kind and (not true or true[-1][1] <= a):
                            true.append((a, b, SpanField.types.index(kind)))
                    found.add(repr((len(groups), spans, true)))
            yield pd.DataFrame({"example": sorted(found)}, dtype=object)

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20)).select("text")
    rows = chosen.mapInPandas(examples, "example string").distinct().orderBy(F.xxhash64("example")).limit(TRAIN_REGIONS)
    return SpanField([ast.literal_eval(r["example"]) for r in rows.collect()])


def all_personal_data(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """(base spans, spans that the field adds outside of them)."""
    base, added = base_personal_data(text), []
    taken = Covered(base)
    for before, groups in regions(text):
        # A long region is decoded in stretches that overlap by the longest span, so
        # every span lies whole in one of them.
        at = 0
        while at < len(groups):
            part = groups[at: at + STRETCH]
            stop = len(part) if at + STRETCH >= len(groups) else STRETCH - MOST_GROUPS
            spans = field.decode(len(part), region_spans(text, part, before if not at else text[max(0, part[0][0] - 16): part[0][0]]))
            for a, b, kind in [s for s in spans if s[0] < stop]:
                start, end, stop = part[a][0], part[b - 1][1], max(stop, b)
                if not taken.overlaps(start, end):
                    added.append((kind, start, end))
            at += stop
    return base, added


def by_kind(spans: list[Span]) -> str:
    """kind:start:end of each span, by kind and then start, joined by commas."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1])))


COLUMNS = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, counts of the base kinds, a checksum of the base spans and all
    spans per document.

    Spans count code points, ends exclusive. ``docs`` needs doc_id and text;
    other columns are ignored. Null and empty texts have no spans; repeated rows
    are searched alike; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs))

    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, added = all_personal_data(text, model.value) if isinstance(text, str) else ([], [])
            kinds = Counter(kind for kind, *_ in base)
            digest = hashlib.sha256(by_kind(base).encode()).hexdigest()
            rows.append((*[kinds[k] for k in KINDS], digest, by_kind(base + added)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    found = F.pandas_udf(find, COLUMNS)
    return docs.select("doc_id", found("text").alias("p")).select("doc_id", "p.*")


def run_find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the personal data found in it."""
    return find_personal_data(documents(spark, folder))
