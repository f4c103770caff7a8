"""Secrets in texts, by patterns and a linear-chain conditional random field.

Three patterns give a base that is always reported: assignments to names such
as ``token``, access key ids and long runs of hex digits. The field adds secrets
that no pattern names. It tags key-like tokens as begin, inside or outside of a
secret from their shape, the words and signs around them and how many such
tokens the text has, and decodes each run of neighbouring tokens by Viterbi.
Tokens without a digit or shorter than eight characters are outside by
definition, so the chain falls apart into short runs. The field learns from the
base spans of a bounded sample of the texts.
"""

from __future__ import annotations

import ast
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.corpus import Covered, documents

Span = tuple[str, int, int]

TRAIN_DOCS = 4_000
# Different runs of tokens that train the field, with and without secrets in turn.
TRAIN_RUNS = 400
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16

# Key-like tokens: runs of key characters with at least one digit.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z+/_=-]*+[0-9][A-Za-z0-9+/_=-]*+")
LEAST_TOKEN = 8
NAMES = re.compile(r"(?:pass|pwd|secret|token|key|auth|credential|bearer|private)\w*\W*\Z", re.IGNORECASE)
BETWEEN = 3  # Tokens with at most this many characters between them are neighbours.
LONGEST_RUN = 16  # Longer runs, as in tables of keys, are decoded in parts.
TAGS = ("outside", "begin", "inside")
MASK = "[redacted]"


def base_secrets(text: str) -> list[Span]:
    """Pattern matches, per kind from left to right."""
    found = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_VALUE]
    found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return found + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def shape(text: str, start: int, end: int, crowd: int) -> tuple[str, ...]:
    """Features of the token at ``start``; ``crowd`` is how many the text has."""
    word = text[start:end]
    digits = sum(c.isdigit() for c in word)
    small, large = any("a" <= c <= "z" for c in word), any("A" <= c <= "Z" for c in word)
    hexed = all(c in "0123456789abcdefABCDEF" for c in word)
    before = text[max(0, start - 24): start]
    return (
        "bias", f"length {min(len(word) // 8, 5)}", f"digits {10 * digits // len(word) // 2}",
        f"letters {small:d}{large:d}", f"hex {hexed:d} {len(word) >= 24:d}", f"only digits {digits == len(word):d}",
        f"varied {len(set(word)) >= min(10, len(word) // 2):d} {len(word) >= 20:d}",
        f"name {bool(NAMES.search(before)):d}", f"set {before.rstrip(' ' + chr(34) + chr(39))[-1:] in (':', '='):d}",
        f"quoted {before[-1:] in ('`', chr(34), chr(39)):d}", f"many {crowd > 8:d}",
    )


def token_runs(text: str) -> Iterator[list[tuple[int, int, tuple[str, ...]]]]:
    """Runs of neighbouring key-like tokens as (start, end, features)."""
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text) if m.end() - m.start() >= LEAST_TOKEN]
    run: list = []
    for start, end in tokens:
        if run and (start - run[-1][1] > BETWEEN or len(run) == LONGEST_RUN):
            yield run
            run = []
        run.append((start, end, shape(text, start, end, len(tokens))))
    if run:
        yield run


class ChainField:
    """A linear-chain conditional random field over binary features."""

    def __init__(self, examples: Counter, steps: int = 150, rate: float = 0.5, penalty: float = 1e-3):
        """``examples`` counts (features per token, tag numbers) of runs."""
        names = sorted({f for run, _ in examples for token in run for f in token})
        self.place = {name: i for i, name in enumerate(names)}
        size = len(TAGS)
        self.emit, self.step = np.zeros((len(names) + 1, size)), np.zeros((size, size))
        runs = [([self._numbers(t) for t in run], tags, np.log1p(n)) for (run, tags), n in examples.items()]
        total = sum(n for *_, n in runs) or 1.0
        speed = [np.full_like(self.emit, 1e-6), np.full_like(self.step, 1e-6)]
        for _ in range(steps if runs else 0):
            emit, step = -penalty * self.emit, -penalty * self.step
            for features, tags, n in runs:
                each, both = self._expected(features)
                for i, used in enumerate(features):
                    change = -each[i]
                    change[tags[i]] += 1
                    emit[used] += n / total * change
                    if i:
                        step -= n / total * both[i - 1]
                        step[tags[i - 1], tags[i]] += n / total
            for weights, slope, seen in ((self.emit, emit, speed[0]), (self.step, step, speed[1])):
                seen += slope**2
                weights += rate * slope / np.sqrt(seen)

    def _numbers(self, token: tuple[str, ...]) -> list[int]:
        return [self.place.get(f, len(self.place)) for f in token]

    def _scores(self, features: list[list[int]]) -> np.ndarray:
        scores = np.array([self.emit[used].sum(axis=0) for used in features])
        scores[0, 2] = -np.inf  # nothing is inside before it began
        return scores

    def _steps(self) -> np.ndarray:
        steps = self.step.copy()
        steps[0, 2] = -np.inf
        return steps

    def _expected(self, features: list[list[int]]) -> tuple[np.ndarray, list[np.ndarray]]:
        """Chances of each tag and of each pair of neighbouring tags."""
        scores, steps = self._scores(features), self._steps()
        ahead, back = [scores[0]], [np.zeros(len(TAGS))]
        for row in scores[1:]:
            ahead.append(row + np.logaddexp.reduce(ahead[-1][:, None] + steps, axis=0))
        for row in scores[:0:-1]:
            back.append(np.logaddexp.reduce(steps + (row + back[-1])[None, :], axis=1))
        back.reverse()
        norm = np.logaddexp.reduce(ahead[-1])
        both = [
            np.exp(ahead[i][:, None] + steps + (scores[i + 1] + back[i + 1])[None, :] - norm) for i in range(len(scores) - 1)
        ]
        return np.exp(np.array(ahead) + np.array(back) - norm), both

    def decode(self, run: list[tuple[str, ...]]) -> list[int]:
        """The most likely tags of a run, by Viterbi."""
        scores, steps = self._scores([self._numbers(t) for t in run]), self._steps()
        best, came = scores[0], []
        for row in scores[1:]:
            options = best[:, None] + steps
            came.append(options.argmax(axis=0))
            best = row + options.max(axis=0)
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


def learn_examples(texts: pd.Series) -> Counter:
    """Runs of the texts with the tags that the base spans give them."""
    examples: Counter = Counter()
    for text in texts:
        if not isinstance(text, str):
            continue
        spans = Covered(base_secrets(text))
        for run in token_runs(text):
            tags, last = [], None
            for start, end, _ in run:
                span = spans.owner(start, end)
                tags.append(0 if span is None else 2 if span == last else 1)
                last = span
            examples[tuple(f for *_, f in run), tuple(tags)] += 1
    return examples


def train(docs: DataFrame, train_docs: int = TRAIN_DOCS, train_runs: int = TRAIN_RUNS) -> ChainField:
    """The field learned from the base spans of about ``train_docs`` documents: from
    their ``train_runs`` most frequent runs, half of them at most without a secret if
    there are enough with one."""
    share = min(1.0, train_docs / max(1, docs.count()))

    def examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = learn_examples(batch["text"])
            yield pd.DataFrame([(repr(k), any(k[1]), n) for k, n in found.items()], columns=["run", "secret", "n"])

    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) <= share * (1 << 20)).select("text")
    rows = (
        chosen.mapInPandas(examples, "run string, secret boolean, n bigint").groupBy("run", "secret").agg(F.sum("n").alias("n"))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("secret").orderBy(F.desc("n"), "run")))
        .orderBy("_rank", F.desc("secret")).limit(train_runs).collect()
    )
    return ChainField(Counter({ast.literal_eval(r["run"]): r["n"] for r in rows}))


def all_secrets(text: str, field: ChainField) -> tuple[list[Span], list[Span]]:
    """(base spans, spans that the field adds outside of them)."""
    base, added = base_secrets(text), []
    taken = Covered(base)
    for run in token_runs(text):
        tags = field.decode([f for *_, f in run])
        for (start, end, _), tag in zip(run, tags):
            if tag == 2 and added and added[-1][2] >= start - BETWEEN:
                added[-1] = ("model", added[-1][1], end)
            elif tag and not taken.overlaps(start, end):
                added.append(("model", start, end))
    return base, added


def by_place(spans: list[Span]) -> str:
    """kind:start:end of each span, by start and then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch covered by spans replaced by a mask."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: (s[1], s[2])):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


COLUMNS = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id, counts of the base kinds, a checksum of the base spans and all
    spans per document.

    Spans count code points, ends exclusive. ``docs`` needs doc_id and text;
    other columns are ignored. Null and empty texts have no spans; repeated rows
    are scanned alike; an empty table gives an empty result.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs))

    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base, added = all_secrets(text, model.value) if isinstance(text, str) else ([], [])
            kinds = Counter(kind for kind, *_ in base)
            digest = hashlib.sha256(by_place(base).encode()).hexdigest()
            rows.append((*[kinds[k] for k in KINDS[:3]], digest, by_place(base + added)))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in COLUMNS.split(", ")])

    found = F.pandas_udf(scan, COLUMNS)
    return docs.select("doc_id", found("text").alias("s")).select("doc_id", "s.*")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` masked; all columns and rows stay,
    and a null text stays null."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs))

    def clean(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            spans = sum(all_secrets(text, model.value), []) if isinstance(text, str) else []
            rows.append(redact(text, spans) if spans else text)
        return pd.Series(rows, dtype=object)

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))


def run_scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the secrets found in it."""
    return scan_secrets(documents(spark, folder))
