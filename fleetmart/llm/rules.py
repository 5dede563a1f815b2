"""Quality rules as a short-circuit cascade.

Each text passes rule after rule and leaves at the first that rejects it. The
verdict does not depend on the order, the work does: so every rule's cost and
the share of texts it rejects are measured on a sample first, and the rules run
in order of rejections per second.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import ASCII_SPACE, map_batches, packed, row_and, texts

#: Characters counted as symbols.
SYMBOLS = "#*$%&|<>"

#: Words in a window when repeated passages are looked for.
REPEAT_WINDOW = 8

#: Texts measured to order the rules.
SAMPLE_ROWS = 2000


class TextFacts:
    """Counts of one text, each computed when a rule first asks for it."""

    def __init__(self, text: str):
        self.text = text

    @cached_property
    def data(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(self.data.count(bytes([c])) for c in ASCII_SPACE)

    @cached_property
    def n_symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines with a word that equal an earlier line."""
        lines = [line for line in self.data.split(b"\n") if line.strip(ASCII_SPACE)]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a window of eight words that the text holds twice or more."""
        size, n = REPEAT_WINDOW, self.n_words
        if n <= size:
            return 0
        word = np.fromiter(map(hash, self.words), np.int64, n).view(np.uint64)
        window = np.zeros(n - size + 1, np.uint64)
        for k in range(size):
            window = window * np.uint64(0x9E3779B97F4A7C15) + word[k:n - size + 1 + k]
        order = np.argsort(window, kind="stable")
        same = window[order[1:]] == window[order[:-1]]
        if not same.any():
            return 0
        again = np.zeros(len(window), bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        edges = np.zeros(n + 1, np.int64)
        edges[:-size] += again
        edges[size:] -= again
        return int(np.count_nonzero(np.cumsum(edges)[:-1]))

    @cached_property
    def letters(self) -> int:
        return sum(map(str.isalpha, self.text))


@dataclass(frozen=True)
class Rule:
    """``rejects`` tells from a text's facts whether the text fails the rule."""

    name: str
    rejects: Callable[[TextFacts], bool]


def _shouting(t: TextFacts) -> bool:
    low = t.text.lower()
    same = sum(map(str.__eq__, t.text, low if len(low) == len(t.text) else map(str.lower, t.text)))
    return 2 * (len(t.text) - same) > t.letters


#: The base rules: too few words, or too much of the text repeats itself.
BASE_RULES = (
    Rule("few_words", lambda t: t.n_words < 20),
    Rule("repeated_passages", lambda t: 100 * t.n_repeat_words > 30 * t.n_words),
)

#: Further rules of the default cascade.
STYLE_RULES = (
    Rule("symbols", lambda t: 5 * t.n_symbols > t.n_words),
    Rule("repeated_lines", lambda t: 2 * t.n_dup_lines > t.data.count(b"\n") + 1),
    Rule("word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 20 * t.n_words),
    Rule("exclamations", lambda t: 5 * (t.text.count("!") + t.text.count("?")) > t.n_words),
    Rule("shouting", _shouting),
)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...], text: str = "text", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second, best first, as measured on about ``rows`` texts.

    Executors time each rule on fresh facts, so a rule pays for the counts it
    needs. Without rows the given order stays.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seconds, rejected = np.zeros(len(rules)), np.zeros(len(rules), np.int64)
        for batch in batches:
            for t in texts(batch):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[k] += rule.rejects(TextFacts(t))
                    seconds[k] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(range(len(rules)), pa.int32()), pa.array(seconds), pa.array(rejected)], ["rule", "seconds", "rejected"])

    sample = docs.select(docs[f"`{text}`"].alias("text")).sample(min(1.0, rows / max(1, docs.count())), seed=1)
    timed = map_batches(sample, measure, "rule int, seconds double, rejected long")
    rate = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in timed.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: (-rate.get(k, 0.0), k))]


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + STYLE_RULES, text: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every text; returns a struct ``row`` (the caller's columns) beside the verdict.

    Columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words`` (of the whole text), ``base_failed`` (a base rule rejects
    it), ``kept`` and ``failed_rule`` (the first of ``rules`` as given that rejects
    it, whatever order they ran in; null if kept). A null text counts as empty and
    so fails for its few words. Equal texts get equal verdicts.
    """
    ordered = order_rules(docs, rules, text, sample_rows)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in map(TextFacts, texts(batch)):
                failed = next(rule.name for rule in rules if rule.rejects(t)) if any(rule.rejects(t) for rule in ordered) else None
                found.append((*(getattr(t, c) for c in counts), any(rule.rejects(t) for rule in BASE_RULES), failed))
            columns = list(zip(*found)) or [[] for _ in range(len(counts) + 2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(c, pa.int64()) for c in columns[:-2]), pa.array(columns[-2], pa.bool_()), pa.array(columns[-1], pa.string())],
                ["row", *counts, "base_failed", "failed_rule"],
            )

    rows = packed(docs, text=docs[f"`{text}`"])
    schema = row_and(rows, ", ".join(f"{c} long" for c in counts) + ", base_failed boolean, failed_rule string")
    judged = map_batches(rows, judge, schema)
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
