"""Benchmark questions in documents, also with other numbers, names and units.

Words are brought to a template first: numbers, units behind a number and names
become typed placeholders, every other word its lower-case form without
punctuation. A document window of eight template words that equals a window of a
benchmark text is a hint. Hints are joined by their hash. Those of one document
and one benchmark text that lie in step, or nearly so, as words were put in or
left out, are one passage. In a passage the same benchmark value stands for the
same document value, as it does in a question whose parameters were exchanged;
windows that contradict this count only when they are word for word the same.
So do windows with few ordinary words: any list of numbers fits the template of
another.
The passage must cover half of the benchmark text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, stored, texts

#: Template words per window; shorter benchmark texts are not looked for.
WINDOW = 8

#: Ordinary words that a window needs to match by its template alone.
LITERALS = 4

#: Least share of a benchmark text's words that a passage covers.
COVERED = 0.5

#: Length of the stretches that long documents are searched in, in lengths of the benchmark text; over 2.
STRETCH = 8

#: Bits of the filter that tells a document window may be a benchmark window (2 MB, whatever the benchmark's size).
FILTER_BITS = 1 << 24

UNITS = frozenset("""mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ton tons tonnes
ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
dollar dollars euro euros cent cents percent mph kmh watt watts volt volts degree degrees""".split())

_LITERAL, _NUMBER, _UNIT, _NAME = range(4)
_KINDS = np.uint64(3)
_ENDS = np.uint64(4)
_MARK = np.uint64(8)
_SLOTS = {_NUMBER: 0x9D8A7F1C35B1E000, _UNIT: 0x7C1D20B95A3F4000, _NAME: 0x53E0A94B17C88000}
_NUMERIC = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?$")
_EDGES = re.compile(r"^[\W_]+|[\W_]+$")


class _Words(dict):
    """Word -> hash of its plain form; the low bits hold its kind, whether it ends a sentence and whether it is a mark without letter or digit."""

    KEPT = 600_000

    def __missing__(self, word: str) -> int:
        plain = _EDGES.sub("", word)
        number = _NUMERIC.match(word.rstrip(".,;:!?)"))
        kind = _NUMBER if number else _UNIT if plain.lower() in UNITS else _NAME if plain[:1].isupper() and plain[1:].islower() else _LITERAL
        code = xxhash.xxh3_64_intdigest(plain.lower()) & ~15 | kind | 4 * (word[-1] in ".!?:") | 8 * (not plain)
        if len(self) >= self.KEPT:
            self.clear()
        self[word] = code
        return code


def template(text: str, known: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its template code, its kind (0 for literal words) and its own hash.

    A capitalised word is a name unless a sentence or line starts with it, and a
    unit is one only behind a number. Marks without letter or digit are no words.
    """
    found = text.replace("\n", ".\n").split() if "\n" in text else text.split()
    raw = np.fromiter(map(known.__getitem__, found), np.uint64, len(found))
    ended = np.cumsum(raw & _ENDS)
    at = np.flatnonzero((raw & _MARK) == 0)
    ended, raw = (ended - (raw & _ENDS))[at], raw[at]
    kind = (raw & _KINDS).astype(np.int8)
    starts, counted = np.ones(len(at), bool), np.zeros(len(at), bool)
    starts[1:], counted[1:] = ended[1:] > ended[:-1], kind[:-1] == _NUMBER
    kind[(kind == _NAME) & starts] = _LITERAL
    kind[(kind == _UNIT) & ~counted] = _LITERAL
    own = raw & ~np.uint64(15)
    code = own.copy()
    for slot, value in _SLOTS.items():
        code[kind == slot] = np.uint64(value)
    return code, kind, own


def _windows(code: np.ndarray) -> np.ndarray:
    n = max(0, len(code) - WINDOW + 1)
    joint = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        joint = (joint ^ code[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        joint ^= joint >> np.uint64(31)
    return joint


def _hints(filter_bits: np.ndarray | None):
    """Windows as (id, hash, place, slots, words): all of them, or those that pass the filter.

    ``slots`` are the window's values, one number per word, 0 for literal words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Words()
        for batch in batches:
            ids, hashes, places, slots, totals = [], [], [], [], []
            for key, text in zip(batch.column("id").to_pylist(), texts(batch)):
                code, kind, own = template(text, known)
                joint = _windows(code)
                if filter_bits is None:
                    at = np.arange(len(joint))
                else:
                    bit = joint & np.uint64(FILTER_BITS - 1)
                    at = np.flatnonzero(filter_bits[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1)
                if not len(at):
                    continue
                values = np.where(kind > 0, own, np.uint64(0)).view(np.int64)
                ids += [key] * len(at)
                hashes.append(joint[at].view(np.int64))
                places.append(at)
                slots += [values[k:k + WINDOW] for k in at]
                totals += [len(code)] * len(at)
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *hashes])), pa.array(np.concatenate([np.zeros(0, np.int64), *places])),
                pa.array(slots, pa.list_(pa.int64())), pa.array(totals, pa.int64()),
            ], ["id", "hash", "place", "slots", "words"])
    return run


HINTS = "id long, hash long, place long, slots array<bigint>, words long"


def _filter(windows: DataFrame) -> np.ndarray:
    """One bit per possible low hash value, set for the benchmark's windows."""
    low = F.col("hash").bitwiseAND(FILTER_BITS - 1)
    filled = windows.select(F.shiftright(low, 3).cast("int").alias("at"), F.expr(f"shiftleft(1, int(hash & 7))").alias("bit"))
    rows = filled.groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    bits[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy().astype(np.uint8)
    return bits


def _meaning(hints: list[tuple]) -> dict[int, int]:
    """Benchmark value -> the document value that stands for it in most windows."""
    votes = Counter(pair for _, pairs, _ in hints for pair in pairs)
    return dict(sorted(votes, key=lambda pair: (votes[pair], pair)))


def _places(hints: list[tuple]) -> set[int]:
    return {place + k for place in {h[0] for h in hints} for k in range(WINDOW)}


def _best_passage(hints: list[dict], words: int, least: float) -> float:
    """Share of the benchmark text that the best passage covers, 0 when none can cover ``least``.

    Every step is tried with those at most the benchmark text's length away; its
    own windows say first what a value stands for.
    """
    steps: dict[int, list[tuple]] = {}
    for h in hints:
        pairs = [(theirs, ours) for theirs, ours in zip(h["item_slots"], h["slots"]) if theirs]
        steps.setdefault(h["step"], []).append((h["item_place"], pairs, h["slots"] == h["item_slots"]))
    best = 0
    if len(_places([h for own in steps.values() for h in own])) < least * words:
        return 0.0
    for step, own in steps.items():
        near = [h for other, theirs in steps.items() if abs(other - step) <= words for h in theirs]
        if len(_places(near)) > best:
            meaning = _meaning(near) | _meaning(own)
            best = max(best, len(_places([h for h in near if h[2] or all(meaning[theirs] == ours for theirs, ours in h[1])])))
    return best / words


def _best_passages(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [_best_passage(hints, words, least) for hints, words in zip(batch.column("hints").to_pylist(), batch.column("words").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("item"), pa.array(shares, pa.float64())], ["id", "item", "covered"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", covered: float = COVERED) -> DataFrame:
    """Every document and benchmark text of which it holds a passage: ``key``, ``item``, ``covered``.

    ``covered`` is the share of the benchmark text's words in the document's
    best passage, ``covered`` or more. Null and empty texts, documents or
    benchmark texts without an id, and benchmark texts of fewer than eight words
    match nothing. Rows with equal ids count as one.
    """
    items = benchmark.select(benchmark[f"`{item}`"].cast("long").alias("id"), benchmark[f"`{item_text}`"].alias("text")).where("id IS NOT NULL")
    windows = stored(map_batches(items, _hints(None), HINTS), "benchmark-windows")
    bits = _filter(windows)
    bodies = docs.select(docs[f"`{key}`"].cast("long").alias("id"), docs[f"`{text}`"].alias("text")).where("id IS NOT NULL")
    hints = map_batches(bodies, _hints(bits), HINTS).drop("words")
    windows = windows.select("hash", F.col("id").alias("item"), F.col("place").alias("item_place"), F.col("slots").alias("item_slots"), "words")
    exchanged = F.size(F.filter("item_slots", lambda value: value != 0))
    telling = (F.col("slots") == F.col("item_slots")) | (exchanged <= WINDOW - LITERALS)
    met = hints.join(windows, "hash").where(telling).withColumn("step", F.col("place") - F.col("item_place"))
    # A long document is dealt out in stretches; those that meet share the hints either may need.
    stretch = F.explode(F.array_distinct(F.array(*[F.expr(f"floor((step {sign} words) / ({STRETCH} * words))") for sign in "-+"])))
    near = met.select("id", "item", "words", "step", "item_place", "slots", "item_slots", stretch.alias("stretch"))
    near = near.groupBy("id", "item", "words", "stretch").agg(F.collect_set(F.struct("step", "item_place", "slots", "item_slots")).alias("hints"))
    found = map_batches(near.select("id", "item", "words", "hints"), _best_passages(covered), "id long, item long, covered double")
    found = found.where(F.col("covered") >= covered).groupBy("id", "item").agg(F.max("covered").alias("covered"))
    return found.select(F.col("id").alias(key), F.col("item").alias(item), "covered")


def drop_leaked(docs: DataFrame, leaks: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents without a row in ``leaks``, columns as they are; rows without an id stay."""
    hit = stored(leaks.select(F.col(key).alias("leaked")).distinct(), "leaked")
    rows = packed(docs, id=docs[f"`{key}`"].cast("long"))
    return rows.join(hit, F.col("id") == F.col("leaked"), "left_anti").select("row.*")
