"""Compression of vectors into short codes.

A vector is cut into equal consecutive parts. Each part position has a codebook,
a small list of typical parts, and a vector's code names the nearest entry for
each part. Codebooks are fitted in rounds: assign every part, then move every
entry to the mean of its parts.

Most parts keep their entry from round to round, and bounds prove it without
looking at the other entries. When a part is compared with all entries, the
distance to the second nearest is kept as a lower bound, stamped with the round.
All past codebooks are kept too. So a later round knows how far each entry has
really moved since the stamp: the length of the sum of its moves, which is less
than the sum of their lengths when an entry wanders. As long as the bound less
the farthest such move exceeds the distance to the part's own entry, no other
entry can be nearer. Only parts that fail this test are compared anew.

As stamps stay valid over several rounds, the table with the bounds is written
only after rounds 1, 2, 4, 8 ...; the rounds between read it as it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, row_and, stored
from fleetmart.llm.vectors import add_up, finite_vectors, matrix, on_grid

#: State of a row's parts: the nearest entry at the stamped round, and a lower bound for the distance to all others then.
STATE = "x array<bigint>, near array<int>, others array<double>, stamp array<int>"


@dataclass(frozen=True)
class Coded:
    """Coded rows, and per part position the final entries (lists of integers)."""

    rows: DataFrame
    codebooks: list[list[list[int]]]


def _squares(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Squared distance of every part to every entry, exact."""
    found = np.empty((len(x), len(book)), np.int64)
    for j, entry in enumerate(book):
        d = x - entry
        found[:, j] = np.einsum("ij,ij->i", d, d)
    return found


def farthest_moves(history: list[np.ndarray]) -> np.ndarray:
    """For every past round and entry: how far any other entry has moved from there to its present place."""
    moves = np.stack([np.sqrt(((history[-1] - old).astype(float) ** 2).sum(axis=1)) for old in history])
    others = np.repeat(moves[:, None, :], moves.shape[1], axis=1)
    others[:, np.arange(moves.shape[1]), np.arange(moves.shape[1])] = 0
    return others.max(axis=2, initial=0)


def settle(x: np.ndarray, history: list[np.ndarray], near: np.ndarray, others: np.ndarray, stamp: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, int]:
    """Bring the parts of one position up to the newest codebook.

    Changes ``near``, ``others`` and ``stamp`` in place; returns each part's squared
    distance to its nearest entry (of equally near ones the first) and how many
    parts had to be compared with all entries. Parts without a bound have 0 in ``others``.
    """
    book = history[-1]
    d = x - book[near]
    squares = np.einsum("ij,ij->i", d, d)
    left = others - moves[stamp, near]
    open_ones = np.flatnonzero(~(np.sqrt(squares) < left - 1e-9 * (others + 1)))
    if len(open_ones):
        found = _squares(x[open_ones], book)
        best = found.argmin(axis=1)
        rows = np.arange(len(best))
        squares[open_ones] = found[rows, best]
        near[open_ones], stamp[open_ones] = best, len(history) - 1
        found[rows, best] = np.iinfo(np.int64).max
        others[open_ones] = np.sqrt(found.min(axis=1)) if len(book) > 1 else np.inf
    return squares, len(open_ones)


class _Parts:
    """Where a vector of ``length`` is cut, and the settling of whole batches."""

    def __init__(self, length: int, parts: int, history: list[list[np.ndarray]]):
        self.ends = [length * p // parts for p in range(parts + 1)]
        self.by_part = [[books[p] for books in history] for p in range(parts)]
        self.moves = [farthest_moves(h) for h in self.by_part]

    def settle(self, batch: pa.RecordBatch):
        x = matrix(batch.column("x"))
        near, stamp = (matrix(batch.column(c), np.int64).copy() for c in ("near", "stamp"))
        others = matrix(batch.column("others"), float).copy()
        squares = np.zeros(near.shape, np.int64)
        for p, history in enumerate(self.by_part):
            columns = [c[:, p].copy() for c in (near, others, stamp)]
            squares[:, p], _ = settle(x[:, self.ends[p]:self.ends[p + 1]], history, *columns, self.moves[p])
            near[:, p], others[:, p], stamp[:, p] = columns
        return x, near, others, stamp, squares


def _lists(table: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = pa.array(np.arange(len(table) + 1) * table.shape[1], pa.int32())
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(table).ravel(), kind))


def _with_bounds(state: DataFrame, cut: tuple, history: list) -> DataFrame:
    """The state after settling all parts by the newest codebooks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = _Parts(*cut, history)
        for batch in filter(len, batches):
            _, near, others, stamp, _ = parts.settle(batch)
            columns = [batch.column("row"), batch.column("x"), _lists(near, pa.int32()), _lists(others, pa.float64()), _lists(stamp, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "x", "near", "others", "stamp"])

    return map_batches(state, run, row_and(state, STATE))


def _moved(state: DataFrame, cut: tuple, history: list) -> list[np.ndarray]:
    """The next codebooks: every entry at the rounded-down mean of its parts; unused entries stay."""
    length, parts = cut
    entries = len(history[-1][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Parts(length, parts, history)
        totals, counts = np.zeros((entries, length), np.int64), np.zeros((entries, parts), np.int64)
        for batch in filter(len, batches):
            x, near, *_ = places.settle(batch)
            for p, (a, b) in enumerate(zip(places.ends, places.ends[1:])):
                for j in np.unique(near[:, p]):
                    held = near[:, p] == j
                    totals[j, a:b] += x[held, a:b].sum(axis=0)
                    counts[j, p] += held.sum()
        found = np.concatenate([totals.ravel(), counts.ravel()])
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["place", "value"])

    found = add_up(map_batches(state.select("x", "near", "others", "stamp"), run, "place int, value long"))
    ends, books = _Parts(length, parts, history).ends, []
    for p, old in enumerate(history[-1]):
        new = old.copy()
        for j in range(entries):
            if n := found.get(entries * length + j * parts + p, 0):
                new[j] = [found.get(j * length + i, 0) // n for i in range(ends[p], ends[p + 1])]
        books.append(new)
    return books


def compress_vectors(
    df: DataFrame, vector: str = "embedding", key: str = "vec_id", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
) -> Coded:
    """Fit codebooks on all complete vectors of ``df`` and code every one of them.

    Entries of a vector are rounded down to a grid of ``1 / scale``; distances and
    means are exact on that grid. The first codebooks are the parts of the
    ``entries`` rows with the smallest ``key`` (missing keys last, ties by vector);
    fewer rows give shorter codebooks.

    ``rows`` has ``row`` (all columns of ``df`` but the vector, which the code
    replaces), ``codes`` (one entry number per part) and ``error`` (squared distance
    to the coded vector, in grid units). Incomplete vectors are left out
    (``finite_vectors``); repeated rows stay. An empty table gives no rows and no
    codebooks.
    """
    whole = finite_vectors(df, vector)
    kept = F.struct(*[F.col(f"`{c}`") for c in df.columns if c != vector])
    rows = whole.select(kept.alias("row"), on_grid(F.col(f"`{vector}`"), scale).alias("x"))
    first = [r["x"] for r in rows.orderBy(F.col("row").getField(key).asc_nulls_last(), "x").limit(entries).collect()]
    length = len(first[0]) if first else parts
    cut = (length, parts)
    ends = [length * p // parts for p in range(parts + 1)]
    table = np.array(first, np.int64).reshape(len(first), length)
    history = [[table[:, a:b] for a, b in zip(ends, ends[1:])]]
    blank = [F.array_repeat(F.lit(v), parts).alias(n) for n, v in (("near", 0), ("others", 0.0), ("stamp", 0))]
    state = rows.select("row", "x", *blank)
    for done in range(1, rounds + 1 if first else 1):
        if done & (done - 1) == 0:
            state = stored(_with_bounds(state, cut, history), "vector-bounds")
        history.append(_moved(state, cut, history))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _Parts(*cut, history)
        for batch in filter(len, batches):
            _, near, _, _, squares = places.settle(batch)
            yield pa.RecordBatch.from_arrays([batch.column("row"), _lists(near, pa.int32()), pa.array(squares.sum(axis=1))], ["row", "codes", "error"])

    coded = map_batches(state, run, row_and(state, "codes array<int>, error long"))
    return Coded(coded, [book.tolist() for book in history[-1]] if first else [])
