"""Whitening of vectors: uncorrelated coordinates of variance one along the main directions.

Vectors are put on an integer grid, so that sums are exact and equal vectors are
recognised. The model is fitted on each distinct vector once: copies, however
many, do not bend it. Workers add up centred products; only a matrix of the
vectors' own width reaches the driver, which finds its leading eigenvectors
(``eigen``) and sends them back to project every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.llm.common import map_batches, packed, row_and, stored
from fleetmart.llm.eigen import leading
from fleetmart.llm.vectors import add_up, finite_vectors, matrix, on_grid


@dataclass(frozen=True)
class Whitening:
    """A fitted model; ``directions`` has one column per component, scaled to variance one."""

    scale: int
    shift: int
    n: int
    sums: list[int]
    variances: np.ndarray
    trace: float
    directions: np.ndarray
    identity_error: float | None

    def centred(self, x: np.ndarray) -> np.ndarray:
        return centred(x, self.n, self.sums)


def centred(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``x - sums / n``: whole units are taken off as integers, so nothing is lost to the vectors' distance from zero."""
    return (x - np.array([s // n for s in sums])) - np.array([s % n / n for s in sums])


def _totals(points: DataFrame) -> tuple[int, list[int]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                x = matrix(batch.column("x"))
                part = np.append(x.sum(axis=0), len(x))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["place", "value"])

    found = add_up(map_batches(points, run, "place int, value long"))
    *sums, n = [found[i] for i in sorted(found)] or [0]
    return n, sums


def _covariance(points: DataFrame, n: int, sums: list[int], directions: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the points, or of their projections; each is centred before it is multiplied."""
    width = len(sums) if directions is None else directions.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                y = centred(matrix(batch.column("x")), n, sums)
                y = y if directions is None else y @ directions
                total += y.T @ y
        upper = np.triu_indices(width)
        yield pa.RecordBatch.from_arrays([pa.array(upper[0] * width + upper[1], pa.int32()), pa.array(total[upper])], ["place", "value"])

    found = add_up(map_batches(points, run, "place int, value double"))
    result = np.zeros((width, width))
    for place, value in found.items():
        i, j = divmod(place, width)
        result[i, j] = result[j, i] = value / n
    return result


def fit_whitening(df: DataFrame, vector: str = "embedding", components: int = 16, scale: int = 64, shift: int = 1_000_000) -> Whitening:
    """Fit a model with up to ``components`` components on the distinct vectors of ``df``.

    Entries are rounded down to a grid of ``1 / scale`` and moved by ``shift``.
    Incomplete vectors are left out (``finite_vectors``). Directions in which the
    vectors do not vary are no components, so few or equal vectors give fewer
    than asked for, and an empty table none. ``identity_error`` is the largest
    deviation of the projected vectors' covariance from the identity, as measured
    on all distinct vectors; null without components.
    """
    points = finite_vectors(df, vector).select(on_grid(F.col(f"`{vector}`"), scale, shift).alias("x")).distinct()
    points = stored(points, "distinct-vectors")
    n, sums = _totals(points)
    if not n:
        return Whitening(scale, shift, 0, [], np.zeros(0), 0.0, np.zeros((0, 0)), None)
    covariance = _covariance(points, n, sums)
    trace = float(np.trace(covariance))
    values, vectors = leading(covariance, components)
    varied = values > 1e-12 * trace
    values, directions = values[varied], vectors[:, varied] / np.sqrt(values[varied])
    if not len(values):
        return Whitening(scale, shift, n, sums, values, trace, directions, None)
    error = float(abs(_covariance(points, n, sums, directions) - np.eye(len(values))).max())
    return Whitening(scale, shift, n, sums, values, trace, directions, error)


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Project every complete vector of ``df`` on the model's components.

    Returns ``row`` (the whole row, whatever its columns), ``deviation``
    (decimal: the squared distance from the mean in grid units, times the squared
    number of fitted vectors; exact) and ``whitened`` (one number per component).
    Rows with an incomplete vector are left out; repeated rows stay.
    """
    whole = finite_vectors(df, vector)
    rows = packed(whole, x=on_grid(F.col(f"`{vector}`"), model.scale, model.shift))
    n = model.n
    whole_units = np.array([s // n for s in model.sums], np.int64)
    remainders = np.array([s % n for s in model.sums], np.int64)
    constant = sum(int(r) ** 2 for r in remainders)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = matrix(batch.column("x"))
            d = x - whole_units
            squares, products = (d * d).sum(axis=1).tolist(), (d @ remainders).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + constant) for a, b in zip(squares, products)]
            projected = np.ascontiguousarray(model.centred(x) @ model.directions)
            ends = pa.array(np.arange(len(x) + 1) * projected.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(ends, pa.array(projected.ravel()))],
                ["row", "deviation", "whitened"],
            )

    return map_batches(rows, run, row_and(rows, "deviation decimal(38,0), whitened array<double>"))
