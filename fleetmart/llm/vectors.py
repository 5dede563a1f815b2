"""Helpers for operators on tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Grid values beyond this could overflow 64-bit sums of squares.
LARGEST = 1 << 28


def finite_vectors(df: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is complete.

    Rows go when the vector is null or empty or holds a null, NaN or infinite
    entry, and when its length is not the table's most frequent one (the larger
    of two equally frequent ones).
    """
    v = df[f"`{vector}`"]
    whole = F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = df.where(v.isNotNull() & (F.size(v) > 0) & whole)
    lengths = rows.groupBy(F.size(v).alias("length")).agg(F.count(F.lit(1)).alias("n"))
    usual = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    return rows.where(F.size(v) == (usual["length"] if usual else 0))


def on_grid(vector: Column, scale: int, shift: int = 0) -> Column:
    """``floor(scale * entry) + shift`` of every entry, as array<bigint>; entries too large for exact sums raise an error."""
    def place(c: Column) -> Column:
        scaled = F.floor(F.lit(float(scale)) * c.cast("double"))
        return F.when(F.abs(c) * scale < LARGEST, scaled + F.lit(shift)).otherwise(F.raise_error(F.lit("vector entry too large for exact sums")).cast("bigint"))
    return F.transform(vector, place)


def matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A batch's list column, all of one length, as a matrix with one row per vector."""
    return column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)


def add_up(parts: DataFrame) -> dict[int, int | float]:
    """Totals of ``value`` by ``place``; the number of places depends on the vectors' length, never on the rows."""
    return {r["place"]: r["total"] for r in parts.groupBy("place").agg(F.sum("value").alias("total")).collect()}
