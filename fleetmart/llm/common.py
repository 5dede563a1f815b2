"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetmart.session import run_folder, ship_package

#: The ASCII white space that separates words: space and \t \n \v \f \r.
ASCII_SPACE = b" \t\n\v\f\r"

#: Rows of a batch that Python workers get at once. Whole texts are large rows, and a worker holds several copies of a batch.
BATCH_ROWS = 1000


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """Run ``fn`` over the Arrow batches of every partition, ``BATCH_ROWS`` rows at a time."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(fn, schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


def text_groups(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 4 << 20) -> Iterator[list[str]]:
    """The texts of a batch in groups of about ``most_bytes``, so that long texts are not all unpacked at once."""
    lengths = batch.column(column).nbytes // max(len(batch), 1)
    step = max(1, most_bytes // max(lengths, 1))
    for start in range(0, len(batch), step):
        yield texts(batch.slice(start, step), column)


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """The whole row as one struct ``row`` beside the named columns an operator works on.

    Whatever columns the caller's table has, none can clash with the operator's own.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"), *[c.alias(n) for n, c in columns.items()])


def row_and(rows: DataFrame, columns: str) -> StructType:
    """The schema of the packed ``row`` followed by ``columns``, given as DDL."""
    return StructType([rows.schema["row"], *StructType.fromDDL(columns).fields])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs no earlier step.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
