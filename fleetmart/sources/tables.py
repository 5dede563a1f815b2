"""Table storage: Parquet folders for the raw table, dimensions, fact and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table; with ``schema``, that schema is enforced."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a committed Parquet table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder of files, not a single file."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p)) and fs.getFileStatus(p).isDirectory()


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet and read it back with the same schema."""
    write_parquet(df, path, mode="overwrite")
    return read_parquet(df.sparkSession, path, df.schema)


def append_table(df: DataFrame | None, path: str) -> None:
    """Append a batch without de-duplication; no batch means no change.

    The batch is written as new files in the table folder; rows already
    stored are not read or rewritten.
    """
    if df is None:
        return
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the whole table with ``df``.

    The batch must not be computed from the table it replaces; materialize
    it first in that case.
    """
    df.write.mode("overwrite").parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "table", path: str | None = None) -> DataFrame:
    """Publish ``df`` as a temporary view (``kind="view"``) or a rebuilt table.

    A table is overwritten at ``path`` and read back, so later models read
    the stored rows instead of recomputing them.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if path is None:
        raise ValueError("a table needs a path")
    replace_table(df, path)
    return read_parquet(df.sparkSession, path, df.schema)
