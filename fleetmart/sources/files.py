"""Source listings, load-window selection, raw-zone copies and retention.

A listing (manifest) is a DataFrame of ``key``, ``modified_at`` and ``size``,
one row per object. It comes from a bucket inventory table or from
``list_files`` over a folder. Copies and deletions run on the executors,
one partition of keys per task, through ``pyarrow.fs`` (local folders, S3,
GCS or HDFS by URI).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..session import cut_lineage, local_path, ship_package

JSON_SUFFIX = ".json"

COPIED = StructType(
    [
        StructField("key", StringType()),
        StructField("size", LongType()),
        StructField("source_modified_at", TimestampType()),
        StructField("landed_at", TimestampType()),
    ]
)


def json_files(manifest: DataFrame, suffix: str = JSON_SUFFIX) -> DataFrame:
    """Objects whose key ends exactly in ``suffix`` (case matters; folders excluded)."""
    return manifest.where(F.col("key").endswith(suffix))


def list_source_files(listing: DataFrame, suffix: str = JSON_SUFFIX) -> DataFrame:
    """The JSON files of a listing: ``key``, ``modified_at``, ``size``, empty files kept."""
    return json_files(listing, suffix).select("key", "modified_at", "size")


def list_files(spark: SparkSession, root: str, suffix: str = JSON_SUFFIX) -> DataFrame:
    """List the files of a folder tree whose names end in ``suffix``, keys relative to ``root``.

    Every file counts, also empty ones and names that start with ``_`` or ``.``,
    which Spark's own readers skip. The executors list one level of folders at a
    time, so the number of steps is the depth of the tree.
    """
    ship_package(spark)

    def look(batches):
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for pdf in batches:
            for folder in pdf["key"]:
                found = fs.get_file_info(pafs.FileSelector(_join(base, folder)))
                names = [f"{folder}/{f.base_name}".lstrip("/") for f in found]
                times = pd.to_datetime([f.mtime_ns for f in found]).floor("us")
                yield pd.DataFrame({"key": names, "modified_at": times, "size": [f.size or 0 for f in found], "is_file": [f.type == pafs.FileType.File for f in found]})

    folders, levels = spark.createDataFrame([("",)], "key string"), []
    while True:
        level = cut_lineage(folders.repartition("key").mapInPandas(look, "key string, modified_at timestamp, size long, is_file boolean"))
        levels.append(level.where(F.col("is_file") & F.col("key").endswith(suffix)).drop("is_file"))
        folders = level.where(~F.col("is_file")).select("key")
        if folders.isEmpty():
            return reduce(DataFrame.unionByName, levels)


def filter_modified_window(
    manifest: DataFrame, now: dt.datetime, lookback: dt.timedelta = dt.timedelta(hours=1)
) -> DataFrame:
    """Files with ``now - lookback <= modified_at <= now``, both ends inclusive."""
    lo = now - lookback
    return manifest.where(F.col("modified_at").between(F.lit(lo), F.lit(now)))


def select_load_batch(
    source: DataFrame,
    landed: DataFrame,
    now: dt.datetime,
    lookback: dt.timedelta = dt.timedelta(hours=1),
) -> DataFrame:
    """Files for one hourly load, with ``first_load``.

    Every JSON file when the raw zone is empty (a first load), else the JSON
    files modified within the lookback window ending ``now``. A missed hour
    is not caught up here (``catch_up`` does that).
    """
    candidates = list_source_files(source)
    first = landed.isEmpty()
    chosen = candidates if first else filter_modified_window(candidates, now, lookback)
    return chosen.withColumn("first_load", F.lit(first))


def unlanded_files(source: DataFrame, landed: DataFrame) -> DataFrame:
    """JSON files with no current copy: never copied (``missing``) or copied before a rewrite (``stale``).

    A copy is current when its ``source_modified_at`` is at or after the
    file's ``modified_at``. The copy log is reduced to one row per key before
    it meets the listing.
    """
    per_key = landed.groupBy("key").agg(
        F.max("source_modified_at").alias("_copied"),
        F.max("landed_at").alias("last_landed_at"),
    )
    files = list_source_files(source)
    joined = files.join(per_key, "key", "left")
    current = F.col("_copied").isNotNull() & (F.col("_copied") >= F.col("modified_at"))
    return joined.where(~current).select(
        "key",
        "modified_at",
        F.when(F.col("_copied").isNull(), "missing").otherwise("stale").alias("reason"),
        "last_landed_at",
    )


def relanded_files(landed: DataFrame) -> DataFrame:
    """Keys copied two or more times: copies, distinct source versions, first and last copy."""
    return (
        landed.groupBy("key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_modified_at").alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .where(F.col("copies") >= 2)
    )


def expired_files(landed: DataFrame, now: dt.datetime, days: int = 30) -> DataFrame:
    """Raw-zone keys whose latest copy is ``days`` or more old at ``now``.

    Columns: key, landed_at (the latest copy), size of that copy (the larger
    when two copies share the time).
    """
    latest = landed.groupBy("key").agg(F.max(F.struct("landed_at", "size")).alias("_l"))
    cutoff = now - dt.timedelta(days=days)
    return latest.select(
        "key", F.col("_l.landed_at").alias("landed_at"), F.col("_l.size").alias("size")
    ).where(F.col("landed_at") <= F.lit(cutoff))


def _join(root: str, key: str) -> str:
    return root.rstrip("/") + "/" + key.lstrip("/")


def _filesystem(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), local_path(uri)
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri


def land_raw_files(manifest: DataFrame, source_root: str, dest_root: str, partitions: int | None = None) -> DataFrame:
    """Copy each listed file byte for byte from ``source_root`` to ``dest_root`` under its key.

    Runs on the executors. Each copy goes to a unique temporary name next to
    its target and is then moved over it, so a retried task never leaves a
    partial file and existing copies are replaced whole. A file listed but
    gone is skipped; any other failure fails the job. Returns one row per
    copied file: key, bytes written, the listed ``modified_at`` as
    ``source_modified_at`` and ``landed_at``. The result has side effects:
    materialize it once (write it as the copy log) and read that back.
    """
    ship_package(manifest.sparkSession)
    src_root, dst_root = source_root, dest_root

    def copy(batches):
        import pyarrow.fs as pafs

        src_fs, src_base = _filesystem(src_root)
        dst_fs, dst_base = _filesystem(dst_root)
        for pdf in batches:
            out = []
            for key, modified in zip(pdf["key"], pdf["modified_at"]):
                src = _join(src_base, key)
                info = src_fs.get_file_info(src)
                if info.type == pafs.FileType.NotFound:
                    continue
                dst = _join(dst_base, key)
                parent = dst.rsplit("/", 1)[0]
                dst_fs.create_dir(parent, recursive=True)
                tmp = f"{parent}/.{os.path.basename(dst)}.{uuid.uuid4().hex}.tmp"
                with src_fs.open_input_stream(src) as fin, dst_fs.open_output_stream(tmp) as fout:
                    written = 0
                    while True:
                        chunk = fin.read(1 << 20)
                        if not chunk:
                            break
                        fout.write(chunk)
                        written += len(chunk)
                dst_fs.move(tmp, dst)
                out.append((key, written, modified, pd.Timestamp.now(tz="UTC").tz_localize(None)))
            yield pd.DataFrame(out, columns=["key", "size", "source_modified_at", "landed_at"])

    # Copies are I/O-bound per file: spread the listing (a small table of
    # keys) over the cluster so files copy in parallel, whatever the
    # listing's own layout.
    spark = manifest.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism * 2)
    keys = manifest.select("key", "modified_at").repartition(n, "key")
    return keys.mapInPandas(copy, COPIED)


def read_files(keys: DataFrame, root: str) -> DataFrame:
    """Whole files ``root/key`` as ``(path, value)`` with the exact key as path.

    Executors read the files, whatever their names; a file already gone is
    skipped. Bytes that are not UTF-8 become replacement characters.
    """
    ship_package(keys.sparkSession)

    def read(batches):
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for pdf in batches:
            for key in pdf["key"]:
                if fs.get_file_info(_join(base, key)).type == pafs.FileType.File:
                    with fs.open_input_stream(_join(base, key)) as f:
                        yield pd.DataFrame({"path": [key], "value": [f.read().decode("utf-8", "replace")]})

    n = keys.sparkSession.sparkContext.defaultParallelism * 2
    return keys.select("key").distinct().repartition(n, "key").mapInPandas(read, "path string, value string")


def delete_files(keys: DataFrame, root: str) -> DataFrame:
    """Delete ``root/key`` for each key on the executors; returns the keys deleted.

    Only called for files the retention job selected; a file already gone
    is skipped.
    """
    schema = StructType([StructField("key", StringType())])
    ship_package(keys.sparkSession)

    def remove(batches):
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for pdf in batches:
            done = []
            for key in pdf["key"]:
                path = _join(base, key)
                if fs.get_file_info(path).type == pafs.FileType.File:
                    fs.delete_file(path)
                    done.append(key)
            yield pd.DataFrame({"key": done}, dtype=object)

    return keys.select("key").mapInPandas(remove, schema)
