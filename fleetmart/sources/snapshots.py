"""Keyed tables kept current by upserts, stored as versioned Parquet snapshots.

Plain Parquet has no in-place update. An upsert writes a new version: the
previous version merged with the incoming rows by a merge function (for
example "latest position per vehicle"). A table may be split by a partition
column (such as a day); an upsert then rewrites only the partitions its rows
touch, and a reader takes each partition's newest version.

Layout: ``<root>/<partition>=<p>/v=<n>/`` (or ``<root>/v=<n>/`` without a
partition column). Upserts are idempotent: version ``n`` is computed from
versions *below* ``n`` and written with dynamic partition overwrite, so a
retried micro-batch (same ``n``) rewrites its own output instead of merging
its rows twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "v"


class SnapshotTable:
    """A table at ``root`` of versioned snapshots, optionally partitioned."""

    def __init__(self, spark: SparkSession, root: str, partition: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition = partition

    def _exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(path)) and len(fs.listStatus(path)) > 0

    def _all(self) -> DataFrame | None:
        if not self._exists():
            return None
        return self.spark.read.option("basePath", self.root).parquet(self.root)

    def next_version(self) -> int:
        """The version after the newest one stored, 0 for an empty table."""
        df = self._all()
        newest = None if df is None else df.agg(F.max(VERSION)).first()[0]
        return 0 if newest is None else newest + 1

    def read(self, below: int | None = None, keep_version: bool = False) -> DataFrame | None:
        """Each partition's newest version (below ``below`` if given), or None if empty."""
        df = self._all()
        if df is None:
            return None
        if below is not None:
            df = df.where(F.col(VERSION) < below)
        keys = [self.partition] if self.partition else []
        # One row per stored partition (a calendar period): bounded by the calendar.
        newest = df.groupBy(*keys).agg(F.max(VERSION).alias(VERSION))
        out = df.join(F.broadcast(newest), [*keys, VERSION], "left_semi")
        return out if keep_version else out.drop(VERSION)

    def upsert(self, rows: DataFrame, version: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write version ``version`` of the touched partitions: ``merge(previous ∪ rows)``.

        ``merge`` maps rows of the snapshot's shape to snapshot rows and must
        accept its own output (stored rows re-enter it).
        """
        incoming = merge(rows)
        base = self.read(below=version)
        if base is not None:
            if self.partition:
                touched = incoming.select(self.partition).distinct()
                base = base.join(F.broadcast(touched), self.partition, "left_semi")
            merged = merge(base.unionByName(incoming, allowMissingColumns=True))
        else:
            merged = incoming
        parts = [self.partition, VERSION] if self.partition else [VERSION]
        if self.partition:
            # About one file per touched partition instead of one per task and
            # partition; adaptive execution splits partitions that are large.
            merged = merged.hint("rebalance", self.partition)
        (
            merged.withColumn(VERSION, F.lit(version))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.root)
        )
