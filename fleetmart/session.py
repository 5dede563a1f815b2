"""Session settings and the shared work folder.

Every job runs in UTC: event times carry offsets and all day and hour
boundaries in the warehouse are UTC boundaries.

Jobs that write tables (dimensions, the fact, the raw table, reports) write
under one run folder. Its root is the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach and which survives
the loss of an executor. Only a local session without that setting gets a
fresh local folder, so tests and laptops work without configuration; a
cluster session without it is refused.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (day and hour keys are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when unset.

    Reads ``spark.checkpoint.dir`` from the session (and the context's own
    checkpoint directory). A local session without one gets a fresh folder
    from ``mkdtemp``; a cluster session without one raises, since a
    machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="fleetmart-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use the path."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read by several later steps (periods, snapshot
    state): recomputation after an executor loss then starts from the
    checkpoint instead of the raw input.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def cut_small(df: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """As ``cut_lineage``; marked for broadcast when it counts at most ``most_rows``.

    A large table that is joined to it then stays where it is, instead of being
    shuffled by a key that a few ids may dominate.
    """
    kept = cut_lineage(df)
    return F.broadcast(kept) if kept.count() <= most_rows else kept


def table_path(data_dir: str, name: str) -> str:
    """Path of an input table stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on the executors (file copies, stop detection)
    pickle references to this package's functions. When the package is not
    installed or on the executors' ``PYTHONPATH``, it is zipped once per
    session and added with ``addPyFile``, which ships it to every executor.
    """
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_fleetmart_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(pkg_dir)
    on_path = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p]
    installed = any(os.path.abspath(p) == parent for p in on_path) or "site-packages" in pkg_dir
    if not installed:
        target = tempfile.mkdtemp(prefix="fleetmart-pkg-")
        archive = shutil.make_archive(
            os.path.join(target, "fleetmart"), "zip", root_dir=parent, base_dir="fleetmart"
        )
        sc.addPyFile(archive)
    sc._fleetmart_shipped = True
