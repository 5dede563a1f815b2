"""Jobs on the source listing and the raw-zone copy log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc
from ..sources import files
from .model import read_input

# The moment the newest source files arrived; default clock of the file jobs.
DEFAULT_NOW = dt.datetime(2024, 1, 1, 2, 0, 0, tzinfo=dt.timezone.utc)


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source bucket's JSON files with modification times and sizes."""
    use_utc(spark)
    return files.list_source_files(read_input(spark, data_dir, "source_files"))


def filter_modified_window(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW,
                           lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """JSON files modified within ``lookback`` before ``now``, both ends inclusive."""
    use_utc(spark)
    listing = files.list_source_files(read_input(spark, data_dir, "source_files"))
    return files.filter_modified_window(listing, now, lookback)


def select_load_batch(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """Files of one hourly load: all JSON files on a first load, else the last hour's."""
    use_utc(spark)
    return files.select_load_batch(
        read_input(spark, data_dir, "source_files"), read_input(spark, data_dir, "landed_files"), now
    )


def find_unlanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source JSON files with no current copy in the raw zone (missing or stale)."""
    use_utc(spark)
    return files.unlanded_files(
        read_input(spark, data_dir, "source_files"), read_input(spark, data_dir, "landed_files")
    )


def find_relanded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-zone keys copied more than once."""
    use_utc(spark)
    return files.relanded_files(read_input(spark, data_dir, "landed_files"))


def expire_raw_files(spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW, days: int = 30,
                     apply: bool = False, raw_zone: str | None = None) -> DataFrame:
    """Raw-zone files aged ``days`` or more; deleted from ``raw_zone`` only when ``apply``."""
    use_utc(spark)
    expired = files.expired_files(read_input(spark, data_dir, "landed_files"), now, days)
    if apply:
        if raw_zone is None:
            raise ValueError("deleting needs the raw zone folder")
        files.delete_files(expired, raw_zone).collect()
    return expired
