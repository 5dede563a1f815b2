"""Loading jobs: from source files to the raw table.

The hourly load picks files, copies them to the raw zone, parses and
validates their lines, quarantines bad lines and appends good rows to the
raw table. The catch-up load repairs what hourly loads missed. Jobs that
only read lines take them from an ``event_lines``-shaped table; jobs that
move files take a listing and a folder.

Lake layout under ``lake_root``: ``raw/`` (byte-identical copies under their
keys), ``landed_log/`` (one row per copy), ``quarantine/`` (bad lines with
key, line number, text and reason) and ``raw_data/`` (the raw table).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.flatten import envelope_to_raw, rename_raw_columns
from ..session import run_folder, use_utc
from ..sources import files as srcfiles
from ..sources.inferred import read_with_own_schemas
from ..sources.jsonlines import bad_lines, good_rows, parse_lines_strict, split_files, validate_lines
from ..sources.tables import append_table, read_parquet, write_parquet
from .model import read_input


class Lake:
    """Folders of one lake."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    @property
    def raw_zone(self) -> str:
        return f"{self.root}/raw"

    @property
    def landed_log(self) -> str:
        return f"{self.root}/landed_log"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def raw_table(self) -> str:
        return f"{self.root}/raw_data"


def read_json_lines(spark: SparkSession, data_dir: str, keys: list[str] | None = None,
                    strict: bool = False, dest: str | None = None) -> DataFrame:
    """Parse the lines of the listed files (default: all) into raw rows.

    Malformed lines go to the quarantine table under ``dest``; with ``strict``
    any of them fails the read instead. Blank lines are skipped; listed keys
    without lines contribute nothing.
    """
    use_utc(spark)
    lines = read_input(spark, data_dir, "event_lines")
    if keys is not None:
        listed = spark.createDataFrame([(k,) for k in keys], "key string")
        lines = lines.join(F.broadcast(listed), "key", "left_semi")
    return _parse(lines, strict, dest or run_folder(spark, "read-lines"))


def _parse(lines: DataFrame, strict: bool, dest: str) -> DataFrame:
    """Raw rows of all well-formed lines; the others fail a strict read, else they are quarantined under ``dest``."""
    if strict:
        return parse_lines_strict(lines)
    write_parquet(validate_lines(lines), f"{dest}/validated", mode="overwrite")
    validated = read_parquet(lines.sparkSession, f"{dest}/validated")
    write_parquet(bad_lines(validated), f"{dest}/quarantine", mode="overwrite")
    return good_rows(validated)


def validate_event_lines(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Classify every raw line (ok, blank, bad with a reason) and quarantine the bad ones.

    Bad lines are written to the quarantine table with key, line number,
    text and reason; the returned report has one row per line with the
    event, entity id and time of ok lines.
    """
    dest = dest or run_folder(spark, "validate-lines")
    lines = read_input(spark, data_dir, "event_lines")
    write_parquet(validate_lines(lines), f"{dest}/validated", mode="overwrite")
    validated = read_parquet(spark, f"{dest}/validated")
    write_parquet(bad_lines(validated), f"{dest}/quarantine", mode="overwrite")
    return validated.select(
        "key", "line_no", "status", "reason", "event", F.col("id").alias("entity_id"), "created_at"
    )


def read_recent_json(spark: SparkSession, root: str, since: dt.datetime,
                     strict: bool = False, dest: str | None = None) -> DataFrame:
    """Parse every file under ``root`` modified at or after ``since``, any suffix, into raw rows.

    Older files are skipped by the folder's listing, before any bytes are read.
    Malformed lines go to the quarantine table under ``dest``; with ``strict``
    any of them fails the read instead.
    """
    use_utc(spark)
    recent = srcfiles.list_files(spark, root, suffix="").where(F.col("modified_at") >= F.lit(since))
    return _parse(split_files(srcfiles.read_files(recent, root)), strict, dest or run_folder(spark, "read-recent"))


def infer_and_union_files(spark: SparkSession, root: str) -> DataFrame:
    """Read every file under ``root`` with a schema inferred from its own lines, unioned by column name.

    Payload fields get their raw names; columns beyond the raw ones are kept.
    Columns that a file lacks are NULL, and those whose types differ between
    files without a common number type are text. A line that is no JSON object
    stays as a row with its text in ``_corrupt_record``.
    """
    use_utc(spark)
    files = srcfiles.list_files(spark, root, suffix="")
    return rename_raw_columns(read_with_own_schemas(split_files(srcfiles.read_files(files, root))))


def load_files(spark: SparkSession, selected: DataFrame, source_root: str, lake_root: str,
               keep_source_key: bool = False) -> DataFrame:
    """Copy ``selected`` files to the raw zone, quarantine bad lines, append good rows, log the copies.

    The log comes last: a load that fails midway leaves its files unlogged, and
    the next catch-up load takes them again.
    Returns the appended raw rows (with ``source_key`` when asked).
    """
    use_utc(spark)
    lake = Lake(lake_root)
    run = f"{lake.root}/_runs/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}"
    copies_path = f"{run}/copies"
    write_parquet(srcfiles.land_raw_files(selected, source_root, lake.raw_zone), copies_path)
    copies = read_parquet(spark, copies_path)
    validated = validate_lines(split_files(srcfiles.read_files(copies, lake.raw_zone)))
    batch_path = f"{run}/rows"
    write_parquet(validated, batch_path)
    validated = read_parquet(spark, batch_path)
    append_table(bad_lines(validated), lake.quarantine)
    rows = good_rows(validated, keep=("key",)).withColumnRenamed("key", "source_key")
    append_table(rows.drop("source_key"), lake.raw_table)
    append_table(copies, lake.landed_log)
    return rows if keep_source_key else rows.drop("source_key")


def ingest_batch(spark: SparkSession, source_listing: DataFrame, source_root: str, lake_root: str,
                 now: dt.datetime, landed_log: DataFrame | None = None) -> DataFrame:
    """One hourly load: select files, copy them, parse, quarantine, append.

    All JSON files on a first load (empty copy log), else those modified in
    the hour ending ``now``, both ends inclusive. The copy log is the lake's
    own unless ``landed_log`` is given. Returns the appended rows.
    """
    use_utc(spark)
    lake = Lake(lake_root)
    landed = landed_log if landed_log is not None else _landed(spark, lake)
    selected = srcfiles.select_load_batch(source_listing, landed, now).drop("first_load")
    return load_files(spark, selected, source_root, lake_root)


def catch_up_ingest(spark: SparkSession, source_listing: DataFrame, landed_log: DataFrame,
                    source_root: str, lake_root: str) -> DataFrame:
    """Load every JSON file the hourly runs missed or copied before its last rewrite.

    Returns the appended rows with the ``source_key`` of their file.
    """
    selected = srcfiles.unlanded_files(source_listing, landed_log).select("key", "modified_at")
    return load_files(spark, selected, source_root, lake_root, keep_source_key=True)


def _landed(spark: SparkSession, lake: Lake) -> DataFrame:
    from ..sources.tables import table_exists

    if table_exists(spark, lake.landed_log):
        return read_parquet(spark, lake.landed_log)
    return spark.createDataFrame([], srcfiles.COPIED)


def _good_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return good_rows(validate_lines(read_input(spark, data_dir, "event_lines")))


def append_raw_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Append the good lines of the newly arrived files to the stored raw table.

    The stored table is the flat form of the landed events; the batch is
    appended as new files without de-duplication, stored rows untouched.
    Returns the whole table.
    """
    use_utc(spark)
    path = f"{dest or run_folder(spark, 'raw-append')}/raw_data"
    write_parquet(envelope_to_raw(read_input(spark, data_dir, "fleet_events")), path, mode="overwrite")
    append_table(_good_lines(spark, data_dir), path)
    return read_parquet(spark, path)


def replace_raw_table(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Replace the stored raw table with the good lines of the newly arrived files."""
    use_utc(spark)
    path = f"{dest or run_folder(spark, 'raw-replace')}/raw_data"
    write_parquet(envelope_to_raw(read_input(spark, data_dir, "fleet_events")), path, mode="overwrite")
    batch_path = f"{path}_batch"
    write_parquet(_good_lines(spark, data_dir), batch_path, mode="overwrite")
    write_parquet(read_parquet(spark, batch_path), path, mode="overwrite")
    return read_parquet(spark, path)
