"""Streaming position analytics kept exact under late and out-of-order data.

The input is a stream of landed event rows (Parquet files of the envelope
form). Each micro-batch is reduced to the state it changes and merged into a
snapshot table (``sources.snapshots``) keyed by micro-batch id, so:

- every row counts once however late it arrives (no watermark drops it);
- any split of the input into triggers gives the state of one batch run;
- a restart resumes from the checkpoint, and a replayed batch rewrites its
  own snapshot version instead of counting twice.

State stays small next to the input: window cells (one row per
organization, window and vehicle), session intervals, one position per
vehicle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.flatten import envelope_to_raw
from ..operators.staging import stage_events, staged_positions
from ..operators.steps import assign_segments, with_previous
from ..operators.tracks import latest_position
from ..session import use_utc
from ..sources.snapshots import SnapshotTable

WINDOW = "10 minutes"
WINDOW_SECONDS = 600
SESSION_GAP_SECONDS = 600


def event_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed event rows under ``folder`` as a stream (schema taken from the files)."""
    use_utc(spark)
    schema = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").parquet(folder).schema
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_positions(events: DataFrame, require_organization: bool = False) -> DataFrame:
    """Staged positions of a stream of envelope rows."""
    return staged_positions(stage_events(envelope_to_raw(events)), require_organization)


def _run(positions: DataFrame, sink, checkpoint: str) -> None:
    query = (
        positions.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Windowed counts -----------------------------------------------------------

def _window_cells(positions: DataFrame) -> DataFrame:
    start = F.window("updated_at", WINDOW).start
    return positions.groupBy(
        "organization_id",
        start.alias("window_start"),
        "vehicle_id",
    ).agg(F.count(F.lit(1)).alias("positions")).withColumn(
        "window_week", F.to_date(F.date_trunc("week", "window_start"))
    )


def _merge_cells(cells: DataFrame) -> DataFrame:
    return cells.groupBy("organization_id", "window_start", "vehicle_id", "window_week").agg(
        F.sum("positions").alias("positions")
    )


def window_counts(cells: DataFrame) -> DataFrame:
    """Per (organization, window): end, positions and distinct vehicles from window cells."""
    return cells.groupBy("organization_id", "window_start").agg(
        F.sum("positions").cast("bigint").alias("positions"),
        F.count(F.lit(1)).alias("vehicles"),
    ).select(
        "organization_id",
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("window_end"),
        "positions",
        "vehicles",
    )


def stream_positions_per_window(spark: SparkSession, events: DataFrame, state_root: str) -> DataFrame:
    """Positions and vehicles per organization in ten-minute event-time windows.

    State: one row per (organization, window, vehicle), partitioned by the
    window's week so a micro-batch rewrites only the weeks it touches. Late
    rows spread a batch over many days anyway; weeks keep the partition
    count (and the files per rewrite) low at the same rewrite volume.
    """
    table = SnapshotTable(spark, f"{state_root}/cells", partition="window_week")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_window_cells(batch), batch_id, _merge_cells)

    _run(stream_positions(events, require_organization=True), sink, f"{state_root}/_checkpoint")
    cells = table.read()
    if cells is None:
        return spark.createDataFrame(
            [], "organization_id string, window_start timestamp, window_end timestamp, positions bigint, vehicles bigint"
        )
    return window_counts(cells)


# Sessions ------------------------------------------------------------------

def _batch_sessions(positions: DataFrame, gap_seconds: int) -> DataFrame:
    steps = with_previous(positions, ["vehicle_id"])
    gap = (F.unix_micros("updated_at") - F.unix_micros("prev_at")) / F.lit(1_000_000.0)
    seg = assign_segments(steps, ["vehicle_id"], F.col("prev_at").isNull() | (gap > gap_seconds))
    return seg.groupBy("vehicle_id", F.col("segment_start").alias("session_start")).agg(
        F.max("updated_at").alias("session_end"), F.count(F.lit(1)).alias("positions")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge session intervals of each vehicle that overlap or lie within the gap."""
    w = Window.partitionBy("vehicle_id").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts_new = prev_end.isNull() | (
        (F.unix_micros("session_start") - F.unix_micros(prev_end)) / F.lit(1_000_000.0) > gap_seconds
    )
    flagged = sessions.withColumn("_new", starts_new.cast("int"))
    grouped = flagged.withColumn(
        "_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return grouped.groupBy("vehicle_id", "_grp").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("positions").cast("bigint").alias("positions"),
    ).drop("_grp")


def stream_vehicle_sessions(spark: SparkSession, events: DataFrame, state_root: str,
                            gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per vehicle, split after more than ``gap_seconds`` without a position."""
    table = SnapshotTable(spark, f"{state_root}/sessions")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(_batch_sessions(batch, gap_seconds), batch_id, lambda s: merge_sessions(s, gap_seconds))

    _run(stream_positions(events), sink, f"{state_root}/_checkpoint")
    out = table.read()
    if out is None:
        return spark.createDataFrame(
            [], "vehicle_id string, session_start timestamp, session_end timestamp, positions bigint"
        )
    return out.select("vehicle_id", "session_start", "session_end", "positions")


# Latest positions ----------------------------------------------------------

def stream_latest_position(spark: SparkSession, events: DataFrame, state_root: str) -> DataFrame:
    """A latest-position table per vehicle, upserted from each micro-batch."""
    table = SnapshotTable(spark, f"{state_root}/latest_position")

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, latest_position)

    _run(stream_positions(events), sink, f"{state_root}/_checkpoint")
    out = table.read()
    if out is None:
        return spark.createDataFrame(
            [], "vehicle_id string, organization_id string, updated_at timestamp, lat double, lng double"
        )
    return out.select("vehicle_id", "organization_id", "updated_at", "lat", "lng")
