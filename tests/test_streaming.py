"""Streaming jobs: exact under any trigger split, late rows and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from support import sf_dir
from fleet_data import event
from fleetmart.operators.staging import stage_events, staged_positions
from fleetmart.operators.flatten import envelope_to_raw
from fleetmart.operators.tracks import latest_position
from fleetmart.plans import stream_jobs
from fleetmart.schemas import ENVELOPE
from fleetmart.streaming import positions as sp


def _split_events(spark, data_dir, folder, parts):
    """The events of ``data_dir`` as ``parts`` files, newest rows first (late data last)."""
    events = spark.read.parquet(os.path.join(data_dir, "fleet_events.parquet"))
    ranked = events.withColumn("_p", F.pmod(F.xxhash64(F.col("at"), F.col("data.id")), F.lit(parts)))
    for p in range(parts):
        ranked.where(F.col("_p") == p).drop("_p").coalesce(1).write.parquet(os.path.join(folder, f"part={p:03d}"))
    return folder


def _stream(spark, folder, per_trigger=1):
    return sp.event_stream(spark, folder, glob="*.parquet", max_files_per_trigger=per_trigger)


def _batch_positions(spark, data_dir):
    events = spark.read.parquet(os.path.join(data_dir, "fleet_events.parquet"))
    return staged_positions(stage_events(envelope_to_raw(events)))


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_latest_position_over_many_triggers(spark, scratch):
    data = sf_dir("sf0.001")
    src = _split_events(spark, data, os.path.join(scratch, "in"), 4)
    got = sp.stream_latest_position(spark, _stream(spark, src), os.path.join(scratch, "state"))
    cols = ["vehicle_id", "organization_id", "updated_at", "lat", "lng"]
    assert _sorted(got, cols) == _sorted(latest_position(_batch_positions(spark, data)), cols)


def test_window_counts_survive_restart(spark, scratch):
    data = sf_dir("sf0.001")
    src = os.path.join(scratch, "in")
    events = spark.read.parquet(os.path.join(data, "fleet_events.parquet"))
    events.where("data.id < '8'").coalesce(1).write.parquet(os.path.join(src, "a"))
    state = os.path.join(scratch, "state")
    sp.stream_positions_per_window(spark, _stream(spark, src), state)
    events.where("data.id >= '8' OR data.id IS NULL").coalesce(1).write.parquet(os.path.join(src, "b"))
    sp.stream_positions_per_window(spark, _stream(spark, src), state)
    got = sp.stream_positions_per_window(spark, _stream(spark, src), state)
    pos = _batch_positions(spark, data).where(F.col("organization_id").isNotNull())
    expected = pos.groupBy("organization_id", F.window("updated_at", "10 minutes").start.alias("window_start")).agg(
        F.count("*").alias("positions"), F.count_distinct("vehicle_id").alias("vehicles"))
    cols = ["organization_id", "window_start", "positions", "vehicles"]
    assert _sorted(got, cols) == _sorted(expected, cols)


def test_sessions_merge_across_triggers(spark, scratch):
    src = os.path.join(scratch, "in")
    at = ["2023-01-01T10:00:00Z", "2023-01-01T10:10:00Z", "2023-01-01T10:20:01Z", "2023-01-01T10:05:00Z",
          "2023-01-01T10:15:00Z", "2023-01-01T11:00:00Z"]
    files = [[0, 1], [2], [3, 4], [5]]
    for i, idx in enumerate(files):
        lines = [event("update", "vehicle", at[j], "o", "v", location=(1.0, float(j))) for j in idx]
        df = spark.createDataFrame([(x,) for x in lines], "line string").select(F.from_json("line", ENVELOPE).alias("e")).select("e.*")
        df.coalesce(1).write.parquet(os.path.join(src, f"f{i}"))
    got = sp.stream_vehicle_sessions(spark, _stream(spark, src), os.path.join(scratch, "state"))
    rows = sorted((str(r.session_start), str(r.session_end), r.positions) for r in got.collect())
    assert rows == [("2023-01-01 10:00:00", "2023-01-01 10:20:01", 5), ("2023-01-01 11:00:00", "2023-01-01 11:00:00", 1)]


def test_events_stored_as_a_folder_are_streamed(spark, scratch):
    events = spark.read.parquet(os.path.join(sf_dir("sf0.001"), "fleet_events.parquet"))
    events.repartition(3).write.parquet(os.path.join(scratch, "fleet_events.parquet"))
    cols = ["vehicle_id", "organization_id", "updated_at", "lat", "lng"]
    got = stream_jobs.stream_latest_position(spark, scratch)
    assert _sorted(got, cols) == _sorted(latest_position(_batch_positions(spark, scratch)), cols)
    positions = _batch_positions(spark, scratch)
    sessions = stream_jobs.stream_vehicle_sessions(spark, scratch)
    assert sessions.agg(F.sum("positions")).first()[0] == positions.count()
    windows = stream_jobs.stream_positions_per_window(spark, scratch)
    assert windows.agg(F.sum("positions")).first()[0] == positions.where("organization_id IS NOT NULL").count()
