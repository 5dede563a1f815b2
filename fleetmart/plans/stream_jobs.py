"""Streaming jobs over the landed event rows of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import run_folder, table_path
from ..sources.tables import is_folder
from ..streaming import positions


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream of ``fleet_events``, stored as one file or as a folder of files."""
    path = table_path(data_dir, "fleet_events")
    if is_folder(spark, path):
        return positions.event_stream(spark, path, glob="*")
    return positions.event_stream(spark, data_dir, glob="fleet_events.parquet")


def stream_positions_per_window(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Streaming counts of positions and vehicles per organization in ten-minute windows."""
    state_root = state_root or run_folder(spark, "stream-windows")
    return positions.stream_positions_per_window(spark, _events(spark, data_dir), state_root)


def stream_vehicle_sessions(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """Streaming activity sessions per vehicle, closed after ten minutes without a position."""
    state_root = state_root or run_folder(spark, "stream-sessions")
    return positions.stream_vehicle_sessions(spark, _events(spark, data_dir), state_root)


def stream_latest_position(spark: SparkSession, data_dir: str, state_root: str | None = None) -> DataFrame:
    """A latest-position table per vehicle kept current from the event stream."""
    state_root = state_root or run_folder(spark, "stream-latest")
    return positions.stream_latest_position(spark, _events(spark, data_dir), state_root)
