"""Fleet activity jobs over staged positions: distances, activity, tracks, registrations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import activity, distance, stops, tracks
from ..operators.dimensions import CALENDAR_END, CALENDAR_START
from ..operators.staging import staged_positions
from ..session import run_folder
from .model import Warehouse


def _positions(spark: SparkSession, data_dir: str, require_organization: bool = False) -> DataFrame:
    return staged_positions(Warehouse.from_events(spark, data_dir).staged, require_organization)


def vehicle_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres each vehicle travels per UTC day."""
    return distance.vehicle_daily_distance(_positions(spark, data_dir))


def organization_daily_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet kilometres, positions and active vehicles per organization per UTC day."""
    days = distance.organization_vehicle_days(_positions(spark, data_dir, True))
    return distance.organization_daily_distance(days)


def fleet_distance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet km rolled up from organization-day to month, organization and total."""
    return distance.fleet_distance_rollup(organization_daily_distance(spark, data_dir))


def top_vehicles_by_distance(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with the most km per organization and month."""
    days = distance.organization_vehicle_days(_positions(spark, data_dir, True))
    return distance.top_vehicles_by_distance(days, k)


def hourly_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active vehicles and positions per organization per UTC hour."""
    return activity.hourly_active_vehicles(_positions(spark, data_dir, True))


def approx_daily_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active vehicles per organization per day, with exact position counts."""
    return activity.approx_daily_active_vehicles(_positions(spark, data_dir, True))


def position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions and vehicles per 0.01-degree grid cell per organization."""
    return activity.position_heatmap(_positions(spark, data_dir, True))


def gps_jump_outliers(spark: SparkSession, data_dir: str, max_kmh: float = 200.0) -> DataFrame:
    """Consecutive positions of a vehicle implying more than ``max_kmh``."""
    return tracks.gps_jump_outliers(_positions(spark, data_dir), max_kmh)


def vehicle_speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and UTC day: distance, time between positions, average and top speed."""
    return tracks.vehicle_speed_stats(_positions(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str, gap_seconds: float = 600.0) -> DataFrame:
    """Trips: each vehicle's positions split at silences longer than ``gap_seconds``."""
    return tracks.vehicle_trips(_positions(spark, data_dir), gap_seconds)


def trip_flows(spark: SparkSession, data_dir: str, gap_seconds: float = 600.0) -> DataFrame:
    """Where trips lead: trips between each pair of start and end areas per organization."""
    return tracks.trip_flows(_positions(spark, data_dir, True), gap_seconds)


def peak_vehicles_on_road(spark: SparkSession, data_dir: str, gap_seconds: float = 600.0) -> DataFrame:
    """The most vehicles on the road at one time, per organization and UTC day."""
    return tracks.peak_vehicles_on_road(_positions(spark, data_dir, True), gap_seconds)


def vehicle_latest_position(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Last known position per vehicle, upserted into a table keyed by vehicle."""
    from ..sources.snapshots import SnapshotTable

    dest = dest or run_folder(spark, "latest-position")
    table = SnapshotTable(spark, f"{dest}/vehicle_latest_position")
    table.upsert(_positions(spark, data_dir), version=table.next_version(), merge=tracks.latest_position)
    return table.read()


def vehicle_registration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current registration state of each vehicle from its latest register or deregister."""
    return activity.registration_status(Warehouse.from_events(spark, data_dir).staged)


def vehicle_registration_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service spells per vehicle from registration to deregistration, with their positions."""
    staged = Warehouse.from_events(spark, data_dir).staged
    return activity.registration_spells(staged, staged_positions(staged))


def vehicle_stops(spark: SparkSession, data_dir: str, radius_m: float = 50.0, min_seconds: float = 300.0) -> DataFrame:
    """Where vehicles stood still: runs within ``radius_m`` of their first position lasting ``min_seconds``."""
    return stops.vehicle_stops(_positions(spark, data_dir), radius_m, min_seconds)


def fleet_utilization(spark: SparkSession, data_dir: str, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Vehicle-hours with positions against registered vehicles, per organization and calendar day."""
    first, stop = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    registered = activity.registered_per_day(Warehouse.from_events(spark, data_dir).staged, first, stop)
    return activity.fleet_utilization(hourly_active_vehicles(spark, data_dir), registered, first, stop)
