"""Per-vehicle track analytics: trips, speeds, GPS jumps, latest positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .steps import assign_segments, step_km, step_seconds, with_previous


def gps_jump_outliers(positions: DataFrame, max_kmh: float = 200.0) -> DataFrame:
    """Consecutive positions of a vehicle implying more than ``max_kmh``.

    A pair qualifies when it moves (km > 0) and either takes no time or its
    speed exceeds ``max_kmh``; ``kmh`` is NULL for zero time.
    """
    steps = with_previous(positions, ["vehicle_id"]).where(F.col("prev_at").isNotNull())
    steps = steps.withColumn("km", step_km()).withColumn("_hours", step_seconds() / 3600.0)
    kmh = F.when(F.col("_hours") > 0, F.col("km") / F.col("_hours"))
    return steps.where(
        (F.col("km") > 0) & ((F.col("_hours") == 0) | (kmh > F.lit(max_kmh)))
    ).select(
        "vehicle_id",
        F.col("prev_at").alias("from_at"),
        F.col("updated_at").alias("to_at"),
        F.col("prev_lat").alias("from_lat"),
        F.col("prev_lng").alias("from_lng"),
        F.col("lat").alias("to_lat"),
        F.col("lng").alias("to_lng"),
        "km",
        kmh.alias("kmh"),
    )


def vehicle_speed_stats(positions: DataFrame) -> DataFrame:
    """Per (vehicle, UTC day): positions, km, seconds driven, average and top speed."""
    pos = positions.withColumn("day", F.to_date("updated_at"))
    steps = with_previous(pos, ["vehicle_id", "day"])
    km = step_km()
    secs = step_seconds()
    speed = F.when(secs > 0, km / (secs / 3600.0))
    agg = steps.groupBy("vehicle_id", "day").agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(km), F.lit(0.0)).alias("km"),
        F.coalesce(F.sum(secs), F.lit(0.0)).alias("seconds"),
        F.max(speed).alias("max_kmh"),
    )
    avg = F.when(F.col("seconds") > 0, F.col("km") / (F.col("seconds") / 3600.0))
    return agg.select("vehicle_id", "day", "positions", "km", "seconds", avg.alias("avg_kmh"), "max_kmh")


def vehicle_trips(positions: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """Split each vehicle's positions into trips at silences longer than ``gap_seconds``.

    A silence of exactly ``gap_seconds`` stays in the trip. Per trip: first
    and last time, positions and km within the trip.
    """
    trips = _trips(positions, ["vehicle_id"], gap_seconds)
    return trips.select("vehicle_id", "trip_start", "trip_end", "positions", "km")


def _trips(positions: DataFrame, keys: list[str], gap_seconds: float, *more: Column) -> DataFrame:
    """One row per trip of each track; ``more`` are further aggregates over a trip's positions."""
    steps = with_previous(positions, keys)
    is_start = F.col("prev_at").isNull() | (step_seconds() > F.lit(gap_seconds))
    steps = steps.withColumn("_is_start", is_start).withColumn("_km", step_km())
    seg = assign_segments(steps, keys, F.col("_is_start"))
    return seg.groupBy(*keys, F.col("segment_start").alias("trip_start")).agg(
        F.max("updated_at").alias("trip_end"),
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(F.when(~F.col("_is_start"), F.col("_km"))), F.lit(0.0)).alias("km"),
        *more,
    )


def trip_flows(positions: DataFrame, gap_seconds: float = 600.0, cells_per_degree: int = 100) -> DataFrame:
    """Trips between each pair of start and end grid cells, per organization.

    A vehicle's trips are formed within each organization it reports for.
    """
    point = F.struct("updated_at", "lat", "lng")
    trips = _trips(positions, ["organization_id", "vehicle_id"], gap_seconds, F.min(point).alias("first"), F.max(point).alias("last"))
    cell = lambda c: F.floor(F.col(c) * F.lit(float(cells_per_degree))).cast("bigint")
    minutes = (F.unix_micros("trip_end") - F.unix_micros("trip_start")) / F.lit(60_000_000.0)
    return trips.groupBy(
        "organization_id",
        cell("first.lat").alias("from_cell_lat"),
        cell("first.lng").alias("from_cell_lng"),
        cell("last.lat").alias("to_cell_lat"),
        cell("last.lng").alias("to_cell_lng"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.avg("km").alias("mean_km"),
        F.avg(minutes).alias("mean_minutes"),
    )


def peak_vehicles_on_road(positions: DataFrame, gap_seconds: float = 600.0) -> DataFrame:
    """The most vehicles on the road at one instant, per organization and UTC day, and the first such instant.

    Trips of one vehicle never overlap, so the running count of trip starts
    less earlier trip ends is the number of vehicles. The window orders trip
    bounds, not positions, and holds one organization's day.
    """
    trips = _trips(positions, ["organization_id", "vehicle_id"], gap_seconds)
    days = trips.withColumn("day", F.explode(F.sequence(F.to_date("trip_start"), F.to_date("trip_end"))))
    bounds = F.array(
        F.struct(F.greatest("trip_start", F.col("day").cast("timestamp")).alias("at"), F.lit(0).alias("is_end"), F.lit(1).alias("change")),
        F.struct(F.col("trip_end").alias("at"), F.lit(1).alias("is_end"), F.lit(-1).alias("change")),
    )
    changes = days.select("organization_id", "day", F.inline(bounds))
    so_far = Window.partitionBy("organization_id", "day").orderBy("at", "is_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = changes.withColumn("vehicles", F.sum("change").over(so_far))
    peak = F.max(F.struct("vehicles", (-F.unix_micros("at")).alias("before"))).alias("peak")
    return counts.groupBy("organization_id", "day").agg(peak).select(
        "organization_id", "day", F.col("peak.vehicles").alias("peak_vehicles"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
    )


def latest_position(positions: DataFrame) -> DataFrame:
    """Greatest position per vehicle by (updated_at, lat, lng, organization_id), NULL smallest.

    The newest time per vehicle comes from a hash aggregation; positions
    meet it on ``(vehicle_id, updated_at)``, a key that spreads even a
    flooding vehicle over many tasks; the few rows left at each vehicle's
    newest time are then ordered by the full key. The result does not
    depend on how rows were grouped into batches.
    """
    newest = positions.groupBy("vehicle_id").agg(F.max("updated_at").alias("updated_at"))
    at_newest = positions.join(newest, ["vehicle_id", "updated_at"], "inner")
    best = F.max(F.struct("lat", "lng", "organization_id"))
    return at_newest.groupBy("vehicle_id", "updated_at").agg(best.alias("_b")).select(
        "vehicle_id",
        F.col("_b.organization_id").alias("organization_id"),
        "updated_at",
        F.col("_b.lat").alias("lat"),
        F.col("_b.lng").alias("lng"),
    )
