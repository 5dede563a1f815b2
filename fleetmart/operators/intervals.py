"""Time within intervals: how long things lasted inside operating periods.

Intervals are cut at UTC midnights, so they meet on ``(vehicle, day)`` and the
overlaps of their pieces add up to the overlap of the whole. Lengths are whole
microseconds until the last step, so sums and differences are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000.0


def day_pieces(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """One row per interval and UTC day it touches, with ``day`` and the piece's ``t0`` and ``t1`` in microseconds."""
    days = F.explode(F.sequence(F.to_date(start), F.to_date(end), F.expr("INTERVAL 1 DAY")))
    rest = [c for c in intervals.columns if c not in (start, end)]
    cut = intervals.where(F.col(start) <= F.col(end)).select("*", days.alias("day"))
    midnight = lambda day: F.unix_micros(day.cast("timestamp"))
    return cut.select(
        *rest,
        "day",
        F.greatest(F.unix_micros(start), midnight(F.col("day"))).alias("t0"),
        F.least(F.unix_micros(end), midnight(F.date_add("day", 1))).alias("t1"),
    )


def common_piece(a: str, b: str) -> tuple[Column, Column]:
    """Start and end of what two pieces have in common; the end is not later when they have nothing."""
    return F.greatest(f"{a}.t0", f"{b}.t0"), F.least(f"{a}.t1", f"{b}.t1")


def period_idle_time(visits: DataFrame, stops: DataFrame, trips: DataFrame) -> DataFrame:
    """Minutes each vehicle stood and drove inside each period it was seen in.

    ``visits``: period_id, vehicle_id, period_start, period_finish, one row per
    pair. ``stops`` and ``trips`` are those of ``vehicle_stops`` and
    ``vehicle_trips``. Driving is trip time that no stop covers: a vehicle's stops
    do not overlap each other, nor do its trips, so the time common to a stop and
    a trip is taken off the trip's.
    """
    standing = day_pieces(stops.select("vehicle_id", "stop_start", "stop_end"), "stop_start", "stop_end")
    moving = day_pieces(trips.select("vehicle_id", "trip_start", "trip_end"), "trip_start", "trip_end")
    start, end = common_piece("s", "m")
    both = standing.alias("s").join(moving.alias("m"), ["vehicle_id", "day"]).select("vehicle_id", "day", start.alias("t0"), end.alias("t1"))
    weigh = lambda df, idle, driving: df.where("t0 < t1").select("*", F.lit(idle).alias("idle"), F.lit(driving).alias("driving"))
    spans = weigh(standing, 1, 0).unionByName(weigh(moving, 0, 1)).unionByName(weigh(both, 0, -1))

    start, end = common_piece("v", "w")
    inside = day_pieces(visits, "period_start", "period_finish").alias("v").join(spans.alias("w"), ["vehicle_id", "day"]).where(start < end)
    minutes = lambda c: (F.sum((end - start) * F.col(c)) / F.lit(MICROS_PER_MINUTE)).alias(f"{c}_minutes")
    totals = inside.groupBy("period_id", "vehicle_id").agg(minutes("idle"), minutes("driving"))
    return visits.join(totals, ["period_id", "vehicle_id"], "left").select(
        "period_id", "vehicle_id", *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("idle_minutes", "driving_minutes")]
    )
