"""Stops: runs of positions that stay within a radius of the run's first position.

A vehicle's positions, in ``(updated_at, lat, lng)`` order, form runs: a run
starts at the first position; each next position joins the run when it lies
within ``radius_m`` of the run's first position (its anchor), otherwise it
starts the next run. Runs lasting ``min_seconds`` or more are stops.

The rule is sequential, and a parked tracker can stay in one run for days,
so one task per vehicle would hold a whole history. Instead each vehicle's
track is cut into time chunks (sized per vehicle to hold a bounded number
of positions) and each chunk is
processed on its own in one sequential pass over a partition sorted by
vehicle, chunk and time (``mapInPandas``):

1. every chunk is first run from a fresh start;
2. a chunk's true start depends only on the run still open at the end of
   the previous chunk: if that run's anchor is within the radius of the
   chunk's first position, the chunk's prefix continues it; otherwise the
   chunk starts fresh, exactly as computed;
3. chunks whose incoming anchor changes their result are recomputed with
   it, and their own outgoing anchor may change the next chunk; passes
   repeat until no chunk changes (each pass settles at least the next
   chunk of every chain, and usually one or two passes settle all);
4. segments are stitched into runs across chunks with the same carried
   maximum used for trips, and runs are aggregated with partial
   aggregation.

No task holds more than one chunk of one vehicle; only the per-chunk
summary rows (one per chunk) are ordered per vehicle.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ..functions.geo import EARTH_RADIUS_KM
from ..session import cut_lineage, ship_package

SEGMENTS = StructType(
    [
        StructField("vehicle_id", StringType()),
        StructField("_chunk", LongType()),
        StructField("seg_start", TimestampType()),
        StructField("seg_end", TimestampType()),
        StructField("positions", LongType()),
        StructField("anchor_lat", DoubleType()),
        StructField("anchor_lng", DoubleType()),
        StructField("continues", BooleanType()),
        StructField("is_last", BooleanType()),
        StructField("first_lat", DoubleType()),
        StructField("first_lng", DoubleType()),
        StructField("in_lat", DoubleType()),
        StructField("in_lng", DoubleType()),
    ]
)


def _meters(lat1: float, lng1: float, lat2: float, lng2: float) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lng2 - lng1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * 1000.0 * math.asin(min(1.0, math.sqrt(h)))


def segment_partition(batches, radius_m: float):
    """Runs of every chunk in one partition, rows sorted by (vehicle, chunk, time, lat, lng).

    A chunk may continue the run open before it (``in_lat``/``in_lng``): its
    prefix within the radius of that anchor is a continuation segment. One
    sequential pass; chunks may span Arrow batches.
    """
    cols = list(SEGMENTS.fieldNames())
    key = None
    seg = None
    first = None
    inc = (None, None)
    pending: list[list] = []

    def close(last: bool):
        if seg is not None:
            pending.append([key[0], key[1], seg[0], seg[1], seg[2], seg[3], seg[4], seg[5], last,
                            first[0], first[1], inc[0], inc[1]])

    for pdf in batches:
        vids = pdf["vehicle_id"].tolist()
        chunks = pdf["_chunk"].tolist()
        ts = pdf["updated_at"].tolist()
        lats = pdf["lat"].tolist()
        lngs = pdf["lng"].tolist()
        in_lats = pdf["in_lat"].tolist()
        in_lngs = pdf["in_lng"].tolist()
        for vid, ch, t, la, ln, ila, iln in zip(vids, chunks, ts, lats, lngs, in_lats, in_lngs):
            if (vid, ch) != key:
                close(True)
                key, first = (vid, ch), (la, ln)
                has_in = ila is not None and not (isinstance(ila, float) and math.isnan(ila))
                inc = (ila, iln) if has_in else (None, None)
                if has_in and _meters(ila, iln, la, ln) <= radius_m:
                    seg = [t, t, 1, ila, iln, True]
                else:
                    seg = [t, t, 1, la, ln, False]
                continue
            if _meters(seg[3], seg[4], la, ln) <= radius_m:
                seg[1] = t
                seg[2] += 1
            else:
                close(False)
                seg = [t, t, 1, la, ln, False]
        if pending:
            yield pd.DataFrame(pending, columns=cols)
            pending = []
    close(True)
    if pending:
        yield pd.DataFrame(pending, columns=cols)


def _dist_col(lat1, lng1, lat2, lng2):
    from ..functions.geo import haversine_km

    return haversine_km(lat1, lng1, lat2, lng2) * F.lit(1000.0)


# Chunk sizing: aim at this many positions per chunk, between a minute and
# 32 days, in powers of two seconds.
CHUNK_TARGET_ROWS = 50_000
CHUNK_MIN_SECONDS = 60
CHUNK_MAX_SECONDS = 32 * 86_400


def chunk_lengths(positions: DataFrame, target_rows: int = CHUNK_TARGET_ROWS) -> DataFrame:
    """Per vehicle, a chunk length in seconds holding about ``target_rows`` positions.

    A flooding tracker gets short chunks (bounded work per task); a quiet
    vehicle gets long ones, so few chunks and few chains of parked chunks.
    """
    stats = positions.groupBy("vehicle_id").agg(
        F.count(F.lit(1)).alias("_n"),
        ((F.unix_micros(F.max("updated_at")) - F.unix_micros(F.min("updated_at"))) / 1e6).alias("_span"),
    )
    rate = F.col("_n") / F.greatest(F.col("_span"), F.lit(3600.0))
    exponent = F.floor(F.log2(F.lit(float(target_rows)) / rate))
    seconds = F.pow(F.lit(2.0), exponent)
    clamped = F.least(F.greatest(seconds, F.lit(float(CHUNK_MIN_SECONDS))), F.lit(float(CHUNK_MAX_SECONDS)))
    return stats.select("vehicle_id", clamped.cast("bigint").alias("_chunk_seconds"))


def vehicle_stops(positions: DataFrame, radius_m: float = 50.0, min_seconds: float = 300.0,
                  chunk_seconds: int | None = None) -> DataFrame:
    """Stops per vehicle: vehicle_id, stop_start, stop_end, lat, lng (anchor), positions.

    ``chunk_seconds`` fixes the chunk length; by default each vehicle gets
    its own (``chunk_lengths``).
    """
    ship_package(positions.sparkSession)
    pos = positions.select("vehicle_id", "updated_at", "lat", "lng")
    if chunk_seconds is None:
        pos = pos.join(cut_lineage(chunk_lengths(pos)), "vehicle_id", "inner")
    else:
        pos = pos.withColumn("_chunk_seconds", F.lit(int(chunk_seconds)).cast("bigint"))
    pos = pos.withColumn(
        "_chunk", F.floor(F.unix_micros("updated_at") / (F.col("_chunk_seconds") * 1_000_000)).cast("bigint")
    ).drop("_chunk_seconds")

    def run(anchors: DataFrame | None) -> DataFrame:
        if anchors is None:
            rows = pos.withColumn("in_lat", F.lit(None).cast("double")).withColumn("in_lng", F.lit(None).cast("double"))
        else:
            rows = pos.join(anchors, ["vehicle_id", "_chunk"], "inner")
        ordered = rows.repartition("vehicle_id", "_chunk").sortWithinPartitions(
            "vehicle_id", "_chunk", "updated_at", "lat", "lng"
        )
        out = ordered.mapInPandas(lambda it: segment_partition(it, radius_m), SEGMENTS)
        # "No incoming anchor" travels as NaN through pandas; keep it NULL.
        return out.withColumn("in_lat", F.when(~F.isnan("in_lat"), F.col("in_lat"))).withColumn(
            "in_lng", F.when(~F.isnan("in_lng"), F.col("in_lng"))
        )

    segments = cut_lineage(run(None))
    while True:
        lasts = segments.where("is_last").select(
            "vehicle_id", "_chunk", "anchor_lat", "anchor_lng", "first_lat", "first_lng", "in_lat", "in_lng"
        )
        w = Window.partitionBy("vehicle_id").orderBy("_chunk")
        need = lasts.select(
            "vehicle_id", "_chunk", "first_lat", "first_lng", "in_lat", "in_lng",
            F.lag("anchor_lat").over(w).alias("want_lat"), F.lag("anchor_lng").over(w).alias("want_lng"),
        )
        absorbs = F.col("want_lat").isNotNull() & (
            _dist_col(F.col("want_lat"), F.col("want_lng"), F.col("first_lat"), F.col("first_lng")) <= radius_m
        )
        eff_lat = F.when(absorbs, F.col("want_lat"))
        eff_lng = F.when(absorbs, F.col("want_lng"))
        changed = need.where(
            ~(eff_lat.eqNullSafe(F.col("in_lat")) & eff_lng.eqNullSafe(F.col("in_lng")))
        ).select("vehicle_id", "_chunk", eff_lat.alias("in_lat"), eff_lng.alias("in_lng"))
        changed = cut_lineage(changed)
        if changed.isEmpty():
            break
        redo = run(changed)
        kept = segments.join(changed.select("vehicle_id", "_chunk"), ["vehicle_id", "_chunk"], "left_anti")
        segments = cut_lineage(kept.unionByName(redo))

    # A run is named by its first position: runs may start at the same
    # instant, never at the same instant and place.
    run_key = F.struct(F.col("seg_start").alias("t"), F.col("anchor_lat").alias("lat"), F.col("anchor_lng").alias("lng"))
    seg = segments.withColumn("_own", F.when(~F.col("continues"), run_key))
    chunk_last = seg.groupBy("vehicle_id", "_chunk").agg(F.max("_own").alias("_last"))
    carry = chunk_last.select(
        "vehicle_id", "_chunk",
        F.max("_last").over(Window.partitionBy("vehicle_id").orderBy("_chunk")
                            .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
    )
    seg = seg.join(carry, ["vehicle_id", "_chunk"], "left")
    seg = seg.withColumn("_run", F.coalesce(F.col("_own"), F.col("_carry")))
    runs = seg.groupBy("vehicle_id", "_run").agg(
        F.max("seg_end").alias("stop_end"),
        F.sum("positions").alias("positions"),
    )
    duration = (F.unix_micros("stop_end") - F.unix_micros("_run.t")) / F.lit(1_000_000.0)
    return runs.where(duration >= min_seconds).select(
        "vehicle_id",
        F.col("_run.t").alias("stop_start"),
        "stop_end",
        F.col("_run.lat").alias("lat"),
        F.col("_run.lng").alias("lng"),
        F.col("positions").cast("bigint").alias("positions"),
    )
