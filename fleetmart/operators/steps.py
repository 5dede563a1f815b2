"""Consecutive positions of a track, without putting a whole track in one task.

Distances, speeds, trips and jumps all need each position next to the one
before it in its track (a vehicle, a vehicle-day, a vehicle in a period). A
window partitioned by the track alone sends a whole track to one task, and
one flooding tracker can hold a tenth of all rows.

Here the window is partitioned by track *and* a time bucket (an hour by
default), so no task holds more than one bucket of one track. The first
position of each bucket takes its predecessor from a per-bucket summary: the
last position of every non-empty bucket, one row per (track, bucket),
ordered by bucket. The summary is small next to the positions, and the
stitched result is exactly the result of one window over the whole track.

The same two-level scheme assigns segments (trips, sessions): a running
maximum of segment starts within each bucket, carried across buckets from
the summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km

DEFAULT_BUCKET_SECONDS = 3600
ORDER = ("updated_at", "lat", "lng")
PREVIOUS = ("prev_at", "prev_lat", "prev_lng")


def _order(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """(updated_at, lat, lng), then every other column as a tie-breaker.

    Only exact repeats are then left unordered, and those are
    interchangeable, so separate windows over the same rows agree.
    """
    rest = [c for c in df.columns if c not in keys and c not in ORDER and not c.startswith("_")]
    return [*ORDER, *rest]


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Left join on ``cols`` with NULL equal to NULL (a NULL key is a track too).

    Null-safe keys also keep Spark from inferring not-NULL filters into the
    right side, so both sides keep the same plan below the shared shuffle.
    """
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in cols])


def _bucket(ts: str, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def _spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each bucket of a track together, over all of the session's shuffle partitions.

    With the number given, Spark doesn't merge partitions that are small when
    compressed. Each is sorted whole, so a task's memory would grow with merged ones.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys, "_bucket")


def with_previous(
    positions: DataFrame,
    keys: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``prev_at``, ``prev_lat``, ``prev_lng``: the previous position.

    Positions need non-NULL ``updated_at``, ``lat`` and ``lng``. Order within
    a track is ``(updated_at, lat, lng)``; rows equal in all three are
    interchangeable. The first position of a track gets NULLs.
    """
    keys = list(keys)
    point = F.struct(*[F.col(c) for c in ORDER])
    # Rows that lie together by vehicle already would otherwise stay so, a
    # flooding vehicle's whole track in one task. Every branch below shares
    # this one shuffle (reused at run time).
    df = _spread(positions.withColumn("_bucket", _bucket("updated_at", bucket_seconds)), keys)
    df = df.withColumn("_point", point)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*_order(positions, keys))
    df = df.withColumn("_prev", F.lag("_point").over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(w).isNull()
    )
    # The last row of each bucket, taken from the same window: no second
    # aggregation over the positions.
    last = df.where(F.col("_is_last")).select(*keys, "_bucket", F.col("_point").alias("_last"))
    carry = last.select(
        *keys,
        "_bucket",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_carry"),
    )
    df = df.drop("_is_last", "_point")
    firsts = _join_null_safe(df.where(F.col("_prev").isNull()).drop("_prev"), carry, [*keys, "_bucket"])
    firsts = firsts.withColumnRenamed("_carry", "_prev")
    # New names for the columns of a union's first part: else Spark keeps renamed
    # input columns in that part alone, and reads and shuffles the input twice.
    rest = df.where(F.col("_prev").isNotNull()).select(*[F.col(c).alias(c) for c in df.columns])
    out = rest.unionByName(firsts)
    return out.select(
        *[c for c in out.columns if c not in ("_prev",)],
        F.col("_prev.updated_at").alias("prev_at"),
        F.col("_prev.lat").alias("prev_lat"),
        F.col("_prev.lng").alias("prev_lng"),
    )


def step_km() -> Column:
    """Distance from the previous position; NULL for a track's first."""
    return haversine_km(F.col("prev_lat"), F.col("prev_lng"), F.col("lat"), F.col("lng"))


def step_seconds() -> Column:
    """Seconds since the previous position; NULL for a track's first."""
    return (F.unix_micros("updated_at") - F.unix_micros("prev_at")) / F.lit(1_000_000.0)


def track_distance(
    positions: DataFrame,
    keys: Sequence[str],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per track: ``positions`` (rows) and ``km`` summed over consecutive steps.

    Equal neighbours add 0 km and a lone position gives 0. Previous positions
    that ``positions`` has already are taken as they are.
    """
    steps = positions if set(PREVIOUS) <= set(positions.columns) else with_previous(positions, keys, bucket_seconds)
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("positions"),
        F.coalesce(F.sum(step_km()), F.lit(0.0)).alias("km"),
    )


def assign_segments(
    steps: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``segment_start``: the time of the latest segment start at or before each row.

    ``steps`` comes from ``with_previous``; ``is_start`` marks rows that open
    a segment and must hold for every track's first row. A segment start
    time is strictly later than its predecessor, so rows of one instant
    share a segment and the segment is named by its start time.
    """
    keys = list(keys)
    df = steps.withColumn("_bucket", _bucket("updated_at", bucket_seconds)).withColumn(
        "_start_at", F.when(is_start, F.col("updated_at"))
    )
    # A range frame includes the current row's peers (rows equal in the
    # whole order), so exact repeats of a segment's first row see its start
    # whichever of them the ordering puts first.
    df = _spread(df, keys)
    order = _order(steps.drop("prev_at", "prev_lat", "prev_lng"), keys)
    w = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy(*order)
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("_local", F.max("_start_at").over(w)).withColumn(
        "_is_last", F.lead(F.lit(1)).over(Window.partitionBy(*keys, "_bucket").orderBy(*order)).isNull()
    )
    # At a bucket's last row the running maximum is the bucket's last start.
    starts = df.where(F.col("_is_last")).select(*keys, "_bucket", F.col("_local").alias("_last_start"))
    df = df.drop("_is_last")
    carry = starts.select(
        *keys,
        "_bucket",
        F.max("_last_start")
        .over(
            Window.partitionBy(*keys)
            .orderBy("_bucket")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_carry"),
    )
    pending = _join_null_safe(df.where(F.col("_local").isNull()), carry, [*keys, "_bucket"])
    pending = pending.withColumn("segment_start", F.col("_carry")).drop("_carry")
    done = df.where(F.col("_local").isNotNull()).withColumn("segment_start", F.col("_local"))
    return done.unionByName(pending).drop("_bucket", "_start_at", "_local")
