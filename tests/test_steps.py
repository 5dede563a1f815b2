"""Bucketed consecutive-position operators against a brute-force walk of each track."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from fleetmart.functions.geo import EARTH_RADIUS_KM
from fleetmart.operators.steps import assign_segments, track_distance, with_previous
from fleetmart.operators.tracks import vehicle_trips
from pyspark.sql import functions as F

BASE = dt.datetime(2023, 3, 1, 22, 0, 0)


def _haversine(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dphi = math.radians(b[0] - a[0])
    dl = math.radians(b[1] - a[1])
    h = math.sin(dphi / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1.0, math.sqrt(h)))


def _positions(seed: int):
    """A flooding vehicle, a sparse one and a lone one; repeats and ties included."""
    rnd = random.Random(seed)
    rows = []
    t = BASE
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 5, 30, 90, 700, 3000]))
        rows.append(("hot", "org", t, round(52 + rnd.random(), 6), round(13 + rnd.random(), 6)))
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    t = BASE
    for _ in range(20):
        t += dt.timedelta(minutes=rnd.choice([1, 11, 120, 600]))
        rows.append(("cold", "org", t, 48.1, round(11 + rnd.random(), 6)))
        rows.append(("cold", "org", t, 48.0, 11.0))
    rows.append(("lone", None, BASE, 1.0, 2.0))
    return rows


def _tracks(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    for v in out.values():
        v.sort(key=lambda r: (r[2], r[3], r[4]))
    return out


@pytest.mark.parametrize("bucket_seconds", [60, 3600, 86400 * 30])
def test_track_distance_matches_brute_force(spark, bucket_seconds):
    rows = _positions(7)
    df = spark.createDataFrame(rows, "vehicle_id string, organization_id string, updated_at timestamp, lat double, lng double")
    got = {r.vehicle_id: (r.positions, r.km) for r in track_distance(df, ["vehicle_id"], bucket_seconds).collect()}
    for vid, track in _tracks(rows).items():
        km = sum(_haversine(a[3:], b[3:]) for a, b in zip(track, track[1:]))
        assert got[vid][0] == len(track)
        assert got[vid][1] == pytest.approx(km, rel=1e-9, abs=1e-9)


def test_previous_is_the_predecessor(spark):
    rows = _positions(11)
    df = spark.createDataFrame(rows, "vehicle_id string, organization_id string, updated_at timestamp, lat double, lng double")
    got = with_previous(df, ["vehicle_id"], bucket_seconds=120).collect()
    firsts = [r for r in got if r.prev_at is None]
    assert sorted(r.vehicle_id for r in firsts) == ["cold", "hot", "lone"]
    for vid, track in _tracks(rows).items():
        expected = sorted(((a[2], a[3], a[4]), (b[2], b[3], b[4])) for a, b in zip(track, track[1:]))
        actual = sorted(((r.prev_at, r.prev_lat, r.prev_lng), (r.updated_at, r.lat, r.lng))
                        for r in got if r.vehicle_id == vid and r.prev_at is not None)
        assert actual == expected


@pytest.mark.parametrize("bucket_seconds", [60, 3600])
def test_trips_match_brute_force(spark, bucket_seconds):
    rows = _positions(3)
    df = spark.createDataFrame(rows, "vehicle_id string, organization_id string, updated_at timestamp, lat double, lng double")
    steps = with_previous(df, ["vehicle_id"], bucket_seconds)
    gap = (F.unix_micros("updated_at") - F.unix_micros("prev_at")) / 1e6
    seg = assign_segments(steps, ["vehicle_id"], F.col("prev_at").isNull() | (gap > 600), bucket_seconds)
    got = sorted((r.vehicle_id, r.segment_start, r.n) for r in
                 seg.groupBy("vehicle_id", "segment_start").agg(F.count("*").alias("n")).collect())
    expected = []
    for vid, track in _tracks(rows).items():
        start, n = None, 0
        prev = None
        for r in track:
            if prev is None or (r[2] - prev[2]).total_seconds() > 600:
                if start is not None:
                    expected.append((vid, start, n))
                start, n = r[2], 0
            n += 1
            prev = r
        expected.append((vid, start, n))
    assert got == sorted(expected)
    trips = vehicle_trips(df).collect()
    assert len(trips) == len(expected)


def _stops_brute(rows, radius_m, min_seconds):
    out = []
    for vid, track in _tracks(rows).items():
        runs = []
        for r in track:
            if runs and _haversine(runs[-1][0][3:], r[3:]) * 1000.0 <= radius_m:
                runs[-1].append(r)
            else:
                runs.append([r])
        for run in runs:
            if (run[-1][2] - run[0][2]).total_seconds() >= min_seconds:
                out.append((vid, run[0][2], run[-1][2], run[0][3], run[0][4], len(run)))
    return sorted(out)


def _parked_positions(seed):
    """Vehicles that park across chunk edges, drift inside the radius and move on."""
    rnd = random.Random(seed)
    rows = []
    for vid in ("hot", "cold"):
        t = BASE
        lat, lng = 52.5, 13.4
        for _ in range(300):
            t += dt.timedelta(seconds=rnd.choice([0, 20, 60, 300, 1200]))
            if rnd.random() < 0.15:
                lat += rnd.choice([0.0002, 0.0004, 0.002, 0.02])
            rows.append((vid, "org", t, round(lat + rnd.uniform(-0.0001, 0.0001), 6), round(lng, 6)))
    return rows


@pytest.mark.parametrize("chunk_seconds", [60, 3600, None])
def test_stops_match_brute_force(spark, chunk_seconds):
    from fleetmart.operators.stops import vehicle_stops

    rows = _parked_positions(5)
    df = spark.createDataFrame(rows, "vehicle_id string, organization_id string, updated_at timestamp, lat double, lng double")
    got = sorted(tuple(r) for r in vehicle_stops(df, 50.0, 300.0, chunk_seconds).collect())
    assert got == _stops_brute(rows, 50.0, 300.0)
    assert len(got) > 3


def test_a_long_track_is_spread_over_tasks(spark):
    rows = spark.range(48 * 6).selectExpr("'v' AS vehicle_id", "timestamp_seconds(id * 600) AS updated_at", "0D AS lat", "id / 1000 AS lng")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        steps = with_previous(rows.repartition("vehicle_id"), ["vehicle_id"]).where("minute(updated_at) > 0")
        assert steps.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_sorted_partitions_are_not_merged(spark):
    day = [("v", dt.datetime(2024, 1, 1, h), float(h), 0.0) for h in range(24)]
    df = spark.createDataFrame(day, "vehicle_id string, updated_at timestamp, lat double, lng double")
    steps = with_previous(df, ["vehicle_id"])
    segments = assign_segments(steps, ["vehicle_id"], F.col("prev_at").isNull())
    for out, shuffles in ((steps, 1), (segments, 2)):
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert "RepartitionByExpression" in plan
        assert all(line.endswith(", 8") for line in plan.splitlines() if "RepartitionByExpression" in line)
        assert plan.count("RepartitionByExpression") >= shuffles


def test_renamed_input_is_read_once(spark, scratch):
    day = [("v", dt.datetime(2024, 1, 1, h), float(h), 0.0) for h in range(24)]
    spark.createDataFrame(day, "id string, updated_at timestamp, lat double, lng double").write.parquet(f"{scratch}/p")
    steps = with_previous(spark.read.parquet(f"{scratch}/p").withColumnRenamed("id", "vehicle_id"), ["vehicle_id"])
    assert len(steps.collect()) == 24
    final = steps._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1
