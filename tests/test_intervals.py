"""Idle and driving time, period versions and service gaps against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleet_data import event, write_events
from support import sf_dir
from fleetmart.operators.intervals import period_idle_time
from fleetmart.plans import fleet_jobs, period_jobs

T0 = dt.datetime(2023, 5, 1)


def _minutes(spans):
    return sum((b - a).total_seconds() for a, b in spans) / 60


def _cut(spans, start, end):
    return [(max(a, start), min(b, end)) for a, b in spans if max(a, start) < min(b, end)]


def plain_idle_time(visits, stops, trips):
    out = {}
    for period, vehicle, start, end in visits:
        standing = _cut([s[1:] for s in stops if s[0] == vehicle], start, end)
        moving = _cut([t[1:] for t in trips if t[0] == vehicle], start, end)
        both = [piece for s in standing for piece in _cut(moving, *s)]
        out[period, vehicle] = (_minutes(standing), _minutes(moving) - _minutes(both))
    return out


def _check(got, expected, lengths):
    assert {(r.period_id, r.vehicle_id) for r in got} == set(expected) and len(got) == len(expected)
    for r in got:
        assert (r.idle_minutes, r.driving_minutes) == pytest.approx(expected[r.period_id, r.vehicle_id], abs=1e-6)
        assert r.driving_minutes >= 0 and r.idle_minutes + r.driving_minutes <= lengths[r.period_id] + 1e-6


def test_random_timelines(spark):
    rng = random.Random(4)

    def timeline(vehicle, longest):
        at, spans = T0, []
        for _ in range(25):
            at += dt.timedelta(seconds=rng.choice([0, rng.randrange(90_000)]))
            end = at + dt.timedelta(seconds=rng.choice([0, rng.randrange(longest)]), microseconds=rng.randrange(10**6))
            spans.append((vehicle, at, end))
            at = end
        return spans

    stops = [s for v in "abc" for s in timeline(v, 150_000)]
    trips = [s for v in "abd" for s in timeline(v, 60_000)]
    periods = []
    for i in range(40):
        start = T0 + dt.timedelta(seconds=rng.randrange(2_000_000))
        periods.append((f"p{i}", start, start + dt.timedelta(seconds=rng.choice([0, 600, rng.randrange(900_000)]))))
    visits = [(p, v, a, b) for p, a, b in periods for v in "abcde"]
    frame = lambda rows, names: spark.createDataFrame(rows, names)
    got = period_idle_time(
        frame(visits, "period_id string, vehicle_id string, period_start timestamp, period_finish timestamp"),
        frame(stops, "vehicle_id string, stop_start timestamp, stop_end timestamp"),
        frame(trips, "vehicle_id string, trip_start timestamp, trip_end timestamp"),
    ).collect()
    _check(got, plain_idle_time(visits, stops, trips), {p: _minutes([(a, b)]) for p, a, b in periods})


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_idle_time_of_the_fleet(spark, folder):
    data = sf_dir(folder)
    bounds = {r.period_id: (r.period_start, r.period_finish) for r in period_jobs.operating_periods(spark, data).collect()}
    visits = [(r.period_id, r.vehicle_id, *bounds[r.period_id]) for r in period_jobs.vehicle_distance(spark, data).collect()]
    stops = [(r.vehicle_id, r.stop_start, r.stop_end) for r in fleet_jobs.vehicle_stops(spark, data).collect()]
    trips = [(r.vehicle_id, r.trip_start, r.trip_end) for r in fleet_jobs.vehicle_trips(spark, data).collect()]
    got = period_jobs.period_idle_time(spark, data).collect()
    _check(got, plain_idle_time(visits, stops, trips), {p: _minutes([b]) for p, b in bounds.items()})


def test_going_back_to_old_bounds_starts_a_version(spark, scratch):
    at = lambda day, hour=0: f"2019-{6 + day // 28:02d}-{day % 28 + 1:02d}T{hour:02d}:00:00Z"
    finishes = [9, 9, 10, 10, 9, 9, 9]
    lines = [event("update", "operating_period", at(8 * i), "o", "p", start=at(0, 8), finish=at(0, f)) for i, f in enumerate(finishes)]
    lines.append(event("update", "operating_period", at(16), "o", "p", start=at(0, 8), finish=at(0, 7)))  # same time, smaller finish
    lines.append(event("deregister", "operating_period", at(27), "o", "p"))
    got = period_jobs.operating_period_history(spark, write_events(spark, scratch, lines)).orderBy("version").collect()
    assert [(r.version, r.period_finish.hour, r.valid_from.day) for r in got] == [(1, 9, 1), (2, 10, 17), (3, 9, 5)]
    assert [r.valid_to for r in got] == [r.valid_from for r in got[1:]] + [None]


def test_service_gaps_around_the_limit(spark, scratch):
    at = lambda minute, second=0: f"2019-06-01T{8 + minute // 60:02d}:{minute % 60:02d}:{second:02d}Z"
    lines = [event("create", "operating_period", at(0), "o", p, start=at(0), finish=at(60)) for p in ("p", "q")]
    lines[1] = event("create", "operating_period", at(0), "silent", "q", start=at(0), finish=at(60))
    for minute, second in [(0, 0), (10, 0), (10, 0), (20, 1), (25, 0), (49, 59), (60, 0)]:
        lines.append(event("update", "vehicle", at(minute, second), "o", f"v{minute}", location=(1.0, 1.0)))
    data = write_events(spark, scratch, lines)
    got = period_jobs.period_service_gaps(spark, data).orderBy("period_id", "gap_start").collect()
    assert [(r.period_id, round(r.minutes * 60)) for r in got] == [("p", 601), ("p", 1499), ("p", 601), ("q", 3600)]
    assert period_jobs.period_service_gaps(spark, data, gap_seconds=0).where("period_id = 'p'").count() == 5
