"""The warehouse and the business question on a hand-built fleet, and its quirks."""

from __future__ import annotations

import pytest

from fleet_data import HAND_LINES, event, write_events
from fleetmart.operators.checks import run_checks
from fleetmart.operators.fact import fct_event_by_joins
from fleetmart.plans import check_jobs, period_jobs
from fleetmart.plans.model import Warehouse


def _wh(spark, folder, lines):
    write_events(spark, folder, lines)
    return Warehouse.from_events(spark, folder)


def test_counts_and_keys(spark, scratch):
    wh = _wh(spark, scratch, HAND_LINES)
    assert wh.raw.count() == 8
    assert wh.staged.count() == 8
    assert wh.fact.count() == 8
    assert wh.dim_entity.count() == 3
    assert wh.dim_organization.count() == 1
    keys = {(r.location_lat, r.location_lng): r.location_id for r in wh.dim_location.collect()}
    assert len(keys) == 5
    assert keys[(None, None)] == "103ca52e7aeba581cd398fd0136e22ab"
    assert keys[(52.5, 13.4)] == "59a174ad8ed0e37a8117558034278a57"
    ids = {r.event_id for r in wh.fact.where("entity_id = 'v-1'").collect()}
    assert "3f487413365c49f6e20fd3c2aae61621" in ids


def test_average_distance(spark, scratch):
    write_events(spark, scratch, HAND_LINES)
    rows = period_jobs.vehicle_distance(spark, scratch).collect()
    km = {r.vehicle_id: r.km for r in rows}
    assert km["v-1"] == pytest.approx(2.465468, abs=1e-6)
    assert km["v-2"] == 0.0
    (answer,) = period_jobs.average_distance_per_period(spark, scratch).collect()
    assert answer.period_id == "op-1"
    assert answer.vehicles == 2
    assert answer.avg_km == pytest.approx(1.232734, abs=1e-6)


def test_all_checks_pass(spark, scratch):
    write_events(spark, scratch, HAND_LINES)
    report = check_jobs.run_data_checks(spark, scratch).collect()
    assert len(report) == 27
    assert all(r.passed for r in report), [r for r in report if not r.passed]


def test_fact_equals_literal_joins(spark, scratch):
    odd = [
        HAND_LINES[3],
        event("update", "Vehicle", "2019-06-01T08:41:00.000Z", "org-a", "v-1", location=(52.5, 13.4)),
        event("update", "vehicle", "2019-06-01T08:42:00.000Z", "ORG-A", "v-3", location=(0.0, 0.0)),
        '{"event":"update","on":"vehicle","at":"2019-06-01T08:43:00.000Z","organization_id":"org-a","data":{"id":"v-3","location":{"lng":13.4}}}',
        '{"event":"update","on":"vehicle","at":"2019-06-01T08:44:00.000Z","organization_id":"org-a","data":null}',
    ]
    wh = _wh(spark, scratch, HAND_LINES + odd)
    literal = fct_event_by_joins(wh.staged, wh.dim_entity, wh.dim_organization, wh.dim_location)
    assert sorted(map(tuple, wh.fact.collect()), key=str) == sorted(map(tuple, literal.collect()), key=str)


def test_calendar_has_every_day(spark):
    from fleetmart.operators.dimensions import dim_date

    cal = dim_date(spark)
    assert cal.count() == 1825
    assert cal.where("is_weekend").count() == 521
    first = cal.first()
    assert (first.date_id, first.date_day, first.year, first.year_month, first.month, first.day,
            first.month_name, first.day_of_week, first.is_weekend) == (
        "20190101", "2019-01-01", 2019, "2019-01", "01", 1, "January", "Tuesday", False)
    assert dim_date(spark, "2020-01-01", "2020-01-01").count() == 0


def test_union_batches_fills_missing_columns(spark):
    from fleetmart.operators.flatten import union_batches

    a = spark.createDataFrame([("x", 1)], "event string, n int")
    b = spark.createDataFrame([("y", "z")], "event string, note string")
    both = union_batches([a, b, a])
    assert both.count() == 3
    assert set(both.columns) == {"event", "n", "note"}
    assert union_batches([]) is None
