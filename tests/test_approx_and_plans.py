"""Approximate answers within their error bounds, and the shape of the physical plans."""

from __future__ import annotations

import bisect
import math
import re

import pytest
from pyspark.sql import functions as F

from support import duck_for, sf_dir
from fleetmart.plans import fleet_jobs, period_jobs, raw_jobs, reference_sql
from fleetmart.plans.model import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_active_vehicles_within_bounds(spark, folder):
    data = sf_dir(folder)
    approx = fleet_jobs.approx_daily_active_vehicles(spark, data)
    wh = Warehouse.from_events(spark, data)
    pos = wh.staged_positions.where(F.col("organization_id").isNotNull())
    exact = pos.groupBy("organization_id", F.to_date("updated_at").alias("day")).agg(
        F.count("*").alias("n"), F.count_distinct("vehicle_id").alias("v"))
    joined = approx.join(exact, ["organization_id", "day"], "full").collect()
    assert all(r.positions == r.n for r in joined)
    errors = [abs(r.vehicles_approx - r.v) / r.v for r in joined]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distance_quantiles_are_data_values_near_their_rank(spark):
    data = sf_dir("sf0.01")
    q = {r.organization_id: r for r in period_jobs.approx_period_distance_quantiles(spark, data).collect()}
    d = period_jobs._distances(Warehouse.from_events(spark, data)).collect()
    by_org = {}
    for r in d:
        by_org.setdefault(r.organization_id, []).append(r.km)
    for org, kms in by_org.items():
        kms.sort()
        n = len(kms)
        assert q[org].vehicle_periods == n
        for value, p in ((q[org].p50_km, 0.5), (q[org].p90_km, 0.9)):
            assert value in kms
            target = math.ceil(p * n)
            ranks = [i + 1 for i, k in enumerate(kms) if k == value]
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_models_stay_in_the_jvm(spark):
    data = sf_dir("sf0.001")
    wh = Warehouse.from_events(spark, data)
    for df in (wh.staged, wh.fact, wh.dim_location, wh.period_positions,
               fleet_jobs.vehicle_trips(spark, data), fleet_jobs.organization_daily_distance(spark, data)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan
        assert "ArrowEvalPython" not in plan


def test_position_windows_never_span_a_whole_track(spark):
    data = sf_dir("sf0.001")
    checked = 0
    for df in (fleet_jobs.vehicle_trips(spark, data), fleet_jobs.gps_jump_outliers(spark, data),
               fleet_jobs.vehicle_daily_distance(spark, data), period_jobs.vehicle_distance(spark, data)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for spec in re.findall(r"windowspecdefinition\((.*?), specifiedwindowframe", plan):
            items = [x.strip() for x in spec.split(",")]
            first_order = next(i for i, x in enumerate(items) if " ASC" in x or " DESC" in x)
            partition, order = items[:first_order], items[first_order:]
            if order[0].startswith("updated_at"):
                # a window over positions: keyed by track and time bucket
                assert any(x.startswith("_bucket") for x in partition), spec
                checked += 1
    assert checked >= 4


@pytest.mark.parametrize("name", ["vehicle_distance", "approx_period_distance_quantiles", "period_fleet_summary", "weekend_vs_weekday_distance"])
def test_tracks_are_ordered_before_periods_repeat_positions(spark, name):
    plan = _plan(getattr(period_jobs, name)(spark, sf_dir("sf0.001")))
    assert "windowspecdefinition(organization_id" in plan and "windowspecdefinition(period_id" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_lag_quantiles_are_delays_near_their_rank(spark, folder):
    data = sf_dir(folder)
    found = {r.hour_start: r for r in raw_jobs.landing_lag_quantiles(spark, data).collect()}
    delays = duck_for(data).sql(reference_sql.LANDING_DELAYS_SQL).fetchall()
    assert len(delays) == len(found) > 0
    for hour, seconds in delays:
        r, n = found[hour], len(seconds)
        assert r.events == n
        for value, q in ((r.p50_seconds, 0.5), (r.p90_seconds, 0.9)):
            low, high = bisect.bisect_left(seconds, value) + 1, bisect.bisect_right(seconds, value)
            rank = math.ceil(q * n)
            assert low <= high and low - 0.01 * n <= rank <= high + 0.01 * n


def test_the_fact_is_not_shuffled_by_entity(spark):
    assert "Exchange hashpartitioning(entity_id" not in _plan(Warehouse.from_events(spark, sf_dir("sf0.001")).fact)


def test_distinct_rows_are_sought_behind_the_shuffle(spark):
    plan = _plan(raw_jobs.dedupe_raw_events(spark, sf_dir("sf0.001")))
    assert "HashAggregate" in plan.split("Exchange")[0] and "HashAggregate" not in plan.split("Exchange")[-1]
