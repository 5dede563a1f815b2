"""The stored answer to the business question stays equal to a fresh computation, whatever arrives and when."""

from __future__ import annotations

import json

import pytest

from fleet_data import event
from support import  sf_dir
from fleetmart.plans import period_jobs
from fleetmart.plans.reference_sql import UPDATE_PERIOD_ANSWER_SQL
from fleetmart.sources.tables import read_parquet


def _answers(df):
    return {r.period_id: (r.organization_id, r.vehicles, round(r.avg_km, 9)) for r in df.collect()}


def _lines(spark, key, texts):
    return spark.createDataFrame([(key, i + 1, t) for i, t in enumerate(texts)], "key string, line_no long, line string")


def test_a_rerun_adds_nothing(spark, scratch):
    data = sf_dir("sf0.001")
    first = _answers(period_jobs.update_period_answer(spark, data, dest=scratch))
    counts = {t: read_parquet(spark, f"{scratch}/{t}").count() for t in ("raw_data", "quarantine", "answers", "loads")}
    assert _answers(period_jobs.update_period_answer(spark, data, dest=scratch)) == first
    assert counts == {t: read_parquet(spark, f"{scratch}/{t}").count() for t in counts}
    assert counts["quarantine"] > 0
