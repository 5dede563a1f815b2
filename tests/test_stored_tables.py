"""Jobs that meet a table stored by an earlier run, and settings of the machine they run on."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from fleetmart.functions.keys import surrogate_key
from fleetmart.operators.flatten import envelope_to_raw
from fleetmart.plans import fleet_jobs
from support import sf_dir


def test_latest_positions_merge_with_stored_ones(spark, scratch):
    want = sorted(fleet_jobs.vehicle_latest_position(spark, sf_dir("sf0.001"), dest=scratch).collect())
    assert sorted(fleet_jobs.vehicle_latest_position(spark, sf_dir("sf0.001"), dest=scratch).collect()) == want


def test_location_keys_do_not_depend_on_the_sql_mode(spark):
    df = spark.createDataFrame([(0.0, 0.0), (-0.00000001, 59.123456789), (-73.5, 1e-9), (None, None)], "lat double, lng double")
    keys = lambda: [r[0] for r in df.select(surrogate_key((F.col("lat"), "double"), (F.col("lng"), "double"))).collect()]
    text = F.md5(F.lit("0.000000000-0.000000000"))
    with_ansi = keys()
    assert with_ansi[0] == spark.range(1).select(text).first()[0]
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert keys() == with_ansi
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_payload_fields_named_like_the_envelope_do_not_clash(spark):
    events = spark.sql("SELECT 'update' AS event, 'a1' AS at, named_struct('id', 'v', 'at', 'inner', 'location', named_struct('lat', 1.5D)) AS data")
    row = envelope_to_raw(events).first()
    assert (row.created_at, row.id, row.location_lat, row.location_lng) == ("a1", "v", 1.5, None)
