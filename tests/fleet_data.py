"""Small fleets written as event tables for tests."""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fleetmart.schemas import ENVELOPE

# An operating period and two vehicles of one organization (made up for tests).
HAND_LINES = [
    '{"event":"create","on":"operating_period","at":"2019-06-01T07:00:00.000Z","organization_id":"org-a","data":{"id":"op-1","start":"2019-06-01T08:00:00.000Z","finish":"2019-06-01T09:00:00.000Z"}}',
    '{"event":"register","on":"vehicle","at":"2019-06-01T07:55:00.000Z","organization_id":"org-a","data":{"id":"v-1"}}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T08:00:00.000Z","organization_id":"org-a","data":{"id":"v-1","location":{"lat":52.5,"lng":13.4,"at":"2019-06-01T08:00:00.000Z"}}}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T08:10:00.000Z","organization_id":"org-a","data":{"id":"v-1","location":{"lat":52.51,"lng":13.4,"at":"2019-06-01T08:10:00.000Z"}}}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T08:30:00.000Z","organization_id":"org-a","data":{"id":"v-2","location":{"lat":52.5,"lng":13.4,"at":"2019-06-01T08:30:00.000Z"}}}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T09:00:00.000Z","organization_id":"org-a","data":{"id":"v-1","location":{"lat":52.51,"lng":13.42,"at":"2019-06-01T09:00:00.000Z"}}}',
    '{"event":"update","on":"vehicle","at":"2019-06-01T09:05:00.000Z","organization_id":"org-a","data":{"id":"v-1","location":{"lat":52.6,"lng":13.42,"at":"2019-06-01T09:05:00.000Z"}}}',
    '{"event":"deregister","on":"vehicle","at":"2019-06-01T09:10:00.000Z","organization_id":"org-a","data":{"id":"v-1"}}',
]


def event(kind: str, on: str, at: str, org: str | None, entity: str | None, **data) -> str:
    """One envelope line; ``data`` holds location=(lat, lng) or start/finish."""
    payload: dict = {}
    if entity is not None:
        payload["id"] = entity
    if "location" in data:
        lat, lng = data.pop("location")
        payload["location"] = {"lat": lat, "lng": lng, "at": at}
    payload.update(data)
    env = {"event": kind, "on": on, "at": at, "data": payload}
    if org is not None:
        env["organization_id"] = org
    return json.dumps(env)


def write_events(spark: SparkSession, folder: str, lines: list[str], keys: list[str] | None = None) -> str:
    """Write envelope lines as ``<folder>/fleet_events.parquet`` (one file key per line or all ``f.json``)."""
    keys = keys or ["f.json"] * len(lines)
    rows = spark.createDataFrame(list(zip(lines, keys)), "line string, source_key string")
    events = rows.select(F.from_json("line", ENVELOPE).alias("e"), "source_key").select("e.*", "source_key")
    events.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "fleet_events.parquet"))
    return folder
