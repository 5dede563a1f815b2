"""Schemas of the event envelope, the flat raw table, staging, the fact and file manifests."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LOCATION = StructType(
    [
        StructField("lat", DoubleType()),
        StructField("lng", DoubleType()),
        StructField("at", StringType()),
    ]
)

PAYLOAD = StructType(
    [
        StructField("id", StringType()),
        StructField("location", LOCATION),
        StructField("start", StringType()),
        StructField("finish", StringType()),
    ]
)

# One JSON object per line: the event envelope as devices post it.
ENVELOPE = StructType(
    [
        StructField("event", StringType()),
        StructField("on", StringType()),
        StructField("at", StringType()),
        StructField("organization_id", StringType()),
        StructField("data", PAYLOAD),
    ]
)

# The flat raw table: payload leaves lifted to top level, times still text.
RAW = StructType(
    [
        StructField("event", StringType()),
        StructField("on", StringType()),
        StructField("created_at", StringType()),
        StructField("organization_id", StringType()),
        StructField("id", StringType()),
        StructField("location_lat", DoubleType()),
        StructField("location_lng", DoubleType()),
        StructField("location_created_at", StringType()),
        StructField("start", StringType()),
        StructField("finish", StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

# Renames from the flattened envelope to the raw table.
RAW_RENAMES = {
    "at": "created_at",
    "location.lat": "location_lat",
    "location.lng": "location_lng",
    "location.at": "location_created_at",
}

STAGED = StructType(
    [
        StructField("event_type", StringType()),
        StructField("entity_type", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("organization_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("entity_location_lat", DoubleType()),
        StructField("entity_location_lng", DoubleType()),
        StructField("entity_location_updated_at", TimestampType()),
        StructField("operating_period_start", TimestampType()),
        StructField("operating_period_finish", TimestampType()),
    ]
)

FACT = StructType(
    [
        StructField("event_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("updated_at", TimestampType()),
        StructField("organization_id", StringType()),
        StructField("location_id", StringType()),
        StructField("operating_period_start", TimestampType()),
        StructField("operating_period_finish", TimestampType()),
        StructField("event_type", StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT.fields]

# A listing of a bucket: one row per object.
MANIFEST = StructType(
    [
        StructField("key", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("size", LongType()),
    ]
)

# Lines of files: the unit that parsing, validation and quarantine work on.
LINES = StructType(
    [
        StructField("key", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# Accepted values declared on the warehouse.
ENTITY_TYPES = ["operating_period", "vehicle"]
EVENT_TYPES = ["create", "register", "deregister", "update"]
