"""Staging: typed, renamed events, and the position views built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import parse_timestamp


def stage_events(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project the raw table to ten domain columns and parse its four times.

    Keeps every row, repeats included, and keeps text byte for byte. Columns
    named in ``keep`` (such as ``source_key``) are carried unchanged.
    """
    return raw.select(
        F.col("event").alias("event_type"),
        F.col("`on`").alias("entity_type"),
        parse_timestamp("created_at").alias("updated_at"),
        F.col("organization_id"),
        F.col("id").alias("entity_id"),
        F.col("location_lat").alias("entity_location_lat"),
        F.col("location_lng").alias("entity_location_lng"),
        parse_timestamp("location_created_at").alias("entity_location_updated_at"),
        parse_timestamp("start").alias("operating_period_start"),
        parse_timestamp("finish").alias("operating_period_finish"),
        *[F.col(c) for c in keep],
    )


def staged_positions(staged: DataFrame, require_organization: bool = False) -> DataFrame:
    """Staged rows that carry a position: id, time and both coordinates set.

    Any event or entity type counts. Columns: vehicle_id, organization_id,
    updated_at, lat, lng. With ``require_organization`` rows without an
    organization are left out.
    """
    cond = (
        F.col("entity_id").isNotNull()
        & F.col("updated_at").isNotNull()
        & F.col("entity_location_lat").isNotNull()
        & F.col("entity_location_lng").isNotNull()
    )
    if require_organization:
        cond = cond & F.col("organization_id").isNotNull()
    return staged.where(cond).select(
        F.col("entity_id").alias("vehicle_id"),
        "organization_id",
        "updated_at",
        F.col("entity_location_lat").alias("lat"),
        F.col("entity_location_lng").alias("lng"),
    )
