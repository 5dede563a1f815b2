"""Repairs of staged events whose sender had a wrong clock, position, type or spelling."""

from __future__ import annotations

import datetime as dt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A device's clock may differ this much from the time of its position.
MAX_CLOCK_ERROR = dt.timedelta(days=1)

SPELLED = ("event_type", "entity_type", "organization_id")
COORDINATES = ("entity_location_lat", "entity_location_lng")


def _spelled(name: str) -> Column:
    """The text without spaces, tabs and line breaks at its ends, A to Z in lower case."""
    return F.translate(F.trim(F.col(name), F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def usual_types(events: DataFrame) -> DataFrame:
    """Most frequent ``entity_type`` of each entity (ties: the smallest), for entities with one.

    Columns: ``of`` (the entity's id) and ``usual_type``.
    """
    counts = events.where("entity_id IS NOT NULL AND entity_type IS NOT NULL").groupBy("entity_id", "entity_type").count()
    first = F.min(F.struct(-F.col("count"), "entity_type"))
    return counts.groupBy(F.col("entity_id").alias("of")).agg(first["entity_type"].alias("usual_type"))


def repair_events(staged: DataFrame, max_clock_error: dt.timedelta = MAX_CLOCK_ERROR) -> DataFrame:
    """Repair staged events; every row stays, repeats included.

    Types and organizations get one spelling, an entity gets one type, a missing
    or far-off event time becomes that of the position, and half a position or
    one at 0, 0 becomes none. ``repairs`` lists the columns changed, sorted.
    Repairing repaired events changes nothing.
    """
    columns = staged.columns
    rows = staged.select(*[_spelled(c).alias(c) if c in SPELLED else F.col(c) for c in columns], F.struct(*columns).alias("sent"))
    rows = rows.join(usual_types(rows), F.col("entity_id") == F.col("of"), "left")
    lat, lng = map(F.col, COORDINATES)
    nowhere = (lat.isNull() != lng.isNull()) | F.coalesce((lat == 0) & (lng == 0), F.lit(False))
    located = F.col("entity_location_updated_at")
    apart = F.abs(F.unix_micros(located) - F.unix_micros("updated_at"))
    astray = located.isNotNull() & (F.col("updated_at").isNull() | (apart > max_clock_error // dt.timedelta(microseconds=1)))
    repaired = {
        "entity_type": F.coalesce("usual_type", "entity_type"),
        "updated_at": F.when(astray, located).otherwise(F.col("updated_at")),
        **{c: F.when(~nowhere, F.col(c)) for c in COORDINATES},
    }
    rows = rows.select(*[repaired.get(c, F.col(c)).alias(c) for c in columns], "sent")
    changed = [F.when(~F.col(c).eqNullSafe(F.col("sent")[c]), F.lit(c)) for c in sorted({*SPELLED, *repaired})]
    return rows.select(*columns, F.array_compact(F.array(*changed)).alias("repairs"))
