"""The warehouse's own joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def join_entity(staged: DataFrame, dim_entity: DataFrame) -> DataFrame:
    """Inner equi-join on ``entity_id`` alone (an id with two types doubles)."""
    return staged.join(dim_entity.select("entity_id"), "entity_id", "inner")


def join_organization(staged: DataFrame, dim_organization: DataFrame) -> DataFrame:
    """Inner equi-join on ``organization_id``; NULL organizations drop."""
    return staged.join(dim_organization, "organization_id", "inner")


def join_location(staged: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Left join to the location dimension, NULL pair to NULL pair.

    A row matches when both coordinates are equal or both are NULL on both
    sides; a half-NULL pair matches nothing. Written as an equi-join (half-
    NULL dimension rows removed, then null-safe equality) instead of the
    disjunction, which would plan a nested-loop join.
    """
    dim = dim_location.where(
        F.col("location_lat").isNull() == F.col("location_lng").isNull()
    )
    lat, lng = F.col("entity_location_lat"), F.col("entity_location_lng")
    left = staged.withColumn("_pair_ok", lat.isNull() == lng.isNull())
    cond = (
        F.col("_pair_ok")
        & lat.eqNullSafe(dim["location_lat"])
        & lng.eqNullSafe(dim["location_lng"])
    )
    return left.join(dim, cond, "left").drop("_pair_ok", "location_lat", "location_lng")


def join_date(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Left join of fact rows to the calendar by the UTC day of ``updated_at``.

    The calendar is a few thousand rows and is broadcast.
    """
    cal = dim_date.withColumn("_day", F.to_date("date_day"))
    return fact.join(
        F.broadcast(cal), F.to_date(fact["updated_at"]) == cal["_day"], "left"
    ).drop("_day")
