"""The event fact.

The fact is staging inner-joined to the entity dimension on ``entity_id``
alone and to the organization dimension, with the location key of each
row's coordinate pair and an event key hashed from entity and time.

Built literally, that is three joins of the largest table, one of them on
a key (the NULL coordinate pair) that every event without a position
shares. The builder here gets the same rows with one small join:

- the organization join only drops NULL organizations: a filter;
- the entity join drops NULL ids and repeats a row once per entity type of
  its id; only ids seen with two or more types repeat, and those are few,
  so only they are joined (broadcast when their counted size allows);
- the location key is a function of the row's own pair, so it is computed
  in place (NULL for a half-NULL pair, which matches no dimension row).

``fct_event_by_joins`` keeps the literal form; tests hold the two equal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import surrogate_key
from ..schemas import FACT_COLUMNS
from .dimensions import location_key
from .joins import join_entity, join_location, join_organization


def event_key(entity_id, updated_at):
    """Surrogate key of an event: entity id and UTC time."""
    return surrogate_key(entity_id, (updated_at, "timestamp"))


def fact_location_id(lat, lng):
    """Location key of a row's pair, NULL when exactly one coordinate is NULL."""
    return F.when(lat.isNull() == lng.isNull(), location_key(lat, lng))


def multi_type_entities(dim_entity: DataFrame) -> DataFrame:
    """Entity ids that occur with two or more types, with their type count."""
    return (
        dim_entity.where(F.col("entity_id").isNotNull())
        .groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("_types"))
        .where(F.col("_types") > 1)
    )


def fact_rows(
    staged: DataFrame,
    dim_entity: DataFrame,
    keep_coordinates: bool = False,
    multi_types: DataFrame | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Fact rows of ``staged``; with ``keep_coordinates`` also lat and lng.

    With ``ordered`` they are sorted by ``updated_at``. Keys are computed behind
    the sort: they neither travel through its shuffle nor depend on how many
    tasks the scan has.

    ``dim_entity`` is the entity dimension of all staged rows;
    ``multi_types`` may pass its multi-type ids when already materialized.
    """
    multi = multi_types if multi_types is not None else multi_type_entities(dim_entity)
    rows = staged.where(F.col("entity_id").isNotNull() & F.col("organization_id").isNotNull())
    rows = rows.join(multi, "entity_id", "left")
    rows = rows.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.coalesce(F.col("_types"), F.lit(1))))
    )
    if ordered:
        rows = rows.orderBy("updated_at")
    lat, lng = F.col("entity_location_lat"), F.col("entity_location_lng")
    cols = [
        event_key(F.col("entity_id"), F.col("updated_at")).alias("event_id"),
        "entity_id",
        "updated_at",
        "organization_id",
        fact_location_id(lat, lng).alias("location_id"),
        "operating_period_start",
        "operating_period_finish",
        "event_type",
    ]
    if keep_coordinates:
        cols += [lat.alias("lat"), lng.alias("lng")]
    return rows.select(*cols)


def fct_event(staged: DataFrame, dim_entity: DataFrame, multi_types: DataFrame | None = None, ordered: bool = False) -> DataFrame:
    """The eight-column event fact, sorted by ``updated_at`` when asked."""
    return fact_rows(staged, dim_entity, multi_types=multi_types, ordered=ordered).select(*FACT_COLUMNS)


def fct_event_by_joins(
    staged: DataFrame,
    dim_entity: DataFrame,
    dim_organization: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """The fact as the literal chain of entity, organization and location joins."""
    rows = join_location(join_organization(join_entity(staged, dim_entity), dim_organization), dim_location)
    return rows.select(
        event_key(F.col("entity_id"), F.col("updated_at")).alias("event_id"),
        "entity_id",
        "updated_at",
        "organization_id",
        "location_id",
        "operating_period_start",
        "operating_period_finish",
        "event_type",
    )


def sort_events(fact: DataFrame) -> DataFrame:
    """Fact ordered by ``updated_at`` (ties in any order)."""
    return fact.orderBy("updated_at")
