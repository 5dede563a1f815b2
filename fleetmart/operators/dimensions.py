"""The four dimensions of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, date_spine
from ..functions.keys import surrogate_key

# Default calendar range: first day included, last day excluded.
CALENDAR_START = "2019-01-01"
CALENDAR_END = "2023-12-31"


def dim_entity(staged: DataFrame) -> DataFrame:
    """Distinct ``(entity_id, entity_type)`` pairs, NULLs included as values."""
    return staged.select("entity_id", "entity_type").distinct()


def dim_organization(staged: DataFrame) -> DataFrame:
    """Distinct organization ids, one NULL row if any event lacks one."""
    return staged.select("organization_id").distinct()


def location_key(lat, lng):
    """Surrogate key of a coordinate pair (``_null_`` for a NULL coordinate)."""
    return surrogate_key((lat, "double"), (lng, "double"))


def dim_location(staged: DataFrame) -> DataFrame:
    """Distinct coordinate pairs with their surrogate key.

    The (NULL, NULL) pair and half-NULL pairs are rows too. Pairs are
    de-duplicated first (partial aggregation on the map side) and hashed
    afterwards, so each distinct pair is hashed once.
    """
    pairs = staged.select(
        F.col("entity_location_lat").alias("location_lat"),
        F.col("entity_location_lng").alias("location_lng"),
    ).distinct()
    return pairs.select(
        location_key(F.col("location_lat"), F.col("location_lng")).alias("location_id"),
        "location_lat",
        "location_lng",
    )


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar from ``start`` to ``end`` (excluded), ordered by ``date_id``."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("date_day"))).orderBy("date_id")
