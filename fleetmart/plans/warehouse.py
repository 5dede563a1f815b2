"""The model build: staging view, four dimensions and the incremental fact."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ..operators import dimensions, fact
from ..operators.incremental import incremental_append
from ..operators.staging import stage_events
from ..session import cut_small, use_utc
from ..sources.tables import materialize, read_parquet

STAGING_VIEW = "stg_events"


@dataclass
class WarehouseTables:
    """Stored tables of one warehouse folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def refresh_warehouse(
    raw: DataFrame,
    dest: str,
    full_refresh: bool = False,
    calendar_start: str = dimensions.CALENDAR_START,
    calendar_end: str = dimensions.CALENDAR_END,
) -> dict[str, DataFrame]:
    """Publish staging, rebuild the four dimensions and load the fact.

    Staging is a temporary view over ``raw``; each dimension is overwritten
    under ``dest`` and read back; the fact is built from staging and the
    stored entity dimension and loaded incrementally (a full build when no
    fact is stored or ``full_refresh``; else rows later than the stored
    maximum ``updated_at``, refusing a schema change). Returns the stored
    tables as DataFrames.
    """
    spark = raw.sparkSession
    use_utc(spark)
    tables = WarehouseTables(dest)
    staged = materialize(stage_events(raw), STAGING_VIEW, kind="view")
    out = {"stg_events": staged}
    out["dim_entity"] = materialize(dimensions.dim_entity(staged), "dim_entity", path=tables.path("dim_entity"))
    out["dim_organization"] = materialize(
        dimensions.dim_organization(staged), "dim_organization", path=tables.path("dim_organization")
    )
    out["dim_location"] = materialize(dimensions.dim_location(staged), "dim_location", path=tables.path("dim_location"))
    out["dim_date"] = materialize(
        dimensions.dim_date(spark, calendar_start, calendar_end), "dim_date", path=tables.path("dim_date")
    )
    multi_types = cut_small(fact.multi_type_entities(out["dim_entity"]))
    rows = fact.fct_event(staged, out["dim_entity"], multi_types=multi_types, ordered=True)
    incremental_append(rows, tables.path("fct_event"), "updated_at", full_refresh=full_refresh, order_by=None)
    out["fct_event"] = read_parquet(spark, tables.path("fct_event"))
    return out
