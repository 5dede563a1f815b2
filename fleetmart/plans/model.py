"""The warehouse model of one raw table, built lazily and shared by jobs.

Each attribute is a DataFrame; nothing runs until a job asks for rows. The
few small intermediates that later steps count or reuse (multi-type
entities, resolved periods and their days) are checkpointed in the shared
checkpoint folder, which also cuts their lineage back to the raw files.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import dimensions, fact, periods, staging
from ..operators.flatten import envelope_to_raw
from ..session import cut_lineage, cut_small, table_path, use_utc
from ..sources.tables import read_parquet


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table of ``data_dir`` (``<name>.parquet``)."""
    return read_parquet(spark, table_path(data_dir, name))


def raw_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat raw table of the landed event lines (``fleet_events``)."""
    events = read_input(spark, data_dir, "fleet_events").drop("source_key")
    return envelope_to_raw(events)


class Warehouse:
    """Staging, dimensions, fact, positions and periods of one raw table."""

    def __init__(self, spark: SparkSession, raw: DataFrame | None):
        use_utc(spark)
        self.spark = spark
        self.raw = raw

    @classmethod
    def from_events(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        use_utc(spark)
        return cls(spark, raw_from_events(spark, data_dir))

    @classmethod
    def from_staged(cls, spark: SparkSession, staged: DataFrame) -> "Warehouse":
        """A warehouse over events that are staged already, such as repaired ones."""
        warehouse = cls(spark, None)
        warehouse.staged = staged
        return warehouse

    @cached_property
    def staged(self) -> DataFrame:
        return staging.stage_events(self.raw)

    @cached_property
    def dim_entity(self) -> DataFrame:
        return dimensions.dim_entity(self.staged)

    @cached_property
    def dim_organization(self) -> DataFrame:
        return dimensions.dim_organization(self.staged)

    @cached_property
    def dim_location(self) -> DataFrame:
        return dimensions.dim_location(self.staged)

    def dim_date(self, start: str = dimensions.CALENDAR_START, end: str = dimensions.CALENDAR_END) -> DataFrame:
        return dimensions.dim_date(self.spark, start, end)

    @cached_property
    def multi_types(self) -> DataFrame:
        return cut_small(fact.multi_type_entities(self.dim_entity))

    @cached_property
    def fact(self) -> DataFrame:
        return fact.fct_event(self.staged, self.dim_entity, multi_types=self.multi_types)

    @cached_property
    def fact_with_coordinates(self) -> DataFrame:
        return fact.fact_rows(self.staged, self.dim_entity, keep_coordinates=True, multi_types=self.multi_types)

    @cached_property
    def positions(self) -> DataFrame:
        """Fact positions: fact rows whose location pair has both coordinates."""
        return periods.fact_positions(self.fact_with_coordinates)

    @cached_property
    def staged_positions(self) -> DataFrame:
        return staging.staged_positions(self.staged)

    @cached_property
    def periods(self) -> DataFrame:
        return cut_lineage(periods.operating_periods(self.fact))

    @cached_property
    def period_days(self) -> DataFrame:
        return cut_small(periods.period_days(self.periods))

    @cached_property
    def period_positions(self) -> DataFrame:
        return periods.positions_in_period(self.positions, self.periods, days=self.period_days)

    @cached_property
    def period_steps(self) -> DataFrame:
        """``period_positions``, each with the vehicle's position before it in the period."""
        return periods.steps_in_period(self.positions, self.periods, days=self.period_days)

