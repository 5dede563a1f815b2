"""Data-check jobs over the warehouse built from the raw events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import checks
from ..session import run_folder
from ..sources.tables import read_parquet, write_parquet
from .model import Warehouse


def warehouse_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The checked tables: raw, staging, the four dimensions and the fact."""
    wh = Warehouse.from_events(spark, data_dir)
    return {
        "raw_data": wh.raw,
        "staging": wh.staged,
        "dim_entity": wh.dim_entity,
        "dim_organization": wh.dim_organization,
        "dim_location": wh.dim_location,
        "dim_date": wh.dim_date(),
        "fct_event": wh.fact,
    }


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated non-NULL values of the five columns declared unique."""
    return checks.unique_report(warehouse_tables(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the eighteen columns declared not null."""
    return checks.not_null_report(warehouse_tables(spark, data_dir))


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity and event types outside their accepted lists."""
    return checks.accepted_values_report(warehouse_tables(spark, data_dir))


def check_row_count_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging against raw and fact against staging row counts."""
    return checks.row_count_report(warehouse_tables(spark, data_dir))


def run_data_checks(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """All twenty-seven declared checks, written as a report table."""
    dest = dest or run_folder(spark, "data-checks")
    report = checks.run_checks(warehouse_tables(spark, data_dir))
    path = f"{dest}/check_report"
    write_parquet(report.coalesce(1), path, mode="overwrite")
    return read_parquet(spark, path)
