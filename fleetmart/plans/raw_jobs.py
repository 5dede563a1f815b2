"""Jobs on the raw event table and its landed files: flatten, store, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import parse_timestamp, seconds_between
from ..session import run_folder, use_utc
from ..sources.tables import parquet_roundtrip
from .model import raw_from_events, read_input


def flatten_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat raw form of the landed event lines: exactly the ten raw columns."""
    return raw_from_events(spark, data_dir)


def dedupe_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw rows: each distinct event line counts once (NULLs equal, text exact).

    Few lines repeat, so rows are spread before they are compared; else each
    task would first hold all rows of its input files.
    """
    raw = raw_from_events(spark, data_dir)
    return raw.repartition(*raw.columns).distinct()


def raw_parquet_roundtrip(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Store the flat raw rows as Parquet and read them back unchanged."""
    dest = dest or run_folder(spark, "raw-roundtrip")
    return parquet_roundtrip(raw_from_events(spark, data_dir), f"{dest}/raw_data")


def duplicate_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of landed event rows equal in every field (source file included).

    One aggregation keyed by all columns, nested payload included; repeated
    lines are partially counted on the map side.
    """
    events = read_input(spark, data_dir, "fleet_events")
    cols = events.columns
    groups = events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return groups.select(
        "event",
        F.col("data.id").alias("entity_id"),
        "at",
        "organization_id",
        "source_key",
        "copies",
    )


def entity_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids seen with two or more entity types, with the types and their row count.

    Each task keeps only the set of distinct types per id, so a flooding id
    costs one small set per task.
    """
    events = read_input(spark, data_dir, "fleet_events")
    agg = (
        events.where(F.col("data.id").isNotNull())
        .groupBy(F.col("data.id").alias("entity_id"))
        .agg(
            F.array_sort(F.collect_set("on")).alias("types"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return agg.where(F.size("types") >= 2)


def file_event_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows, entities, event time range, listed size and bytes per row."""
    use_utc(spark)
    events = read_input(spark, data_dir, "fleet_events")
    at = parse_timestamp("at")
    per_file = events.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("data.id").alias("entities"),
        F.min(at).alias("first_at"),
        F.max(at).alias("last_at"),
    )
    listing = read_input(spark, data_dir, "source_files").select(
        F.col("key").alias("source_key"), "size", "modified_at"
    )
    out = per_file.join(listing, "source_key", "left")
    return out.select(
        "source_key",
        "rows",
        "entities",
        "first_at",
        "last_at",
        "size",
        "modified_at",
        (F.col("size") / F.col("rows")).alias("bytes_per_row"),
    )


def late_event_report(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per UTC event day: rows, rows whose file was written over an hour after the event, worst delay."""
    use_utc(spark)
    events = read_input(spark, data_dir, "fleet_events").where(F.col("at").isNotNull())
    events = events.select("source_key", parse_timestamp("at").alias("_at"))
    listing = read_input(spark, data_dir, "source_files").select(
        F.col("key").alias("source_key"), "modified_at"
    )
    joined = events.join(listing, "source_key", "inner")
    delay = (F.unix_micros("modified_at") - F.unix_micros("_at")) / F.lit(1_000_000.0)
    joined = joined.withColumn("_delay", delay)
    agg = joined.groupBy(F.to_date("_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > late_seconds).alias("late_rows"),
        F.floor(F.max("_delay")).cast("bigint").alias("max_delay_seconds"),
    )
    return agg.withColumn("late_share", F.col("late_rows") / F.col("rows"))


def landing_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Per UTC hour of landing: events, and the approximate median and 90th percentile of their delay in seconds.

    A file lands when its key was first copied. The delay is negative when a
    device clock ran ahead. Each quantile is one of the hour's delays, at most
    ``events / accuracy`` ranks from its place; its sketch is merged across
    tasks, so a busy hour needs no task of its own.
    """
    use_utc(spark)
    landed = read_input(spark, data_dir, "landed_files").groupBy(F.col("key").alias("source_key")).agg(F.min("landed_at").alias("landed_at"))
    events = read_input(spark, data_dir, "fleet_events").where(F.col("at").isNotNull())
    events = events.select("source_key", parse_timestamp("at").alias("_at"))
    delay = seconds_between(F.col("landed_at"), F.col("_at"))
    hours = events.join(landed, "source_key").groupBy(F.date_trunc("hour", "landed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx(delay, [0.5, 0.9], accuracy).alias("_q"),
    )
    return hours.select("hour_start", "events", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))
