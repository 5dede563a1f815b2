"""Jobs on operating periods: the business question and its companions.

Every job takes ``(spark, data_dir)`` and reads ``fleet_events`` from
``data_dir``; optional keyword arguments are the job's parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import distance, intervals, periods, stops, tracks
from ..operators.staging import staged_positions
from ..session import cut_lineage, cut_small, run_folder, use_utc
from ..sources.tables import read_parquet, write_parquet
from .model import Warehouse, raw_from_events, read_input
from .period_answer import PeriodAnswer
from .warehouse import refresh_warehouse


def operating_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each period's current bounds and organization, resolved from the fact."""
    return Warehouse.from_events(spark, data_dir).periods


def positions_in_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (period, position) pair where the position lies within the period."""
    return Warehouse.from_events(spark, data_dir).period_positions


def _distances(wh: Warehouse, together: bool = False) -> DataFrame:
    return distance.vehicle_distance(wh.period_steps, together)


def vehicle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilometres each vehicle travels within each operating period."""
    d = _distances(Warehouse.from_events(spark, data_dir))
    return d.select("period_id", "vehicle_id", "positions", "km")


def average_distance_per_period(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """The business question: average km travelled by vehicles in each operating period.

    Builds the warehouse from the raw events (dimensions and fact written
    under ``dest``), resolves periods and positions from the stored fact and
    location dimension, and writes the answer as a table.
    """
    use_utc(spark)
    dest = dest or run_folder(spark, "average-distance")
    raw = raw_from_events(spark, data_dir)
    tables = refresh_warehouse(raw, f"{dest}/warehouse", full_refresh=True)
    fact = tables["fct_event"]
    positions = periods.positions_from_locations(fact, tables["dim_location"])
    resolved = cut_lineage(periods.operating_periods(fact))
    days = cut_small(periods.period_days(resolved))
    pairs = periods.steps_in_period(positions, resolved, days=days)
    answer = distance.average_distance_per_period(distance.vehicle_distance(pairs, together=True))
    answer = answer.select("period_id", "organization_id", "vehicles", "avg_km")
    out = f"{dest}/average_distance_per_period"
    write_parquet(answer, out, mode="overwrite")
    return read_parquet(spark, out)


def period_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per period: bounds, vehicles, positions, total, mean and largest vehicle km."""
    wh = Warehouse.from_events(spark, data_dir)
    return distance.period_fleet_summary(_distances(wh), wh.periods)


def weekend_vs_weekday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average period distance for periods starting on weekends against weekdays."""
    wh = Warehouse.from_events(spark, data_dir)
    averages = distance.average_distance_per_period(_distances(wh, together=True))
    return distance.weekend_vs_weekday_distance(averages, wh.periods)


def approx_period_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of vehicle-period km per organization."""
    return distance.distance_quantiles(_distances(Warehouse.from_events(spark, data_dir)))


def invalid_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operating-period events with missing or reversed bounds."""
    return periods.invalid_periods(Warehouse.from_events(spark, data_dir).staged)


def overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of periods of one organization whose time ranges overlap."""
    return periods.overlapping_periods(Warehouse.from_events(spark, data_dir).periods)


def positions_outside_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization and day: positions that fall outside every operating period."""
    wh = Warehouse.from_events(spark, data_dir)
    return periods.positions_outside_periods(wh.positions, wh.periods, days=wh.period_days)


def update_period_answer(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Bring the stored average distance per period up to date with the files of ``event_lines``.

    The first run on a ``dest`` computes the answer from ``fleet_events`` before.
    Returns the whole current answer.
    """
    answer = PeriodAnswer(spark, dest or run_folder(spark, "period-answer"))
    if answer.is_empty():
        landed = read_input(spark, data_dir, "fleet_events").select(F.col("source_key").alias("key")).distinct()
        answer.add_rows(raw_from_events(spark, data_dir), landed)
    answer.add_lines(read_input(spark, data_dir, "event_lines"))
    return answer.read()


def operating_period_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each period's bounds with the time it was valid."""
    return periods.operating_period_history(Warehouse.from_events(spark, data_dir).fact)


def period_service_gaps(spark: SparkSession, data_dir: str, gap_seconds: float = 600.0) -> DataFrame:
    """Stretches of each period in which no vehicle of its organization reported a position."""
    wh = Warehouse.from_events(spark, data_dir)
    return periods.period_service_gaps(wh.period_positions, wh.periods, gap_seconds)


def period_idle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes each vehicle stood and drove inside each period."""
    wh = Warehouse.from_events(spark, data_dir)
    seen = wh.period_positions.select("period_id", "vehicle_id").distinct()
    visits = cut_lineage(seen.join(wh.periods.select("period_id", "period_start", "period_finish"), "period_id"))
    positions = staged_positions(wh.staged)
    return intervals.period_idle_time(visits, cut_lineage(stops.vehicle_stops(positions)), cut_lineage(tracks.vehicle_trips(positions)))
