"""Calendar attributes and the date spine."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# strftime-style patterns of the calendar and their Spark equivalents.
DATE_PATTERNS = {
    "%Y%m%d": "yyyyMMdd",
    "%Y-%m-%d": "yyyy-MM-dd",
    "%Y-%m": "yyyy-MM",
    "%B": "MMMM",
    "%A": "EEEE",
}


def format_date(col: Column, pattern: str) -> Column:
    """Format a date or timestamp with a strftime pattern of the calendar.

    ``%B`` and ``%A`` give full English month and day names.
    """
    return F.date_format(col, DATE_PATTERNS.get(pattern, pattern))


def extract_date_parts(col: Column) -> dict[str, Column]:
    """Year, month, day of month and day of week (Sunday 1 to Saturday 7)."""
    return {
        "year": F.year(col),
        "month": F.month(col),
        "day": F.dayofmonth(col),
        "day_of_week": F.dayofweek(col),
    }


def zero_pad(col: Column, width: int) -> Column:
    """Integer as text left-padded with zeros (month ``6`` -> ``06``)."""
    return F.lpad(col.cast("string"), width, "0")


def is_weekend(col: Column) -> Column:
    """True on Saturdays and Sundays (Spark numbers Sunday 1, Saturday 7)."""
    return F.dayofweek(col).isin(1, 7)


def to_day(col: Column) -> Column:
    """Calendar day of a timestamp (in the session zone) or of a date text."""
    return F.to_date(col)


def date_spine(spark: SparkSession, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row per day from ``start`` up to ``end``, end excluded.

    Returns no rows when ``end <= start``. The days are generated on the
    executors from a one-row frame; the calendar is a few thousand rows.
    """
    start_d = dt.date.fromisoformat(str(start))
    end_d = dt.date.fromisoformat(str(end))
    if end_d <= start_d:
        return spark.range(0).select(F.lit(None).cast("date").alias("date_day")).limit(0)
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.lit(start_d),
                F.date_sub(F.lit(end_d), 1),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("date_day")
    )


def calendar_columns(day: Column) -> list[Column]:
    """The nine calendar attributes of a date column."""
    parts = extract_date_parts(day)
    return [
        format_date(day, "%Y%m%d").alias("date_id"),
        format_date(day, "%Y-%m-%d").alias("date_day"),
        parts["year"].cast("bigint").alias("year"),
        format_date(day, "%Y-%m").alias("year_month"),
        zero_pad(parts["month"], 2).alias("month"),
        parts["day"].cast("bigint").alias("day"),
        format_date(day, "%B").alias("month_name"),
        format_date(day, "%A").alias("day_of_week"),
        is_weekend(day).alias("is_weekend"),
    ]
