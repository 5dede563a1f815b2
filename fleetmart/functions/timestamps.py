"""Timestamp parsing and canonical text forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of an instant inside surrogate keys: microseconds, UTC session.
KEY_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def parse_timestamp(col: Column | str) -> Column:
    """ISO-8601 text to an instant.

    ``Z`` and numeric offsets are applied, text without a zone is read in the
    session zone (UTC), NULL stays NULL. With ANSI mode on, malformed text
    fails the query instead of silently becoming NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("timestamp")


def timestamp_key_text(col: Column | str) -> Column:
    """The instant as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in the session zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, KEY_TIMESTAMP_FORMAT)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
