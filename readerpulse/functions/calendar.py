"""Calendar keys. Timestamps are read in the session zone, which jobs pin to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def utc_hour(ts: str | Column) -> Column:
    """Hour of day (0-23) of a timestamp."""
    return F.hour(_col(ts))


def week_start(day: str | Column) -> Column:
    """Monday of the ISO week holding ``day``; a stable key across years."""
    return F.trunc(_col(day), "week")


def iso_year(day: str | Column) -> Column:
    """ISO 8601 week-numbering year, so 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(day)).cast("int")


def iso_week(day: str | Column) -> Column:
    """ISO 8601 week number (1-53)."""
    return F.weekofyear(_col(day))
