"""Column expressions shared by the cleaning steps and the reports."""

from readerpulse.functions.calendar import iso_week, iso_year, utc_day, utc_hour, week_start
from readerpulse.functions.parsing import (
    epoch_millis_timestamp,
    iso_timestamp,
    lenient_double,
    strict_date,
    zero_if_missing,
)

__all__ = [
    "epoch_millis_timestamp", "iso_timestamp", "lenient_double", "strict_date",
    "zero_if_missing", "iso_week", "iso_year", "utc_day", "utc_hour", "week_start",
]
