"""Lenient text-to-type parsing: unreadable input becomes NULL, never an error.

All parsing stays in built-in expressions (``try_cast``, regular expressions)
so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the timestamp range every engine and client can represent.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

# Whole epoch milliseconds: optional sign and digits, blanks around ignored.
_EPOCH_MILLIS_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
# A yyyy-mm-dd date, optionally followed by a time part that is ignored.
_DATE_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?$"
# ISO date-time with T or space, optional fraction and optional Z.
_ISO_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis(text: str | Column) -> Column:
    """A whole number, such as epoch milliseconds, from text (sign and digits, blanks around ignored); else NULL.

    Text that is written as the number itself is told by its cast; only other text needs the slower pattern.
    """
    c = _col(text)
    number = c.try_cast("bigint")
    return F.when(number.cast("string") == c, number).otherwise(F.regexp_extract(c, _EPOCH_MILLIS_TEXT, 1).try_cast("bigint"))


def millis_to_timestamp(millis: str | Column) -> Column:
    """Epoch milliseconds to a timestamp; NULL outside years 1-9999."""
    m = _col(millis)
    return F.when(m.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), F.timestamp_millis(m))


def with_event_time(df: DataFrame, src: str = "eventtimestamp", dst: str = "event_ts") -> DataFrame:
    """Add ``dst``, the timestamp of epoch-millisecond text ``src``.

    The text is parsed once in its own projection, so the range check and the
    conversion reuse one parsed value.
    """
    parsed = f"_{dst}_millis"
    return df.withColumn(parsed, epoch_millis(src)).withColumn(dst, millis_to_timestamp(parsed)).drop(parsed)


def epoch_millis_timestamp(text: str | Column) -> Column:
    """Epoch-millisecond text to a timestamp; NULL if unreadable or out of range."""
    return millis_to_timestamp(epoch_millis(text))


def strict_date(text: str | Column) -> Column:
    """A valid ``yyyy-mm-dd`` date (a trailing time part ignored), else NULL."""
    day = F.regexp_extract(_col(text), _DATE_TEXT, 1).try_cast("date")
    return F.when(day >= F.lit("0001-01-01").cast("date"), day)


def iso_timestamp(text: str | Column) -> Column:
    """ISO ``yyyy-mm-dd[T ]hh:mm:ss[.fff][Z]`` text to a UTC timestamp, else NULL."""
    c = _col(text)
    return F.when(c.rlike(_ISO_TIMESTAMP_TEXT), c.try_cast("timestamp"))


def lenient_double(text: str | Column) -> Column:
    """Text to double; unreadable text becomes NULL."""
    return _col(text).try_cast("double")


def zero_if_missing(value: str | Column) -> Column:
    """NULL or NaN becomes 0.0; negatives and outliers pass through."""
    v = _col(value)
    return F.when(v.isNull() | F.isnan(v), F.lit(0.0)).otherwise(v)
