"""Sort helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def asc_first(*cols: str) -> list[Column]:
    """Ascending, NULL first."""
    return [F.asc_nulls_first(c) for c in cols]


def asc_last(*cols: str) -> list[Column]:
    """Ascending, NULL last."""
    return [F.asc_nulls_last(c) for c in cols]


def desc(*cols: str) -> list[Column]:
    """Descending, NULL last."""
    return [F.desc_nulls_last(c) for c in cols]
