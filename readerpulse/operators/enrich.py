"""The event fact: every clean event with its device and article attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readerpulse.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, join_devices
from readerpulse.schemas import FACT_COLUMNS

USER_SIDE = {"user_lang": T.StringType(), "district": T.StringType(), "platform": T.StringType(),
             "install_dt": T.DateType(), "campaign_id": T.StringType()}
CONTENT_SIDE = {"content_lang": T.StringType(), "categories_array": T.ArrayType(T.StringType()),
                "author": T.StringType()}


def user_dimension(users: DataFrame) -> DataFrame:
    return users.select("deviceid", F.col("lang").alias("user_lang"), "district", "platform",
                        "install_dt", "campaign_id")


def content_dimension(content: DataFrame) -> DataFrame:
    return content.select(F.col("_id").alias("content_id"), F.col("newsLanguage").alias("content_lang"),
                          "categories_array", "author")


def enrich(events: DataFrame, users: DataFrame | None, content: DataFrame | None,
           max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Left-join clean events to clean users and clean content.

    Both dimensions are unique on their keys, so the row count equals the
    event count; an unmatched event gets NULL attributes (never defaults).
    A dimension passed as ``None`` is not joined and its columns are NULL:
    callers use this when a report reads no column of that side, sparing a
    join of the largest table.
    """
    fact = events
    if users is not None:
        fact = join_devices(fact, user_dimension(users), max_broadcast_bytes)
    else:
        fact = fact.withColumns({c: F.lit(None).cast(t) for c, t in USER_SIDE.items()})
    if content is not None:
        fact = fact.join(broadcast_if_small(content_dimension(content), max_broadcast_bytes), "content_id", "left")
    else:
        fact = fact.withColumns({c: F.lit(None).cast(t) for c, t in CONTENT_SIDE.items()})
    return fact.select(*FACT_COLUMNS)


def with_record_in_force(events: DataFrame, history: DataFrame) -> DataFrame:
    """Clean events with the version of their device's record that was in force when they happened.

    A version is in force from its install date on, and the latest such version counts; before the first, or at an
    unknown time, it is version 1. Devices without history have NULLs. The versions of a device, at most one a landed
    file, travel as one row, so no event is repeated.
    """
    attributes = ["lang", "district", "platform", "install_dt", "campaign_id"]
    version = F.struct(F.col("install_dt").alias("since"), "version", *attributes)
    versions = history.groupBy("deviceid").agg(F.collect_list(version).alias("versions"))
    day = F.to_date("event_ts")
    held = F.coalesce(F.array_max(F.filter("versions", lambda v: v.since <= day)), F.get(F.filter("versions", lambda v: v.version == 1), F.lit(0)))
    joined = join_devices(events, versions).withColumn("held", held)
    return joined.select("deviceid", "content_id", "eventtimestamp", "eventname", "event_ts", "timespent",
                         *[F.col(f"held.{c}").alias(c) for c in ["version", *attributes]])
