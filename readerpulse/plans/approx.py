"""Approximate reports for large volumes: HyperLogLog++ distinct counts and
Greenwald-Khanna quantiles, both mergeable sketches that Spark aggregates
partially on each task before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.calendar import utc_day
from readerpulse.operators.joins import broadcast_if_small
from readerpulse.plans.combined import category_tokens
from readerpulse.plans.ordering import asc_first, asc_last, desc

# Relative standard error of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct active devices per day (NULL day included)."""
    return (events.groupBy(utc_day("event_ts").alias("day"))
            .agg(F.approx_count_distinct("deviceid", rsd).cast("double").alias("dau_estimate"))
            .orderBy(*asc_first("day")))


def approx_devices_per_category(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct devices reached per category token."""
    return (category_tokens(fact, "deviceid").groupBy("category")
            .agg(F.approx_count_distinct("deviceid", rsd).cast("double").alias("devices_estimate"))
            .orderBy(*desc("devices_estimate"), *asc_last("category")))


def timespent_quantiles_by_type(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time spent per event type."""
    q = F.percentile_approx("timespent", [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy("eventname").agg(q.alias("q"))
            .select("eventname", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
            .orderBy("eventname"))


def content_age_at_view_quantiles(events: DataFrame, content: DataFrame, event: str = "Opened",
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """How old articles are when opened: exact open count, approximate median and p90 age in hours."""
    opened = events.where((F.col("eventname") == event) & F.col("event_ts").isNotNull()).select(
        "content_id", "event_ts")
    articles = content.where(F.col("createdAt").isNotNull()).select(
        F.col("_id").alias("content_id"), "createdAt", "newsLanguage")
    aged = opened.join(broadcast_if_small(articles), "content_id").select(
        "newsLanguage", ((F.unix_micros("event_ts") - F.unix_micros("createdAt")) / F.lit(3.6e9)).alias("age"))
    q = F.percentile_approx("age", [0.5, 0.9], accuracy)
    return (aged.groupBy("newsLanguage").agg(F.count(F.lit(1)).alias("opens"), q.alias("q"))
            .select("newsLanguage", "opens", F.col("q")[0].alias("p50_hours"), F.col("q")[1].alias("p90_hours"))
            .orderBy(*desc("opens"), *asc_last("newsLanguage")))


def approx_top_content(events: DataFrame, share: float = 0.005) -> DataFrame:
    """Articles drawing more than ``share`` of all events, with their event counts.

    Counting per article is one aggregate with partial aggregation on every
    task; the total is a scalar subquery, so nothing passes through the driver.
    """
    total = events.agg(F.count(F.lit(1))).scalar()
    counts = events.groupBy("content_id").agg(F.count(F.lit(1)).alias("events_estimate"))
    return (counts.where(F.col("events_estimate") > F.lit(share) * total)
            .orderBy(*desc("events_estimate"), *asc_last("content_id")))


SKETCH_BITS = 14  # 16,384 registers: a standard error of 0.8 %, also for merged days


def daily_reach(events: DataFrame) -> DataFrame:
    """One mergeable sketch of the active devices of each day."""
    return events.where(F.col("event_ts").isNotNull()).groupBy(utc_day("event_ts").alias("day")).agg(
        F.hll_sketch_agg("deviceid", F.lit(SKETCH_BITS)).alias("devices"))


def month_ranges(days: DataFrame) -> DataFrame:
    """Every range (first_day, last_day) from the start of a month with a ``day`` to the end of the same or a later one."""
    months = days.select(F.trunc("day", "month").alias("first_day")).distinct()
    ends = months.agg(F.collect_list(F.last_day("first_day")).alias("ends")).first().ends  # one value a month
    later = F.filter(F.array(*map(F.lit, ends)).cast("array<date>"), lambda end: end >= F.col("first_day"))
    return months.select("first_day", F.explode(later).alias("last_day"))


def reach_by_date_range(daily: DataFrame, ranges: DataFrame | None = None) -> DataFrame:
    """Estimated distinct devices in each of ``ranges`` (first_day, last_day), from the sketches of :func:`daily_reach`."""
    ranges = (month_ranges(daily) if ranges is None else ranges.select("first_day", "last_day").distinct())
    days = ranges.select("*", F.explode_outer(F.when(F.col("first_day") <= F.col("last_day"), F.sequence("first_day", "last_day"))).alias("day"))
    merged = days.join(daily, "day", "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("devices").alias("devices"))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("devices"), F.lit(0)).cast("double").alias("devices_estimate"))
