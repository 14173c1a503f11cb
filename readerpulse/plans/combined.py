"""Reports over the event fact (events joined to devices and articles).

Those that sum over events also take rows that stand for several events each:
``n`` of them, with their total ``timespent``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readerpulse.functions.calendar import utc_day
from readerpulse.operators.joins import broadcast_if_small
from readerpulse.plans.ordering import asc_first, asc_last, desc


def _rows(name: str):
    return F.count(F.lit(1)).alias(name)


def events_in(rows: DataFrame) -> Column:
    """The number of events in ``rows``, which may stand for several each."""
    return F.sum("n") if "n" in rows.columns else F.count(F.lit(1))


def _devices(name: str):
    return F.count_distinct("deviceid").alias(name)


def _counted(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "n"]


def category_tokens(fact: DataFrame, *cols: str) -> DataFrame:
    """One row per (event, category token); repeated tokens repeat, NULL lists vanish."""
    return fact.select(*cols, F.explode("categories_array").alias("category"))


def funnel(fact: DataFrame, segment: str) -> DataFrame:
    """Plain event counts per segment value and event type (no step order)."""
    return (fact.groupBy(segment, "eventname").agg(events_in(fact).alias("events"))
            .orderBy(*asc_first(segment), *desc("events"), *asc_last("eventname")))


def funnel_by_platform(fact: DataFrame) -> DataFrame:
    """Events per platform (NULL for unknown devices) and event type."""
    return funnel(fact, "platform")


def funnel_by_campaign(fact: DataFrame) -> DataFrame:
    """Events per acquisition campaign (NULL for unknown devices) and event type."""
    return funnel(fact, "campaign_id")


def funnel_by_content_language(fact: DataFrame) -> DataFrame:
    """Events per content language (NULL for unknown articles) and event type."""
    return funnel(fact, "content_lang")


def category_engagement(fact: DataFrame) -> DataFrame:
    """Interactions and mean time (2 decimals, half up) per category token."""
    tokens = category_tokens(fact, "timespent", *_counted(fact))
    return (tokens.groupBy("category")
            .agg(events_in(tokens).alias("interactions"), F.round(F.sum("timespent") / events_in(tokens), 2).alias("avg_time"))
            .orderBy(*desc("interactions"), *asc_last("category")))


def device_totals(events: DataFrame, *attributes: str) -> DataFrame:
    """Events, events with a time spent, and their total time for each device.

    ``attributes`` names device columns (one value per device) to keep.
    """
    return events.groupBy("deviceid", *attributes).agg(
        _rows("events"), F.count("timespent").alias("timed"), F.sum("timespent").alias("time"))


def campaign_totals(devices: DataFrame) -> DataFrame:
    """Campaign effectiveness from one row of totals per device."""
    mean = F.try_divide(F.sum("time"), F.sum("timed"))
    return (devices.groupBy("campaign_id")
            .agg(_rows("users"), F.sum("events").alias("total_events"), F.round(mean, 2).alias("avg_timespent"))
            .orderBy(*desc("users"), *asc_last("campaign_id")))


def campaign_effectiveness(fact: DataFrame) -> DataFrame:
    """Active devices, events and mean time per event by campaign; unknown devices are NULL, not organic."""
    return campaign_totals(device_totals(fact, "campaign_id"))


def platform_totals(devices: DataFrame) -> DataFrame:
    """Active devices, events and time per platform, from one row of totals per device."""
    return (devices.groupBy("platform")
            .agg(_rows("users"), F.sum("events").alias("total_events"), F.sum("time").alias("total_time"))
            .withColumn("avg_timespent", F.col("total_time") / F.col("total_events"))
            .orderBy(*desc("users"), *asc_last("platform")))


def dau_by_platform(fact: DataFrame) -> DataFrame:
    """Distinct active devices per day and platform."""
    return (fact.groupBy(utc_day("event_ts").alias("day"), "platform").agg(_devices("dau"))
            .orderBy(*asc_first("day", "platform")))


def author_engagement(fact: DataFrame) -> DataFrame:
    """Articles viewed, reach, events and time per author."""
    return (fact.groupBy("author")
            .agg(F.count_distinct("content_id").alias("articles_viewed"), _devices("devices"),
                 events_in(fact).alias("events"), F.sum("timespent").alias("total_time"))
            .orderBy(*desc("events"), *asc_last("author")))


def language_match_matrix(fact: DataFrame) -> DataFrame:
    """Events and devices per (user language, content language)."""
    return (fact.groupBy("user_lang", "content_lang").agg(events_in(fact).alias("events"), _devices("devices"))
            .orderBy(*desc("events"), *asc_last("user_lang", "content_lang")))


def category_daily_trend(fact: DataFrame) -> DataFrame:
    """Interactions and reach per category per day."""
    day = F.col("day") if "day" in fact.columns else utc_day("event_ts").alias("day")
    tokens = category_tokens(fact, "deviceid", day, *_counted(fact))
    return (tokens.groupBy("day", "category").agg(events_in(tokens).alias("interactions"), _devices("devices"))
            .orderBy(*asc_first("day"), *desc("interactions"), *asc_last("category")))


def new_vs_returning_daily(fact: DataFrame) -> DataFrame:
    """Each day's active devices split by install date: that day, earlier, or unknown/later."""
    pairs = (fact.where(F.col("event_ts").isNotNull())
             .select(utc_day("event_ts").alias("day"), "deviceid", "install_dt").distinct())
    return (pairs.groupBy("day").agg(
        _rows("dau"),
        F.count_if(F.col("install_dt") == F.col("day")).alias("new_devices"),
        F.count_if(F.col("install_dt") < F.col("day")).alias("returning_devices"),
        F.count_if(F.col("install_dt").isNull() | (F.col("install_dt") > F.col("day"))).alias("unknown_install"))
        .orderBy("day"))


def activation_by_install_day(users: DataFrame, events: DataFrame) -> DataFrame:
    """Per install date: installs, those ever active, those active on the install day.

    Events are first reduced to distinct (device, day) pairs, so the join to
    users carries one row per active device-day, not one per event.
    """
    days = events.select("deviceid", utc_day("event_ts").alias("day")).distinct()
    per_device = (days.join(broadcast_if_small(users.select("deviceid", "install_dt")), "deviceid")
                  .groupBy("deviceid")
                  .agg(F.bool_or(F.coalesce(F.col("day") == F.col("install_dt"), F.lit(False))).alias("same_day")))
    return (users.select("deviceid", "install_dt").join(per_device, "deviceid", "left")
            .groupBy("install_dt")
            .agg(_rows("installs"), F.count("same_day").alias("activated"),
                 F.count_if(F.col("same_day")).alias("same_day"))
            .orderBy(*asc_first("install_dt")))
