"""Engagement reports over the clean events table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.calendar import iso_week, iso_year, utc_day, utc_hour, week_start
from readerpulse.plans.ordering import asc_first, asc_last, desc
from readerpulse.schemas import OUTLIER_SECONDS


def _devices(name: str):
    return F.count_distinct("deviceid").alias(name)


def total_events(events: DataFrame) -> DataFrame:
    """Clean event count."""
    return events.agg(F.count(F.lit(1)).alias("total_events"))


def events_by_type(events: DataFrame) -> DataFrame:
    """Events per event type."""
    return (events.groupBy("eventname").agg(F.count(F.lit(1)).alias("event_count"))
            .orderBy(*desc("event_count"), *asc_last("eventname")))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct active devices per day; events without a time form one NULL day."""
    return events.groupBy(utc_day("event_ts").alias("day")).agg(_devices("dau")).orderBy(*asc_first("day"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Distinct active devices per ISO calendar week (not rolling)."""
    day = utc_day("event_ts")
    return (events.groupBy(iso_year(day).alias("year"), iso_week(day).alias("week"))
            .agg(_devices("wau")).orderBy(*asc_first("year", "week")))


def monthly_active_users(events: DataFrame) -> DataFrame:
    """Distinct active devices per calendar month."""
    day = utc_day("event_ts")
    return (events.groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
            .agg(_devices("mau")).orderBy(*asc_first("year", "month")))


def timespent_by_type(events: DataFrame) -> DataFrame:
    """Mean and largest time spent per event type, unrounded."""
    return events.groupBy("eventname").agg(F.avg("timespent").alias("avg_time"),
                                           F.max("timespent").alias("max_time"))


def timespent_outliers(events: DataFrame, threshold: float = OUTLIER_SECONDS) -> DataFrame:
    """Events whose time spent is strictly above ``threshold`` seconds."""
    return events.agg(F.count_if(F.col("timespent") > F.lit(threshold)).alias("outliers"))


def top_active_users(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` devices with most events and their total time; ties by device id."""
    return (events.groupBy("deviceid")
            .agg(F.count(F.lit(1)).alias("total_events"), F.sum("timespent").alias("total_time"))
            .orderBy(*desc("total_events"), *asc_last("deviceid")).limit(k))


def hourly_activity_profile(events: DataFrame) -> DataFrame:
    """Events, active devices and mean time by hour of day and event type."""
    return (events.groupBy(utc_hour("event_ts").alias("hour"), "eventname")
            .agg(F.count(F.lit(1)).alias("events"), _devices("devices"), F.avg("timespent").alias("avg_time"))
            .orderBy(*asc_first("hour", "eventname")))


def device_activity_summary(events: DataFrame) -> DataFrame:
    """One activity profile per device, summed up from its days."""
    days = events.groupBy("deviceid", utc_day("event_ts").alias("day")).agg(
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.sum("timespent").alias("total_time"))
    return days.groupBy("deviceid").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("events").alias("events"), F.count("day").alias("active_days"),
        F.count_distinct(week_start("day")).alias("active_weeks"),
        F.sum("total_time").alias("total_time"))


def active_days(events: DataFrame) -> DataFrame:
    """One row per device and UTC day with events; ``event_ts`` is the start of the day.

    Events without a time give one row with a NULL ``event_ts``. Reports that
    only ask on which days a device was active read this in place of events.
    """
    return events.select("deviceid", F.date_trunc("day", "event_ts").alias("event_ts")).distinct()


def device_days(events: DataFrame) -> DataFrame:
    """Distinct (device, day) pairs of timed events: the base of active-device counts."""
    return events.where(F.col("event_ts").isNotNull()).select(
        "deviceid", utc_day("event_ts").alias("day")).distinct()


def rolling_7day_active_users(events: DataFrame, window_days: int = 7) -> DataFrame:
    """For each day in the activity span, distinct devices active in the trailing window.

    A device counts from each active day until ``window_days`` later or its
    next active day, if that is sooner, so it never counts twice. The running
    sum of those starts and ends over the calendar of the span is the count.
    """
    dd = device_days(events)
    until = F.least(F.date_add("day", window_days), F.lead("day").over(Window.partitionBy("deviceid").orderBy("day")))
    turns = dd.select("day", until.alias("until")).select(F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
    changes = turns.groupBy("day").agg(F.sum("change").alias("change"))
    span = dd.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day"))  # one row per calendar day
    return calendar.join(changes, "day", "left").select("day", running.alias("active_7d")).orderBy("day")


def stickiness_dau_mau(events: DataFrame) -> DataFrame:
    """Per month: distinct devices, mean daily active devices over days with events, and their ratio."""
    dd = device_days(events).withColumns({"year": F.year("day"), "month": F.month("day")})
    daily = dd.groupBy("year", "month", "day").agg(F.count(F.lit(1)).alias("dau"))
    avg_dau = daily.groupBy("year", "month").agg(F.avg("dau").alias("avg_dau"))
    mau = dd.groupBy("year", "month").agg(_devices("mau"))
    return (mau.join(avg_dau, ["year", "month"])
            .select("year", "month", "mau", "avg_dau", (F.col("avg_dau") / F.col("mau")).alias("stickiness"))
            .orderBy("year", "month"))


def engagement_concentration(events: DataFrame, fractions: tuple[float, ...] = (0.01, 0.1, 0.5)) -> DataFrame:
    """Share of all events produced by the top fractions of devices by event count.

    Devices are reduced to a histogram of event counts (how many devices have
    exactly n events). A histogram has at most sqrt(2N) rows for N events, so
    the running total over it is small whatever the data size, and ties need
    no ranking: tied devices contribute equal counts.
    """
    per_device = events.groupBy("deviceid").agg(F.count(F.lit(1)).alias("n"))
    hist = per_device.groupBy("n").agg(F.count(F.lit(1)).alias("devices"))
    before = Window.orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("before", F.coalesce(F.sum("devices").over(before), F.lit(0)))
    total_devices = per_device.agg(F.count(F.lit(1))).scalar()
    total_events = events.agg(F.count(F.lit(1))).scalar()
    frac = hist.select("*", F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("top_fraction"))
    # Exact decimal product: 0.1 * 30 in floating point would round up to 4 devices.
    k = F.ceil(F.col("top_fraction").cast("decimal(20,10)") * total_devices)
    take = F.greatest(F.least(F.col("devices"), k - F.col("before")), F.lit(0))
    out = frac.groupBy("top_fraction").agg(F.sum(take * F.col("n")).cast("bigint").alias("events"))
    return (out.where(total_devices > 0)
            .select("top_fraction", k.cast("bigint").alias("devices"),
                    "events", (F.col("events") / total_events).alias("share"))
            .orderBy("top_fraction"))


def top_content(events: DataFrame, content: DataFrame, k: int = 10, event: str = "Opened") -> DataFrame:
    """The ``k`` most opened articles with reach, time and article attributes.

    The ranking runs on events alone. Only the ``k`` winners are broadcast to
    the articles, and only the attributes found there come back.
    """
    ranked = (events.where(F.col("eventname") == event).groupBy("content_id")
              .agg(F.count(F.lit(1)).alias("opens"), _devices("devices"), F.sum("timespent").alias("total_time"))
              .orderBy(*desc("opens", "devices"), *asc_last("content_id")).limit(k))
    attrs = content.select(F.col("_id").alias("content_id"), "author", "newsLanguage")
    found = attrs.join(F.broadcast(ranked.select("content_id")), "content_id")
    return (ranked.join(F.broadcast(found), "content_id", "left")
            .select("content_id", "opens", "devices", "total_time", "author", "newsLanguage")
            .orderBy(*desc("opens", "devices"), *asc_last("content_id")))


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per device, sessions of events split wherever the gap between consecutive events exceeds ``gap_minutes``.

    Time is cut into buckets as long as the gap. Two events in one bucket are
    less than a gap apart, so only a bucket's first event can open a session:
    it does when the device's previous event (the latest of its previous
    non-empty bucket) is more than a gap earlier. Events are first reduced to
    one row per (device, bucket) with partial aggregation; the window that
    numbers sessions then holds at most one row per bucket of a device's
    active span, however many events the device has.
    """
    gap = gap_minutes * 60 * 1_000_000
    timed = events.where(F.col("event_ts").isNotNull()).select(
        "deviceid", "content_id", F.unix_micros("event_ts").alias("us"))
    timed = timed.withColumn("bucket", F.floor(F.col("us") / F.lit(gap)))
    buckets = timed.groupBy("deviceid", "bucket").agg(
        F.min("us").alias("first_us"), F.max("us").alias("last_us"), F.count(F.lit(1)).alias("n"))
    by_time = Window.partitionBy("deviceid").orderBy("bucket")
    opens = (F.lag("last_us").over(by_time).isNull()
             | (F.col("first_us") - F.lag("last_us").over(by_time) > F.lit(gap)))
    numbered = buckets.withColumn("opens", opens.cast("int")).withColumn(
        "session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    per_session = numbered.groupBy("deviceid", "session").agg(
        F.min("first_us").alias("start_us"), F.max("last_us").alias("end_us"), F.sum("n").alias("events"))
    articles = (timed.select("deviceid", "bucket", "content_id").distinct()
                .join(numbered.select("deviceid", "bucket", "session"), ["deviceid", "bucket"])
                .groupBy("deviceid", "session").agg(F.count_distinct("content_id").alias("articles")))
    # Both sides have a row for each session, so neither is small enough to broadcast.
    return (per_session.join(articles.hint("merge"), ["deviceid", "session"])
            .select("deviceid", F.timestamp_micros("start_us").alias("session_start"),
                    F.timestamp_micros("end_us").alias("session_end"),
                    ((F.col("end_us") - F.col("start_us")) / F.lit(1e6)).alias("duration_seconds"),
                    F.col("events").cast("bigint").alias("events"), F.col("articles").cast("bigint").alias("articles")))
