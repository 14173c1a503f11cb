"""Reports on how readership moves: fresh articles, rising articles, and how far devices take an article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.calendar import utc_day
from readerpulse.operators.joins import broadcast_if_small

FUNNEL_STEPS = ("Shown", "Opened", "Front", "Back", "Shared")


def content_freshness(events: DataFrame, content: DataFrame, hours: int = 24) -> DataFrame:
    """Per day and content language: opens, and those within ``hours`` after the article was created.

    Opens of unknown articles, and opens or articles without a time, are left
    out, because the article's age is unknown. An open before its article's
    creation counts as an open, never as a fresh one.
    """
    opens = events.where((F.col("eventname") == "Opened") & F.col("event_ts").isNotNull()).select("content_id", "event_ts")
    articles = content.where(F.col("createdAt").isNotNull()).select(
        F.col("_id").alias("content_id"), "createdAt", "newsLanguage")
    age = F.unix_micros("event_ts") - F.unix_micros("createdAt")
    return (opens.join(broadcast_if_small(articles), "content_id")
            .groupBy(utc_day("event_ts").alias("day"), "newsLanguage")
            .agg(F.count(F.lit(1)).alias("opens"), F.count_if(age.between(0, hours * 3_600_000_000)).alias("fresh_opens"))
            .withColumn("fresh_share", F.col("fresh_opens") / F.col("opens")))


def trending_articles(events: DataFrame, k: int = 10) -> DataFrame:
    """For each day, the ``k`` articles whose distinct readers rose most over the calendar day before.

    Ties go to the article with more readers, then to the smaller id. Days on
    which no article rose are absent.
    """
    opens = events.where((F.col("eventname") == "Opened") & F.col("event_ts").isNotNull())
    readers = (opens.select(utc_day("event_ts").alias("day"), "content_id", "deviceid").distinct()
               .groupBy("day", "content_id").agg(F.count(F.lit(1)).alias("readers")))
    by_day = Window.partitionBy("content_id").orderBy("day")
    before = F.when(F.lag("day").over(by_day) == F.date_sub("day", 1), F.lag("readers").over(by_day))
    rises = (readers.withColumn("previous_readers", F.coalesce(before, F.lit(0)))
             .withColumn("rise", F.col("readers") - F.col("previous_readers")).where("rise > 0"))
    best = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("readers"), "content_id")
    return rises.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "day", "rank", "content_id", "readers", "previous_readers", "rise")


def steps_reached(events: DataFrame) -> DataFrame:
    """Per device, how many of its articles reached each funnel step (columns step1, step2, ...).

    A device takes an article to a step when it has one event for every step
    up to there, at times that never decrease. The earliest time at which a
    step can be reached follows from the earliest time of the step before.
    """
    pair = Window.partitionBy("deviceid", "content_id")
    reached = events.where(F.col("event_ts").isNotNull()).groupBy("deviceid", "content_id", "event_ts").agg(
        *[F.bool_or(F.col("eventname") == name).alias(f"is{i}") for i, name in enumerate(FUNNEL_STEPS, 1)])
    for i in range(1, len(FUNNEL_STEPS) + 1):
        possible = F.col(f"is{i}") if i == 1 else F.col(f"is{i}") & (F.col("event_ts") >= F.col(f"at{i - 1}"))
        reached = reached.withColumn(f"at{i}", F.min(F.when(possible, F.col("event_ts"))).over(pair))
    steps = range(1, len(FUNNEL_STEPS) + 1)
    pairs = reached.groupBy("deviceid", "content_id").agg(*[F.max(f"at{i}").alias(f"at{i}") for i in steps])
    return pairs.groupBy("deviceid").agg(*[F.count(f"at{i}").alias(f"step{i}") for i in steps])


def ordered_funnel(devices: DataFrame) -> DataFrame:
    """Per platform and funnel step: the (device, article) pairs that reached it, and their share of those shown.

    ``devices`` has the columns of :func:`steps_reached` and the platform, NULL
    for unknown devices. Platforms without any pair at the first step are absent.
    """
    steps = range(1, len(FUNNEL_STEPS) + 1)
    totals = devices.groupBy("platform").agg(*[F.sum(f"step{i}").alias(f"step{i}") for i in steps]).where("step1 > 0")
    rows = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(name).alias("eventname"), F.col(f"step{i}").alias("pairs"))
                     for i, name in enumerate(FUNNEL_STEPS, 1)])
    return totals.select("platform", "step1", F.inline(rows)).select(
        "platform", "step", "eventname", "pairs", (F.col("pairs") / F.col("step1")).alias("share_of_shown"))


def unusual_days(active: DataFrame) -> DataFrame:
    """Days on which a platform's active devices (``platform``, ``day``, ``dau``) depart from the same weekday before.

    A day is compared with the median of the four weeks before. How far its ratio may lie from the platform's median
    ratio follows from the median distance, which a single odd day cannot shift. A day without a row counts 0.
    """
    active = active.where(F.col("day").isNotNull()).select("platform", "day", "dau")
    earlier = active.select("platform", F.explode(F.array(*[F.date_add("day", 7 * w) for w in range(1, 5)])).alias("day"), "dau")
    latest = active.agg(F.max("day")).first()[0]
    base = earlier.where(F.col("day") <= F.lit(latest).cast("date")).groupBy("platform", "day").agg(
        F.median("dau").alias("expected"), F.count(F.lit(1)).alias("weeks")).where("weeks = 4")
    now = active.withColumnsRenamed({"platform": "p", "day": "d"})
    judged = base.join(now, base["platform"].eqNullSafe(now["p"]) & (base["day"] == now["d"]), "left").select(
        "platform", "day", F.coalesce("dau", F.lit(0)).alias("dau"), "expected")
    platform = Window.partitionBy("platform")  # one row a day
    judged = judged.withColumn("ratio", F.col("dau") / F.col("expected"))
    judged = judged.withColumn("off", F.abs(F.col("ratio") - F.median("ratio").over(platform)))
    judged = judged.withColumn("spread", F.median("off").over(platform))
    return judged.select("platform", "day", "dau", "expected", "ratio",
                         ((F.col("spread") >= 1e-9) & (0.6745 * F.col("off") > 3.5 * F.col("spread"))).alias("unusual"))
