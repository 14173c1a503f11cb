"""Retention, churn and cohort reports over the event fact.

Every report first reduces the fact to one row per device (retention) or per
device-week (churn). Those reductions are hash aggregates with partial
aggregation, so a device holding a large share of all events costs no more
than any other once reduced; windows then run over at most one row per
active week of a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readerpulse.functions.calendar import utc_day, week_start
from readerpulse.plans.ordering import asc_first, asc_last, desc

# Retention windows in days after install, inclusive.
RETENTION_WINDOWS = {"d1": (1, 1), "w1": (1, 7), "m1": (1, 30)}


def _rows(name: str):
    return F.count(F.lit(1)).alias(name)


def days_after_install(fact: DataFrame):
    """Calendar days from install date to the event's date (NULL if either is unknown)."""
    return F.datediff(utc_day("event_ts"), F.col("install_dt"))


def device_retention(fact: DataFrame, windows: dict[str, tuple[int, int]] = RETENTION_WINDOWS,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per device in the fact with a retained flag per window.

    A flag is NULL when the device has no install date or no timed event in
    reach, which counts as not retained. ``carry`` names device attributes
    (one value per device) to keep, such as ``campaign_id``.
    """
    offset = days_after_install(fact)
    flags = [F.bool_or(offset.between(lo, hi)).alias(name) for name, (lo, hi) in windows.items()]
    return fact.groupBy("deviceid", *carry).agg(*flags)


def _share(flag: str):
    return F.try_divide(F.count_if(F.col(flag)), F.count(F.lit(1))).cast("double")


def retention(fact: DataFrame, lo: int, hi: int, name: str) -> DataFrame:
    """Share of active devices with an event ``lo``..``hi`` days after install."""
    return device_retention(fact, {"r": (lo, hi)}).agg(_share("r").alias(name))


def retention_d1(fact: DataFrame) -> DataFrame:
    """Share of active devices with an event exactly one day after install."""
    return retention(fact, 1, 1, "d1_retention")


def retention_w1(fact: DataFrame) -> DataFrame:
    """Share of active devices with an event 1 to 7 days after install."""
    return retention(fact, 1, 7, "w1_retention")


def retention_m1(fact: DataFrame) -> DataFrame:
    """Share of active devices with an event 1 to 30 days after install."""
    return retention(fact, 1, 30, "m1_retention")


def retention_all_windows(fact: DataFrame) -> DataFrame:
    """Day-1, week-1 and month-1 retention from one pass over the fact."""
    per = device_retention(fact)
    return per.agg(*[_share(n).alias(f"{n}_retention") for n in RETENTION_WINDOWS])


def retention_by_campaign(fact: DataFrame) -> DataFrame:
    """Retention of active devices per acquisition campaign."""
    per = device_retention(fact, carry=("campaign_id",))
    return (per.groupBy("campaign_id")
            .agg(_rows("devices"), *[_share(n).alias(f"{n}_retention") for n in RETENTION_WINDOWS])
            .orderBy(*desc("devices"), *asc_last("campaign_id")))


def retention_by_install_week(fact: DataFrame) -> DataFrame:
    """Install-week cohorts of active devices with retained counts per window."""
    per = device_retention(fact, carry=("install_dt",))
    return (per.groupBy(week_start("install_dt").alias("cohort_week"))
            .agg(_rows("devices"), *[F.count_if(F.col(n)).alias(f"retained_{n}") for n in RETENTION_WINDOWS])
            .orderBy(*asc_first("cohort_week")))


def retention_curve(fact: DataFrame, days: int = 30) -> DataFrame:
    """For each day 1..``days`` after install, the share of active devices active that exact day."""
    offset = days_after_install(fact)
    returns = (fact.select("deviceid", offset.alias("day_n")).where(F.col("day_n").between(1, days))
               .distinct().groupBy("day_n").agg(_rows("active")))
    denominator = fact.agg(F.count_distinct("deviceid")).scalar()
    spark = fact.sparkSession
    day_n = spark.range(1, days + 1).select(F.col("id").cast("int").alias("day_n"))
    return (day_n.join(returns, "day_n", "left").where(denominator > 0)
            .select("day_n", F.coalesce("active", F.lit(0)).cast("bigint").alias("active"))
            .withColumn("share", (F.col("active") / denominator).cast("double"))
            .orderBy("day_n"))


# Weekly activity and churn -------------------------------------------------

def device_weeks(fact: DataFrame, *attrs: str) -> DataFrame:
    """Distinct (device, week_start) pairs; events without a time give the NULL week."""
    return fact.select("deviceid", *attrs, week_start(utc_day("event_ts")).alias("week_start")).distinct()


def _next_week_present(partition: list[str]):
    """True when the device's next active week is exactly 7 days on; NULL weeks never continue."""
    nxt = F.lead("week_start").over(Window.partitionBy(*partition).orderBy(F.asc_nulls_first("week_start")))
    return F.coalesce(nxt == F.date_add("week_start", 7), F.lit(False))


def weekly_churn(fact: DataFrame) -> DataFrame:
    """Per week: active devices and those absent the following calendar week."""
    dw = device_weeks(fact).withColumn("stays", _next_week_present(["deviceid"]))
    return (dw.groupBy("week_start")
            .agg(_rows("active_users"), F.count_if(~F.col("stays")).alias("churned"))
            .select("week_start", F.weekofyear("week_start").alias("wk"), "active_users", "churned")
            .orderBy(*asc_first("week_start")))


def weekly_churn_by_platform(fact: DataFrame) -> DataFrame:
    """Weekly active and churned devices within each platform."""
    dw = device_weeks(fact, "platform").withColumn("stays", _next_week_present(["deviceid"]))
    return (dw.groupBy("platform", "week_start")
            .agg(_rows("active_users"), F.count_if(~F.col("stays")).alias("churned"))
            .orderBy(*asc_first("platform", "week_start")))


def dominant_categories(fact: DataFrame) -> DataFrame:
    """Per (device, week): the category token with most events, ties to the smallest token,
    and ``next_category``, the dominant category of the same device 7 days on (else NULL)."""
    week = F.col("week_start") if "week_start" in fact.columns else week_start(utc_day("event_ts")).alias("week_start")
    number = F.col("n") if "n" in fact.columns else F.lit(1).alias("n")  # events that a row stands for
    tokens = fact.select("deviceid", week, number, F.explode("categories_array").alias("category"))
    counts = tokens.groupBy("deviceid", "week_start", "category").agg(F.sum("n").alias("n"))
    best = (counts.groupBy("deviceid", "week_start")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("category").alias("category"))).alias("b"))
            .select("deviceid", "week_start", F.col("b.category").alias("current_category")))
    w = Window.partitionBy("deviceid").orderBy(F.asc_nulls_first("week_start"))
    adjacent = F.lead("week_start").over(w) == F.date_add("week_start", 7)
    return best.withColumn("next_category", F.when(adjacent, F.lead("current_category").over(w)))


def category_churn(fact: DataFrame) -> DataFrame:
    """Per dominant category: device-weeks, and how many churned, switched or stayed next week."""
    nxt, cur = F.col("next_category"), F.col("current_category")
    return (dominant_categories(fact).groupBy("current_category")
            .agg(_rows("users"), F.count_if(nxt.isNull()).alias("churned_out"),
                 F.count_if(nxt.isNotNull() & (nxt != cur)).alias("switched"),
                 F.count_if(nxt == cur).alias("retained"))
            .orderBy(*desc("users"), *asc_last("current_category")))


def category_switch_matrix(fact: DataFrame) -> DataFrame:
    """Device-weeks per (dominant category, next week's dominant category) pair."""
    return (dominant_categories(fact).where(F.col("next_category").isNotNull())
            .groupBy("current_category", "next_category").agg(_rows("device_weeks"))
            .orderBy(*desc("device_weeks"), *asc_last("current_category", "next_category")))


def cohort_activity_matrix(fact: DataFrame) -> DataFrame:
    """Distinct active devices per (install-week cohort, activity week)."""
    pairs = (fact.where(F.col("event_ts").isNotNull())
             .select("deviceid", week_start("install_dt").alias("cohort_week"),
                     week_start(utc_day("event_ts")).alias("week_start")).distinct())
    return (pairs.groupBy("cohort_week", "week_start").agg(_rows("devices"))
            .select("cohort_week", "week_start",
                    (F.datediff("week_start", "cohort_week") / 7).cast("int").alias("weeks_since_install"),
                    "devices")
            .orderBy(*asc_first("cohort_week", "week_start")))


def active_week_streaks(events: DataFrame) -> DataFrame:
    """Per device: active weeks and the longest run of consecutive weeks.

    Consecutive weeks share ``week_index - row_number``, so each run is one
    group (the gaps-and-islands method), computed per device.
    """
    devices = events.select("deviceid").distinct()
    weeks = (events.where(F.col("event_ts").isNotNull())
             .select("deviceid", week_start(utc_day("event_ts")).alias("week_start")).distinct())
    index = F.floor(F.datediff("week_start", F.lit("1970-01-05").cast("date")) / 7)
    rn = F.row_number().over(Window.partitionBy("deviceid").orderBy("week_start"))
    runs = (weeks.select("deviceid", (index - rn).alias("run")).groupBy("deviceid", "run").agg(_rows("len"))
            .groupBy("deviceid").agg(F.sum("len").cast("bigint").alias("active_weeks"),
                                     F.max("len").alias("longest_streak")))
    return (devices.join(runs, "deviceid", "left")
            .select("deviceid", F.coalesce("active_weeks", F.lit(0)).cast("bigint").alias("active_weeks"),
                    F.coalesce("longest_streak", F.lit(0)).cast("bigint").alias("longest_streak")))


def device_lifetime_curve(fact: DataFrame, idle_days: int = 7) -> DataFrame:
    """Per campaign and days after install: devices still in use, lost or unfinished, and the share surviving.

    A device's lifetime runs from install to its last event. It is lost once it was idle for ``idle_days`` before the
    latest event of all; else its lifetime is unfinished, and counts as at risk only up to now (the Kaplan-Meier estimate).
    """
    days = fact.where(F.col("event_ts").isNotNull()).groupBy("deviceid", "campaign_id", "install_dt").agg(utc_day(F.max("event_ts")).alias("last"))
    latest = days.agg(F.max("last")).first()[0]
    lives = days.where(F.col("last") >= F.col("install_dt")).select(
        "campaign_id", F.datediff("last", "install_dt").alias("day_n"), (F.col("last") <= F.date_sub(F.lit(latest).cast("date"), idle_days)).alias("lost"))
    curve = lives.groupBy("campaign_id", "day_n").agg(F.count_if("lost").alias("lost"), F.count_if(~F.col("lost")).alias("unfinished"))
    order = Window.partitionBy("campaign_id").orderBy("day_n")  # one row a day
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    curve = curve.withColumn("at_risk", F.sum(F.col("lost") + F.col("unfinished")).over(later))
    # A day on which all are lost ends the curve at 0, where a logarithm can't go.
    stay = F.when(F.col("lost") < F.col("at_risk"), F.log(1 - F.col("lost") / F.col("at_risk")))
    gone = F.max((F.col("lost") == F.col("at_risk")).cast("int")).over(order) == 1
    survival = F.when(gone, 0.0).otherwise(F.exp(F.coalesce(F.sum(stay).over(order), F.lit(0.0))))
    return curve.select("campaign_id", "day_n", "at_risk", "lost", "unfinished", survival.alias("survival"))


def retention_error_ranges(fact: DataFrame) -> DataFrame:
    """How far each campaign's retention could be off by chance: ``low`` and ``high`` hold 95 % of redraws of its devices.

    Of devices drawn anew with replacement, a binomial number is retained, so its spread is known without drawing any.
    """
    rates = retention_by_campaign(fact)
    measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("retention")) for c in rates.columns[2:]])
    rates = rates.select("campaign_id", "devices", F.inline(measures))
    off = 1.959964 * F.sqrt(F.col("retention") * (1 - F.col("retention")) / F.col("devices"))
    return rates.select("campaign_id", "measure", "devices", "retention", F.greatest(F.lit(0.0), F.col("retention") - off).alias("low"),
                        F.least(F.lit(1.0), F.col("retention") + off).alias("high"))
