"""Runnable reports: each takes a session and a data folder and returns a DataFrame.

The data folder holds the raw landing (``app_users``, ``app_events``,
``articles`` and the ``landed_files`` manifest). Each job derives the clean
tables it needs and runs one report; jobs that produce a table (clean tables,
the fact, quarantined rows) write it as a Parquet snapshot and return the
written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerpulse import pipeline
from readerpulse.functions.calendar import utc_day, week_start
from readerpulse.functions.parsing import with_event_time
from readerpulse.erasure import Erasure, devices_of_last_file
from readerpulse.incremental import (
    DailyRefresh,
    IncrementalContent,
    IncrementalDailyActive,
    IncrementalEvents,
    IncrementalUsers,
)
from readerpulse.lake import Lake
from readerpulse.operators import cleaning, quality
from readerpulse.operators.enrich import enrich, with_record_in_force
from readerpulse.plans import approx, combined, content, events, lifecycle, models, reading, recommend, trends, users
from readerpulse.schemas import ORGANIC_CAMPAIGN, UNKNOWN_DISTRICT, VALID_EVENT_NAMES, raw_schema
from readerpulse.session import run_dir
from readerpulse.sources.tables import has_line_breaks, read_raw_csv, read_table, register_views, write_raw_csv, write_table

# Acquisition ----------------------------------------------------------------

def total_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct devices."""
    return users.total_users(Lake(spark, root).users())


def installs_daily(spark: SparkSession, root: str) -> DataFrame:
    """Installs per install date; an unknown date forms its own row."""
    return users.installs_daily(Lake(spark, root).users())


def installs_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Installs per ISO week (ISO week-numbering year)."""
    return users.installs_weekly(Lake(spark, root).users())


def installs_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Installs per calendar month."""
    return users.installs_monthly(Lake(spark, root).users())


def users_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Devices per platform as cleaned."""
    return users.users_by_platform(Lake(spark, root).users())


def top_language_districts(spark: SparkSession, root: str) -> DataFrame:
    """The ten (language, district) pairs with most devices; ties by keys ascending, NULL last."""
    return users.top_language_districts(Lake(spark, root).users())


def users_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Devices per acquisition campaign, a missing campaign read as organic."""
    return users.users_by_campaign(Lake(spark, root).users())


# Publishing -----------------------------------------------------------------

def total_content(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles."""
    return content.total_content(Lake(spark, root).content())


def content_daily(spark: SparkSession, root: str) -> DataFrame:
    """Articles created per day; an unknown time forms its own row."""
    return content.content_daily(Lake(spark, root).content())


def content_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Articles created per calendar month."""
    return content.content_monthly(Lake(spark, root).content())


def content_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Articles per content language as cleaned."""
    return content.content_by_language(Lake(spark, root).content())


def content_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Articles per category token; an article counts once per distinct token it lists."""
    return content.content_by_category(Lake(spark, root).content())


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The ten authors with most articles; ties by author ascending."""
    return content.top_authors(Lake(spark, root).content())


# Engagement -----------------------------------------------------------------

def total_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean event count."""
    return events.total_events(Lake(spark, root).events())


def events_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Events per event type."""
    return events.events_by_type(Lake(spark, root).events())


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per day; events without a time form one NULL day."""
    return events.daily_active_users(Lake(spark, root).event_rows())


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per ISO calendar week (not rolling)."""
    return events.weekly_active_users(Lake(spark, root).event_rows())


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per calendar month."""
    return events.monthly_active_users(Lake(spark, root).event_rows())


def timespent_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Mean and largest time spent per event type, unrounded."""
    return events.timespent_by_type(Lake(spark, root).events())


def timespent_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Events whose time spent is strictly above ``threshold`` seconds."""
    return events.timespent_outliers(Lake(spark, root).events())


def top_active_users(spark: SparkSession, root: str) -> DataFrame:
    """The ten devices with most events and their total time; ties by device id."""
    return events.top_active_users(Lake(spark, root).events())


def hourly_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Events, active devices and mean time by hour of day and event type."""
    return events.hourly_activity_profile(Lake(spark, root).events())


def device_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """One activity profile per device."""
    return events.device_activity_summary(Lake(spark, root).events())


def rolling_7day_active_users(spark: SparkSession, root: str) -> DataFrame:
    """For each day in the activity span, distinct devices active in the trailing window."""
    return events.rolling_7day_active_users(Lake(spark, root).event_rows())


def stickiness_dau_mau(spark: SparkSession, root: str) -> DataFrame:
    """Per month: distinct devices, mean daily active devices over days with events, and their ratio."""
    return events.stickiness_dau_mau(Lake(spark, root).event_rows())


def engagement_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of all events produced by the top fractions of devices by event count."""
    return events.engagement_concentration(Lake(spark, root).events())


def top_content(spark: SparkSession, root: str) -> DataFrame:
    """The ten most opened articles with reach, time and article attributes."""
    lake = Lake(spark, root)
    return events.top_content(lake.events(), lake.content())


def active_week_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Per device: active weeks and the longest run of consecutive weeks."""
    return lifecycle.active_week_streaks(Lake(spark, root).event_rows())


# Fact reports ---------------------------------------------------------------

def funnel_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Events per platform (NULL for unknown devices) and event type."""
    return combined.funnel_by_platform(Lake(spark, root).event_counts("deviceid", "eventname", with_users=True))


def funnel_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Events per acquisition campaign (NULL for unknown devices) and event type."""
    return combined.funnel_by_campaign(Lake(spark, root).event_counts("deviceid", "eventname", with_users=True))


def funnel_by_content_language(spark: SparkSession, root: str) -> DataFrame:
    """Events per content language (NULL for unknown articles) and event type."""
    return combined.funnel_by_content_language(Lake(spark, root).event_counts("content_id", "eventname", with_content=True))


def category_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Interactions and mean time (2 decimals, half up) per category token."""
    return combined.category_engagement(Lake(spark, root).event_counts("content_id", with_content=True))


def campaign_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    """Active devices, events and mean time per event by campaign; unknown devices are NULL, not organic."""
    lake = Lake(spark, root)
    return combined.campaign_totals(lake.with_users(combined.device_totals(lake.events())))


def engagement_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Active devices, events and time per platform."""
    lake = Lake(spark, root)
    return combined.platform_totals(lake.with_users(combined.device_totals(lake.events())))


def dau_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per day and platform."""
    return combined.dau_by_platform(Lake(spark, root).active_days())


def author_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Articles viewed, reach, events and time per author."""
    return combined.author_engagement(Lake(spark, root).event_counts("deviceid", "content_id", with_content=True))


def language_match_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Events and devices per (user language, content language)."""
    return combined.language_match_matrix(Lake(spark, root).event_counts("deviceid", "content_id", with_users=True, with_content=True))


def category_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Interactions and reach per category per day."""
    return combined.category_daily_trend(
        Lake(spark, root).event_counts("deviceid", "content_id", utc_day("event_ts").alias("day"), with_content=True))


def new_vs_returning_daily(spark: SparkSession, root: str) -> DataFrame:
    """Each day's active devices split by install date: that day, earlier, or unknown/later."""
    return combined.new_vs_returning_daily(Lake(spark, root).active_days())


def activation_by_install_day(spark: SparkSession, root: str) -> DataFrame:
    """Per install date: installs, those ever active, those active on the install day."""
    lake = Lake(spark, root)
    return combined.activation_by_install_day(lake.users(), lake.event_rows())


def content_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per day and content language: opens, and those within 24 hours after the article was created."""
    lake = Lake(spark, root)
    return trends.content_freshness(lake.events(), lake.content())


def trending_articles(spark: SparkSession, root: str) -> DataFrame:
    """For each day, the ten articles whose distinct readers rose most over the day before."""
    return trends.trending_articles(Lake(spark, root).event_rows())


def related_articles(spark: SparkSession, root: str) -> DataFrame:
    """For each article, the ten others that most share its readers."""
    return reading.related_articles(Lake(spark, root).event_rows())


def frequent_reading_paths(spark: SparkSession, root: str) -> DataFrame:
    """Orders of articles that at least 1 % of the devices, and ten of them, follow."""
    return reading.frequent_reading_paths(Lake(spark, root).event_rows())


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per platform, how far devices take an article along Shown, Opened, Front, Back and Shared in that order."""
    lake = Lake(spark, root)
    return trends.ordered_funnel(lake.with_users(trends.steps_reached(lake.event_rows())))


# Retention and churn --------------------------------------------------------

def retention_d1(spark: SparkSession, root: str) -> DataFrame:
    """Share of active devices with an event exactly one day after install."""
    return lifecycle.retention_d1(Lake(spark, root).active_days())


def retention_w1(spark: SparkSession, root: str) -> DataFrame:
    """Share of active devices with an event 1 to 7 days after install."""
    return lifecycle.retention_w1(Lake(spark, root).active_days())


def retention_m1(spark: SparkSession, root: str) -> DataFrame:
    """Share of active devices with an event 1 to 30 days after install."""
    return lifecycle.retention_m1(Lake(spark, root).active_days())


def retention_all_windows(spark: SparkSession, root: str) -> DataFrame:
    """Day-1, week-1 and month-1 retention from one pass over the fact."""
    return lifecycle.retention_all_windows(Lake(spark, root).active_days())


def retention_by_campaign(spark: SparkSession, root: str) -> DataFrame:
    """Retention of active devices per acquisition campaign."""
    return lifecycle.retention_by_campaign(Lake(spark, root).active_days())


def retention_by_install_week(spark: SparkSession, root: str) -> DataFrame:
    """Install-week cohorts of active devices with retained counts per window."""
    return lifecycle.retention_by_install_week(Lake(spark, root).active_days())


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """For each day 1..``days`` after install, the share of active devices active that exact day."""
    return lifecycle.retention_curve(Lake(spark, root).active_days())


def weekly_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per week: active devices and those absent the following calendar week."""
    return lifecycle.weekly_churn(Lake(spark, root).event_rows())


def weekly_churn_by_platform(spark: SparkSession, root: str) -> DataFrame:
    """Weekly active and churned devices within each platform."""
    return lifecycle.weekly_churn_by_platform(Lake(spark, root).active_days())


def category_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per dominant category: device-weeks, and how many churned, switched or stayed next week."""
    return lifecycle.category_churn(
        Lake(spark, root).event_counts("deviceid", "content_id", week_start(utc_day("event_ts")).alias("week_start"), with_content=True))


def category_switch_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Device-weeks per (dominant category, next week's dominant category) pair."""
    return lifecycle.category_switch_matrix(
        Lake(spark, root).event_counts("deviceid", "content_id", week_start(utc_day("event_ts")).alias("week_start"), with_content=True))


def cohort_activity_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active devices per (install-week cohort, activity week)."""
    return lifecycle.cohort_activity_matrix(Lake(spark, root).active_days())


# Approximate ----------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct active devices per day (NULL day included)."""
    return approx.approx_daily_active_users(Lake(spark, root).event_rows())


def approx_devices_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct devices reached per category token."""
    lake = Lake(spark, root)
    return approx.approx_devices_per_category(enrich(lake.event_rows(), None, lake.content()))


def timespent_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of time spent per event type."""
    return approx.timespent_quantiles_by_type(Lake(spark, root).events())


def content_age_at_view_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """How old articles are when opened: exact open count, approximate median and p90 age in hours."""
    lake = Lake(spark, root)
    return approx.content_age_at_view_quantiles(lake.events(), lake.content())


def approx_top_content(spark: SparkSession, root: str) -> DataFrame:
    """Articles drawing more than ``share`` of all events, with their event counts."""
    return approx.approx_top_content(Lake(spark, root).events())


# Data quality ---------------------------------------------------------------

def cleaning_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows each cleaning drops or merges away, by dataset and first failing rule."""
    lake = Lake(spark, root)
    return quality.cleaning_rejects(lake.raw_users(), lake.raw_events(), lake.raw_content())


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: keys landing more than once, keys whose copies disagree, and surplus rows."""
    lake = Lake(spark, root)
    return quality.conflicting_duplicates(lake.raw_users(), lake.raw_events(), lake.raw_content())


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean events whose device or article is missing from the clean dimension tables."""
    lake = Lake(spark, root)
    return quality.orphan_events(lake.events(), lake.users(), lake.content())


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per raw table and column: rows, NULLs, blanks and distinct non-NULL values."""
    lake = Lake(spark, root)
    return quality.column_null_profile({"app_users": lake.raw_users(), "app_events": lake.raw_events(),
                                        "articles": lake.raw_content()})


def unreadable_values(spark: SparkSession, root: str) -> DataFrame:
    """Every raw text that its date, time or number column cannot read, with how often it occurs."""
    lake = Lake(spark, root)
    return quality.unreadable_values(lake.raw_users(), lake.raw_events(), lake.raw_content())


def raw_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset: required columns absent from its raw table, and whether it may be cleaned."""
    return quality.raw_schema_check(spark, Lake(spark, root).raw_all())


def landing_check(spark: SparkSession, root: str) -> DataFrame:
    """Compare each landed file with the manifest: partial, short or unlisted files are not ok."""
    lake = Lake(spark, root)
    return quality.landing_check(lake.landed_files(), lake.raw_all())


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per landed event file: rows, timed rows, largest and over-threshold arrival delays."""
    lake = Lake(spark, root)
    return quality.late_arrival_profile(lake.landed_files(), lake.raw_events())


def raw_table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The first ``n`` raw rows, all columns unchanged."""
    return quality.raw_table_preview(Lake(spark, root).raw_events())


def quarantine_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the rejected raw event rows apart from the clean table and return them."""
    lake = Lake(spark, root)
    out = lake.output_path("quarantine/events")
    write_table(quality.quarantine_events(lake.raw_events()), out)
    return spark.read.parquet(out)


# Clean tables and the fact --------------------------------------------------

def clean_users(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean users table (replacing the previous snapshot) and return it."""
    lake = Lake(spark, root)
    out = lake.output_path("clean/users")
    write_table(lake.users(), out)
    return spark.read.parquet(out)


def user_history(spark: SparkSession, root: str) -> DataFrame:
    """Write every version of each device's record, with the time span in which it held, and return them."""
    lake = Lake(spark, root)
    out = lake.output_path("history/users")
    write_table(cleaning.user_history(lake.raw_users(), lake.landed_files()), out)
    return spark.read.parquet(out)


def clean_events(spark: SparkSession, root: str, files: int = 5) -> DataFrame:
    """Write the clean events table in ``files`` files and return it."""
    lake = Lake(spark, root)
    out = lake.output_path("clean/events")
    write_table(lake.events(), out, files=files)
    return spark.read.parquet(out)


def clean_content(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean content table and return it."""
    lake = Lake(spark, root)
    out = lake.output_path("clean/content")
    write_table(lake.content(), out)
    return spark.read.parquet(out)


def enriched_events(spark: SparkSession, root: str) -> DataFrame:
    """Write the event fact once and return it."""
    lake = Lake(spark, root)
    out = lake.output_path("fact/enriched_events")
    write_table(enrich(cleaning.clean_events_by_device(lake.raw_events()), lake.users(), lake.content()), out)
    return spark.read.parquet(out)


def report_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Write all reports, computed from stored clean tables and the stored fact, into one metrics table and return it."""
    lake = Lake(spark, root)
    events, fact, out = (lake.output_path(name) for name in ("clean/events_for_metrics", "fact/for_metrics", "metrics"))
    write_table(lake.events(), events)
    stored = clean_users(spark, root), clean_content(spark, root), spark.read.parquet(events)
    write_table(enrich(stored[2], stored[0], stored[1]), fact)
    write_table(pipeline.report_metrics(*stored, spark.read.parquet(fact)), out)
    return spark.read.parquet(out)


def point_in_time_events(spark: SparkSession, root: str) -> DataFrame:
    """Write every clean event with the device record in force when it happened, and return them."""
    lake = Lake(spark, root)
    out = lake.output_path("fact/point_in_time_events")
    write_table(with_record_in_force(cleaning.clean_events_by_device(lake.raw_events()), user_history(spark, root)), out)
    return spark.read.parquet(out)


def reach_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Write a sketch of each day's devices, and estimate from them the reach of every run of whole months."""
    lake = Lake(spark, root)
    out = lake.output_path("reach/daily")
    write_table(approx.daily_reach(lake.event_rows()), out)
    return approx.reach_by_date_range(spark.read.parquet(out))


def device_lifetime_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per campaign, the share of devices still in use each number of days after install."""
    return lifecycle.device_lifetime_curve(Lake(spark, root).last_events())


def retention_error_ranges(spark: SparkSession, root: str) -> DataFrame:
    """How far the retention of each campaign could be off by chance."""
    return lifecycle.retention_error_ranges(Lake(spark, root).active_days())


def unusual_days(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a platform's active devices depart from its earlier weeks."""
    return trends.unusual_days(combined.dau_by_platform(Lake(spark, root).active_days()))


# Incremental maintenance ----------------------------------------------------

def incremental_clean_events(spark: SparkSession, root: str, files_per_run: int = 12) -> DataFrame:
    """Merge the landed event files, some a run and in landing order, into a new clean table."""
    lake = Lake(spark, root)
    table = IncrementalEvents(spark, lake.raw_events(), lake.landed_files(), run_dir(spark, "incremental-events"))
    return table.run_all(files_per_run)


def upsert_users(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed user files one run per file into a new clean users table."""
    lake = Lake(spark, root)
    table = IncrementalUsers(spark, lake.raw_users(), lake.landed_files(), run_dir(spark, "upsert-users"))
    return table.run_all(files_per_run=1)


def upsert_content(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed article files one run per file into a new clean content table."""
    lake = Lake(spark, root)
    table = IncrementalContent(spark, lake.raw_content(), lake.landed_files(), run_dir(spark, "upsert-content"))
    return table.run_all(files_per_run=1)


def incremental_daily_active_users(spark: SparkSession, root: str, files_per_run: int = 12) -> DataFrame:
    """Keep the daily active device report current while event files merge, some a run."""
    lake = Lake(spark, root)
    state = run_dir(spark, "incremental-dau")
    table = IncrementalEvents(spark, lake.raw_events(), lake.landed_files(), f"{state}/events")
    report = IncrementalDailyActive(table, f"{state}/dau")
    table.run_all(files_per_run)
    return report.report()


def daily_refresh(spark: SparkSession, root: str, files_per_run: int = 15) -> DataFrame:
    """Bring clean tables, the fact and all reports up to date, some landed files a run, and return the metrics."""
    return DailyRefresh(Lake(spark, root), run_dir(spark, "daily-refresh")).run_all(files_per_run)


def erase_devices(spark: SparkSession, root: str) -> DataFrame:
    """Erase the devices of the user file that landed last from stored copies of all tables that hold device ids."""
    lake, out = Lake(spark, root), run_dir(spark, "erase-devices")
    tables = {"app_users": lake.raw_users(), "app_events": lake.raw_events(), "quarantine_events": quality.quarantine_events(lake.raw_events()),
              "clean_users": lake.users(), "clean_events": lake.events()}
    for name, table in tables.items():
        write_table(table, f"{out}/{name}")
    # The fact comes from the stored tables, so events are cleaned once.
    tables["enriched_events"] = enrich(read_table(spark, f"{out}/clean_events"), read_table(spark, f"{out}/clean_users"), lake.content())
    write_table(tables["enriched_events"], f"{out}/enriched_events")
    devices = devices_of_last_file(lake.raw_users(), lake.landed_files())
    return Erasure(spark, {name: f"{out}/{name}" for name in tables}, devices, f"{out}/erasure").run()


# Models ---------------------------------------------------------------------

def category_transition_stationary(spark: SparkSession, root: str) -> DataFrame:
    """Long-run share of attention per category implied by week-to-week dominant-category switches."""
    return models.category_transition_stationary(
        Lake(spark, root).event_counts("deviceid", "content_id", week_start(utc_day("event_ts")).alias("week_start"), with_content=True))


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Score each device active in the second-to-last week for churn next week."""
    lake = Lake(spark, root)
    return models.churn_propensity(lake.with_users(models.device_week_activity(lake.events())))


def content_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten unseen articles per device, by what is popular now and what readers went on to."""
    lake = Lake(spark, root)
    return recommend.content_recommendations(lake.event_rows(), lake.content())


def recommendation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """What recommendations made a week before the last day would have hit, beside those of plain popularity."""
    lake = Lake(spark, root)
    return recommend.recommendation_backtest(lake.events().checkpoint(), lake.content())


def engagement_segments(spark: SparkSession, root: str) -> DataFrame:
    """Cluster devices by category mix, time spent and activity with k-means."""
    return models.engagement_segments(
        Lake(spark, root).event_counts("deviceid", "content_id", utc_day("event_ts").alias("day"), with_content=True))


# Sources, sinks and single cleaning steps ----------------------------------

def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Land raw events as header CSV part files and scan them back as text."""
    lake = Lake(spark, root)
    out = lake.output_path("csv/app_events")
    write_raw_csv(lake.raw_events(), out)
    return read_raw_csv(spark, out, [f.name for f in raw_schema("Event").fields], has_line_breaks(lake.raw_events()))


def sql_views(spark: SparkSession, root: str) -> DataFrame:
    """Expose raw, clean and fact tables as SQL views and count each view's rows in SQL."""
    lake = Lake(spark, root)
    names = register_views(spark, {
        "raw_users": lake.raw_users(), "raw_events": lake.raw_events(), "raw_content": lake.raw_content(),
        "clean_users": lake.users(), "clean_events": lake.events(), "clean_content": lake.content(),
        "enriched_events": lake.fact()})
    return spark.sql(" UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names))


def parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Write the clean users snapshot twice to one location; the second replaces the first."""
    lake = Lake(spark, root)
    out = lake.output_path("snapshots/users")
    write_table(lake.users(), out)
    write_table(lake.users(), out)
    return read_table(spark, out)


def parquet_repartitioned(spark: SparkSession, root: str, files: int = 5) -> DataFrame:
    """Write the clean events snapshot in ``files`` files and report the files and rows written."""
    lake = Lake(spark, root)
    out = lake.output_path("snapshots/events")
    write_table(lake.events(), out, files=files)
    stored = spark.read.parquet(out)
    return stored.agg(F.count_distinct("_metadata.file_path").alias("files"), F.count(F.lit(1)).alias("rows"))


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a written clean table back, projecting and filtering in the scan."""
    lake = Lake(spark, root)
    out = lake.output_path("snapshots/scan_events")
    write_table(lake.events(), out)
    return spark.read.parquet(out).where(F.col("eventname") == "Opened").select("deviceid", "content_id", "event_ts")


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """All columns of five raw event rows."""
    return quality.raw_table_preview(Lake(spark, root).raw_events())


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with a device and an article."""
    return cleaning.require_keys(Lake(spark, root).raw_events(), ["deviceid", "content_id"])


def filter_allowed_values(spark: SparkSession, root: str) -> DataFrame:
    """Raw events whose name is exactly one of the valid event names."""
    return cleaning.keep_values(Lake(spark, root).raw_events(), "eventname", VALID_EVENT_NAMES)


def lenient_cast(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with time spent as a double and event time as a whole number; unreadable text becomes NULL."""
    return cleaning.lenient_cast(Lake(spark, root).raw_events(), {"timespent": "double", "eventtimestamp": "bigint"})


def epoch_millis_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Raw events with their event time read from epoch milliseconds."""
    return with_event_time(Lake(spark, root).raw_events())


def normalize_case(spark: SparkSession, root: str) -> DataFrame:
    """Raw device records with the platform upper-cased."""
    return cleaning.uppercase(Lake(spark, root).raw_users(), ["platform"])


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Raw device records with missing campaign and district filled."""
    return cleaning.fill_defaults(Lake(spark, root).raw_users(),
                                  {"campaign_id": ORGANIC_CAMPAIGN, "district": UNKNOWN_DISTRICT})


def split_to_array(spark: SparkSession, root: str) -> DataFrame:
    """Raw articles with their category list split on the pipe."""
    return cleaning.split_list(Lake(spark, root).raw_content(), "categories", "categories_array")


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One raw device record per device: the earliest install date, then the smallest other columns."""
    return cleaning.pick_users(cleaning.typed_users(Lake(spark, root).raw_users()))


def session_lengths(spark: SparkSession, root: str) -> DataFrame:
    """Per device, sessions split by 30-minute gaps, with length, events and articles per session."""
    return events.sessions(Lake(spark, root).events())
