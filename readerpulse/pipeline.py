"""End-to-end refresh: land, validate, clean, build the fact, write every report.

Each stage reads the previous stage's written tables, so the event fact is
computed once and every combined report reads it from storage instead of
re-running cleaning and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from readerpulse.lake import Lake
from readerpulse.operators import cleaning
from readerpulse.operators.enrich import enrich
from readerpulse.plans import combined, content, events, lifecycle, users
from readerpulse.schemas import DATASET_TABLES, require_columns
from readerpulse.sources.landing import land, open_source
from readerpulse.sources.tables import raw_table_path, write_table

# The reports a refresh writes, by the table each one reads.
USER_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_users": users.total_users, "installs_daily": users.installs_daily,
    "installs_weekly": users.installs_weekly, "installs_monthly": users.installs_monthly,
    "users_by_platform": users.users_by_platform, "top_language_districts": users.top_language_districts,
    "users_by_campaign": users.users_by_campaign,
}
CONTENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_content": content.total_content, "content_daily": content.content_daily,
    "content_monthly": content.content_monthly, "content_by_language": content.content_by_language,
    "content_by_category": content.content_by_category, "top_authors": content.top_authors,
}
EVENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "total_events": events.total_events, "events_by_type": events.events_by_type,
    "daily_active_users": events.daily_active_users, "weekly_active_users": events.weekly_active_users,
    "monthly_active_users": events.monthly_active_users, "timespent_by_type": events.timespent_by_type,
    "timespent_outliers": events.timespent_outliers, "top_active_users": events.top_active_users,
}
FACT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "funnel_by_platform": combined.funnel_by_platform, "category_engagement": combined.category_engagement,
    "campaign_effectiveness": combined.campaign_effectiveness, "retention_d1": lifecycle.retention_d1,
    "retention_w1": lifecycle.retention_w1, "retention_m1": lifecycle.retention_m1,
    "weekly_churn": lifecycle.weekly_churn, "category_churn": lifecycle.category_churn,
}

# The columns that lead a report and name its rows, where it is not one.
REPORT_KEYS = {"total_users": 0, "total_content": 0, "total_events": 0, "timespent_outliers": 0, "retention_d1": 0, "retention_w1": 0,
               "retention_m1": 0, "installs_weekly": 2, "installs_monthly": 2, "top_language_districts": 2, "content_monthly": 2,
               "weekly_active_users": 2, "monthly_active_users": 2, "funnel_by_platform": 2}


class RefreshError(RuntimeError):
    """A refresh step failed; the message names the step."""


def _step(name: str, fn: Callable[[], DataFrame]) -> DataFrame:
    try:
        return fn()
    except RefreshError:
        raise
    except Exception as exc:
        raise RefreshError(f"{name} failed: {exc}") from exc


def refresh(spark: SparkSession, sources: dict[str, str], out: str, event_files: int | None = None) -> DataFrame:
    """Run the whole chain from raw sources into ``out``; return (output, rows) per written output.

    ``sources`` maps each dataset (User, Event, Content) to its raw location.
    ``event_files`` fixes the clean events file count; by default the count
    follows the data (one file per write task).
    Steps run in order and stop at the first failure, naming it; outputs of
    later steps keep their previous snapshot. A rerun replaces every output.
    """
    written: list[tuple[str, int]] = []

    def save(name: str, df: DataFrame, files: int | None = None) -> DataFrame:
        path = f"{out}/{name}"
        _step(name, lambda: write_table(df, path, files=files) or df)
        stored = spark.read.parquet(path)
        written.append((name, stored.count()))
        return stored

    for dataset, path in sources.items():
        _step("ingest_datasets", lambda: require_columns(open_source(spark, dataset, path).columns, dataset))
    landing = _step("ingest_datasets", lambda: land(spark, sources, f"{out}/raw"))
    save("ingest_datasets", landing)
    raw = {d: spark.read.parquet(f"{out}/raw/{d}") for d in sources}

    clean_users = save("clean_users", cleaning.clean_users(raw["User"]))
    clean_events = save("clean_events", cleaning.clean_events(raw["Event"]), files=event_files)
    clean_content = save("clean_content", cleaning.clean_content(raw["Content"]))
    fact = save("enriched_events", enrich(clean_events, clean_users, clean_content))

    for reports, table in ((USER_REPORTS, clean_users), (CONTENT_REPORTS, clean_content),
                           (EVENT_REPORTS, clean_events), (FACT_REPORTS, fact)):
        for name, report in reports.items():
            save(name, _step(name, lambda r=report, t=table: r(t)))

    schema = T.StructType([T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(written, schema)


def report_metrics(clean_users: DataFrame, clean_content: DataFrame, clean_events: DataFrame, fact: DataFrame) -> DataFrame:
    """All reports as one table for dashboards: a row per report row and measure, with up to two keys as text."""
    found = None
    for reports, table in ((USER_REPORTS, clean_users), (CONTENT_REPORTS, clean_content), (EVENT_REPORTS, clean_events), (FACT_REPORTS, fact)):
        for name, report in reports.items():
            rows, keys = report(table), REPORT_KEYS.get(name, 1)
            key = lambda i: (F.col(rows.columns[i]) if i < keys else F.lit(None)).cast("string")
            measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns[keys:]])
            rows = rows.select(F.lit(name).alias("report"), key(0).alias("key1"), key(1).alias("key2"), F.inline(measures))
            found = rows if found is None else found.union(rows)
    return found


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh every output from the raw tables of data folder ``root``; the file count of each follows its size."""
    lake = Lake(spark, root)
    sources = {d: raw_table_path(root, t) for d, t in DATASET_TABLES.items()}
    return refresh(spark, sources, lake.output_path("refresh")).orderBy(F.col("output"))


def ingest_datasets(spark: SparkSession, root: str) -> DataFrame:
    """Land the raw tables of data folder ``root`` into their raw locations."""
    lake = Lake(spark, root)
    sources = {d: raw_table_path(root, t) for d, t in DATASET_TABLES.items()}
    return land(spark, sources, lake.output_path("landing"))
