"""Landing, full refresh and incremental merges on a small hand-built landing.

The rows are made up for the test: three event files with late copies and a
re-sent row with a larger time spent, two user files with a conflicting
re-send, and a manifest listing them.
"""

import datetime
import os
import tempfile

import pytest

from readerpulse import jobs, pipeline
from readerpulse.lake import Lake
from readerpulse.plans import events as event_reports
from readerpulse.schemas import raw_schema
from tests.compare import same_rows

EVENTS = [
    ("a", "x", "1704067200000", "10", "Shown", "e1"),
    ("a", "x", "1704067200000", "10", "Shown", "e1"),
    ("b", "y", "1704153600000", "n/a", "Opened", "e1"),
    ("a", "y", "1704672000000", "3", "Back", "e2"),
    ("a", "x", "1704067200000", "99", "Shown", "e2"),
    ("c", "z", None, "5", "Front", "e2"),
    ("c", "z", "bad", "5", "Front", "e3"),
    ("b", "y", "1704153600000", "7", "Opened", "e3"),
    ("g", "x", "1704844800000", "20000", "Shared", "e3"),
    (None, "x", "1704844800000", "1", "Shared", "e3"),
    ("a", "x", "1704844800000", "1", "shown", "e3"),
]
USERS = [
    ("a", "en", None, "android", "2024-01-04", None, "u1"),
    ("b", "hi", "North", "iOS", "2024-01-01", "k1", "u1"),
    ("a", "en", "South", "Android", "2024-01-01", None, "u2"),
    ("c", "en", "East", "ios", "bad", "k2", "u2"),
]
CONTENT = [
    ("x", "2024-01-01 00:00:00", "english", "news|sport", "w1", "c1"),
    ("y", "2024-01-02T08:00:00.000Z", None, "sport", None, "c1"),
    ("x", "2024-01-03 00:00:00", "hindi", "news", "w2", "c2"),
]
MANIFEST = [
    ("e1", "Event", datetime.datetime(2024, 1, 2), 3, 1, "complete"),
    ("e2", "Event", datetime.datetime(2024, 1, 9), 3, 1, "complete"),
    ("e3", "Event", datetime.datetime(2024, 1, 16), 9, 2, "partial"),
    ("u1", "User", datetime.datetime(2024, 1, 5), 2, 1, "complete"),
    ("u2", "User", datetime.datetime(2024, 1, 6), 2, 1, "complete"),
    ("c1", "Content", datetime.datetime(2024, 1, 5), 2, 1, "complete"),
    ("c2", "Content", datetime.datetime(2024, 1, 7), 1, 1, "complete"),
]


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    spark.createDataFrame(EVENTS, raw_schema("Event")).write.parquet(f"{root}/app_events.parquet")
    spark.createDataFrame(USERS, raw_schema("User")).write.parquet(f"{root}/app_users.parquet")
    spark.createDataFrame(CONTENT, raw_schema("Content")).write.parquet(f"{root}/articles.parquet")
    spark.createDataFrame(MANIFEST, "file_name string, dataset string, landed_at timestamp, declared_rows bigint, "
                                    "attempts int, status string").write.parquet(f"{root}/landed_files.parquet")
    return root


def test_full_refresh_counts_match_each_output(spark, landing):
    out = {r.output: r.rows for r in pipeline.full_refresh(spark, landing).collect()}
    assert len(out) == 34
    assert out["clean_events"] == out["enriched_events"] == jobs.total_events(spark, landing).first()[0]
    assert out["daily_active_users"] == jobs.daily_active_users(spark, landing).count()
    assert out == {r.output: r.rows for r in pipeline.full_refresh(spark, landing).collect()}


@pytest.mark.parametrize("job, table", [(pipeline.full_refresh, "refresh/clean_events"), (jobs.report_metrics, "clean/events_for_metrics")])
def test_file_count_of_clean_events_follows_their_size(spark, landing, job, table):
    """A fixed count would give each writing task a fixed share of all events, however many there are."""
    job(spark, landing)
    assert len([f for f in os.listdir(Lake(spark, landing).output_path(table)) if f.endswith(".parquet")]) == 1


def test_outputs_lie_in_the_configured_folder(spark, landing):
    assert Lake(spark, landing).output_path("x").startswith(spark.conf.get("spark.checkpoint.dir") + "/readerpulse-outputs/")


def batch_tables(lake):
    return lake.users(), lake.content(), lake.events(), lake.fact()


def test_metrics_restate_every_report(spark, landing):
    users, content, events, fact = batch_tables(Lake(spark, landing))
    got = {}
    for r in jobs.report_metrics(spark, landing).collect():
        got.setdefault(r.report, {})[(r.key1, r.key2, r.measure)] = r.value
    assert len(got) == 29 and got["total_events"] == {(None, None, "total_events"): events.count()}
    assert got["installs_monthly"] == {(None, None, "installs"): 1, ("2024", "1", "installs"): 2}
    assert got["installs_daily"] == {(None, None, "installs"): 1, ("2024-01-01", None, "installs"): 2}
    assert got["top_active_users"] == {(r.deviceid, None, m): r[m] for r in event_reports.top_active_users(events).collect() for m in ("total_events", "total_time")}
    assert got["weekly_churn"][("2024-01-01", None, "wk")] == 1 and got["retention_d1"] == {(None, None, "d1_retention"): 0.25}


def test_registered_incremental_jobs_equal_batch(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert same_rows(jobs.incremental_clean_events(spark, folder).collect(), jobs.clean_events(spark, folder).collect())
    assert same_rows(jobs.upsert_users(spark, folder).collect(), jobs.clean_users(spark, folder).collect())
    assert same_rows(jobs.upsert_content(spark, folder).collect(), jobs.clean_content(spark, folder).collect())
    assert same_rows(jobs.incremental_daily_active_users(spark, folder).collect(),
                     jobs.daily_active_users(spark, folder).collect())


def test_reports_from_stored_refresh_equal_reports_from_raw(spark, landing):
    from readerpulse.pipeline import refresh
    from readerpulse.plans import combined, lifecycle
    from readerpulse.schemas import DATASET_TABLES
    from readerpulse.sources.tables import raw_table_path
    out = tempfile.mkdtemp(prefix="refresh-")
    refresh(spark, {d: raw_table_path(landing, t) for d, t in DATASET_TABLES.items()}, out)
    raw, stored = Lake(spark, landing), Lake(spark, landing, stored=out)
    for report in (combined.funnel_by_platform, lifecycle.category_churn, lifecycle.retention_all_windows):
        assert same_rows(report(stored.fact()).collect(), report(raw.fact()).collect())


def test_csv_landing_reads_like_the_table_landing(spark, landing):
    """Lay the hand-built landing out as CSV part files named as in the manifest."""
    from pyspark.sql import functions as F
    csv_root = tempfile.mkdtemp(prefix="csv-landing-")
    lake = Lake(spark, landing)
    for dataset, df in (("User", lake.raw_users()), ("Event", lake.raw_events()), ("Content", lake.raw_content())):
        for row in df.select("src_file").distinct().collect():
            part = df.where(F.col("src_file") == row.src_file).drop("src_file")
            scratch = tempfile.mkdtemp(prefix="part-")
            part.coalesce(1).write.mode("overwrite").option("header", "true").csv(scratch)
            produced = [f for f in os.listdir(scratch) if f.endswith(".csv")][0]
            os.makedirs(f"{csv_root}/{dataset.lower()}", exist_ok=True)
            with open(f"{scratch}/{produced}") as src, open(f"{csv_root}/{dataset.lower()}/{row.src_file}", "w") as dst:
                dst.write(src.read())
    spark.read.parquet(f"{landing}/landed_files.parquet").write.parquet(f"{csv_root}/landed_files.parquet")
    from_csv = Lake(spark, csv_root, raw_format="csv")
    assert same_rows(from_csv.events().collect(), lake.events().collect())
    assert same_rows(from_csv.users().collect(), lake.users().collect())
    assert same_rows(from_csv.raw_content().collect(), [
        (r._id, r.createdAt, r.newsLanguage, r.categories, r.author, f"content/{r.src_file}")
        for r in lake.raw_content().collect()])


def test_missing_raw_column_stops_cleaning_and_refresh(spark, landing):
    from readerpulse.operators import cleaning
    from readerpulse.pipeline import RefreshError, refresh
    from readerpulse.schemas import MissingColumnsError
    broken = tempfile.mkdtemp(prefix="broken-")
    Lake(spark, landing).raw_content().drop("author").write.parquet(f"{broken}/articles.parquet")
    with pytest.raises(MissingColumnsError, match="Content"):
        cleaning.clean_content(spark.read.parquet(f"{broken}/articles.parquet"))
    sources = {"User": f"{landing}/app_users.parquet", "Event": f"{landing}/app_events.parquet",
               "Content": f"{broken}/articles.parquet"}
    out = tempfile.mkdtemp(prefix="refresh-broken-")
    with pytest.raises(RefreshError, match="Content"):
        refresh(spark, sources, out)
    assert not os.path.exists(f"{out}/clean_users")
