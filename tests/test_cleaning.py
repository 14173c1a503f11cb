"""Cleaning rules on small hand-built rows, odd cases included.

All rows here are made up for the tests.
"""

import datetime

from pyspark.sql import functions as F

from readerpulse.operators import cleaning
from readerpulse.schemas import raw_schema


def _raw(spark, dataset, rows):
    return spark.createDataFrame(rows, raw_schema(dataset))


def test_users_keep_earliest_install_and_fill_defaults(spark):
    rows = [
        ("a", "en", "North", "android", "2024-01-04", None, "f1"),
        ("a", "en", "North", "android", "2024-01-01", None, "f2"),
        ("b", "hi", None, "iOS", "2024-01-01", "k1", "f1"),
        ("c", "en", "South", " Android ", "2024/01/02", "", "f1"),
        ("d", "en", "South", "ios", "0000-00-00", None, "f1"),
        ("e", "en", "North", None, "2024-01-03 10:00:00", "k2", "f1"),
        (None, "en", "North", "ios", "2024-01-01", "k1", "f1"),
        ("A", "en", "North", "web", "2024-1-5", None, "f1"),
    ]
    out = {r.deviceid: r for r in cleaning.clean_users(_raw(spark, "User", rows)).collect()}
    assert set(out) == {"a", "b", "c", "d", "e", "A"}
    assert out["a"].install_dt == datetime.date(2024, 1, 1)
    assert out["a"].campaign_id == "organic" and out["b"].district == "Unknown"
    assert out["c"].platform == " ANDROID " and out["c"].install_dt is None and out["c"].campaign_id == ""
    assert out["d"].install_dt is None
    assert out["e"].install_dt == datetime.date(2024, 1, 3) and out["e"].platform is None
    assert out["A"].install_dt is None


def test_users_null_install_loses_to_any_date(spark):
    rows = [("x", "en", "N", "ios", None, "k1", "f1"), ("x", "en", "N", "ios", "2024-02-01", "k2", "f2")]
    (row,) = cleaning.clean_users(_raw(spark, "User", rows)).collect()
    assert row.install_dt == datetime.date(2024, 2, 1) and row.campaign_id == "k2"


def test_events_rules_and_largest_timespent(spark):
    rows = [
        ("a", "x", "1704067200000", "10", "Shown", "f1"),
        ("a", "x", "1704067200000", "4", "Shown", "f2"),
        ("a", "x", "1704067200500", "n/a", "Shown", "f1"),
        ("a", "y", "bad", "NaN", "Opened", "f1"),
        ("a", "y", None, "-1", "Opened", "f1"),
        ("a", "y", None, "7", "Opened", "f2"),
        ("a", "z", "9223372036854775807", "1", "Back", "f1"),
        ("a", "z", " 1704067200000 ", "1", "Back", "f1"),
        ("a", "z", "1.704E12", "1", "Front", "f1"),
        ("a", "x", "1704153600000", "1", "shown", "f1"),
        ("a", "x", "1704153600000", "1", " Shown", "f1"),
        (None, "x", "1704153600000", "1", "Shown", "f1"),
        ("a", None, "1704153600000", "1", "Shown", "f1"),
        ("a", "x", "1704153600000", "1", None, "f1"),
    ]
    out = cleaning.clean_events(_raw(spark, "Event", rows))
    got = {(r.content_id, r.eventtimestamp, r.eventname): r for r in out.collect()}
    assert len(got) == 7
    assert got[("x", "1704067200000", "Shown")].timespent == 10.0
    assert got[("x", "1704067200500", "Shown")].timespent == 0.0
    assert got[("x", "1704067200500", "Shown")].event_ts == datetime.datetime(2024, 1, 1, 0, 0, 0, 500000)
    assert got[("y", "bad", "Opened")].event_ts is None and got[("y", "bad", "Opened")].timespent == 0.0
    assert got[("y", None, "Opened")].timespent == 7.0
    assert got[("z", "9223372036854775807", "Back")].event_ts is None
    assert got[("z", " 1704067200000 ", "Back")].event_ts == datetime.datetime(2024, 1, 1)
    assert got[("z", "1.704E12", "Front")].event_ts is None


def test_content_split_keeps_every_token_and_prefers_latest(spark):
    rows = [
        ("x", "2023-12-31 23:00:00", "english", "news|sport", "w1", "f1"),
        ("x", "2024-01-02T08:00:00.000Z", "english", "a||  a|a|", None, "f2"),
        ("y", "Invalid Date", None, None, None, "f1"),
        ("z", "56158-02-28 06:46:40", "Hindi", "", "w2", "f1"),
        (None, "2024-01-03 09:00:00", "english", "news", "w2", "f1"),
    ]
    out = {r._id: r for r in cleaning.clean_content(_raw(spark, "Content", rows)).collect()}
    assert set(out) == {"x", "y", "z"}
    assert out["x"].createdAt == datetime.datetime(2024, 1, 2, 8)
    assert out["x"].categories_array == ["a", "", "  a", "a", ""]
    assert out["x"].author == "Unknown" and out["x"].newsLanguage == "ENGLISH"
    assert out["y"].createdAt is None and out["y"].categories_array is None and out["y"].newsLanguage == "OTHER"
    assert out["z"].createdAt is None and out["z"].categories_array == [""] and out["z"].newsLanguage == "HINDI"


def test_cleaning_uses_no_python_udf(spark):
    rows = [("a", "x", "1704067200000", "1", "Shown", "f1")]
    plan = cleaning.clean_events(_raw(spark, "Event", rows)).select(F.col("event_ts"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def test_input_order_and_partitioning_change_nothing(spark, data_dir):
    from readerpulse.lake import Lake
    from tests.compare import same_rows
    lake = Lake(spark, f"{data_dir}/odd")
    for raw, clean in ((lake.raw_users(), cleaning.clean_users), (lake.raw_events(), cleaning.clean_events),
                       (lake.raw_content(), cleaning.clean_content)):
        shuffled = raw.orderBy(F.rand(seed=3)).repartition(7)
        assert same_rows(clean(shuffled).collect(), clean(raw.coalesce(1)).collect())
