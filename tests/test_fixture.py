"""A hand-worked fixture: a few devices, articles and events (made up for the
test) whose report values were worked out by hand."""

import datetime

import pytest

from readerpulse.operators import cleaning
from readerpulse.operators.enrich import enrich
from readerpulse.plans import events, lifecycle
from readerpulse.schemas import raw_schema

USERS = [
    ("a", "en", "North", "android", "2024-01-01", None, "f"),
    ("a", "en", "North", "android", "2024-01-04", None, "f"),
    ("b", "hi", None, "iOS", "2024-01-01", "k1", "f"),
    ("c", "en", "South", "Android", "2024-01-02", "k1", "f"),
    ("d", "en", "South", "ios", "not-a-date", None, "f"),
    ("e", "en", "North", None, "2024-01-03", "k2", "f"),
    (None, "en", "North", "ios", "2024-01-01", "k1", "f"),
]
CONTENT = [
    ("x", "2023-12-31 23:00:00", "english", "news|sport", "w1", "f"),
    ("x", "2023-12-31 23:00:00", "english", "news|sport", "w1", "f"),
    ("y", "2024-01-02 08:00:00", None, "sport", None, "f"),
    ("z", "2024-01-02 09:00:00", "hindi", None, "w1", "f"),
    (None, "2024-01-03 09:00:00", "english", "news", "w2", "f"),
]
EVENTS = [
    ("a", "x", "1704067200000", "10", "Shown", "f"),
    ("a", "x", "1704067200000", "4", "Shown", "f"),
    ("a", "x", "1704067200500", "2", "Shown", "f"),
    ("a", "y", "1704153600000", "10800", "Opened", "f"),
    ("a", "y", "1704672000000", "10801", "Back", "f"),
    ("b", "x", "1704067200000", None, "Front", "f"),
    ("b", "y", "1704672000000", "n/a", "Shared", "f"),
    ("c", "y", "1704153600000", "6", "Shown", "f"),
    ("c", "z", "1704844800000", "3", "Shown", "f"),
    ("d", "q", "1704153600000", "1", "Front", "f"),
    ("g", "y", "1705276800000", "5", "Shown", "f"),
    ("a", "x", "bad", "7", "Front", "f"),
    ("a", "x", "1704153600000", "1", "shown", "f"),
    (None, "x", "1704153600000", "1", "Shown", "f"),
    ("a", None, "1704153600000", "1", "Shown", "f"),
]


@pytest.fixture(scope="module")
def tables(spark):
    users = cleaning.clean_users(spark.createDataFrame(USERS, raw_schema("User")))
    evs = cleaning.clean_events(spark.createDataFrame(EVENTS, raw_schema("Event")))
    arts = cleaning.clean_content(spark.createDataFrame(CONTENT, raw_schema("Content")))
    return users, evs, arts, enrich(evs, users, arts)


def test_row_counts(tables):
    users, evs, arts, fact = tables
    assert (users.count(), evs.count(), arts.count(), fact.count()) == (5, 11, 3, 11)


def test_event_reports(tables):
    _, evs, _, _ = tables
    assert {r.eventname: r.event_count for r in events.events_by_type(evs).collect()} == {
        "Shown": 5, "Front": 3, "Back": 1, "Opened": 1, "Shared": 1}
    d = datetime.date
    assert [(r.day, r.dau) for r in events.daily_active_users(evs).collect()] == [
        (None, 1), (d(2024, 1, 1), 2), (d(2024, 1, 2), 3), (d(2024, 1, 8), 2), (d(2024, 1, 10), 1),
        (d(2024, 1, 15), 1)]
    assert events.timespent_outliers(evs).first().outliers == 1


def test_lifecycle_reports(tables):
    _, _, _, fact = tables
    assert tuple(lifecycle.retention_all_windows(fact).first()) == (0.2, 0.4, 0.6)
    assert [(r.wk, r.active_users, r.churned) for r in lifecycle.weekly_churn(fact).collect()] == [
        (None, 1, 1), (1, 4, 1), (2, 3, 3), (3, 1, 1)]
    assert [tuple(r) for r in lifecycle.category_churn(fact).collect()] == [
        ("sport", 5, 4, 0, 1), ("news", 2, 1, 1, 0)]
