"""Calendar and ranking edge cases on small made-up rows."""

import datetime

from readerpulse.operators import cleaning
from readerpulse.operators.enrich import enrich
from readerpulse.plans import events, lifecycle
from readerpulse.schemas import raw_schema


def _millis(*ymd):
    return str(int(datetime.datetime(*ymd, tzinfo=datetime.timezone.utc).timestamp() * 1000))


def _fact(spark, users, evs, arts=()):
    u = cleaning.clean_users(spark.createDataFrame(list(users), raw_schema("User")))
    e = cleaning.clean_events(spark.createDataFrame(list(evs), raw_schema("Event")))
    c = cleaning.clean_content(spark.createDataFrame(list(arts), raw_schema("Content")))
    return enrich(e, u, c), e


def test_year_boundary_weeks_and_churn(spark):
    evs = [("a", "x", _millis(2024, 12, 23, 9), "1", "Shown", "f"),
           ("a", "x", _millis(2024, 12, 30, 9), "1", "Shown", "f")]
    fact, e = _fact(spark, [("a", "en", "N", "ios", "2024-12-01", None, "f")], evs)
    weekly = [(r.year, r.week) for r in events.weekly_active_users(e).collect()]
    assert weekly == [(2024, 52), (2025, 1)]
    churn = [(r.week_start, r.wk, r.active_users, r.churned) for r in lifecycle.weekly_churn(fact).collect()]
    assert churn == [(datetime.date(2024, 12, 23), 52, 1, 0), (datetime.date(2024, 12, 30), 1, 1, 1)]


def test_month_window_edge(spark):
    users = [("a", "en", "N", "ios", "2024-01-01", None, "f"), ("b", "en", "N", "ios", "2024-01-01", None, "f")]
    evs = [("a", "x", _millis(2024, 1, 31, 23), "1", "Shown", "f"),   # day 30 after install
           ("b", "x", _millis(2024, 2, 1, 0), "1", "Shown", "f")]     # day 31 after install
    fact, _ = _fact(spark, users, evs)
    (row,) = lifecycle.retention_all_windows(fact).collect()
    assert (row.d1_retention, row.w1_retention, row.m1_retention) == (0.0, 0.0, 0.5)
    curve = {r.day_n: r.active for r in lifecycle.retention_curve(fact).collect()}
    assert curve[30] == 1 and sum(curve.values()) == 1


def test_skipped_week_churns_and_returns(spark):
    evs = [("a", "x", _millis(2024, 1, 1), "1", "Shown", "f"), ("a", "x", _millis(2024, 1, 15), "1", "Shown", "f")]
    fact, _ = _fact(spark, [("a", "en", "N", "ios", "2024-01-01", None, "f")], evs)
    assert [(r.active_users, r.churned) for r in lifecycle.weekly_churn(fact).collect()] == [(1, 1), (1, 1)]


def test_dominant_category_ties_to_smallest_token(spark):
    arts = [("x", "2024-01-01 00:00:00", "english", "b|a", "w", "f")]
    evs = [("a", "x", _millis(2024, 1, 1), "1", "Shown", "f")]
    fact, _ = _fact(spark, [("a", "en", "N", "ios", "2024-01-01", None, "f")], evs, arts)
    assert [r.current_category for r in lifecycle.category_churn(fact).collect()] == ["a"]
