"""Sessions split by gaps between events, against a brute-force walk of each device's events."""

import datetime

import pandas as pd

from readerpulse import jobs
from readerpulse.lake import Lake
from readerpulse.operators import cleaning
from readerpulse.plans import events
from readerpulse.schemas import raw_schema
from tests.compare import same_rows

GAP = datetime.timedelta(minutes=30)


def brute_force(ev: pd.DataFrame):
    rows = []
    timed = ev[ev["event_ts"].notna()].sort_values(["deviceid", "event_ts"])
    for dev, g in timed.groupby("deviceid"):
        current = []
        for ts, content in zip(g["event_ts"], g["content_id"]):
            if current and ts - current[-1][0] > GAP:
                rows.append(_summary(dev, current))
                current = []
            current.append((ts, content))
        rows.append(_summary(dev, current))
    return rows


def _summary(dev, items):
    start, end = items[0][0], items[-1][0]
    return (dev, start.to_pydatetime(), end.to_pydatetime(), (end - start).total_seconds(), len(items),
            len({c for _, c in items}))


def _ms(*parts):
    return str(int(datetime.datetime(*parts, tzinfo=datetime.timezone.utc).timestamp() * 1000))


def test_gap_boundaries(spark):
    # Made-up events: gaps of exactly 30 minutes continue a session, longer gaps split it.
    rows = [("a", "x", _ms(2024, 1, 1, 10, 0), "1", "Shown", "f"),
            ("a", "y", _ms(2024, 1, 1, 10, 30), "1", "Shown", "f"),
            ("a", "x", _ms(2024, 1, 1, 11, 0, 1), "1", "Shown", "f"),
            ("a", "x", _ms(2024, 1, 1, 11, 29, 59), "1", "Front", "f"),
            ("b", "x", _ms(2024, 1, 1, 23, 50), "1", "Shown", "f"),
            ("b", "z", _ms(2024, 1, 2, 0, 10), "1", "Shown", "f"),
            ("b", "x", "bad", "1", "Shown", "f")]
    ev = cleaning.clean_events(spark.createDataFrame(rows, raw_schema("Event")))
    got = [(r.deviceid, r.events, r.articles, r.duration_seconds) for r in events.sessions(ev).collect()]
    assert got == [("a", 2, 2, 1800.0), ("a", 2, 1, 1798.0), ("b", 2, 2, 1200.0)]


def test_sessions_match_brute_force(spark, data_dir):
    folder = f"{data_dir}/odd"
    ev = Lake(spark, folder).events().toPandas()
    assert same_rows(jobs.session_lengths(spark, folder).collect(), brute_force(ev))
