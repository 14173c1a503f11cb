"""Related articles, reading paths and live sessions, against hand-worked rows and brute force."""

import datetime
import itertools
import re
import tempfile
from collections import Counter

import pytest

from readerpulse import jobs
from readerpulse.lake import Lake
from readerpulse.plans import reading

SCHEMA = "deviceid string, content_id string, eventname string, event_ts timestamp"


def opened(spark, orders):
    """Made-up openings: each device opens its articles a minute apart."""
    start = datetime.datetime(2024, 1, 1)
    return spark.createDataFrame([(d, a, "Opened", start + datetime.timedelta(minutes=i)) for d, order in orders.items()
                                  for i, a in enumerate(order)], SCHEMA)


def followed(first, percent, least):
    """Paths and their devices by trying every order of a device's articles, one article longer at a time."""
    enough = max(least, -(-len(first) * percent // 100))
    counts, out, length = None, {}, 2
    while counts is None or counts:
        counts = Counter()
        for times in first.values():
            for path in itertools.combinations(sorted(times, key=times.get), length):
                if all(times[a] < times[b] for a, b in zip(path, path[1:])) and (length == 2 or (path[1:] in out and path[:-1] in out)):
                    counts[path] += 1
        counts = {p: n for p, n in counts.items() if n >= enough}
        out |= counts
        length += 1
    return out


def test_paths_of_every_length(spark):
    orders = {f"d{i}": "abcd" for i in range(4)} | {"x": "dcba", "y": "axbycz", "z": "aab", "w": "q"}
    found = {"".join(r.path): (r.length, r.devices, r.share) for r in reading.frequent_reading_paths(opened(spark, orders), 50, 2).collect()}
    first = {d: {a: order.index(a) for a in order} for d, order in orders.items()}
    assert found == {"".join(p): (len(p), n, n / 8) for p, n in followed(first, 50, 2).items()}
    assert found["ab"][1] == 6 and found["abcd"] == (4, 4, 0.5) and "ba" not in found


def test_openings_at_one_time_have_no_order(spark):
    rows = [(f"d{i}", a, "Opened", datetime.datetime(2024, 1, 1)) for i in range(12) for a in "ab"]
    assert reading.frequent_reading_paths(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_paths_of_pairs_match_brute_force(spark, data_dir):
    folder, first = f"{data_dir}/odd", {}
    events = Lake(spark, folder).events().where("eventname = 'Opened' AND event_ts IS NOT NULL").toPandas()
    for r in events.itertuples():
        times = first.setdefault(r.deviceid, {})
        times[r.content_id] = min(times.get(r.content_id, r.event_ts), r.event_ts)
    pairs = Counter((a, b) for times in first.values() for a, b in itertools.permutations(times, 2) if times[a] < times[b])
    got = {tuple(r.path): r.devices for r in jobs.frequent_reading_paths(spark, folder).collect()}
    assert {p: n for p, n in got.items() if len(p) == 2} == {p: n for p, n in pairs.items() if n >= max(10, len(first) / 100)}
    for path, devices in got.items():
        assert devices == sum(all(a in t for a in path) and all(t[a] < t[b] for a, b in zip(path, path[1:])) for t in first.values())
        assert len(path) == 2 or all(got[path[:i] + path[i + 1:]] >= devices for i in range(len(path)))


def test_related_articles_with_busy_devices(spark):
    # "all" and "most" are the busiest devices; x and y share them and one more, x and z only those two.
    found = reading.related_articles(opened(spark, {"all": "xyzuv", "most": "xyzu", "c": "xy", "d": "x", "e": "z", "f": "u"}))
    assert [tuple(r) for r in sorted(found.collect())] == [("x", 1, "y", 3, 0.75), ("y", 1, "x", 3, 0.75)]


def test_pairs_of_articles_are_counted_before_any_shuffle_of_them(spark):
    plan = _plan(reading.related_articles(opened(spark, {"all": "xyzuv", "most": "xyzu", "c": "xy"})))
    assert "Generate explode" in plan and not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
