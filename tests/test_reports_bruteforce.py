"""Reports without a SQL restatement, checked against brute-force pandas versions
computed from the clean tables, and laws between reports."""

import datetime
import math

import numpy as np
import pandas as pd
import pytest

from readerpulse import jobs
from readerpulse.lake import Lake
from tests.compare import same_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def clean(spark, folder):
    lake = Lake(spark, folder)
    return {"events": lake.events().toPandas(), "users": lake.users().toPandas(),
            "content": lake.content().toPandas(), "fact": lake.fact().toPandas()}


def _week(ts):
    """Monday of the ISO week of each timestamp; None for a missing time."""
    def monday(t):
        if t is None or pd.isna(t):
            return None
        d = pd.Timestamp(t).date()
        return d - datetime.timedelta(days=d.weekday())
    return ts.map(monday)


def test_active_week_streaks(spark, folder, clean):
    ev = clean["events"].copy()
    ev["w"] = _week(ev["event_ts"])
    expected = []
    for dev, g in ev.groupby("deviceid", dropna=False):
        weeks = sorted({w for w in g["w"] if w is not None})
        best = run = 0
        for i, w in enumerate(weeks):
            run = run + 1 if i and (w - weeks[i - 1]).days == 7 else 1
            best = max(best, run)
        expected.append((dev, len(weeks), best))
    got = jobs.active_week_streaks(spark, folder).collect()
    assert same_rows(got, expected)


def test_engagement_concentration(spark, folder, clean):
    counts = clean["events"].groupby("deviceid").size().sort_values(ascending=False).to_numpy()
    n, d = counts.sum(), len(counts)
    expected = []
    for f in (0.01, 0.1, 0.5):
        k = math.ceil(round(f * d, 9))
        expected.append((f, k, int(counts[:k].sum()), counts[:k].sum() / n))
    assert same_rows(jobs.engagement_concentration(spark, folder).collect(), expected)


def test_cleaning_rejects_add_up(spark, folder):
    lake = Lake(spark, folder)
    rows = jobs.cleaning_rejects(spark, folder).collect()
    by = {}
    for r in rows:
        by.setdefault(r.dataset, {})[r.reason] = r.rows
    assert sum(by["Event"].values()) == lake.raw_events().count()
    assert sum(by["User"].values()) == lake.raw_users().count()
    assert sum(by["Content"].values()) == lake.raw_content().count()
    assert by["Event"]["kept"] == lake.events().count()
    assert by["User"]["kept"] == lake.users().count()
    assert by["Content"]["kept"] == lake.content().count()
    quarantined = jobs.quarantine_events(spark, folder).groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in quarantined} == {
        k: v for k, v in by["Event"].items() if k not in ("kept", "duplicate")}


def test_conflicting_duplicates(spark, folder):
    lake = Lake(spark, folder)
    raw = lake.raw_users().toPandas()
    raw = raw[raw["deviceid"].notna()].fillna("\x00null")
    others = ["lang", "district", "platform", "install_dt", "campaign_id"]
    g = raw.groupby("deviceid")
    sizes = g.size()
    variants = raw.drop_duplicates(["deviceid", *others]).groupby("deviceid").size()
    got = {r.dataset: r for r in jobs.conflicting_duplicates(spark, folder).collect()}["User"]
    assert got.repeated_keys == int((sizes >= 2).sum())
    assert got.conflicting_keys == int((variants >= 2).sum())
    assert got.extra_rows == int((sizes - 1).sum())


def test_column_null_profile(spark, folder):
    raw = Lake(spark, folder).raw_users().toPandas()
    got = {(r.table_name, r.column_name): r for r in jobs.column_null_profile(spark, folder).collect()}
    for c in raw.columns:
        r = got[("app_users", c)]
        col = raw[c]
        assert r.rows == len(raw) and r.nulls == int(col.isna().sum())
        assert r.blanks == int(col.dropna().str.strip().eq("").sum())
        assert r.distinct_values == col.dropna().nunique()


def test_landing_check_and_late_arrivals(spark, folder):
    lake = Lake(spark, folder)
    manifest = lake.landed_files().toPandas()
    check = {r.file_name: r for r in jobs.landing_check(spark, folder).collect()}
    assert set(manifest["file_name"]) <= set(check)
    for r in check.values():
        assert r.ok == (r.status == "complete" and r.landed_rows == r.declared_rows)
    late = jobs.late_arrival_profile(spark, folder).collect()
    assert {r.file_name for r in late} == set(manifest.loc[manifest["dataset"] == "Event", "file_name"])
    for r in late:
        assert r.late_rows <= r.timed_rows <= r.rows


def test_raw_schema_check_and_preview(spark, folder):
    rows = jobs.raw_schema_check(spark, folder).collect()
    assert sorted((r.dataset, r.missing, r.ok) for r in rows) == [
        ("Content", "", True), ("Event", "", True), ("User", "", True)]
    preview = jobs.raw_table_preview(spark, folder).collect()
    raw = {tuple(r) for r in Lake(spark, folder).raw_events().collect()}
    assert len(preview) == 5 and all(tuple(r) in raw for r in preview)


def test_retention_laws_and_curve(spark, folder):
    (r,) = jobs.retention_all_windows(spark, folder).collect()
    assert r.d1_retention <= r.w1_retention <= r.m1_retention
    curve = jobs.retention_curve(spark, folder).collect()
    assert [c.day_n for c in curve] == list(range(1, 31))
    assert curve[0].share == pytest.approx(r.d1_retention)
    for row in jobs.retention_by_install_week(spark, folder).collect():
        assert row.retained_d1 <= row.retained_w1 <= row.retained_m1 <= row.devices
        if row.cohort_week is None:
            assert row.retained_m1 == 0


def test_churn_laws(spark, folder):
    for row in jobs.category_churn(spark, folder).collect():
        assert row.churned_out + row.switched + row.retained == row.users
    weekly = {r.week_start: (r.active_users, r.churned) for r in jobs.weekly_churn(spark, folder).collect()}
    by_platform = {}
    for r in jobs.weekly_churn_by_platform(spark, folder).collect():
        a, c = by_platform.get(r.week_start, (0, 0))
        by_platform[r.week_start] = (a + r.active_users, c + r.churned)
    assert by_platform == weekly
    last = max(w for w in weekly if w is not None)
    assert weekly[last][0] == weekly[last][1] and weekly[None][0] == weekly[None][1]


def test_approximate_reports_within_bounds(spark, folder, clean):
    exact = {r.day: r.dau for r in jobs.daily_active_users(spark, folder).collect()}
    approx = {r.day: r.dau_estimate for r in jobs.approx_daily_active_users(spark, folder).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    ev = clean["events"]
    for r in jobs.timespent_quantiles_by_type(spark, folder).collect():
        vals = np.sort(ev.loc[ev["eventname"] == r.eventname, "timespent"].to_numpy())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    n = len(ev)
    counts = ev.groupby("content_id").size()
    got = {r.content_id: r.events_estimate for r in jobs.approx_top_content(spark, folder).collect()}
    assert set(counts[counts > 0.005 * n].index) <= set(got)
    assert all(counts[c] >= 0.8 * 0.005 * n and abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_stationary_matches_linear_solve(spark, folder):
    pairs = jobs.category_switch_matrix(spark, folder).toPandas()
    states = sorted(set(pairs["current_category"]) | set(pairs["next_category"]))
    k, ix = len(states), {s: i for i, s in enumerate(states)}
    c = np.zeros((k, k))
    for r in pairs.itertuples():
        c[ix[r.current_category], ix[r.next_category]] += r.device_weeks
    p = np.where(c.sum(1, keepdims=True) > 0, c / np.maximum(c.sum(1, keepdims=True), 1), 1.0 / k)
    a = np.eye(k) - 0.85 * p.T
    s = np.linalg.solve(a, np.full(k, 0.15 / k))
    s = s / s.sum()
    got = {r.category: r.share for r in jobs.category_transition_stationary(spark, folder).collect()}
    assert set(got) == set(states)
    assert all(abs(got[st] - s[ix[st]]) <= 1e-6 * s[ix[st]] for st in states)


def test_churn_propensity_ranks_better_than_chance(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    fact = Lake(spark, folder).fact().toPandas()
    fact = fact[fact["event_ts"].notna()]
    fact["w"] = _week(fact["event_ts"])
    weeks = sorted(fact["w"].unique())
    w = weeks[-2]
    active = set(fact.loc[fact["w"] == w, "deviceid"])
    nxt = set(fact.loc[fact["w"] == weeks[-1], "deviceid"]) if (weeks[-1] - w).days == 7 else set()
    scores = jobs.churn_propensity(spark, folder).toPandas()
    assert set(scores["deviceid"]) == active
    assert scores["churn_probability"].between(0, 1).all()
    y = scores["deviceid"].map(lambda d: d not in nxt).to_numpy()
    pos, neg = scores["churn_probability"][y].to_numpy(), scores["churn_probability"][~y].to_numpy()
    if len(pos) and len(neg):
        auc = (np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg]))
        assert auc >= 0.6


def test_recommendations_are_unseen_and_known(spark, folder, clean):
    recs = jobs.content_recommendations(spark, folder).toPandas()
    ev = clean["events"]
    seen = set(zip(ev["deviceid"], ev["content_id"]))
    assert not any((d, c) in seen for d, c in zip(recs["deviceid"], recs["content_id"]))
    assert set(recs["content_id"]) <= set(clean["content"]["_id"])
    assert recs.groupby("deviceid").size().max() <= 10


def test_segments_cover_every_device_and_separate(spark, folder, clean):
    seg = jobs.engagement_segments(spark, folder).toPandas()
    assert sorted(seg["deviceid"]) == sorted(clean["events"]["deviceid"].unique())
    assert seg["segment"].between(0, 5).all()
    per_device = clean["events"].groupby("deviceid").size()
    assert (seg.set_index("deviceid")["events"].sort_index() == per_device.sort_index()).all()
    # No segment holds almost every device: the clusters separate behaviour.
    assert seg["segment"].value_counts().max() <= 0.8 * len(seg)


def test_device_lifetime_curve(spark, folder, clean):
    fact = clean["fact"].dropna(subset=["event_ts"])
    day = lambda t: pd.Timestamp(t).date()
    last = fact["event_ts"].map(day).max()
    lives = {}
    for (_, campaign), g in fact.dropna(subset=["install_dt"]).groupby(["deviceid", "campaign_id"], dropna=False):
        end, start = g["event_ts"].map(day).max(), g["install_dt"].iloc[0]
        if end >= start:
            lives.setdefault(campaign, []).append(((end - start).days, (last - end).days >= 7))
    expected = []
    for campaign, found in lives.items():
        survival = 1.0
        for n in sorted({d for d, _ in found}):
            at_risk, lost = sum(d >= n for d, _ in found), sum(d == n and gone for d, gone in found)
            survival *= 1 - lost / at_risk
            expected.append((campaign, n, at_risk, lost, sum(d == n and not gone for d, gone in found), survival))
    assert same_rows(jobs.device_lifetime_curve(spark, folder).collect(), expected)


def test_unusual_days(spark, folder, clean):
    fact = clean["fact"].dropna(subset=["event_ts"])
    days = fact.assign(day=fact["event_ts"].map(lambda t: pd.Timestamp(t).date())).groupby(["platform", "day"], dropna=False)["deviceid"].nunique()
    counts = {(None if pd.isna(p) else p, d): n for (p, d), n in days.items()}
    latest, week, ratios = max(d for _, d in counts), datetime.timedelta(days=7), {}
    for p, first in counts:
        d = first + 4 * week
        before = [counts.get((p, d - i * week)) for i in range(1, 5)]
        if None not in before and d <= latest:
            ratios.setdefault(p, {})[d] = (counts.get((p, d), 0), float(np.median(before)))
    expected = []
    for p, found in ratios.items():
        ratio = {d: n / e for d, (n, e) in found.items()}
        centre = np.median(list(ratio.values()))
        spread = np.median([abs(r - centre) for r in ratio.values()])
        expected += [(p, d, n, e, ratio[d], bool(spread >= 1e-9 and 0.6745 * abs(ratio[d] - centre) > 3.5 * spread)) for d, (n, e) in found.items()]
    got = jobs.unusual_days(spark, folder).collect()
    assert same_rows(got, expected) and any(r.unusual for r in got)


def test_reach_of_date_ranges(spark, folder, clean):
    from readerpulse.plans import approx
    active = {(pd.Timestamp(t).date(), d) for t, d in zip(clean["events"]["event_ts"], clean["events"]["deviceid"]) if not pd.isna(t)}
    exact = lambda first, last: len({d for day, d in active if first <= day <= last})
    got = jobs.reach_by_date_range(spark, folder).collect()
    months = sorted({day.replace(day=1) for day, _ in active})
    assert len(got) == len(months) * (len(months) + 1) / 2
    assert all(abs(r.devices_estimate - exact(r.first_day, r.last_day)) <= 0.05 * exact(r.first_day, r.last_day) for r in got)
    date = datetime.date
    ranges = spark.createDataFrame([(date(2024, 1, 3), date(2024, 1, 3)), (date(2020, 1, 1), date(2020, 2, 1)), (date(2024, 2, 1), date(2024, 1, 1))], "first_day date, last_day date")
    found = {r.first_day: r.devices_estimate for r in approx.reach_by_date_range(approx.daily_reach(Lake(spark, folder).events()), ranges).collect()}
    assert found[date(2020, 1, 1)] == found[date(2024, 2, 1)] == 0 and round(found[date(2024, 1, 3)]) == exact(date(2024, 1, 3), date(2024, 1, 3))


def test_point_in_time_events(spark, folder, clean):
    history = {}
    for r in jobs.user_history(spark, folder).collect():
        history.setdefault(r.deviceid, []).append(r)
    expected = []
    for e in clean["events"].itertuples():
        versions, time = history.get(e.deviceid, []), None if pd.isna(e.event_ts) else e.event_ts.to_pydatetime()
        held = [v for v in versions if time and v.install_dt and v.install_dt <= time.date()]
        best = max(held, key=lambda v: (v.install_dt, v.version)) if held else next((v for v in versions if v.version == 1), None)
        expected.append((e.deviceid, e.content_id, e.eventtimestamp, e.eventname, time, e.timespent,
                         *([best.version, best.lang, best.district, best.platform, best.install_dt, best.campaign_id] if best else [None] * 6)))
    assert max(map(len, history.values())) > 1
    assert same_rows(jobs.point_in_time_events(spark, folder).collect(), expected)


def test_retention_error_ranges_match_redrawn_devices(spark, folder):
    chance = np.random.default_rng(3)
    exact = {r.campaign_id: r for r in jobs.retention_by_campaign(spark, folder).collect()}
    rows = jobs.retention_error_ranges(spark, folder).collect()
    assert len(rows) == 3 * len(exact)
    for r in rows:
        assert r.retention == exact[r.campaign_id][r.measure] and 0 <= r.low <= r.retention <= r.high <= 1
        low, high = np.quantile(chance.binomial(r.devices, r.retention, 20_000) / r.devices, [0.025, 0.975])
        allowed = math.sqrt(r.retention * (1 - r.retention) / r.devices) / 2 + 1 / r.devices
        assert abs(r.low - low) <= allowed and abs(r.high - high) <= allowed


def test_backtest_counts_hits_of_the_most_opened_articles(spark, folder, clean):
    ev = clean["events"].dropna(subset=["event_ts"])
    day = ev["event_ts"].map(lambda t: pd.Timestamp(t).date())
    start, known = day.max() - datetime.timedelta(days=6), set(clean["content"]["_id"])
    before, opened = ev[day < start], ev[(day >= start) & (ev["eventname"] == "Opened")]
    readers = before[(before["eventname"] == "Opened") & before["content_id"].isin(known)].groupby("content_id")["deviceid"].nunique()
    ranking = sorted(readers.index, key=lambda c: (-readers[c], c))
    seen, hit = before.groupby("deviceid")["content_id"].agg(set), set(zip(opened["deviceid"], opened["content_id"]))
    devices = [d for d in opened["deviceid"].unique() if d in seen.index]
    pairs = [(d, c) for d in devices for c in [c for c in ranking if c not in seen[d]][:10]]
    got = {r.method: r for r in jobs.recommendation_backtest(spark, folder).collect()}
    hits = sum(p in hit for p in pairs)
    assert tuple(got["popularity"])[1:] == (len(devices), len(pairs), hits, hits / len(pairs))
    assert got["model"].devices == len(devices) and got["model"].recommended == len(pairs)


def test_lenient_cast_of_every_type(spark):
    from readerpulse.operators.cleaning import lenient_cast
    rows = [("1.5e3", " -12 ", "2024-02-29", "2024-02-29T10:00:00.250Z"), ("NaN", "1.5", "2024-02-30", "2024-02-29"),
            ("n/a", "9223372036854775808", "2024/02/28", "Invalid Date"), (None, None, None, None), ("", "", "0000-00-00", "")]
    df = lenient_cast(spark.createDataFrame(rows, "a string, b string, c string, d string"), {"a": "double", "b": "bigint", "c": "date", "d": "timestamp"})
    got = df.selectExpr("a", "b", "c", "cast(d AS string) AS d").collect()
    assert tuple(got[0]) == (1500.0, -12, datetime.date(2024, 2, 29), "2024-02-29 10:00:00.25")
    assert math.isnan(got[1].a) and tuple(got[1])[1:] == (None, None, None)
    assert [tuple(r) for r in got[2:]] == [(None,) * 4] * 3
