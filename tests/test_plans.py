"""Physical plans of every report: built-in expressions only (no Python UDF
evaluation), no cartesian products and no nested-loop joins, and filters
reaching the Parquet scan."""

import inspect
import re

import pytest

from readerpulse import jobs

# Jobs that write tables or train models run actions while being built; their
# final plans are covered through the reports they share code with.
BUILD_TIME_ACTIONS = {
    "clean_users", "clean_events", "clean_content", "enriched_events", "quarantine_events",
    "incremental_clean_events", "upsert_users", "upsert_content", "incremental_daily_active_users",
    "category_transition_stationary", "churn_propensity", "content_recommendations", "engagement_segments",
    "recommendation_backtest", "report_metrics", "daily_refresh", "point_in_time_events", "reach_by_date_range",
    "csv_scan", "parquet_overwrite", "parquet_repartitioned", "parquet_scan", "sql_views",
}
NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == jobs.__name__ and n not in BUILD_TIME_ACTIONS]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_event_name_filter_reaches_the_scan(spark, data_dir):
    plan = _plan(jobs.daily_active_users(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [In(eventname, [Back,Front,Opened,Shared,Shown])]" in plan
    assert "timespent" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_small_dimension_is_broadcast(spark, data_dir):
    plan = _plan(jobs.funnel_by_platform(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_shuffle_join_fallback_gives_the_same_fact(spark, data_dir):
    from readerpulse.lake import Lake
    from tests.compare import same_rows
    folder = f"{data_dir}/odd"
    expected = Lake(spark, folder).fact().collect()
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = Lake(spark, folder, max_broadcast_bytes=0).fact()
        plan = _plan(big)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert same_rows(big.collect(), expected)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


DEVICE_DAY_REPORTS = ["dau_by_platform", "retention_d1", "retention_w1", "retention_m1", "retention_all_windows", "retention_by_campaign",
                      "retention_by_install_week", "retention_curve", "weekly_churn_by_platform", "cohort_activity_matrix",
                      "new_vs_returning_daily"]


@pytest.mark.parametrize("name", [*DEVICE_DAY_REPORTS, "campaign_effectiveness", "engagement_by_platform", "funnel_by_platform", "funnel_by_campaign"])
def test_events_are_reduced_before_the_join_to_users(spark, data_dir, monkeypatch, name):
    from readerpulse import lake
    monkeypatch.setattr(lake, "broadcast_if_small", lambda df, most=0: df)
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
    # The events are the join's left side: its first lines hold their aggregate.
    join = list(re.finditer(r"Join \w+, .*deviceid#\d+ = deviceid#\d+", plan))[-1]
    left = plan[join.end():].split("eventtimestamp", 1)[0]
    assert "Aggregate [deviceid" in left


@pytest.mark.parametrize("name", [*DEVICE_DAY_REPORTS, "daily_active_users", "weekly_active_users", "monthly_active_users",
                                  "rolling_7day_active_users", "stickiness_dau_mau", "weekly_churn", "active_week_streaks",
                                  "activation_by_install_day"])
def test_active_device_reports_never_shuffle_whole_event_keys(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert not any("hashpartitioning" in line and "content_id" in line for line in plan.splitlines())


def test_merged_events_group_by_device_and_article_without_another_shuffle(spark, data_dir):
    from readerpulse.lake import Lake
    counts = Lake(spark, f"{data_dir}/sf0.001").events().groupBy("deviceid", "content_id", "eventname").count()
    plan = _plan(counts)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "HashAggregate" not in plan.split("Exchange hashpartitioning")[1]  # nothing is held before the shuffle


def _given(monkeypatch, spark, data_dir, job, module, name):
    """What ``job`` hands to a function of ``module``."""
    given = []
    monkeypatch.setattr(module, name, lambda *args: given.append(args) or args[0])
    getattr(jobs, job)(spark, f"{data_dir}/sf0.001")
    return given[0][0]


def test_erasing_devices_builds_the_fact_from_stored_events(spark, data_dir, monkeypatch):
    given, enrich = [], jobs.enrich
    monkeypatch.setattr(jobs, "enrich", lambda *args: given.append(args) or enrich(*args))
    jobs.erase_devices(spark, f"{data_dir}/sf0.001")
    assert "Exchange" not in _plan(given[0][0])


def test_events_meet_their_devices_without_another_shuffle(spark, data_dir, monkeypatch):
    from readerpulse.lake import Lake
    from readerpulse.operators import cleaning, enrich, joins
    from tests.compare import same_rows
    lake = Lake(spark, f"{data_dir}/odd")
    expected = lake.fact(with_content=False).collect()
    monkeypatch.setattr(joins, "measured_bytes", lambda df: 1 << 40)  # as if there were too many devices to broadcast
    fact = enrich.enrich(cleaning.clean_events_by_device(lake.raw_events()), lake.users(), None)
    # One shuffle of events, one to clean devices and one to bring them to the events.
    assert _plan(fact).count("Exchange hashpartitioning") == 3
    assert same_rows(fact.collect(), expected)
