"""Every job over an empty landing: totals are 0, grouped reports are empty,
shares are NULL, and nothing raises."""

import inspect
import tempfile

import pytest

from readerpulse import jobs, pipeline
from readerpulse.schemas import raw_schema

ZERO_ROW = {"total_users": (0,), "total_content": (0,), "total_events": (0,), "timespent_outliers": (0,),
            "retention_d1": (None,), "retention_w1": (None,), "retention_m1": (None,),
            "retention_all_windows": (None, None, None),
            "orphan_events": (0, 0, 0, 0, 0, 0)}
SKIP: set = set()


@pytest.fixture(scope="module")
def empty(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    for dataset, table in (("User", "app_users"), ("Event", "app_events"), ("Content", "articles")):
        spark.createDataFrame([], raw_schema(dataset)).write.parquet(f"{root}/{table}.parquet")
    spark.createDataFrame([], "file_name string, dataset string, landed_at timestamp, declared_rows bigint, "
                              "attempts int, status string").write.parquet(f"{root}/landed_files.parquet")
    return root


NAMES = [n for n, f in inspect.getmembers(jobs, inspect.isfunction)
         if f.__module__ == jobs.__name__ and n not in SKIP]


@pytest.mark.parametrize("name", NAMES)
def test_job_on_empty_landing(spark, empty, name):
    rows = getattr(jobs, name)(spark, empty).collect()
    if name in ZERO_ROW:
        assert [tuple(r) for r in rows] == [ZERO_ROW[name]]
    elif name == "raw_schema_check":
        assert all(r.ok for r in rows)
    elif name == "column_null_profile":
        assert len(rows) == sum(len(raw_schema(d)) for d in ("User", "Event", "Content"))
        assert all(tuple(r)[2:] == (0, 0, 0, 0) for r in rows)
    elif name == "engagement_concentration":
        assert rows == []
    elif name in ("cleaning_rejects", "conflicting_duplicates", "sql_views", "parquet_repartitioned", "erase_devices"):
        assert all(v in (0, None) for r in rows for v in tuple(r)[1:] if not isinstance(v, str))
    elif name == "recommendation_backtest":
        assert [tuple(r) for r in rows] == [("popularity", 0, 0, 0, None), ("model", 0, 0, 0, None)]
    elif name in ("report_metrics", "daily_refresh"):
        totals = {r.report: r.value for r in rows}
        assert totals == {n: v for n, (v, *rest) in ZERO_ROW.items() if n in pipeline.REPORT_KEYS} and len(rows) == 7
    else:
        assert rows == []


def test_refresh_on_empty_landing(spark, empty):
    out = {r.output: r.rows for r in pipeline.full_refresh(spark, empty).collect()}
    assert out["clean_events"] == 0 and out["total_users"] == 1
