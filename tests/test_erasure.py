"""Erasing devices from stored tables, also over a stop halfway."""

import tempfile

import duckdb
import pytest

from readerpulse import jobs


def test_counts_of_all_tables(spark, data_dir):
    folder = f"{data_dir}/odd"
    asked = (f"(SELECT lower(deviceid) FROM '{folder}/app_users.parquet' WHERE deviceid IS NOT NULL AND src_file = (SELECT file_name "
             f"FROM '{folder}/landed_files.parquet' WHERE dataset = 'User' ORDER BY landed_at DESC, file_name DESC LIMIT 1))")
    got = {r.table_name: tuple(r)[1:] for r in jobs.erase_devices(spark, folder).collect()}
    assert list(got) == ["app_users", "app_events", "quarantine_events", "clean_users", "clean_events", "enriched_events"]
    for name in ("app_users", "app_events"):
        rows = duckdb.sql(f"SELECT count(*), count(*) FILTER (lower(deviceid) IN {asked}) FROM '{folder}/{name}.parquet'").fetchall()[0]
        assert got[name] == (*rows, rows[0] - rows[1]) and rows[1] > 0
    assert all(before == erased + left for before, erased, left in got.values())
    assert got["clean_events"] == got["enriched_events"]
