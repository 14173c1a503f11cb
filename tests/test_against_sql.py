"""Each report against its DuckDB restatement over the raw tables.

Runs on the sf0.01 folder and on the odd folder (NULLs, repeated rows and
repeated keys).
"""

import duckdb
import pytest

from readerpulse import jobs
from readerpulse.operators import cleaning_sql
from readerpulse.plans import reports_sql
from tests.compare import same_rows

# Statements named after a job state that job's result; the others state
# results that several jobs share and are checked where those jobs are.
STATEMENTS = {name[:-4].lower(): getattr(mod, name)
              for mod in (reports_sql, cleaning_sql) for name in dir(mod)
              if name.endswith("_SQL") and hasattr(jobs, name[:-4].lower())}
RAW_TABLES = ["app_users", "app_events", "articles", "landed_files"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_sql(spark, folder, name):
    con = _duck(folder)
    expected = con.sql(STATEMENTS[name])
    got = getattr(jobs, name)(spark, folder)
    assert got.columns == [c for c in expected.columns]
    assert same_rows(got.collect(), expected.fetchall())
