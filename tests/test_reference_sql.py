"""Jobs with a reference SQL statement agree with it on DuckDB.

Runs over the sf0.01 tables and, when present, the small ``odd`` copy whose
rows carry extra NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from jobstar import tasks
from jobstar.plans import reference_sql

from helpers import same_rows

TABLES = ["job_postings", "posting_revisions", "posting_lines"]
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    path = Path(data_root) / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return str(path), con


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, folder, name):
    path, duck = folder
    expected = duck.execute(reference_sql.statement(name)).df()
    got = getattr(tasks, name)(spark, path).toPandas()
    assert list(got.columns) == list(expected.columns)
    assert same_rows(got, expected)
