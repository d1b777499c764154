"""Every job with reference SQL returns what that SQL returns, run by DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from tests.compare import as_bag, diff
from tests.conftest import data_root
from tidemark import jobs
from tidemark.sql import statements

TABLES = ("company_records", "landing_files", "quality_rules")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(statements()))
def test_job_equals_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    expected = duck(path).execute(statements()[name])
    cols = [d[0] for d in expected.description]
    want = expected.fetchall()
    got_df = getattr(jobs, name)(spark, path)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in cols]
    got = [tuple(r) for r in got_df.collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)
