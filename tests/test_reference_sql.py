"""Each exactly-defined job equals its independent DuckDB reference SQL."""

import glob
import os

import duckdb
import pytest

from stagecast.plans import daily, insights, jobs
from stagecast.plans.reference_sql import all_sql
from stagecast.streaming import ingest, lookups
from stagecast.testing import diff, row_multiset
from conftest import data_dir

MODULES = (jobs, insights, daily, ingest, lookups)
JOBS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in all_sql()}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = data_dir(request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(all_sql()))
def test_job_matches_reference_sql(spark, folder, name):
    path, con = folder
    df = JOBS[name](spark, path)
    columns = df.columns
    res = con.execute(all_sql()[name])
    names = [d[0] for d in res.description]
    expected = row_multiset([dict(zip(names, r)) for r in res.fetchall()], columns)
    actual = row_multiset(df.collect(), columns)
    assert expected == actual, diff(expected, actual)
