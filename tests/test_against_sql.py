"""Each table job against its reference SQL in DuckDB, on the sf0.01 tables
and on the small tables with NULLs, repeated rows and repeated keys."""

import os

import pytest

from acceltide.plans import jobs
from acceltide.plans.oracle import oracle_queries

from .compare import diff, duckdb_tables

QUERIES = oracle_queries()
DATASETS = ["sf0.01", "odd"]
_cons = {}


def connection(tables_dir):
    if tables_dir not in _cons:
        _cons[tables_dir] = duckdb_tables(tables_dir)
    return _cons[tables_dir]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_sql(spark, name, dataset):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    df = getattr(jobs, name)(spark, tables_dir)
    assert diff(df, connection(tables_dir), QUERIES[name], places=6) == ""
