"""Every job equals its plain-SQL statement (explicit joins, integer-cent hours) run by DuckDB.

The SQL keeps every join as written, so agreement also checks the fan-out
collapse, the period calendar and the per-instant rounding of the plans.
"""

import os

import duckdb
import pytest

from plant_rows import normalized
from plant_metrics import jobs
from plant_metrics.plans.sql import names, reference_sql
from plant_metrics.schemas import SOURCE_TABLES

QUERIES = [n for n in names() if hasattr(jobs, n)]


def _duckdb(folder):
    con = duckdb.connect()
    for table in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_every_sql_statement_has_a_job():
    assert len(QUERIES) == len(names())


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_sql(spark, folder, name):
    got = normalized(getattr(jobs, name)(spark, folder).collect())
    expected = normalized(_duckdb(folder).sql(reference_sql(name)).fetchall())
    assert got == expected
