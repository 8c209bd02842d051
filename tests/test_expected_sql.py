"""Each query with an SQL statement of its expected result returns the same rows as that statement run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from peopledq.plans import queries as Q
from tests.frames import diff, rows_of_pandas, rows_of_spark

TABLES = (
    "people", "emails", "person_addresses", "job_assignments", "contacts", "type_usages", "employees", "job_titles",
    "person_types", "organizations", "locations", "countries",
)
SQL = Q.expected_sql()


def query_function(name):
    return getattr(Q, name, None) or getattr(Q, f"{name}_query")


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_query_matches_expected_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    if not os.path.exists(os.path.join(folder, "people.parquet")):
        pytest.skip(f"no tables in {folder}")
    actual = query_function(name)(spark, folder)
    expected = duckdb_rows(folder, SQL[name])
    assert list(actual.columns) == list(expected.columns)
    problem = diff(rows_of_spark(actual), rows_of_pandas(expected))
    assert not problem, problem
