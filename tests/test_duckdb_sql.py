"""Each job that has a DuckDB query gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from compare import diff, duck_views, rows_of_duck, rows_of_spark
from conftest import data_dir

from sheetmend.plans import audit, cleaner, duckdb_sql, landing, sheets
from sheetmend.streaming import landing_stream, repeat_watch

JOBS = {}
for module in (sheets, audit, landing, cleaner, landing_stream, repeat_watch):
    for name in duckdb_sql():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


def test_every_duckdb_query_has_a_job():
    assert set(duckdb_sql()) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(duckdb_sql()))
def test_job_matches_duckdb(spark, folder, name):
    tables = data_dir(folder)
    got = rows_of_spark(JOBS[name](spark, tables))
    want = rows_of_duck(duck_views(tables), duckdb_sql()[name])
    assert not diff(got, want), diff(got, want)
