"""Named jobs built from the operators, and the staged cleaner.

Jobs have a DuckDB query beside them (``<job>.sql`` in this folder, or in the
streaming package for the streams) that states the same result independently,
written against the input tables registered as views under their own names;
the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def duckdb_sql() -> dict[str, str]:
    """The DuckDB query of each job that has one, by job name (the named jobs here
    and the streaming jobs, each beside its code)."""
    out = {}
    for package in (__name__, "sheetmend.streaming"):
        for item in resources.files(package).iterdir():
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
