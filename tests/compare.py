"""Compare a Spark result with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import decimal
import math
import os
from collections import Counter

import duckdb


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of a folder as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            path = os.path.join(tables_dir, f).replace("'", "''")
            con.execute(f'CREATE VIEW "{f[:-8]}" AS SELECT * FROM read_parquet(\'{path}\')')
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return format(v, "f")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    """Empty when equal; otherwise a short description of the differences."""
    if spark_rows == duck_rows:
        return ""
    only_spark = list((spark_rows - duck_rows).elements())
    only_duck = list((duck_rows - spark_rows).elements())
    return (
        f"{sum(spark_rows.values())} vs {sum(duck_rows.values())} rows; "
        f"only in job ({len(only_spark)}): {sorted(only_spark, key=str)[:limit]}; "
        f"only in DuckDB ({len(only_duck)}): {sorted(only_duck, key=str)[:limit]}"
    )
