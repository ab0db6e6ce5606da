"""Named Parquet tables in a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmend.runtime import spread

# Yearly sample sheets and their labels, in year order.
YEARLY_SHEETS = {"2021": "sheet_2021", "2022": "sheet_2022", "2023": "sheet_2023"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_data_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a data table (not a small rule table), spread over all task slots."""
    return spread(read_table(spark, tables_dir, name))


def yearly_sheets(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The yearly sample sheets, labelled by year, in year order."""
    return {label: read_data_table(spark, tables_dir, t) for label, t in YEARLY_SHEETS.items()}


def header_rename_rules(spark: SparkSession, tables_dir: str) -> list[tuple[str, str]]:
    """Header rename rules ``(old_name, new_name)`` in ``seq`` order."""
    rows = read_table(spark, tables_dir, "header_renames").orderBy("seq").collect()
    return [(r["old_name"], r["new_name"]) for r in rows]
