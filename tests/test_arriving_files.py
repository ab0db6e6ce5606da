"""Jobs see every row of their tables when files arrive or are rewritten in a running session."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import diff, rows_of_spark
from conftest import data_dir

from sheetmend.plans import audit, landing, sheets

REPORTS = [
    sheets.coordinate_conflicts, sheets.duplicated_rows, sheets.value_profile, sheets.rare_pairings,
    audit.repeated_samples, audit.hierarchy_violations, audit.integrity_audit,
    landing.ingest_landing_files, landing.landing_repeated_samples,
]


def copied_tables(scratch: str, as_folders: bool) -> str:
    """The small tables where a test may change them, each as a file or a folder of files."""
    target = os.path.join(scratch, "tables")
    os.makedirs(target)
    source = data_dir("sf0.001")
    for name in ("sheet_2021", "sheet_2022", "sheet_2023", "audit_sheet", "landing_lines",
                 "header_renames", "coordinate_fixes", "value_recodes"):
        place = os.path.join(target, f"{name}.parquet")
        if as_folders:
            os.makedirs(place)
            place = os.path.join(place, "part-0.parquet")
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), place)
    return target


def test_reports_see_files_that_arrive(spark, scratch):
    tables = copied_tables(scratch, as_folders=True)
    before = {job: rows_of_spark(job(spark, tables)) for job in REPORTS}
    # a second delivery of the same rows, and one more upload, written from outside Spark
    for name in ("sheet_2022", "sheet_2023", "audit_sheet"):
        shutil.copyfile(f"{tables}/{name}.parquet/part-0.parquet", f"{tables}/{name}.parquet/part-1.parquet")
    lines = pq.read_table(f"{tables}/landing_lines.parquet/part-0.parquet")
    upload = [("uploads/new.csv", 1, "Sample_ID,Region"), ("uploads/new.csv", 2, "S1,North"), ("uploads/new.csv", 3, "S1,South")]
    pq.write_table(pa.Table.from_pylist([dict(zip(lines.column_names, row)) for row in upload], schema=lines.schema),
                   f"{tables}/landing_lines.parquet/part-1.parquet")
    after = {job: rows_of_spark(job(spark, tables)) for job in REPORTS}
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
    spark.catalog.clearCache()
    elsewhere = shutil.copytree(tables, os.path.join(scratch, "elsewhere"))
    for job in REPORTS:
        assert after[job] != before[job], job.__name__
        fresh = rows_of_spark(job(spark, elsewhere))
        assert not diff(after[job], fresh), (job.__name__, diff(after[job], fresh))
