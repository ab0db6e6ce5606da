"""The live cleaned table of uploads equals the batch result, whatever arrives first."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from compare import diff, rows_of_spark
from test_arriving_files import copied_tables

from sheetmend.plans import landing
from sheetmend.sources.landing import LINE_SCHEMA
from sheetmend.sources.tables import read_table
from sheetmend.streaming import upload_cleaning


def test_a_new_rule_changes_rows_cleaned_before(spark, scratch):
    tables = copied_tables(scratch, as_folders=False)
    path = f"{tables}/value_recodes.parquet"
    rules = pq.read_table(path)
    pq.write_table(rules.slice(0, 0), path)
    without = rows_of_spark(upload_cleaning.live_upload_cleaning(spark, tables))
    assert not diff(without, rows_of_spark(landing.clean_uploaded_files(spark, tables)))
    pq.write_table(rules, path)
    assert not diff(rows_of_spark(upload_cleaning.live_upload_cleaning(spark, tables)),
                    rows_of_spark(landing.clean_uploaded_files(spark, tables)))
