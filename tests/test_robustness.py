"""Inputs that once lost data or stopped a session."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from conftest import ROOT, data_dir
from pyspark.sql import functions as F

from sheetmend.functions.text import csv_cells
from sheetmend.operators.schema import HeaderError
from sheetmend.plans import audit, cleaner, landing, stages
from sheetmend.sources import landing as uploads
from sheetmend.sources.csv import read_csv, read_csv_text
from sheetmend.streaming import landing_stream, repeat_watch


@pytest.mark.parametrize("line, cells", [
    ('a,"' + "x," * 50_000 + '",b', ["a", "x," * 50_000, "b"]),
    ('"' + '""' * 30_000 + '"', ['"' * 30_000]),
    ('"b c"  ,"x"y, z ', ["b c  ", "xy", " z "]),
    ('"open,b', ['"open', "b"]),
    ('"",', ["", ""]),
])
def test_cells_of_a_line(spark, line, cells):
    assert spark.createDataFrame([(line,)], "line string").select(csv_cells(F.col("line"))).first()[0] == cells


def test_streams_read_tables_stored_as_folders(spark, scratch):
    for name in ("landing_lines", "audit_sheet"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    cells = landing_stream.incremental_landing_ingest(spark, scratch)
    assert cells.count() == landing.ingest_landing_files(spark, scratch).count() > 0
    # a later run takes up nothing twice
    assert landing_stream.incremental_landing_ingest(spark, scratch).count() == cells.count()
    assert repeat_watch.streaming_repeat_watch(spark, scratch).count() == audit.repeated_samples(spark, scratch).count() > 0


def test_fingerprint_is_the_same_in_another_process(spark, scratch):
    path = f"{scratch}/t"
    spark.range(5).write.parquet(path)
    code = ("import sys; from pyspark.sql import SparkSession; from sheetmend.plans.cleaner import fingerprint\n"
            "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "print('FP', fingerprint(s.read.parquet(sys.argv[1]).where('id > 1').repartition(2)))")
    said = subprocess.run([sys.executable, "-c", code, path], capture_output=True, text=True, cwd=ROOT,
                          env=os.environ | {"PYTHONPATH": ROOT}, check=True).stdout
    rows = spark.read.parquet(path)
    assert said.split("FP ")[1].strip() == cleaner.fingerprint(rows.where("id > 1"))
    assert cleaner.fingerprint(rows) != cleaner.fingerprint(rows.where("id > 1"))


def test_lines_of_a_file_without_header_are_reported(spark):
    lines = spark.createDataFrame([("a", 1, "x"), ("a", 2, "1"), ("b", 2, "2")], "file_name string, line_no bigint, line string")
    assert [tuple(r) for r in uploads.ragged_lines(lines).collect()] == [("b", 2, "2", 0, 1)]


def test_merged_lines_keep_blanks(spark):
    lines = spark.createDataFrame([("a", 1, "x,y"), ("a", 2, " 1 ,2 ")], "file_name string, line_no bigint, line string")
    assert uploads.merged_csv_lines(lines, ["x", "y"]).first()[0].replace('"', "") == " 1 ,2 "


def test_columns_that_say_where_a_row_came_from_are_kept(spark):
    text = spark.createDataFrame([("2021", 1, "a")], "SOURCE string, LINE_NO bigint, REGION string")
    rule = spark.createDataFrame([(1, ["LINE_NO"], ["1"], "LINE_NO", "9")],
                                 "seq bigint, match_columns array<string>, match_values array<string>, target_column string, new_value string")
    with pytest.raises(ValueError, match="LINE_NO"):
        stages.recode_text(text, rule)
    sheet = spark.createDataFrame([(1, "a")], "line_no bigint, Source string")
    with pytest.raises(HeaderError, match="SOURCE"):
        stages.merge({"2021": sheet}, [])


def test_csv_headers_are_checked_in_every_file(spark, scratch):
    os.makedirs(f"{scratch}/c")
    for name, text in (("a", "x,y\n1,2\n"), ("b", "y,x\n3,4\n")):
        with open(f"{scratch}/c/{name}.csv", "w") as file:
            file.write(text)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_text(spark, f"{scratch}/c").collect()
    with open(f"{scratch}/d.csv", "w") as file:
        file.write("a,b,b\n1,2,3\n")
    with pytest.raises(HeaderError):
        read_csv(spark, f"{scratch}/d.csv")
