"""Jobs that read CSV back, complete codes or restore samples, on made-up rows worked out by hand."""

from __future__ import annotations


from compare import diff
from conftest import data_dir
from pyspark.sql import functions as F

from sheetmend.functions.text import as_text
from sheetmend.operators.duplicates import agreed_values
from sheetmend.operators.pairings import dependencies
from sheetmend.plans import landing, sheets
from sheetmend.sources.csv import read_csv, write_csv


def save(spark, folder, name, ddl, rows):
    spark.createDataFrame(rows, ddl).repartition(3).write.parquet(f"{folder}/{name}.parquet")


def test_doubles_as_text_have_no_exponent(spark):
    texts = ["0.0", "-0.5", "12.0", "12345678.9", "-10000000.0", "0.00012", "-0." + "0" * 29 + "15", "25" + "0" * 28 + ".0", "NaN"]
    df = spark.createDataFrame([(float(t),) for t in texts], "x double")
    assert [r[0] for r in df.select(as_text(F.col("x"), df.schema["x"].dataType)).collect()] == texts


def test_types_fit_all_cells(spark, scratch):
    rows = [("007", "1", "1e3", "2021-01-02", None, "9223372036854775808"), ("-8", "2.5", "NaN", "", "", "1"), ("", "", ".5", "x,\n\"y\" ", None, "")]
    write_csv(spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string").coalesce(1), f"{scratch}/t")
    typed = read_csv(spark, f"{scratch}/t", multi_line=True)
    assert [t for _, t in typed.dtypes] == ["bigint", "double", "double", "string", "string", "double"]
    assert [tuple(r)[:2] + tuple(r)[3:] for r in typed.collect()] == [
        (7, 1.0, "2021-01-02", None, 2.0**63), (-8, 2.5, None, None, 1.0), (None, None, 'x,\n"y" ', None, None)]


def test_cleaning_from_csv_files(spark, scratch):
    place = "latitude double, longitude double"
    save(spark, scratch, "sheet_2021", f"line_no bigint, Sample_ID string, HF_name string, Age string, HF_code string, {place}",
         [(1, "007", "Al pha", "5", "1", -1.00005, 30.0), (2, "08", "Beta", "", "x", float("nan"), None), (3, "7", "Beta", "1", "2", 0.0, 0.0)])
    save(spark, scratch, "sheet_2022", f"line_no bigint, Sample_ID string, Facility string, Age string, HF_code string, {place}",
         [(1, "9", "Beta", "1e-5", "007", 1e-5, 1.0)])
    save(spark, scratch, "sheet_2023", f"line_no bigint, Sample_ID string, HF_name string, {place}", [])
    save(spark, scratch, "header_renames", "seq bigint, old_name string, new_name string", [(1, "Facility", "HF name")])
    save(spark, scratch, "coordinate_fixes", f"seq bigint, facility string, {place}", [(1, "Beta", 3.0, 4.0)])
    save(spark, scratch, "value_recodes", "seq bigint, match_columns array<string>, match_values array<string>, target_column string, new_value string",
         [(1, ["AGE"], ["5.0"], "AGE", "five")])
    got = sheets.clean_csv_sheets(spark, scratch)
    assert dict(got.dtypes) == {"LINE_NO": "bigint"} | {c: "string" for c in got.columns if c != "LINE_NO"}
    # IDs 007 and 7 are one number; ages are doubles, as one sheet has them so; codes are text in one sheet, 7 in the other
    assert sorted(tuple(r) for r in got.select("SOURCE", "LINE_NO", "SAMPLE_ID", "HF_NAME", "AGE", "HF_CODE", "LATITUDE", "LONGITUDE").collect()) == [
        ("2021", 2, "8", "Beta", None, "x", "3.0000", "4.0000"), ("2022", 1, "9", "Beta", "0.00001", "7", "3.0000", "4.0000")]


def test_raw_headers_in_one_csv_text(spark, scratch):
    files = {
        "b.csv": ["﻿Region,ID", "x,1", "short", "", ",2"],
        "a.csv": ["REGION,ID,ID,say \"\"", '" a ,\r\nb",1,2,"q""\\"', '"\rc",,,', '"\n",3,4,\\'],
    }
    rows = [(name, i, line) for name, own in files.items() for i, line in enumerate(own, start=1)]
    save(spark, scratch, "landing_lines", "file_name string, line_no bigint, line string", rows[::-1])
    got = landing.merge_raw_headers_to_csv(spark, scratch).orderBy("record_no").collect()
    assert [r["record_no"] for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r["cells"] for r in got] == [
        ["REGION", "ID", 'say ""', "Region"], [" a ,\r\nb", "2", 'q"\\', ""], ["\rc", "", "", ""], ["\n", "4", "\\", ""],
        ["", "1", "", "x"], ["", "2", "", ""]]


def test_raw_headers_of_all_uploads(spark):
    tables = data_dir("sf0.001")
    cells = landing.merge_landing_sheets_text(spark, tables).orderBy("file_name", "line_no", "union_position").collect()
    want = {}
    for r in cells:
        want.setdefault((r["file_name"], r["line_no"]), []).append(r["value"])
    got = landing.merge_raw_headers_to_csv(spark, tables).orderBy("record_no").collect()
    assert got[0]["cells"] == landing.union_header(spark, tables)
    assert [r["cells"] for r in got[1:]] == list(want.values())
    assert [r["record_no"] for r in got] == list(range(1, len(want) + 2))


def test_copies_agree_or_are_disputed(spark):
    df = spark.createDataFrame(
        [("S1", "a", None, 1), ("S1", "", "x", 1), ("S2", "a", "x", 1), ("S2", "A", "x", 2), ("S2", "a", "x", 1), ("S3", None, "", None)],
        "id string, p string, q string, n int")
    assert sorted(tuple(r) for r in agreed_values(df, "id").collect()) == [
        ("S1", 2, [], "a", "x", 1), ("S2", 3, ["p", "n"], None, "x", None), ("S3", 1, [], None, None, None)]


def test_dependencies_between_columns(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("c", None), ("c", "")], "p string, q string")
    assert sorted(tuple(r) for r in dependencies(df).collect()) == [
        ("p", "q", 2, 1, 5, 1, 0.8), ("q", "p", 2, 1, 5, 1, 0.8)]
    assert [tuple(r) for r in dependencies(df.limit(0)).collect()] == [("p", "q", 0, 0, 0, 0, None), ("q", "p", 0, 0, 0, 0, None)]
