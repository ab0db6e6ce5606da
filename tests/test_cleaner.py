"""The staged cleaner: resuming gives a fresh run's result; CSV exports keep cells."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sheetmend.plans import cleaner, sheets
from sheetmend.sources.csv import read_csv, read_csv_text, write_csv, write_tsv
from sheetmend.sources.tables import header_rename_rules, read_table, yearly_sheets


def rows(df):
    def same(x):
        return "NaN" if isinstance(x, float) and x != x else x

    return Counter(tuple(same(x) for x in r) for r in df.collect())


def inputs(spark, tables):
    return (
        yearly_sheets(spark, tables),
        header_rename_rules(spark, tables),
        read_table(spark, tables, "coordinate_fixes"),
        read_table(spark, tables, "value_recodes"),
    )


def test_resume_reuses_complete_stages_and_matches_fresh(spark, scratch):
    tables = data_dir("sf0.001")
    srcs, renames, fixes, recodes = inputs(spark, tables)
    out = os.path.join(scratch, "run")
    fresh = cleaner.clean(srcs, renames, fixes, recodes, out)
    assert fresh.recomputed == list(cleaner.STAGE_TABLES)
    want = rows(fresh.tables["inspected"])
    assert want == rows(sheets.inspect_value_versions(spark, tables))

    # a stopped run left an attempt of stage 3 without its completion marker
    partial = os.path.join(out, "3_coordinates", "stopped")
    fresh.tables["fixed"].limit(5).write.parquet(os.path.join(partial, "fixed"))
    resumed = cleaner.clean(srcs, renames, fixes, recodes, out, resume=True)
    assert resumed.reused == list(cleaner.STAGE_TABLES)
    assert rows(resumed.tables["inspected"]) == want

    # changed corrections make stage 3 stale, and so every later stage
    moved = fixes.withColumn("latitude", F.col("latitude") + F.lit(1.0))
    changed = cleaner.clean(srcs, renames, moved, recodes, out, resume=True)
    assert changed.reused == ["1_merged", "2_deduplicated"]
    assert changed.recomputed == ["3_coordinates", "4_inspected"]
    again = cleaner.clean(srcs, renames, moved, recodes, os.path.join(scratch, "other"))
    assert rows(changed.tables["inspected"]) == rows(again.tables["inspected"])


def test_every_stage_exports_csv_that_reads_back(spark, scratch):
    tables = data_dir("sf0.001")
    run = cleaner.clean(*inputs(spark, tables), os.path.join(scratch, "run"))
    for stage, names in cleaner.STAGE_TABLES.items():
        for name in names:
            assert name in run.tables
    back = cleaner.csv_export_roundtrip(spark, tables)
    cleaned = run.tables["inspected"]
    blank_to_null = [F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in cleaned.dtypes]
    assert rows(back) == rows(cleaned.select(*blank_to_null))


def test_saved_stages_are_packed(spark, scratch):
    """Every stage is saved twice, so it must take little room."""
    out = os.path.join(scratch, "run")
    cleaner.clean(*inputs(spark, data_dir("sf0.001")), out)
    files = [name for _, _, names in os.walk(out) for name in names if name.startswith("part-")]
    assert not [n for n in files if n.endswith((".csv", ".snappy.parquet"))]
    assert [n for n in files if n.endswith(".csv.gz")]


def test_saved_rows_of_a_facility_stand_together(spark, scratch):
    """Equal cells next to each other take little room; later stages keep the order."""
    run = cleaner.clean(*inputs(spark, data_dir("sf0.001")), os.path.join(scratch, "run"), upto="1_merged")
    files = {}
    for r in run.tables["merged"].select(F.input_file_name().alias("file"), "HF_NAME").collect():
        files.setdefault(r["file"], []).append(r["HF_NAME"])
    for names in files.values():
        assert sum(a != b for a, b in zip(names, names[1:])) == len(set(names)) - 1


def test_csv_reader_and_writer_keep_cells(spark, scratch):
    # made-up cells with quotes, commas, edge spaces and a leading zero
    df = spark.createDataFrame(
        [("007", 'q"r, s', " x ", "2021-01-02"), ("8", "plain", "", "2022-02-03")],
        "code string, name string, pad string, day string",
    )
    path = os.path.join(scratch, "cells_csv")
    write_csv(df, path)
    text = read_csv_text(spark, path)
    assert {r["code"] for r in text.collect()} == {"007", "8"}
    assert {r["name"] for r in text.collect()} == {'q"r, s', "plain"}
    assert {r["pad"] for r in text.collect()} == {" x ", ""}
    typed = read_csv(spark, path)
    assert dict(typed.dtypes) == {"code": "bigint", "name": "string", "pad": "string", "day": "string"}
    assert {r["code"] for r in typed.collect()} == {7, 8}
    tsv = os.path.join(scratch, "cells_tsv")
    write_tsv(df, tsv)
    back = spark.read.option("sep", "\t").option("header", True).option("escape", '"').csv(tsv)
    assert back.columns == df.columns and back.count() == 2


def test_lines_of_files_are_numbered_exactly(spark, scratch):
    from sheetmend.sources.csv import read_lines
    from sheetmend.sources.landing import landing_cells

    # made-up uploaded files: one spans several splits, one has a quoted comma
    folder = os.path.join(scratch, "uploads")
    os.makedirs(folder)
    big = ["Sample ID,Region"] + [f"S{i},R{i % 7}" for i in range(20000)]
    small = ["SAMPLE_ID,HF name", 'S1,"Clinic, Annex"', "", "S2,Post"]
    for name, lines in {"a.csv": big, "b.csv": small}.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["file_name"]), {})[r["line_no"]] = r["line"]
    assert by_file["a.csv"] == {i + 1: line for i, line in enumerate(big)}
    assert by_file["b.csv"] == {i + 1: line for i, line in enumerate(small)}
    cells = landing_cells(read_lines(spark, folder)).where(F.col("file_name").endswith("b.csv")).collect()
    assert sorted((r["line_no"], r["column_name"], r["value"]) for r in cells) == [
        (2, "HF name", "Clinic, Annex"), (2, "SAMPLE_ID", "S1"), (4, "HF name", "Post"), (4, "SAMPLE_ID", "S2")
    ]


def test_text_sources_keep_order_and_union(spark, scratch):
    from sheetmend.operators.integrity import SAMPLE_SHEET_PAIRINGS, pairing_violations
    from sheetmend.operators.schema import HeaderError, union_as_text
    from sheetmend.sources.csv import read_sources

    # made-up sheets with differing column orders
    a = os.path.join(scratch, "a.csv")
    b = os.path.join(scratch, "b.csv")
    with open(a, "w") as f:
        f.write("Sample_ID,Region,Region_code\nS1,North,N\nS2,North,NO\n")
    with open(b, "w") as f:
        f.write("Region_code,Region,Sample_ID,Age\nN,North,S3,007\n")
    srcs = read_sources(spark, {"1": a, "2": b}, text=True, order_col="seen")
    merged = union_as_text(srcs, keep=["seen"])
    assert merged.columns == ["Sample_ID", "Region", "Region_code", "seen", "Age"]
    rows = {r["Sample_ID"]: r for r in merged.collect()}
    assert rows["S3"]["Age"] == "007" and rows["S1"]["Age"] == ""
    rules = {"Region": SAMPLE_SHEET_PAIRINGS["Region"]}
    got = [tuple(r) for r in pairing_violations(merged, "Sample_ID", rules, "seen").collect()]
    assert got == [("S2", "Region", "North", "NO", "N")]
    clash = {"x": spark.createDataFrame([("1",)], "Region string"), "y": spark.createDataFrame([("2",)], "REGION string")}
    with pytest.raises(HeaderError):
        union_as_text(clash)


def test_resume_after_stop_in_stage_two(spark, scratch):
    tables = data_dir("sf0.001")
    srcs, renames, fixes, recodes = inputs(spark, tables)
    out = os.path.join(scratch, "run")
    first = cleaner.clean(srcs, renames, fixes, recodes, out, upto="1_merged")
    assert first.recomputed == ["1_merged"] and set(first.tables) == {"merged"}
    # the stopped run had written part of stage 2 and no completion marker
    first.tables["merged"].limit(3).write.parquet(os.path.join(out, "2_deduplicated", "stopped", "unique"))
    resumed = cleaner.clean(srcs, renames, fixes, recodes, out, resume=True)
    assert resumed.reused == ["1_merged"]
    assert resumed.recomputed == ["2_deduplicated", "3_coordinates", "4_inspected"]
    fresh = cleaner.clean(srcs, renames, fixes, recodes, os.path.join(scratch, "fresh"))
    for name in ("unique", "duplicated", "duplicate_counts", "fixed", "inspected"):
        assert rows(resumed.tables[name]) == rows(fresh.tables[name])


def test_fingerprint_covers_every_expression(spark, scratch):
    spark.range(20).write.parquet(f"{scratch}/t")
    table = lambda: spark.read.parquet(f"{scratch}/t")

    def wide(late):
        """Forty columns, of which only column 36 is computed in another way."""
        return cleaner.fingerprint(table().select("id", *[(F.col("id") + (late if i == 36 else i)).alias(f"c{i}") for i in range(40)]))

    assert wide(1) == wide(1) != wide(2)
    raised = lambda by: cleaner.fingerprint(table().select(F.transform(F.array("id"), lambda x: x + by)))
    assert raised(1) == raised(1) != raised(2)
    # code that a plan only names, and rows in memory, are told apart by their rows
    coded = lambda by: cleaner.fingerprint(table().select(F.udf(lambda x: x + by, "long")("id").alias("x")))
    assert coded(1) == coded(1) != coded(2)
    held = lambda x: cleaner.fingerprint(table().join(spark.createDataFrame([(1, x)], "id long, x long"), "id"))
    assert held(1) == held(1) != held(2)
