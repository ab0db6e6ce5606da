"""The physical plans keep the properties that matter on large inputs."""

from __future__ import annotations

import pytest
from conftest import data_dir

from sheetmend.operators import duplicates, integrity
from sheetmend.plans import audit, sheets
from sheetmend.sources import landing


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scans_only_needed_columns_and_broadcasts_lookups(spark):
    plan = plan_of(sheets.coordinate_conflicts(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    for line in plan.splitlines():
        if "FileScan parquet" in line and "sheet_20" in line:
            columns = line.split("FileScan parquet [", 1)[1].split("]", 1)[0].split(",")
            assert len(columns) <= 4, line


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, d: audit.pairing_report(audit.audit_sheet(spark, d)),
        lambda spark, d: audit.hierarchy_report(audit.audit_sheet(spark, d)),
        lambda spark, d: duplicates.repeated_rows(audit.audit_sheet(spark, d), "Sample_ID", "line_no"),
        lambda spark, d: landing.landing_cells(spark.read.parquet(f"{d}/landing_lines.parquet")),
    ],
)
def test_first_seen_lookups_never_window_the_large_side(spark, build):
    plan = plan_of(build(spark, data_dir("sf0.001")))
    assert "Window" not in plan
    assert "BroadcastHashJoin" in plan


def test_sample_sheet_rules_are_one_scan(spark):
    df = audit.audit_sheet(spark, data_dir("sf0.001"))
    plan = plan_of(integrity.expected_pairings(df, integrity.SAMPLE_SHEET_PAIRINGS, "line_no"))
    assert plan.count("FileScan parquet") == 1


def test_lookups_over_the_limit_give_the_same_rows(spark):
    tables = data_dir("sf0.001")
    broadcast = sorted(map(tuple, sheets.coordinate_conflicts(spark, tables).collect()), key=str)
    spark.conf.set("spark.sheetmend.maxBroadcastBytes", "-1")
    try:
        shuffled = sorted(map(tuple, sheets.coordinate_conflicts(spark, tables).collect()), key=str)
    finally:
        spark.conf.unset("spark.sheetmend.maxBroadcastBytes")
    assert broadcast == shuffled


def test_many_repeated_keys_do_not_move_the_whole_table(spark):
    """Too many keys to broadcast: wide rows are not sorted, and null is a key like any other."""
    df = spark.range(4000).selectExpr("if(id % 100 = 0, null, cast(id % 3000 as string)) as k", "id as v")
    want = {how: sorted(r.v for r in getattr(duplicates, how)(df, "k").collect()) for how in ("unique_rows", "duplicated_rows")}
    assert len(want["unique_rows"]) == 1980 and len(want["duplicated_rows"]) == 2020
    spark.conf.set("spark.sheetmend.maxBroadcastBytes", "1000")
    try:
        for how, ids in want.items():
            found = getattr(duplicates, how)(df, "k")
            assert "SortMergeJoin" not in plan_of(found) and "__listed" in found._jdf.queryExecution().analyzed().toString()
            assert sorted(r.v for r in found.collect()) == ids
    finally:
        spark.conf.unset("spark.sheetmend.maxBroadcastBytes")


@pytest.mark.parametrize("order", ["n", ["s", "n"]])
def test_first_seen_values_are_found_without_sorting_every_row(spark, order):
    df = spark.createDataFrame(
        [("x", 3, "a", "1"), ("x", 2, "a", "2"), ("w", 9, "a", "3"), ("w", 8, "b", "4"), ("x", 1, "b", "5")], "s string, n long, p string, q string")
    found = integrity.expected_pairings(df, {"r": ("p", "q")}, order)
    assert {r["1st_value"]: r["exp_value"] for r in found.collect()} == ({"a": "2", "b": "5"} if order == "n" else {"a": "3", "b": "4"})
    paths = integrity.expected_hierarchy_paths(df, ["q", "p"], order)
    assert {r["current"]: (r["exp_prefix"], r["rows"]) for r in paths.collect() if r["current"][0] == "p"} == (
        {"p: a": ("q: 2.  ", 3), "p: b": ("q: 5.  ", 2)} if order == "n" else {"p: a": ("q: 3.  ", 3), "p: b": ("q: 4.  ", 2)})
    for table in (found, paths):  # the first step over the rows is the last named in the plan
        steps = [line for line in plan_of(table).splitlines() if "Aggregate" in line]
        assert "HashAggregate" in steps[-1] and "ObjectHash" not in steps[-1]
