"""Uploaded-line jobs checked against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import re
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sheetmend.functions.text import csv_cells
from sheetmend.plans import landing as jobs
from sheetmend.sources import landing

BOM = "﻿"


def split(line: str) -> list[str]:
    return next(csv.reader([line])) if line else []


def python_files(spark, tables):
    rows = spark.read.parquet(f"{tables}/landing_lines.parquet").collect()
    files: dict[str, dict[int, str]] = {}
    for r in rows:
        files.setdefault(r["file_name"], {})[r["line_no"]] = r["line"]
    return files


def python_cells(files):
    cells, ragged = Counter(), Counter()
    for name, lines in files.items():
        header = split(lines[1].removeprefix(BOM))
        for no, line in lines.items():
            if no == 1 or line == "":
                continue
            values = split(line)
            if len(values) != len(header):
                ragged[(name, no, line, len(header), len(values))] += 1
                continue
            for pos, (col, val) in enumerate(zip(header, values), start=1):
                cells[(name, no, pos, col, val)] += 1
    return cells, ragged


def test_csv_cells_edge_cases(spark):
    # made-up lines: quoted commas, doubled quotes, empty cells, trailing spaces
    lines = ['a,,b', '"x, y",z', 'U1,"Bo ""Mama"" Clinic",HF', 'a,', 'x,y  ', '""', ',']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [list(r[0]) for r in df.select(csv_cells(F.col("line"))).collect()]
    assert got == [split(x) for x in lines]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ingest_and_quarantine_match_python(spark, folder):
    tables = data_dir(folder)
    cells, ragged = python_cells(python_files(spark, tables))
    got = Counter(tuple(r) for r in jobs.ingest_landing_files(spark, tables).collect())
    assert got == cells
    got_ragged = Counter(tuple(r) for r in jobs.landing_ragged_lines(spark, tables).collect())
    assert got_ragged == ragged


def test_text_merge_matches_python(spark):
    tables = data_dir("sf0.001")
    files = python_files(spark, tables)
    union: list[str] = []
    for name in sorted(files):
        for c in split(files[name][1].removeprefix(BOM)):
            if c not in union:
                union.append(c)
    assert jobs.union_header(spark, tables) == union
    want = Counter()
    for name, lines in files.items():
        header = split(lines[1].removeprefix(BOM))
        for no, line in lines.items():
            values = split(line)
            if no == 1 or line == "" or len(values) != len(header):
                continue
            last = {c: v for c, v in zip(header, values)}
            for i, c in enumerate(union, start=1):
                want[(name, no, i, c, last.get(c, ""))] += 1
    got = Counter(tuple(r) for r in jobs.merge_landing_sheets_text(spark, tables).collect())
    assert got == want


def test_repeated_samples_match_python(spark):
    tables = data_dir("sf0.001")
    files = python_files(spark, tables)
    seen, want = {}, set()
    for name in sorted(files):
        header = split(files[name][1].removeprefix(BOM))
        norm = [h.strip(" ").replace(" ", "_").upper() for h in header]
        if "SAMPLE_ID" not in norm:
            continue
        pos = norm.index("SAMPLE_ID")
        for no in sorted(files[name]):
            line = files[name][no]
            values = split(line)
            if no == 1 or line == "" or len(values) != len(header):
                continue
            sample = values[pos]
            if sample in seen:
                want.add((name, no, sample) + seen[sample])
            else:
                seen[sample] = (name, no)
    got = {tuple(r) for r in jobs.landing_repeated_samples(spark, tables).collect()}
    assert got == want


def test_typed_read_matches_python(spark):
    tables = data_dir("sf0.001")
    cells, _ = python_cells(python_files(spark, tables))
    columns: dict[tuple, list[str]] = {}
    for (name, _no, pos, _col, val) in cells:
        columns.setdefault((name, pos), []).append(val)

    def kind(vals):
        filled = [v for v in vals if v != ""]
        if not filled:
            return "string"
        if all(re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in filled):
            return "bigint"
        number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if all(v == "NaN" or re.fullmatch(number, v) for v in filled):
            return "double"
        return "string"

    want = {k: kind(v) for k, v in columns.items()}
    got = jobs.read_csv_typed(spark, tables)
    types = {(r["file_name"], r["position"]): r["inferred_type"] for r in got.select("file_name", "position", "inferred_type").distinct().collect()}
    assert types == want
    values = {(name, no, pos): val for (name, no, pos, _col, val) in cells}
    for r in got.collect():
        val = values[(r["file_name"], r["line_no"], r["position"])]
        typed = (r["long_value"], r["double_value"], r["string_value"])
        if val == "":
            assert typed == (None, None, None)
        elif r["inferred_type"] == "bigint":
            assert typed == (int(val), None, None)
        elif r["inferred_type"] == "double":
            assert typed[0] is None and typed[2] is None
            assert typed[1] == float(val) or (val == "NaN" and typed[1] != typed[1])
        else:
            assert typed == (None, None, val)


def test_header_reports(spark):
    tables = data_dir("sf0.001")
    files = python_files(spark, tables)
    names = sorted(files)
    headers = {n: split(files[n][1].removeprefix(BOM)) for n in names}
    cat = {(r["source"], r["position"]): r["column_name"] for r in jobs.column_catalog(spark, tables).collect()}
    assert cat == {(n, p): c for n in names for p, c in enumerate(headers[n], start=1)}
    excl = {(r["source"], r["column_name"]) for r in jobs.exclusive_columns(spark, tables).collect()}
    shared = {(r["source"], r["column_name"]) for r in jobs.shared_columns(spark, tables).collect()}
    for n in names:
        others = set().union(*[set(headers[m]) for m in names if m != n])
        assert {c for s, c in excl if s == n} == set(headers[n]) - others
        assert {c for s, c in shared if s == n} == set(headers[n]) & others
    layouts = jobs.header_layouts(spark, tables).collect()
    assert sum(r["files"] for r in layouts) == len(names)
    assert landing.LINE_SCHEMA.startswith("file_name")


def test_file_profile_matches_python(spark):
    tables = data_dir("sf0.001")
    files = python_files(spark, tables)
    want = set()
    for name, lines in files.items():
        header_line = lines[1].removeprefix(BOM)
        header = split(header_line)
        data = [line for no, line in lines.items() if no > 1]
        blank = sum(1 for line in data if line == "")
        good = sum(1 for line in data if line != "" and len(split(line)) == len(header))
        bad = len(data) - blank - good
        want.add((name, header_line, len(header), len(data), good, bad, blank))
    got = {tuple(r) for r in jobs.landing_file_profile(spark, tables).collect()}
    assert got == want


def test_typed_merge_matches_python(spark):
    tables = data_dir("sf0.001")
    files = python_files(spark, tables)

    def kind(vals):
        filled = [v for v in vals if v != ""]
        if filled and all(re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in filled):
            return 0
        number = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
        if filled and all(v == "NaN" or re.fullmatch(number, v) for v in filled):
            return 1
        return 2

    norm = lambda h: h.replace(" ", "_").upper()
    good, rank, order = {}, {}, []
    for name in sorted(files):
        header = split(files[name][1].removeprefix(BOM))
        rows = {no: split(line) for no, line in files[name].items() if no > 1 and line != ""}
        rows = {no: v for no, v in rows.items() if len(v) == len(header)}
        good[name] = (header, rows)
        for pos, h in enumerate(header):
            if norm(h) not in order:
                order.append(norm(h))
            if filled := [v[pos] for v in rows.values() if v[pos] != ""]:
                rank[norm(h)] = max(rank.get(norm(h), 0), kind(filled))
            else:  # a file that leaves the column blank has no say
                rank.setdefault(norm(h), -1)
    got = jobs.merge_landing_sheets_typed(spark, tables)
    assert got.columns == ["file_name", "line_no", *order]
    want = set()
    for name, (header, rows) in good.items():
        last = {norm(h): i for i, h in enumerate(header)}
        for no, vals in rows.items():
            out = []
            for n in order:
                v = vals[last[n]] if n in last else ""
                if v == "":
                    out.append(None)
                elif rank[n] == 0:  # only filled cells get here
                    out.append(int(v))
                elif rank[n] == 1:
                    out.append("NaN" if v == "NaN" else float(v))
                else:
                    out.append(v)
            want.add((name, no, *out))
    nan_free = lambda r: tuple("NaN" if isinstance(x, float) and x != x else x for x in r)
    assert {nan_free(r) for r in got.collect()} == want
