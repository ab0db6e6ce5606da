"""Jobs on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import random
from collections import Counter
from decimal import Decimal

import pytest

from sheetmend.operators import spellings
from sheetmend.plans import audit, cleaner, landing, sheets


def save(spark, folder, name, ddl, rows):
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def uploads(spark, scratch):
    files = {
        "a.csv": ["Sample_ID,Region,Region_code,hf  name", 'S1,North,N," Al, pha"', "S2,North,NO,", "S3,short"],
        "b.csv": ["sample id,REGION,Region, hf name", 'S1,South,North," Al, pha"'],
    }
    save(spark, scratch, "landing_lines", "file_name string, line_no bigint, line string",
         [(name, i, line) for name, own in files.items() for i, line in enumerate(own, start=1)])
    save(spark, scratch, "header_renames", "seq bigint, old_name string, new_name string",
         [(1, "hf  name", "HFNAME"), (2, "no such", "SEX"), (3, " hf name", "HF name")])
    return scratch


def test_uploaded_headers(spark, uploads):
    assert rows_of(landing.normalize_headers(spark, uploads)) == [
        ("a.csv", 1, "Sample_ID", "SAMPLE_ID", False), ("a.csv", 2, "Region", "REGION", False),
        ("a.csv", 3, "Region_code", "REGION_CODE", False), ("a.csv", 4, "hf  name", "HF__NAME", False),
        ("b.csv", 1, "sample id", "SAMPLE_ID", False), ("b.csv", 2, "REGION", "REGION", True),
        ("b.csv", 3, "Region", "REGION", True), ("b.csv", 4, " hf name", "_HF_NAME", False)]
    assert rows_of(landing.new_columns(spark, uploads)) == [("b.csv", "_HF_NAME", 4)]
    assert rows_of(landing.case_variant_headers(spark, uploads)) == [
        ("HF_NAME", [" hf name", "hf  name"], 2), ("REGION", ["REGION", "Region"], 2), ("SAMPLE_ID", ["Sample_ID", "sample id"], 2)]


def test_uploaded_rows(spark, uploads):
    assert rows_of(landing.audit_landing_merge(spark, uploads)) == [
        ("a.csv", 3, "S2", "Region", "North", "NO", "N"), ("b.csv", 2, "", "Region", "North", "", "N")]
    assert rows_of(landing.header_matches(spark, uploads)) == [("HF__NAME", "_HF_NAME", 1, 1, 1, 1.0, 0)]
    merged = landing.merge_uploads_to_csv(spark, uploads)
    assert merged.columns == ["file_name", "line_no", *landing.AGREED_COLUMNS]
    assert rows_of(merged.select("file_name", "line_no", "SAMPLE_ID", "REGION", "REGION_CODE", "HF_NAME", "SEX")) == [
        ("a.csv", 2, "S1", "North", "N", " Al, pha", None), ("a.csv", 3, "S2", "North", "NO", None, None),
        ("b.csv", 2, "S1", "North", None, " Al, pha", None)]


def test_cleaned_uploads(spark, scratch):
    lines = ["Sample_ID,Region,HF name,lat,lon,Age", "S1,North  East x,Alpha, -1.00005 ,3e1,5", "S2,Nroth,Beta,1d,NaN,", "S3,North,Alpha,0,0,1", "S3,,,,,", ",,Delta,,,", "S4,North,Gamma,1,2"]
    save(spark, scratch, "landing_lines", "file_name string, line_no bigint, line string", [("a.csv", i, x) for i, x in enumerate(lines, start=1)])
    save(spark, scratch, "header_renames", "seq bigint, old_name string, new_name string", [(1, "no such", "SEX")])
    save(spark, scratch, "coordinate_fixes", "seq bigint, facility string, latitude double, longitude double", [(1, "Delta", 1.0, 2.0), (2, "Omega", 1.0, 2.0)])
    save(spark, scratch, "value_recodes", "seq bigint, match_columns array<string>, match_values array<string>, target_column string, new_value string",
         [(1, ["REGION", "HF_NAME"], ["Nroth", "Beta"], "REGION", "North")])
    cleaned = landing.clean_uploaded_files(spark, scratch)
    assert cleaned.columns == ["file_name", "line_no", *landing.AGREED_COLUMNS]
    assert rows_of(cleaned.select("line_no", "SAMPLE_ID", "REGION", "HF_NAME", "LATITUDE", "LONGITUDE", "AGE")) == [
        (2, "S1", "North_East x", "Alpha", "-1.0001", "30.0000", "5"), (3, "S2", "North", "Beta", None, None, None),
        (6, None, None, "Delta", "1.0000", "2.0000", None)]


@pytest.fixture()
def yearly(spark, scratch):
    place = "latitude double, longitude double"
    save(spark, scratch, "sheet_2021", f"line_no bigint, Sample_ID string, HF_name string, {place}",
         [(1, "S1", "Alpha", -1.0, 30.0), (2, "S2", "Beta", 0.0005, 1e7)])
    save(spark, scratch, "sheet_2022", f"line_no bigint, sample_id string, Facility string, {place}",
         [(1, "S1", "Alpha", -1.0, 30.0), (2, "S3", "Alpha", -1.2, 30.0), (3, "S4", "Alpha", -1.2, 30.0)])
    save(spark, scratch, "sheet_2023", f"line_no bigint, SAMPLE_ID string, HF_name string, HF_code string, {place}",
         [(1, "S5", "Alpha", "H1", None, None), (2, "S6", "Alfa", "H1", -2.0, 31.0), (3, "S7", "Gamma", "H2", -3.0, 32.0)])
    save(spark, scratch, "header_renames", "seq bigint, old_name string, new_name string", [(1, "Facility", "HF name")])
    save(spark, scratch, "coordinate_fixes", f"seq bigint, facility string, {place}",
         [(1, "Beta", 1.0, 2.0), (2, "Beta", 3.00005, 4.0), (3, "Delta", 0.0, 0.0)])
    return scratch


def test_yearly_sheets(spark, yearly):
    assert rows_of(sheets.samples_across_years(spark, yearly)) == [("S1", ["2021", "2022"], 2)]
    assert rows_of(sheets.effective_fixes(spark, yearly)) == [("Beta", 2, Decimal("3.0001"), Decimal("4.0000"), 1, 1)]
    assert rows_of(sheets.facility_code_conflicts(spark, yearly)) == [(0, "H1", "Alfa", 1), (1, "H1", "Alpha", 1)]
    assert rows_of(sheets.draft_coordinate_fixes(spark, yearly)) == [("Alpha", Decimal("-1.2000"), Decimal("30.0000"), 2, 1)]


@pytest.fixture()
def recoded(spark, yearly):
    save(spark, yearly, "value_recodes", "seq bigint, match_columns array<string>, match_values array<string>, target_column string, new_value string",
         [(1, ["HF_NAME"], ["Alfa"], "HF_NAME", "Alpha"), (2, ["HF_NAME", "HF_CODE"], ["Alpha", "H1"], "HF_CODE", "H0"),
          (3, ["HF_NAME"], ["Gamma"], "HF_NAME", "Gamma"), (4, ["HF_CODE", "HF_NAME"], [None, "Beta"], "HF_CODE", "H9"),
          (5, ["HF_CODE"], ["H9"], "HF_CODE", None)])
    return yearly


def test_correction_log(spark, recoded):
    assert rows_of(cleaner.correction_log(spark, recoded)) == sorted([
        ("2021", 2, "coordinate_fixes", 2, "LATITUDE", "0.0005", "3.0001"), ("2021", 2, "coordinate_fixes", 2, "LONGITUDE", "10000000.0000", "4.0000"),
        ("2021", 2, "value_recodes", 4, "HF_CODE", None, "H9"), ("2021", 2, "value_recodes", 5, "HF_CODE", "H9", None),
        ("2023", 1, "value_recodes", 2, "HF_CODE", "H1", "H0"),
        ("2023", 2, "value_recodes", 1, "HF_NAME", "Alfa", "Alpha"), ("2023", 2, "value_recodes", 2, "HF_CODE", "H1", "H0")], key=str)


def one_slip(a, b):
    """Whether two strings are equal or one edit or swap of neighbours apart."""
    drops = lambda s: {s[:i] + s[i + 1 :] for i in range(len(s))}
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1
    return a == b or replaced or a in drops(b) or b in drops(a) or b in swaps


def test_usual_spellings(spark):
    rng = random.Random(4)
    names = ["", "_", "a", "B", "ab", "ba", "A b", "a\u00a0_B", "abc", "acb", "bcd", "abcd", "𝔸b", "𝔸𝔸b", "é", "aa", "aab", None]
    rows = [(rng.choice(["x", "y", None]), rng.choice(names)) for _ in range(300)]
    got = spellings.usual_spellings(spark.createDataFrame(rows, "area string, name string").repartition(3), {"name": "area", "area": None})
    counts, want = Counter(rows), []
    form = lambda s: "".join(s.lower().split()).replace("_", "")
    for (area, name), n in counts.items():
        versions = [(-m, other) for (where, other), m in counts.items()
                    if where == area and None not in (name, other) and other != name and one_slip(form(name), form(other))]
        if versions and min(versions) < (-n, name):
            want.append(("name", area, name, n, min(versions)[1], -min(versions)[0]))
    areas = Counter(area for area, _ in rows if area)
    (few, n), (many, m) = sorted(areas.items(), key=lambda x: (x[1], -ord(x[0])))
    assert rows_of(got) == sorted([*want, ("area", None, few, n, many, m)], key=str)


def test_yearly_headers_and_text(spark, yearly):
    shared = {"HF_name": 2, "latitude": 3, "longitude": 4}
    own = [("2021", "Sample_ID", 1), ("2022", "sample_id", 5), ("2022", "Facility", 6), ("2023", "SAMPLE_ID", 7), ("2023", "HF_code", 8)]
    assert rows_of(sheets.sheet_header_comparison(spark, yearly)) == sorted(
        [(year, name, False, at) for year, name, at in own]
        + [(year, name, True, at) for year in ("2021", "2022", "2023") for name, at in shared.items() if (year, name) != ("2022", "HF_name")], key=str)
    text = sheets.union_sheets_text(spark, yearly)
    assert text.count() == 8 * 8
    assert [r["value"] for r in text.where("source = '2021' and line_no = 2").orderBy("union_position").collect()] == [
        "S2", "Beta", "0.0005", "10000000.0", "", "", "", ""]


def test_hierarchy(spark, scratch):
    save(spark, scratch, "audit_sheet", "line_no bigint, Sample_ID string, Region string, District string, HFname string, latitude string, longitude string",
         [(1, "S1", "North", "Hill", "A", "1", "2"), (2, "S2", "South", "Hill", "B", "3", "4")])
    first = {r["current"]: tuple(r)[1:] for r in audit.expected_hierarchy_paths(spark, scratch).collect()}
    assert len(first) == 9 and first["Region: South"] == ("", 2, 1) and first["District: Hill"] == ("Region: North.  ", 1, 2)
    assert first["HFname: B"] == ("Region: South.  District: Hill.  ", 2, 1)
    assert rows_of(audit.hierarchy_conflict_summary(spark, scratch)) == [
        ("District: Hill", "Region: North.  ", 1, 1, 2), ("District: Hill", "Region: South.  ", 1, 2, 2)]
