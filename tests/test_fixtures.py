"""Small hand-checked cases for each operator (all rows are made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetmend.operators import coordinates as coords
from sheetmend.operators import duplicates as dups
from sheetmend.operators import integrity, pairings, schema, values
from sheetmend.plans import stages

SHEET_2021 = (
    "`Sample ID` string, Region string, District string, `HF name` string, latitude double, longitude double",
    [
        ("S01", "North", "Hill", "Alpha Clinic", -1.33331, 31.81221),
        ("S02", "North", "Hill", "Alpha Clinic", -1.33334, 31.81224),
        ("S03", "North", "Lake", "Beta Health Post", -2.5, 32.9),
    ],
)
SHEET_2022 = (
    "`sample id` string, Facility string, Region string, District string, latitude double, longitude double, Age bigint",
    [
        ("S03", "Beta Health Post", "North", "Lake", -2.5, 32.9, 7),
        ("S04", "Alpha Clinic", "North", "Hill", -1.4, 31.8122, 30),
        ("S05", "Beta Health Post", "Nroth", "Lake", -2.5, 32.9, None),
    ],
)
SHEET_2023 = (
    "SAMPLE_ID string, Region string, District string, `HF name` string, latitude double, longitude double, Age bigint, Sex string",
    [
        ("S06", "North", "Lake", "Beta Health Post", -2.5, 32.9, 12, "F"),
        ("S07", "South", "Bay", "Gamma", None, None, 40, "M"),
        (None, "South", "Bay", "Gamma", -9.0, 35.0, 5, "F"),
        (None, "South", "Bay", "Gamma", -9.0, 35.0, 6, "M"),
    ],
)


def sheets(spark):
    out = {}
    for label, (ddl, rows) in zip(["2021", "2022", "2023"], [SHEET_2021, SHEET_2022, SHEET_2023]):
        df = spark.createDataFrame(rows, ddl)
        out[label] = df.withColumn("line_no", F.monotonically_increasing_id() + 2)
    return out


def test_headers_of_three_sheets(spark):
    frames = {k: schema.normalize_headers(v.drop("line_no")) for k, v in sheets(spark).items()}
    cat = schema.frame_catalog(spark, frames)
    new = {(r["source"], r["column_name"]) for r in schema.new_columns(cat).collect()}
    assert new == {("2022", "FACILITY"), ("2022", "AGE"), ("2023", "SEX")}
    excl = {(r["source"], r["column_name"]) for r in schema.exclusive_columns(cat).collect()}
    assert excl == {("2022", "FACILITY"), ("2023", "SEX")}
    shared = schema.shared_columns(cat).groupBy("source").count().collect()
    assert {r["source"]: r["count"] for r in shared} == {"2021": 6, "2022": 6, "2023": 7}
    assert schema.all_columns(cat).count() == 9


def test_cleaner_stages(spark):
    merged = stages.merge(sheets(spark), [("Facility", "HF name")])
    assert merged.columns == [
        "SOURCE", "LINE_NO", "SAMPLE_ID", "REGION", "DISTRICT", "HF_NAME",
        "LATITUDE", "LONGITUDE", "AGE", "SEX",
    ]
    assert merged.count() == 10
    d = stages.deduplicate(merged)
    assert sorted(r["SAMPLE_ID"] for r in d.unique.collect()) == ["S01", "S02", "S04", "S05", "S06", "S07"]
    assert d.duplicated.count() == 4
    assert {(r["SAMPLE_ID"], r["len"]) for r in d.counts.collect()} == {(None, 2), ("S03", 2)}

    inv = {tuple(r) for r in stages.inventory(d.unique).collect()}
    assert inv == {
        ("Alpha Clinic", Decimal("-1.3333"), Decimal("31.8122"), 2),
        ("Alpha Clinic", Decimal("-1.4000"), Decimal("31.8122"), 1),
        ("Beta Health Post", Decimal("-2.5000"), Decimal("32.9000"), 2),
        ("Gamma", None, None, 1),
    }
    assert {r["LATITUDE"] for r in stages.conflicts(d.unique).collect()} == {
        Decimal("-1.3333"), Decimal("-1.4000")
    }
    fixes = spark.createDataFrame(
        [(1, "Alpha Clinic", 0.0, 0.0), (2, "Alpha Clinic", -1.3333, 31.8122), (3, "Delta", 0.0, 0.0)],
        "seq bigint, facility string, latitude double, longitude double",
    )
    r = stages.reconcile(d.unique, fixes)
    assert stages.conflicts(r.fixed).count() == 0
    assert [x["facility"] for x in r.unmatched.collect()] == ["Delta"]
    moved = r.fixed.where(F.col("HF_NAME") == "Alpha Clinic").select("LATITUDE").distinct().collect()
    assert [x[0] for x in moved] == [Decimal("-1.3333")]

    text = values.text_cells(r.fixed, keep=stages.KEYS)
    names = {x[0] for x in text.select("HF_NAME").collect()}
    assert names == {"Alpha_Clinic", "Beta_Health Post", "Gamma"}
    profile = values.value_profile(text, ["DISTRICT", "REGION"])
    assert [tuple(x) for x in profile.orderBy("index").collect()] == [
        (0, "Bay", "South", 1), (1, "Hill", "North", 3), (2, "Lake", "North", 1), (3, "Lake", "Nroth", 1)
    ]
    conflicts = values.value_conflicts(profile, "DISTRICT")
    assert sorted(x["index"] for x in conflicts.collect()) == [2, 3]
    edited = values.recode_by_index(text, ["DISTRICT", "REGION"], [(3, "REGION", "North")])
    changed = edited.exceptAll(text).collect()
    assert [x["SAMPLE_ID"] for x in changed] == ["S05"]
    assert values.value_conflicts(values.value_profile(edited, ["DISTRICT", "REGION"]), "DISTRICT").count() == 0


def test_unknown_profile_index_is_refused(spark):
    df = spark.createDataFrame([("a", "b")], "DISTRICT string, REGION string")
    with pytest.raises(values.RuleError):
        values.recode_by_index(df, ["DISTRICT", "REGION"], [(0, "REGION", "x"), (5, "REGION", "y")])


AUDIT_ROWS = [
    ("S1", "North", "N", "Hill", "HI", "Alpha", "A1", "-1.5", "31.5"),
    ("S2", "North", "NO", "Hill", "HI", "Alpha", "A1", "-1.5", "31.5"),
    ("S3", "North", "NO", "Hill", "HI", "Alpha", "A1", "-1.50", "31.5"),
    ("S4", "South", "S", "Hill", "HI", "Beta", "B1", "-2.5", "32.5"),
    ("S1", "North", "N", "Hill", "HI", "Alfa", "A1", "-1.5", "31.5"),
    ("S1", "North", "N", "Hill", "", "Alpha", "A1", "-1.5", "31.5"),
]
AUDIT_DDL = (
    "Sample_ID string, Region string, Region_code string, District string, District_code string, "
    "HFname string, HF_code string, latitude string, longitude string, line_no bigint"
)


def audit_frame(spark, partitions=1):
    rows = [r + (i,) for i, r in enumerate(AUDIT_ROWS, start=1)]
    return spark.createDataFrame(rows, AUDIT_DDL).repartition(partitions)


@pytest.mark.parametrize("partitions", [1, 4])
def test_integrity_audit(spark, partitions):
    df = audit_frame(spark, partitions)
    rep = [r["line_no"] for r in dups.repeated_rows(df, "Sample_ID", "line_no").collect()]
    assert sorted(rep) == [5, 6]
    assert integrity.expected_pairings(df, integrity.SAMPLE_SHEET_PAIRINGS, "line_no").count() == 14
    got = {
        tuple(r)
        for r in integrity.pairing_violations(
            df, "Sample_ID", integrity.SAMPLE_SHEET_PAIRINGS, "line_no"
        ).collect()
    }
    assert got == {
        ("S2", "Region", "North", "NO", "N"),
        ("S3", "Region", "North", "NO", "N"),
        ("S3", "HF_lat", "Alpha", "-1.50", "-1.5"),
        ("S1", "HF_codes", "A1", "Alfa", "Alpha"),
        ("S1", "District", "Hill", "", "HI"),
    }
    hier = {
        tuple(r)
        for r in integrity.hierarchy_violations(
            df, "Sample_ID", integrity.SAMPLE_SHEET_LEVELS, "line_no"
        ).collect()
    }
    assert hier == {
        ("S3", "longitude: 31.5", "Region: North.  District: Hill.  HFname: Alpha.  latitude: -1.50.  ",
         "Region: North.  District: Hill.  HFname: Alpha.  latitude: -1.5.  "),
        ("S4", "District: Hill", "Region: South.  ", "Region: North.  "),
        ("S1", "latitude: -1.5", "Region: North.  District: Hill.  HFname: Alfa.  ",
         "Region: North.  District: Hill.  HFname: Alpha.  "),
        ("S1", "longitude: 31.5", "Region: North.  District: Hill.  HFname: Alfa.  latitude: -1.5.  ",
         "Region: North.  District: Hill.  HFname: Alpha.  latitude: -1.5.  "),
    }


def test_rare_pairing_boundaries(spark):
    rows = []
    plan = {
        "k1": [9, 1], "k2": [4, 1], "k3": [200, 29], "k4": [200, 30],
        "k5": [1] * 9, "k6": [1] * 10, "k7": [5],
    }
    for a, counts in plan.items():
        for j, n in enumerate(counts):
            rows.extend([(a, f"{a}_v{j}")] * n)
    df = spark.createDataFrame(rows, "a string, b string")
    got = pairings.rare_pairings(df, ["a", "b"]).collect()
    assert len(got) == 11
    assert {r["first_value"] for r in got} == {"k1", "k3", "k5"}
    counts = pairings.cooccurrence(df, ["a", "b"]).agg(F.sum("count")).first()[0]
    assert counts == len(rows) * 2


def test_recode_matching_modes(spark):
    df = spark.createDataFrame(
        [(1, "x", "y"), (2, "y", "x"), (3, "x", "x"), (4, "x", "z"), (5, None, "y")],
        "id int, A string, B string",
    )

    def edited(rules, match):
        out = values.recode(df, rules, match)
        return sorted(r["id"] for r in out.exceptAll(df).collect())

    xy = [values.Recode(("A", "B"), ("x", "y"), "B", "q")]
    ny = [values.Recode(("A", "B"), (None, "y"), "B", "q")]
    assert edited(xy, "exact") == [1]
    assert edited(xy, "membership") == [1, 2, 3]
    assert edited(ny, "exact") == [5]
    assert edited(ny, "membership") == []
    chain = [
        values.Recode(("A", "B"), ("x", "y"), "B", "z"),
        values.Recode(("A", "B"), ("x", "z"), "B", "w"),
    ]
    out = {r["id"]: (r["A"], r["B"]) for r in values.recode(df, chain).collect()}
    assert out[1] == ("x", "w") and out[4] == ("x", "w") and out[2] == ("y", "x")


def test_recode_rejects_unknown_columns(spark):
    df = spark.createDataFrame([("x",)], "A string")
    with pytest.raises(values.RuleError):
        values.recode(df, [values.Recode(("A", "C"), ("x", "y"), "A", "q")])
    with pytest.raises(values.RuleError):
        values.recode(df, [values.Recode(("A",), ("x",), "B", "q")])


def test_header_edge_cases(spark):
    df = spark.createDataFrame([(1,)], "` hf  name` int")
    assert schema.normalize_headers(df).columns == ["_HF__NAME"]
    clash = spark.createDataFrame([(1, 2)], "`a b` int, A_B int")
    with pytest.raises(schema.HeaderError):
        schema.normalize_headers(clash)
    cat = spark.createDataFrame([("f", 1, 1, "a"), ("f", 1, 2, "b"), ("f", 1, 3, "b")], schema.CATALOG_SCHEMA)
    assert [tuple(r) for r in schema.duplicate_headers(cat).collect()] == [("f", "b", 2)]


def test_rename_rules_are_checked(spark):
    cols = {"2021": ["A", "B"], "2022": ["C"]}
    assert schema.plan_renames(cols, [("c", "d"), ("D", "a b")]) == {"2021": ["A", "B"], "2022": ["A_B"]}
    with pytest.raises(schema.HeaderError):
        schema.plan_renames(cols, [("missing", "x")])
    with pytest.raises(schema.HeaderError):
        schema.plan_renames(cols, [("A", "B")])


def test_union_by_name_aligns_and_reconciles(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(20, 10)], "y int, x int")
    assert {tuple(r) for r in schema.union_by_name({"a": a, "b": b}).collect()} == {(1, 2), (10, 20)}
    c = spark.createDataFrame([(1,)], "a bigint")
    d = spark.createDataFrame([("x",)], "a string")
    u = schema.union_by_name({"c": c, "d": d})
    assert dict(u.dtypes)["a"] == "string"
    assert sorted(r["a"] for r in u.collect()) == ["1", "x"]
    e = spark.createDataFrame([(1.5,)], "a double")
    assert dict(schema.union_by_name({"c": c, "e": e}).dtypes)["a"] == "double"


def test_rounding_and_whitespace(spark):
    df = spark.createDataFrame([(0.03125,), (-0.00004,), (float("nan"),), (0.00015,), (None,)], "v double")
    got = [r[0] for r in coords.fix_precision(df, ["v"]).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.0000"), None, Decimal("0.0002"), None]
    # made-up cells with doubled, leading and no-break spaces
    t = spark.createDataFrame([("a  b c",), (" a b",), ("",), (None,), ("a b c",)], "v string")
    first = [r[0] for r in values.text_cells(t).collect()]
    assert first == ["a_b c", "_a b", "", None, "a_b c"]
    every = [r[0] for r in values.text_cells(t, all_runs=True).collect()]
    assert every == ["a_b_c", "_a_b", "", None, "a_b_c"]
