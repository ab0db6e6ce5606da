"""Recodes and profile indices checked against plain-Python versions."""

from __future__ import annotations

import random

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from sheetmend.operators import values
from sheetmend.operators.indexing import with_global_index
from sheetmend.plans import sheets


def python_recode(rows, rules, match):
    out = []
    for row in rows:
        row = dict(row)
        for r in rules:
            if match == "exact":
                hit = all(row[c] == v for c, v in zip(r.columns, r.values))
            else:
                hit = all(row[c] is not None and row[c] in r.values for c in r.columns)
            if hit:
                row[r.target] = r.new_value
        out.append(row)
    return out


@pytest.mark.parametrize("match", ["exact", "membership"])
def test_recode_on_2023_sheet_matches_python(spark, match):
    tables = data_dir("sf0.001")
    text = sheets._sheet_2023_text(spark, tables)
    rules = list(values.rules_from_table(spark.read.parquet(f"{tables}/value_recodes.parquet")))
    cols = ["LINE_NO", "REGION", "DISTRICT", "HF_NAME", "SEX"]
    before = [r.asDict() for r in text.select(*cols).collect()]
    want = {r["LINE_NO"]: tuple(r[c] for c in cols) for r in python_recode(before, rules, match)}
    job = sheets.recode_exact if match == "exact" else sheets.recode_membership
    got = {r["LINE_NO"]: tuple(r) for r in job(spark, tables).collect()}
    assert got == want


def test_random_rule_chains_match_python(spark):
    rng = random.Random(11)
    pool = ["a", "b", "c", None]
    rows = [{"id": i, "A": rng.choice(pool), "B": rng.choice(pool)} for i in range(300)]
    df = spark.createDataFrame(rows, "id int, A string, B string").repartition(5)
    for _ in range(5):
        rules = []
        for _ in range(rng.randint(1, 8)):
            cols = rng.choice([("A",), ("B",), ("A", "B"), ("B", "A")])
            vals = tuple(rng.choice(pool) for _ in cols)
            rules.append(values.Recode(cols, vals, rng.choice(cols), rng.choice(["a", "b", "c", "z"])))
        for match in ("exact", "membership"):
            want = {r["id"]: (r["A"], r["B"]) for r in python_recode(rows, rules, match)}
            got = {r["id"]: (r["A"], r["B"]) for r in values.recode(df, rules, match).collect()}
            assert got == want


def test_global_index_matches_sorted_order(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["x", "y", None, "é", "Z"]), rng.randint(0, 50), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    indexed = with_global_index(df, [F.col("k").asc_nulls_first(), F.col("v"), F.col("id")], "ix", start=1)
    got = [(r["ix"], r["id"]) for r in indexed.collect()]
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode("utf-8"), r[1], r[2]))
    assert sorted(got) == [(i + 1, r[2]) for i, r in enumerate(order)]


RULES = "seq bigint, match_columns array<string>, match_values array<string>, target_column string, new_value string"


@pytest.mark.parametrize("match", ["exact", "membership"])
def test_rule_table_applied_in_parts_matches_python(spark, match):
    rng = random.Random(23)
    pool = ["a", "b", "c", None]
    rows = [{"id": i, "A": rng.choice(pool), "B": rng.choice(pool)} for i in range(200)]
    df = spark.createDataFrame(rows, "id int, A string, B string")
    rules = []
    for _ in range(12):
        cols = rng.choice([("A",), ("B",), ("A", "B"), ("B", "A")])
        vals = tuple(rng.choice(pool) for _ in cols)
        rules.append(values.Recode(cols, vals, rng.choice(cols), rng.choice(["a", "b", "c", "z"])))
    table = spark.createDataFrame([(i, r.columns, r.values, r.target, r.new_value) for i, r in enumerate(rules)], RULES)
    want = {r["id"]: (r["A"], r["B"]) for r in python_recode(rows, rules, match)}
    # the table's rows arrive in another order than their numbers
    got = values.recode(df, table.orderBy(F.desc("seq")), match, at_once=5)
    assert {r["id"]: (r["A"], r["B"]) for r in got.collect()} == want


def test_rule_table_is_validated(spark):
    df = spark.createDataFrame([("x", "y")], "A string, B string")
    for bad in ((["A", "C"], ["x", "y"], "A"), (["A"], ["x", "y"], "A"), (["A"], ["x"], "B")):
        with pytest.raises(values.RuleError):
            values.recode(df, spark.createDataFrame([(1, ["A"], ["x"], "A", "q"), (2, *bad, "q")], RULES), at_once=1)
