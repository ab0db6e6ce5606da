"""The four cleaning stages as DataFrame transforms.

1. merge: normalise and rename headers, stack the sheets by column name;
2. deduplicate: keep rows whose sample ID occurs once, set the rest aside;
3. coordinates: round positions and apply the latest correction per facility;
4. inspect: every cell to text, first blank run to ``_``, then value recodes.

Rows are identified by ``SOURCE`` and ``LINE_NO``; no stage depends on any other
row order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.functions.text import as_text
from sheetmend.operators import coordinates as coords
from sheetmend.operators import duplicates as dups
from sheetmend.operators import schema
from sheetmend.operators import values
from sheetmend.runtime import col, materialized

SOURCE = "SOURCE"
LINE_NO = "LINE_NO"
KEYS = [SOURCE, LINE_NO]
SAMPLE = "SAMPLE_ID"
FACILITY = "HF_NAME"
LAT = "LATITUDE"
LON = "LONGITUDE"


def merge(
    sources: Mapping[str, DataFrame], renames: Sequence[tuple[str, str]], order_col: str = "line_no"
) -> DataFrame:
    """Stage 1: ``SOURCE``, ``LINE_NO`` and the union of the normalised, renamed
    columns of all sources, in first-seen order."""
    renamed = schema.rename_across(sources, renames, keep=[order_col])
    prepared = {}
    for label, df in renamed.items():
        if taken := {c for c in df.columns if c != order_col and c.upper() in KEYS}:
            raise schema.HeaderError(f"source {label!r}: {sorted(taken)} would collide with the added columns {KEYS}")
        df = df.withColumnRenamed(order_col, LINE_NO)
        prepared[label] = df.select(LINE_NO, *[col(c) for c in df.columns if c != LINE_NO])
    return schema.union_by_name(prepared, label_col=SOURCE)


@dataclass
class Deduplicated:
    unique: DataFrame
    duplicated: DataFrame
    counts: DataFrame


def deduplicate(merged: DataFrame, key: str = SAMPLE) -> Deduplicated:
    """Stage 2: rows whose key occurs once, every row of a repeated key, and the
    count per repeated key. The key counts are computed once and shared."""
    counts = materialized(dups.duplicate_counts(merged, key))
    keys = counts.select(col(key).alias("__dup_key"))
    return Deduplicated(
        unique=dups.against_keys(merged, key, keys, "left_anti"),
        duplicated=dups.against_keys(merged, key, keys, "left_semi"),
        counts=counts,
    )


@dataclass
class Reconciled:
    fixed: DataFrame
    unmatched: DataFrame


def reconcile(unique: DataFrame, fixes: DataFrame) -> Reconciled:
    """Stage 3: rounded positions with corrections applied, and the corrections
    that name no facility of the table. Facilities read as numbers are turned to text first."""
    unique = unique.withColumn(FACILITY, as_text(col(FACILITY), unique.schema[FACILITY].dataType))
    return Reconciled(
        fixed=coords.correct_coordinates(unique, FACILITY, LAT, LON, fixes),
        unmatched=coords.unmatched_fixes(unique, FACILITY, fixes),
    )


@dataclass
class Inspected:
    before_recodes: DataFrame
    inspected: DataFrame


def inspect(fixed: DataFrame, recodes: DataFrame | Sequence[values.Recode]) -> Inspected:
    """Stage 4: every data cell as text with its first blank run made ``_``, then
    the recode rules in order (positional, null-safe matching)."""
    before = text_form(fixed)
    return Inspected(before, recode_text(before, recodes))


def text_form(fixed: DataFrame) -> DataFrame:
    """Stage 4's first step: every data cell as text, first blank run made ``_``."""
    return values.text_cells(fixed, keep=KEYS)


def recode_text(text: DataFrame, recodes: DataFrame | Sequence[values.Recode]) -> DataFrame:
    """Stage 4's second step: the recode rules in order on the text table, with
    positional, null-safe matching; the key columns are never recoded."""
    if not isinstance(recodes, DataFrame):
        values.validate_rules(recodes, [c for c in text.columns if c not in KEYS])
    elif recodes.where(F.arrays_overlap("match_columns", F.lit(KEYS))).limit(1).count():
        raise ValueError(f"a recode rule names {' or '.join(KEYS)}, which say where a row came from")
    return values.recode(text, recodes, "exact")


def inventory(df: DataFrame) -> DataFrame:
    """Rows per facility and rounded position."""
    return coords.coordinate_inventory(df, FACILITY, LAT, LON)


def conflicts(df: DataFrame) -> DataFrame:
    """Facilities with more than one rounded position."""
    return coords.coordinate_conflicts(df, FACILITY, LAT, LON)


__all__ = [
    "KEYS",
    "Deduplicated",
    "Inspected",
    "Reconciled",
    "conflicts",
    "deduplicate",
    "inspect",
    "inventory",
    "merge",
    "reconcile",
]
