"""Consistency audits over text: functional dependencies ("pairings") and
hierarchies.

"Expected" means first seen in the row order given, not most common: if the
first row holds a typo, every correct row is reported. Values compare as exact
text, with null read as the empty string. Each check turns rows into a long
form with one ``inline`` (one scan for all rules), takes the first-seen value
per key with a partial aggregation, and joins that small table back; no window
ever holds a whole key, so a hot value does not land in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.runtime import col, lookup_join, materialized

# Pairing rules of the surveillance sample sheet: name -> (determinant, dependent).
SAMPLE_SHEET_PAIRINGS = {
    "Region": ("Region", "Region_code"),
    "District": ("District", "District_code"),
    "HF_lat": ("HFname", "latitude"),
    "HF_long": ("HFname", "longitude"),
    "coordinates": ("latitude", "longitude"),
    "HF_codes": ("HF_code", "HFname"),
}

# Hierarchy of the surveillance sample sheet, coarse to fine.
SAMPLE_SHEET_LEVELS = ["Region", "District", "HFname", "latitude", "longitude"]


def text(name: str) -> Column:
    """A column as exact text with null read as the empty string."""
    return F.coalesce(col(name).cast(T.StringType()), F.lit(""))


def order_column(order_by: str | Sequence[str]) -> Column:
    """One comparable column from one or several ordering columns."""
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    if len(cols) == 1:
        return col(cols[0])
    return F.struct(*[col(c) for c in cols])


def _values_once(long: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Each combination of ``cols`` with its first row (``__order``) and its number of ``__rows``;
    where several columns give the order, once for each value of all but the last.

    Text kept as a running minimum would make every task sort all of its rows. Here text is
    only grouped on and the minimum is a number, so a task holds different combinations only.
    """
    order = long.schema["__order"].dataType
    names = order.fieldNames() if isinstance(order, T.StructType) else []
    *before, last = [F.col("__order").getField(n) for n in names] or [F.col("__order")]
    first = F.min(last)
    if names:  # a null inside a combined order comes first, a null order is no place at all
        first = F.when(F.count(last) == F.count(F.lit(1)), first)
    found = long.groupBy(*cols, *[c.alias(f"__order{i}") for i, c in enumerate(before)]).agg(
        first.alias(f"__order{len(before)}"), F.count(F.lit(1)).alias("__rows"))
    places = [F.col(f"__order{i}") for i in range(len(before) + 1)]
    place = F.struct(*[p.alias(n) for p, n in zip(places, names)]) if names else places[0]
    return found.select(*cols, place.alias("__order"), "__rows")


def _pairing_long(
    df: DataFrame, pairings: Mapping[str, tuple[str, str]], order_by, extra: Sequence[Column] = ()
) -> DataFrame:
    rules = F.array(
        *[
            F.struct(
                F.lit(name).alias("pairing_type"),
                text(a).alias("1st_value"),
                text(b).alias("obs_value"),
            )
            for name, (a, b) in pairings.items()
        ]
    )
    return df.select(order_column(order_by).alias("__order"), *extra, F.inline(rules))


def expected_pairings(
    df: DataFrame, pairings: Mapping[str, tuple[str, str]], order_by: str | Sequence[str]
) -> DataFrame:
    """Per rule and determinant value, the dependent value on the first row having
    it: ``(pairing_type, 1st_value, exp_value)``."""
    long = _values_once(_pairing_long(df, pairings, order_by), ["pairing_type", "1st_value", "obs_value"])
    return long.groupBy("pairing_type", "1st_value").agg(
        F.min_by("obs_value", "__order").alias("exp_value")
    )


def pairing_violations(
    df: DataFrame,
    id_col: str,
    pairings: Mapping[str, tuple[str, str]],
    order_by: str | Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per input row and rule whose dependent differs from the expected
    one: ``(*keep, sample, pairing_type, 1st_value, obs_value, exp_value)``.
    Rules are one-way. Only values with several dependents are looked up."""
    extra = [col(k) for k in keep] + [text(id_col).alias("sample")]
    long = _pairing_long(df, pairings, order_by, extra)
    expected = materialized(
        _values_once(long, ["pairing_type", "1st_value", "obs_value"]).groupBy("pairing_type", "1st_value").agg(
            F.min_by("obs_value", "__order").alias("exp_value"),
            (F.min("obs_value") != F.max("obs_value")).alias("__varies"),
        ).where("__varies").drop("__varies")
    )
    joined = lookup_join(long, expected, ["pairing_type", "1st_value"], "inner")
    return joined.where(F.col("obs_value") != F.col("exp_value")).select(
        *[col(k) for k in keep], "sample", "pairing_type", "1st_value", "obs_value", "exp_value"
    )


def _hierarchy_long(
    df: DataFrame,
    levels: Sequence[str],
    order_by,
    extra: Sequence[Column] = (),
    skip_top: bool = False,
) -> DataFrame:
    currents = [F.concat(F.lit(f"{lv}: "), text(lv)) for lv in levels]
    entries = []
    for k in range(len(levels)):
        if skip_top and k == 0:
            continue
        prefix = F.concat(F.lit(""), *[F.concat(currents[j], F.lit(".  ")) for j in range(k)])
        entries.append(F.struct(currents[k].alias("current"), prefix.alias("prefix")))
    return df.select(order_column(order_by).alias("__order"), *extra, F.inline(F.array(*entries)))


def expected_hierarchy_paths(
    df: DataFrame, levels: Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Per hierarchy value (``"<level>: <value>"``), the ancestor path on the first
    row having it, where that row is (``first_order``) and how many rows have it."""
    long = _values_once(_hierarchy_long(df, levels, order_by), ["current", "prefix"])
    return long.groupBy("current").agg(
        F.min_by("prefix", "__order").alias("exp_prefix"),
        F.min("__order").alias("first_order"),
        F.sum("__rows").alias("rows"),
    )


def hierarchy_violations(
    df: DataFrame,
    id_col: str,
    levels: Sequence[str],
    order_by: str | Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """One row per input row and level whose ancestor path differs from the first
    path seen for the same value: ``(*keep, sample, current, prefix, exp_prefix)``.

    ``prefix`` joins each ancestor as ``"<level>: <value>.  "``; the top level has
    an empty prefix and never fails. A wrong ancestor also flags each lower level.
    """
    extra = [col(k) for k in keep] + [text(id_col).alias("sample")]
    long = _hierarchy_long(df, levels, order_by, extra, skip_top=True)
    expected = materialized(
        _values_once(long, ["current", "prefix"]).groupBy("current").agg(
            F.min_by("prefix", "__order").alias("exp_prefix"),
            (F.min("prefix") != F.max("prefix")).alias("__varies"),
        ).where("__varies").drop("__varies")
    )
    joined = lookup_join(long, expected, ["current"], "inner")
    return joined.where(F.col("prefix") != F.col("exp_prefix")).select(
        *[col(k) for k in keep], "sample", "current", "prefix", "exp_prefix"
    )


def hierarchy_path_counts(
    df: DataFrame, levels: Sequence[str], order_by: str | Sequence[str]
) -> DataFrame:
    """Rows per hierarchy value and ancestor path, with the first row of each path
    and the number of distinct paths of the value: ``(current, prefix, rows,
    first_order, paths)``. The path count is a second small aggregation joined
    back, not a window over a value that may hold many rows."""
    long = _hierarchy_long(df, levels, order_by)
    per_path = long.groupBy("current", "prefix").agg(
        F.count(F.lit(1)).alias("rows"), F.min("__order").alias("first_order")
    )
    per_path = materialized(per_path)
    paths = per_path.groupBy("current").agg(F.count(F.lit(1)).alias("paths"))
    return lookup_join(per_path, paths, ["current"], "inner")
