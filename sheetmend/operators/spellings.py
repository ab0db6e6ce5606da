"""Find different spellings of one name.

Two values are versions of each other if, without case, white space and underscores,
they are equal or one slip apart: a character inserted, dropped or replaced, or two
neighbours swapped. Each value lists the strings that such a slip leads through, and
values meet where these are equal. Only the most usual value is kept at each meeting
point, so no pairs are formed however many values meet there.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.runtime import col, materialized

# All characters in lower case but white space and underscores.
_FORM = r"regexp_replace(lower(value), '(?U)[\\s_]+', '')"

_PLACES = "slice(sequence(0, {0}), 2, {0})"
_WITHOUT = "concat(substring(form, 1, i - 1), substring(form, i + 1))"
_SWAPPED = "concat(substring(form, 1, i - 1), substring(form, i + 1, 1), substring(form, i, 1), substring(form, i + 2))"

# Where a form meets others. Forms that differ in character i alone meet at i, without it.
# At 0, a form as it is (whole) meets those that a dropped or swapped character turns into it.
_MEETINGS = f"""concat(
    array(named_struct('at', 0, 'text', form, 'whole', true)),
    transform({_PLACES.format('length(form)')}, i -> named_struct('at', i, 'text', {_WITHOUT}, 'whole', false)),
    transform({_PLACES.format('length(form)')}, i -> named_struct('at', 0, 'text', {_WITHOUT}, 'whole', false)),
    transform({_PLACES.format('greatest(length(form) - 1, 0)')}, i -> named_struct('at', 0, 'text', {_SWAPPED}, 'whole', false)))"""


def usual_spellings(df: DataFrame, columns: Mapping[str, str | None]) -> DataFrame:
    """For each value that has a more usual version: ``column_name, parent_value, value,
    rows, suggested_value, suggested_rows``.

    ``columns`` names the columns to examine, each with the column within whose values
    (null is one) spellings are compared, or None to compare all. The suggestion is the
    version on most rows, of equals the first by code points. Null values are passed
    over; versions of versions do not count.
    """
    cells = [
        F.struct(
            F.struct(F.lit(name).alias("column_name"),
                     (col(parent) if parent else F.lit(None)).cast("string").alias("parent_value")).alias("place"),
            col(name).cast("string").alias("value"))
        for name, parent in columns.items()
    ]
    counted = df.select(F.inline(F.array(*cells))).where("value is not null").groupBy("place", "value").count()
    ranked = materialized(counted.selectExpr(
        "place", "value", "count AS rows", f"{_FORM} AS form", "named_struct('before', -count, 'value', value) AS rank"))
    forms = ranked.groupBy("place", "form").agg(F.min("rank").alias("first"))
    meetings = forms.select("place", "form", "first", F.inline(F.expr(_MEETINGS)))
    met = meetings.groupBy("place", "at", "text").agg(
        F.min(F.when(F.col("whole"), F.col("first"))).alias("first_whole"),
        F.min(F.when(~F.col("whole"), F.col("first"))).alias("first_changed"))
    other = F.when(F.col("whole") | (F.col("at") > 0), F.col("first_changed")).otherwise(F.col("first_whole"))
    usual = meetings.join(met, ["place", "at", "text"]).groupBy("place", "form").agg(
        F.least(F.min("first"), F.min(other)).alias("usual"))
    return ranked.join(usual, ["place", "form"]).where("usual.value <> value").select(
        "place.column_name", "place.parent_value", "value", "rows",
        F.col("usual.value").alias("suggested_value"), (-F.col("usual.before")).alias("suggested_rows"))
