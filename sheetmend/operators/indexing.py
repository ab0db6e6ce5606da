"""A dense 0- or 1-based index in a total order, computed without a single-task sort.

``row_number()`` over an unpartitioned window moves every row into one task. Here
the rows are range-partitioned and sorted by the order columns, each row is
tagged with its partition and its place there, and the result is written, so the
tags hold. The rows per partition are then added up to where each partition begins,
a table of one row per partition that is joined to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmend.runtime import lookup_join, materialized

# monotonically_increasing_id holds the partition above these bits and the place below.
_PLACE_BITS = 33


def with_global_index(
    df: DataFrame, order: Sequence[Column], index_col: str = "index", start: int = 0
) -> DataFrame:
    """Add ``index_col`` numbering rows from ``start`` in the order given.

    ``order`` must be a total order over the rows (ties get an arbitrary but
    consistent order). Ascending string columns sort by Unicode code point and
    put nulls first.
    """
    tagged = materialized(
        df.orderBy(*order)
        .withColumn("__place", F.monotonically_increasing_id())
        .withColumn("__part", F.shiftright("__place", _PLACE_BITS))
        .withColumn("__place", F.col("__place").bitwiseAND(F.lit((1 << _PLACE_BITS) - 1)))
    )
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    begins = tagged.groupBy("__part").count().select(
        "__part", (F.coalesce(F.sum("count").over(before), F.lit(0)) + start).alias("__begin"))
    return (
        lookup_join(tagged, begins, "__part")
        .withColumn(index_col, (F.col("__begin") + F.col("__place")).cast("bigint"))
        .drop("__part", "__place", "__begin")
    )
