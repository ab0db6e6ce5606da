"""Duplicate-key filters.

Two meanings of "duplicate" are kept apart: the cleaner sets aside every row of
a repeated key (``unique_rows`` / ``duplicated_rows``), while the audit reports
only the second and later rows in file order (``repeated_rows``). Null keys form
one group. All of them count keys with a partial (map-side) aggregation and
join the small result back, so a hot key (a blank or null ID holding a large
share of rows) never has to sit in one window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.runtime import broadcast_limit, col, lookup_join, materialized, null_safe_on, size_in_bytes


def duplicate_counts(df: DataFrame, key: str, count_col: str = "len") -> DataFrame:
    """One row ``(key, count)`` per key value on more than one row; null is a value."""
    return (
        df.groupBy(col(key))
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) > 1)
    )


def _repeated_keys(df: DataFrame, key: str) -> DataFrame:
    return duplicate_counts(df, key).select(col(key).alias("__dup_key"))


def _against_repeated(df: DataFrame, key: str, how: str) -> DataFrame:
    return against_keys(df, key, materialized(_repeated_keys(df, key)), how)


# Bits for each key in the filter below: about 1 row in 16 passes it by chance.
_BITS_PER_KEY = 16


def against_keys(df: DataFrame, key: str, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose key is (``left_semi``) or is not (``left_anti``) among ``keys``, a table with
    the one column ``__dup_key``; null equals null.

    Too many keys to send to every task are sent as bits, one for each key's hash. Only rows
    whose bit is set may have such a key, so only they are shuffled and compared.
    """
    def compared(rows: DataFrame) -> DataFrame:
        return lookup_join(rows, keys, null_safe_on(rows, keys, [(key, "__dup_key")]), how)

    limit = broadcast_limit(df.sparkSession)
    if size_in_bytes(keys) <= limit:
        return compared(df)
    bits = max(1 << 15, min(keys.count() * _BITS_PER_KEY, limit * 8))
    place = lambda name: F.pmod(F.xxhash64(col(name)), F.lit(bits))
    bitmaps = keys.groupBy(F.bitmap_bucket_number(place("__dup_key")).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("__dup_key"))).alias("__bitmap"))
    marked = df.withColumns({"__bucket": F.bitmap_bucket_number(place(key)), "__bit": F.bitmap_bit_position(place(key))})
    byte = F.conv(F.hex(F.substring("__bitmap", F.floor(F.col("__bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("__bit") % 8).cast("int")) == 1, F.lit(False))
    marked = marked.join(F.broadcast(bitmaps), "__bucket", "left").withColumn("__listed", is_set)
    columns = [col(c) for c in df.columns]
    listed = compared(marked.where("__listed").select(*columns))
    return listed if how == "left_semi" else marked.where("not __listed").select(*columns).unionByName(listed)


def unique_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key occurs exactly once (identical repeated rows all go)."""
    return _against_repeated(df, key, "left_anti")


def duplicated_rows(df: DataFrame, key: str) -> DataFrame:
    """Every row whose key occurs more than once, all copies included."""
    return _against_repeated(df, key, "left_semi")


def first_occurrences(df: DataFrame, key: str, order: Column) -> DataFrame:
    """The smallest ``order`` value of each key on several rows: ``(__first_key,
    __first_order)``. A key on one row has no later one, so it stays out of the lookup."""
    return materialized(
        df.groupBy(col(key).alias("__first_key"))
        .agg(F.min(order).alias("__first_order"), F.count(F.lit(1)).alias("__rows"))
        .where("__rows > 1").drop("__rows")
    )


def repeated_rows(df: DataFrame, key: str, order_by: str | Sequence[str]) -> DataFrame:
    """Second and later rows of each key in the order ``order_by`` (which must be
    unique); the first row of each key is not returned."""
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    order = F.struct(*[col(c) for c in order_cols]) if len(order_cols) > 1 else col(order_cols[0])
    tagged = df.withColumn("__order", order)
    firsts = first_occurrences(tagged, key, F.col("__order"))
    cond = null_safe_on(tagged, firsts, [(key, "__first_key")]) & (
        tagged["__order"] > firsts["__first_order"]
    )
    return lookup_join(tagged, firsts, cond, "left_semi").drop("__order")


def agreed_values(df: DataFrame, key: str, count_col: str = "rows", conflicts_col: str = "conflicts") -> DataFrame:
    """One row per key with the value on which its rows agree in every other column:
    ``(key, rows, conflicts, *others)``.

    Null and the empty string agree with anything. A column with several values is null
    and named in ``conflicts``, an empty list if there is none. Only the smallest and largest
    value are kept while grouping, so a key on any number of rows stays small.
    """
    others = [f for f in df.schema.fields if f.name != key]
    filled = [F.nullif(col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else col(f.name) for f in others]
    ends = [end(c).alias(f"__{end.__name__}{i}") for i, c in enumerate(filled) for end in (F.min, F.max)]
    same = [F.col(f"__min{i}") == F.col(f"__max{i}") for i in range(len(others))]
    return df.groupBy(col(key)).agg(F.count(F.lit(1)).alias(count_col), *ends).select(
        col(key), count_col,
        F.array_compact(F.array(*[F.when(~s, F.lit(f.name)) for s, f in zip(same, others)])).alias(conflicts_col),
        *[F.when(s, F.col(f"__min{i}")).alias(f.name) for i, (s, f) in enumerate(zip(same, others))])


def keys_in_several_sources(
    df: DataFrame, key: str, source_col: str, count_col: str = "rows"
) -> DataFrame:
    """Non-null keys found under two or more sources, with the sorted source
    labels and the number of rows."""
    return (
        df.where(col(key).isNotNull())
        .groupBy(col(key))
        .agg(
            F.array_sort(F.collect_set(col(source_col))).alias("sources"),
            F.count(F.lit(1)).alias(count_col),
        )
        .where(F.size("sources") >= 2)
    )
