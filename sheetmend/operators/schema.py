"""Header normalisation, renaming, unions and header reports.

Sources are an ordered ``dict`` of label to DataFrame. Header reports work on a
catalog DataFrame ``(source, source_index, position, column_name)`` so that they
scale to any number of files; they are plain aggregations and joins on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.functions.text import as_text, normalize_name
from sheetmend.operators.indexing import with_global_index
from sheetmend.runtime import col

CATALOG_SCHEMA = "source string, source_index int, position int, column_name string"


class HeaderError(ValueError):
    """A header problem that would silently corrupt data if ignored."""


def check_unique(names: Sequence[str], where: str) -> None:
    """Raise ``HeaderError`` if two of ``names`` are equal (they would collide)."""
    seen: dict[str, int] = {}
    for i, n in enumerate(names):
        if n in seen:
            raise HeaderError(
                f"{where}: columns {seen[n] + 1} and {i + 1} both become {n!r}"
            )
        seen[n] = i


def normalize_headers(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Rename every column to its normal form (spaces to ``_``, then upper case).

    Columns in ``keep`` are left as they are. Two names that normalise alike
    raise ``HeaderError`` instead of producing two columns of one name.
    """
    new = [c if c in keep else normalize_name(c) for c in df.columns]
    check_unique(new, "normalised headers")
    return df.toDF(*new)


def plan_renames(
    columns: Mapping[str, Sequence[str]], renames: Sequence[tuple[str, str]]
) -> dict[str, list[str]]:
    """Apply rename rules to lists of column names, without touching any data.

    Rules run in order; both names are normalised. A rule renames the column in
    every source whose current name equals its old name. It is an error if the
    old name is in no source or if a source already has the new name under
    another column. Returns the final names of each source, in column order.
    """
    current = {label: list(names) for label, names in columns.items()}
    for i, (old_raw, new_raw) in enumerate(renames, start=1):
        old, new = normalize_name(old_raw), normalize_name(new_raw)
        if not any(old in names for names in current.values()):
            raise HeaderError(f"rename rule {i}: no source has a column {old!r}")
        for label, names in current.items():
            if old not in names or old == new:
                continue
            if new in names:
                raise HeaderError(
                    f"rename rule {i}: source {label!r} already has a column {new!r}"
                )
            names[names.index(old)] = new
    return current


def rename_across(
    sources: Mapping[str, DataFrame],
    renames: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Normalise headers and apply rename rules to every source (all rules are
    checked before any source is renamed)."""
    normalized = {label: normalize_headers(df, keep) for label, df in sources.items()}
    data_cols = {
        label: [c for c in df.columns if c not in keep] for label, df in normalized.items()
    }
    final = plan_renames(data_cols, renames)
    out = {}
    for label, df in normalized.items():
        mapping = dict(zip(data_cols[label], final[label]))
        out[label] = df.toDF(*[mapping.get(c, c) for c in df.columns])
    return out


def _common_type(types: Sequence[T.DataType]) -> T.DataType:
    """One type for a column seen with several: integers with doubles give double,
    any other mix gives string."""
    distinct = []
    for t in types:
        if t not in distinct:
            distinct.append(t)
    if len(distinct) == 1:
        return distinct[0]
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    fractional = (T.FloatType, T.DoubleType)
    if all(isinstance(t, integral) for t in distinct):
        return T.LongType()
    if all(isinstance(t, integral + fractional) for t in distinct):
        return T.DoubleType()
    return T.StringType()


def union_by_name(sources: Mapping[str, DataFrame], label_col: str | None = None) -> DataFrame:
    """Stack sources by column name, keeping every row.

    Columns come in first-seen order; a source lacking a column gives null there.
    Each column gets one type (see ``_common_type``); numbers turned to text keep
    their plain digits. With ``label_col`` the source label is the first column.
    """
    order: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for df in sources.values():
        check_unique([c.lower() for c in df.columns], "union input (names differ only in case)")
        for f in df.schema.fields:
            if f.name not in types:
                order.append(f.name)
                types[f.name] = []
            types[f.name].append(f.dataType)
    lowered = [c.lower() for c in order]
    check_unique(lowered, "union (names differ only in case; normalise headers first)")
    target = {c: _common_type(ts) for c, ts in types.items()}
    parts = []
    for label, df in sources.items():
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        cols: list[Column] = [F.lit(label).alias(label_col)] if label_col else []
        for c in order:
            if c in dtypes:
                value = col(c)
                if dtypes[c] != target[c]:
                    value = (
                        as_text(value, dtypes[c])
                        if isinstance(target[c], T.StringType)
                        else value.cast(target[c])
                    )
            else:
                value = F.lit(None).cast(target[c])
            cols.append(value.alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def stack_as_text(
    sources: Mapping[str, DataFrame], keys: Sequence[str], label_col: str = "source"
) -> DataFrame:
    """Stack sources as text on their raw column names, in long form.

    Union columns are the distinct raw names other than ``keys``, compared exactly
    (``Region`` and ``REGION`` stay two columns), numbered by first appearance.
    Each input row gives one row per union column: ``(label, *keys,
    union_position, column_name, value)``, where a null, or a column the source
    lacks, is the empty string.
    """
    union: list[str] = []
    for df in sources.values():
        for c in df.columns:
            if c not in keys and c not in union:
                union.append(c)
    parts = []
    for label, df in sources.items():
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        cells = []
        for i, name in enumerate(union, start=1):
            value = (
                F.coalesce(as_text(col(name), dtypes[name]), F.lit(""))
                if name in dtypes
                else F.lit("")
            )
            cells.append(
                F.struct(
                    F.lit(i).alias("union_position"),
                    F.lit(name).alias("column_name"),
                    value.alias("value"),
                )
            )
        parts.append(
            df.select(F.lit(label).alias(label_col), *[col(k) for k in keys], F.inline(F.array(*cells)))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def union_as_text(sources: Mapping[str, DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """Stack sources as text on the union of their raw column names, in
    first-seen order, wide: a null, or a column a source lacks, is the empty
    string, and text such as ``007`` is kept. Columns in ``keep`` are carried as
    they are. Names that differ only in case would collide in one table and are
    refused; normalise the headers first."""
    union: list[str] = []
    for df in sources.values():
        for c in df.columns:
            if c not in union:
                union.append(c)
    check_unique([c.lower() for c in union], "text union (names differ only in case; normalise headers first)")
    parts = []
    for df in sources.values():
        dtypes = {f.name: f.dataType for f in df.schema.fields}
        cols = []
        for c in union:
            if c in keep:
                value = col(c) if c in dtypes else F.lit(None)
            elif c in dtypes:
                value = F.coalesce(as_text(col(c), dtypes[c]), F.lit(""))
            else:
                value = F.lit("")
            cols.append(value.alias(c))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=False)
    return out


def frame_catalog(
    spark: SparkSession, sources: Mapping[str, DataFrame], exclude: Sequence[str] = ()
) -> DataFrame:
    """Catalog of the column names of DataFrames, in source and column order."""
    rows = []
    for si, (label, df) in enumerate(sources.items(), start=1):
        names = [c for c in df.columns if c not in exclude]
        rows.extend((label, si, p, n) for p, n in enumerate(names, start=1))
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def new_columns(catalog: DataFrame, name_col: str = "column_name") -> DataFrame:
    """For each source after the first, the names no earlier source has.

    Every earlier source counts, not only the one before. Returns ``(source,
    column_name, position)`` with the name's first position in that source.
    """
    first = catalog.groupBy(col(name_col).alias("column_name")).agg(
        F.min(F.struct("source_index", "position", "source")).alias("f")
    )
    lowest = catalog.agg(F.min("source_index")).first()[0]
    return first.where(F.col("f.source_index") > F.lit(lowest)).select(
        F.col("f.source").alias("source"),
        "column_name",
        F.col("f.position").alias("position"),
    )


def duplicate_headers(catalog: DataFrame) -> DataFrame:
    """Sources whose header repeats a name exactly: ``(source, column_name, count)``."""
    return (
        catalog.groupBy("source", "column_name")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > 1)
    )


def header_sharing(catalog: DataFrame) -> DataFrame:
    """Each source's distinct names with ``shared`` = another source has the name."""
    pairs = catalog.select("source", "column_name").distinct()
    holders = pairs.groupBy("column_name").agg(F.count(F.lit(1)).alias("holders"))
    return pairs.join(holders, "column_name").select(
        "source", "column_name", (F.col("holders") > 1).alias("shared")
    )


def exclusive_columns(catalog: DataFrame) -> DataFrame:
    """Per source, names that appear in no other source."""
    return header_sharing(catalog).where(~F.col("shared")).select("source", "column_name")


def shared_columns(catalog: DataFrame) -> DataFrame:
    """Per source, names that appear in at least one other source."""
    return header_sharing(catalog).where(F.col("shared")).select("source", "column_name")


def all_columns(catalog: DataFrame) -> DataFrame:
    """The union of names in first-seen order: ``(column_name, first_source_index,
    first_position, union_position)``."""
    first = catalog.groupBy("column_name").agg(
        F.min(F.struct("source_index", "position")).alias("f")
    ).select(
        "column_name",
        F.col("f.source_index").alias("first_source_index"),
        F.col("f.position").alias("first_position"),
    )
    indexed = with_global_index(
        first, [F.col("first_source_index"), F.col("first_position")], "union_position", start=1
    )
    return indexed.select(
        "column_name",
        "first_source_index",
        "first_position",
        F.col("union_position").cast("int").alias("union_position"),
    )
