"""CSV in and out, with the settings that keep cells intact.

Spark's CSV defaults lose data quietly: doubled quotes are misread without
``escape='"'``, the writer trims cells unless told not to, inferred schemas turn
``007`` into 7 and dates into dates, and duplicate header names are renamed.
These readers and writers set each of those explicitly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.functions.text import csv_cells, strip_bom, type_of_cells
from sheetmend.operators.schema import HeaderError
from sheetmend.runtime import col, lookup_join, materialized

_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "enforceSchema": "false",  # each file's own header must name the columns in this order
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def raw_header(spark: SparkSession, path: str) -> list[str]:
    """The header cells of a CSV file exactly as written (byte-order mark dropped),
    repeated names included."""
    first = spark.read.text(path).limit(1).select(csv_cells(strip_bom(F.col("value"))).alias("c"))
    rows = first.collect()
    return list(rows[0]["c"]) if rows else []


def file_order() -> F.Column:
    """A column that orders the rows of a file scan as they stand in their files:
    file path, then the split's start offset, then the row's place in the scan.
    Add it right after reading, before any shuffle."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def _single_names(spark: SparkSession, path: str) -> list[str]:
    names = raw_header(spark, path)
    if len(set(names)) != len(names):
        raise HeaderError(f"{path}: header repeats a name: {names}")
    return names


def read_csv_text(
    spark: SparkSession, path: str, order_col: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with every cell as text under its raw header; an empty cell
    is the empty string. A header that repeats a name is refused, and so are files of one
    folder whose headers differ. ``multi_line`` allows line breaks in cells, at the
    cost of one task for each file. With
    ``order_col``, a column of that name keeps file order (see ``file_order``)."""
    names = _single_names(spark, path)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path, multiLine=multi_line)
    if order_col:
        df = df.withColumn(order_col, file_order())
    return df.fillna("", subset=names)


def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a CSV file with types. Without a schema, each column's type is found from all its
    cells (see ``type_of_cells``): bigint, double or string; dates stay text, an empty
    cell is null. Pass a schema (or use ``read_csv_text``) to keep leading zeros."""
    if schema is not None:
        return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path, multiLine=multi_line)
    text = read_csv_text(spark, path, multi_line=multi_line)
    kinds = text.agg(*[type_of_cells(col(c)).alias(f"t{i}") for i, c in enumerate(text.columns)]).first()
    return text.select(*[F.nullif(col(c), F.lit("")).cast(kind).alias(c) for c, kind in zip(text.columns, kinds)])


def read_records(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read back one CSV text that Spark wrote as a folder of part files, record by record:
    ``(record_no, cells)``, numbered from 1 through all parts in their order.

    Each record has ``width`` text cells; the header, if any, is record 1. A part is read by
    one task, as its cells may hold line breaks. The records are saved with their place in
    their part, and the parts' lengths then say where each begins.
    """
    names = [f"c{i}" for i in range(max(width, 1))]
    options = _READ_OPTIONS | {"header": "false", "lineSep": "\n", "maxColumns": str(len(names) + 1)}
    raw = spark.read.options(**options).schema(", ".join(f"{n} string" for n in names)).csv(path, multiLine=True)
    placed = materialized(raw.select(
        F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint").alias("part"),
        F.monotonically_increasing_id().alias("row"),
        F.array(*[F.coalesce(n, F.lit("")) for n in names]).alias("cells")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("records")).select(
        "part", (F.coalesce(F.sum("records").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lookup_join(placed, parts, "part").select((F.col("row") + F.col("shift")).alias("record_no"), "cells")


def read_sources(
    spark: SparkSession, paths: Mapping[str, str], text: bool = False, order_col: str | None = None,
    multi_line: bool = False,
) -> dict[str, DataFrame]:
    """Read an ordered, labelled set of files, each under its own header (one scan
    per file, so differing column orders never line up by position). With
    ``text`` and ``order_col``, the order column also carries the source's place
    in ``paths`` first, so it orders rows across all sources."""
    if not text:
        return {label: read_csv(spark, p, multi_line=multi_line) for label, p in paths.items()}
    out = {}
    for i, (label, p) in enumerate(paths.items(), start=1):
        df = read_csv_text(spark, p, order_col, multi_line)
        if order_col:
            df = df.withColumn(order_col, F.struct(F.lit(i).alias("source"), F.col(order_col).alias("at")))
        out[label] = df
    return out


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of text files as ``(file_name, line_no, line)``, line numbers from
    1 within each file, so that uploaded CSV files can be checked line by line.

    Line numbers are exact however files are split: rows are numbered within
    each split by their place in the scan, and each split is offset by the line
    counts of the splits before it in the same file (a small table). The files
    are scanned twice rather than held: a scan of the same files gives the same
    row numbers.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("file_name", "block").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("lines")
    )
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("offset", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    numbered = lookup_join(raw, offsets.drop("lines"), ["file_name", "block"], "inner")
    return numbered.select(
        "file_name",
        (F.col("offset") + F.col("row") - F.col("first_row") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def write_csv(df: DataFrame, path: str, header: bool = True, sep: str = ",", compressed: bool = False) -> None:
    """Write CSV so that commas, quotes, and leading or trailing spaces survive. With
    ``compressed`` the files are gzipped (``.csv.gz``), about a fifth of the size; every
    reader here takes both."""
    (
        df.write.mode("errorifexists")
        .options(**_WRITE_OPTIONS)
        .option("header", "true" if header else "false")
        .option("sep", sep)
        .option("compression", "gzip" if compressed else "none")
        .csv(path)
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write a tab-separated report with a header line."""
    write_csv(df, path, header=True, sep="\t")


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_csv`` under a known schema."""
    return spark.read.options(**_READ_OPTIONS).schema(schema).csv(path, multiLine=True)
