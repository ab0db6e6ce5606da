"""Jobs over uploaded site files held as raw lines (``landing_lines``)."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetmend.functions.text import DOUBLE_TEXT, csv_record, loose_name_col, normalize_name, normalize_name_col
from sheetmend.operators import integrity
from sheetmend.operators import schema
from sheetmend.operators import values
from sheetmend.operators.duplicates import first_occurrences
from sheetmend.plans import stages
from sheetmend.runtime import col, lookup_join, materialized, work_dir
from sheetmend.sources import landing
from sheetmend.sources.csv import read_csv_text, read_records, write_csv
from sheetmend.sources.tables import header_rename_rules, read_data_table, read_table

LANDING_TABLE = "landing_lines"


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_data_table(spark, tables_dir, LANDING_TABLE)


def column_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header cell of every uploaded file, with its position."""
    return landing.catalog(lines(spark, tables_dir))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialized(column_catalog(spark, tables_dir))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised header names, flagging names that collide within their file."""
    cat = _catalog(spark, tables_dir).withColumn(
        "normalized_name", normalize_name_col(F.col("column_name"))
    )
    clashes = (
        cat.groupBy("source", "normalized_name")
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
        .withColumn("collision", F.lit(True))
        .drop("__n")
    )
    return cat.join(clashes, ["source", "normalized_name"], "left").select(
        "source",
        "position",
        "column_name",
        "normalized_name",
        F.coalesce("collision", F.lit(False)).alias("collision"),
    )


def new_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file after the first, normalised names no earlier file has."""
    cat = _catalog(spark, tables_dir).withColumn("normalized", normalize_name_col(F.col("column_name")))
    return schema.new_columns(cat, name_col="normalized")


def duplicate_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose header repeats a name exactly."""
    return schema.duplicate_headers(_catalog(spark, tables_dir))


def exclusive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, header names found in no other file."""
    return schema.exclusive_columns(_catalog(spark, tables_dir))


def shared_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, header names found in at least one other file."""
    return schema.shared_columns(_catalog(spark, tables_dir))


def all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All header names in first-seen order."""
    return schema.all_columns(_catalog(spark, tables_dir))


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files grouped by their exact header line."""
    return (
        landing.headers(lines(spark, tables_dir))
        .groupBy("header")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("file_name").alias("first_file"),
            F.first(F.size("header_cells")).cast("int").alias("cells"),
        )
    )


def case_variant_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names that differ only in case or spacing, across all files."""
    cat = _catalog(spark, tables_dir).withColumn("normalized_name", loose_name_col(F.col("column_name")))
    return (
        cat.groupBy("normalized_name")
        .agg(
            F.array_sort(F.collect_set("column_name")).alias("variants"),
            F.count_distinct("source").alias("files"),
        )
        .where(F.size("variants") >= 2)
    )


def _saved(df: DataFrame, label: str) -> DataFrame:
    """Write a result table to a fresh folder of the shared area and return it as
    written."""
    path = work_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed data line as text cells under its own file's header.

    Each file is read under its own header; lines whose cell count differs from
    it are written to a quarantine table and give no cells; the cells are
    written as the cell table, which is returned.
    """
    raw = lines(spark, tables_dir)
    parsed = landing.parsed_lines(raw)
    out = work_dir(spark, "landing_ingest")
    _write_together(
        {
            f"{out}/quarantine": landing.quarantine_of(parsed).write.mode("errorifexists").parquet,
            f"{out}/cells": landing.cells_of(parsed).write.mode("errorifexists").parquet,
        }
    )
    return spark.read.parquet(f"{out}/cells")


def _write_together(writes: dict) -> None:
    """Run independent writes (path -> writer) as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for f in [pool.submit(write, path) for path, write in writes.items()]:
            f.result()


def landing_ragged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose cell count differs from their file's header, written as
    the quarantine table."""
    return _saved(landing.ragged_lines(lines(spark, tables_dir)), "landing_quarantine")


def union_header(spark: SparkSession, tables_dir: str) -> list[str]:
    """The union of raw header names in first-seen order (names only)."""
    rows = all_columns(spark, tables_dir).orderBy("union_position").collect()
    return [r["column_name"] for r in rows]


def merge_landing_sheets_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All files merged as text onto the union of their raw header names.

    Writes, in a fresh folder: ``repeated_headers`` (names a file's header
    repeats), ``merged`` (this long form, Parquet), and the merged sheet as CSV:
    ``header`` holds the union header line and ``lines`` the data lines (two
    union names may differ only in case, which a CSV header row written by Spark
    cannot hold).
    """
    out = work_dir(spark, "landing_merge")
    raw = lines(spark, tables_dir)
    names = union_header(spark, tables_dir)
    header = spark.createDataFrame([(names,)], "names array<string>").select(
        F.to_csv(
            F.struct(*[F.col("names")[i].alias(f"c{i + 1}") for i in range(len(names))]),
            landing.CSV_TEXT,
        ).alias("value")
    )
    _write_together(
        {
            f"{out}/repeated_headers": duplicate_headers(spark, tables_dir).write.mode("errorifexists").parquet,
            f"{out}/header": header.coalesce(1).write.mode("errorifexists").text,
            f"{out}/lines": landing.merged_csv_lines(raw, names).write.mode("errorifexists").text,
            f"{out}/merged": landing.merge_as_text(raw, names).write.mode("errorifexists").parquet,
        }
    )
    return spark.read.parquet(f"{out}/merged")


def merge_raw_headers_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All well-formed lines under their raw header names as one CSV text, read back record
    by record: ``(record_no, cells)``, where record 1 is the header.

    Writes, in a fresh folder: ``repeated_headers`` (names that a file's header repeats) and
    ``csv``, whose part files in their order are the text: the union of all header
    names, then the lines by file name and line number.
    """
    out = work_dir(spark, "raw_headers_csv")
    names = union_header(spark, tables_dir)
    duplicate_headers(spark, tables_dir).write.mode("errorifexists").parquet(f"{out}/repeated_headers")
    header = spark.createDataFrame([(None, None, names)], "file_name string, line_no bigint, cells array<string>")
    records = header.union(landing.merged_records(lines(spark, tables_dir), names))
    ordered = records.orderBy(F.col("file_name").asc_nulls_first(), "line_no").select(csv_record(F.col("cells")).alias("value"))
    ordered.write.mode("errorifexists").text(f"{out}/csv")
    return read_records(spark, f"{out}/csv", len(names))


# Spellings of uploaded header names, as normalised, and the agreed names.
AGREED_NAMES = {
    "_SAMPLE_ID_": "SAMPLE_ID", "HFNAME": "HF_NAME", "_HF__NAME": "HF_NAME", "LAT": "LATITUDE", "LON": "LONGITUDE",
}
AGREED_COLUMNS = [
    "SAMPLE_ID", "REGION", "REGION_CODE", "DISTRICT", "DISTRICT_CODE", "HF_NAME", "HF_CODE", "LATITUDE",
    "LONGITUDE", "AGE", "SEX", "SPECIES", "COLLECTION_DATE", "NOTES",
]


def agreed_positions(header_cells: Column, renames: Sequence[tuple[str, str]]) -> Column:
    """Where a header has each of ``AGREED_COLUMNS``, counted from its end (the last one counts
    if a name repeats); 0 where it lacks the column."""
    pair = lambda old, new: F.struct(F.lit(old).alias("old"), F.lit(new).alias("new"))
    rules = [pair(normalize_name(old), normalize_name(new)) for old, new in renames]
    rules += [pair(old, new) for old, new in AGREED_NAMES.items()]
    agreed = lambda name: F.aggregate(
        F.array(*rules), normalize_name_col(name), lambda now, rule: F.when(now == rule["old"], rule["new"]).otherwise(now))
    names = F.reverse(F.transform(header_cells, agreed))
    return F.transform(F.array(*[F.lit(n) for n in AGREED_COLUMNS]), lambda n: F.array_position(names, n).cast("int"))


def merge_uploads_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All well-formed lines under agreed column names, written as one CSV text with its
    header above the rows and read back from there.

    Names are normalised, then renamed by the rename rules and ``AGREED_NAMES``; of
    several columns of a file that end with one name, the last counts. An empty cell is
    null. Returns ``file_name, line_no`` and ``AGREED_COLUMNS``; the text has all columns.
    """
    raw = lines(spark, tables_dir)
    rules = [(normalize_name(old), normalize_name(new)) for old, new in header_rename_rules(spark, tables_dir)]
    agreed = {}
    for row in _catalog(spark, tables_dir).select(normalize_name_col(F.col("column_name")).alias("name")).distinct().collect():
        name = row["name"]
        for old, new in rules:
            name = new if name == old else name
        agreed[row["name"]] = AGREED_NAMES.get(name, name)
    names = [*AGREED_COLUMNS, *sorted({*agreed.values()} - {*AGREED_COLUMNS})]
    lookup = F.create_map(*[F.lit(x) for pair in agreed.items() for x in pair])
    final = F.reverse(F.transform("header_cells", lambda name: lookup[normalize_name_col(name)]))
    file_headers = landing.headers(raw).withColumn(
        "from_end", F.transform(F.array(*[F.lit(n) for n in names]), lambda n: F.array_position(final, n).cast("int")))
    parsed = landing.parsed_lines(raw, file_headers).where(F.col("well_formed"))
    cell = lambda i: F.when(F.col("from_end")[i] > 0, F.element_at("cells", -F.col("from_end")[i]))
    out = work_dir(spark, "uploads_csv")
    write_csv(parsed.select("file_name", "line_no", *[cell(i).alias(n or "_") for i, n in enumerate(names)]), out)
    return read_csv_text(spark, out, multi_line=True).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"),
        *[F.nullif(col(c), F.lit("")).alias(c) for c in AGREED_COLUMNS])


def with_number_positions(rows: DataFrame) -> DataFrame:
    """Latitude and longitude as doubles; text that is no decimal number is null."""
    number = lambda c: F.when(F.trim(c).rlike(DOUBLE_TEXT), F.trim(c).try_cast("double"))
    return rows.withColumns({c: number(F.col(c)) for c in (stages.LAT, stages.LON)})


def clean_uploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaner's stages over the merged uploads: rows of repeated sample IDs set aside,
    positions corrected, values recoded.

    Written in a fresh folder: ``set_aside`` and ``repeated_ids`` (with their rows),
    ``unmatched_fixes``, ``coordinates``, ``cleaned`` (returned) and ``cleaned_csv``. A
    position that is no decimal number is null.
    """
    out = work_dir(spark, "clean_uploads")
    parts = stages.deduplicate(merge_uploads_to_csv(spark, tables_dir))
    reconciled = stages.reconcile(with_number_positions(parts.unique), read_table(spark, tables_dir, "coordinate_fixes"))
    tables = {"set_aside": parts.duplicated, "repeated_ids": parts.counts,
              "unmatched_fixes": reconciled.unmatched, "coordinates": reconciled.fixed}
    _write_together({f"{out}/{name}": table.write.mode("errorifexists").parquet for name, table in tables.items()})
    text = values.text_cells(spark.read.parquet(f"{out}/coordinates"), keep=["file_name", "line_no"])
    cleaned = stages.recode_text(text, read_table(spark, tables_dir, "value_recodes"))
    cleaned.write.mode("errorifexists").parquet(f"{out}/cleaned")
    cleaned = spark.read.parquet(f"{out}/cleaned")
    write_csv(cleaned, f"{out}/cleaned_csv")
    return cleaned


def _name_pairs(names: str):
    """Every two of a sorted array of names, each with itself too, as rows ``name_a, name_b``."""
    return F.inline(F.flatten(F.transform(names, lambda a, i: F.transform(
        F.slice(names, i + 1, F.size(names)), lambda b: F.struct(a.alias("name_a"), b.alias("name_b"))))))


def header_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names that share values, which may be one column under two names:
    ``name_a, name_b``, the distinct values of each and of both, their ``overlap`` (shared
    by the smaller count) and how many files have both names.

    Each value is grouped once with the names that hold it, which are few, so no value
    is ever joined with itself."""
    name = normalize_name_col(F.col("column_name")).alias("name")
    cells = landing.landing_cells(lines(spark, tables_dir)).where("value <> ''").select("value", name)
    pairs = lambda df, key: (df.groupBy(key).agg(F.array_sort(F.collect_set("name")).alias("names"))
                             .select(_name_pairs("names")).groupBy("name_a", "name_b").count())
    shared = materialized(pairs(cells, "value"))
    together = pairs(column_catalog(spark, tables_dir).select("source", name), "source")
    sizes = lambda side: shared.where("name_a = name_b").select(
        F.col("name_a").alias(f"name_{side}"), F.col("count").alias(f"values_{side}"))
    return (shared.where("name_a <> name_b").withColumnRenamed("count", "shared")
            .join(sizes("a"), "name_a").join(sizes("b"), "name_b")
            .join(together.withColumnRenamed("count", "together"), ["name_a", "name_b"], "left")
            .select("name_a", "name_b", "values_a", "values_b", "shared",
                    (F.col("shared") / F.least("values_a", "values_b")).alias("overlap"),
                    F.coalesce("together", F.lit(0)).cast("bigint").alias("files_together")))


def audit_landing_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairing audit over all uploaded files merged as text, in upload order."""
    needed = ["Sample_ID"]
    for pair in integrity.SAMPLE_SHEET_PAIRINGS.values():
        needed.extend(c for c in pair if c not in needed)
    wide = landing.project_as_text(lines(spark, tables_dir), needed)
    return integrity.pairing_violations(
        wide,
        "Sample_ID",
        integrity.SAMPLE_SHEET_PAIRINGS,
        ["file_name", "line_no"],
        keep=["file_name", "line_no"],
    )


def read_csv_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file's cells with one inferred type per column, dates kept as text."""
    typed = landing.typed_cells(ingest_landing_files(spark, tables_dir), ["file_name", "position"])
    return typed.select(
        "file_name",
        "line_no",
        "position",
        "column_name",
        "inferred_type",
        "long_value",
        "double_value",
        "string_value",
    )


def merge_landing_sheets_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All uploaded files stacked by normalised column name, one type per column.

    ``(file_name, line_no, <one column per normalised header name>)``, columns in
    first-seen order (file order, then position). A name's type is bigint when all
    its filled cells in all files are whole numbers, double when all are numbers, else
    string (see ``read_csv_typed``), so a file that leaves it blank has no say; each cell is cast to it, an
    empty cell or a column the file lacks is null. Where one file has two headers
    that normalise alike (``Region`` and ``REGION``), its last such column is
    used, as in the text merge. Only well-formed lines are stacked.
    """
    raw = lines(spark, tables_dir)
    cells = ingest_landing_files(spark, tables_dir).withColumn("normalized", normalize_name_col(F.col("column_name")))
    types = landing.column_types(cells, ["normalized"])
    rank = (
        F.when(F.col("inferred_type") == "bigint", 0)
        .when(F.col("inferred_type") == "double", 1)
        .otherwise(2)
    )
    first_seen = _catalog(spark, tables_dir).select(
        normalize_name_col(F.col("column_name")).alias("normalized"), "source_index", "position"
    )
    # One row per normalised name: its type and where it is first seen (names only).
    per_name = (
        types.groupBy("normalized")
        .agg(F.max(rank).alias("__rank"))
        .join(first_seen.groupBy("normalized").agg(F.min(F.struct("source_index", "position")).alias("__first")), "normalized")
        .orderBy("__first")
        .collect()
    )
    kinds = {0: "bigint", 1: "double", 2: "string"}
    names = [r["normalized"] for r in per_name]
    normalized = F.reverse(F.transform("header_cells", normalize_name_col))
    file_headers = landing.headers(raw).withColumn(
        "name_pos",
        F.transform(
            F.array(*[F.lit(n) for n in names]),
            lambda n: F.when(
                F.array_position(normalized, n) > 0,
                F.size("header_cells") - F.array_position(normalized, n) + 1,
            ).otherwise(F.lit(0)),
        ),
    )
    parsed = landing.parsed_lines(raw, file_headers).where(F.col("well_formed"))
    columns = []
    for i, r in enumerate(per_name):
        pos = F.col("name_pos")[i]
        cell = F.when(pos > 0, F.element_at("cells", pos.cast("int")))
        cell = F.when(cell != "", cell)
        kind = kinds[r["__rank"]]
        value = cell if kind == "string" else cell.try_cast(kind)
        columns.append(value.alias(r["normalized"]))
    return parsed.select("file_name", "line_no", *columns)


def landing_repeated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines whose sample ID already appeared on an earlier line of any file."""
    raw = lines(spark, tables_dir)
    file_headers = landing.headers(raw).withColumn(
        "sample_pos", landing.sample_column_position(F.col("header_cells"))
    ).where(F.col("sample_pos") > 0)
    parsed = landing.parsed_lines(raw, file_headers).where(F.col("well_formed"))
    samples = parsed.select(
        "file_name",
        "line_no",
        F.element_at("cells", F.col("sample_pos").cast("int")).alias("sample_id"),
    ).withColumn("__order", F.struct("file_name", "line_no"))
    firsts = first_occurrences(samples, "sample_id", F.col("__order"))
    joined = lookup_join(samples, firsts, samples["sample_id"] == firsts["__first_key"], "inner")
    return joined.where(F.col("__order") > F.col("__first_order")).select(
        "file_name",
        "line_no",
        "sample_id",
        F.col("__first_order.file_name").alias("first_file_name"),
        F.col("__first_order.line_no").alias("first_line_no"),
    )


def landing_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file: its header, how many header cells, and how many data
    lines it has, how many are well formed, quarantined or blank, to spot broken
    uploads at a glance. ``(file_name, header, header_cells, data_lines,
    well_formed, quarantined, blank_lines)``; every file with a header appears."""
    raw = lines(spark, tables_dir)
    file_headers = landing.headers(raw)
    parsed = landing.parsed_lines(raw, file_headers)
    counts = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("__nonblank"),
        F.count(F.when(F.col("well_formed"), 1)).alias("well_formed"),
        F.count(F.when(~F.col("well_formed"), 1)).alias("quarantined"),
    )
    blanks = (
        raw.where((F.col("line_no") > 1) & (F.col("line") == ""))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("blank_lines"))
    )
    return (
        file_headers.join(counts, "file_name", "left")
        .join(blanks, "file_name", "left")
        .select(
            "file_name",
            "header",
            F.size("header_cells").cast("int").alias("header_cells"),
            (F.coalesce("__nonblank", F.lit(0)) + F.coalesce("blank_lines", F.lit(0))).alias("data_lines"),
            F.coalesce("well_formed", F.lit(0)).alias("well_formed"),
            F.coalesce("quarantined", F.lit(0)).alias("quarantined"),
            F.coalesce("blank_lines", F.lit(0)).alias("blank_lines"),
        )
    )
