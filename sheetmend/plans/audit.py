"""Jobs over the merged text sheet read by the integrity audit (every cell text,
a missing cell the empty string, ``line_no`` giving file order)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmend.operators import duplicates as dups
from sheetmend.operators import integrity
from sheetmend.operators import pairings
from sheetmend.runtime import work_dir
from sheetmend.sources.csv import write_csv
from sheetmend.sources.tables import read_data_table

AUDIT_TABLE = "audit_sheet"
ORDER_COL = "line_no"
SAMPLE_COL = "Sample_ID"


def audit_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_data_table(spark, tables_dir, AUDIT_TABLE)


def text_columns(df: DataFrame) -> list[str]:
    """All columns but the line number."""
    return [c for c in df.columns if c != ORDER_COL]


def save_report(df: DataFrame, path: str, header: bool = True, sep: str = ",") -> DataFrame:
    """Write a report as Parquet and as delimited text beside it
    (``<path>/table``, ``<path>/text``) and return it as written."""
    df.write.mode("errorifexists").parquet(f"{path}/table")
    saved = df.sparkSession.read.parquet(f"{path}/table")
    write_csv(saved, f"{path}/text", header=header, sep=sep)
    return saved


def pairing_report(df: DataFrame) -> DataFrame:
    return integrity.pairing_violations(
        df, SAMPLE_COL, integrity.SAMPLE_SHEET_PAIRINGS, ORDER_COL, keep=[ORDER_COL]
    )


def hierarchy_report(df: DataFrame) -> DataFrame:
    return integrity.hierarchy_violations(
        df, SAMPLE_COL, integrity.SAMPLE_SHEET_LEVELS, ORDER_COL, keep=[ORDER_COL]
    )


def repeat_report(df: DataFrame) -> DataFrame:
    return dups.repeated_rows(df, SAMPLE_COL, ORDER_COL)


def write_audit_reports(df: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write the three audit reports of a merged text sheet: pairings and
    hierarchy with a header line, repeated lines whole and without one. The three
    are independent jobs and are submitted together."""
    jobs = {
        "pairings": lambda: save_report(pairing_report(df), f"{out_dir}/pairings"),
        "hierarchy": lambda: save_report(hierarchy_report(df), f"{out_dir}/hierarchy"),
        "repeats": lambda: save_report(repeat_report(df), f"{out_dir}/repeats", header=False),
    }
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def expected_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First dependent value seen per pairing rule and determinant value."""
    return integrity.expected_pairings(
        audit_sheet(spark, tables_dir), integrity.SAMPLE_SHEET_PAIRINGS, ORDER_COL
    )


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose dependent value differs from the first one seen for the same
    determinant, for each pairing rule; all three audit reports are written."""
    reports = write_audit_reports(audit_sheet(spark, tables_dir), work_dir(spark, "audit"))
    return reports["pairings"]


def hierarchy_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose ancestor path for a hierarchy value differs from the first seen
    (written as a report with a header line)."""
    report = hierarchy_report(audit_sheet(spark, tables_dir))
    return save_report(report, work_dir(spark, "hierarchy_report"))


def expected_hierarchy_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ancestor path seen for every hierarchy value."""
    paths = integrity.expected_hierarchy_paths(
        audit_sheet(spark, tables_dir), integrity.SAMPLE_SHEET_LEVELS, ORDER_COL
    )
    return paths.select("current", "exp_prefix", F.col("first_order").alias("first_line_no"), "rows")


def repeated_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second and later lines of each sample ID, in file order, written as whole
    lines without a header."""
    report = repeat_report(audit_sheet(spark, tables_dir))
    return save_report(report, work_dir(spark, "repeat_report"), header=False)


def cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value pairings between every ordered pair of different text columns."""
    df = audit_sheet(spark, tables_dir)
    return pairings.cooccurrence(df, text_columns(df))


def rare_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare value pairings between every ordered pair of text columns, written as
    a tab-separated report with a header line."""
    df = audit_sheet(spark, tables_dir)
    report = pairings.rare_pairings(df, text_columns(df))
    return save_report(report, work_dir(spark, "rare_events"), sep="\t")


def draft_pairing_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which text columns fix the value of another and how many rows break it, to be
    reviewed before a pair becomes a pairing rule of the audit."""
    df = audit_sheet(spark, tables_dir)
    return pairings.dependencies(df, text_columns(df))


def hierarchy_conflict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy values seen under more than one ancestor path, each path with its
    row count and first line, so reviewers can fix the most common conflicts
    first: ``(current, prefix, rows, first_line_no, paths)``, where ``paths`` is
    the number of distinct paths of that value."""
    per_path = integrity.hierarchy_path_counts(
        audit_sheet(spark, tables_dir), integrity.SAMPLE_SHEET_LEVELS, ORDER_COL
    )
    return per_path.where(F.col("paths") > 1).select(
        "current", "prefix", "rows", F.col("first_order").alias("first_line_no"), "paths"
    )
