"""The whole cleaner as a restartable job: every stage is written, then reused on
a rerun only when it is complete and still matches its inputs.

Layout under the output folder (nothing is ever deleted or overwritten)::

    <out>/<stage>/<attempt>/<table>/          Parquet
    <out>/<stage>/<attempt>/<table>_csv/      CSV export with header, gzipped
    <out>/<stage>/<attempt>/_complete/        written last: the stage fingerprint

An attempt is complete only once ``_complete`` exists, which is written after
every table of the stage. A stage's fingerprint chains the fingerprint of the
stage before it with the inputs it reads itself (file names, sizes and times of
file-based inputs plus their query plan, or a content checksum of in-memory
ones), so a saved stage whose inputs changed is stale. A stage is reused only if no earlier stage was
recomputed in the same run.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sheetmend import __version__
from sheetmend.operators import coordinates, integrity, values
from sheetmend.plans import stages
from sheetmend.runtime import nothing_there, stable_key, work_dir, write_table
from sheetmend.sources.csv import read_csv_export, write_csv
from sheetmend.sources.tables import header_rename_rules, read_table, yearly_sheets

STAGE_TABLES = {
    "1_merged": ["merged"],
    "2_deduplicated": ["unique", "duplicated", "duplicate_counts"],
    "3_coordinates": ["unmatched_fixes", "fixed"],
    "4_inspected": ["inspected_before_recodes", "inspected"],
}


#: Steps that Spark's plan names without saying what they do.
_OPAQUE = ("UDF", "InPandas", "InArrow", "MapPartitions", "MapElements", "TypedFilter")


def _steps(df: DataFrame) -> str | None:
    """Every step of a query over files and every expression in it, as text that is the same in
    every session: columns are numbered as they first appear, and how rows are dealt to tasks is
    left out. None if that would not tell the data apart (rows held in memory, Python code)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    sources = []
    for leaf in (leaves.apply(i) for i in range(leaves.size())):
        if leaf.getClass().getSimpleName() != "LogicalRelation":
            return None
        sources.append(f"{leaf.relation().toString()} {leaf.relation().options().toString()}")
    ids: dict[int, int] = {}

    def plain(node):
        if isinstance(node, list):
            return [plain(x) for x in node if not (isinstance(x, dict) and str(x.get("class", "")).endswith(".Repartition"))]
        if not isinstance(node, dict):
            return node
        if "jvmId" in node:
            return ids.setdefault(node["id"], len(ids))
        named = str(node.get("class", "")).endswith("LambdaVariable")  # numbered anew in every query
        return {k: plain(v) for k, v in node.items() if not (named and k == "name")}

    steps = plain(json.loads(plan.toJSON()))
    text = json.dumps([sources, steps])
    return None if any(word in text for word in _OPAQUE) else text


def fingerprint(df: DataFrame) -> str:
    """Identify the data behind a DataFrame without reading it when possible: the names,
    sizes and modification times of its files together with its schema and the steps of its
    query, else a checksum of its rows."""
    files = df.inputFiles()
    steps = _steps(df) if files else None
    spark = df.sparkSession
    if steps is not None:
        # One row back to the driver however many files there are.
        meta = (
            spark.read.format("binaryFile")
            .load(files)
            .select(
                F.count(F.lit(1)).alias("n"),
                F.sum(
                    F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
                ).alias("h"),
            )
            .first()
        )
        text = f"{meta['n']}:{meta['h']}:{df.schema.json()}:{steps}"
    else:
        row = df.select(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")).alias("h"),
        ).first()
        text = f"{row['n']}:{row['h']}:{df.schema.json()}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def _chain(*parts: str) -> str:
    return hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()


@dataclass
class CleanerRun:
    """Outputs of one run: each table read back from where it was written, and
    which stages were reused from an earlier run."""

    out_dir: str
    tables: dict[str, DataFrame] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)
    recomputed: list[str] = field(default_factory=list)


def _complete_attempts(spark: SparkSession, stage_dir: str) -> list[dict]:
    try:
        rows = spark.read.json(f"{stage_dir}/*/_complete").collect()
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return []
    return [r.asDict() for r in rows]


def _load(spark: SparkSession, attempt_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: spark.read.parquet(f"{attempt_dir}/{n}") for n in names}


def _write_stage(
    spark: SparkSession, stage_dir: str, fp: str, tables: Mapping[str, DataFrame | Callable]
) -> dict[str, DataFrame]:
    """Write one attempt of a stage. Tables given as DataFrames are independent and
    are written together; a table given as a function is built, in order, from
    the tables already saved (so work done for one is not redone for the next)."""
    attempt = f"{stage_dir}/{uuid.uuid4().hex}"

    def save(name: str, df: DataFrame) -> tuple[str, DataFrame]:
        write_table(df, f"{attempt}/{name}")
        saved = spark.read.parquet(f"{attempt}/{name}")
        write_csv(saved, f"{attempt}/{name}_csv", compressed=True)
        return name, saved

    ready = {n: t for n, t in tables.items() if isinstance(t, DataFrame)}
    # Independent tables are separate jobs; submitting them together keeps the
    # cluster busy while a small one finishes.
    with ThreadPoolExecutor(max_workers=max(1, len(ready))) as pool:
        out = dict(pool.map(lambda item: save(*item), list(ready.items())))
    for name, build in tables.items():
        if name not in ready:
            out.update([save(name, build(out))])
    marker = spark.createDataFrame([(fp, attempt)], "fingerprint string, attempt string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{attempt}/_complete")
    return {n: out[n] for n in tables}


def clean(
    sources: Mapping[str, DataFrame],
    renames: Sequence[tuple[str, str]],
    fixes: DataFrame,
    recodes: DataFrame,
    out_dir: str,
    resume: bool = False,
    order_col: str = "line_no",
    upto: str | None = None,
) -> CleanerRun:
    """Merge, set aside repeated samples, fix facility positions and recode
    values, writing every stage (Parquet and CSV). With ``resume``, complete
    saved stages whose fingerprint still matches are reused; a stage after a
    recomputed one is always recomputed. The result is the same either way.
    ``upto`` names the last stage to run (all by default)."""
    if upto is not None and upto not in STAGE_TABLES:
        raise ValueError(f"unknown stage {upto!r}; stages are {list(STAGE_TABLES)}")
    spark = next(iter(sources.values())).sparkSession
    run = CleanerRun(out_dir)
    fp = _chain(
        "1",
        __version__,
        *[f"{label}={fingerprint(df)}" for label, df in sources.items()],
        json.dumps(list(renames)),
        order_col,
    )
    fps = {"1_merged": fp}
    fps["2_deduplicated"] = _chain(fps["1_merged"], "2")
    fps["3_coordinates"] = _chain(fps["2_deduplicated"], "3", fingerprint(fixes))
    fps["4_inspected"] = _chain(fps["3_coordinates"], "4", fingerprint(recodes))

    builders = {
        "1_merged": lambda t: {"merged": _by_facility(stages.merge(sources, renames, order_col))},
        "2_deduplicated": lambda t: _dedup_tables(t["merged"]),
        "3_coordinates": lambda t: _coordinate_tables(t["unique"], fixes),
        "4_inspected": lambda t: _inspect_tables(t["fixed"], recodes),
    }
    recomputed_before = False
    for stage, build in builders.items():
        stage_dir = f"{out_dir}/{stage}"
        reusable = None
        if resume and not recomputed_before:
            matches = [a for a in _complete_attempts(spark, stage_dir) if a["fingerprint"] == fps[stage]]
            if matches:
                reusable = sorted(matches, key=lambda a: a["attempt"])[0]["attempt"]
        if reusable is not None:
            run.tables.update(_load(spark, reusable, STAGE_TABLES[stage]))
            run.reused.append(stage)
            if stage == upto:
                break
            continue
        run.tables.update(_write_stage(spark, stage_dir, fps[stage], build(run.tables)))
        run.recomputed.append(stage)
        recomputed_before = True
        if stage == upto:
            break
    return run


def _by_facility(merged: DataFrame) -> DataFrame:
    """The same rows, sorted by facility within each file. Rows of one facility share their region,
    district, codes and position, so every table and export of the later stages, which keep
    this order, takes less room."""
    by = [c for c in (stages.FACILITY, stages.LINE_NO) if c in merged.columns]
    return merged.sortWithinPartitions(*by)


def _dedup_tables(merged: DataFrame) -> dict[str, DataFrame]:
    d = stages.deduplicate(merged)
    return {"unique": d.unique, "duplicated": d.duplicated, "duplicate_counts": d.counts}


def _coordinate_tables(unique: DataFrame, fixes: DataFrame) -> dict[str, DataFrame]:
    r = stages.reconcile(unique, fixes)
    return {"unmatched_fixes": r.unmatched, "fixed": r.fixed}


def _inspect_tables(fixed: DataFrame, recodes: DataFrame) -> dict:
    before = stages.text_form(fixed)
    return {
        "inspected_before_recodes": before,
        "inspected": lambda saved: stages.recode_text(saved["inspected_before_recodes"], recodes),
    }


def run_on_tables(
    spark: SparkSession, tables_dir: str, resume: bool = True, upto: str | None = None
) -> CleanerRun:
    """Run the cleaner on the tables of a folder, keeping its stages in a folder of
    the shared checkpoint area named after the tables folder, so later runs, in this
    session or another, reuse them."""
    out_dir = work_dir(spark, "cleaner", stable_key(tables_dir))
    return clean(
        yearly_sheets(spark, tables_dir),
        header_rename_rules(spark, tables_dir),
        read_table(spark, tables_dir, "coordinate_fixes"),
        read_table(spark, tables_dir, "value_recodes"),
        out_dir,
        resume=resume,
        upto=upto,
    )


def stage_table(spark: SparkSession, tables_dir: str, stage: str, table: str) -> DataFrame:
    """One table of a cleaner stage as written, running (or reusing) the stages up
    to it."""
    return run_on_tables(spark, tables_dir, resume=True, upto=stage).tables[table]


def _run(spark: SparkSession, tables_dir: str, resume: bool) -> CleanerRun:
    return run_on_tables(spark, tables_dir, resume=resume)


def clean_sample_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole cleaner afresh and return the inspected sample table."""
    return _run(spark, tables_dir, resume=False).tables["inspected"]


def resume_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rerun the cleaner, reusing complete saved stages that still match."""
    return _run(spark, tables_dir, resume=True).tables["inspected"]


#: Name of each saved table in ``stage_outputs``, and the cleaner's name for it.
SAVED_TABLES = {
    "merged": "merged",
    "unique": "unique",
    "duplicated": "duplicated",
    "counts": "duplicate_counts",
    "unmatched_fixes": "unmatched_fixes",
    "coordinates": "fixed",
    "inspected_text": "inspected_before_recodes",
    "inspected": "inspected",
}

SAVED_COLUMNS = {name: "string" for name in (
    "SOURCE", "LINE_NO", "SAMPLE_ID", "REGION", "DISTRICT", "HF_NAME", "LATITUDE", "LONGITUDE", "COLLECTION_DATE",
    "AGE", "REGION_CODE", "DISTRICT_CODE", "HF_CODE", "SEX", "NOTES", "len", "seq")} | {
    "LINE_NO": "bigint", "LATITUDE": "double", "LONGITUDE": "double", "len": "bigint", "seq": "bigint"}


def stage_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of every table that the cleaner's stages saved, under one set of columns, to
    check a resumed run stage by stage."""
    saved = run_on_tables(spark, tables_dir, resume=True).tables
    out = None
    for label, name in SAVED_TABLES.items():
        table = saved[name].withColumnsRenamed({"facility": "HF_NAME", "latitude": "LATITUDE", "longitude": "LONGITUDE"})
        rows = table.select(F.lit(label).alias("stage_table"), *(
            (F.col(c).try_cast(kind) if c in table.columns else F.lit(None).cast(kind)).alias(c)
            for c, kind in SAVED_COLUMNS.items()))
        out = rows if out is None else out.unionByName(rows)
    return out


def correction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell that a position correction or recode rule changed, with the rule and the
    text before and after it. Rounding and underscores alone are not listed."""
    saved = run_on_tables(spark, tables_dir, resume=True).tables
    fixes, recodes = (read_table(spark, tables_dir, name) for name in ("coordinate_fixes", "value_recodes"))
    logs = {
        "coordinate_fixes": coordinates.position_changes(
            saved["unique"], stages.FACILITY, stages.LAT, stages.LON, fixes, stages.KEYS),
        "value_recodes": values.recode_changes(saved["inspected_before_recodes"], recodes, stages.KEYS),
    }
    moved, recoded = (log.select(*stages.KEYS, F.lit(name).alias("rule_table"), "seq", "column_name", "old_value", "new_value")
                      for name, log in logs.items())
    return moved.unionByName(recoded)


def csv_export_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the cleaned table as CSV with header and read it back as text."""
    cleaned = resume_cleaning(spark, tables_dir)
    path = work_dir(spark, "csv_export") + "/cleaned_csv"
    write_csv(cleaned, path, compressed=True)
    schema = cleaned.schema
    text_schema = ", ".join(f"`{f.name}` string" for f in schema.fields)
    back = read_csv_export(spark, path, text_schema)
    return back.withColumn(stages.LINE_NO, F.col(stages.LINE_NO).cast("bigint"))


CLEANED_PAIRINGS = {
    "Region": ("REGION", "REGION_CODE"),
    "District": ("DISTRICT", "DISTRICT_CODE"),
    "HF_lat": ("HF_NAME", "LATITUDE"),
    "HF_long": ("HF_NAME", "LONGITUDE"),
    "coordinates": ("LATITUDE", "LONGITUDE"),
    "HF_codes": ("HF_CODE", "HF_NAME"),
}

CLEANED_LEVELS = ["REGION", "DISTRICT", "HF_NAME", "LATITUDE", "LONGITUDE"]


def audit_cleaned_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairing audit on the cleaned sample table, in SOURCE, LINE_NO order."""
    return integrity.pairing_violations(
        resume_cleaning(spark, tables_dir), stages.SAMPLE, CLEANED_PAIRINGS, stages.KEYS, keep=stages.KEYS
    )


def hierarchy_audit_cleaned_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hierarchy audit on the cleaned sample table, in SOURCE, LINE_NO order."""
    return integrity.hierarchy_violations(
        resume_cleaning(spark, tables_dir), stages.SAMPLE, CLEANED_LEVELS, stages.KEYS, keep=stages.KEYS
    )
