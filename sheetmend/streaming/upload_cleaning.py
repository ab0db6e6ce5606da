"""Keep the cleaned table of uploaded files current while files and correction rules arrive.

Three streams feed it: uploaded lines, position corrections and recode rules. Lines are
parsed once, as soon as their file's header is known, and kept under agreed column names as
they were uploaded. Cleaned rows are stored by the set of rules that cleaned them: while no rule
arrives, only new lines are cleaned; once one does, the parsed rows are cleaned again under
all rules, so that it makes no difference which came first.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sheetmend import __version__
from sheetmend.functions.text import csv_cells, strip_bom
from sheetmend.operators import values
from sheetmend.plans import stages
from sheetmend.plans.cleaner import fingerprint
from sheetmend.plans.landing import AGREED_COLUMNS, agreed_positions, with_number_positions
from sheetmend.runtime import lookup_join, nothing_there, stable_key, work_dir
from sheetmend.sources import landing
from sheetmend.sources.arrivals import arriving, current_run
from sheetmend.sources.tables import header_rename_rules, read_table
from sheetmend.streaming.batches import BatchTables
from sheetmend.streaming.cleaning_stream import among, repeated_ids
from sheetmend.streaming.landing_stream import RAGGED_SCHEMA, with_headers

_KEYS = ["file_name", "line_no"]
_ARRIVED = ", ".join(["file_name string", "line_no bigint", *[f"{c} string" for c in AGREED_COLUMNS]])
_SAMPLE = "__sample"


def _parsed(lines: DataFrame, renames: Sequence[tuple[str, str]]) -> DataFrame:
    """Lines with their cells and where their header has the agreed columns. Each header is
    read once, however many lines have it."""
    layouts = lines.select("header").distinct().withColumn("header_cells", csv_cells(strip_bom(F.col("header"))))
    layouts = layouts.withColumn("from_end", agreed_positions(F.col("header_cells"), renames))
    return lookup_join(lines, layouts, "header").withColumn("cells", csv_cells(F.col("line"))).withColumn(
        "well_formed", F.size("cells") == F.size("header_cells"))


def _take_up(store: BatchTables, batch: DataFrame, batch_id: int, renames: Sequence[tuple[str, str]]) -> None:
    if store.is_committed(batch_id):
        return
    batch = batch.persist()
    parsed = _parsed(batch, renames).persist()
    try:
        at = lambda i: F.col("from_end")[i]
        cell = lambda i: F.when(at(i) > 0, F.nullif(F.element_at("cells", -at(i)), F.lit("")))
        rows = parsed.where("well_formed").select(*_KEYS, *[cell(i).alias(c) for i, c in enumerate(AGREED_COLUMNS)])
        store.write(batch_id, {"arrived": rows, "repeated": repeated_ids(store, rows, batch_id),
                               "quarantine": landing.quarantine_of(parsed)})
    finally:
        parsed.unpersist()
        batch.unpersist()


def arrived_rules(rules: DataFrame, out_dir: str) -> DataFrame:
    """All rules that the stream ``rules`` has brought so far, in this run or an earlier one."""
    query = (
        rules.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True).start(f"{out_dir}/rules")
    )
    query.awaitTermination()
    try:
        return rules.sparkSession.read.schema(rules.schema).parquet(f"{out_dir}/rules")
    except AnalysisException as error:
        if not nothing_there(error):
            raise
        return rules.sparkSession.createDataFrame([], rules.schema)


def _cleaned(store: BatchTables, repeated: DataFrame, fixes: DataFrame, recodes: DataFrame) -> DataFrame:
    """The rows of all batches, cleaned under these rules; only those not yet stored as such
    are cleaned now."""
    def clean(rows: DataFrame) -> DataFrame:
        placed = with_number_positions(rows.withColumn(_SAMPLE, F.col(stages.SAMPLE)))
        text = values.text_cells(stages.reconcile(placed, fixes).fixed, keep=[*_KEYS, _SAMPLE])
        return stages.recode_text(text, recodes)

    done = BatchTables(store.spark, f"{store.root}/cleaned/{stable_key(fingerprint(fixes), fingerprint(recodes))}")
    last, before = store.last_batch(), done.last_batch()
    if last > before:
        rows = among(store.read("arrived", _ARRIVED, after=before), stages.SAMPLE, repeated, "left_anti")
        done.write(last, {"rows": clean(rows)})
    return done.read("rows", f"{_ARRIVED}, {_SAMPLE} string").select(*_KEYS, *AGREED_COLUMNS, _SAMPLE)


def run_upload_cleaning(
    lines: DataFrame, fixes: DataFrame, recodes: DataFrame, renames: Sequence[tuple[str, str]], out_dir: str
) -> dict[str, DataFrame]:
    """Take up all lines available in the stream ``lines``, clean them under the rules that
    ``arrived_rules`` gave, and stop.

    Returns the tables ``cleaned``, ``set_aside`` (rows of repeated sample IDs, as uploaded;
    null is one ID) and ``quarantine`` (lines with more or fewer cells than their header);
    the first two are written to a fresh folder under ``out_dir``. Calling again with the
    same ``out_dir`` resumes where the last run stopped, without loss or repeats.
    """
    spark = lines.sparkSession
    store = BatchTables(spark, f"{out_dir}/tables")
    query = (
        with_headers(lines).writeStream.foreachBatch(lambda df, batch_id: _take_up(store, df, batch_id, renames))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    repeated = store.read("repeated", f"{stages.SAMPLE} string").distinct()
    tables = {
        "cleaned": among(_cleaned(store, repeated, fixes, recodes), _SAMPLE, repeated, "left_anti").drop(_SAMPLE),
        "set_aside": among(store.read("arrived", _ARRIVED), stages.SAMPLE, repeated, "left_semi"),
    }
    current = f"{out_dir}/current/{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{current}/{name}")
    return {name: spark.read.parquet(f"{current}/{name}") for name in tables} | {
        "quarantine": store.read("quarantine", RAGGED_SCHEMA)}


def live_upload_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream uploaded lines and correction rules into the cleaned table of all uploads and
    return it. A later call takes up only lines and rules that are new. Rules that were
    changed or taken away are read afresh, without parsing the lines again; changed lines or
    rename rules start everything afresh."""
    renames = header_rename_rules(spark, tables_dir)
    progress = work_dir(spark, "upload_cleaning", stable_key(tables_dir, __version__, str(renames)))
    rules = {}
    for name in ("coordinate_fixes", "value_recodes"):
        table = read_table(spark, tables_dir, name)
        run = current_run({name: table}, f"{progress}/{name}")
        rules[name] = arrived_rules(arriving(spark, table.schema, f"{run}/inbox/{name}"), run)
    run = current_run({"lines": read_table(spark, tables_dir, "landing_lines")}, f"{progress}/lines")
    lines = arriving(spark, landing.LINE_SCHEMA, f"{run}/inbox/lines")
    return run_upload_cleaning(lines, rules["coordinate_fixes"], rules["value_recodes"], renames, run)["cleaned"]
