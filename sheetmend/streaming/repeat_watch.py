"""Watch a text sheet as a stream and flag lines whose sample ID appeared on an
earlier line (a smaller line number, whatever the arrival order).

Each micro-batch stores its ``(line_no, sample)`` pairs. The first line of a sample is
the smallest line number over all committed batches; the flagged lines are all other
lines of the sample. More lines only make the smallest number smaller, so a line flagged
once stays flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend import __version__
from sheetmend.operators.duplicates import first_occurrences
from sheetmend.runtime import lookup_join, null_safe_on, stable_key, work_dir
from sheetmend.sources.arrivals import arriving, current_run
from sheetmend.sources.tables import read_table
from sheetmend.streaming.batches import BatchTables

ROW_SCHEMA = "line_no bigint, sample string"


def _process(store: BatchTables, batch: DataFrame, batch_id: int, id_col: str) -> None:
    if store.is_committed(batch_id):
        return
    rows = batch.select("line_no", F.col(id_col).alias("sample"))
    store.write(batch_id, {"rows": rows})


def run_repeat_watch(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | str,
    out_dir: str,
    id_col: str = "Sample_ID",
    max_files_per_trigger: int | None = None,
) -> BatchTables:
    """Process all Parquet rows available in the folder ``source_dir`` and stop; calling
    again with the same ``out_dir`` resumes from the recorded progress."""
    store = BatchTables(spark, f"{out_dir}/tables")
    query = (
        arriving(spark, schema, source_dir, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, bid: _process(store, df, bid, id_col))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def repeats(store: BatchTables, id_col: str = "Sample_ID") -> DataFrame:
    """Lines whose sample appeared on a smaller line number:
    ``(line_no, <id_col>, first_line_no)``."""
    rows = store.read("rows", ROW_SCHEMA)
    firsts = first_occurrences(rows, "sample", F.col("line_no"))
    joined = lookup_join(rows, firsts, null_safe_on(rows, firsts, [("sample", "__first_key")]), "inner")
    return joined.where(F.col("line_no") > F.col("__first_order")).select(
        "line_no", F.col("sample").alias(id_col), F.col("__first_order").alias("first_line_no")
    )


def streaming_repeat_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the audit sheet and return the repeated-sample lines found so far. A later
    call takes up only rows that are new, also of a table whose file was rewritten."""
    sheet = read_table(spark, tables_dir, "audit_sheet").select("line_no", "Sample_ID")
    progress = work_dir(spark, "repeat_watch", stable_key(tables_dir, __version__))
    run = current_run({"audit_sheet": sheet}, progress)
    return repeats(run_repeat_watch(spark, f"{run}/inbox/audit_sheet", sheet.schema, run))
