"""Ingest uploaded CSV lines as a stream into the same text cells as the batch
ingest.

Lines arrive in any order and batches; a file's data lines may come before its
header. Each file's header is kept in the stream's state, and so are the data lines
that wait for it, until it arrives. A batch therefore only touches the files that
have lines in it, however many batches there were before. Well-formed lines become
cells; lines whose cell count differs from the header go to quarantine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetmend import __version__
from sheetmend.functions.text import csv_cells, strip_bom
from sheetmend.runtime import stable_key, work_dir
from sheetmend.sources import landing
from sheetmend.sources.arrivals import arriving, current_run
from sheetmend.sources.tables import read_table
from sheetmend.streaming.batches import BatchTables

CELL_SCHEMA = "file_name string, line_no bigint, position int, column_name string, value string"
RAGGED_SCHEMA = "file_name string, line_no bigint, line string, header_cells int, line_cells int"

#: A file's lines are dealt to this many keys, each with the header, so that a file with a
#: large share of all lines is not held by one task.
SHARES = 32

_HEADED_SCHEMA = "file_name string, line_no bigint, line string, header string"
_STATE_SCHEMA = "header string, line_nos array<bigint>, lines array<string>"


def _with_header(key: tuple, frames: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """One share of a file's lines with the file's header, once it is known; until then
    they are kept in the state."""
    header, numbers, lines = state.get if state.exists else (None, [], [])
    waiting = [pd.DataFrame({"line_no": numbers, "line": lines})] if len(numbers) else []
    for frame in frames:
        first = frame["line_no"] == 1
        if header is None and first.any():
            header = frame["line"][first].iloc[0]
        waiting.append(frame.loc[~first, ["line_no", "line"]])
        if header is not None:
            for held in waiting:
                yield held.assign(file_name=key[0], header=header)[["file_name", "line_no", "line", "header"]]
            waiting = []
    kept = pd.concat(waiting) if waiting else pd.DataFrame({"line_no": [], "line": []})
    state.update((header, kept["line_no"].astype("int64").tolist(), kept["line"].tolist()))


def with_headers(lines: DataFrame) -> DataFrame:
    """Filled data lines with their file's header line, as soon as both have arrived."""
    is_header = F.col("line_no") == 1
    share = F.when(is_header, F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(
        F.array(F.pmod(F.hash("line_no"), F.lit(SHARES))))
    return (
        lines.where(is_header | (F.col("line") != ""))
        .select("file_name", "line_no", "line", F.explode(share).alias("share"))
        .groupBy("file_name", "share")
        .applyInPandasWithState(_with_header, _HEADED_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    )


def _process(store: BatchTables, batch: DataFrame, batch_id: int) -> None:
    if store.is_committed(batch_id):
        return
    parsed = batch.select(
        "file_name", "line_no", "line",
        csv_cells(strip_bom(F.col("header"))).alias("header_cells"), csv_cells(F.col("line")).alias("cells"),
    ).withColumn("well_formed", F.size("cells") == F.size("header_cells")).persist()
    try:
        store.write(batch_id, {"cells": landing.cells_of(parsed), "quarantine": landing.quarantine_of(parsed)})
    finally:
        parsed.unpersist()


def run_landing_stream(
    spark: SparkSession, source_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> BatchTables:
    """Ingest all Parquet lines available in the folder ``source_dir`` and stop.

    Progress lives in ``<out_dir>/checkpoint``; calling again with the same
    ``out_dir`` resumes where the last run stopped, without loss or repeats.
    """
    store = BatchTables(spark, f"{out_dir}/tables")
    lines = arriving(spark, landing.LINE_SCHEMA, source_dir, max_files_per_trigger)
    query = (
        with_headers(lines)
        .writeStream.foreachBatch(lambda df, bid: _process(store, df, bid))
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return store


def ingested_cells(store: BatchTables) -> DataFrame:
    """All cells written so far."""
    return store.read("cells", CELL_SCHEMA)


def quarantined_lines(store: BatchTables) -> DataFrame:
    """All quarantined lines written so far."""
    return store.read("quarantine", RAGGED_SCHEMA)


def incremental_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the uploaded lines into text cells and return the cells written so far. A
    later call takes up only lines that are new, also of a table whose file was rewritten."""
    progress = work_dir(spark, "landing_stream", stable_key(tables_dir, __version__))
    run = current_run({"lines": read_table(spark, tables_dir, "landing_lines")}, progress)
    return ingested_cells(run_landing_stream(spark, f"{run}/inbox/lines", run))
