"""Streams give the batch result whatever the arrival order, batching and restarts."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from conftest import data_dir
from pyspark.sql import functions as F

from sheetmend.plans import audit, landing
from sheetmend.streaming import landing_stream, repeat_watch


def shuffled_parts(spark, source, folder, parts, seed, headers_last=False):
    """Write ``source`` as ``parts`` Parquet files of shuffled rows; returns their paths."""
    rows = source.collect()
    random.Random(seed).shuffle(rows)
    if headers_last:
        rows.sort(key=lambda r: r["line_no"] == 1)
    size = -(-len(rows) // parts)
    schema = source.toArrow().schema if hasattr(source, "toArrow") else None
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = [r.asDict() for r in rows[i * size : (i + 1) * size]]
        path = os.path.join(folder, f"part_{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=schema), path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_stream_survives_restarts(spark, scratch, folder):
    tables = data_dir(folder)
    lines = spark.read.parquet(f"{tables}/landing_lines.parquet")
    staged = os.path.join(scratch, "staged")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    # headers arrive after their data lines, in several batches
    parts = shuffled_parts(spark, lines, staged, 6, seed=7, headers_last=True)
    out = os.path.join(scratch, "out")
    for step, part in enumerate(parts):
        os.rename(part, os.path.join(incoming, os.path.basename(part)))
        if step % 2 == 1 or step == len(parts) - 1:
            store = landing_stream.run_landing_stream(spark, incoming, out, max_files_per_trigger=1)
    got = Counter(tuple(r) for r in landing_stream.ingested_cells(store).collect())
    want = Counter(tuple(r) for r in landing.ingest_landing_files(spark, tables).collect())
    assert got == want
    ragged = Counter(tuple(r) for r in landing_stream.quarantined_lines(store).collect())
    assert ragged == Counter(tuple(r) for r in landing.landing_ragged_lines(spark, tables).collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_repeat_watch_in_any_order(spark, scratch, folder):
    tables = data_dir(folder)
    sheet = spark.read.parquet(f"{tables}/audit_sheet.parquet")
    folder = os.path.join(scratch, "in")
    shuffled_parts(spark, sheet, folder, 5, seed=3)
    out = os.path.join(scratch, "out")
    store = repeat_watch.run_repeat_watch(spark, folder, sheet.schema, out, max_files_per_trigger=2)
    got = {(r["line_no"], r["Sample_ID"]) for r in repeat_watch.repeats(store).collect()}
    want = {(r["line_no"], r["Sample_ID"]) for r in audit.repeated_samples(spark, tables).collect()}
    assert got == want
    firsts = repeat_watch.repeats(store).groupBy("Sample_ID").agg(F.min("first_line_no")).collect()
    smallest = {
        r[0]: r[1] for r in sheet.groupBy("Sample_ID").agg(F.min("line_no")).collect()
    }
    assert all(smallest[s] == f for s, f in firsts)
    # a second run with the same progress adds nothing
    again = repeat_watch.run_repeat_watch(spark, folder, sheet.schema, out)
    assert repeat_watch.repeats(again).count() == len(want)
