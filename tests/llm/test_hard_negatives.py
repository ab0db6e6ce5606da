"""Hard negatives against a full comparison in plain Python."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sheetmend.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, code int, rank int"


def compared(rows):
    """Every anchor against every row. Anchors have an even id."""
    used = [(n, i, label, [math.floor(256 * x) for x in v]) for n, (i, v, label) in enumerate(rows)
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    for n, anchor, label, v in used:
        if anchor % 2:
            continue
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i, m, other) for m, i, other, w in used if m != n)
        for p, positive, _, _ in [x for x in scores if x[3] == label][:5]:
            near = [x for x in scores if x[3] != label and 80 * -p <= 100 * -x[0] <= 100 * -p][:5]
            yield from ((anchor, positive, k, x[1], -p, -x[0]) for k, x in enumerate(near, 1))


@pytest.mark.parametrize("size", [3, 70])
def test_equals_a_full_comparison(spark, size):
    rng = random.Random(size)
    centers = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(3)]
    # vectors round a few centres, so that many scores are close; with copies, ties and broken rows
    rows = [(i, [float(round(x + rng.gauss(0, 0.3), 2)) for x in rng.choice(centers)], rng.randrange(4)) for i in range(90)]
    rows += [(100, rows[0][1], 1)] * 12 + [(i, rows[0][1], 2) for i in range(200, 212)] + [(300, [0.0] * size, 1), (301, [], 1)]
    rows += [(302, None, 1), (304, rows[1][1], None), (None, rows[1][1], 1), (306, [None] + rows[1][1][1:], 1),
             (308, [math.nan] * size, 1), (310, [math.inf] * size, 1), (312, [0.5], 3)]
    # as floats hold them
    table = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(3)
    held = [(r.vec_id, r.embedding, r.label) for r in table.collect()]
    got = mine_hard_negatives(table, F.col("vec_id") % 2 == 0, block_rows=40, block_anchors=16)
    want = sorted(compared(held))
    assert sorted(map(tuple, got.collect())) == want and len(want) > 100


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 2 == 0).collect() == []
