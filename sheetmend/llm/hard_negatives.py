"""Mine hard negatives for training embedding models: vectors of another label that score
nearly as high with an anchor as the anchor's best matches of its own label.

Every vector is rotated and kept as one bit for each dimension, with its length and how well
the bits align with it. A few bit counts then give the score with an anchor up to an error
that the Cauchy-Schwarz inequality bounds for sure. Only vectors whose interval can still
matter are scored exactly, on integers, so the result is that of a full comparison.

Anchors are a stated query set. Blocks of them meet blocks of vectors, each pair of blocks
in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmend.runtime import materialized

#: An anchor's rotated components are rounded to this many bits for the estimate.
_PLANES = 6


def _rotation(size: int) -> np.ndarray:
    """The same random rotation in every task."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=1)
    wide = np.zeros((len(bits), -(-packed.shape[1] // 8) * 8), np.uint8)
    wide[:, : packed.shape[1]] = packed
    return wide.view(np.uint64)


def _encoded(batch: pa.RecordBatch, size: int, scale: int, rotation: np.ndarray) -> pa.RecordBatch:
    """Vectors as integers, with their bits, length and alignment."""
    lists = batch.column("embedding")
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    vectors = np.zeros((len(lengths), size), np.int64)
    vectors[np.arange(size) < lengths[:, None]] = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    turned = vectors @ rotation
    norm = np.sqrt(np.square(turned).sum(1))
    aligned = np.abs(turned).sum(1) / np.maximum(norm, 1e-300) / math.sqrt(size)
    binary = lambda rows: pa.array([x.tobytes() for x in rows], pa.binary())
    return pa.RecordBatch.from_arrays(
        [batch.column("row"), batch.column("vec_id"), batch.column("label"), batch.column("anchor"), binary(vectors),
         binary(_words(turned > 0)), pa.array(norm), pa.array(np.minimum(aligned, 1))],
        names=["row", "vec_id", "label", "anchor", "vector", "code", "norm", "aligned"])


class _Block:
    """The vectors of one block, with what the estimates need."""

    def __init__(self, table: pa.Table, size: int) -> None:
        column = lambda name: table.column(name).to_numpy()
        joined = lambda name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind).reshape(len(table), -1)
        self.row, self.vec_id, self.norm = column("row"), column("vec_id"), column("norm")
        self.vectors, self.codes = joined("vector", np.int64), joined("code", np.uint64)
        self.size = size
        self.ones = np.bitwise_count(self.codes).sum(1, dtype=np.int64)
        self.center = self.norm * column("aligned")
        self.spread = self.norm * np.sqrt(np.maximum(1 - np.square(column("aligned")), 0))

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each vector can have with a rotated anchor."""
        low, step = turned.min(), max(np.ptp(turned) / ((1 << _PLANES) - 1), 1e-300)
        level = np.rint((turned - low) / step).astype(np.int64)
        rounded = low + step * level
        planes = _words((level >> np.arange(_PLANES)[:, None]) & 1 == 1)
        counted = sum((np.bitwise_count(self.codes & plane).sum(1, dtype=np.int64) << j) for j, plane in enumerate(planes))
        along = (low * (2 * self.ones - self.size) + step * (2 * counted - level.sum())) / math.sqrt(self.size)
        across = np.sqrt(np.maximum(np.square(rounded).sum() - np.square(along), 0))
        rest = np.sqrt(np.square(turned - rounded).sum()) + 1e-9 * np.sqrt(np.square(turned).sum())
        middle, half = self.center * along, self.spread * across + self.norm * rest + 1e-6
        return middle - half, middle + half

    def best(self, among: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
        """The places in ``among`` of the highest scores, equal ones by id."""
        if len(among) > 4 * count:  # ties with the last one stay in
            least = np.partition(scores, len(scores) - count)[len(scores) - count]
            few = np.flatnonzero(scores >= least)
        else:
            few = np.arange(len(among))
        own = among[few]
        return few[np.lexsort((self.row[own], self.vec_id[own], -scores[few]))[:count]]


def _positives(block: _Block, same: np.ndarray, anchor: np.ndarray, turned: np.ndarray, count: int) -> Iterator[tuple]:
    """The best vectors of the anchor's own label in a block: row, id and score."""
    own = np.flatnonzero(same)
    if len(own) > count:
        low, high = (x[own] for x in block.bounds(turned))
        own = own[high >= np.partition(low, len(low) - count)[len(low) - count]]
    scores = block.vectors[own] @ anchor
    for i in block.best(own, scores, count):
        yield int(block.row[own[i]]), int(block.vec_id[own[i]]), int(scores[i])


def _negatives(block: _Block, other: np.ndarray, anchor: np.ndarray, turned: np.ndarray, positives: list[dict], count: int,
               percent: int) -> Iterator[tuple]:
    """The best vectors of other labels in a block for each positive: its row, id and score,
    then the vector's."""
    wanted = [p["score"] for p in positives if p["score"] >= 0]
    if not wanted:
        return
    low, high = block.bounds(turned)
    near = np.flatnonzero(other & (100 * high >= percent * min(wanted)) & (low <= max(wanted)))
    scores = block.vectors[near] @ anchor
    for p in positives:
        fits = np.flatnonzero((100 * scores >= percent * p["score"]) & (scores <= p["score"]))
        for i in block.best(near[fits], scores[fits], count):
            k = near[fits[i]]
            yield p["row"], p["vec_id"], p["score"], int(block.row[k]), int(block.vec_id[k]), int(scores[fits[i]])


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
    block_rows: int = 8192, block_anchors: int = 2048,
) -> DataFrame:
    """For each anchor and each of its best ``positives`` vectors of the same label, the best
    ``negatives`` vectors of other labels that score at least ``least_percent`` of the
    positive's score and not more than it.

    Takes ``vec_id``, ``embedding`` (numbers) and ``label``; other columns are only seen by
    ``is_anchor``. Components are multiplied by ``scale`` and rounded down; a score is their
    integer inner product, which must fit 64 bits. Higher scores come first, equal ones by
    smaller id. Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``; all positives and negatives if there are fewer, and no
    row for a positive without negatives.

    Rows without an id, label or embedding, and those with a component that is null or not
    finite, take no part. Of two embeddings the shorter reads as if it went on with zeros.
    Repeated rows are vectors of their own, so one can be another's positive. An empty table
    gives an empty result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.col("label").cast("string"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>"))
    size = max(used.agg(F.max(F.size("embedding"))).first()[0] or 1, 1)

    def encode(batches):
        rotation = _rotation(size)
        for batch in batches:
            yield _encoded(batch, size, scale, rotation)

    # saved, since the row numbers must hold
    held = materialized(used.mapInArrow(encode, (
        "row long, vec_id long, label string, anchor boolean, vector binary, code binary, norm double, aligned double")))
    n_rows, n_anchors = held.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, parts = max(-(-n_rows // block_rows), 1), max(-(-n_anchors // block_anchors), 1)
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    by_block = held.withColumn("block", dealt(blocks)).withColumn("part", each(parts)).groupBy("block", "part")
    # named anew, as both sides of a cogroup come from one table
    anchors = held.where("anchor").select(*(F.col(c).alias(c) for c in ("row", "vec_id", "label", "vector")), dealt(parts).alias("part"))

    def compared(queries: DataFrame, search, columns: str) -> DataFrame:
        """What ``search`` finds for every anchor in every block."""
        names = [c.split()[0] for c in columns.split(", ")]

        def run(table: pa.Table, own: pa.Table) -> pa.Table:
            found = []
            if len(table) and len(own):
                block, rotation = _Block(table, size), _rotation(size)
                kinds = pc.unique(own.column("label"))
                kind = pc.fill_null(pc.index_in(table.column("label"), value_set=kinds), -1).to_numpy()
                for q, k in zip(own.to_pylist(), pc.index_in(own.column("label"), value_set=kinds).to_pylist()):
                    anchor = np.frombuffer(q["vector"], np.int64)
                    found += [(q["row"], q["vec_id"], *x) for x in search(block, kind == k, q, anchor, anchor @ rotation)]
            return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, zip(*found) if found else [[]] * len(names))})

        replicated = queries.withColumn("block", each(blocks)).groupBy("block", "part")
        return by_block.cogroup(replicated).applyInArrow(run, columns)

    def top(found: DataFrame, count: int, score: str, vec_id: str, row: str, *of: str) -> DataFrame:
        order = Window.partitionBy(*of).orderBy(F.desc(score), vec_id, row)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    matches = compared(anchors, lambda block, same, q, anchor, turned: _positives(
        block, same & (block.row != q["row"]), anchor, turned, positives),
        "anchor_row long, anchor_id long, row long, vec_id long, score long")
    best = top(matches, positives, "score", "vec_id", "row", "anchor_row").groupBy(F.col("anchor_row").alias("row")).agg(
        F.collect_list(F.struct("row", "vec_id", "score")).alias("positives"))
    found = compared(anchors.join(best, "row"), lambda block, same, q, anchor, turned: _negatives(
        block, ~same, anchor, turned, q["positives"], negatives, least_percent),
        "anchor_row long, anchor_id long, positive_row long, positive_id long, positive_score long, "
        "row long, negative_id long, negative_score long")
    return top(found, negatives, "negative_score", "negative_id", "row", "anchor_row", "positive_row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
