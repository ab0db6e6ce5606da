"""Group near copies of documents by the distance of their SimHash fingerprints.

Close fingerprints are found by anchor points. The words of a perfect covering
code, the binary Golay code, are the anchors: each 23-bit value lies within 3 bits
of exactly one. A fingerprint belongs to its nearest anchor and is also sent to
every anchor within 3 bits plus the distance sought, so two close ones meet at
the first one's anchor and are compared there.

A fingerprint's 64 bits make two such blocks and 18 more bits. If two
fingerprints differ in few bits, they differ in fewer still within one of the
blocks, and only that many need to be bridged.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.llm.components import component_roots
from sheetmend.llm.hashing import row_ranges, text_buffer
from sheetmend.runtime import checkpoint_root

#: Generator polynomial of the Golay code, its length and the bits it adds.
_GOLAY, _LENGTH, _CHECK = 0b101011100011, 23, 11

_BLOCKS = ((0, 23), (23, 23), (46, 18))


def _flips(bits: int, most: int) -> np.ndarray:
    """Every value with at most so many of its bits set."""
    return np.array([sum(1 << i for i in c) for n in range(most + 1) for c in combinations(range(bits), n)], np.int64)


def _remainder(values: np.ndarray) -> np.ndarray:
    for i in range(_LENGTH - 1, _CHECK - 1, -1):
        values = values ^ ((values >> i & 1) * (_GOLAY << (i - _CHECK)))
    return values


def _errors() -> np.ndarray:
    """For each remainder, the bits to flip to reach the nearest word of the code."""
    flips = _flips(_LENGTH, 3)
    out = np.zeros(1 << _CHECK, np.int64)
    out[_remainder(flips)] = flips
    return out


def _anchors(values: np.ndarray, bits: int, reach: int, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the value and anchor, for every anchor within the covering radius plus
    ``reach``; each value's nearest one comes first."""
    if bits != _LENGTH:
        return np.arange(len(values)), values
    near = values[:, None] ^ _flips(_LENGTH, reach)
    near ^= errors[_remainder(near)]
    own, rest = near[:, :1], np.sort(near[:, 1:], axis=1)
    new = (rest != own) & np.diff(rest, axis=1, prepend=-1).astype(bool)
    index = np.nonzero(new)[0]
    return np.r_[np.arange(len(values)), index], np.r_[own[:, 0], rest[new]]


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """The 64-bit SimHash of every text, as ``doc_id`` (any type, returned as it is) and
    ``fingerprint`` (a signed number).

    A to Z count as lower case; words are what ASCII blanks part. Each run of
    ``shingle`` words, repeats included, votes with the bits of its XXH64 (seed 42).
    A text of fewer words votes once, as a whole; one without words or null has 0.
    """
    def printed(batches):
        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            for i, j in row_ranges(bounds):
                digests, counts = [], []
                for k in range(i, j):
                    words = data[bounds[k] : bounds[k + 1]].tobytes().lower().split()
                    ends = np.cumsum([len(w) + 1 for w in words]).tolist() if words else []
                    whole, starts = b" ".join(words), [0, *ends]
                    last = ends[shingle - 1 :] or ends[-1:]
                    digests += [xxhash.xxh64_digest(whole[a : b - 1], 42) for a, b in zip(starts, last)]
                    counts.append(len(last))
                counts = np.array(counts)
                votes = np.zeros((j - i, 64), np.int64)
                if digests:
                    bits = np.unpackbits(np.frombuffer(b"".join(digests), np.uint8)).reshape(-1, 64)
                    at = np.cumsum(np.r_[0, counts[:-1]])[counts > 0]
                    votes[counts > 0] = np.add.reduceat(bits, at, axis=0, dtype=np.int32)
                prints = np.packbits(2 * votes > counts[:, None], axis=1).view(">i8").ravel().astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(prints)], names=["doc_id", "fingerprint"])

    out = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(printed, out)


def _linked(own: np.ndarray, every: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what close pairs join: each fingerprint to one of its group.

    ``own`` are the indices of those to compare with all."""
    parent = np.arange(len(every))
    step = max(1, (1 << 21) // len(every))
    for low in range(0, len(own), step):
        close = np.bitwise_count(every[own[low : low + step], None] ^ every[None]) <= max_bits
        for row in np.flatnonzero(close.sum(axis=1) > 1):
            roots = parent[np.flatnonzero(close[row])]
            while (parent[roots] != roots).any():
                roots = parent[roots]
            parent[roots] = roots.min()
    while (parent[parent] != parent).any():
        parent = parent[parent]
    moved = np.flatnonzero(parent != np.arange(len(every)))
    return every[moved], every[parent[moved]]


def _close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join all that close pairs join."""
    reach = (max(0, max_bits - 1) // 2, max(0, max_bits - 2) // 2, 0)

    def placed(batches):
        errors = _errors()
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for block, (shift, bits) in enumerate(_BLOCKS):
                part = (values >> np.uint64(shift)).astype(np.int64) & ((1 << bits) - 1)
                index, anchor = _anchors(part, bits, reach[block], errors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor * 4 + block), pa.array(values[index].view(np.int64)),
                     pa.array(np.arange(len(index)) < len(values))], names=["anchor", "fingerprint", "nearest"])

    def compared(table):
        anchors = table.column("anchor").to_numpy()
        order = np.argsort(anchors, kind="stable")
        every = table.column("fingerprint").to_numpy()[order].view(np.uint64)
        nearest = table.column("nearest").to_numpy()[order]
        cuts = np.r_[np.flatnonzero(np.diff(anchors[order], prepend=-1)), len(order)]
        links = [_linked(np.flatnonzero(nearest[i:j]), every[i:j], max_bits)
                 for i, j in zip(cuts, cuts[1:]) if j - i > 1 and nearest[i:j].any()]
        a, b = (np.concatenate(x) if links else every[:0] for x in (list(zip(*links)) or [(), ()]))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    # a task takes many anchors at a time, but never all
    n = 4 * int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (prints.mapInArrow(placed, "anchor long, fingerprint long, nearest boolean")
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(n))).applyInArrow(compared, "a long, b long"))


def near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in at most ``max_bits`` bits, directly or
    through others.

    Takes ``doc_id`` (any orderable type) and ``text``; other columns are ignored.
    Returns ``doc_id, fingerprint`` (see ``fingerprints``) and ``component_id``, the
    smallest id of the group; one row per input row. Texts without words have
    fingerprint 0 and so are one group, with whatever lies close to 0. A null id is
    skipped as a group's smallest unless the group has no other. An empty table
    gives an empty result.

    Equal fingerprints are compared once, however many documents have them.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = component_roots(_close_pairs(distinct.select("fingerprint"), max_bits))
    rooted = (distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    groups = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
