"""Find documents that contain passages of benchmark items.

The method is winnowing. Every window of ``words`` consecutive words is
represented by the smallest hash among its shorter word runs, so neighbouring
windows mostly share one fingerprint and each shared span of ``words`` words or
more is sure to meet. Fingerprints that documents share with the items are
extended to the whole window and compared word for word.

The items are the query set: they are compared in blocks of bounded size, each
sent to the executors once, against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.llm.hashing import BYTE_VALUES, PieceHashes, row_ranges, sliding_min, text_buffer
from sheetmend.runtime import materialized

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[48:58] = _IN_WORD[97:123] = _IN_WORD[128:] = True


class _Words:
    """The words of some texts: digits, letters a to z in either case, and all characters
    beyond ASCII."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data = _LOWER[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = _IN_WORD[self.data]
        change = np.zeros(len(data) + 1, bool)
        change[0], change[1:] = inside[0], inside[1:] != inside[:-1]
        # a word ends where its text ends, even if the next text begins with one
        joined = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
        joined = np.unique(joined[inside[joined] & inside[joined - 1]])
        edges = np.sort(np.concatenate([np.flatnonzero(change), joined, joined]))
        self.starts, self.ends = edges[::2], edges[1::2]
        #: index of each text's first word, with the end last
        self.bounds = np.searchsorted(self.starts, bounds)
        self.hashes = PieceHashes(PieceHashes(BYTE_VALUES[self.data]).of(self.starts, self.ends))

    def runs(self, words: int) -> np.ndarray:
        """The first word of each run of so many words within one text."""
        last = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(len(self.starts)) + words <= last)

    def text(self, first: int, words: int) -> bytes:
        return b" ".join(self.data[i:j].tobytes() for i, j in zip(
            self.starts[first : first + words], self.ends[first : first + words]))


class _Items:
    """One block of items: all their windows by hash, with the items that hold each."""

    def __init__(self, items: list[tuple[str, str]], words: int, short: int) -> None:
        self.words, self.short = words, short
        self.names = [name for name, _ in items]
        parsed = _Words(*text_buffer(pa.array([text for _, text in items], pa.string())))
        counts = np.diff(parsed.bounds)
        self.windows = {}
        for size in {min(int(n), words) for n in counts if n}:
            first = parsed.runs(size)
            item = np.searchsorted(parsed.bounds, first, "right") - 1
            keep = (counts[item] == size) | (size == words)
            first, item = first[keep], item[keep]
            hashes = parsed.hashes.of(first, first + size)
            order = np.argsort(hashes, kind="stable")
            at = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0])
            self.windows[size] = (
                hashes[order][at], [parsed.text(i, size) for i in first[order][at]],
                [np.unique(x) for x in np.split(item[order], at[1:])])
            if size == words:
                self.prints = np.unique(_fingerprints(parsed, words, short)[first])


def _fingerprints(parsed: _Words, words: int, short: int) -> np.ndarray:
    """The smallest hash of a run of ``short`` words in the window from each word on."""
    return sliding_min(parsed.hashes.every(short), words - short + 1)


def _found(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """The index of each value in a sorted array, or -1."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    return np.where(among[at] == values, at, -1)


def _hits(parsed: _Words, items: _Items) -> Iterator[tuple[int, int, np.ndarray]]:
    """First word, number of words and items of each window of an item in the texts."""
    for size, (hashes, texts, holders) in items.windows.items():
        first = parsed.runs(size)
        if not len(first):
            continue
        if size == items.words:
            prints = _fingerprints(parsed, items.words, items.short)
            new = np.r_[True, prints[1:] != prints[:-1]]
            shared = (_found(prints[new], items.prints) >= 0)[np.cumsum(new) - 1]
            first = first[shared[first]]
        at = _found(parsed.hashes.of(first, first + size), hashes)
        first, at = first[at >= 0], at[at >= 0]
        same = {}
        for word, window in zip(first.tolist(), at.tolist()):
            if window not in same:
                same[window] = parsed.text(word, size) == texts[window]
            if same[window]:
                yield word, size, holders[window]


def _searched(batch: pa.RecordBatch, items: _Items) -> Iterator[pa.RecordBatch]:
    data, bounds = text_buffer(batch.column("text"))
    for i, j in row_ranges(bounds):
        parsed = _Words(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i])
        change = np.zeros(len(parsed.starts) + 1, np.int64)
        found = [set() for _ in range(j - i)]
        for word, size, holders in _hits(parsed, items):
            change[word] += 1
            change[word + size] -= 1
            found[np.searchsorted(parsed.bounds, word, "right") - 1].update(holders.tolist())
        hit = np.cumsum(change[:-1]) > 0
        starts, ends = [], []
        for a, b in zip(parsed.bounds, parsed.bounds[1:]):
            edges = np.flatnonzero(np.diff(hit[a:b], prepend=False, append=False))
            starts.append(edges[::2])
            ends.append(edges[1::2])
        names = [sorted({items.names[x] for x in own}) for own in found]
        yield pa.RecordBatch.from_arrays([
            batch.column("row").slice(i, j - i), batch.column("doc_id").slice(i, j - i), pa.array(np.diff(parsed.bounds), pa.int64()),
            pa.array(starts, pa.list_(pa.int64())), pa.array(ends, pa.list_(pa.int64())),
            pa.array(names, pa.list_(pa.string()))], names=["row", "doc_id", "n_words", "starts", "ends", "items"])


def find_contamination(docs: DataFrame, items: DataFrame, words: int = 10, short: int = 5,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Find every word of each document that lies in ``words`` consecutive words of an item.

    ``docs`` has ``doc_id`` (any type, returned as it is) and ``text``; ``items`` has
    ``item_id`` and ``text``; other columns are ignored. Words are compared in lower
    case (A to Z only) without what stands between them. An item of fewer words must
    occur as a whole; one without words never does. Returns one row per document:
    ``doc_id, n_words, starts, ends`` (the runs of hit words, by word number) and
    ``items`` (sorted ids, as text, of the items found).

    Null texts have no words; items that share an id are one item, and a null id
    reads as ''. Repeated documents are searched each for themselves. Without
    documents the result is empty; without items nothing is hit.

    ``block_bytes`` bounds the item text that one task holds; beyond it, documents are
    written once with a number for each row and read again for every block.
    """
    spark = docs.sparkSession
    queries = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                           F.col("text").cast("string")).where("text is not null").distinct()
    total = queries.agg(F.sum(F.octet_length("text") + F.length("item_id") + 16)).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    own = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    if blocks > 1:  # another read could number the rows anew
        own = materialized(own)
    out = T.StructType([
        T.StructField("row", T.LongType()),
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("n_words", T.LongType()),
        T.StructField("starts", T.ArrayType(T.LongType())), T.StructField("ends", T.ArrayType(T.LongType())),
        T.StructField("items", T.ArrayType(T.StringType()))])
    results = []
    for block in range(blocks):
        held = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = spark.sparkContext.broadcast(
            _Items([tuple(x) for x in held.toLocalIterator()], words, short))

        def search(batches, index=index):
            for batch in batches:
                yield from _searched(batch, index.value)

        results.append(own.mapInArrow(search, out))
    return (results[0] if blocks == 1 else _merged(results, out)).drop("row")


def _merged(results: list[DataFrame], out: T.StructType) -> DataFrame:
    """One row per document from the results of several blocks, which number rows alike."""
    together = results[0]
    for other in results[1:]:
        together = together.unionByName(other)
    listed = lambda name: F.flatten(F.collect_list(name)).alias(name)
    by_row = together.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), listed("starts"), listed("ends"),
        F.array_sort(F.array_distinct(listed("items"))).alias("items"))

    def join_runs(batches):
        for batch in batches:
            runs = [_joined(np.array(a, np.int64), np.array(z, np.int64))
                    for a, z in zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {name: pa.array([r[i] for r in runs], pa.list_(pa.int64())) for i, name in enumerate(("starts", "ends"))}
            yield pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])

    return by_row.mapInArrow(join_runs, out)


def _joined(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs that overlap or touch as one."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.r_[True, starts[1:] > reach[:-1]])
    return starts[first], reach[np.r_[first[1:] - 1, len(reach) - 1]]
