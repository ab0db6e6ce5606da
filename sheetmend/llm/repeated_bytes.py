"""Find byte strings that already occur in an earlier document, and cut them out.

The method is prefix-free parsing. A rolling hash picks trigger strings so
densely that every string of ``min_length`` bytes holds one; the text between
two triggers is a phrase. Highly repetitive text has few distinct phrases, and
one comparison settles all copies of a phrase:

1. Documents are dealt to parts. Each part lists its triggers once, with the
   first document that has it and a fingerprint of the surrounding phrase.
2. Per trigger, one answer tells each part whether its document is the first of
   all, and whether the trigger has several surroundings.
3. Only where surroundings differ (at the ends of copied passages) are the
   ``min_length``-byte prefixes of the phrases' suffixes put in order and
   compared, in the same way.

Suffixes are ordered by fingerprint, not by alphabet: equal strings are
neighbours either way, and no common beginning crowds into one task. A part
sends a string once however often it occurs, so no task gathers a common string's
occurrences.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.llm.hashing import BYTE_VALUES, PieceHashes, mixed, sliding_min, text_buffer

#: Positions handled at once; longer texts go through in pieces.
_SLICE = 1 << 20

#: Set in every surrounding's fingerprint, as 0 stands for several.
_SURELY = np.uint64(1 << 24)

_NOTICE = "part int, step int, bucket int, strings binary, surroundings binary, firsts binary"
_ANSWER = "part int, step int, bucket int, first binary, several binary"
_RESULT = "doc_id long, n_bytes long, starts array<long>, ends array<long>, kept binary"


def _slices(size: int, length: int):
    for begin in range(0, max(size - length + 1, 0), _SLICE):
        yield begin, min(begin + _SLICE, size - length + 1)


class _Part:
    """The phrases of one part's documents: parallel arrays, one entry for each stretch
    of positions that share their trigger."""

    def __init__(self, table: pa.Table, length: int) -> None:
        self.length = length
        self.data, self.bounds = text_buffer(table.column("text"))
        # a null id counts as the smallest
        ids = table.column("doc_id").fill_null(-(1 << 63))
        self.ids = np.asarray(ids.to_numpy(), np.int64)
        found = [self._parsed(*s) for s in _slices(len(self.data), length)]
        empty = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * 2
        self.begin, self.count, self.trigger, surrounding = (
            [np.concatenate(x) for x in zip(*found)] if found else empty)
        self.doc = self.ids[np.searchsorted(self.bounds, self.begin, "right") - 1] if found else self.begin
        self.strings, self.group, self.firsts, self.surroundings = _summed(
            self.trigger, self.doc, surrounding)

    def _parsed(self, begin: int, end: int) -> tuple[np.ndarray, ...]:
        length, width = self.length, max(1, self.length * 2 // 5)
        hashes = PieceHashes(BYTE_VALUES[self.data[begin : end + length - 1]])
        smallest = sliding_min(hashes.every(width), length - width + 1)
        # a string must not reach into the next document
        whole = np.ones(end - begin, bool)
        near = self.bounds[np.searchsorted(self.bounds, begin, "right") : np.searchsorted(self.bounds, end + length)]
        if length > 1 and len(near):
            out = (near[:, None] - np.arange(1, length) - begin).ravel()
            whole[out[(out >= 0) & (out < len(whole))]] = False
        starts = np.flatnonzero(np.r_[True, (smallest[1:] != smallest[:-1]) | (whole[1:] != whole[:-1])])
        ends = np.r_[starts[1:], len(whole)]
        starts, ends = starts[whole[starts]], ends[whole[starts]]
        # triggers are small hashes; mixed again, they spread evenly
        return starts + begin, ends - starts, mixed(smallest[starts]), hashes.of(starts, ends + length - 1) | _SURELY

    def suffixes(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, document and fingerprint of every string in the chosen stretches."""
        begin, count, doc = self.begin[chosen], self.count[chosen], self.doc[chosen]
        if not len(begin):
            return begin, doc, np.zeros(0, np.uint64)
        at = np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        prints = []
        for low, high in _slices(len(self.data), self.length):
            inside = at[np.searchsorted(at, low) : np.searchsorted(at, high)] - low
            if len(inside):
                hashes = PieceHashes(BYTE_VALUES[self.data[low : high + self.length - 1]])
                prints.append(hashes.of(inside, inside + self.length))
        return at, np.repeat(doc, count), np.concatenate(prints)


def _summed(strings, docs, surroundings=None):
    """Each distinct string, in order: the index to it, its first document, and its
    surroundings (0 if several)."""
    if not len(strings):
        return strings, np.zeros(0, np.int64), docs, strings
    order = np.argsort(strings, kind="stable")
    new = np.r_[True, strings[order][1:] != strings[order][:-1]]
    at = np.flatnonzero(new)
    group = np.empty(len(strings), np.int64)
    group[order] = np.cumsum(new) - 1
    around = None
    if surroundings is not None:
        around = surroundings[order]
        low = np.minimum.reduceat(around, at)
        around = np.where(low == np.maximum.reduceat(around, at), low, np.uint64(0))
    return strings[order][at], group, np.minimum.reduceat(docs[order], at), around


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte by byte: all lowest bytes first, then compressed. High bytes that
    hardly change take no room. The first 8 bytes are the size before compression."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_planes(data: bytes, kind=np.uint64) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _numbered(ids: np.ndarray) -> bytes:
    """Document ids as places in the list of different ones, which leads. A place takes the
    same room however many documents there are in all."""
    known, places = np.unique(ids, return_inverse=True)
    listed = _planes(np.diff(known, prepend=np.int64(0)))
    return len(listed).to_bytes(8, "little") + listed + _planes(places.astype(np.int64))


def _from_numbered(data: bytes) -> np.ndarray:
    end = 8 + int.from_bytes(data[:8], "little")
    return np.cumsum(_from_planes(data[8:end], np.int64))[_from_planes(data[end:], np.int64)]


def _ascending(values: np.ndarray) -> bytes:
    return _planes(np.diff(values, prepend=np.uint64(0)))


def _buckets(strings: np.ndarray, n: int) -> np.ndarray:
    """Where each of n equal ranges of hashes begins among the sorted ones, with the end last."""
    cuts = np.array([(i << 64) // n for i in range(1, n)], np.uint64)
    return np.r_[0, np.searchsorted(strings, cuts), len(strings)]


def _notices(part: int, step: int, n: int, strings, firsts, surroundings=None):
    """What a part tells about its strings. Trigger hashes lose their lowest bits: a chance
    meeting of two only costs a closer look."""
    cuts = _buckets(strings, n)
    spared = np.uint64(0 if surroundings is None else 24)
    return _table([(part, step, b, _ascending(strings[i:j] >> spared),
                    None if surroundings is None else _planes(surroundings[i:j] >> spared), _numbered(firsts[i:j]))
                   for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if j > i], _NOTICE)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    names = [x.split() for x in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(names, columns)})


def _answered(table: pa.Table) -> pa.Table:
    """For one range of strings: is a part's document the first of all, and does the
    string have several surroundings?"""
    rows = table.to_pylist()
    exact = rows[0]["surroundings"] is None
    strings = [np.cumsum(_from_planes(r["strings"]), dtype=np.uint64) for r in rows]
    docs = np.concatenate([_from_numbered(r["firsts"]) for r in rows])
    around = None if exact else np.concatenate([_from_planes(r["surroundings"]) for r in rows])
    _, group, firsts, same = _summed(np.concatenate(strings), docs, around)
    first = docs == firsts[group]
    several = np.zeros(len(docs), bool) if exact else same[group] == np.uint64(0)
    cuts = np.cumsum([0, *map(len, strings)])
    return _table([(r["part"], r["step"], r["bucket"], np.packbits(first[i:j]).tobytes(), np.packbits(several[i:j]).tobytes())
                   for r, i, j in zip(rows, cuts, cuts[1:])], _ANSWER)


def _bits(answers: list[dict], step: int, n: int, strings: np.ndarray, name: str) -> np.ndarray:
    cuts, out = _buckets(strings, n), np.zeros(len(strings), bool)
    for r in answers:
        if r["step"] == step:
            i, j = cuts[r["bucket"]], cuts[r["bucket"] + 1]
            out[i:j] = np.unpackbits(np.frombuffer(r[name], np.uint8), count=j - i).astype(bool)
    return out


def _cut(part: _Part, several: np.ndarray, first: np.ndarray, answers: list[dict], n: int) -> list[tuple]:
    """The removed runs and the remaining bytes of each document of a part."""
    change = np.zeros(len(part.data) + 1, np.int32)
    later = ~several[part.group] & (~first[part.group] | (part.doc > part.firsts[part.group]))
    np.add.at(change, part.begin[later], 1)
    np.add.at(change, (part.begin + part.count + part.length - 1)[later], -1)
    at, docs, prints = part.suffixes(several[part.group])
    strings, group, firsts, _ = _summed(prints, docs)
    again = at[~_bits(answers, 2, n, strings, "first")[group] | (docs > firsts[group])]
    np.add.at(change, again, 1)
    np.add.at(change, again + part.length, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for i, j in zip(part.bounds, part.bounds[1:]):
        edges = np.flatnonzero(np.diff(gone[i:j], prepend=False, append=False))
        rows.append((j - i, edges[::2], edges[1::2], part.data[i:j][~gone[i:j]].tobytes()))
    return rows


def remove_repeated_bytes(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Cut every byte covered by a string of ``min_length`` bytes that also occurs in a
    document with a smaller id.

    Takes ``doc_id`` (whole number) and ``text``; other columns are ignored. Texts
    count as UTF-8 bytes and strings never cross documents; overlaps count, and
    strings are judged on the input, not on what is left. Returns one row per input
    row: ``doc_id, n_bytes, starts, ends`` (the removed runs) and ``kept`` (the
    bytes left, which may begin inside a character).

    A null text is empty; a null id counts as the smallest; rows that share an id
    are one document here and do not repeat each other. An empty table gives an
    empty result.

    Documents are dealt to twice as many parts as the session has shuffle partitions;
    one part's texts must fit in a task's memory.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # each part writes a row for each of n ranges of strings, so a few large ranges are best
    n = max(1, partitions // 2)

    def triggers(key, table):
        part = _Part(table, min_length)
        return _notices(key[0].as_py(), 1, n, part.strings, part.firsts, part.surroundings)

    def suffixes(key, table, answers):
        part = _Part(table, min_length)
        several = _bits(answers.to_pylist(), 1, n, part.strings, "several")
        _, docs, prints = part.suffixes(several[part.group])
        strings, _, firsts, _ = _summed(prints, docs)
        return _notices(key[0].as_py(), 2, n, strings, firsts)

    def cut(key, table, answers):
        part, answers = _Part(table, min_length), answers.to_pylist()
        several, first = (_bits(answers, 1, n, part.strings, x) for x in ("several", "first"))
        rows = _cut(part, several, first, answers, n)
        return _table([(i, *row) for i, row in zip(table.column("doc_id").to_pylist(), rows)], _RESULT)

    by_part = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"),
        F.pmod(F.xxhash64("doc_id"), F.lit(2 * partitions)).cast("int").alias("part")).groupBy("part")
    settled = [by_part.applyInArrow(triggers, _NOTICE).groupBy("bucket").applyInArrow(_answered, _ANSWER)]
    settled.append(by_part.cogroup(settled[0].groupBy("part")).applyInArrow(suffixes, _NOTICE)
                   .groupBy("bucket").applyInArrow(_answered, _ANSWER))
    return by_part.cogroup(settled[0].unionByName(settled[1]).groupBy("part")).applyInArrow(cut, _RESULT)
