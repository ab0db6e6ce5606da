"""Pack documents into token sequences of equal length with an even mixture of sources.

The method is deficit round-robin. Every source has a queue of tokens and a
share, its part of all tokens. Each sequence credits every queue with its share
of the room and serves the queues from what they are owed, so every sequence
holds close to the target mixture; what a queue gets too much or too little of is
carried to the next sequence, and from one partition of documents to the next.
Documents are cut where a sequence or a queue's turn ends.
"""

from __future__ import annotations

import json
import struct
from hashlib import sha256
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from sheetmend.llm.hashing import row_ranges, text_buffer
from sheetmend.llm.token_counts import byte_of_char

_encoders = {}
#: Blank for Python but not for tokenizers.
_RARE = regex.compile("[\x1c-\x1f]")
#: Beyond these characters, lower case can depend on what stands next to a letter.
_WIDE = regex.compile("[^\x00-\xff]")
#: The characters by which vocabularies write bytes, by byte.
_SHOWN = {byte: shown for shown, byte in byte_of_char().items()}
_MARKS = punctuation


class _Encoder:
    """Token ids as bytes. Where a tokenizer drops blanks and case, each word between two
    blanks is encoded once and remembered, up to about ``remember`` words."""

    def __init__(self, definition: str, remember: int = 800_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._known: dict[str, bytes] = {}
        self._remember = remember
        self._special = [t["content"].lower() for t in json.loads(definition).get("added_tokens") or []]
        alone = lambda *texts: [i for t in texts for i in self._tokenizer.encode(t, add_special_tokens=False).ids]
        self._bar = alone("|")
        self._by_word = len(self._bar) == 1 and all(alone(text) == alone(*parts) for text, parts in (
            (" A\n b.\t", ("a", "b", ".")), ("It's  's", ("it's", "'s")), ("9 9!?", ("9", "9", "!?")), ("É é,.", ("é", "é", ",.")),
            ("a#$* b_~' c.\"", ("a", "#$*", "b", "_~'", "c", ".\""))))
        # whether the model alone, without the steps before it, gives a word of letters the same ids
        self._by_model = self._by_word and all(self._letters(w) == self._encoded([w])[0] for w in ("a", "token", "öäß", "élève", "zzxqj"))

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return self._encoded(texts)
        split = [None if self._whole(t) else (t if _WIDE.search(t) else t.lower()).split() for t in texts]
        if len(self._known) > self._remember:
            self._known.clear()
        self._learn(set().union(*filter(None, split)).difference(self._known))
        return [self._encoded([t])[0] if words is None else b"".join(map(self._known.__getitem__, words))
                for t, words in zip(texts, split)]

    def _whole(self, text: str) -> bool:
        """Whether a text must reach the tokenizer as it is: it has rare blanks, or a special
        token's string in any case."""
        lower = text.lower() if self._special else ""
        return any(s in lower for s in self._special) or _RARE.search(text) is not None

    def _learn(self, new: set[str]) -> None:
        known = self._known
        # marks after a letter or digit are tokens of their own
        marked = {w: stem for w in new if (stem := w.rstrip(_MARKS)) != w and stem.lower()[-1:].isalnum()}
        parts = {*marked.values(), *(w[len(stem):] for w, stem in marked.items())}
        alone = [w for w in (new - marked.keys()) | parts if w not in known]
        if self._by_model:
            letters = [w for w in alone if w.islower() and w.isalpha() and (w.isascii() or not _WIDE.search(w))]
            known.update((w, self._letters(w)) for w in letters)
            alone = [w for w in alone if w not in known]
        # many words at a time, with bars between them, cost less than one by one
        plain = [w for w in alone if "|" not in w]
        for i in range(0, len(plain), 200):
            some = plain[i : i + 200]
            ids = np.frombuffer(self._encoded([" | ".join(some)])[0], "<u4")
            cuts = np.flatnonzero(ids == self._bar[0])
            for w, a, b in zip(some, [0, *(cuts + 1)], [*cuts, len(ids)]):
                known[w] = ids[a:b].tobytes()
        barred = [w for w in alone if "|" in w]
        known.update(zip(barred, self._encoded(barred)))
        known.update((w, known[stem] + known[w[len(stem):]]) for w, stem in marked.items())

    def _letters(self, word: str) -> bytes:
        """The ids of a word of small letters, which is one piece to the model, written byte by byte."""
        shown = word if word.isascii() else word.encode().decode("latin-1").translate(_SHOWN)
        ids = [t.id for t in self._model.tokenize(shown)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]


def _encoder(definition: str) -> _Encoder:
    key = sha256(definition.encode()).digest()
    if key not in _encoders:
        _encoders[key] = _Encoder(definition)
    return _encoders[key]


def _credited(owed: np.ndarray, left: np.ndarray, room: int, turn: int) -> np.ndarray:
    """How many tokens each queue gives to a sequence with this much room.

    A queue gives what it is owed, though not fewer than ``turn`` tokens unless it ends;
    the rest of the room goes to those that are owed most.
    """
    give = np.minimum(np.maximum(owed, 0).astype(np.int64), left)
    give[(give < turn) & (give < left)] = 0
    first = np.argsort(give - owed if give.sum() < room else -give, kind="stable")
    if give.sum() >= room:
        before = np.cumsum(give[first]) - give[first]
        give[first] = np.clip(room - before, 0, give[first])
        return give
    rest = room - int(give.sum())
    while rest:
        for k in first:
            more = min(int(left[k] - give[k]), rest, turn)
            give[k] += more
            rest -= more
            if not rest:
                break
    return give


def _served(left: np.ndarray, share: np.ndarray, owed: np.ndarray, begin: int, length: int, turn: int):
    """Queue, its token range, sequence and offset of every turn, from token ``begin`` of
    all sequences on."""
    taken, owed = np.zeros(len(left), np.int64), owed.copy()
    while left.any():
        room = min(length - begin % length, int(left.sum()))
        waiting = share * (left > 0)
        owed += waiting / waiting.sum() * room
        give = _credited(owed, left, room, turn)
        for k in np.flatnonzero(give).tolist():
            yield k, int(taken[k]), int(taken[k] + give[k]), *divmod(begin, length)
            begin += int(give[k])
        taken, left, owed = taken + give, left - give, owed - give


def _packed(docs: pa.Table, plan: pa.Table, length: int, turn: int, kind: str) -> pa.Table:
    """The pieces of one partition's documents; the plan has a row for each source."""
    queues = {s: k for k, s in enumerate(plan.column("source").to_pylist())}
    rows = [[] for _ in queues]
    for i, source in enumerate(docs.column("source").to_pylist()):
        rows[queues[source]].append(i)
    ids = docs.column("ids").to_pylist()
    sizes = np.array([len(x) for x in ids]) // np.dtype(kind).itemsize
    streams = [np.frombuffer(b"".join(ids[i] for i in own), kind).astype("<u4") for own in rows]
    bounds = [np.cumsum(np.r_[0, sizes[own]]) for own in rows]
    column = lambda name: plan.column(name).to_numpy()
    doc, out = [], []
    for k, a, b, sequence, offset in _served(
            np.array([x[-1] for x in bounds]), column("share"), column("owed"), int(column("begin")[0]), length, turn):
        i = int(np.searchsorted(bounds[k], a, "right")) - 1
        while a < b:
            end = min(b, int(bounds[k][i + 1]))
            doc.append(rows[k][i])
            out.append((a - int(bounds[k][i]), end - a, int(sizes[rows[k][i]]), sequence, offset, streams[k][a:end].tobytes()))
            offset, a, i = offset + end - a, end, i + 1
    names = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*out))
    return pa.table({"doc_id": docs.column("doc_id").take(pa.array(doc, pa.int64()))}
                    | {n: pa.array(c, pa.int64()) for n, c in zip(names, columns)} | {"ids": pa.array(columns[5], pa.binary())})


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 2, turn: int = 64) -> DataFrame:
    """Cut the tokens of all documents into sequences of ``length`` tokens that each hold
    the sources in their overall proportions.

    Takes ``doc_id`` (returned as it is), ``text`` and ``source``; other columns are
    ignored. ``end_id`` follows each document's tokens. Returns one row per piece:
    ``doc_id, start`` (its document's tokens before it), ``length, doc_tokens,
    sequence_id, offset`` (in the sequence) and ``ids`` (little-endian 32-bit numbers).
    All sequences but the last are full. ``turn`` is the fewest tokens a source gives at
    once.

    A null text is empty, so only its end token is packed; a null source is a source of
    its own, one with ''. Repeated rows are packed each for themselves. An empty table
    gives an empty result.

    Documents are dealt to as many partitions as the session shuffles to; one
    partition's tokens must fit in a task's memory.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    definition = spark.sparkContext.broadcast(text)
    kind = "<u2" if max(Tokenizer.from_str(text).get_vocab_size(), end_id) < 1 << 16 else "<u4"

    def encode(batches):
        encoder, end = _encoder(definition.value), np.array([end_id], kind).tobytes()
        for batch in batches:
            _, bounds = text_buffer(batch.column("text"))
            for i, j in row_ranges(bounds):
                part = batch.slice(i, j - i)
                ids = [np.frombuffer(x, "<u4").astype(kind).tobytes() + end
                       for x in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("source"), part.column("part"), pa.array(ids, pa.binary())],
                    names=["doc_id", "source", "part", "ids"])

    def counted(key, table):
        sizes = table.append_column("n", pc.binary_length(table.column("ids"))).group_by("source").aggregate([("n", "sum")])
        return pa.table({"part": pa.array([key[0].as_py()] * len(sizes), pa.int32()), "source": sizes.column("source"),
                         "tokens": pc.divide(sizes.column("n_sum").cast(pa.int64()), np.dtype(kind).itemsize)})

    def packed(key, table, plan):
        return _packed(table, plan, length, turn, kind)

    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    id_type = docs.schema["doc_id"].dataType
    by_part = docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), F.col("text").cast("string"),
        F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("part")).mapInArrow(encode, T.StructType([
            T.StructField("doc_id", id_type), T.StructField("source", T.StringType()),
            T.StructField("part", T.IntegerType()), T.StructField("ids", T.BinaryType())])).groupBy("part")
    counts = by_part.applyInArrow(counted, "part int, source string, tokens long")
    # one row for each partition and source, so what came before is cheap to sum up
    earlier = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = counts.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    begins = begins.select("part", earlier(Window.orderBy("part")).alias("begin"), F.sum("tokens").over(
        Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    by_source = Window.partitionBy("source")
    plan = (counts.withColumn("before", earlier(by_source.orderBy("part")))
            .withColumn("share", F.sum("tokens").over(by_source)).join(begins, "part")
            .withColumn("share", F.col("share") / F.col("total"))
            .select("part", "source", "begin", "share", (F.col("share") * F.col("begin") - F.col("before")).alias("owed")))
    return by_part.cogroup(plan.groupBy("part")).applyInArrow(packed, T.StructType([
        T.StructField("doc_id", id_type), *(T.StructField(x, T.LongType()) for x in (
            "start", "length", "doc_tokens", "sequence_id", "offset")), T.StructField("ids", T.BinaryType())]))
