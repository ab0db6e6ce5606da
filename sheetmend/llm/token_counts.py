"""Count the tokens that a byte-level byte-pair tokenizer gives, without making them.

A piece of text starts as one symbol per byte, held in a linked list. A heap
yields the adjacent pair with the lowest merge rank again and again; the count is
the number of bytes less the number of merges. No token ids come into being.
"""

from __future__ import annotations

import heapq
import json
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.llm.hashing import text_buffer

#: How byte-level tokenizers split text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Counters of this Python worker, by the digest of their definition; tasks share them.
_counters = {}


def byte_of_char() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself where it is one,
    else the next free one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TokenCounter(dict):
    """Counts tokens; remembers the counts of up to ``remember`` pieces."""

    def __init__(self, definition: str, remember: int = 300_000) -> None:
        spec = json.loads(definition)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if (model.get("type"), before.get("type")) != ("BPE", "ByteLevel") or spec.get("normalizer") or any(
                model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")) or not (
                before.get("use_regex", True)) or before.get("add_prefix_space") or any(
                t[x] for t in spec["added_tokens"] for x in ("single_word", "lstrip", "rstrip")):
            raise ValueError("only plain byte-level byte-pair tokenizers can be counted")
        bytes_of = byte_of_char()
        raw = lambda symbol: bytes(bytes_of[c] for c in symbol)
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self._rank = {(raw(a), raw(b)): rank for rank, (a, b) in enumerate(pairs)}
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self._added = regex.compile("|".join(map(regex.escape, added))) if added else None
        self._pieces = regex.compile(SPLIT).findall
        self._remember = remember

    def __missing__(self, piece: str) -> int:
        if len(self) >= self._remember:
            self.clear()
        count = self[piece] = self._merged(piece.encode())
        return count

    def _merged(self, piece: bytes) -> int:
        rank, n = self._rank, len(piece)
        symbols = [piece[i : i + 1] for i in range(n)]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i in range(n - 1) if (r := rank.get((symbols[i], symbols[i + 1]))) is not None]
        heapq.heapify(heap)
        count = n
        while heap:
            r, i = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j >= n or rank.get((symbols[i], symbols[j])) != r:
                continue  # one of the two has merged otherwise
            symbols[i] += symbols[j]
            symbols[j] = None
            count -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := rank.get((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i))
            h = before[i]
            if h >= 0 and (r := rank.get((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, (r, h))
        return count

    def count(self, text: str) -> int:
        if self._added is None or not self._added.search(text):
            return sum(map(self.__getitem__, self._pieces(text)))
        parts = self._added.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self._pieces(p))) for p in parts)


def _counter(definition: str) -> TokenCounter:
    key = sha256(definition.encode()).digest()
    if key not in _counters:
        _counters[key] = TokenCounter(definition)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Count the tokens of every text as the tokenizer in a local ``tokenizer.json`` file
    would give them, without begin and end tokens.

    Takes ``doc_id`` (any type, returned as it is) and ``text``; other columns are
    ignored. Special strings inside a text count as one token, as is the default.
    Returns ``doc_id, n_bytes`` (UTF-8) and ``n_tokens``, one row per input row; null
    and empty texts have none. An empty table gives an empty result.

    The file is read once, here, and sent to the executors.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        counter = _counter(definition.value)
        for batch in batches:
            texts = batch.column("text")
            counts = [counter.count(t.as_py() or "") for t in texts]
            _, bounds = text_buffer(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    out = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                        T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(count, out)
