"""Align the tokens of two tokenizers and count which of their tokens stand for the same text.

Equal texts are brought together first: documents are shuffled by their full text, each
distinct text is tokenised and aligned once, and its pairs of tokens weigh as much as it has
copies. The measures then go back to every document.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetmend.llm.hashing import row_ranges, text_buffer
from sheetmend.runtime import lookup_join, materialized

#: A blank where a text can be cut: after a visible character, and not the text's last.
_CUT = re.compile(r"(?<=\S) (?!\Z)")
#: Where some blank is none of these.
_BLANKS = re.compile(r"\s | \Z|\A ")
#: A token that goes on past such a blank.
_PAST_BLANK = re.compile(rb"[^\s] ")


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: printable ones stand
    for themselves, the others follow from letter 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Aligner:
    """Two tokenizers and the bytes of each of their tokens.

    No token of theirs goes on past a blank that follows a visible character, so texts are cut
    there. Each part is tokenised and aligned once and remembered, up to about ``remember`` parts.
    """

    def __init__(self, byte_level: str, pieces: bytes, remember: int = 400_000) -> None:
        self._bytes = Tokenizer.from_str(byte_level)
        self._bytes.encode_special_tokens = True
        self._bytes.no_truncation()
        self._bytes.no_padding()
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = _byte_letters()
        vocabulary = {i: t for t, i in self._bytes.get_vocab().items()}
        piece = self._pieces.id_to_piece
        self._token_bytes = (
            [bytes(letters.get(c, 0) for c in vocabulary.get(i, "")) for i in range(max(vocabulary) + 1)],
            [bytes([int(piece(i)[3:5], 16)]) if self._pieces.is_byte(i) else piece(i).replace("▁", " ").encode()
             for i in range(self._pieces.get_piece_size())])
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in self._token_bytes]
        # every id as text, followed by what stands after it
        self._most = max(map(len, self._sizes))
        self._written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self._most)], object)
        spec = json.loads(byte_level)
        before = spec.get("pre_tokenizer") or {}
        self._by_part = (
            before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not spec.get("normalizer") and all(t["special"] for t in spec.get("added_tokens") or [])
            and not any(_PAST_BLANK.search(t) for t in self._token_bytes[1]))
        self._known: dict[str, tuple | None] = {}
        self._remember = remember

    def align(self, texts: list[str]):
        """For each text the number of tokens of either kind, the groups as text, and the
        linked ids with how often they are linked."""
        split = [self._parts(t) for t in texts]
        if len(self._known) > self._remember:
            self._known.clear()
        new = set().union(*split).difference(self._known)
        self._learn(new)
        for parts in split:
            yield self._joined([self._known[p] for p in parts])
        for part in new:
            if len(part) > 100:  # hardly ever seen again
                del self._known[part]

    def _parts(self, text: str) -> list[str]:
        if not self._by_part:
            return [text]
        return _CUT.split(text) if _BLANKS.search(text) else text.split(" ")

    def _learn(self, new: set[str]) -> None:
        # many parts at a time cost less than one by one, if blanks can stand between them
        alone = [p for p in new if not self._by_part or len(p) > 100 or not p or p[-1].isspace() or "▁" in p]
        plain = list(new.difference(alone))
        for some in [*(plain[i : i + 300] for i in range(0, len(plain), 300)), *([p] for p in alone)]:
            found = self._aligned(some)
            if found is None and len(some) > 1:
                found = [(self._aligned([p]) or [None])[0] for p in some]
            self._known.update(zip(some, found or [None]))

    def _aligned(self, parts: list[str]) -> list[tuple] | None:
        """For each part its tokens of either kind, groups and linked ids in order; None if a
        tokenizer changes the text of all parts."""
        text = " ".join(parts)
        ids = self._bytes.encode_batch_fast([f" {text}"], add_special_tokens=False)[0].ids, self._pieces.encode(text, out_type=int)
        if any(b"".join(map(tokens.__getitem__, own)) != f" {text}".encode() for tokens, own in zip(self._token_bytes, ids)):
            return None
        a, b = (np.array(x, np.int64) for x in ids)
        end_a, end_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        at = np.searchsorted(end_b, end_a)
        cut_a, cut_b = end_b[at] == end_a, np.zeros(len(b), bool)
        last_a = np.flatnonzero(cut_a)
        last_b = at[last_a]
        cut_b[last_b] = True
        # each group's ids of the first kind, then those of the second
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.r_[0, last_b + 1][np.cumsum(cut_a) - cut_a]] = a + self._most * cut_a
        order[np.arange(len(b)) + last_a[np.cumsum(cut_b) - cut_b] + 1] = b + 2 * self._most * cut_b
        written, links = self._written[order].tolist(), (a[last_a] << 32 | b[last_b]).tobytes()
        # the last group of each part, and how many tokens there are up to its end
        last = np.searchsorted(end_a[last_a], np.cumsum([len(p.encode()) + 1 for p in parts]))
        ends = zip((last_a[last] + 1).tolist(), (last_b[last] + 1).tolist(), (8 * last + 8).tolist())
        out, (i, j, k) = [], (0, 0, 0)
        for x, y, z in ends:
            out.append((x - i, y - j, "".join(written[i + j : x + y])[:-1], links[k:z]))
            i, j, k = x, y, z
        return out

    def _joined(self, parts: list[tuple | None]):
        if None in parts:
            return 0, 0, 0, "", [], [], []
        n_a, n_b, groups, links = zip(*parts)
        links = np.frombuffer(b"".join(links), np.int64)
        pairs, times = np.unique(links, return_counts=True)
        return sum(n_a), sum(n_b), len(links), ";".join(groups), pairs >> 32, pairs & 0xFFFFFFFF, times


_aligners = {}


def _aligner(key: tuple[str, str], files: Broadcast) -> _Aligner:
    """The tokenizers of two files, loaded once in each Python worker."""
    if key not in _aligners:
        _aligners[key] = _Aligner(*files.value)
    return _aligners[key]


_ALIGNED = ("text_key string, copies long, n_a long, n_b long, n_groups long, groups string, "
            "a array<int>, b array<int>, times array<int>")


def align_texts(texts: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Tokenise each ``text`` with a byte-level tokenizer (``a``, after a space) and a
    sentence-piece model (``b``, which adds one) and cut it wherever tokens of both end.

    Takes ``text_key, copies, text``; returns the first two, the tokens of each kind, the
    number of groups, ``groups`` (``a1,a2|b1;a3|b2,b3``: ids in order) and the distinct pairs
    of tokens that end together with how many ``times`` they do. A text that either tokenizer
    does not give back byte by byte has no tokens.
    """
    context = texts.sparkSession.sparkContext
    with open(byte_level_file, encoding="utf-8") as one, open(piece_file, "rb") as two:
        files = context.broadcast((one.read(), two.read()))
    key = (byte_level_file, piece_file)

    def align(batches):
        aligner = _aligner(key, files)
        for batch in batches:
            _, bounds = text_buffer(batch.column("text"))
            for i, j in row_ranges(bounds, 1 << 17):  # tokens take far more memory than their text
                part = batch.slice(i, j - i)
                n_a, n_b, groups, written, a, b, times = zip(*aligner.align(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("text_key"), part.column("copies"), *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups)),
                     pa.array(written, pa.string()), *(pa.array(x, pa.list_(pa.int32())) for x in (a, b, times))],
                    names=["text_key", "copies", "n_a", "n_b", "n_groups", "groups", "a", "b", "times"])

    return texts.select("text_key", "copies", "text").mapInArrow(align, _ALIGNED)


def alignment_measures(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """How well the tokens of two tokenizers match in each document, and whether its matches
    are the usual ones of all documents.

    Takes ``doc_id`` (any type, returned as it is) and ``text``; other columns are ignored.
    Returns per document ``doc_id``, its tokens ``n_a`` and ``n_b``, ``n_groups`` and
    ``n_links`` (tokens that end together), ``n_best`` (links whose pair is linked as often in
    all documents as any pair with the same second token), ``count_sum`` (how often its links'
    pairs are linked, added up) and ``groups_sha256``, a digest of ``align_texts``'s groups.

    A null or empty text, and one that a tokenizer changes, has zeros and an empty digest.
    Repeated rows count each and are returned each. An empty table gives an empty result.
    A text with very many copies is one row until its measures are joined to the documents, by
    a digest, where adaptive execution splits its share.
    """
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = keyed.where("text <> ''").groupBy("text").agg(F.count("*").alias("copies"))
    aligned = align_texts(texts.withColumn("text_key", F.sha2("text", 256)), byte_level_file, piece_file)
    held = materialized(aligned.withColumn("groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(""))
                        .withColumn("row", F.monotonically_increasing_id()))
    links = held.select("row", "copies", F.inline(F.arrays_zip("a", "b", "times")))
    counts = materialized(links.groupBy("a", "b").agg(F.sum(F.col("times") * F.col("copies")).alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    ranked = counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = lookup_join(links, ranked, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    measures = held.select("row", "text_key", "n_a", "n_b", "n_groups", "groups").join(sums, "row", "left").drop("row")
    number = lambda name, of: F.coalesce(of, F.lit(0)).cast("long").alias(name)
    return keyed.select("doc_id", F.sha2("text", 256).alias("text_key")).join(measures, "text_key", "left").select(
        "doc_id", *(number(n, F.col(n)) for n in ("n_a", "n_b", "n_groups")), number("n_links", F.col("n_groups")),
        number("n_best", F.col("n_best")), number("count_sum", F.col("count_sum")),
        F.coalesce("groups", F.lit("")).alias("groups_sha256"))
