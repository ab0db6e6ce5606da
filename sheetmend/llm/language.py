"""Tell the language of a text by how few phrases it needs from labelled text.

The method is cross-parsing. A suffix automaton per language knows every string of
that language's sample. A text is cut into phrases, each the longest string that
the sample holds; the better the sample speaks the text's language, the fewer
phrases it takes. Phrase counts are normalised by the text's length and the
sample's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.llm.hashing import row_ranges

#: Symbols with a column of their own in a parser's table: 0 for all that is no letter, the most frequent
#: letters, and last the one for letters that no sample has. Rarer letters have higher symbols.
_SYMBOLS = 64
#: Symbols read in one go. Phrases end there, for every language alike.
_STRETCH = 512


class _Parser:
    """The state reached from each state by each symbol, or -1; state 0 is the start."""

    def __init__(self, after: list[dict[int, int]]) -> None:
        self.states = len(after)
        table, rare = np.full((len(after), _SYMBOLS), -1, np.int32), [(-1, -1)]
        for state, found in enumerate(after):
            for symbol, to in found.items():
                if symbol < _SYMBOLS:
                    table[state, symbol] = to
                else:
                    rare.append((symbol * len(after) + state, to))
        self._table = table.ravel()
        self._keys, self._to = np.array(sorted(rare), np.int64).T.copy()

    def step(self, state: np.ndarray | int, symbol: np.ndarray) -> np.ndarray:
        to = self._table[state * _SYMBOLS + np.minimum(symbol, _SYMBOLS - 1)]
        if len(self._keys) > 1 and len(high := np.flatnonzero(symbol >= _SYMBOLS)):
            keys = symbol[high].astype(np.int64) * self.states + (state if np.isscalar(state) else state[high])
            at = np.searchsorted(self._keys, keys, "right") - 1
            to[high] = np.where(self._keys[at] == keys, self._to[at], -1)
        return to


def _suffix_automaton(text: list[int]) -> _Parser:
    """A parser that knows every string of the text."""
    after, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state, length_now = len(after), length[last] + 1
        after.append({})
        length.append(length_now)
        link.append(0)
        p = last
        while p >= 0 and symbol not in after[p]:
            after[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = after[p][symbol]
            if length[q] > length[p] + 1:
                copy = len(after)
                after.append(dict(after[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and after[p].get(symbol) == q:
                    after[p][symbol] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[state] = q
        last = state
    return _Parser(after)


def _equal_shares(texts: list[str], letters: int) -> str:
    """The beginnings of all texts, as words of letters only. What short texts leave of their share goes to the others."""
    words = [" ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) for text in texts]
    parts = []
    for n, text in enumerate(sorted(words, key=lambda w: (len(w), w))):
        parts.append(text[: letters // (len(words) - n)])
        letters -= len(parts[-1])
    return " ".join(filter(None, parts))


class Languages:
    """Parsers for each language, made from ``{language: sample texts}``."""

    def __init__(self, samples: dict[str, list[str]], letters: int = 30_000) -> None:
        self.names = sorted(samples)
        texts = {name: _equal_shares(samples[name], letters) for name in self.names}
        counts = {}
        for text in texts.values():
            for c in text.replace(" ", ""):
                counts[c] = counts.get(c, 0) + 1
        self._symbol = np.zeros(0x110000, np.int32)
        for code in range(0x110000):
            if chr(code).isalpha():
                self._symbol[code] = _SYMBOLS - 1
        for rank, c in enumerate(sorted(counts, key=lambda c: (-counts[c], c))):
            self._symbol[ord(c)] = rank + 1 if rank < _SYMBOLS - 2 else rank + 2
        for code in np.flatnonzero(self._symbol).tolist():
            low = chr(code).lower()
            if len(low) == 1 and low != chr(code):
                self._symbol[code] = self._symbol[ord(low)]
        self._parsers = [_suffix_automaton(self._symbols(texts[name]).tolist()) for name in self.names]
        # a larger sample holds longer phrases by chance alone
        self._scale = np.array([np.log2(x.states + 2) for x in self._parsers])

    def _symbols(self, text: str) -> np.ndarray:
        """Letters as symbols, with one 0 for whatever stands between two."""
        found = self._symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return found[(found > 0) | np.r_[True, found[:-1] > 0]] if len(found) else found

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of letters of each text, and its normalised phrases for each language."""
        symbols = [self._symbols(t) for t in texts]
        letters = np.array([np.count_nonzero(x) for x in symbols])
        joined, sizes = np.concatenate(symbols), np.array([len(x) for x in symbols])
        # all stretches are read side by side, one symbol at a time, the long ones first
        text = np.repeat(np.arange(len(texts)), -(-sizes // _STRETCH))
        within = np.arange(len(text)) - np.searchsorted(text, text)
        starts = (np.cumsum(sizes) - sizes)[text] + within * _STRETCH
        lengths = np.minimum(sizes[text] - within * _STRETCH, _STRETCH)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, text = starts[order], lengths[order], text[order]
        active = np.searchsorted(-lengths, -np.arange(_STRETCH), "left")
        counts = np.zeros((len(self.names), len(texts)))
        for parser, row in zip(self._parsers, counts):
            state = np.zeros(len(text), np.int32)
            cuts = np.ones(len(text), np.int64)
            for i, n in enumerate(active.tolist()):
                if not n:
                    break
                symbol = joined[starts[:n] + i]
                to = parser.step(state[:n], symbol)
                ended = np.flatnonzero(to < 0)
                cuts[ended] += 1
                # the next phrase begins with this symbol; one that no sample has is a phrase
                to[ended] = np.maximum(parser.step(0, symbol[ended]), 0)
                state[:n] = to
            np.add.at(row, text, cuts)
        return letters, counts * self._scale[:, None]


def labelled_samples(docs: DataFrame, per_language: int = 40, per_text: int = 4000) -> dict[str, list[str]]:
    """The first ``per_text`` characters of up to ``per_language`` different labelled texts of
    each language.

    Takes ``doc_id, text`` and ``lang``; rows without text or language are left out. The
    choice follows a hash of the id, so it is the same each time.
    """
    texts = (docs.where("lang is not null and text is not null")
             .select(F.col("lang").cast("string"), F.col("text").cast("string"), F.xxhash64("doc_id").alias("order"))
             .withColumn("copy", F.xxhash64("text")))
    chosen = (texts.groupBy("lang", "copy").agg(F.min("order").alias("order"))
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "copy")))
              .where(F.col("rank") <= per_language).select("lang", "copy"))
    found = (texts.join(F.broadcast(chosen), ["lang", "copy"]).groupBy("lang", "copy")
             .agg(F.min(F.substring("text", 1, per_text)).alias("text")))
    samples = {}
    for lang, text in sorted(found.select("lang", "text").collect()):
        samples.setdefault(lang, []).append(text)
    return samples


def identify_language(docs: DataFrame, labelled: DataFrame, per_language: int = 40, letters: int = 30_000,
                      per_text: int = 4000) -> DataFrame:
    """Name the language of every whole text among those of the labelled documents.

    ``docs`` has ``doc_id`` (any type, returned as it is) and ``text``; ``labelled`` has
    ``doc_id, text, lang``. Learning is bounded: ``letters`` letters of each
    language, in equal shares from the first ``per_text`` characters of ``per_language``
    different texts. Returns ``doc_id, lang_pred`` and
    ``score`` (0 to 1: how many phrases fewer the language needs than the next one; 1 if
    there is no other), one row per input row.

    A null text, or one without letters, is ``und`` with score 0, and so is every text
    if no labelled one has letters. Ties go to the first name. An empty table gives an
    empty result.
    """
    samples = {k: v for k, v in labelled_samples(labelled, per_language, per_text).items() if any(map(str.isalpha, "".join(v)))}
    model = docs.sparkSession.sparkContext.broadcast(Languages(samples, letters))

    def identified(batches):
        languages = model.value
        for batch in batches:
            texts = batch.column("text").to_pylist()
            bounds = np.cumsum([0, *(len(t or "") for t in texts)])
            names, scores = [], []
            for i, j in row_ranges(bounds):
                if not languages.names:
                    names, scores = names + ["und"] * (j - i), scores + [0.0] * (j - i)
                    continue
                count, phrases = languages.phrases([t or "" for t in texts[i:j]])
                best = np.argmin(phrases, axis=0)
                least = phrases.min(axis=0)
                phrases[best, np.arange(j - i)] = np.inf
                gap = np.where(count > 0, 1 - least / np.maximum(phrases.min(axis=0), 1), 0.0)
                names += [languages.names[b] if n else "und" for b, n in zip(best, count)]
                scores += gap.tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    out = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(identified, out)
