"""Token alignment against the tokenizers themselves, one token at a time."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer, decoders

from sheetmend.llm.token_alignment import _Aligner, alignment_measures

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokens():
    """The ids of a text and where each token ends, for either tokenizer; None if one changes it."""
    byte_level, pieces = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte_level.encode_special_tokens = True

    def of(text):
        found = byte_level.encode(f" {text}", add_special_tokens=False)
        own = pieces.encode(text)
        if decoders.ByteLevel().decode(found.tokens) != f" {text}" or pieces.decode(own) != text or "▁" in text:
            return None
        letters = {}  # a token's length in bytes is its length in letters
        sizes = [len(t) for t in found.tokens]
        other = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in own]
        ends = lambda s: [sum(s[: i + 1]) for i in range(len(s))]
        return list(zip(found.ids, ends(sizes))), list(zip(own, ends(other)))

    return of


def test_alignment(spark, tokens):
    rng = random.Random(5)
    words = ["token", "izer", "Straße", "漢字", "a", "  ", "\n", "<|endoftext|>", "</s>", "<0x41>", "🙂", "don't", "12,345", "\t"]
    texts = [None, "", " ", "x", "▁", "a▁b", "long " * 3000] + ["".join(rng.choices(words, k=rng.randrange(1, 12))) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts + texts[5:20] + ["x"] * 30)]
    found, pairs = {}, Counter()
    for i, text in rows:
        if not text or not (both := tokens(text)):
            continue
        a, b = both
        shared = {e for _, e in a} & {e for _, e in b}
        links = [(x, y) for x, e in a for y, f in b if e == f] if len(a) < 200 else list(zip(
            [x for x, e in a if e in shared], [y for y, e in b if e in shared]))
        groups, begin = [], 0
        for end in sorted(shared):
            groups.append("|".join(",".join(str(x) for x, e in own if begin < e <= end) for own in (a, b)) if len(a) < 200 else None)
            begin = end
        found[i] = len(a), len(b), links, groups
        pairs.update(links)
    most = Counter()
    for (_, b), n in pairs.items():
        most[b] = max(most[b], n)
    table = spark.createDataFrame([(i, t, 1, "k") for i, t in rows], "doc_id long, text string, copies int, text_key string").repartition(3)
    got = {r.doc_id: r for r in alignment_measures(table, *FILES).collect()}
    assert len(got) == len(rows) and len(found) > 60
    for i, _ in rows:
        if i not in found:
            assert tuple(got[i])[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, links, groups = found[i]
        assert tuple(got[i])[1:7] == (n_a, n_b, len(groups), len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links))
        if None not in groups:
            assert got[i].groups_sha256 == hashlib.sha256(";".join(groups).encode()).hexdigest()
    assert alignment_measures(table.limit(0), *FILES).collect() == []


def _loaded():
    with open(FILES[0], encoding="utf-8") as one, open(FILES[1], "rb") as two:
        return _Aligner(one.read(), two.read())


def test_parts_of_texts_align_like_whole_texts():
    rng = random.Random(8)
    marks = [" ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u3000", "a", "The", "12", "'s", ".", "é", "漢", "🙂", "</s>", "<0x0A>"]
    texts = ["".join(rng.choices(marks, k=rng.randrange(1, 14))) for _ in range(3000)] + ["a▁b c", "word ", "x  ", " \n x"]
    parts, whole = _loaded(), _loaded()
    assert parts._by_part
    whole._by_part = False
    plain = lambda found: [(*x[:4], *map(list, x[4:])) for x in found]
    assert plain(parts.align(texts)) == plain(whole.align(texts))


def test_repeated_words_are_tokenised_once():
    aligner, seen = _loaded(), []

    class Recorded:
        def encode(self, text, **kinds):
            seen.extend([text] if isinstance(text, str) else text)
            return pieces.encode(text, **kinds)

    pieces, aligner._pieces = aligner._pieces, Recorded()
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["token", "Straße,", "漢字", "don't", "12,345"], k=50)) for _ in range(40)]
    for i in (0, 20):
        assert all(n_a for n_a, *_ in aligner.align(texts[i : i + 20]))
    assert sum(map(len, seen)) < 100
