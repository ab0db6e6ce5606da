"""The operators over single texts and over the corpus, against plain Python on small rows."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sheetmend.llm import decontaminate, language, line_windows, packing, quality, repeated_bytes, secret_scan, simhash, token_counts, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="session")
def made(spark):
    """A table of documents built from rows, with columns whose names could clash."""
    def make(rows):
        table = spark.createDataFrame([(i, t, "en", "s", 1, 2, 3) for i, t in rows],
                                      "doc_id long, text string, lang string, source string, part int, row int, words int")
        return table.repartition(3)
    return make


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(seed=1, n=120):
    """Made-up texts with copies, shared passages, nulls, blanks and odd characters."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé漢'") for _ in range(rng.randrange(1, 7)))
    passages = [" ".join(word() for _ in range(rng.choice([8, 14, 40]))) for _ in range(10)]
    texts = [None, "", " \n ", "a" * 300, "ab " * 90, "x\n\n\ny"]
    while len(texts) < n:
        parts = [rng.choice([rng.choice(passages), rng.choice(passages)[5:], word(), "THE End.", "#$", "\x1c"]) for _ in range(rng.randrange(9))]
        texts.append(rng.choice([" ", "\n", "\n"]).join(parts) if rng.random() < 0.8 else rng.choice(texts))
    return list(enumerate(texts))


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_bytes(made):
    docs, first = corpus(), {}
    for i, t in docs:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first.setdefault(b[p : p + 50], i)
    got = by_id(repeated_bytes.remove_repeated_bytes(made(docs)))
    assert len(got) == len(docs)
    for i, t in docs:
        b = (t or "").encode()
        gone = {q for p in range(len(b) - 49) if first[b[p : p + 50]] < i for q in range(p, p + 50)}
        assert bytes(got[i].kept) == bytes(c for p, c in enumerate(b) if p not in gone)
        assert {q for a, z in zip(got[i].starts, got[i].ends) for q in range(a, z)} == gone


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination(spark, made, block_bytes):
    docs = corpus(2)
    items = [("a", docs[20][1]), ("b", docs[33][1]), ("b", docs[41][1]), ("c", "The END"), ("d", None), (None, "abcde" * 3), ("e", "...")]
    windows = {}
    for item, text in items:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[k : k + n]), set()).add(item or "")
    got = by_id(decontaminate.find_contamination(made(docs), spark.createDataFrame(items, "item_id string, text string"), block_bytes=block_bytes))
    assert any(r["items"] for r in got.values())
    for i, text in docs:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        hit, found = set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if held := windows.get(tuple(words[k : k + n])):
                    hit |= set(range(k, k + n))
                    found |= held
        r = got[i]
        assert (r.n_words, r["items"]) == (len(words), sorted(found))
        assert {q for a, z in zip(r.starts, r.ends) for q in range(a, z)} == hit


def test_token_counts(made):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = corpus(3) + [(900, "I'll<|endoftext|> it's  \n 12½\x85 ſ\u0301!")]
    got = by_id(token_counts.count_tokens(made(docs), path))
    assert {i: (r.n_bytes, r.n_tokens) for i, r in got.items()} == {
        i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in docs}


def test_repeated_lines(made):
    docs, seen = corpus(4), set()
    got = by_id(line_windows.remove_repeated_lines(made(docs)))
    for i, t in docs:
        lines = (t or "").split("\n")
        filled, gone = [k for k, line in enumerate(lines) if line.strip(" \t\r\x0b\x0c")], set()
        for k in range(max(len(filled) - 2, min(len(filled), 1))):
            window = tuple(lines[x].strip(" \t\r\x0b\x0c") for x in filled[k : k + 3])
            if window in seen:
                gone |= set(filled[k : k + 3])
            seen.add(window)
        assert tuple(got[i])[1:] == (len(filled), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone))


def test_copies_of_short_texts(made):
    texts = ["one line", "two\nlines", " one line\n", "two\n\nlines", "two", "one line\ntwo\nlines"]
    got = by_id(line_windows.remove_repeated_lines(made(list(enumerate(texts)))))
    assert [got[i].n_removed for i in range(6)] == [0, 0, 1, 2, 0, 0]


def test_near_copies(made):
    docs = corpus(5)
    ids, prints = [i for i, _ in docs], []
    for _, t in docs:
        words = lowered(t).encode().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = {i: i for i in ids}
    for _ in ids:  # the smallest id spreads along links until nothing changes
        new = {i: min(group[j] for j, q in zip(ids, prints) if (p ^ q).bit_count() <= 4) for i, p in zip(ids, prints)}
        if new == group:
            break
        group = new
    got = by_id(simhash.near_copies(made(docs)))
    assert {i: (r.fingerprint % (1 << 64), r.component_id) for i, r in got.items()} == {i: (p, group[i]) for i, p in zip(ids, prints)}


@pytest.mark.parametrize("most", range(7))
def test_close_fingerprints_meet(spark, most):
    rng = np.random.default_rng(most)
    base = rng.integers(0, 1 << 63, 40)
    near = [int(b) ^ sum(1 << int(x) for x in rng.choice(63, most, replace=False)) for b in base]
    links = simhash._close_pairs(spark.createDataFrame([(int(x),) for x in {*base.tolist(), *near}], "fingerprint long"), most)
    assert {frozenset(r) for r in links.collect()} == {frozenset((int(a), b)) for a, b in zip(base, near) if a != b}


def test_packing(made):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    docs = corpus(6)
    table = made(docs).withColumn("source", F.when(F.col("doc_id") % 7 > 0, F.concat(F.lit("s"), F.col("doc_id") % 3)))
    pieces = packing.pack(table, path, length=64, turn=8).collect()
    texts, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: p.start):
        assert p.start == len(texts.setdefault(p.doc_id, [])) and p.length == len(p.ids) // 4
        texts[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {i: library.encode(t or "", add_special_tokens=False).ids + [2] for i, t in docs}
    sizes = []
    for own in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(own), sorted(own)[1:])) and min(own)[0] == 0
        sizes.append(sum(n for _, n in own))
    assert sum(n < 64 for n in sizes) <= 1 and max(sizes) == 64


def test_packing_encodes_each_new_word_by_the_model_alone():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = packing._Encoder(file.read())
    # made-up words with marks of every kind
    texts = ["Zorvi,### zorvi élquen*** it's 4th|x_ ªº", "quen\"' <zorvi> élquen~ É\u0301 ſİ"]
    want, sent, encoded = encoder._encoded(texts), [], encoder._encoded
    encoder._encoded = lambda some: sent.extend(some) or encoded(some)
    assert encoder.encode(texts) == want
    assert not {"zorvi", "quen", "élquen"} & {w for text in sent for w in text.split()}


def test_each_sequence_has_the_mixture():
    left = np.array([60_000, 30_000, 10_000])
    turns = packing._served(left, left / left.sum(), np.zeros(3), 0, 4096, 64)
    counts = Counter()
    for queue, start, end, sequence, _ in turns:
        counts[sequence, queue] += end - start
    for sequence in range(24):
        assert [round(counts[sequence, k] / 4096, 1) for k in range(3)] == [0.6, 0.3, 0.1]


def test_language(made):
    rng = random.Random(7)
    parts = {"en": ["th", "ing", "er", "wh"], "fr": ["eau", "que", "é", "ou"], "es": ["ción", "ll", "os", "ñ"]}
    text = lambda lang: " ".join("".join(rng.choice(parts[lang]) for _ in range(3)) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 12)]
    labelled = made([]).sparkSession.createDataFrame(rows[:18] + [(98, None, "en"), (99, "x", None)], "doc_id long, text string, lang string")
    got = by_id(language.identify_language(made([(i, t) for i, t, _ in rows] + [(100, None), (101, "12 !"), (102, "漢" * 2000)]), labelled))
    assert all(got[i].lang_pred == lang and 0 < got[i].score <= 1 for i, _, lang in rows)
    assert [tuple(got[i])[1:] for i in (100, 101)] == [("und", 0.0)] * 2 and got[102].lang_pred in parts


def test_languages_that_differ_in_rare_letters():
    common = "".join(map(chr, range(0x4E00, 0x4E00 + 70))) * 20
    languages = language.Languages({"a": [common + "ыэъ" * 3], "b": [common + "їєґ" * 3]})
    _, phrases = languages.phrases(["ыэъыэъ", "їєґїєґ"])
    assert phrases.argmin(axis=0).tolist() == [0, 1] and (phrases[0] != phrases[1]).all()


def test_language_samples_hold_many_texts(made):
    rows = [(i, "copied " * 900) for i in range(200)] + [(200 + i, f"{chr(97 + i) * 5} " * 900) for i in range(20)]
    samples = language.labelled_samples(made(rows))
    assert len(samples["en"]) == 21
    shared = language._equal_shares(samples["en"], 30_000)
    assert all(chr(97 + i) * 5 in shared for i in range(20)) and "copied" in shared and len(shared) < 30_100


def test_secrets():
    # every credential here is made up for the test
    key = "q7Zx91LmP0sT4vBn"
    text = f"é base = '{key}'\ndb_password = base\ntoken: short token=12345678\nAKIA{'A1' * 6} {'0f' * 16} x_token: AKIA1"
    found = [(kind, text[a:b]) for kind, a, b in secret_scan.find_spans(text)]
    assert ("literal", key) in found and ("access", "AKIA" + "A1" * 6) in found and ("hex", "0f" * 16) in found
    assert ("assign", "token=12345678") in found and ("assign", "token: short") not in found
    assert not secret_scan.find_spans("The secret of good bread: time. A token of thanks = smile")
    assert secret_scan.find_spans("") == []


@pytest.mark.parametrize("text", [
    'apiToken: string = "{}"', 'API_KEY: str = "{}"', "token?: string | null = '{}'", 'secret: Optional[Dict[str, str]] = "{}"',
    "self.key = '{}'\npassword = self.key", "key = '{}'\npassword = config.key", "a.key = '{}'\nb.key = 'none'\npassword = a.key"])
def test_secrets_by_type_and_dotted_name(text):
    # the credential is made up for the test
    key = "q7Zx91LmP0sT4vBn"
    text = text.format(key)
    assert [text[a:b] for a, b in secret_scan.assigned_secrets(text)] == [key]


@pytest.mark.parametrize("text", [
    'password = """{}"""', "password = \'\'\'\n{}\n\'\'\'", "const apiKey = `{}`;", 'token = f"{}"', "secret = rb'{}'", 'x: str=b"{}"\npassword = x',
    "<db><password>{}</password></db>", '<string name="api_key">{}</string>', '<add key="ApiKey" value="{}"/>',
    "db:\n  password: |\n    {}\n  port: 12", "password = KEY\nKEY = '{}'", "password = a\na = b\nb = '{}'", "password = password\npassword = '{}'",
    "token: key: '{}'", "data: |\n  a=1\n  password={}", 'password = (\n  "{}"\n)', "a = b\nb = a\npassword = '{}'"])
def test_secrets_in_any_syntax(text):
    # the credential is made up for the test
    key = "q7Zx91LmP0sT4vBn"
    text = text.format(key)
    assert [text[a:b].strip() for a, b in secret_scan.assigned_secrets(text)] == [key]


@pytest.mark.parametrize("join", ['" + "', '" "', '"\n + "', "' .. '", '" \\\n "'])
def test_joined_secrets(join):
    # the credential is made up for the test
    text = f"password = {join[-1]}q7Zx91Lm{join}P0sT4vBn{join[-1]}; port = 'x'"
    assert [text[a:b] for a, b in secret_scan.assigned_secrets(text)] == [f"q7Zx91Lm{join}P0sT4vBn"]


@pytest.mark.parametrize("text", ["", "password = load_v2key1(path)", "password = os.getenv('DB_PASS_2')", "a = a", "token = '", 'secret = """open', "auth: |",
                                  "<secret>", "password = ''\nuser = 'q7Zx91LmP0sT4vBn'"])
def test_text_without_secrets(text):
    assert secret_scan.assigned_secrets(text) == []


@pytest.mark.parametrize("part", ["password = a ", "token=", '"', "secret: '", "<auth ", "a\\", "auth = (", "key: |\n  x", "token: |\n  x", '"""x = ', "x = y\n", "-----", "a.b:"])
def test_scan_takes_linear_time(part):
    text = "auth = b\n" + part * 20_000
    start = time.process_time()
    secret_scan.find_spans(text)
    assert time.process_time() - start < 3


@pytest.mark.parametrize("text", ['credential = "{}"', "auth: '{}'", "private_key={}", "x" * 200 + '_token = "{}"'])
def test_long_secrets(text):
    # the credential is made up for the test
    key = "q7Zx91LmP0sT4vBn+/" * 20_000
    text = text.format(key)
    assert [text[a:b] for a, b in secret_scan.assigned_secrets(text)] == [key]


def test_quality(made):
    docs = corpus(8)
    got = by_id(quality.ledger(made(docs)))
    for i, t in docs:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {q for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for q in (k, k + 1, k + 2)}
        want = (len(words), sum(map(len, words)), len(lines), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", t or "")), len(again))
        assert tuple(got[i])[1:-1] == want
        assert bool(got[i].failed & quality.BASE.mask) == (len(words) < 50 or 100 * len(again) > 50 * len(words))
    report = {r.rule: r for r in quality.ablations(quality.ledger(made(docs)), quality.BASE).collect()}
    few, repeated = (quality.Policy("", (x,)).mask for x in quality.BASE.rejecting)
    masks = [r.failed & (few | repeated) for r in got.values()]
    assert report["few_words"].failing == sum(bool(m & few) for m in masks) and report["few_words"].rejected_alone == masks.count(few)


def test_url_rules(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/y", "allow"), ("b.a.org", "/", "block"), ("com", "/z", "block"), (None, "/", "block")]
    urls = [None, "", "a.org/x", "http://A.org/x/yz?q", "http://c.a.org/xx#f", "http://b.a.org/x/y", "http://org", "x://aorg/", "http://b.org/",
            "ftp://q.com/z\n1", "http://q.com/a://b.org/", "http://b.org/"] * 3
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    got = {r.page_id: r for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        host = lowered(host)
        best = max(((len(h + p), h + p, v) for h, p, v in rules if h and f".{host}".endswith(f".{h}") and path.startswith(p)), default=(0, None, "allow"))
        assert tuple(got[i])[1:] == (host, path, *best[1:])
    assert {r.verdict for r in url_rules.judge_urls(pages, spark.createDataFrame([], "host string, path string, verdict string"), "block").collect()} == {"block"}


def test_empty_tables(spark, made):
    none, files = made([]), os.environ["TOKENIZER_DIR"]
    no_items = spark.createDataFrame([], "item_id long, text string")
    for result in (repeated_bytes.remove_repeated_bytes(none), decontaminate.find_contamination(none, no_items),
                   token_counts.count_tokens(none, f"{files}/byte_bpe_50k.json"), line_windows.remove_repeated_lines(none),
                   simhash.near_copies(none), packing.pack(none, f"{files}/word_bpe_49k.json"), language.identify_language(none, none),
                   secret_scan.find_secrets(none), quality.ledger(none)):
        assert result.collect() == []
    docs = made([(1, "some text")])
    assert decontaminate.find_contamination(docs, no_items).first()["items"] == []
    assert language.identify_language(docs, none).first().lang_pred == "und"
