"""Find credentials in text: known forms, and literals assigned to sensitive names.

Besides three fixed forms, a text is read the way source code, settings and XML are
written: names with the literal they are given, in any kind of quotes, joined from
parts, as an indented block or bare. A name that is given another name takes over its
literal, also if that is defined later. A literal counts as a secret if some sensitive
name ends up with it and it looks random enough.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

#: Parts of names that hold credentials, with how much each says.
SENSITIVE = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.8, "secret": 1.0, "token": 0.9, "apikey": 1.0,
             "privatekey": 1.0, "accesskey": 1.0, "credential": 0.8, "auth": 0.5}
_NAMED = re.compile("passw|passphrase|pwd|secret|token|api[_-]?key|private[_-]?key|access[_-]?key|credential|auth", re.I | re.A)
#: A type between a name's colon and its =, such as str, Optional[str], string | null or &'static str.
_TYPE = (r"""(?:&(?:'\w++\x20++)?+)?+[A-Za-z_]\w*+(?:(?:::|\.|[\x20\t]*+\|[\x20\t]*+)\w++|[?!*]|[\[<(][^:=\n]*[\]>)])*+""")
#: A name in any of the usual spellings (NAME, "name", obj.name, map["name"]), its type if declared, then = or :. Here
#: and below nothing that was read is given back, so the time taken grows with the text however long names and values are.
_TARGET = re.compile(
    r"""(?<![A-Za-z0-9_.-])[0-9.-]*+([A-Za-z_][A-Za-z0-9_.-]*+)["']?\]?[\x20\t]*+"""
    rf"""(?:[?!]?:[\x20\t]*+{_TYPE}(?:[\x20\t]++=(?![=>])|=(?=[\x20\t]*+[A-Za-z]?["'`]))|:=|=>|=(?!=)|:(?!:))""", re.A)
#: A quoted literal, with any prefix that says how to read it (r"", b"", f"").
_QUOTED = re.compile(
    r"""(?:[BFRUbfru]{1,2}(?=["'`]))?+(?:\"{3}((?:[^"\\]++|\\.|"(?!""))*+)\"{3}|'{3}((?:[^'\\]++|\\.|'(?!''))*+)'{3}"""
    r"""|"([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|`([^`\\]*+(?:\\.[^`\\]*+)*+)`)""", re.S)
#: What may stand before a value: blanks, a continued line, a bracket around literals on several lines.
_BEFORE = re.compile(r"(?:[\x20\t]|\\\r?\n)*+(\(\s*+)?+")
#: What joins two literals: an operator, a continued line or blanks; in brackets also a new line.
_JOIN = re.compile(r"""(?:\s*+(?:\+|\.\.?|&)\s*+|(?:[\x20\t]|\\\r?\n)*+)(?=[BFRUbfru]{0,2}["'`])""")
_JOIN_IN_BRACKETS = re.compile(r"""\s*+(?:\+|\.\.?|&)?+\s*+(?=[BFRUbfru]{0,2}["'`])""")
#: An indented block of a settings file, after | or >.
_BLOCK = re.compile(r"[|>][+-]?[0-9]?[\x20\t]*+\r?\n([\x20\t]++)([^\n]++(?:\n\1[^\n]*+)*+)")
#: Another name, unless it is called, or a literal without quotes.
_BARE = re.compile(r"([A-Za-z_][A-Za-z0-9_.]*+)(?![A-Za-z0-9_+/=(-])|[A-Za-z0-9+/_.=-]{8,}+(?!\()")
#: <name>value</ and <any key="name">value</, then key="name" value="value".
_ELEMENT = re.compile(
    r"""<([A-Za-z_][\w.:-]*+)(?:\s[^<>]*?\b(?:key|name|id)=["']([^"'<>]++)["'][^<>]*+|\s[^<>]*+)?>\s*+([^<>\s]++)\s*+</""", re.A)
_KEY_AND_VALUE = re.compile(r"""\b(?:key|name)=["']([^"'<>\n]++)["']\s++value=["']([^"'<>\n]++)["']""")
_WRAPPING = re.compile(r"-----[A-Z0-9\x20]++-----|\s*\n\s*")


class Assignment(NamedTuple):
    """A name and the literal it is given: where that stands and what it says, or the other
    name it is taken from."""

    name: str
    start: int
    end: int
    value: str
    refers: bool = False


def _quoted_at(text: str, at: int) -> tuple[int, int, str, int] | None:
    """The literal at a place, joined from its parts: start and end without the outer quotes,
    value, and where to read on."""
    before = _BEFORE.match(text, at)
    join = _JOIN_IN_BRACKETS if before[1] else _JOIN
    parts, after = [], before
    while after and (m := _QUOTED.match(text, after.end())):
        parts.append(m)
        after = join.match(text, m.end())
    if not parts:
        return None
    value = "".join(m[m.lastindex] for m in parts)
    return parts[0].start(parts[0].lastindex), parts[-1].end(parts[-1].lastindex), value, parts[-1].end()


def assignments(text: str) -> list[Assignment]:
    """All names of a text that are given a literal or another name, in order: in source
    code, settings (NAME=value, JSON, YAML with blocks) and XML."""
    found, at = [], 0
    while target := _TARGET.search(text, at):
        at, name = target.end(), target[1]
        if quoted := _quoted_at(text, at):
            *literal, at = quoted
            found.append(Assignment(name, *literal))
            continue
        value_at = _BEFORE.match(text, at).end()
        # a block under any other name may hold settings of its own
        if _sensitivity(name) and (m := _BLOCK.match(text, value_at)):
            found.append(Assignment(name, *m.span(2), m[2]))
            at = m.end()
        elif m := _BARE.match(text, value_at):
            found.append(Assignment(name, *m.span(), m[0], m[1] is not None))
            # another name may itself be given something
            at = m.start() if m[1] else m.end()
    found += [Assignment(m[2] or m[1], *m.span(3), m[3]) for m in _ELEMENT.finditer(text)]
    found += [Assignment(m[1], *m.span(2), m[2]) for m in _KEY_AND_VALUE.finditer(text)]
    return sorted((a for a in found if a.value), key=lambda a: a.start)


def _sources(given: list[Assignment]) -> list[Assignment]:
    """For each assignment, the one whose literal it ends up with. A name stands for what it was
    last given before, else for what it is first given later; names are looked up
    whole, then by their last part."""
    whole, by_last_part = {}, {}
    for i, a in enumerate(given):
        whole.setdefault(a.name, []).append(i)
        by_last_part.setdefault(a.name.rpartition(".")[2], []).append(i)
    ends: list[int | None] = [None if a.refers else i for i, a in enumerate(given)]
    for i in range(len(given)):
        path, now = [], i
        while ends[now] is None:
            path.append(now)
            ends[now] = now  # where names refer to each other in a circle, it ends here
            known = whole.get(given[now].value) or by_last_part.get(given[now].value.rpartition(".")[2])
            if known:
                before = bisect_left(known, now)
                now = known[before - 1] if before else known[-1 if known[0] == now and len(known) > 1 else 0]
        for passed in path:
            ends[passed] = ends[now]
    return [given[i] for i in ends]


def _sensitivity(name: str) -> float:
    plain = re.sub("[_.-]", "", (name.rpartition(".")[2] or name).lower())
    return max((weight for part, weight in SENSITIVE.items() if part in plain), default=0.0)


def _randomness(literal: str) -> float:
    """0 to 1: bits a character, for literals without blanks that mix digits with letters."""
    if len(literal) < 8 or re.search(r"\s", literal) or not re.search(r"\d", literal) or not re.search("[A-Za-z]", literal):
        return 0.0
    n = len(literal)
    return min(1.0, -sum(c / n * math.log2(c / n) for c in Counter(literal).values()) / 4)


def assigned_secrets(text: str, least: float = 0.5) -> list[tuple[int, int]]:
    """Where literals stand that sensitive names are given, directly or through other names.
    A literal joined from parts is one span, from its first part to its last."""
    if not _NAMED.search(text):
        return []
    given, weights = assignments(text), {}
    for a, source in zip(given, _sources(given)):
        weights[source] = max(weights.get(source, 0.0), _sensitivity(a.name))
    return sorted({(a.start, a.end) for a, weight in weights.items()
                   if weight and weight * _randomness(_WRAPPING.sub("", a.value)) >= least})


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All secrets of a text as kind, start and end (exclusive), by start and then kind."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found += [("literal", *span) for span in assigned_secrets(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every whole text.

    Takes ``doc_id`` (any type, returned as it is) and ``text``; other columns are
    ignored. Returns ``doc_id`` and ``secrets``, an array of ``kind, start, end`` in
    characters, one row per input row. Kinds: ``assign`` (a password, secret, token or
    API key with a value of 8 or more characters), ``access`` (an access key id), ``hex``
    (32 or more hex digits) and ``literal`` (see the module). Null and empty texts have
    none. An empty table gives an empty result.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scanned(batches):
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(span))], names=["doc_id", "secrets"])

    out = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField(
        "secrets", T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])))])
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scanned, out)
