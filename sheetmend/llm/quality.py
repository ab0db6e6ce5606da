"""Judge documents by rules, once, and decide what to keep afterwards.

Every rule is evaluated a single time per document. The ledger holds the
measurements and one bit per failed rule, so policies (sets of rules that reject)
can be changed, compared and versioned without reading a text again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rules by name, as SQL on the measurements that is true where a document fails. A rule's
#: bit is its place here, so new ones go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of which rules reject a document."""

    version: str
    rejecting: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(name) for name in self.rejecting)


BASE = Policy("base", ("few_words", "repeated_words"))
STANDARD = Policy("2025-1", tuple(RULES))

_BLANK = r"[\\x20\\x09-\\x0D]+"


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id`` (any type) and the measurements of each text.

    ``n_words`` and ``word_chars`` (words are what ASCII blanks part), ``n_lines`` with a
    word, ``n_dup_lines`` equal to an earlier line, ``n_symbols`` (of ``#*$%&|<>``) and
    ``n_repeat_words``: words in a run of three that the text has twice or more.
    """
    # Arrays that later steps look up by position are used twice or more in each, so that
    # Spark computes them once, not for every position.
    words = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).selectExpr(
        "doc_id", "text", f"array_remove(split(text, '{_BLANK}'), '') AS words",
        f"filter(split(text, '\\n'), line -> line rlike '[^\\\\x20\\\\x09-\\\\x0D]') AS lines")
    runs = words.selectExpr(
        "doc_id", "CAST(size(words) AS bigint) AS n_words", "CAST(length(array_join(words, '')) AS bigint) AS word_chars",
        "CAST(size(lines) AS bigint) AS n_lines", "CAST(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        "CAST(length(text) - length(translate(text, '#*$%&|<>', '')) AS bigint) AS n_symbols",
        # bits that number every run of three words
        "length(bin(size(words))) AS bits",
        """transform(slice(arrays_zip(words, slice(words, 2, greatest(size(words), 1)), slice(words, 3, greatest(size(words), 1))),
                           1, greatest(size(words) - 2, 0)), run -> xxhash64(run)) AS runs""")
    # a run's hash, its last bits replaced by its place: equal runs become neighbours
    places = runs.withColumn("sorted", F.expr("sort_array(transform(runs, (run, i) -> shiftleft(run, bits) | i))"))
    place = lambda x: f"CAST({x} & (shiftleft(1L, bits) - 1) AS int)"
    same = lambda x, y: f"(shiftright({x} ^ {y}, bits) = 0 AND get(runs, {place(x)}) = get(runs, {place(y)}))"
    repeated = places.withColumn("repeated", F.expr(
        f"""sort_array(transform(filter(sorted, (x, i) -> coalesce({same('x', 'get(sorted, i - 1)')}, false)
                                                     OR coalesce({same('x', 'get(sorted, i + 1)')}, false)), x -> {place('x')}))"""))
    # A generated row keeps filters on the measurements from being moved below the steps
    # above, where each would compute the arrays anew for every position.
    return repeated.selectExpr("doc_id", """inline(array(named_struct(
        'n_words', n_words, 'word_chars', word_chars, 'n_lines', n_lines, 'n_dup_lines', n_dup_lines, 'n_symbols', n_symbols,
        'n_repeat_words', aggregate(transform(repeated, (at, i) -> least(3, coalesce(get(repeated, i + 1) - at, 3))),
                                    0L, (n, more) -> n + more))))""")


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id`` (any type, returned as it is), all measurements and ``failed``, with bit i
    set if rule i fails; one row per input row.

    Takes ``doc_id`` and ``text``; other columns are ignored. A null text has no words.
    An empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured(docs).withColumn("failed", failed)


def passes(policy: Policy):
    """Whether a ledger's row passes a policy, as a column."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy, how many documents of a ledger fail it, and how many would be
    kept without it: ``version, rule, failing, rejected_alone``."""
    masks = entries.groupBy(F.col("failed").bitwiseAND(F.lit(policy.mask)).alias("failed")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, name in enumerate(RULES) if name in policy.rejecting)))
    counted = lambda test: F.coalesce(F.sum(F.when(test, F.col("count"))), F.lit(0)).alias
    return (masks.select("failed", "count", rules.alias("r")).groupBy(F.lit(policy.version).alias("version"), "r.rule")
            .agg(counted(F.col("failed").bitwiseAND(F.col("r.bit")) != 0)("failing"),
                 counted(F.col("failed") == F.col("r.bit"))("rejected_alone")))
