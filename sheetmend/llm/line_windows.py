"""Remove passages of three or more lines that already occurred in the corpus.

Every three consecutive lines make a window, and windows overlap. A text of one or
two lines is a window of its own. For each window the corpus keeps its first place;
a document loses the lines that its other windows cover.

One or two lines that repeat inside a longer text are beyond this method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A line without the blanks around it.
_TRIMMED = "trim(BOTH ' \t\r\x0b\x0c' FROM l)"

_WINDOWS = """transform(slice(arrays_zip(lines, slice(lines, 2, greatest(size(lines), 1)), slice(lines, 3, greatest(size(lines), 1))),
                              1, greatest(size(lines) - 2, least(size(lines), 1))), three -> xxhash64(three))"""


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """Take out every line that lies in three consecutive lines which occurred before, in a
    document with a smaller id or earlier in the same one. A text of one or two lines is
    taken out if a document with a smaller id has just the same lines.

    Takes ``doc_id`` (any orderable type) and ``text``; other columns are ignored. Lines
    are compared without the blanks around them; lines of blanks only are passed over
    and stay. Returns ``doc_id, n_lines`` (with more than blanks), ``n_removed`` and the
    ``text`` left, one row per input row.

    A null text is empty. A null id counts as the smallest. Rows that share an id
    count as one document, and lose only what repeats within it at another place. An
    empty table gives an empty result.

    Only first places travel, one for each distinct window, so a passage that a third
    of the corpus shares is as cheap as any other.
    """
    own = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    lines = own.selectExpr("doc_id", f"filter(transform(split(text, '\\n'), l -> {_TRIMMED}), l -> l <> '') AS lines")
    firsts = (lines.selectExpr("doc_id", f"posexplode({_WINDOWS}) AS (place, window)")
              .groupBy("window").agg(F.min(F.struct("doc_id", "place")).alias("first"))
              .groupBy(F.col("first.doc_id").alias("first_id")).agg(F.collect_list("first.place").alias("firsts")))
    return (own.join(firsts, F.col("doc_id").eqNullSafe(F.col("first_id")), "left")
            .selectExpr("doc_id", "split(text, '\\n') AS lines", "coalesce(firsts, array()) AS firsts")
            # the line number of each line with more than blanks
            .selectExpr("doc_id", "lines", "firsts", f"filter(transform(lines, (l, i) -> if({_TRIMMED} <> '', i, -1)), i -> i >= 0) AS filled")
            .selectExpr("doc_id", "lines", "size(filled) AS n_lines", """array_distinct(flatten(transform(
                array_except(if(size(filled) > 0, sequence(0, greatest(size(filled) - 3, 0)), array()), firsts), at -> slice(filled, at + 1, 3)))) AS gone""")
            .selectExpr("doc_id", "CAST(n_lines AS bigint) AS n_lines", "CAST(size(gone) AS bigint) AS n_removed", "lines",
                        "array_except(sequence(0, size(lines) - 1), gone) AS stay")
            # a generated row keeps filters on the result above these steps
            .selectExpr("doc_id", """inline(array(named_struct('n_lines', n_lines, 'n_removed', n_removed, 'text', if(
                n_removed = 0, array_join(lines, '\n'), array_join(transform(stay, i -> get(lines, i)), '\n')))))"""))
