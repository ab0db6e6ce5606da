"""Value co-occurrence between columns and rare pairings.

Every pair of different columns is generated from the row itself with one
``inline`` of a fixed array (no self-join), and counted with a partial
aggregation, so low-cardinality pairs collapse before the shuffle. Rare pairings
are candidates for review: a value of one column that goes with a handful of
values of another, one of them only rarely, often marks a typo.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.operators.integrity import text
from sheetmend.runtime import lookup_join, materialized


def _pair_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per pair of columns, in one direction, and their two values:
    ``(k, x, y, count)``. One small integer ``k = i * c + j`` names the columns; it
    hashes and shuffles faster than two names. Each column is turned to text once."""
    c = len(cols)
    values = df.select(*[text(name).alias(f"__v{i}") for i, name in enumerate(cols)])
    pairs = F.array(
        *[
            F.struct(
                F.lit(a * c + b).cast("int").alias("k"),
                F.col(f"__v{a}").alias("x"),
                F.col(f"__v{b}").alias("y"),
            )
            for a in range(c)
            for b in range(a + 1, c)
        ]
    )
    return values.select(F.inline(pairs)).groupBy("k", "x", "y").agg(F.count(F.lit(1)).alias("count"))


def _both_ways(counts: DataFrame, c: int) -> DataFrame:
    """Each counted pair of ``c`` columns, and the same pair with its columns swapped."""
    turned = (F.col("k") % c * c + F.floor(F.col("k") / c)).cast("int")
    both = F.array(F.struct("k", "x", "y"), F.struct(turned.alias("k"), F.col("y").alias("x"), F.col("x").alias("y")))
    return counts.select(F.inline(both), "count")


def _named(counts: DataFrame, cols: Sequence[str], *extra) -> DataFrame:
    names = F.array(*[F.lit(name) for name in cols])
    c = len(cols)
    return counts.select(
        F.element_at(names, (F.col("k") / c).cast("int") + 1).alias("first_header"),
        F.col("x").alias("first_value"),
        F.element_at(names, (F.col("k") % c).cast("int") + 1).alias("second_header"),
        F.col("y").alias("second_value"),
        "count",
        *extra,
    )


def cooccurrence(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows per value pair, for every ordered pair of different columns:
    ``(first_header, first_value, second_header, second_value, count)``.
    Null reads as the empty string; counts sum to rows * c * (c - 1)."""
    cols = list(cols) if cols is not None else list(df.columns)
    return _named(_both_ways(_pair_counts(df, cols), len(cols)), cols)


def dependencies(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """How far each column fixes the value of each other one, a row for every ordered pair:
    ``(determinant, dependent, values, broken_values, rows, exceptions, agreement)``.

    Only values of the determinant on two or more rows count. ``broken_values`` go with several
    dependent values; their rows without the most common one are ``exceptions``, and
    ``agreement`` is the share of the other rows (null without rows).
    """
    cols = list(cols) if cols is not None else list(df.columns)
    c = len(cols)
    values = _both_ways(_pair_counts(df, cols), c).groupBy("k", "x").agg(
        F.sum("count").alias("rows"), F.max("count").alias("usual"), F.count(F.lit(1)).alias("partners"))
    found = values.where("rows > 1").groupBy("k").agg(
        F.count(F.lit(1)).alias("values"), F.count_if(F.col("partners") > 1).alias("broken_values"),
        F.sum("rows").alias("rows"), F.sum(F.col("rows") - F.col("usual")).alias("exceptions"))
    pairs = df.sparkSession.createDataFrame(
        [(a * c + b, cols[a], cols[b]) for a in range(c) for b in range(c) if a != b], "k int, determinant string, dependent string")
    return pairs.join(found, "k", "left").fillna(0).select(
        "determinant", "dependent", "values", "broken_values", "rows", "exceptions",
        F.try_divide(F.col("rows") - F.col("exceptions"), "rows").alias("agreement"))


def _open_groups(values: DataFrame, c: int, max_partners: int, max_frac: float) -> DataFrame:
    """Values that can have a rare partner, and the columns where: ``(a, x, others)``.

    The partners of a value are gathered as a set of 64 bits for each other column, one bit
    for each hash, so the sets of near-unique columns stay as small as all others. At least as
    many partners as bits are there for sure, which rules a group out once
    ``max_partners`` bits are set; the groups left are counted exactly."""
    bits = {f"__b{j}": F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(f"__v{j}"), F.lit(64))) for j in range(c)}
    own = F.inline(F.array(*[F.struct(F.lit(i).alias("a"), F.col(f"__v{i}").alias("x")) for i in range(c)]))
    groups = values.withColumns(bits).select(own, *bits).groupBy("a", "x").agg(
        F.count(F.lit(1)).alias("__total"), *[F.bit_or(b).alias(b) for b in bits])
    few = [F.when((F.col("a") != j) & (F.bit_count(f"__b{j}") < max_partners), F.lit(j)) for j in range(c)]
    return (groups.where(F.lit(1) / F.col("__total") < max_frac)
            .select("a", "x", F.array_compact(F.array(*few)).alias("others")).where(F.size("others") > 0))


def rare_pairings(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    max_partners: int = 10,
    max_frac: float = 0.2,
    max_count: int = 30,
) -> DataFrame:
    """Pairs ``(A=x, B=y)`` where x goes with more than one but fewer than
    ``max_partners`` values of B, and y is rare among them: ``count / total <
    max_frac`` and ``count < max_count`` (all limits strict; the total is over
    all of x's partners). Adds ``frac = count / total``.

    A first pass finds the groups ``(A, x, B)`` that can hold a rare pair; only their pairs
    are counted, so values on few rows and columns with many partners cost nothing more. The
    counts are written once and read twice: to size each group, and to keep its rare pairs.
    """
    cols = list(cols) if cols is not None else list(df.columns)
    c = len(cols)
    values = df.select(*[text(name).alias(f"__v{i}") for i, name in enumerate(cols)])
    wanted = materialized(_open_groups(values, c, max_partners, max_frac))
    row = F.array(*[f"__v{i}" for i in range(c)])
    cells = values.select(row.alias("__row"), F.posexplode(row).alias("a", "x"))
    pairs = lookup_join(cells, wanted, ["a", "x"]).select("a", "x", "__row", F.explode("others").alias("b")).select(
        (F.col("a") * c + F.col("b")).alias("k"), "x", F.col("__row")[F.col("b")].alias("y"))
    counts = materialized(pairs.groupBy("k", "x", "y").agg(F.count(F.lit(1)).alias("count")))
    group = ["k", "x"]
    groups = (
        counts.groupBy(*group)
        .agg(F.count(F.lit(1)).alias("__partners"), F.sum("count").alias("__total"))
        .where((F.col("__partners") > 1) & (F.col("__partners") < max_partners))
    )
    joined = lookup_join(counts.where(F.col("count") < max_count), groups, group, "inner")
    frac = F.col("count") / F.col("__total")
    return _named(joined.where(frac < max_frac), cols, frac.alias("frac"))
