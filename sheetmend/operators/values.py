"""Value profiling and recoding.

Recode rules are replayable data: ``(seq, match_columns, match_values,
target_column, new_value)``, applied in ``seq`` order, each seeing the edits of
the rules before it. Because rules only look at the columns they name, they are
applied to the distinct combinations of those columns (far fewer than rows) by
folding the ordered rules, a bounded number at a time, with the higher-order
``aggregate`` function; the combinations that change are then joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetmend.functions.text import as_text, underscore_all_blanks, underscore_first_blank
from sheetmend.operators.indexing import with_global_index
from sheetmend.runtime import col, lookup_join, materialized, null_safe_on

# Rules that one plan holds; more are applied in turn, so many at a time.
RULES_AT_ONCE = 1_000


class RuleError(ValueError):
    """A recode rule or edit that cannot be applied to the table."""


@dataclass(frozen=True)
class Recode:
    """Set ``target`` to ``new_value`` on rows whose ``columns`` hold ``values``."""

    columns: tuple[str, ...]
    values: tuple[str | None, ...]
    target: str
    new_value: str | None
    seq: int | None = None


# What rules changed in one combination of values, in order.
_CHANGES = "array<struct<seq:bigint,column_name:string,old_value:string,new_value:string>>"


def text_cells(df: DataFrame, keep: Sequence[str] = (), all_runs: bool = False) -> DataFrame:
    """Every column but ``keep`` as text, with the first run of white space in each
    cell made one ``_`` (every run with ``all_runs``). Null stays null."""
    blanks = underscore_all_blanks if all_runs else underscore_first_blank
    return df.select(
        *[
            col(f.name) if f.name in keep else blanks(as_text(col(f.name), f.dataType)).alias(f.name)
            for f in df.schema.fields
        ]
    )


def stringify(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every column but ``keep`` cast to text; null stays null."""
    return df.select(
        *[
            col(f.name) if f.name in keep else as_text(col(f.name), f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )


def value_profile(df: DataFrame, cols: Sequence[str], count_col: str = "len") -> DataFrame:
    """Rows per distinct combination of ``cols`` (null is a value), numbered from 0
    in ascending order of all of ``cols``, nulls first, text by code point."""
    counts = df.groupBy(*[col(c) for c in cols]).agg(F.count(F.lit(1)).alias(count_col))
    indexed = with_global_index(counts, [col(c).asc_nulls_first() for c in cols], "index")
    return indexed.select("index", *[col(c) for c in cols], count_col)


def value_conflicts(profile: DataFrame, first: str) -> DataFrame:
    """Profile rows whose ``first`` value (null counting as one) has several
    combinations; indices keep their gaps."""
    crowded = (
        profile.groupBy(col(first).alias("__first"))
        .agg(F.count(F.lit(1)).alias("__n"))
        .where(F.col("__n") > 1)
    )
    return lookup_join(profile, crowded, null_safe_on(profile, crowded, [(first, "__first")]), "left_semi")


def rules_from_table(rules: DataFrame) -> Iterator[Recode]:
    """The rules of a table in ``seq`` order; the driver holds one partition at a time."""
    for r in rules.orderBy("seq").toLocalIterator():
        yield Recode(tuple(r["match_columns"]), tuple(r["match_values"]), r["target_column"], r["new_value"], r["seq"])


def validate_rules(rules: Iterable[Recode], columns: Sequence[str]) -> list[str]:
    """Every rule must name existing columns, one value per column, and a target
    among its match columns. Returns the columns that the rules name."""
    known = set(columns)
    named: dict[str, None] = {}
    for i, r in enumerate(rules, start=1):
        if not r.columns or len(r.columns) != len(r.values):
            raise RuleError(f"rule {i}: needs one value per match column")
        missing = [c for c in r.columns if c not in known]
        if missing:
            raise RuleError(f"rule {i}: no column {missing[0]!r} in the table")
        if r.target not in r.columns:
            raise RuleError(f"rule {i}: target {r.target!r} is not one of its match columns")
        named.update(dict.fromkeys(r.columns))
    return list(named)


def _rule_literal(rules: Sequence[Recode]) -> Column:
    def text(v: str | None) -> Column:
        return F.lit(v).cast(T.StringType())

    return F.array(
        *[
            F.struct(
                F.array(*[text(c) for c in r.columns]).alias("cols"),
                F.array(*[text(v) for v in r.values]).alias("vals"),
                text(r.target).alias("target"),
                text(r.new_value).alias("new"),
                F.lit(r.seq).cast("bigint").alias("seq"),
            )
            for r in rules
        ]
    )


def _fold(state: Column, rules: Sequence[Recode], match: str) -> Column:
    def matches(acc: Column, r: Column) -> Column:
        if match == "exact":
            return F.forall(
                F.sequence(F.lit(1), F.size(r["cols"])),
                lambda i: acc[F.element_at(r["cols"], i)].eqNullSafe(F.element_at(r["vals"], i)),
            )
        return F.forall(
            r["cols"],
            lambda c: F.coalesce(
                acc[c].isNotNull() & F.array_contains(r["vals"], acc[c]), F.lit(False)
            ),
        )

    def step(acc: Column, r: Column) -> Column:
        cells, old = acc["cells"], acc["cells"][r["target"]]
        change = F.struct(r["seq"].alias("seq"), r["target"].alias("column_name"), old.alias("old_value"), r["new"].alias("new_value"))
        edited = F.struct(
            F.transform_values(cells, lambda k, v: F.when(k == r["target"], r["new"]).otherwise(v)).alias("cells"),
            F.concat(acc["changes"], F.array(change)).alias("changes"),
        )
        return F.when(matches(cells, r) & ~old.eqNullSafe(r["new"]), edited).otherwise(acc)

    return F.aggregate(_rule_literal(rules), state, step)


def _recoded_combinations(
    df: DataFrame, rules: Sequence[Recode] | DataFrame, match: str, at_once: int
) -> tuple[list[str], DataFrame | None]:
    """The columns that the rules name, and every distinct combination of their values:
    as found (``__old0``, ...), as the rules leave it (``__new0``, ...), and the
    ``__changes`` in between."""
    if match not in ("exact", "membership"):
        raise ValueError("match must be 'exact' or 'membership'")
    in_order = lambda: rules_from_table(rules) if isinstance(rules, DataFrame) else iter(rules)
    touched = validate_rules(in_order(), df.columns)
    if not touched:
        return [], None
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    combos = df.select(
        *[as_text(col(c), dtypes[c]).alias(f"__old{i}") for i, c in enumerate(touched)]
    ).distinct()
    cells = F.map_from_arrays(
        F.array(*[F.lit(c) for c in touched]),
        F.array(*[F.col(f"__old{i}") for i in range(len(touched))]),
    )
    state = F.struct(cells.alias("cells"), F.array().cast(_CHANGES).alias("changes"))
    left = in_order()
    folded = combos.withColumn("__state", _fold(state, list(islice(left, at_once)), match))
    while block := list(islice(left, at_once)):
        folded = materialized(folded).withColumn("__state", _fold(F.col("__state"), block, match))
    return touched, materialized(folded).withColumns(
        {f"__new{i}": F.col("__state.cells")[F.lit(c)] for i, c in enumerate(touched)}
        | {"__changes": F.col("__state.changes")}
    ).drop("__state")


def recode(
    df: DataFrame,
    rules: Sequence[Recode] | DataFrame,
    match: str = "exact",
    at_once: int = RULES_AT_ONCE,
) -> DataFrame:
    """Apply recode rules in order; later rules see earlier edits.

    ``match='exact'``: each match column equals the value at the same position,
    null matching only null. ``match='membership'``: each match column holds a
    non-null value found anywhere in the rule's values, position ignored (a
    looser test: rule ``(x, y)`` also edits rows ``(y, x)`` and ``(x, x)``).
    The new value is taken literally.

    Rules are applied to the distinct combinations of the columns they touch; the
    combinations that change are joined back to the rows. Every ``at_once`` rules
    are folded over each combination inside one plan.
    """
    touched, finished = _recoded_combinations(df, rules, match, at_once)
    if not touched:
        return df
    differs = [~F.col(f"__old{i}").eqNullSafe(F.col(f"__new{i}")) for i in range(len(touched))]
    changed = finished.drop("__changes").where(reduce(lambda a, b: a | b, differs)).withColumn("__hit", F.lit(True))
    cond = null_safe_on(df, changed, [(c, f"__old{i}") for i, c in enumerate(touched)])
    joined = lookup_join(df, changed, cond, "left")
    hit = F.col("__hit").isNotNull()
    return joined.select(
        *[
            (
                F.when(hit, F.col(f"__new{touched.index(f.name)}"))
                .otherwise(as_text(col(f.name), f.dataType))
                .alias(f.name)
                if f.name in touched
                else col(f.name)
            )
            for f in df.schema.fields
        ]
    )


def recode_changes(
    df: DataFrame,
    rules: Sequence[Recode] | DataFrame,
    keys: Sequence[str],
    match: str = "exact",
    at_once: int = RULES_AT_ONCE,
) -> DataFrame:
    """What ``recode`` changes, rule by rule: ``keys`` of the row, the rule's ``seq``,
    ``column_name``, and the cell's text just before and after the rule. A rule that
    leaves a cell as it was gives no row."""
    touched, finished = _recoded_combinations(df, rules, match, at_once)
    if not touched:
        return df.select(*[col(k) for k in keys], F.inline(F.array().cast(_CHANGES)))
    changed = finished.where(F.size("__changes") > 0).select(*[f"__old{i}" for i in range(len(touched))], "__changes")
    cond = null_safe_on(df, changed, [(c, f"__old{i}") for i, c in enumerate(touched)])
    return lookup_join(df, changed, cond).select(*[col(k) for k in keys], F.inline("__changes"))


def recode_by_index(
    df: DataFrame, cols: Sequence[str], edits: Sequence[tuple[int, str, str]]
) -> DataFrame:
    """Apply edits ``(index, target, value)`` that name a combination of ``cols``
    by its ``value_profile`` index. All indices are resolved against one profile
    of ``df`` first; an unknown index or a target outside ``cols`` is refused
    before any edit."""
    for _, target, _ in edits:
        if target not in cols:
            raise RuleError(f"edit target {target!r} is not one of {list(cols)}")
    wanted = sorted({int(i) for i, _, _ in edits})
    profile = value_profile(df, cols)
    found = {
        r["index"]: tuple(r[c] for c in cols)
        for r in profile.where(F.col("index").isin(wanted)).collect()
    }
    unknown = [i for i in wanted if i not in found]
    if unknown:
        raise RuleError(f"unknown profile index {unknown[0]}")
    rules = [Recode(tuple(cols), found[int(i)], target, value) for i, target, value in edits]
    return recode(df, rules, "exact")
