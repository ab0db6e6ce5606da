"""Column expressions for names and cell text. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# First maximal run of Unicode white space (no-break space included), with
# everything before it captured so it can be kept.
_FIRST_BLANK_RUN = r"(?U)^(\S*)\s+"
_ANY_BLANK_RUN = r"(?U)\s+"

# One CSV cell after its comma (a comma is put before the first cell): either a
# quoted part (a doubled quote inside stands for one quote) with whatever follows
# it, or plain text up to the next comma. Every match holds its comma, so no match is
# empty. Nothing is ever given back, so a cell of any length needs no deep stack.
_QUOTED = r'"((?:[^"]++|"")*+)"'
_CSV_CELL = rf',({_QUOTED}[^,]*+|[^,]*+)'

BYTE_ORDER_MARK = "﻿"


def normalize_name(name: str) -> str:
    """Header normal form: every space becomes ``_``, then upper case; nothing is trimmed."""
    return name.replace(" ", "_").upper()


def normalize_name_col(c: Column) -> Column:
    """``normalize_name`` as a column expression."""
    return F.upper(F.replace(c, F.lit(" "), F.lit("_")))


def loose_name_col(c: Column) -> Column:
    """Looser header form for spotting variants: spaces trimmed at both ends, each
    run of inner spaces made one ``_``, upper case."""
    return F.upper(F.regexp_replace(F.trim(c), " +", "_"))


def underscore_first_blank(c: Column) -> Column:
    """Replace the first run of white space in a cell by one ``_``; later runs stay."""
    return F.regexp_replace(c, _FIRST_BLANK_RUN, "$1_")


def underscore_all_blanks(c: Column) -> Column:
    """Replace every run of white space in a cell by one ``_``."""
    return F.regexp_replace(c, _ANY_BLANK_RUN, "_")


def round_decimal(c: Column, dtype: T.DataType, scale: int = 4) -> Column:
    """Round half away from zero at ``scale`` places, as ``decimal(38, scale)``.

    Doubles are rounded from their shortest decimal form (0.00015 gives 0.0002);
    NaN and infinities give null.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        c = F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)
    return c.cast(T.DecimalType(38, scale))


def as_text(c: Column, dtype: T.DataType) -> Column:
    """A cell as text: decimals keep their scale (-2.5000), doubles their shortest
    decimal form, never with an exponent (0.0005, NaN as NaN), integers their digits;
    null stays null."""
    if isinstance(dtype, T.StringType):
        return c
    short = c.cast(T.StringType())
    if not isinstance(dtype, T.DoubleType):
        return short
    # 1.25E-5 has the digits 125 and the power -5
    digits = F.regexp_replace(F.regexp_replace(short, r"(\.0)?E.*$", ""), r"[-.]", "")
    power = F.regexp_extract(short, r"E(-?[0-9]+)$", 1).try_cast("int")
    whole = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."),
                     F.coalesce(F.nullif(F.substring(whole, power + 2, F.length(whole)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(F.when(F.startswith(short, F.lit("-")), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    return F.when(F.contains(short, F.lit("E")), plain).otherwise(short)


_LONG_TEXT = r"^-?[0-9]+$"
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def type_of_cells(cells: Column) -> Column:
    """The type that all text cells of a group fit, as an aggregate: bigint when all filled
    ones are digits with an optional minus sign that fit 64 bits, else double when all are decimal
    numbers or NaN, else string (so dates stay text, and so does a column without cells)."""
    filled = cells != ""
    is_long = cells.rlike(_LONG_TEXT) & cells.try_cast("bigint").isNotNull()
    is_double = (cells.rlike(DOUBLE_TEXT) | (cells == "NaN")) & cells.try_cast("double").isNotNull()
    return (F.when(~F.coalesce(F.bool_or(filled), F.lit(False)), "string")
            .when(F.bool_and(~filled | is_long), "bigint")
            .when(F.bool_and(~filled | is_double), "double")
            .otherwise("string"))


def strip_bom(c: Column) -> Column:
    """Drop a leading byte-order mark."""
    return F.regexp_replace(c, "^" + BYTE_ORDER_MARK, "")


def csv_cells(line: Column) -> Column:
    """Split one CSV record into its cells.

    Comma separated, double-quote quoting, a doubled quote inside quotes is one
    quote, commas inside quotes are text, nothing trimmed. Text after a closing quote
    belongs to the cell. An empty line gives an empty array.
    """
    raw = F.when(
        line == "", F.array().cast("array<string>")
    ).otherwise(F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_CELL), 1))

    def unquote(cell: Column) -> Column:
        inside = F.regexp_extract(cell, f"^{_QUOTED}", 1)
        after = cell.substr(F.length(inside) + 3, F.length(cell))
        return F.when(
            cell.rlike(f"^{_QUOTED}"), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)
        ).otherwise(cell)

    return F.transform(raw, unquote)


def csv_record(cells: Column) -> Column:
    """An array of text cells as one CSV record, every cell in quotes, so that any text
    survives (``csv_cells`` splits it again)."""
    quoted = F.transform(cells, lambda cell: F.concat(F.lit('"'), F.replace(cell, F.lit('"'), F.lit('""')), F.lit('"')))
    return F.concat_ws(",", quoted)
