"""Column expressions shared by the operators."""

from sheetmend.functions.text import (
    as_text,
    csv_cells,
    loose_name_col,
    normalize_name,
    normalize_name_col,
    round_decimal,
    strip_bom,
    underscore_all_blanks,
    underscore_first_blank,
)

__all__ = [
    "as_text",
    "csv_cells",
    "loose_name_col",
    "normalize_name",
    "normalize_name_col",
    "round_decimal",
    "strip_bom",
    "underscore_all_blanks",
    "underscore_first_blank",
]
