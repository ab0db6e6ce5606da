"""Uploaded CSV files held as raw lines ``(file_name, line_no, line)``.

Each file is read under its own header (line 1, byte-order mark dropped), with
the CSV record split inside the JVM (see ``csv_cells``). Headers are one row per
file; they are joined to the data lines through a size-checked broadcast, so the
lines are never shuffled by file and a file holding a large share of all lines
does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.functions.text import csv_cells, loose_name_col, strip_bom, type_of_cells
from sheetmend.operators.indexing import with_global_index
from sheetmend.runtime import lookup_join, materialized

LINE_SCHEMA = "file_name string, line_no bigint, line string"


#: How cells become CSV text: quotes doubled, nothing trimmed.
CSV_TEXT = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"
}


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: ``(file_name, header, header_cells)``, where ``header`` is
    line 1 without a leading byte-order mark and ``header_cells`` its cells."""
    return (
        lines.where(F.col("line_no") == 1)
        .select("file_name", strip_bom(F.col("line")).alias("header"))
        .withColumn("header_cells", csv_cells(F.col("header")))
    )


def indexed_headers(lines: DataFrame) -> DataFrame:
    """``headers`` with ``source_index``: the file's rank by name (code points), from 1."""
    indexed = with_global_index(headers(lines), [F.col("file_name")], "source_index", start=1)
    return indexed.withColumn("source_index", F.col("source_index").cast("int"))


def catalog(lines: DataFrame) -> DataFrame:
    """One row per header cell: ``(source, source_index, position, column_name)``,
    names exactly as written; repeated names give one row each."""
    return indexed_headers(lines).select(
        F.col("file_name").alias("source"),
        "source_index",
        F.posexplode("header_cells").alias("position", "column_name"),
    ).select(
        "source", "source_index", (F.col("position") + 1).cast("int").alias("position"), "column_name"
    )


def parsed_lines(lines: DataFrame, file_headers: DataFrame | None = None) -> DataFrame:
    """Non-empty data lines (line 2 on) with their file's header:
    ``(file_name, line_no, line, header_cells, cells, well_formed)`` plus any extra
    columns of ``file_headers``. A line is well formed when it has as many cells
    as its header; a file without line 1 has a header of no cells, so none of its
    lines is."""
    file_headers = materialized(file_headers if file_headers is not None else headers(lines))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    joined = lookup_join(data, file_headers.drop("header"), "file_name", "left")
    joined = joined.withColumns(
        {"cells": csv_cells(F.col("line")), "header_cells": F.coalesce("header_cells", F.array().cast("array<string>"))}
    )
    return joined.withColumn("well_formed", F.size("cells") == F.size("header_cells"))


def ragged_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: data lines whose cell count differs from their header's:
    ``(file_name, line_no, line, header_cells, line_cells)``."""
    return quarantine_of(parsed_lines(lines))


def quarantine_of(parsed: DataFrame) -> DataFrame:
    """The ragged lines of ``parsed_lines`` output, as in ``ragged_lines``."""
    return parsed.where(~F.col("well_formed")).select(
        "file_name",
        "line_no",
        "line",
        F.size("header_cells").cast("int").alias("header_cells"),
        F.size("cells").cast("int").alias("line_cells"),
    )


def cells_of(parsed: DataFrame) -> DataFrame:
    """One row per cell of each well-formed parsed line:
    ``(file_name, line_no, position, column_name, value)``."""
    return parsed.where(F.col("well_formed")).select(
        "file_name",
        "line_no",
        F.inline(
            F.transform(
                F.arrays_zip(F.col("header_cells").alias("n"), F.col("cells").alias("v")),
                lambda z, i: F.struct(
                    (i + 1).cast("int").alias("position"),
                    z["n"].alias("column_name"),
                    z["v"].alias("value"),
                ),
            )
        ),
    )


def landing_cells(lines: DataFrame) -> DataFrame:
    """Every well-formed data line as text cells under its own header; ragged
    lines are left out (see ``ragged_lines``) and no file is rejected."""
    return cells_of(parsed_lines(lines))


def _located(lines: DataFrame, names: list[str]) -> DataFrame:
    """Well-formed parsed lines with ``name_pos``: for each of ``names``, the
    position of the last header cell with exactly that name, or 0."""
    wanted = F.array(*[F.lit(n) for n in names])
    file_headers = headers(lines).withColumn(
        "name_pos",
        F.transform(
            wanted,
            lambda n: F.when(
                F.array_position(F.reverse("header_cells"), n) > 0,
                F.size("header_cells") - F.array_position(F.reverse("header_cells"), n) + 1,
            ).otherwise(F.lit(0)),
        ),
    )
    return parsed_lines(lines, file_headers).where(F.col("well_formed"))


def _cell_at(pos: F.Column) -> F.Column:
    return F.when(pos > 0, F.element_at("cells", pos.cast("int"))).otherwise(F.lit(""))


def merge_as_text(lines: DataFrame, union_names: list[str]) -> DataFrame:
    """Each well-formed data line on the given union columns:
    ``(file_name, line_no, union_position, column_name, value)``, taking the cell
    under that exact name in the line's own header (the last one if the name
    repeats) and the empty string where the file lacks it."""
    names = F.array(*[F.lit(n) for n in union_names])
    return _located(lines, union_names).select(
        "file_name",
        "line_no",
        F.inline(
            F.transform(
                F.arrays_zip(names.alias("n"), F.col("name_pos").alias("p")),
                lambda z, i: F.struct(
                    (i + 1).cast("int").alias("union_position"),
                    z["n"].alias("column_name"),
                    _cell_at(z["p"]).alias("value"),
                ),
            )
        ),
    )


def merged_csv_lines(lines: DataFrame, union_names: list[str]) -> DataFrame:
    """Each well-formed data line on the union columns as one CSV-formatted line
    (column ``value``), quoted where needed, in union column order."""
    located = _located(lines, union_names)
    row = F.struct(*[_cell_at(F.col("name_pos")[i]).alias(f"c{i + 1}") for i in range(len(union_names))])
    return located.select(F.to_csv(row, CSV_TEXT).alias("value"))


def merged_records(lines: DataFrame, union_names: list[str]) -> DataFrame:
    """The same cells as ``merge_as_text``, one row per line: ``(file_name, line_no, cells)``."""
    return _located(lines, union_names).select(
        "file_name", "line_no", F.transform("name_pos", _cell_at).alias("cells"))


def project_as_text(lines: DataFrame, names: list[str]) -> DataFrame:
    """The same cells as ``merge_as_text`` for some names, one column per name:
    ``(file_name, line_no, *names)``."""
    return _located(lines, names).select(
        "file_name",
        "line_no",
        *[_cell_at(F.col("name_pos")[i]).alias(n) for i, n in enumerate(names)],
    )


def column_types(cells: DataFrame, group: list[str]) -> DataFrame:
    """One inferred type per column group (e.g. file and position), from its cells (see
    ``type_of_cells``). Returns ``(*group, inferred_type)``, one row per group, materialized
    (it is small)."""
    return materialized(cells.groupBy(*group).agg(type_of_cells(F.col("value")).alias("inferred_type")))


def typed_values(type_col: str = "inferred_type") -> dict[str, F.Column]:
    """``long_value``, ``double_value`` and ``string_value`` of ``value`` under the
    type in ``type_col``; an empty cell is null in all three."""
    v, t = F.col("value"), F.col(type_col)
    filled = v != ""
    return {
        "long_value": F.when(filled & (t == "bigint"), F.expr("try_cast(value AS bigint)")),
        "double_value": F.when(filled & (t == "double"), F.expr("try_cast(value AS double)")),
        "string_value": F.when(filled & (t == "string"), v),
    }


def typed_cells(cells: DataFrame, group: list[str]) -> DataFrame:
    """``cells`` with the ``inferred_type`` of their column group and the value in
    the matching one of ``long_value``, ``double_value``, ``string_value``."""
    typed = lookup_join(cells, column_types(cells, group), group, "inner")
    return typed.withColumns(typed_values())


def sample_column_position(header_cells) -> F.Column:
    """Position (from 1) of the first header cell that reads SAMPLE_ID once
    trimmed, inner spaces made ``_`` and upper-cased; 0 if none."""
    return F.array_position(F.transform(header_cells, loose_name_col), F.lit("SAMPLE_ID"))
