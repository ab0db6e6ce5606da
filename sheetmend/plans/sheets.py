"""Jobs over the yearly sample sheets and the rule tables.

Each job takes a session and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame; nothing is collected
except header names and small rule tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmend.functions.text import DOUBLE_TEXT, normalize_name
from sheetmend.operators import codes
from sheetmend.operators import coordinates as coords
from sheetmend.operators import duplicates as dups
from sheetmend.operators import pairings
from sheetmend.operators import schema
from sheetmend.operators import spellings
from sheetmend.operators import values
from sheetmend.plans import cleaner, stages
from sheetmend.runtime import col, lookup_join, work_dir, write_table
from sheetmend.sources.csv import read_sources, write_csv
from sheetmend.sources.tables import header_rename_rules, read_data_table, read_table, yearly_sheets

ORDER_COL = "line_no"


def merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three sheets merged (stage 1)."""
    return stages.merge(yearly_sheets(spark, tables_dir), header_rename_rules(spark, tables_dir), ORDER_COL)


def merge_yearly_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1: normalise and rename headers, stack the yearly sheets by name
    (written by the cleaner, or reused from a complete earlier run)."""
    return cleaner.stage_table(spark, tables_dir, "1_merged", "merged")


def _sheets_as_csv(spark: SparkSession, tables_dir: str, out: str) -> dict[str, str]:
    """Write each yearly sheet as CSV under its own header and return where."""
    paths = {}
    for label, sheet in yearly_sheets(spark, tables_dir).items():
        paths[label] = f"{out}/{label}"
        write_csv(sheet, paths[label], compressed=True)
    return paths


def merge_csv_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 1 from files: write the yearly sheets as CSV, read each back under its own
    header and merge them; the merged table is written as CSV too. Cells are text but
    for the line number and position; an empty cell is null."""
    out = work_dir(spark, "csv_sheets")
    sheets = _sheets_as_csv(spark, tables_dir, out)
    kinds = {ORDER_COL: "bigint", "latitude": "double", "longitude": "double"}
    read = {
        label: sheet.select(*(F.nullif(col(c), F.lit("")).cast(kinds.get(c, "string")).alias(c) for c in sheet.columns))
        for label, sheet in read_sources(spark, sheets, text=True, multi_line=True).items()
    }
    merged_rows = stages.merge(read, header_rename_rules(spark, tables_dir), ORDER_COL)
    write_csv(merged_rows, f"{out}/merged", compressed=True)
    return merged_rows


def clean_csv_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole cleaner from CSV files to CSV files: the yearly sheets are written as CSV and
    read back with the type that each column's cells fit, so ``007`` is 7 in a column of whole
    numbers. Positions are always numbers; text that is none is null. Every stage is
    written in a fresh folder, as Parquet and CSV."""
    out = work_dir(spark, "clean_csv_sheets")
    renames = header_rename_rules(spark, tables_dir)
    read = read_sources(spark, _sheets_as_csv(spark, tables_dir, out), multi_line=True)
    final = schema.plan_renames({label: [normalize_name(c) for c in sheet.columns] for label, sheet in read.items()}, renames)
    number = lambda c: F.when(c.cast("string").rlike(DOUBLE_TEXT), c.try_cast("double"))
    for label, sheet in read.items():
        places = [c for c, name in zip(sheet.columns, final[label]) if name in (stages.LAT, stages.LON)]
        read[label] = sheet.withColumns({ORDER_COL: col(ORDER_COL).cast("bigint")} | {c: number(col(c)) for c in places})
    recodes = read_table(spark, tables_dir, "value_recodes")
    return cleaner.clean(read, renames, _fixes(spark, tables_dir), recodes, f"{out}/stages").tables["inspected"]


def set_aside_duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 2: merged rows whose sample ID occurs exactly once (the cleaner also
    writes the set-aside rows and the count per repeated ID)."""
    return cleaner.stage_table(spark, tables_dir, "2_deduplicated", "unique")


def duplicated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every merged row whose sample ID occurs more than once."""
    return stages.deduplicate(merged(spark, tables_dir)).duplicated


def duplicate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged rows per sample ID occurring more than once."""
    return dups.duplicate_counts(merged(spark, tables_dir), stages.SAMPLE)


def recover_duplicate_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The samples set aside for a repeated ID, one row each, with the values on which their
    copies agree and the names of disputed columns; positions are rounded first.

    Writes, in a fresh folder: ``reviewed`` (returned), ``restored`` (samples without a
    dispute) and ``disputed`` (every row of the others)."""
    out = work_dir(spark, "recovered_samples")
    copies = cleaner.stage_table(spark, tables_dir, "2_deduplicated", "duplicated").where(col(stages.SAMPLE).isNotNull())
    rounded = coords.fix_precision(copies.drop(*stages.KEYS), [stages.LAT, stages.LON])
    write_table(dups.agreed_values(rounded, stages.SAMPLE), f"{out}/reviewed")
    reviewed = spark.read.parquet(f"{out}/reviewed")
    agreed = F.size("conflicts") == 0
    write_table(reviewed.where(agreed).drop("conflicts"), f"{out}/restored")
    disputed = reviewed.where(~agreed).select(stages.SAMPLE)
    write_table(lookup_join(copies, disputed, stages.SAMPLE, "left_semi"), f"{out}/disputed")
    return reviewed


#: Code columns of the cleaned table and the names they stand for.
CODES = {"REGION_CODE": "REGION", "DISTRICT_CODE": "DISTRICT", "HF_CODE": "HF_NAME"}


def fill_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned sample table with missing codes filled in from rows of the same name, and
    ``filled``, the columns where that was done.

    Writes, in a fresh folder: ``codes`` (each name with its code), ``completed`` (returned)
    and ``completed_csv``, where ``filled`` is text with spaces between the columns."""
    out = work_dir(spark, "completed_codes")
    cleaned = cleaner.resume_cleaning(spark, tables_dir)
    write_table(codes.code_list(cleaned, CODES), f"{out}/codes")
    filled = codes.fill_codes(cleaned, CODES, spark.read.parquet(f"{out}/codes"))
    write_table(filled, f"{out}/completed")
    completed = spark.read.parquet(f"{out}/completed")
    write_csv(completed.withColumn("filled", F.concat_ws(" ", "filled")), f"{out}/completed_csv", compressed=True)
    return completed


def samples_across_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample IDs found in more than one yearly sheet."""
    return dups.keys_in_several_sources(merged(spark, tables_dir), stages.SAMPLE, stages.SOURCE)


# The reports below are lazy plans over the same stage transforms the cleaner
# runs; only the stage jobs above and below write the cleaner's tables.


def _unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.deduplicate(merged(spark, tables_dir)).unique


def _fixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stages.reconcile(_unique(spark, tables_dir), _fixes(spark, tables_dir)).fixed


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return values.text_cells(_fixed(spark, tables_dir), keep=stages.KEYS)


def _fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "coordinate_fixes")


def coordinate_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per facility and rounded position after duplicates are set aside."""
    return stages.inventory(_unique(spark, tables_dir))


def coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities with more than one rounded position after duplicates are set aside."""
    return stages.conflicts(_unique(spark, tables_dir))


def unmatched_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position corrections naming no facility of the deduplicated table."""
    return coords.unmatched_fixes(_unique(spark, tables_dir), stages.FACILITY, _fixes(spark, tables_dir))


def effective_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The correction in effect per facility and how many rows it moves."""
    return coords.effective_fixes(_unique(spark, tables_dir), stages.FACILITY, _fixes(spark, tables_dir))


def reconcile_facility_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 3: rounded positions with the latest correction of each facility."""
    return cleaner.stage_table(spark, tables_dir, "3_coordinates", "fixed")


def remaining_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facilities that still have several positions once corrections apply."""
    return stages.conflicts(_fixed(spark, tables_dir))


def draft_coordinate_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A position to settle on for each facility that corrections leave with several."""
    return coords.draft_fixes(remaining_conflicts(spark, tables_dir), stages.FACILITY, stages.LAT, stages.LON)


def coordinate_inventory_after_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All facilities and positions with row counts once corrections apply."""
    return stages.inventory(_fixed(spark, tables_dir))


def inspected_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4 before recodes: every cell as text, first blank run made ``_``."""
    return cleaner.stage_table(spark, tables_dir, "4_inspected", "inspected_before_recodes")


def underscore_all_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blank run of every cell made ``_``."""
    return values.text_cells(_fixed(spark, tables_dir), keep=stages.KEYS, all_runs=True)


def inspect_value_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage 4: text cells with the value recode rules applied in order."""
    return cleaner.stage_table(spark, tables_dir, "4_inspected", "inspected")


PROFILE_COLUMNS = ["DISTRICT", "REGION"]


def value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered counts of each district and region combination."""
    return values.value_profile(_text(spark, tables_dir), PROFILE_COLUMNS)


def value_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts that appear under more than one region spelling."""
    return values.value_conflicts(value_profile(spark, tables_dir), PROFILE_COLUMNS[0])


# Corrections by profile index used by ``recode_by_index``: (index, target, value).
INDEX_EDITS = [(0, "REGION", "CHECKED"), (1, "DISTRICT", "CHECKED")]


def recode_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply corrections that name a combination by its profile index."""
    edited = values.recode_by_index(_text(spark, tables_dir), PROFILE_COLUMNS, INDEX_EDITS)
    return edited.select(*stages.KEYS, *PROFILE_COLUMNS)


RECODABLE = ["REGION", "DISTRICT", "HF_NAME", "SEX"]


def _sheet_2023_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    sheet = schema.normalize_headers(read_data_table(spark, tables_dir, "sheet_2023"))
    return values.text_cells(sheet, keep=["LINE_NO"])


def _replay_on_2023(spark: SparkSession, tables_dir: str, match: str) -> DataFrame:
    rules = read_table(spark, tables_dir, "value_recodes")
    out = values.recode(_sheet_2023_text(spark, tables_dir), rules, match)
    return out.select("LINE_NO", *RECODABLE)


def recode_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value recodes on the 2023 sheet, positional null-safe matching."""
    return _replay_on_2023(spark, tables_dir, "exact")


def recode_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value recodes on the 2023 sheet, set-membership matching."""
    return _replay_on_2023(spark, tables_dir, "membership")


#: Columns whose spellings are compared, and the column within whose values that is done.
SPELLED_COLUMNS = {"REGION": None, "DISTRICT": "REGION", "HF_NAME": "DISTRICT"}


def draft_value_recodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spellings of a region, district or facility with the usual spelling to use instead, to
    be reviewed before they become recode rules."""
    return spellings.usual_spellings(inspected_text(spark, tables_dir), SPELLED_COLUMNS)


def facility_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facility codes that go with more than one facility name in 2023."""
    sheet = read_data_table(spark, tables_dir, "sheet_2023").select(
        col("HF_code").alias("HF_CODE"), col("HF_name").alias("HF_NAME")
    )
    profile = values.value_profile(sheet, ["HF_CODE", "HF_NAME"])
    return values.value_conflicts(profile, "HF_CODE")


RARE_PAIRING_COLUMNS = ["Region", "Region_code", "District", "District_code", "HF_name", "HF_code"]


def rare_pairings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rare pairings among the 2023 region, district and facility names and codes."""
    sheet = read_data_table(spark, tables_dir, "sheet_2023")
    return pairings.rare_pairings(sheet, RARE_PAIRING_COLUMNS)


def _sheet_columns(spark: SparkSession, tables_dir: str) -> dict[str, list[str]]:
    return {
        label: [c for c in df.columns if c != ORDER_COL]
        for label, df in yearly_sheets(spark, tables_dir).items()
    }


def rename_across(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sheet column's original and final name after the rename rules."""
    originals = _sheet_columns(spark, tables_dir)
    normalized = {label: [normalize_name(c) for c in names] for label, names in originals.items()}
    for label, names in normalized.items():
        schema.check_unique(names, f"sheet {label}")
    final = schema.plan_renames(normalized, header_rename_rules(spark, tables_dir))
    rows = [
        (label, p, o, f)
        for label in originals
        for p, (o, f) in enumerate(zip(originals[label], final[label]), start=1)
    ]
    return spark.createDataFrame(
        rows, "source string, position int, original_name string, final_name string"
    )


def new_columns_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For 2022 and 2023, normalised names missing from every earlier sheet."""
    frames = {
        label: schema.normalize_headers(df.drop(ORDER_COL))
        for label, df in yearly_sheets(spark, tables_dir).items()
    }
    return schema.new_columns(schema.frame_catalog(spark, frames))


def sheet_header_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sheet headers: which names each sheet shares and which are its own."""
    catalog = schema.frame_catalog(spark, yearly_sheets(spark, tables_dir), exclude=[ORDER_COL])
    sharing = schema.header_sharing(catalog)
    order = schema.all_columns(catalog).select(
        "column_name", F.col("union_position").alias("in_union_order")
    )
    return sharing.join(order, "column_name").select("source", "column_name", "shared", "in_union_order")


def union_sheets_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheets stacked as text on their raw names, blanks for absent columns."""
    return schema.stack_as_text(yearly_sheets(spark, tables_dir), keys=[ORDER_COL]).select(
        "source", "line_no", "union_position", "column_name", "value"
    )
