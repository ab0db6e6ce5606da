"""Coordinate reconciliation: round positions, find entities with several
positions, and apply a replayable table of position corrections.

Positions are compared after rounding only (no distance test), and a missing
position is a value of its own, so it conflicts with a real one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmend.functions.text import round_decimal
from sheetmend.runtime import col, lookup_join, materialized, null_safe_on


def fix_precision(df: DataFrame, cols: Sequence[str], scale: int = 4) -> DataFrame:
    """Round ``cols`` half away from zero to ``scale`` places as ``decimal(38, scale)``;
    NaN gives null. Other columns and the column order are unchanged."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: round_decimal(col(c), dtypes[c], scale) for c in cols})


def coordinate_inventory(
    df: DataFrame, entity: str, lat: str, lon: str, count_col: str = "len"
) -> DataFrame:
    """Rows per entity and rounded position; null counts as a value in each."""
    return (
        fix_precision(df.select(col(entity), col(lat), col(lon)), [lat, lon])
        .groupBy(col(entity), col(lat), col(lon))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def several_positions(inventory: DataFrame, entity: str) -> DataFrame:
    """Inventory rows of entities (null counting as one) with two or more positions.

    The inventory is read twice (to count positions and to filter), so it is
    materialized once; it is far smaller than the rows it summarises.
    """
    inventory = materialized(inventory)
    crowded = (
        inventory.groupBy(col(entity).alias("__entity"))
        .agg(F.count(F.lit(1)).alias("__positions"))
        .where(F.col("__positions") > 1)
        .select("__entity")
    )
    return lookup_join(
        inventory, crowded, null_safe_on(inventory, crowded, [(entity, "__entity")]), "left_semi"
    )


def coordinate_conflicts(
    df: DataFrame, entity: str, lat: str, lon: str, count_col: str = "len"
) -> DataFrame:
    """Entities with more than one rounded position, one row per position."""
    return several_positions(coordinate_inventory(df, entity, lat, lon, count_col), entity)


def draft_fixes(conflicts: DataFrame, entity: str, lat: str, lon: str, count_col: str = "len") -> DataFrame:
    """One position to settle on for each entity with several, to be reviewed: the complete
    one on most rows, of equals the smallest. ``(facility, latitude, longitude, rows,
    other_rows)``; entities without a name or a complete position are left out."""
    complete = col(lat).isNotNull() & col(lon).isNotNull()
    place = F.struct((-col(count_col)).alias("n"), col(lat).alias("lat"), col(lon).alias("lon"))
    drafts = conflicts.where(col(entity).isNotNull()).groupBy(col(entity).alias("facility")).agg(
        F.min(F.when(complete, place)).alias("best"), F.sum(col(count_col)).alias("total"))
    return drafts.where("best is not null").select(
        "facility", F.col("best.lat").alias("latitude"), F.col("best.lon").alias("longitude"),
        (-F.col("best.n")).alias("rows"), (F.col("total") + F.col("best.n")).alias("other_rows"))


def latest_fixes(
    fixes: DataFrame,
    seq: str = "seq",
    entity: str = "facility",
    lat: str = "latitude",
    lon: str = "longitude",
    scale: int = 4,
) -> DataFrame:
    """The correction that takes effect per entity: the one with the largest
    ``seq``, its position rounded like the data, and how many it supersedes.

    Returns ``(facility, seq, latitude, longitude, superseded)`` under the names
    given.
    """
    dtypes = {f.name: f.dataType for f in fixes.schema.fields}
    latest = fixes.groupBy(col(entity)).agg(
        F.max_by(F.struct(col(seq), col(lat), col(lon)), col(seq)).alias("__fix"),
        (F.count(F.lit(1)) - 1).alias("superseded"),
    )
    return latest.select(
        col(entity),
        F.col("__fix").getField(seq).alias(seq),
        round_decimal(F.col("__fix").getField(lat), dtypes[lat], scale).alias(lat),
        round_decimal(F.col("__fix").getField(lon), dtypes[lon], scale).alias(lon),
        "superseded",
    )


def correct_coordinates(
    df: DataFrame,
    entity: str,
    lat: str,
    lon: str,
    fixes: DataFrame,
    fix_entity: str = "facility",
    fix_lat: str = "latitude",
    fix_lon: str = "longitude",
    fix_seq: str = "seq",
    scale: int = 4,
) -> DataFrame:
    """Round every row's position and give all rows of a corrected entity the
    position of its latest correction.

    Names match exactly (case-sensitive, untrimmed); a null name matches no
    correction; a correction of (0, 0) is applied like any other.
    """
    latest = latest_fixes(fixes, fix_seq, fix_entity, fix_lat, fix_lon, scale).select(
        col(fix_entity).alias("__fix_entity"),
        col(fix_lat).alias("__fix_lat"),
        col(fix_lon).alias("__fix_lon"),
    )
    rounded = fix_precision(df, [lat, lon], scale)
    joined = lookup_join(rounded, latest, col(entity) == F.col("__fix_entity"), "left")
    matched = F.col("__fix_entity").isNotNull()
    return joined.withColumns(
        {
            lat: F.when(matched, F.col("__fix_lat")).otherwise(col(lat)),
            lon: F.when(matched, F.col("__fix_lon")).otherwise(col(lon)),
        }
    ).drop("__fix_entity", "__fix_lat", "__fix_lon")


def position_changes(
    df: DataFrame, entity: str, lat: str, lon: str, fixes: DataFrame, keys: Sequence[str], scale: int = 4
) -> DataFrame:
    """What ``correct_coordinates`` changes beyond rounding: ``keys`` of the row, the
    correction's ``seq``, ``column_name``, and the rounded value before and after as text.
    Values that stay as they were give no row."""
    latest = latest_fixes(fixes, scale=scale).select(
        F.col("facility").alias("__fix_entity"), F.col("seq").cast("bigint").alias("__fix_seq"),
        F.col("latitude").alias("__fix_lat"), F.col("longitude").alias("__fix_lon"))
    rounded = fix_precision(df.select(*[col(c) for c in [*keys, entity, lat, lon]]), [lat, lon], scale)
    cells = [F.struct(F.lit(name).alias("column_name"), col(name).cast("string").alias("old_value"), F.col(new).cast("string").alias("new_value"))
             for name, new in ((lat, "__fix_lat"), (lon, "__fix_lon"))]
    return (lookup_join(rounded, latest, col(entity) == F.col("__fix_entity"))
            .select(*[col(k) for k in keys], F.col("__fix_seq").alias("seq"), F.inline(F.array(*cells)))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def unmatched_fixes(df: DataFrame, entity: str, fixes: DataFrame, fix_entity: str = "facility") -> DataFrame:
    """Corrections whose entity equals no entity of ``df`` (exact comparison);
    every such correction row is returned as given."""
    names = df.select(col(entity).alias("__entity")).where(F.col("__entity").isNotNull()).distinct()
    return fixes.join(names, col(fix_entity) == F.col("__entity"), "left_anti")


def effective_fixes(
    df: DataFrame,
    entity: str,
    fixes: DataFrame,
    fix_entity: str = "facility",
    fix_lat: str = "latitude",
    fix_lon: str = "longitude",
    fix_seq: str = "seq",
    scale: int = 4,
    rows_col: str = "rows",
) -> DataFrame:
    """Per corrected entity present in ``df``: the correction in effect, how many
    earlier ones it supersedes, and how many rows of ``df`` it moves."""
    latest = latest_fixes(fixes, fix_seq, fix_entity, fix_lat, fix_lon, scale)
    counts = (
        df.where(col(entity).isNotNull())
        .groupBy(col(entity).alias("__entity"))
        .agg(F.count(F.lit(1)).alias(rows_col))
    )
    return latest.join(counts, col(fix_entity) == F.col("__entity"), "inner").drop("__entity")
