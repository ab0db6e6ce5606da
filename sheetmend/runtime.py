"""Session-level helpers: where jobs keep their files and how lookups are joined.

Every folder a job writes lies under the shared checkpoint folder the cluster
names in ``spark.checkpoint.dir``; each run takes a fresh sub-folder (or, to
resume, a stable one whose contents are never overwritten), so no job ever has
to delete anything.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Largest size in bytes a lookup side may have to be broadcast to every task;
# a session can change it with the setting named below.
DEFAULT_BROADCAST_BYTES = 64 << 20
BROADCAST_BYTES_SETTING = "spark.sheetmend.maxBroadcastBytes"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the session's checkpoint folder. Only a local session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        conf_dir = tempfile.mkdtemp(prefix="sheetmend-checkpoints-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def work_dir(spark: SparkSession, label: str, key: str | None = None) -> str:
    """A folder for one job's outputs under the checkpoint root.

    With ``key`` the folder is stable, so a later run with the same key finds the
    outputs of an earlier one, also in another session (used to resume); without it
    each call is fresh.
    """
    root = checkpoint_root(spark)
    if key is None:
        key = uuid.uuid4().hex
    else:
        # Spark adds a folder of its own for each session to the one configured
        root = spark.conf.get("spark.checkpoint.dir", None) or root
    return "/".join([root.rstrip("/"), "sheetmend", label, key])


def stable_key(*parts: str) -> str:
    """A short stable folder name derived from text such as input paths."""
    text = "\x1f".join(os.path.abspath(p) if os.path.exists(p) else p for p in parts)
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


def size_in_bytes(df: DataFrame) -> int:
    """About how many bytes the rows take in memory: the length of each value as text,
    and 16 more for each value and row."""
    values = [F.coalesce(F.octet_length(col(c).cast("string")), F.lit(0)) for c in df.columns]
    row = sum(values, F.lit(16 * (len(values) + 1)).cast("long"))
    return df.agg(F.sum(row)).first()[0] or 0


def broadcast_limit(spark: SparkSession) -> int:
    """The most bytes that may be sent to every task."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(big: DataFrame, small: DataFrame, on: Column | str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join a large table to a lookup table.

    The lookup side is broadcast only after checking that it takes no more bytes
    than the session's ``spark.sheetmend.maxBroadcastBytes``, which avoids shuffling
    the large side (and the skew of its hot keys). A larger lookup falls back to a
    shuffle join that keeps only the lookup's share in memory, so the large side's wide
    rows are neither sorted nor spilled.
    """
    small = F.broadcast(small) if size_in_bytes(small) <= broadcast_limit(small.sparkSession) else small.hint("shuffle_hash")
    return big.join(small, on, how)


def write_table(df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, packed tightly: saved stages are many copies of one table."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


def materialized(df: DataFrame) -> DataFrame:
    """Compute a derived lookup (typically an aggregate of a large table) once, write it to a
    fresh folder of the shared area and read it from there, so a size check and the join
    that follows do not compute it twice.

    The result belongs to this one call. Nothing is cached in the session, so a later job
    over the same folder, to which files may have been added, never gets these rows.
    Values that depend on how rows are dealt to tasks are settled once they are written.
    """
    path = work_dir(df.sparkSession, "lookups")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the session runs tasks (a small
    file is one partition) over all task slots, so the per-row work that follows
    runs in parallel. Tables already split at least that finely are unchanged."""
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def nothing_there(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """A join condition where null equals null, over (left column, right column) pairs."""
    cond = None
    for lc, rc in pairs:
        term = left[quote(lc)].eqNullSafe(right[quote(rc)])
        cond = term if cond is None else cond & term
    return cond


def quote(name: str) -> str:
    """Back-quote a column name so dots and spaces in it are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """``F.col`` for a raw column name that may contain dots or spaces."""
    return F.col(quote(name))
