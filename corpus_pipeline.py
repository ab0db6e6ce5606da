"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but the
last return the columns of ``docs``; their result is written as Parquet and read
again as the next stage's documents. ``run`` applies all of them to ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmend.llm.decontaminate import find_contamination
from sheetmend.llm.line_windows import remove_repeated_lines
from sheetmend.llm.packing import pack
from sheetmend.llm.quality import STANDARD, ledger, passes
from sheetmend.llm.simhash import near_copies
from sheetmend.runtime import quote, work_dir


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Texts with their whole row in place of an id, so that a verdict comes with its row."""
    return docs.select(F.struct(*map(quote, docs.columns)).alias("doc_id"), "text")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the standard policy rejects, null and empty texts among them.
    Repeated rows are judged each for themselves; an empty table stays empty."""
    return ledger(_whole_rows(docs)).where(passes(STANDARD)).select("doc_id.*")


def _free_name(docs: DataFrame, name: str) -> str:
    while name in docs.columns:
        name += "_"
    return name


def _numbered(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, which tells rows with one id apart, and the
    number's name. They are saved, since another read of a table can split it differently
    and number it anew."""
    row = _free_name(docs, "row")
    saved = f"{work_dir(spark, 'numbered_documents')}/rows"
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(saved)
    return spark.read.parquet(saved), row


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out passages of three or more lines and whole shorter texts that occurred before,
    and the documents of which no word is left. ``n_chars``, if there, follows the text.

    Of repeated rows the first counts as the earlier document. Texts that lose nothing stay
    as they are, null and empty ones too; an empty table stays empty."""
    numbered, row = _numbered(spark, docs)
    cut = remove_repeated_lines(numbered.select(F.struct("doc_id", row).alias("doc_id"), "text"))
    rest = _free_name(docs, "rest")
    changed = F.when(F.col("n_removed") > 0, F.col("text"))
    left = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        F.col("doc_id")[row].alias(row), changed.alias(rest))
    columns = {c: quote(c) for c in docs.columns}
    new = {"text": F.col(rest)}
    if "n_chars" in columns:
        new["n_chars"] = F.length(rest).cast(docs.schema["n_chars"].dataType)
    return numbered.join(left, row).select(*(
        (F.when(F.col(rest).isNotNull(), new[c]).otherwise(F.col(name)) if c in new else F.col(name)).alias(c)
        for c, name in columns.items()))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, of repeated rows
    the first. Documents without words are copies of each other; an empty table stays empty."""
    numbered, row = _numbered(spark, docs)
    groups = near_copies(numbered.select(F.struct("doc_id", row).alias("doc_id"), "text"), shingle=4, max_bits=4)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id")[row].alias(row))
    return numbered.join(kept, row, "left_semi").drop(row)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that hold ten consecutive words of a benchmark item, or all words of
    a shorter one. Null and empty texts hold none; repeated rows are searched each for
    themselves; an empty table stays empty."""
    found = find_contamination(_whole_rows(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where(F.size("starts") == 0).select("doc_id.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of 4096. A null or empty text gives its end token
    alone; repeated rows are packed each; an empty table gives no sequence."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables. What a stage keeps is
    written to a fresh folder under the session's shared checkpoint folder."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return STAGES[-1][1](spark, docs, tables_dir)
