"""The corpus operators as named jobs over a folder of Parquet tables.

Each takes ``(spark, tables_dir)`` and applies one operator with production
parameters to the whole table. Digest columns stand for texts and spans.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmend.llm.decontaminate import find_contamination
from sheetmend.llm.language import identify_language
from sheetmend.llm.line_windows import remove_repeated_lines
from sheetmend.llm.packing import pack
from sheetmend.llm.quality import BASE, STANDARD, ledger, passes
from sheetmend.llm.repeated_bytes import remove_repeated_bytes
from sheetmend.llm.secret_scan import find_secrets
from sheetmend.llm.simhash import near_copies
from sheetmend.llm.site_trees import extract_main_text
from sheetmend.llm.token_alignment import alignment_measures
from sheetmend.llm.token_counts import count_tokens
from sheetmend.llm.url_rules import judge_urls


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document that repeat 50 or more bytes of an earlier one, and a
    digest of the rest."""
    cut = remove_repeated_bytes(_table(spark, tables_dir, "documents"))
    return cut.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in ten consecutive words of a benchmark item, and
    which items those are."""
    found = find_contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate(F.arrays_zip("starts", "ends"), F.lit(0).cast("long"), lambda n, r: n + r["ends"] - r["starts"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"), (F.size("starts") > 0).alias("contaminated"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens."""
    counts = count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near copies it belongs to."""
    return near_copies(_table(spark, tables_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials: counts by kind, all spans, and a digest of those
    with a fixed form."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return found.select("doc_id", of("assign"), of("access"), of("hex"),
                        F.sha2(listed(fixed).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


#: Which hosts and paths the crawl keeps.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path and verdict of each crawled page under the crawl's rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, tables_dir, "pages"), rules)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the passages of three or more lines, or the whole shorter text,
    that occurred before."""
    return remove_repeated_lines(_table(spark, tables_dir, "documents"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of each document, the rules it fails, and whether it is kept."""
    return ledger(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE)).alias("base_failed"), passes(STANDARD).alias("kept"), "failed")


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each crawled page."""
    found = extract_main_text(_table(spark, tables_dir, "pages")).withColumn("text", F.array_join("blocks", "\n\n"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies match in each document."""
    return alignment_measures(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
