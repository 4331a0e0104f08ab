"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.exact import exact_copies
from ledgerlink.llm.infill import fill_in_middle, restored
from ledgerlink.llm.leaks import find_leaks
from ledgerlink.llm.lines import remove_repeated_lines
from ledgerlink.llm.mixing import mix_sources
from ledgerlink.llm.near import near_duplicates
from ledgerlink.llm.packing import pack_documents
from ledgerlink.llm.ppm import score_texts
from ledgerlink.llm.quality import judge_quality
from ledgerlink.llm.repeats import remove_repeats
from ledgerlink.llm.text import ascii_lower
from ledgerlink.llm.toxicity import category_probabilities, fit_chain
from ledgerlink.llm.urls import url_verdicts
from ledgerlink.sources.tables import table_path

CATEGORIES = ("low_quality", "toxic")


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def toxicity_chain(docs: DataFrame, folder: str):
    """The chain for low quality, then toxicity, fitted on the folder's ``labels``."""
    labels = _read(docs.sparkSession, folder, "labels").withColumn("low_quality", 1 - F.col("quality"))
    return fit_chain(docs, labels, CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probabilities of low quality and toxicity, and whether it is toxic."""
    docs = _read(spark, folder, "documents")
    chain = toxicity_chain(docs, folder)
    scored = docs.select("doc_id", category_probabilities(chain, F.col("text")).alias("p"))
    return scored.select("doc_id", "p.low_quality", F.col("p.toxic").alias("toxicity"), (F.col("p.toxic") >= 0.5).alias("toxic"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    pieces = pack_documents(_read(spark, folder, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates and its number of links."""
    return near_duplicates(_read(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    return mix_sources(_read(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, with every text's digest."""
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return exact_copies(_read(spark, folder, "documents"), columns={"text_sha256": digest})


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by its spelling."""
    return url_verdicts(
        _read(spark, folder, "pages"),
        allow=["com/", "www.example.com/en/"],
        block=["example.com/en/", "net/es/", "net/fr/"],
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures, whether it fails outright, and whether it is kept."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = judge_quality(_read(spark, folder, "documents")).withColumn("base_failed", failed)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("good")).alias("kept"), "quality",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learnt from four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return score_texts(_read(spark, folder, "documents"), held_out)


def line_repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those removed as repeats of earlier ones, and what is left."""
    cleaned = remove_repeated_lines(_read(spark, folder, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", F.octet_length("text").cast("long").alias("kept_bytes"), F.sha2("text", 256).alias("kept_sha256")
    )


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 100 bytes that occur earlier."""
    cut = remove_repeats(_read(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document are from the folder's ``benchmark``, and from which items."""
    found = find_leaks(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def infill_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its middle moved, as digests of the new text and of the text rebuilt from it."""
    moved = fill_in_middle(_read(spark, folder, "documents"))
    return moved.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"),
    )
