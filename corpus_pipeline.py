"""From raw documents to packed training sequences, in five stages.

Each stage takes all that its predecessor kept; its result is written as Parquet
and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.llm.exact import drop_exact_copies
from ledgerlink.llm.mixing import mixed_documents
from ledgerlink.llm.near import drop_near_duplicates
from ledgerlink.llm.packing import pack_documents
from ledgerlink.llm.queries import toxicity_chain
from ledgerlink.llm.toxicity import category_probabilities
from ledgerlink.sources.store import materialize
from ledgerlink.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity chain doesn't reject; null texts count as empty and stay."""
    return docs.where(category_probabilities(toxicity_chain(docs, folder), F.col("text"))["toxic"] < 0.5)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id; null texts are empty."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near duplicates; texts without words are one class."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Ids should be unique: rows that share one, or have none, are all taken as often as the
    one of them that is taken most.
    """
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in training sequences."""
    # The workers also hold what earlier stages left in memory, so they remember fewer words.
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", cached_words=400_000)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
