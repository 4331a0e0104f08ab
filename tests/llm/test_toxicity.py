"""Held-out accuracy of the toxicity chain, and its behaviour on odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerlink.llm.toxicity import category_probabilities, fit_chain
from ledgerlink.sources.tables import table_path


def test_held_out_documents(spark):
    sf01 = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(table_path(sf01, "documents"))
    labels = spark.read.parquet(table_path(sf01, "labels")).withColumn("low_quality", 1 - F.col("quality"))
    held_out = F.col("doc_id") % 4 == 0
    chain = fit_chain(docs, labels.where(~held_out), ["low_quality", "toxic"])
    rows = (
        docs.join(labels.where(held_out), "doc_id")
        .select("toxic", category_probabilities(chain, F.col("text"))["toxic"].alias("p")).collect()
    )
    right = [(r.p >= 0.5) == (r.toxic == 1) for r in rows]
    assert len(right) > 50 and sum(right) >= 0.97 * len(right)


def test_odd_rows(spark):
    """Texts and labels made up for the test."""
    # Twelve words of their own keep the texts from being near copies, which count once.
    own = [" ".join(chr(97 + i % 26) + chr(97 + i // 26) + chr(97 + k) for k in range(12)) for i in range(60)]
    rows = [(i, "you " + "idiot " * (i % 2) + f"fine day {own[i]}", "x") for i in range(60)]
    docs = spark.createDataFrame([*rows, (60, None, None), (61, "", None), (62, "a fine IDIOT!! " + "day " * 50_000, None)], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, 1), (60, None), (None, 1)], "doc_id long, toxic int")
    chain = fit_chain(docs, labels)
    got = {r.doc_id: r.p >= 0.5 for r in docs.select("doc_id", category_probabilities(chain, F.col("text"))["toxic"].alias("p")).collect()}
    assert got == {**{i: i % 2 == 1 for i in range(60)}, 60: False, 61: False, 62: True}
    none = fit_chain(docs, labels.limit(0), ["toxic"])
    assert docs.select(category_probabilities(none, F.col("text"))["toxic"].alias("p")).where("p > 0.1").count() == 0
    assert docs.limit(0).select(category_probabilities(chain, F.col("text")).alias("p")).count() == 0
