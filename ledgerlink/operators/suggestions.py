"""Suggesting the ledger customer that a badly linked CRM account most likely is.

Names are compared as sets of words.  Equal sets are compared once, however many
accounts or customers carry them.  Two sets that share enough words must share one
of their rarest, so candidates come from an equi-join on these alone, and a word such
as a legal form, which most names carry, pairs nobody by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.sources.store import materialize


def name_words(name: Column) -> Column:
    """The distinct runs of letters and decimal digits in the lower-cased name, sorted."""
    runs = F.split(F.lower(name), r"[^\p{L}\p{Nd}]+")
    return F.array_sort(F.array_distinct(F.filter(runs, lambda w: w != "")))


def _rarest(sets: DataFrame, commonness: DataFrame, min_similarity: float) -> DataFrame:
    """``(key, words, word)``: the words by which each set finds its partners."""
    ranked = sets.select("key", "words", F.explode("words").alias("word")).join(commonness, "word")
    ordered = ranked.groupBy("key", "words").agg(F.array_sort(F.collect_list(F.struct("names", "word"))).alias("_by_rarity"))
    size = F.size("words")
    needed = size - F.ceil(size * F.lit(min_similarity) - F.lit(1e-9)).cast("int") + 1
    return ordered.select("key", "words", F.explode(F.slice("_by_rarity", F.lit(1), needed)).alias("_w")).select(
        "key", "words", F.col("_w.word").alias("word")
    )


def suggest_customers(accounts: DataFrame, customers: DataFrame, min_similarity: float = 0.6) -> DataFrame:
    """``account_id, guid, ledger_id, similarity, candidates``: the most similar customer by name.

    ``accounts`` has ``account_id, name``, ``customers`` has ``guid, id, name``.
    Similarity is the number of words in both names divided by the number in either;
    accounts without a customer of at least ``min_similarity`` (above 0) give no row.
    ``candidates`` counts the customers that share the highest similarity, of which the
    smallest ``guid`` is taken.
    """
    words = name_words(F.col("name"))
    key = F.array_join("words", " ").alias("key")
    named = accounts.select("account_id", words.alias("words")).where(F.size("words") > 0).select("account_id", "words", key)
    known = (
        customers.select("guid", "id", words.alias("words")).where(F.size("words") > 0)
        .groupBy("words").agg(F.min(F.struct("guid", "id")).alias("first"), F.count(F.lit(1)).alias("n"))
    )
    known = materialize(known.select(key, "words", "first", "n"))
    wanted = materialize(named.select("key", "words").distinct())
    either = wanted.select(F.explode("words").alias("word")).unionAll(known.select(F.explode("words").alias("word")))
    commonness = materialize(either.groupBy("word").agg(F.count(F.lit(1)).alias("names")))

    left = _rarest(wanted, commonness, min_similarity)
    right = _rarest(known, commonness, min_similarity).select(F.col("key").alias("other"), F.col("words").alias("others"), "word")
    small, large = F.least(F.size("words"), F.size("others")), F.greatest(F.size("words"), F.size("others"))
    both = F.size(F.array_intersect("words", "others"))
    similarity = both / (F.size("words") + F.size("others") - both)
    pairs = (
        left.join(right, "word").where(small >= large * F.lit(min_similarity) - F.lit(1e-9))
        .select("key", "other", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity).distinct()
    )
    level = (
        pairs.join(known.select(F.col("key").alias("other"), "first", "n"), "other")
        .groupBy("key", "similarity").agg(F.min("first").alias("first"), F.sum("n").alias("candidates"))
    )
    best = level.groupBy("key").agg(F.max(F.struct("similarity", "first", "candidates")).alias("best"))
    return named.join(best, "key").select(
        "account_id", F.col("best.first.guid").alias("guid"), F.col("best.first.id").alias("ledger_id"),
        F.col("best.similarity").alias("similarity"), F.col("best.candidates").alias("candidates"),
    )
