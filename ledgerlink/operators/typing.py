"""Suggesting a CRM account type from the account's name and description.

A multinomial naive Bayes model, trained and applied with DataFrame
aggregations and joins: the word counts per (type, word) are one
map-side combined aggregation over the labelled accounts, and scoring joins
each account's words to those counts.  What depends on the type alone, its
share of the accounts and its smoothing term, is one short list (a CRM has a
handful of types) that is added to every account without a join.

Before suggesting, the model is checked on the labelled accounts; if it
agrees with the labels less often than always suggesting the most common
type, that constant suggestion is used instead.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgerlink.sources.store import materialize


class TypeModel(NamedTuple):
    """``weights``: ``(label, word, w)``; ``types``: label, log prior and log denominator of each type."""

    weights: DataFrame
    types: list[Row]


def label_expr() -> Column:
    """The type in lower case with spaces at both ends removed."""
    return F.lower(F.trim(F.col("type")))


def tokens() -> Column:
    """The words of name and description in lower case."""
    text = F.lower(F.concat_ws(" ", F.col("name"), F.col("description")))
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != F.lit(""))


def train(labelled: DataFrame) -> TypeModel:
    """The model: per (label, word) the weight ``w`` = log(count + 1), and each type's constants."""
    known = labelled.select(label_expr().alias("label"), tokens().alias("words"))
    counts = materialize(
        known.select("label", F.explode("words").alias("word")).groupBy("label", "word").agg(F.count(F.lit(1)).alias("c"))
    )
    vocab = counts.select("word").distinct().count()
    types = known.groupBy("label").agg(F.count(F.lit(1)).alias("docs"), F.sum(F.size("words")).alias("tokens"))
    n_docs = labelled.count()
    constants = types.select(
        "label",
        (F.log(F.col("docs")) - F.log(F.lit(float(n_docs)))).alias("log_prior"),
        F.log(F.col("tokens") + F.lit(float(vocab)) + F.lit(1.0)).alias("log_denominator"),
    )
    return TypeModel(counts.select("label", "word", F.log(F.col("c") + 1.0).alias("w")), constants.collect())


def predict(model: TypeModel, accounts: DataFrame) -> DataFrame:
    """``(account_id, suggested_type)``: the highest-scoring label per account."""
    named = accounts.select(F.col("id").alias("account_id"), tokens().alias("words"))
    types = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in t.asDict().items()]) for t in model.types])
    base = named.select("account_id", F.size("words").alias("n"), F.explode(types).alias("t")).select(
        "account_id", F.col("t.label").alias("label"), (F.col("t.log_prior") - F.col("n") * F.col("t.log_denominator")).alias("term")
    )
    found = named.select("account_id", F.explode("words").alias("word")).groupBy("account_id", "word").agg(F.count(F.lit(1)).alias("n"))
    weighed = found.join(model.weights, "word").select("account_id", "label", (F.col("n") * F.col("w")).alias("term"))
    scores = base.unionByName(weighed).groupBy("account_id", "label").agg(F.sum("term").alias("score"))
    return scores.groupBy("account_id").agg(
        F.max_by("label", F.struct(F.col("score"), F.col("label"))).alias("suggested_type")
    )


def suggest_types(accounts: DataFrame) -> DataFrame:
    """Suggestions for accounts whose type is NULL or blank."""
    labelled = accounts.where(label_expr() != "")
    unlabelled = accounts.where(F.col("type").isNull() | (label_expr() == ""))
    majority = labelled.groupBy(label_expr().alias("label")).count().orderBy(F.desc("count"), "label").first()
    if majority is None:
        return accounts.sparkSession.createDataFrame([], "account_id string, suggested_type string")
    model = train(labelled)
    fitted = predict(model, labelled).join(
        labelled.select(F.col("id").alias("account_id"), label_expr().alias("label")), "account_id"
    )
    model_hits = fitted.where(F.col("suggested_type") == F.col("label")).count()
    if model_hits < majority["count"]:
        return unlabelled.select(F.col("id").alias("account_id"), F.lit(majority["label"]).alias("suggested_type"))
    return predict(model, unlabelled)
