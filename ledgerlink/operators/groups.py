"""Groups of CRM accounts that are probably one business.

Two accounts are linked when they carry the same customer number or the
same name (lower case, white space collapsed, ends trimmed).  Groups are the
connected components of those links.  Rather than pairing the accounts of a
key with each other (quadratic in a large group), every account is linked to
the smallest account id with the same key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.graph import connected_components
from ledgerlink.operators.references import extract_reference
from ledgerlink.profiles import CUSTOMER


def name_key(c):
    """Lower case, runs of white space made one space, spaces at both ends removed."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def account_keys(accounts: DataFrame) -> DataFrame:
    """``(account_id, key)``: the customer number and the name key of each account."""
    refs = extract_reference(accounts, CUSTOMER).select(
        "account_id", F.concat(F.lit("ref:"), F.col("ref_key")).alias("key")
    )
    names = accounts.where(F.col("name").isNotNull()).select(
        F.col("id").alias("account_id"), F.concat(F.lit("name:"), name_key(F.col("name"))).alias("key")
    )
    return refs.unionByName(names)


def components(accounts: DataFrame) -> DataFrame:
    """``(account_id, label)``: the smallest account id of each account's component.

    Accounts alone with their keys are left out.
    """
    keys = account_keys(accounts)
    shared = keys.groupBy("key").agg(F.min("account_id").alias("first"), F.max("account_id").alias("last"))
    links = keys.join(shared.where(F.col("first") != F.col("last")), "key").select("account_id", "first")
    return connected_components(links).toDF("account_id", "label")


def duplicate_groups(accounts: DataFrame) -> DataFrame:
    """``account_id, group_id, group_size`` for accounts in groups of two or more."""
    labels = components(accounts)
    sizes = labels.groupBy(F.col("label").alias("group_id")).agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, F.col("label") == F.col("group_id"))
        .where(F.col("group_size") >= 2)
        .select("account_id", "group_id", "group_size")
    )
