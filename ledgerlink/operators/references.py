"""Finding the business numbers that CRM accounts carry, and what they link to.

The only link between the CRM and a target system is a line such as
``Kundennummer: 000042`` inside the free-text account description.  The
number is a fixed window of characters after the keyword, so cut, padded or
misspelt numbers come out as they are written and surface in the audit.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.text import norm
from ledgerlink.profiles import SyncProfile


def is_tagged(profile: SyncProfile):
    """True where the description contains the keyword in any letter case.

    NULL descriptions give NULL, which filters like false.
    """
    return F.lower(F.col("description")).contains(profile.keyword.lower())


def tagged_accounts(accounts: DataFrame, profile: SyncProfile) -> DataFrame:
    """Whole account rows whose description carries the profile's keyword."""
    return accounts.where(is_tagged(profile))


def reference_expr(profile: SyncProfile):
    """The number after the first keyword occurrence.

    At most ``width`` code points directly after the keyword, with U+0020
    removed from both ends; tabs and newlines stay.  A leading space uses up
    one of the characters.  Matching is case-insensitive, so the window is
    taken in the original text and never shifted by case mapping.
    """
    pattern = "(?isu)" + re.escape(profile.keyword) + "(.{0,%d})" % profile.width
    return F.trim(F.regexp_extract(F.col("description"), pattern, 1))


def extract_reference(
    accounts: DataFrame, profile: SyncProfile, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per tagged account: ``account_id, account_name, ref, ref_key``.

    ``ref_key`` is the comparison key (case and trailing spaces ignored).
    ``carry`` lists further account columns to keep, so that later steps need
    no second join back to the accounts.
    """
    ref = reference_expr(profile)
    return tagged_accounts(accounts, profile).select(
        F.col("id").alias("account_id"),
        F.col("name").alias("account_name"),
        ref.alias("ref"),
        norm(ref, profile.ignore_accents).alias("ref_key"),
        *carry,
    )


def link_facts(accounts: DataFrame, profile: SyncProfile, carry: Sequence[str] = ()) -> DataFrame:
    """One narrow row per account with everything the audit and the sync need.

    ``id, name, type, has_description, tagged, ref, ref_key`` plus
    ``carry``.  The descriptions, usually the widest column, are read once
    here; every finding then works on this projection.
    """
    tagged = F.coalesce(is_tagged(profile), F.lit(False))
    ref = F.when(tagged, reference_expr(profile))
    return accounts.select(
        "id",
        "name",
        "type",
        F.col("description").isNotNull().alias("has_description"),
        tagged.alias("tagged"),
        ref.alias("ref"),
        norm(ref, profile.ignore_accents).alias("ref_key"),
        *carry,
    )


def multi_link_facts(accounts: DataFrame, profiles: Sequence[SyncProfile]) -> DataFrame:
    """``link_facts`` for several profiles in one projection (one read of the descriptions).

    Per profile ``p`` the columns are ``tagged_<p>``, ``ref_<p>`` and
    ``ref_key_<p>``; ``facts_for`` selects one profile's view.
    """
    cols = []
    for p in profiles:
        tagged = F.coalesce(is_tagged(p), F.lit(False))
        ref = F.when(tagged, reference_expr(p))
        cols += [tagged.alias(f"tagged_{p.name}"), ref.alias(f"ref_{p.name}"), norm(ref, p.ignore_accents).alias(f"ref_key_{p.name}")]
    return accounts.select("id", "name", "type", F.col("description").isNotNull().alias("has_description"), *cols)


def facts_for(multi: DataFrame, profile: SyncProfile) -> DataFrame:
    """One profile's ``link_facts`` view of a ``multi_link_facts`` table."""
    p = profile.name
    return multi.select(
        "id", "name", "type", "has_description",
        F.col(f"tagged_{p}").alias("tagged"), F.col(f"ref_{p}").alias("ref"), F.col(f"ref_key_{p}").alias("ref_key"),
    )


def refs_of(facts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The references of the tagged accounts in ``facts``, shaped like ``extract_reference``."""
    return facts.where(F.col("tagged")).select(
        F.col("id").alias("account_id"), F.col("name").alias("account_name"), "ref", "ref_key", *carry
    )


def pick_winner(refs: DataFrame) -> DataFrame:
    """One row per reference key: the account with the smallest id, as a whole.

    Uses ``min(struct(account_id, ...))``, an aggregation that combines on
    the map side, so a reference shared by a huge number of accounts costs
    no more than a common one.  ``accounts`` is the group size.
    """
    fields = [c for c in refs.columns if c != "ref_key"]
    winners = refs.groupBy("ref_key").agg(
        F.min(F.struct(*fields)).alias("w"), F.count(F.lit(1)).alias("accounts")
    )
    return winners.select("ref_key", "w.*", "accounts")


def resolve_references(target: DataFrame, winners: DataFrame, key: str = "id") -> DataFrame:
    """Target rows paired with the winning account of their number.

    Inner equi-join on the normalised number; every target row that shares a
    number gets the same account.
    """
    keyed = target.withColumn("_target_key", norm(F.col(key)))
    return keyed.join(winners, keyed["_target_key"] == winners["ref_key"], "inner").drop(
        "_target_key"
    )


def unlinked_targets(target: DataFrame, refs: DataFrame, key: str = "id") -> DataFrame:
    """Target rows whose number no account references."""
    ref_keys = refs.select(F.col("ref_key").alias("_ref_key"))
    return target.join(ref_keys, norm(F.col(key)) == F.col("_ref_key"), "left_anti")
