"""Reports for people who maintain the links: status per account and counts.

These reuse the audit's rules but return one classified row per account, or
counts only, which is what a review list or a data-quality dashboard needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import ordered_collect
from ledgerlink.functions.text import norm
from ledgerlink.operators.references import facts_for, link_facts, multi_link_facts, refs_of
from ledgerlink.profiles import CONTACT, CUSTOMER, VENDOR, SyncProfile
from ledgerlink.sources.store import materialize

FINDINGS = ("type_mismatch", "duplicate", "missing_reference", "dangling")


def link_status(accounts: DataFrame, target_keys: DataFrame, profile: SyncProfile) -> DataFrame:
    """Every account with its reference and link status.

    status is 'no_description', 'untagged', 'dangling' (no target row),
    'duplicate_loser' (another account with the same number has a smaller
    id) or 'linked'.  ``ledger_guids`` counts the target rows with that
    number; ``type_mismatch`` flags tagged accounts of another type.
    The accounts are read once.  Only tagged accounts, which all have a
    number, are joined to the one row per number that holds its first account
    and target count.
    """
    facts = materialize(link_facts(accounts, profile).select("id", "type", "has_description", "tagged", "ref", "ref_key"))
    tagged = facts.where("tagged")
    target_counts = target_keys.groupBy(F.col("key").alias("ref_key")).agg(F.count(F.lit(1)).alias("_targets"))
    numbers = tagged.groupBy("ref_key").agg(F.min("id").alias("_first_id")).join(target_counts, "ref_key", "left")
    targets = F.coalesce(F.col("_targets"), F.lit(0)).cast("bigint")
    other_type = norm(F.col("type")) != norm(F.lit(profile.account_type))
    status = (
        F.when(targets == 0, "dangling").when(F.col("id") != F.col("_first_id"), "duplicate_loser").otherwise("linked")
    )
    named = tagged.join(numbers, "ref_key").select(
        F.col("id").alias("account_id"), "ref", status.alias("status"), targets.alias("ledger_guids"),
        F.coalesce(other_type, F.lit(False)).alias("type_mismatch"),
    )
    others = facts.where("not tagged").select(
        F.col("id").alias("account_id"), "ref",
        F.when(F.col("has_description"), "untagged").otherwise("no_description").alias("status"),
        F.lit(0).cast("bigint").alias("ledger_guids"), F.lit(False).alias("type_mismatch"),
    )
    return named.unionByName(others)


def _profile_counts(
    facts: DataFrame, target_keys: DataFrame, profile: SyncProfile, profile_name: str
) -> DataFrame:
    """Four (profile, finding, findings, accounts_involved) rows for one profile.

    Each count comes from a global aggregation, so the summary never builds
    message texts.  Account ids are unique, so a per-account finding's
    distinct accounts equal its rows; a duplicate group involves all of its
    accounts.
    """
    flags = facts.agg(
        F.count(F.when(F.col("tagged") & (norm(F.col("type")) != norm(F.lit(profile.account_type))), 1)).alias("mis"),
        F.count(F.when(F.col("has_description") & ~F.col("tagged"), 1)).alias("missing"),
    )
    refs = refs_of(facts).select("account_id", "ref_key")
    groups = refs.groupBy("ref_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    dup = groups.agg(F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("n"), F.lit(0)).alias("members"))
    dang = refs.join(target_keys, refs["ref_key"] == target_keys["key"], "left_anti").agg(
        F.count(F.lit(1)).alias("dangling")
    )

    def row(frame: DataFrame, finding: str, findings: str, involved: str) -> DataFrame:
        return frame.select(
            F.lit(profile_name).alias("profile"),
            F.lit(finding).alias("finding"),
            F.col(findings).cast("bigint").alias("findings"),
            F.col(involved).cast("bigint").alias("accounts_involved"),
        )

    parts = [
        row(flags, "type_mismatch", "mis", "mis"),
        row(dup, "duplicate", "groups", "members"),
        row(flags, "missing_reference", "missing", "missing"),
        row(dang, "dangling", "dangling", "dangling"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_summary(
    accounts: DataFrame,
    customer_keys: DataFrame,
    vendor_keys: DataFrame,
    contact_keys: DataFrame,
) -> DataFrame:
    """Finding counts for all three profiles: always twelve rows.

    One materialised fact table (a single read of the descriptions) serves
    all twelve counts; the contact profile shares the customer keyword.
    """
    multi = materialize(multi_link_facts(accounts, [CUSTOMER, VENDOR]))
    customer_facts, vendor_facts = facts_for(multi, CUSTOMER), facts_for(multi, VENDOR)
    return (
        _profile_counts(customer_facts, customer_keys, CUSTOMER, "customer")
        .unionByName(_profile_counts(vendor_facts, vendor_keys, VENDOR, "vendor"))
        .unionByName(_profile_counts(customer_facts, contact_keys, CONTACT, "contact"))
    )


def shared_numbers(target: DataFrame, key: str = "id") -> DataFrame:
    """Business numbers carried by several target rows: ``id, customers, guids``.

    ``guids`` is ascending; the list is built in ordered slices so a number
    typed into very many rows still sorts in parallel.
    """
    keyed = target.select(norm(F.col(key)).alias("_key"), F.col(key).alias("_id"), "guid")
    grouped = ordered_collect(
        keyed,
        "_key",
        "guid",
        [],
        "_guids",
        extra_aggs=[(F.count(F.lit(1)), F.sum, "customers"), (F.min("_id"), F.min, "id")],
        least=2,
    )
    return grouped.select(
        "id",
        F.col("customers").cast("bigint").alias("customers"),
        F.transform("_guids", lambda g: g["guid"]).alias("guids"),
    )

