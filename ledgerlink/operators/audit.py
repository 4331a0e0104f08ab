"""The link audit: four kinds of finding, reported before anything is written.

* type mismatch  - a tagged account whose CRM type is not the expected one
* duplicate      - one number referenced by several accounts
* missing        - an account whose description names no number at all
* dangling       - a number that matches no row of the target table

Findings never block the sync; they are reported for people to fix in the
CRM.  Every message is NULL when one of its parts is NULL, and the row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import ordered_collect
from ledgerlink.functions.text import message, norm
from ledgerlink.operators.references import refs_of
from ledgerlink.profiles import SyncProfile

# Message texts of the four findings; <label> names the target system.
TYPE_MISMATCH_TEXT = "Reference and account type of CRM account do not match: "
DUPLICATE_TEXT = " CRM accounts refer to the same "
MISSING_TEXT = "CRM account has no reference to a "
DANGLING_TEXT = "CRM account has invalid reference to "


def type_mismatch(facts: DataFrame, profile: SyncProfile) -> DataFrame:
    """Tagged accounts of another type; a NULL type is not reported.

    ``facts`` comes from ``references.link_facts`` for ``profile``.
    """
    wrong = F.col("tagged") & (norm(F.col("type")) != norm(F.lit(profile.account_type)))
    return facts.where(wrong).select(
        F.col("id").alias("account_id"),
        F.lit("warning").alias("message_type"),
        message(TYPE_MISMATCH_TEXT, F.col("name"), " (", F.col("id"), ")").alias("message"),
    )


def missing_reference(facts: DataFrame, profile: SyncProfile) -> DataFrame:
    """Accounts of any type whose non-NULL description lacks the keyword."""
    return facts.where(F.col("has_description") & ~F.col("tagged")).select(
        F.col("id").alias("account_id"),
        F.lit("info").alias("message_type"),
        message(MISSING_TEXT, profile.label, ": ", F.col("name"), " (", F.col("id"), ")").alias(
            "message"
        ),
    )


def duplicates(refs: DataFrame, profile: SyncProfile) -> DataFrame:
    """One error per number shared by two or more accounts.

    The message lists the group's account names and ids in ascending id
    order, without a length cap.  Numbers that occur once are left out before
    anything is sorted.  The lists are built in ordered slices (see
    ``ordered_collect``), so the placeholder number that a large share of
    accounts carry does not sort in a single task.
    """
    grouped = ordered_collect(
        refs,
        "ref_key",
        "account_id",
        ["account_name"],
        "members",
        extra_aggs=[
            (F.count(F.lit(1)), F.sum, "accounts"),
            (F.min("ref"), F.min, "ref"),
        ],
        least=2,
    )
    ids = F.array_join(F.transform("members", lambda m: m["account_id"]), ", ")
    names = F.array_join(F.transform("members", lambda m: m["account_name"]), ", ")
    any_name = F.exists("members", lambda m: m["account_name"].isNotNull())
    text = message(
        F.col("accounts").cast("string"),
        DUPLICATE_TEXT + profile.label + " ",
        F.col("ref"),
        ": ",
        F.when(any_name, names),
        " (",
        ids,
        ")",
    )
    return grouped.select(
        "ref",
        F.col("accounts").cast("bigint").alias("accounts"),
        F.lit("error").alias("message_type"),
        text.alias("message"),
    )


def dangling(refs: DataFrame, target_keys: DataFrame, profile: SyncProfile) -> DataFrame:
    """Accounts whose number matches no target key.

    ``target_keys`` has one column ``key`` of normalised numbers.  This is a
    left anti join; adaptive execution broadcasts the key side when it turns
    out small and splits skewed reference keys otherwise.
    """
    unmatched = refs.join(target_keys, refs["ref_key"] == target_keys["key"], "left_anti")
    return unmatched.select(
        "account_id",
        "ref",
        F.lit("error").alias("message_type"),
        message(
            DANGLING_TEXT + profile.label + ": ",
            F.col("account_name"),
            " (",
            F.col("account_id"),
            ") -> ",
            F.col("ref"),
        ).alias("message"),
    )


def ledger_keys(target: DataFrame, key: str = "id", ignore_accents: bool = False) -> DataFrame:
    """Normalised numbers of a ledger table, as ``key``."""
    return target.select(norm(F.col(key), ignore_accents).alias("key"))


def debtor_keys(contacts: DataFrame, ignore_accents: bool = False) -> DataFrame:
    """Normalised customer numbers of debtor contacts, as ``key``."""
    debtors = contacts.where(norm(F.col("dtype")) == "debitor")
    return debtors.select(norm(F.col("customernumber"), ignore_accents).alias("key"))


def audit_report(facts: DataFrame, target_keys: DataFrame, profile: SyncProfile) -> DataFrame:
    """All four findings as one ``(message_type, message)`` table, repeats kept.

    ``facts`` (from ``references.link_facts``) feeds all four parts; callers
    that run them together materialise it first so descriptions are read
    once.
    """
    refs = refs_of(facts)
    parts = [
        type_mismatch(facts, profile),
        duplicates(refs, profile),
        missing_reference(facts, profile),
        dangling(refs, target_keys, profile),
    ]
    out = parts[0].select("message_type", "message")
    for part in parts[1:]:
        out = out.unionByName(part.select("message_type", "message"))
    return out
