"""Every version of each CRM account, with the period in which it was valid.

An account's states are its row in the account table, then its edits in the
order the CRM committed them.  A state that differs from the one before ends
the current version; unless it is a deletion, it also starts the next one.

An often edited account may hold a large share of the feed, so states are
compared with their predecessors by an equi-join on consecutive positions,
not by a window over a whole account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import rank_within
from ledgerlink.functions.text import norm
from ledgerlink.operators.addresses import address_lines
from ledgerlink.operators.edits import distinct_edits
from ledgerlink.operators.references import extract_reference
from ledgerlink.profiles import CUSTOMER
from ledgerlink.sources.store import materialize
from ledgerlink.sources.tables import ACCOUNT_FIELDS

# Place of the account table's row, before any edit.
FIRST = -(2**63)


def account_states(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """``account_id, place, deletes, modified_at`` and the account's fields, one row per state."""
    rows = accounts.select(
        F.col("id").alias("account_id"), F.lit(FIRST).alias("place"), F.lit(False).alias("deletes"),
        "modified_at", *ACCOUNT_FIELDS,
    )
    changes = distinct_edits(edits).select(
        "account_id", F.col("edit_id").alias("place"), (F.col("action") == "delete").alias("deletes"),
        "modified_at", *ACCOUNT_FIELDS,
    )
    return rows.unionByName(changes)


def account_history(accounts: DataFrame, edits: DataFrame) -> DataFrame:
    """``account_id, version, valid_from, valid_to`` and the fields of each version.

    Versions count from 1; ``valid_to`` is NULL while a version is current.
    Repeated edits and the order of arrival change nothing.
    """
    states = account_states(accounts, edits)
    # JSON leaves out NULL fields by name, so NULL and '' differ; a deletion has no content.
    content = F.when(~F.col("deletes"), F.sha2(F.to_json(F.struct(*ACCOUNT_FIELDS)), 256))
    narrow = states.select("account_id", "place", "modified_at", content.alias("content"))
    placed = materialize(rank_within(narrow, ["account_id"], "place", "at"))
    previous = placed.select("account_id", (F.col("at") + 1).alias("at"), F.col("content").alias("before"))
    changed = placed.join(previous, ["account_id", "at"], "left").where(~F.col("content").eqNullSafe(F.col("before")))
    turns = materialize(rank_within(changed.drop("at", "before"), ["account_id"], "place", "turn"))

    ends = turns.select("account_id", (F.col("turn") - 1).alias("turn"), F.col("modified_at").alias("valid_to"))
    starts = rank_within(turns.where("content is not null"), ["account_id"], "place", "version")
    periods = starts.join(ends, ["account_id", "turn"], "left").select("account_id", "place", "version", "valid_to")
    return states.join(periods, ["account_id", "place"]).select(
        "account_id", F.col("version").cast("int").alias("version"), F.col("modified_at").alias("valid_from"), "valid_to",
        *ACCOUNT_FIELDS,
    )


def recipients_at_issue(history: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Name and address that the CRM held for each customer invoice when it was opened.

    ``history`` is ``account_history``.  An invoice's recipient is the version, valid at
    ``date_opened``, of an account that names the number of the invoice's customer; the
    smallest account id wins, then the latest version.  Without one, the recipient is NULL.
    """
    versions = extract_reference(
        history.withColumnRenamed("account_id", "id"), CUSTOMER,
        carry=["version", "valid_from", "valid_to", *[f for f in ACCOUNT_FIELDS if f.startswith("billing_")]],
    )
    lines = [c.alias(f"address{i}") for i, c in enumerate(address_lines("billing"), 1)]
    versions = materialize(versions.select(
        "ref_key", "valid_from", "valid_to", "account_id", "version", F.col("account_name").alias("recipient"), *lines
    ))
    numbers = customers.select(F.col("guid").alias("_owner"), norm("id").alias("_number"))
    issued = invoices.where("owner_type = 2").select("guid", "id", "date_opened", "owner_guid")
    held = (
        issued.join(numbers, F.col("owner_guid") == F.col("_owner")).join(
            versions.select("ref_key", "valid_from", "valid_to", "account_id", "version"),
            (F.col("_number") == F.col("ref_key")) & (F.col("valid_from") <= F.col("date_opened"))
            & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("date_opened"))),
        )
        .groupBy("guid").agg(F.min(F.struct("account_id", (-F.col("version")).alias("later"))).alias("_held"))
        .select("guid", "_held.account_id", (-F.col("_held.later")).alias("version"))
    )
    named = held.join(versions.drop("ref_key", "valid_from", "valid_to"), ["account_id", "version"])
    return issued.drop("owner_guid").join(named, "guid", "left").select(
        "guid", "id", "date_opened", "account_id", "version", "recipient", "address1", "address2", "address3", "address4"
    )
