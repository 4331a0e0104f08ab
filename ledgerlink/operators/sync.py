"""Overwriting ledger addresses from the CRM.

The CRM is the system of record for names and addresses.  A ledger row is
linked when its business number equals an account's reference (case and
trailing spaces ignored); when several accounts give that number, the one
with the smallest id wins as a whole.  Linked rows get the winner's values,
NULLs included; every other row and column stays as it was.  The result is
the whole new table, so running the sync on its own output changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.text import norm
from ledgerlink.operators.addresses import address_lines
from ledgerlink.operators.references import extract_reference, pick_winner
from ledgerlink.profiles import CUSTOMER, VENDOR, SyncProfile
from ledgerlink.sources.tables import ACCOUNT_FIELDS

ADDRESS_FIELDS = [f for f in ACCOUNT_FIELDS if "_address_" in f]


def _line(kind: str, i: int) -> Callable[[], Column]:
    def build() -> Column:
        return address_lines(kind)[i]

    return build


def _assign(prefix: str, kind: str) -> dict[str, Callable[[], Column]]:
    out: dict[str, Callable[[], Column]] = {f"{prefix}_name": lambda: F.col("name")}
    for i in range(4):
        out[f"{prefix}_addr{i + 1}"] = _line(kind, i)
    return out


# Ledger column -> value computed from the winning account's fields.
CUSTOMER_ASSIGNMENTS = {**_assign("addr", "billing"), **_assign("shipaddr", "shipping")}
VENDOR_ASSIGNMENTS = _assign("addr", "billing")

WRITTEN_CUSTOMER_COLUMNS = list(CUSTOMER_ASSIGNMENTS)
WRITTEN_VENDOR_COLUMNS = list(VENDOR_ASSIGNMENTS)


def winning_values(
    accounts: DataFrame | None,
    profile: SyncProfile,
    assignments: dict[str, Callable[[], Column]],
    refs: DataFrame | None = None,
) -> DataFrame:
    """Per reference key, the winner's id and the values it writes.

    Columns: ``_key, _account_id, _new_<ledger column>...``.  ``refs`` are
    references carrying the address fields; they are extracted from
    ``accounts`` when not given.
    """
    if refs is None:
        refs = extract_reference(accounts, profile, carry=ADDRESS_FIELDS)
    winners = pick_winner(refs).withColumnRenamed("account_name", "name")
    return winners.select(
        F.col("ref_key").alias("_key"),
        F.col("account_id").alias("_account_id"),
        *[build().alias(f"_new_{col}") for col, build in assignments.items()],
    )


def sync_target(
    target: DataFrame,
    accounts: DataFrame,
    profile: SyncProfile,
    assignments: dict[str, Callable[[], Column]],
    key: str = "id",
    refs: DataFrame | None = None,
) -> DataFrame:
    """The whole new target table with linked rows overwritten.

    A left join keeps every target row; the match flag, not ``coalesce``,
    decides, so a NULL in the CRM overwrites a ledger value.
    """
    keyed = target.withColumn("_target_key", norm(F.col(key), profile.ignore_accents))
    joined = keyed.join(winning_values(accounts, profile, assignments, refs), F.col("_target_key") == F.col("_key"), "left")
    return joined.select(*_written(target, assignments))


def _written(target: DataFrame, assignments: dict[str, Callable[[], Column]]) -> list[Column]:
    """The target's columns after the write, over rows joined with ``winning_values``."""
    matched = F.col("_account_id").isNotNull()
    types = dict(target.dtypes)
    return [
        F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(types[c]).alias(c) if c in assignments else F.col(c)
        for c in target.columns
    ]


def sync_logged(
    target: DataFrame, number_key: str, values: DataFrame, assignments: dict[str, Callable[[], Column]]
) -> DataFrame:
    """``sync_target`` for a table that stores its normalised numbers, with what it changes.

    ``values`` are ``winning_values``.  The new column ``changes`` lists each changed column
    of a row as ``column_name, old_value, new_value``; values are compared exactly, and NULL
    equals only NULL.
    """
    joined = target.join(values, F.col(number_key) == F.col("_key"), "left")
    matched, changes = F.col("_account_id").isNotNull(), []
    for c in assignments:
        old, new = F.col(c).cast("string"), F.col(f"_new_{c}").cast("string")
        change = F.struct(F.lit(c).alias("column_name"), old.alias("old_value"), new.alias("new_value"))
        changes.append(F.when(matched & ~old.eqNullSafe(new), change))
    return joined.select(*_written(target, assignments), F.array_compact(F.array(*changes)).alias("changes"))


def sync_changes(
    target: DataFrame,
    accounts: DataFrame,
    profile: SyncProfile,
    assignments: dict[str, Callable[[], Column]],
    key: str = "id",
) -> DataFrame:
    """Rows the sync would change: ``guid, account_id, changed_fields``.

    A column counts as changed unless old and new are equal or both NULL.
    """
    values = winning_values(accounts, profile, assignments)
    keyed = target.withColumn("_target_key", norm(F.col(key)))
    joined = keyed.join(values, keyed["_target_key"] == values["_key"], "inner")
    diffs = [(~F.col(c).eqNullSafe(F.col(f"_new_{c}"))).cast("int") for c in assignments]
    total = diffs[0]
    for d in diffs[1:]:
        total = total + d
    return joined.select(
        "guid", F.col("_account_id").alias("account_id"), total.alias("changed_fields")
    ).where(F.col("changed_fields") > 0)
