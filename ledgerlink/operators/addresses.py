"""Mapping CRM address fields to the ledger's name-plus-four-lines layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("billing", "shipping")


def address_lines(kind: str) -> list[Column]:
    """addr1..addr4 for ``kind`` ('billing' or 'shipping').

    Line 2 is postal code, one space, city; it is NULL when either part is
    NULL (``concat``, not ``concat_ws``).  Values are copied byte for byte.
    """
    if kind not in KINDS:
        raise ValueError(f"address kind must be one of {KINDS}")
    p = f"{kind}_address_"
    return [
        F.col(p + "street"),
        F.concat(F.col(p + "postal_code"), F.lit(" "), F.col(p + "city")),
        F.col(p + "state"),
        F.col(p + "country"),
    ]


def format_address(accounts: DataFrame, kind: str) -> DataFrame:
    """``account_id, name, addr1..addr4`` for every account."""
    lines = address_lines(kind)
    return accounts.select(
        F.col("id").alias("account_id"),
        F.col("name"),
        *[line.alias(f"addr{i}") for i, line in enumerate(lines, start=1)],
    )


def has_shipping_expr() -> Column:
    """True if shipping street, postal code, city or country is non-blank.

    Only trailing U+0020 count as blank ('\\t' is content).  The state is not
    tested.  Never NULL.
    """
    p = "shipping_address_"
    filled = [F.rtrim(F.col(p + c)) != F.lit("") for c in ("street", "postal_code", "city", "country")]
    any_filled = filled[0]
    for f in filled[1:]:
        any_filled = any_filled | f
    return F.coalesce(any_filled, F.lit(False))


def has_shipping_address(accounts: DataFrame) -> DataFrame:
    """``account_id, has_shipping`` for every account."""
    return accounts.select(F.col("id").alias("account_id"), has_shipping_expr().alias("has_shipping"))
