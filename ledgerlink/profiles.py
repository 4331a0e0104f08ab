"""Link profiles: the constants that differ between the three link audits.

The customer, vendor and contact jobs run one and the same audit; only the
keyword that introduces the number, the expected CRM account type and the
wording of the messages change.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class SyncProfile:
    """Constants of one CRM-to-target link.

    ``keyword`` introduces the business number in the account description,
    ``width`` is the number of characters taken after it, ``account_type`` is
    the CRM type a linked account is expected to have and ``label`` names the
    target in duplicate, missing-reference and dangling messages.
    ``ignore_accents`` also links numbers that differ in accents only.
    """

    name: str
    keyword: str
    account_type: str
    label: str
    width: int = 7
    ignore_accents: bool = False


CUSTOMER = SyncProfile(
    name="customer", keyword="Kundennummer:", account_type="Customer", label="ledger customer"
)
VENDOR = SyncProfile(
    name="vendor", keyword="Lieferantennummer:", account_type="Partner", label="ledger vendor"
)
CONTACT = SyncProfile(
    name="contact", keyword="Kundennummer:", account_type="Customer", label="billing contact"
)
