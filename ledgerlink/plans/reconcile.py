"""Link, audit and address-sync queries over a folder of source tables.

Every function takes a session and the folder that holds one Parquet table
per name (``crm_accounts.parquet``, ``ledger_customers.parquet``, ...) and
returns a DataFrame.  The whole jobs (``customer_sync``, ``vendor_sync``)
also write: the audit report first, then the new ledger table, each to a
fresh location below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import addresses, audit, review
from ledgerlink.operators.addresses import format_address
from ledgerlink.operators.groups import duplicate_groups
from ledgerlink.operators.references import (
    extract_reference,
    link_facts,
    pick_winner,
    refs_of,
    resolve_references,
    tagged_accounts,
    unlinked_targets,
)
from ledgerlink.operators.sync import (
    CUSTOMER_ASSIGNMENTS,
    VENDOR_ASSIGNMENTS,
    sync_changes,
    sync_target,
)
from ledgerlink.operators.suggestions import suggest_customers
from ledgerlink.operators.typing import suggest_types
from ledgerlink.profiles import CONTACT, CUSTOMER, VENDOR, SyncProfile
from ledgerlink.operators.sync import ADDRESS_FIELDS
from ledgerlink.sources.store import materialize, new_run_dir, write_table
from ledgerlink.sources.tables import read_named

REF_COLUMNS = ["account_id", "account_name", "ref"]


def _accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "crm_accounts")


def _target_keys(spark: SparkSession, folder: str, profile: SyncProfile) -> DataFrame:
    if profile is CONTACT:
        return audit.debtor_keys(read_named(spark, folder, "contacts"))
    table = "ledger_customers" if profile is CUSTOMER else "ledger_vendors"
    return audit.ledger_keys(read_named(spark, folder, table))


def _refs(spark: SparkSession, folder: str, profile: SyncProfile) -> DataFrame:
    return extract_reference(_accounts(spark, folder), profile)


# Extraction and tagging


def extract_reference_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer number each tagged CRM account names after 'Kundennummer:'."""
    return _refs(spark, folder, CUSTOMER).select(*REF_COLUMNS)


def extract_reference_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor number each tagged CRM account names after 'Lieferantennummer:'."""
    return _refs(spark, folder, VENDOR).select(*REF_COLUMNS)


def tagged_accounts_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CRM account rows that carry the customer keyword."""
    return tagged_accounts(_accounts(spark, folder), CUSTOMER)


def tagged_accounts_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CRM account rows that carry the vendor keyword."""
    return tagged_accounts(_accounts(spark, folder), VENDOR)


# The four findings


def audit_type_mismatch_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings for customer-tagged accounts not of type Customer."""
    return audit.type_mismatch(link_facts(_accounts(spark, folder), CUSTOMER), CUSTOMER)


def audit_type_mismatch_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Warnings for vendor-tagged accounts not of type Partner."""
    return audit.type_mismatch(link_facts(_accounts(spark, folder), VENDOR), VENDOR)


def audit_missing_reference_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Infos for accounts whose description names no customer number."""
    return audit.missing_reference(link_facts(_accounts(spark, folder), CUSTOMER), CUSTOMER)


def audit_missing_reference_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Infos for accounts whose description names no vendor number."""
    return audit.missing_reference(link_facts(_accounts(spark, folder), VENDOR), VENDOR)


def audit_duplicates_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Errors for customer numbers referenced by several accounts."""
    return audit.duplicates(_refs(spark, folder, CUSTOMER), CUSTOMER)


def audit_duplicates_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Errors for vendor numbers referenced by several accounts."""
    return audit.duplicates(_refs(spark, folder, VENDOR), VENDOR)


def audit_dangling_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Errors for accounts whose customer number matches no ledger customer."""
    return audit.dangling(_refs(spark, folder, CUSTOMER), _target_keys(spark, folder, CUSTOMER), CUSTOMER)


def audit_dangling_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Errors for accounts whose vendor number matches no ledger vendor."""
    return audit.dangling(_refs(spark, folder, VENDOR), _target_keys(spark, folder, VENDOR), VENDOR)


def audit_dangling_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Errors for accounts whose customer number matches no debtor contact."""
    return audit.dangling(_refs(spark, folder, CONTACT), _target_keys(spark, folder, CONTACT), CONTACT)


def _report(spark: SparkSession, folder: str, profile: SyncProfile) -> DataFrame:
    facts = materialize(link_facts(_accounts(spark, folder), profile))
    return audit.audit_report(facts, _target_keys(spark, folder, profile), profile)


def audit_report_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The full customer link audit as one message table."""
    return _report(spark, folder, CUSTOMER)


def audit_report_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The full vendor link audit as one message table."""
    return _report(spark, folder, VENDOR)


def audit_report_contact(spark: SparkSession, folder: str) -> DataFrame:
    """The full debtor-contact link audit as one message table."""
    return _report(spark, folder, CONTACT)


def audit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Finding counts per profile and kind, twelve rows."""
    return review.audit_summary(
        _accounts(spark, folder),
        _target_keys(spark, folder, CUSTOMER),
        _target_keys(spark, folder, VENDOR),
        _target_keys(spark, folder, CONTACT),
    )


def customer_link_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every CRM account's customer link classified for review."""
    return review.link_status(_accounts(spark, folder), _target_keys(spark, folder, CUSTOMER), CUSTOMER)


def vendor_link_status(spark: SparkSession, folder: str) -> DataFrame:
    """Every CRM account's vendor link classified for review."""
    return review.link_status(_accounts(spark, folder), _target_keys(spark, folder, VENDOR), VENDOR)


# Winners and resolution


def pick_winner_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The account whose data is written for each referenced customer number."""
    return pick_winner(_refs(spark, folder, CUSTOMER)).select(*REF_COLUMNS, "accounts")


def pick_winner_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """The account whose data is written for each referenced vendor number."""
    return pick_winner(_refs(spark, folder, VENDOR)).select(*REF_COLUMNS, "accounts")


def _resolve(spark: SparkSession, folder: str, profile: SyncProfile, table: str) -> DataFrame:
    target = read_named(spark, folder, table).select("guid", F.col("id"))
    winners = pick_winner(_refs(spark, folder, profile))
    return resolve_references(target, winners).select(
        "guid", F.col("id").alias("ledger_id"), "account_id", "ref"
    )


def resolve_references_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked ledger customer with the CRM account that updates it."""
    return _resolve(spark, folder, CUSTOMER, "ledger_customers")


def resolve_references_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked ledger vendor with the CRM account that updates it."""
    return _resolve(spark, folder, VENDOR, "ledger_vendors")


def unlinked_ledger_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger customers no CRM account references."""
    target = read_named(spark, folder, "ledger_customers").select("guid", "id", "name")
    return unlinked_targets(target, _refs(spark, folder, CUSTOMER))


def unlinked_ledger_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger vendors no CRM account references."""
    target = read_named(spark, folder, "ledger_vendors").select("guid", "id", "name")
    return unlinked_targets(target, _refs(spark, folder, VENDOR))


def shared_ledger_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer numbers carried by several ledger customers."""
    return review.shared_numbers(read_named(spark, folder, "ledger_customers"))


# Address mapping


def format_billing_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's billing fields in the ledger's five-field layout."""
    return format_address(_accounts(spark, folder), "billing")


def format_shipping_address(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's shipping fields in the ledger's five-field layout."""
    return format_address(_accounts(spark, folder), "shipping")


def has_shipping_address(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each account has a shipping address worth a shipping contact."""
    return addresses.has_shipping_address(_accounts(spark, folder))


# Whole jobs


def run_sync_job(
    spark: SparkSession,
    accounts: DataFrame,
    target: DataFrame,
    profile: SyncProfile,
    out_dir: str,
    table_name: str,
) -> dict[str, str]:
    """Audit, then sync, from one input snapshot; returns the written paths.

    The report is written before the new table, and both go below
    ``out_dir``, which must be new: the inputs are never overwritten.
    """
    assignments = CUSTOMER_ASSIGNMENTS if profile is CUSTOMER else VENDOR_ASSIGNMENTS
    facts = materialize(link_facts(accounts, profile, carry=ADDRESS_FIELDS))
    report = audit.audit_report(facts, audit.ledger_keys(target), profile)
    report_path = write_table(report, f"{out_dir}/audit_report")
    new_table = sync_target(target, None, profile, assignments, refs=refs_of(facts, carry=ADDRESS_FIELDS))
    table_path = write_table(new_table, f"{out_dir}/{table_name}")
    return {"audit_report": report_path, table_name: table_path}


def _sync_query(spark: SparkSession, folder: str, profile: SyncProfile, table: str) -> DataFrame:
    accounts = _accounts(spark, folder)
    target = read_named(spark, folder, table)
    paths = run_sync_job(spark, accounts, target, profile, new_run_dir(spark, f"{profile.name}_sync"), table)
    return spark.read.parquet(paths[table])


def customer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the customer links, then write and return the new customers table."""
    return _sync_query(spark, folder, CUSTOMER, "ledger_customers")


def vendor_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the vendor links, then write and return the new vendors table."""
    return _sync_query(spark, folder, VENDOR, "ledger_vendors")


def customer_sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger customers the customer sync would change, and how many fields."""
    return sync_changes(
        read_named(spark, folder, "ledger_customers"),
        _accounts(spark, folder),
        CUSTOMER,
        CUSTOMER_ASSIGNMENTS,
    ).select("guid", "account_id", F.col("changed_fields").cast("int"))


# Account quality


def duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that are probably one business, grouped through numbers and names."""
    return duplicate_groups(_accounts(spark, folder))


def account_type_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """A suggested type for each account whose type is missing."""
    return suggest_types(_accounts(spark, folder))


def customer_link_suggestions(spark: SparkSession, folder: str, min_similarity: float = 0.6) -> DataFrame:
    """For each badly linked account, the ledger customer with the most similar name.

    ``linked`` tells whether some account already names that customer's number, in
    which case the account may be a double.
    """
    accounts = _accounts(spark, folder)
    customers = read_named(spark, folder, "ledger_customers").select("guid", "id", "name")
    status = customer_link_status(spark, folder).where(F.col("status").isin("no_description", "untagged", "dangling"))
    badly_linked = accounts.select(F.col("id").alias("account_id"), "name").join(status.select("account_id"), "account_id", "left_semi")
    unlinked = unlinked_ledger_customers(spark, folder).select("guid", F.lit(True).alias("_unlinked"))
    return suggest_customers(badly_linked, customers, min_similarity).join(unlinked, "guid", "left").select(
        "account_id", "guid", "ledger_id", "similarity", "candidates", F.col("_unlinked").isNull().alias("linked")
    )
