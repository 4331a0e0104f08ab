"""Contact-sync queries over a folder of source tables.

The sync reads ``crm_accounts``, ``contacts`` and ``addresses``.  The whole
job delivers the contact audit first and then publishes the new contacts and
addresses tables together as one version below the session's checkpoint
folder; the inputs are never overwritten.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import audit
from ledgerlink.operators import contacts as con
from ledgerlink.operators import edits as ed
from ledgerlink.operators.references import link_facts
from ledgerlink.profiles import CONTACT
from ledgerlink.sources.shared import SharedTables
from ledgerlink.sources.store import materialize, new_run_dir, publish_version, read_latest, write_table
from ledgerlink.sources.tables import read_named


def _sync(spark: SparkSession, folder: str) -> con.ContactSync:
    return con.ContactSync(
        read_named(spark, folder, "crm_accounts"),
        read_named(spark, folder, "contacts"),
        read_named(spark, folder, "addresses"),
    )


def lookup_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """The debtor contact of each winning customer number that one debtor carries.

    The numbers that several debtors carry are written, with their contacts, to a new folder first.
    """
    accounts, contacts = read_named(spark, folder, "crm_accounts"), read_named(spark, folder, "contacts")
    write_table(con.ambiguous_contacts(accounts, contacts), new_run_dir(spark, "lookup_contacts") + "/ambiguous")
    return con.lookup_contacts(accounts, contacts).select("contact_id", "account_id", "ref")


def contact_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each contact's address, shipping contact and shipping address."""
    return con.contact_links(read_named(spark, folder, "contacts"))


def ensure_shipping_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Shipping contacts to create for matched debtors."""
    return _sync(spark, folder).new_contacts


def allocate_address_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh address ids for written contacts without an address."""
    return _sync(spark, folder).allocated


def set_company(spark: SparkSession, folder: str) -> DataFrame:
    """All contacts with the companies of matched debtors set."""
    return _sync(spark, folder).companies()


def contact_shipping_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Where each shipping-contact link leads: end, broken link or cycle."""
    return con.shipping_chains(spark, read_named(spark, folder, "contacts"))


def _report(spark: SparkSession, accounts: DataFrame, contacts: DataFrame, root: str) -> None:
    """Write the link audit and the ambiguous numbers, before anything else is written."""
    facts, run = materialize(link_facts(accounts, CONTACT)), time.time_ns()
    write_table(audit.audit_report(facts, audit.debtor_keys(contacts), CONTACT), f"{root}/audit/{run}")
    write_table(con.ambiguous_contacts(accounts, contacts), f"{root}/ambiguous/{run}")


def _new_tables(sync: con.ContactSync) -> dict[str, DataFrame]:
    return {"contacts": sync.new_contacts_table(), "addresses": sync.new_addresses_table()}


def run_contact_sync(
    spark: SparkSession, accounts: DataFrame, contacts: DataFrame, addresses: DataFrame, root: str
) -> str:
    """Deliver the contact audit, then publish new contacts and addresses as one version.

    Returns the version directory.  The audit is written to
    ``<root>/audit/<run>`` before anything else, and the numbers that several
    debtor contacts carry, which the sync leaves out, to ``<root>/ambiguous/<run>``.
    """
    _report(spark, accounts, contacts, root)
    tables = _new_tables(con.ContactSync(accounts, contacts, addresses))
    return publish_version(spark, root, time.time_ns() // 1000, tables)


class SharedContactSync:
    """A contact sync on tables that other runs may update in the meantime.

    It reads the newest version when it is made, and ``publish`` starts it again for as long
    as another run has published since.
    """

    def __init__(self, shared: SharedTables, accounts: DataFrame):
        self.shared, self.accounts, self.starts = shared, accounts, 0
        self._start()

    def _start(self) -> None:
        self.starts += 1
        self.number, folder = self.shared.latest()
        contacts, addresses = (self.shared.read(folder, name) for name in ("contacts", "addresses"))
        _report(self.shared.spark, self.accounts, contacts, self.shared.root)
        self.sync = con.ContactSync(self.accounts, contacts, addresses, above_links=True)

    def publish(self) -> None:
        """Publish contacts and addresses together, as the version after the one that was read."""
        while not self.shared.publish(self.number, _new_tables(self.sync)):
            self._start()


def overlapping_contact_syncs(spark: SparkSession, folder: str) -> DataFrame:
    """Two contact syncs, before and after the CRM's edits, that both read before either publishes."""
    shared = SharedTables(spark, new_run_dir(spark, "overlapping_contact_syncs"))
    given = {name: read_named(spark, folder, name) for name in ("contacts", "addresses")}
    shared.publish(0, given)
    accounts = read_named(spark, folder, "crm_accounts")
    edited = materialize(ed.current_accounts(accounts, ed.latest_edits(read_named(spark, folder, "account_edits"))))
    first, second = SharedContactSync(shared, accounts), SharedContactSync(shared, edited)
    first.publish()
    second.publish()
    contacts, addresses = (shared.read(shared.latest()[1], name) for name in given)
    return con.contact_cards(contacts, addresses).join(given["contacts"].select(F.col("id").alias("contact_id")), "contact_id", "left_semi")


def _run(spark: SparkSession, folder: str) -> str:
    root = new_run_dir(spark, "contact_sync")
    run_contact_sync(
        spark,
        read_named(spark, folder, "crm_accounts"),
        read_named(spark, folder, "contacts"),
        read_named(spark, folder, "addresses"),
        root,
    )
    return root


def contact_sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the contact sync would change per winning number, ambiguous ones listed."""
    return con.sync_changes(
        read_named(spark, folder, "crm_accounts"),
        read_named(spark, folder, "contacts"),
        read_named(spark, folder, "addresses"),
    )


def contact_sync_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the contact sync; return the published contacts table."""
    return read_latest(spark, _run(spark, folder), "contacts")


def upsert_address(spark: SparkSession, folder: str) -> DataFrame:
    """Run the contact sync; return the published addresses table."""
    return read_latest(spark, _run(spark, folder), "addresses")
