"""The nightly job: the ledger's customers and vendors as named tables, updated run by run."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.functions.text import norm
from ledgerlink.operators import audit
from ledgerlink.operators import edits as ed
from ledgerlink.operators.references import link_facts, refs_of
from ledgerlink.operators.sync import ADDRESS_FIELDS, CUSTOMER_ASSIGNMENTS, VENDOR_ASSIGNMENTS, sync_logged, winning_values
from ledgerlink.profiles import CUSTOMER, VENDOR
from ledgerlink.sources.named import create_database, publish_table
from ledgerlink.sources.store import materialize, new_run_dir, write_table
from ledgerlink.sources.tables import REQUIRED_COLUMNS, read_named, scan_table

# Each ledger table's link to the CRM, and the columns that the CRM decides.
LEDGER = {
    "ledger_customers": (replace(CUSTOMER, ignore_accents=True), CUSTOMER_ASSIGNMENTS),
    "ledger_vendors": (replace(VENDOR, ignore_accents=True), VENDOR_ASSIGNMENTS),
}
NUMBER_KEY = "number_key"


def create_ledger(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Put the ledger's tables into ``database``, with a column for comparing their numbers."""
    for name, table in tables.items():
        keyed = table.withColumn(NUMBER_KEY, norm("id", ignore_accents=True))
        publish_table(keyed, f"{database}.{name}", NUMBER_KEY)


def update_ledger(spark: SparkSession, database: str, accounts: DataFrame, audit_dir: str) -> DataFrame:
    """Update the tables of ``database`` from the CRM's accounts; return what changed.

    First the link audit of each table is written below ``audit_dir``, which must be new.
    Then each table gets a new version.  Result: ``table_name, guid, column_name, old_value,
    new_value``, one row per value changed.  A second run with the same accounts changes
    nothing.
    """
    facts = {}
    for name, (profile, _) in LEDGER.items():
        facts[name] = materialize(link_facts(accounts, profile, carry=ADDRESS_FIELDS))
        keys = scan_table(spark, f"table:{database}.{name}", [NUMBER_KEY]).toDF("key")
        write_table(audit.audit_report(facts[name], keys, profile), f"{audit_dir}/{name}")
    changes = []
    for name, (profile, assignments) in LEDGER.items():
        target = scan_table(spark, f"table:{database}.{name}")
        values = winning_values(None, profile, assignments, refs_of(facts[name], carry=ADDRESS_FIELDS))
        synced = sync_logged(target, NUMBER_KEY, values, assignments)
        written = publish_table(synced, f"{database}.{name}", NUMBER_KEY, hidden=("changes",))
        changes.append(written.select(F.lit(name).alias("table_name"), "guid", F.inline("changes")))
    return reduce(DataFrame.unionByName, changes)


def nightly_ledger_update(spark: SparkSession, folder: str) -> DataFrame:
    """Two nightly runs, before and after the CRM's edits, and every value that each changed."""
    database = create_database(spark, "nightly_ledger_update")
    create_ledger(spark, database, {name: read_named(spark, folder, name) for name in LEDGER})
    before = read_named(spark, folder, "crm_accounts")
    after = materialize(ed.current_accounts(before, ed.latest_edits(read_named(spark, folder, "account_edits"))))
    audits = new_run_dir(spark, "nightly_audits")
    runs = [
        update_ledger(spark, database, accounts, f"{audits}/{run}").select(F.lit(run).alias("run"), "*")
        for run, accounts in enumerate((before, after), 1)
    ]
    return runs[0].unionByName(runs[1])
