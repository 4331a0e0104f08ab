"""The contact job as a whole, alone and overlapping with another run."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlink.operators import contacts as con
from ledgerlink.operators import edits as ed
from ledgerlink.plans import contacts as plans
from ledgerlink.plans import reconcile
from ledgerlink.sources.shared import SharedTables
from ledgerlink.sources.store import materialize, read_latest
from ledgerlink.sources.tables import read_named

IDS = ["address_id", "shipping_contact_id"]


def sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_only_one_run_can_follow_a_version(spark, scratch):
    shared, table = SharedTables(spark, scratch), spark.range(3)
    assert shared.latest() == (0, "")
    assert shared.publish(0, {"t": table}) and not shared.publish(0, {"t": table.limit(1)})
    number, folder = shared.latest()
    assert number == 1 and shared.read(folder, "t").count() == 3
    assert shared.publish(1, {"t": table.limit(2)}) and shared.latest()[0] == 2


def test_the_whole_job_writes_audit_ambiguous_numbers_and_both_tables(spark, sf0001, scratch):
    accounts, contacts, addresses = (read_named(spark, sf0001, n) for n in ("crm_accounts", "contacts", "addresses"))
    # Made up for the test: a second debtor with the number of a linked one.
    linked = con.lookup_contacts(accounts, contacts).agg(F.min("contact_id")).first()[0]
    contacts = contacts.unionByName(contacts.where(F.col("id") == linked).withColumn("id", F.lit(10**9)))
    version = plans.run_contact_sync(spark, accounts, contacts, addresses, scratch)
    assert sorted_rows(spark.read.parquet(f"{scratch}/audit/*")) == sorted_rows(reconcile.audit_report_contact(spark, sf0001))
    ambiguous = {r["contact_id"] for r in spark.read.parquet(f"{scratch}/ambiguous/*").collect()}
    assert {linked, 10**9} <= ambiguous
    written = read_latest(spark, scratch, "contacts")
    assert written.count() > contacts.count() and version.startswith(scratch)
    untouched = F.col("id").isin(sorted(ambiguous))
    assert sorted_rows(written.where(untouched)) == sorted_rows(contacts.where(untouched))
    assert read_latest(spark, scratch, "addresses").count() > addresses.count()


def test_overlapping_runs_equal_runs_one_after_the_other(spark, sf0001):
    contacts, addresses, accounts = (read_named(spark, sf0001, n) for n in ("contacts", "addresses", "crm_accounts"))
    edited = ed.current_accounts(accounts, ed.latest_edits(read_named(spark, sf0001, "account_edits")))
    given = contacts.select(F.col("id").alias("contact_id"))
    for table in (accounts, edited):
        sync = con.ContactSync(table, contacts, addresses)
        contacts, addresses = materialize(sync.new_contacts_table()), materialize(sync.new_addresses_table())
    expected = con.contact_cards(contacts, addresses).join(given, "contact_id", "left_semi")
    found = plans.overlapping_contact_syncs(spark, sf0001)
    assert found.columns == expected.columns
    assert sorted_rows(found.drop(*IDS)) == sorted_rows(expected.drop(*IDS))
    for name, old in (("address_id", "fk_address"), ("shipping_contact_id", "fk_alternatecontact")):
        before = read_named(spark, sf0001, "contacts").select(F.col("id").alias("contact_id"), F.col(old).alias("old"))
        new = [r[0] for r in found.join(before, "contact_id").where(F.col(name).isNotNull() & F.col("old").isNull()).select(name).collect()]
        assert new and len(new) == len(set(new)) and min(new) > before.agg(F.max("old")).first()[0]


def test_the_second_run_starts_again(spark, sf0001, scratch):
    shared = SharedTables(spark, scratch)
    shared.publish(0, {name: read_named(spark, sf0001, name) for name in ("contacts", "addresses")})
    accounts = read_named(spark, sf0001, "crm_accounts")
    first, second = (plans.SharedContactSync(shared, accounts) for _ in range(2))
    first.publish()
    second.publish()
    assert (first.starts, second.starts, shared.latest()[0]) == (1, 2, 3)
