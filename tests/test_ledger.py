"""The nightly job on named tables: names, repeats, buckets and numbers with accents."""

from __future__ import annotations

import pytest

from ledgerlink.functions.text import ACCENTS, norm
from ledgerlink.operators import audit, contacts
from ledgerlink.plans import ledger
from ledgerlink.profiles import CUSTOMER
from ledgerlink.sources.named import create_database
from ledgerlink.sources.store import new_run_dir
from ledgerlink.sources.tables import MissingColumnsError, read_named, scan_table


def test_a_repeated_run_changes_nothing_and_reads_by_name(spark, sf0001):
    database = create_database(spark, "ledger_test")
    given = {name: read_named(spark, sf0001, name) for name in ledger.LEDGER}
    ledger.create_ledger(spark, database, given)
    accounts = read_named(spark, sf0001, "crm_accounts")
    audits = new_run_dir(spark, "ledger_test")
    assert ledger.update_ledger(spark, database, accounts, f"{audits}/1").count() > 0
    assert ledger.update_ledger(spark, database, accounts, f"{audits}/2").count() == 0
    for name, table in given.items():
        assert spark.table(f"{database}.{name}").columns == [*table.columns, ledger.NUMBER_KEY]
        assert spark.table(f"{database}.{name}").count() == table.count()
        assert not spark.read.parquet(f"{audits}/1/{name}").isEmpty()
    with pytest.raises(MissingColumnsError):
        scan_table(spark, f"table:{database}.ledger_vendors", ["phone"])


def test_a_run_does_not_shuffle_the_named_table(spark, sf0001):
    database = create_database(spark, "ledger_test")
    ledger.create_ledger(spark, database, {"ledger_customers": read_named(spark, sf0001, "ledger_customers")})
    target = scan_table(spark, f"table:{database}.ledger_customers")
    profile, assignments = ledger.LEDGER["ledger_customers"]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        values = ledger.winning_values(read_named(spark, sf0001, "crm_accounts"), profile, assignments)
        plan = ledger.sync_logged(target, ledger.NUMBER_KEY, values, assignments)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1  # that of the accounts' numbers


def test_accents_are_ignored_only_on_demand(spark):
    rows = spark.createDataFrame([("É1 ",), ("e1",), ("Straße",), ("STRASE",), ("İx",), ("ix",)], "id string")
    keys = [[r[0] for r in rows.select(norm("id", option)).collect()] for option in (False, True)]
    assert keys[0][:4] == ["é1", "e1", "straße", "strase"]
    assert keys[1] == ["e1", "e1", "strase", "strase", "ix", "ix"]
    assert len(ACCENTS[0]) == len(ACCENTS[1])


def test_links_with_accents(spark):
    # Made up for the test: one account whose number has an accent that the ledger's lacks.
    fields = ", ".join(f"{f} string" for f in ledger.ADDRESS_FIELDS)
    account = ("a1", "Café", "Customer", "Kundennummer: É1", *["x"] * 10)
    accounts = spark.createDataFrame([account], f"id string, name string, type string, description string, {fields}")
    debtors = [(1, "Debitor", "e1", None, None), (2, "Debitor", "É1", None, None), (3, "Creditor", "e1", None, None)]
    table = spark.createDataFrame(debtors, "id long, dtype string, customernumber string, fk_address long, fk_alternatecontact long")
    find = lambda profile, rows: [r["contact_id"] for r in contacts.lookup_contacts(accounts, rows, profile).collect()]
    plain, loose = CUSTOMER, ledger.LEDGER["ledger_customers"][0]
    assert find(plain, table) == [2] and find(loose, table) == []
    assert find(plain, table.where("id = 1")) == [] and find(loose, table.where("id = 1")) == [1]
    assert {r["contact_id"] for r in contacts.ambiguous_contacts(accounts, table, loose).collect()} == {1, 2}
    refs = ledger.refs_of(ledger.link_facts(accounts, loose))
    unknown = lambda ignore: audit.dangling(refs, audit.ledger_keys(table.where("id = 1"), "customernumber", ignore), loose).count()
    assert (unknown(True), audit.dangling(ledger.refs_of(ledger.link_facts(accounts, plain)), audit.debtor_keys(table.where("id = 1")), plain).count()) == (0, 1)
