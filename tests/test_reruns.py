"""Running a job again on its own output changes nothing."""

from __future__ import annotations

import pytest

from ledgerlink.plans.invoices import run_posting_job
from ledgerlink.plans.reconcile import run_sync_job
from ledgerlink.profiles import CUSTOMER, VENDOR
from ledgerlink.sources.tables import read_named


def same_rows(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("profile, table", [(CUSTOMER, "ledger_customers"), (VENDOR, "ledger_vendors")])
def test_sync_and_its_report(spark, sf0001, scratch, profile, table):
    accounts, target = read_named(spark, sf0001, "crm_accounts"), read_named(spark, sf0001, table)
    first = run_sync_job(spark, accounts, target, profile, f"{scratch}/1", table)
    once = spark.read.parquet(first[table])
    assert not same_rows(once, target)
    assert spark.read.parquet(first["audit_report"]).columns == ["message_type", "message"]
    again = run_sync_job(spark, accounts, once, profile, f"{scratch}/2", table)
    assert same_rows(spark.read.parquet(again[table]), once)
    assert same_rows(spark.read.parquet(again["audit_report"]), spark.read.parquet(first["audit_report"]))


def test_posting(spark, sf0001, scratch):
    invoices, postings = read_named(spark, sf0001, "invoices"), read_named(spark, sf0001, "postings")
    once = spark.read.parquet(run_posting_job(invoices, postings, f"{scratch}/1")["invoices"])
    assert not same_rows(once, invoices)
    assert same_rows(spark.read.parquet(run_posting_job(once, postings, f"{scratch}/2")["invoices"]), once)
