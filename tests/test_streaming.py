"""Streaming jobs over feeds split into several arrivals equal the batch jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlink.operators import catalog as cat
from ledgerlink.operators import edits as ed
from ledgerlink.operators import invoices as inv
from ledgerlink.plans.catalog import catalog_lines
from ledgerlink.profiles import CUSTOMER, VENDOR
from ledgerlink.sources.changes import ChangeLog
from ledgerlink.sources.store import latest_version, read_latest
from ledgerlink.streaming import jobs


def land(df, landing: str, order_col: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Write ``df`` as arrivals ``first..last`` of ``parts`` folders, in ``order_col`` order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(first, parts if last is None else last):
        ranked.where(F.col("_part") == i + 1).drop("_part").coalesce(1).write.parquet(f"{landing}/{i:03d}")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_account_feed_in_batches_with_resume(spark, sf0001, scratch):
    edits = spark.read.parquet(f"{sf0001}/account_edits.parquet")
    snapshot = spark.read.parquet(f"{sf0001}/crm_accounts.parquet")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    land(edits, landing, "received_at", 4, 0, 2)
    jobs.run_account_feed(spark, jobs.stream_source(spark, f"{landing}/*", edits.schema, 1), snapshot, root)
    land(edits, landing, "received_at", 4, 2, 4)
    jobs.run_account_feed(spark, jobs.stream_source(spark, f"{landing}/*", edits.schema, 1), snapshot, root)
    expected = ed.current_accounts(snapshot, ed.latest_edits(edits))
    assert rows(jobs.read_current_accounts(spark, root, snapshot)) == rows(expected)
    assert len(os.listdir(f"{root}/edits")) == 5  # four batches and their entries


class Stopped(Exception):
    """Raised by a test in the middle of a batch."""


@pytest.mark.parametrize("profile, table", [(CUSTOMER, "ledger_customers"), (VENDOR, "ledger_vendors")])
def test_audit_and_sync_after_a_stop_and_a_late_batch(spark, sf0001, scratch, profile, table):
    edits = spark.read.parquet(f"{sf0001}/account_edits.parquet").where(F.crc32("account_id") % 4 == 0)
    snapshot = spark.read.parquet(f"{sf0001}/crm_accounts.parquet")
    target = spark.read.parquet(f"{sf0001}/{table}.parquet")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    # The oldest quarter arrives last; it holds the only edits of some accounts.
    arrivals = edits.withColumn("place", -F.col("edit_id"))
    land(arrivals, landing, "place", 4)
    report, sync, runs = jobs.link_report(target, profile), jobs.synced_table(target, profile), []

    def stopping_sync(current):
        runs.append(1)
        if len(runs) == 2:
            raise Stopped
        return sync(current)

    def feed():
        source = jobs.stream_source(spark, f"{landing}/*", arrivals.schema, 1)
        jobs.run_account_feed(spark, source, snapshot, root, {"audit": report, "target": stopping_sync})

    with pytest.raises(Exception, match="Stopped"):
        feed()
    feed()
    assert len(runs) == 5  # the stopped batch ran again
    current = ed.current_accounts(snapshot, ed.latest_edits(edits))
    assert rows(read_latest(spark, f"{root}/audit", "result")) == rows(report(current))
    by_guid = lambda df: {r["guid"]: r for r in df.collect()}
    assert by_guid(read_latest(spark, f"{root}/target", "result")) == by_guid(sync(current))
    assert latest_version(spark, f"{root}/target")[0] == edits.agg(F.max("edit_id")).first()[0]


def test_change_log_merges_and_compacts(spark, scratch):
    newest = lambda df: df.groupBy("key").agg(F.max("value").alias("value"))
    log = ChangeLog(spark, scratch, newest, most_folders=3)
    for i in range(7):
        log.publish(log.write(spark.createDataFrame([(i % 2, i), (9, -i)], "key int, value int")), 10 - i)
        log = ChangeLog(spark, scratch, newest, most_folders=3)
        assert len(log.folders) < 3 and log.label == 10
    log.write(spark.createDataFrame([(9, 99)], "key int, value int"))  # without an entry, as after a stop
    assert rows(ChangeLog(spark, scratch, newest).read()) == [(0, 6), (1, 5), (9, 0)]


def test_feed_dedup_keeps_each_edit_once(spark, sf0001, scratch):
    edits = spark.read.parquet(f"{sf0001}/account_edits.parquet")
    landing, out = f"{scratch}/landing", f"{scratch}/edits"
    land(edits, landing, "received_at", 3)
    # a redelivery of the whole feed, arriving after everything else
    edits.coalesce(1).write.parquet(f"{landing}/999")
    jobs.run_edit_dedup(jobs.stream_source(spark, f"{landing}/*", edits.schema, 1), out)
    assert rows(spark.read.parquet(out)) == rows(ed.distinct_edits(edits))


def test_posting_stream_withdraws_keys_that_later_conflict(spark, sf0001, scratch, monkeypatch):
    invoices = spark.read.parquet(f"{sf0001}/invoices.parquet")
    postings = spark.read.parquet(f"{sf0001}/postings.parquet")
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    land(postings, landing, "requested_at", 2)
    # Made up for the test: a third of the postings come again with another transaction.
    again = postings.where("posting_id % 3 = 0").withColumns({"posting_id": -F.col("posting_id"), "post_txn": F.lit("other")})
    again.coalesce(1).write.parquet(f"{landing}/900")
    postings = postings.unionByName(again)
    run = lambda: jobs.run_posting_stream(spark, jobs.stream_source(spark, f"{landing}/*", postings.schema, 1), invoices, root)
    published, publish = [], ChangeLog.publish

    def stopping(log, *args):
        published.append(log.root)
        if len(published) == 5:
            raise Stopped
        publish(log, *args)

    monkeypatch.setattr(ChangeLog, "publish", stopping)
    with pytest.raises(Exception, match="Stopped"):
        run()
    run()
    assert rows(jobs.read_posted_invoices(spark, root, invoices)) == rows(inv.post_invoices(invoices, postings))
    assert rows(jobs.read_rejected_postings(spark, root)) == rows(inv.rejected_postings(invoices, postings))

    # Only invoices whose values change are written, and the replaced values lead back to the start.
    log = jobs._posting_logs(spark, root)[1]
    written = spark.read.parquet(*log.folders).distinct().collect()
    assert len(written) < invoices.count() / 2
    assert len({r["guid"] for r in written}) < len(written)
    original = {r["guid"]: tuple(r[c] for c in inv.POSTING_FIELDS) for r in invoices.collect()}
    for row in sorted(written, key=lambda r: r["batch"]):
        assert original[row["guid"]] == tuple(row[f"replaced_{c}"] for c in inv.POSTING_FIELDS)
        original[row["guid"]] = tuple(row[c] for c in inv.POSTING_FIELDS)


def test_invoice_line_stream_equals_batch(spark, sf0001, scratch):
    requests = spark.read.parquet(f"{sf0001}/article_requests.parquet")
    lines, _, _ = catalog_lines(spark, sf0001)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    land(requests, landing, "requested_at", 3)
    jobs.run_invoice_line_stream(spark, jobs.stream_source(spark, f"{landing}/*", requests.schema, 1), lines, root)
    got = jobs.read_committed(spark, root, requests.schema)
    selected = cat.select_article(cat.SearchResult(requests, lines), keep=("invoice_guid", "dry_run"))
    assert rows(got) == rows(cat.invoice_line_batch(selected))
    assert len(os.listdir(f"{root}/batches")) == 3


def test_a_replayed_batch_keeps_its_rows(spark, scratch):
    first, again = (spark.createDataFrame([(1, t)], "request_id long, price string") for t in ("old", "new"))
    jobs._commit_batch(spark, scratch, 0, first)
    jobs._commit_batch(spark, scratch, 0, again)
    assert rows(jobs.read_committed(spark, scratch, first.schema)) == [(1, "old")]
