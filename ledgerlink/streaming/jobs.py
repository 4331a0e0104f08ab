"""Recurring jobs as Structured Streaming queries.

Every job reads its feed with the file source (new files in a landing folder
arrive as new micro-batches), runs with ``trigger(availableNow=True)`` so a
scheduler can start it like a batch job, and keeps its progress in a
checkpoint below the session's shared checkpoint folder.  Results are
published as versions (see ``sources.store``): a batch that is replayed after
a failure republishes the same content, and readers only ever see whole
versions.

* The account feed and the posting stream keep change logs (see
  ``sources.changes``): a batch writes the latest edits of its own accounts, or the
  invoices that its own posting keys change, and readers merge them with the original
  table.  Late edits never overwrite newer ones and redeliveries do nothing.  Each
  batch of edits reruns whichever downstream jobs were asked for (audit, sync).
* Feed de-duplication is a streaming ``dropDuplicates`` on ``edit_id`` into the
  exactly-once file sink; the ids seen so far are kept on disk, not in memory.
* Article requests are resolved per batch against the static catalog; each
  batch's rows are committed once through a commit log.
* A posting key that later turns out to conflict is withdrawn again, as the batch job
  would decide.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlink.operators import audit
from ledgerlink.operators import catalog as cat
from ledgerlink.operators import edits as ed
from ledgerlink.operators import invoices as inv
from ledgerlink.operators.references import link_facts
from ledgerlink.operators.search import CatalogIndex
from ledgerlink.operators.sync import CUSTOMER_ASSIGNMENTS, VENDOR_ASSIGNMENTS, sync_target
from ledgerlink.profiles import VENDOR, SyncProfile
from ledgerlink.sources.changes import ChangeLog
from ledgerlink.sources.store import (
    is_directory,
    materialize,
    path_exists,
    publish_version,
    write_table,
)

Output = Callable[[DataFrame], DataFrame]

# Keeps the keys that a stream has seen on disk, so that they may outgrow an executor's memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_source(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A streaming read of the Parquet files at ``path``.

    ``path`` is a landing folder, a glob over landing folders, or one file
    (read through a glob that matches only it, since the file source
    watches folders).
    """
    if path_exists(spark, path) and not is_directory(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run_available(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _edit_log(spark: SparkSession, root: str) -> ChangeLog:
    return ChangeLog(spark, f"{root}/edits", ed.merge_latest)


def read_current_accounts(spark: SparkSession, root: str, snapshot: DataFrame) -> DataFrame:
    """``snapshot`` with all edits that ``run_account_feed`` has applied below ``root``."""
    log = _edit_log(spark, root)
    return ed.current_accounts(snapshot, log.read()) if log.folders else snapshot.select(*ed.SNAPSHOT_COLUMNS)


def run_account_feed(
    spark: SparkSession,
    feed: DataFrame,
    snapshot: DataFrame,
    root: str,
    outputs: dict[str, Output] | None = None,
) -> None:
    """Apply a stream of account edits to ``snapshot``, publishing per batch.

    A batch writes the latest edit of each account that it names, and nothing of the
    others; ``read_current_accounts`` merges all batches with ``snapshot``.  Then, for each
    ``outputs`` entry, a folder of that name gets a version with table ``result``, computed
    from the current accounts.  Versions are labelled with the greatest ``edit_id`` applied
    so far.  A late batch, whose edits are all older, may hold the only edits of some
    accounts, so it is published too, under the same label as the version before it.
    """
    log = _edit_log(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        folder = log.write(ed.latest_edits(batch))
        newest = spark.read.parquet(folder).agg(F.max("last.edit_id")).first()[0]
        if newest is None:
            return
        log.publish(folder, newest)
        current = ed.current_accounts(snapshot, log.read())
        for name, build in (outputs or {}).items():
            publish_version(spark, f"{root}/{name}", log.label, {"result": build(current)})

    query = (
        feed.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)


def run_edit_dedup(feed: DataFrame, out_dir: str) -> None:
    """Append each edit once to ``out_dir`` (Parquet file sink, exactly once)."""
    conf = feed.sparkSession.conf
    before = conf.get(STATE_STORE, None)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        query = (
            feed.dropDuplicates(["edit_id"])
            .writeStream.format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", f"{out_dir}_checkpoint")
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        _run_available(query)
    finally:
        conf.unset(STATE_STORE) if before is None else conf.set(STATE_STORE, before)


def _commit_batch(spark: SparkSession, root: str, batch_id: int, df: DataFrame) -> None:
    """Write one batch's rows to a fresh folder, then record it in the commit log.

    A batch that a restarted stream replays was recorded before the stop; its
    rows stay as they were emitted.
    """
    if path_exists(spark, f"{root}/_commits") and not spark.read.parquet(f"{root}/_commits").where(F.col("batch_id") == batch_id).isEmpty():
        return
    batch_dir = write_table(df, f"{root}/batches/{batch_id:012d}-{uuid.uuid4().hex}")
    entry = spark.createDataFrame([(batch_id, batch_dir)], "batch_id bigint, batch_dir string")
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_commits")


def read_committed(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """All committed batches of ``root``, one folder per batch id."""
    if not path_exists(spark, f"{root}/_commits"):
        return spark.createDataFrame([], schema)
    commits = spark.read.parquet(f"{root}/_commits").groupBy("batch_id").agg(F.min("batch_dir").alias("d"))
    dirs = [r["d"] for r in commits.collect()]
    return spark.read.parquet(*dirs) if dirs else spark.createDataFrame([], schema)


def run_invoice_line_stream(spark: SparkSession, requests: DataFrame, lines: DataFrame, root: str) -> None:
    """Resolve each batch of article requests against the static catalog lines."""
    index = CatalogIndex(lines)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        selected = cat.select_article(cat.SearchResult(batch, index), keep=("invoice_guid", "dry_run"))
        _commit_batch(spark, root, batch_id, cat.invoice_line_batch(selected))

    query = (
        requests.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)


def _posting_logs(spark: SparkSession, root: str) -> tuple[ChangeLog, ChangeLog, ChangeLog]:
    """The postings seen, the invoices changed and the postings rejected so far."""
    return (
        ChangeLog(spark, f"{root}/postings", inv.distinct_postings),
        ChangeLog(spark, f"{root}/invoice_changes", inv.newest_changes),
        ChangeLog(spark, f"{root}/rejected_postings", inv.final_rejections),
    )


def read_posted_invoices(spark: SparkSession, root: str, invoices: DataFrame) -> DataFrame:
    """``invoices`` with all postings that ``run_posting_stream`` has applied below ``root``."""
    _, changes, _ = _posting_logs(spark, root)
    return inv.apply_changes(invoices, changes.read()) if changes.folders else invoices


def read_rejected_postings(spark: SparkSession, root: str) -> DataFrame:
    """The postings that ``run_posting_stream`` has put into quarantine below ``root``."""
    return _posting_logs(spark, root)[2].read()


def run_posting_stream(spark: SparkSession, postings: DataFrame, invoices: DataFrame, root: str) -> None:
    """Apply posting requests as they arrive, and quarantine those that are rejected.

    A batch looks up the earlier postings of its own keys and writes the invoices whose
    posting fields change by it, with the values that they replace.  Where a key turns
    out to conflict, its invoices get their original values back.
    """
    seen, changes, rejected = _posting_logs(spark, root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        arrived = seen.write(inv.distinct_postings(batch))
        new = spark.read.parquet(arrived)
        if new.isEmpty():
            return
        earlier = materialize(inv.with_keys_of(seen.read(), new)) if seen.folders else new.limit(0)
        together = materialize(inv.distinct_postings(earlier.unionByName(new)))
        before, after = (materialize(inv.posting_keys(p)) for p in (earlier, together))
        touched = materialize(inv.with_keys_of(invoices.select("guid", *inv.KEY, *inv.POSTING_FIELDS), after))
        changes.publish(changes.write(inv.posting_changes(touched, before, after, batch_id)))
        rejected.publish(rejected.write(inv.rejected_postings(touched, together, after)))
        # Last, so that a batch that was stopped before finds the same earlier postings again.
        seen.publish(arrived)

    query = (
        postings.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run_available(query)


def link_report(target: DataFrame, profile: SyncProfile) -> Output:
    """An output of ``run_account_feed``: the link audit against the ledger table ``target``."""

    def report(current: DataFrame) -> DataFrame:
        facts = materialize(link_facts(current, profile))
        return audit.audit_report(facts, audit.ledger_keys(target), profile)

    return report


def synced_table(target: DataFrame, profile: SyncProfile) -> Output:
    """An output of ``run_account_feed``: ``target``, as it was, with the current accounts' addresses."""
    assignments = VENDOR_ASSIGNMENTS if profile is VENDOR else CUSTOMER_ASSIGNMENTS
    return lambda current: sync_target(target, current, profile, assignments)
