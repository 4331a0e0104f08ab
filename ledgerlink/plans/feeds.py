"""Change-feed and streaming queries over a folder of source tables.

The streaming queries read their feed table (``account_edits``,
``article_requests``, ``postings``) with the streaming file source, run to
the end of what is available, and return what they published.  Each call
uses a fresh output folder with its own checkpoint below the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import edits as ed
from ledgerlink.operators import history
from ledgerlink.plans.catalog import catalog_lines
from ledgerlink.profiles import CUSTOMER, VENDOR
from ledgerlink.sources.store import new_run_dir, read_latest
from ledgerlink.sources.tables import read_named, table_path
from ledgerlink.streaming import jobs


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = read_named(spark, folder, name).schema
    return jobs.stream_source(spark, table_path(folder, name), schema)


def dedup_account_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The change feed with each edit kept once, maintained as a stream."""
    out = new_run_dir(spark, "dedup_account_edits") + "/edits"
    jobs.run_edit_dedup(_feed(spark, folder, "account_edits"), out)
    return spark.read.parquet(out)


def late_account_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edits that arrived after a newer edit of the same account."""
    return ed.late_edits(read_named(spark, folder, "account_edits"))


def account_edit_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per account: edit count, first and last commit time, last action."""
    return ed.edit_activity(read_named(spark, folder, "account_edits"))


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each CRM account with the period in which it was valid."""
    return history.account_history(read_named(spark, folder, "crm_accounts"), read_named(spark, folder, "account_edits"))


def _account_feed(spark: SparkSession, folder: str, job: str, outputs: dict[str, jobs.Output]) -> str:
    root = new_run_dir(spark, job)
    jobs.run_account_feed(
        spark, _feed(spark, folder, "account_edits"), read_named(spark, folder, "crm_accounts"), root, outputs
    )
    return root


def current_accounts_from_edits(spark: SparkSession, folder: str) -> DataFrame:
    """The account table kept current from the change feed."""
    root = _account_feed(spark, folder, "current_accounts", {})
    return jobs.read_current_accounts(spark, root, read_named(spark, folder, "crm_accounts"))


def periodic_customer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The customer link audit, republished after every batch of edits."""
    report = jobs.link_report(read_named(spark, folder, "ledger_customers"), CUSTOMER)
    return read_latest(spark, _account_feed(spark, folder, "periodic_customer_audit", {"audit": report}) + "/audit", "result")


def periodic_customer_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The customer address sync, republished after every batch of edits."""
    customers = jobs.synced_table(read_named(spark, folder, "ledger_customers"), CUSTOMER)
    return read_latest(spark, _account_feed(spark, folder, "periodic_customer_sync", {"customers": customers}) + "/customers", "result")


def periodic_vendor_sync(spark: SparkSession, folder: str) -> DataFrame:
    """The vendor address sync, republished after every batch of edits."""
    vendors = jobs.synced_table(read_named(spark, folder, "ledger_vendors"), VENDOR)
    return read_latest(spark, _account_feed(spark, folder, "periodic_vendor_sync", {"vendors": vendors}) + "/vendors", "result")


INVOICE_LINE_SCHEMA = (
    "request_id bigint, invoice_guid string, status string, line_no bigint, description string, "
    "action string, income_account string, quantity bigint, price string, preview string"
)


def invoice_lines_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Article requests turned into invoice lines as they arrive."""
    lines, _, _ = catalog_lines(spark, folder)
    root = new_run_dir(spark, "invoice_lines_stream")
    jobs.run_invoice_line_stream(spark, _feed(spark, folder, "article_requests"), lines, root)
    return jobs.read_committed(spark, root, INVOICE_LINE_SCHEMA)


def posting_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Posting requests applied to invoices as they arrive; returns the invoices."""
    root, invoices = new_run_dir(spark, "posting_stream"), read_named(spark, folder, "invoices")
    jobs.run_posting_stream(spark, _feed(spark, folder, "postings"), invoices, root)
    return jobs.read_posted_invoices(spark, root, invoices)
