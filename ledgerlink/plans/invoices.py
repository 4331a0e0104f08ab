"""Invoice and posting queries over a folder of source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.operators import catalog, documents
from ledgerlink.operators import invoices as inv
from ledgerlink.operators.history import account_history, recipients_at_issue
from ledgerlink.plans.catalog import catalog_lines
from ledgerlink.sources.store import materialize, new_run_dir, write_table
from ledgerlink.sources.tables import read_named


def _invoices(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "invoices")


def _directory(spark: SparkSession, folder: str) -> DataFrame:
    return inv.party_directory(
        read_named(spark, folder, "ledger_customers"), read_named(spark, folder, "ledger_vendors")
    )


def party_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (guid, name) pairs of ledger customers and vendors."""
    return _directory(spark, folder)


def posting_state(spark: SparkSession, folder: str) -> DataFrame:
    """Posted, open or partial per invoice."""
    return inv.posting_state(_invoices(spark, folder))


def invoice_posting_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and charged total per owner type and posting state."""
    return inv.posting_summary(_invoices(spark, folder))


def invoices_per_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice counts per owner, with name and date range."""
    return inv.invoices_per_owner(_invoices(spark, folder), _directory(spark, folder))


def top_owners_by_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten owners with the most invoices."""
    return inv.top_owners(invoices_per_owner(spark, folder))


def unresolved_invoice_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice owners that are neither customers nor vendors."""
    return inv.unresolved_owners(_invoices(spark, folder), _directory(spark, folder))


def open_invoice_aging(spark: SparkSession, folder: str, as_of: datetime = inv.DEFAULT_AS_OF) -> DataFrame:
    """Open invoices by owner type and age bucket as of a day."""
    return inv.open_invoice_aging(_invoices(spark, folder), as_of)


def approx_distinct_owners_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and estimated distinct owners per month."""
    return inv.monthly_distinct_owners(_invoices(spark, folder))


def approx_owner_invoice_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of invoices per owner, per owner type."""
    return inv.owner_invoice_quantiles(_invoices(spark, folder))


def rejected_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Posting requests the posting job does not apply, with the reason."""
    return inv.rejected_postings(_invoices(spark, folder), read_named(spark, folder, "postings"))


def posting_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The value triples behind each posting key that is rejected as conflicting."""
    return inv.posting_conflicts(read_named(spark, folder, "postings"))


def invoice_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice with owner name and posting account names."""
    return inv.invoice_overview(
        _invoices(spark, folder), _directory(spark, folder), read_named(spark, folder, "ledger_accounts")
    )


def run_posting_job(invoices: DataFrame, postings: DataFrame, out_dir: str) -> dict[str, str]:
    """Quarantine rejected postings, then write the new invoices table below ``out_dir``.

    The per-key decision is computed once and used by both outputs.
    """
    keys = materialize(inv.posting_keys(inv.distinct_postings(postings)))
    rejected = write_table(inv.rejected_postings(invoices, postings, keys), f"{out_dir}/rejected_postings")
    table = write_table(inv.post_invoices(invoices, postings, keys), f"{out_dir}/invoices")
    return {"rejected_postings": rejected, "invoices": table}


def post_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Whole posting job; returns the new invoices table."""
    paths = run_posting_job(
        _invoices(spark, folder), read_named(spark, folder, "postings"), new_run_dir(spark, "post_invoices")
    )
    return spark.read.parquet(paths["invoices"])


def run_document_job(invoices: DataFrame, customers: DataFrame, selected: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the invoice documents below ``out_dir``, and those without totals, which need correction."""
    written = write_table(documents.invoice_documents(invoices, customers, selected), f"{out_dir}/documents")
    unpriced = invoices.sparkSession.read.parquet(written).where("gross is null").select("guid", "id", "lines")
    return {"documents": written, "without_totals": write_table(unpriced, f"{out_dir}/without_totals")}


def _selected(spark: SparkSession, folder: str) -> DataFrame:
    """The article chosen for each request, with the invoice it belongs to."""
    lines, _, _ = catalog_lines(spark, folder)
    search = catalog.SearchResult(read_named(spark, folder, "article_requests"), lines)
    return catalog.select_article(search, keep=("invoice_guid", "dry_run"))


def invoice_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whole document job: every customer invoice that has article lines, ready to print."""
    customers, out = read_named(spark, folder, "ledger_customers"), new_run_dir(spark, "invoice_documents")
    return spark.read.parquet(run_document_job(_invoices(spark, folder), customers, _selected(spark, folder), out)["documents"])


def sales_tax_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and tax per month, currency and tax rate.

    The lines for which invoices are left out are written to a new folder first.
    """
    selected = materialize(_selected(spark, folder))
    lines = documents.lines_without_totals(_invoices(spark, folder), selected)
    left_out = spark.read.parquet(write_table(lines, new_run_dir(spark, "sales_tax_by_month") + "/left_out"))
    return documents.sales_tax(_invoices(spark, folder), selected, left_out)


def article_companions(spark: SparkSession, folder: str) -> DataFrame:
    """For each article the one most often invoiced together with it."""
    return documents.article_companions(_selected(spark, folder))


def invoice_recipients_at_issue(spark: SparkSession, folder: str) -> DataFrame:
    """Name and address that the CRM held for each customer invoice when it was opened."""
    history = account_history(read_named(spark, folder, "crm_accounts"), read_named(spark, folder, "account_edits"))
    return recipients_at_issue(history, read_named(spark, folder, "ledger_customers"), _invoices(spark, folder))
