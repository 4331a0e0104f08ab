"""Reading the CRM, ledger, billing-program and article tables.

Each table is read with its required columns checked up front, so a job fails
before any work when a source lacks a column it needs.  Other columns pass
through untouched.  Reads are plain ``spark.read`` scans: Catalyst prunes the
columns a job does not use and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_FIELDS = [
    "name",
    "type",
    "description",
    "billing_address_street",
    "billing_address_postal_code",
    "billing_address_city",
    "billing_address_state",
    "billing_address_country",
    "shipping_address_street",
    "shipping_address_postal_code",
    "shipping_address_city",
    "shipping_address_state",
    "shipping_address_country",
]

# Columns each table must have for the jobs that read it.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "crm_accounts": ["id", *ACCOUNT_FIELDS],
    "account_edits": ["edit_id", "account_id", "action", "modified_at", "received_at", *ACCOUNT_FIELDS],
    "ledger_customers": [
        "guid", "id", "name",
        "addr_name", "addr_addr1", "addr_addr2", "addr_addr3", "addr_addr4",
        "shipaddr_name", "shipaddr_addr1", "shipaddr_addr2", "shipaddr_addr3", "shipaddr_addr4",
    ],
    "ledger_vendors": ["guid", "id", "name", "addr_name", "addr_addr1", "addr_addr2", "addr_addr3", "addr_addr4"],
    "ledger_accounts": ["guid", "name"],
    "contacts": ["id", "dtype", "customernumber", "company", "fk_address", "fk_alternatecontact"],
    "addresses": ["id", "name", "street", "zip", "city", "countrycode"],
    "invoices": ["guid", "id", "owner_type", "owner_guid", "post_txn", "post_lot", "post_acc"],
    "postings": ["posting_id", "id", "owner_type", "post_txn", "post_lot", "post_acc"],
    "catalog_lines": ["line_no", "line"],
    "article_requests": ["request_id", "search_term", "quantity", "pick", "autocomplete"],
}


class MissingColumnsError(ValueError):
    """A source table lacks columns that a job needs."""


def check_columns(df: DataFrame, required: Iterable[str], what: str = "table") -> DataFrame:
    """Raise if ``df`` lacks any of ``required``; return ``df`` unchanged."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
    return df


def read_table(
    spark: SparkSession, path: str, required: Iterable[str] = (), what: str | None = None
) -> DataFrame:
    """Read a Parquet table at ``path`` and check its required columns."""
    return check_columns(spark.read.parquet(path), required, what or path)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder that holds one Parquet table per name."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with the columns its jobs require."""
    return read_table(spark, table_path(folder, name), REQUIRED_COLUMNS.get(name, ()), name)


def scan_table(
    spark: SparkSession, source: str | Mapping[str, str], columns: Iterable[str] = ()
) -> DataFrame:
    """Read a source table and keep ``columns`` (all when empty), checked up front.

    ``source`` is a Parquet path, ``"table:<name>"`` for a table of the
    session catalog, or a mapping with ``format`` and reader options, e.g.
    ``{"format": "jdbc", "url": ..., "dbtable": ..., "partitionColumn": ...}``
    for a database table read in parallel ranges.
    """
    if isinstance(source, Mapping):
        options = dict(source)
        df = spark.read.format(options.pop("format")).options(**options).load()
        what = options.get("dbtable", "source")
    elif source.startswith("table:"):
        df = spark.read.table(source[len("table:"):])
        what = source
    else:
        df = spark.read.parquet(source)
        what = source
    columns = list(columns)
    check_columns(df, columns, what)
    return df.select(*columns) if columns else df
