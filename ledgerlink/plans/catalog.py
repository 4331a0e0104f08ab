"""Catalog and article-request queries over a folder of source tables.

The catalog is read from the ``catalog_lines`` table, whose rows are the raw
lines of the article file numbered in file order; ``read_catalog_file``
produces the same shape from the file itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.operators import catalog as cat
from ledgerlink.operators import search
from ledgerlink.sources.catalog_file import scan_catalog
from ledgerlink.sources.store import materialize, new_run_dir, write_table
from ledgerlink.sources.tables import read_named

DEFAULT_TERM = "nuts m4"
SELECT_COLUMNS = ["request_id", "status", "line_no", "line", "quantity", "autocomplete"]


def catalog_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, int, str]:
    """Article lines (header removed), the header's number and text.

    Fails when the catalog has no header line.
    """
    catalog = read_named(spark, folder, "catalog_lines")
    header_no, header = cat.header_line(catalog)
    return cat.article_lines(catalog, header_no), header_no, header


def _search(spark: SparkSession, folder: str) -> cat.SearchResult:
    lines, _, _ = catalog_lines(spark, folder)
    return cat.SearchResult(read_named(spark, folder, "article_requests"), lines)


def parse_article(spark: SparkSession, folder: str) -> DataFrame:
    """Each article line split into id, description, price and rest."""
    lines, _, _ = catalog_lines(spark, folder)
    return cat.parse_article(lines)


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed articles in file order; fails without a header line."""
    return parse_article(spark, folder)


def search_catalog(spark: SparkSession, folder: str, term: str = DEFAULT_TERM) -> DataFrame:
    """Catalog lines matching one typed term, as ``line_no, line``."""
    lines, _, _ = catalog_lines(spark, folder)
    return search.search_catalog(lines, term)


def validate_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's quantity checked and converted."""
    return cat.validate_quantity(read_named(spark, folder, "article_requests"))


def match_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every (request, matching catalog line) pair."""
    return cat.match_requests(_search(spark, folder))


def count_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Number of catalog hits per request."""
    return cat.count_matches(_search(spark, folder))


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Each request's hits numbered in file order."""
    return cat.rank_candidates(_search(spark, folder))


def select_article(spark: SparkSession, folder: str) -> DataFrame:
    """The chosen catalog line, or the reason there is none, per request."""
    return cat.select_article(_search(spark, folder)).select(*SELECT_COLUMNS)


def build_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice line of every successfully resolved request."""
    return cat.build_invoice_lines(cat.select_article(_search(spark, folder)))


def preview_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run text of every successfully resolved request."""
    return cat.preview_invoice_lines(cat.select_article(_search(spark, folder)))


def request_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and dry runs per status."""
    selected = cat.select_article(_search(spark, folder), keep=("dry_run",))
    return cat.request_status_summary(selected)


def catalog_search_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct search key: requests, index n-gram, candidate and matching lines."""
    return cat.search_candidates(_search(spark, folder))


def top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent term forms."""
    return cat.top_search_terms(read_named(spark, folder, "article_requests"))


def approx_distinct_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and estimated distinct term forms per month."""
    return cat.monthly_distinct_terms(read_named(spark, folder, "article_requests"))


def catalog_duplicate_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article ids on several catalog lines."""
    return cat.duplicate_articles(parse_article(spark, folder))


def malformed_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines that do not have the header's shape."""
    lines, _, header = catalog_lines(spark, folder)
    return cat.malformed_lines(lines, header)


def default_pick_suggestion(spark: SparkSession, folder: str) -> DataFrame:
    """Per term form, the line to preselect next time."""
    selected = cat.select_article(_search(spark, folder), keep=("search_term",))
    return cat.default_picks(selected)


def run_invoice_line_job(spark: SparkSession, requests: DataFrame, lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Resolve requests against the catalog and write the outputs.

    ``requests_out`` has one status row per request; ``invoice_lines``
    holds the ok, non-dry rows.  Both go below the new ``out_dir``.
    """
    selected = cat.select_article(cat.SearchResult(requests, lines), keep=("invoice_guid", "dry_run"))
    statuses = write_table(cat.invoice_line_batch(selected), f"{out_dir}/requests_out")
    written = spark.read.parquet(statuses)
    lines_path = write_table(written.where(F.col("description").isNotNull()), f"{out_dir}/invoice_lines")
    return {"requests_out": statuses, "invoice_lines": lines_path}


def invoice_line_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Whole catalog job: statuses, invoice lines and previews per request."""
    lines, _, _ = catalog_lines(spark, folder)
    requests = read_named(spark, folder, "article_requests")
    paths = run_invoice_line_job(spark, requests, lines, new_run_dir(spark, "invoice_line_batch"))
    return spark.read.parquet(paths["requests_out"])


def invoice_lines_from_file(spark: SparkSession, path: str, requests: DataFrame) -> DataFrame:
    """Statuses, invoice lines and previews per request, against the article file at ``path``.

    Fails before any output when the file is missing or has no header line.
    """
    lines = materialize(scan_catalog(spark, path).where("line_no > 1"))
    paths = run_invoice_line_job(spark, requests, lines, new_run_dir(spark, "invoice_lines_from_file"))
    return spark.read.parquet(paths["requests_out"])
