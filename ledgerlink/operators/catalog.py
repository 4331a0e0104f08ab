"""From article requests to invoice lines.

The article catalog is a ``;``-separated text file: a header line, then one
article per line with id, description, price and further fields.  A request
carries a search term, a quantity, optionally the hit the user picked, and
whether only description and quantity are to be filled in.  Each request
ends with one status:

* ``invalid_quantity`` - the quantity is not plain ASCII digits (NULL means 1)
* ``no_match``         - the search found nothing
* ``ok``               - one hit, or the picked hit among several
* ``nothing_selected`` - several hits and no pick in range

Requests never affect each other, and the header is never a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import ordered_collect
from ledgerlink.functions.text import term_form, term_key, utc_month
from ledgerlink.operators.search import CatalogIndex, hit_counts, ranked_hits
from ledgerlink.sources.catalog_file import CatalogHeaderError
from ledgerlink.sources.store import materialize

# Values written into every invoice line that is not autocompleted.
INVOICE_ACTION = "Auftrag"
INCOME_ACCOUNT = "01. Betriebliche Erträge:a) Umsatzerlöse:Umsatzerlöse 19% USt"
PREVIEW_TEXT = "would fill in: "

STATUSES = ("ok", "no_match", "nothing_selected", "invalid_quantity")


def header_line(catalog: DataFrame) -> tuple[int, str]:
    """(line_no, line) of the header: the line with the smallest number.

    Fails when the catalog has no lines.  This is a distributed top-1, so
    only one row reaches the driver.
    """
    first = catalog.select("line_no", "line").orderBy("line_no").limit(1).collect()
    if not first:
        raise CatalogHeaderError("the article catalog has no header line")
    return int(first[0]["line_no"]), first[0]["line"]


def article_lines(catalog: DataFrame, header_no: int) -> DataFrame:
    """``(line_no, line)`` of every line after the header (filter pushed to the scan)."""
    return catalog.where(F.col("line_no") > F.lit(header_no)).select("line_no", "line")


def article_fields(line: Column) -> list[Column]:
    """article_id, description, price, rest of a raw line.

    Split at the first three ';' with no quoting or trimming; a missing
    field is ''.  The rest may itself contain ';'.
    """
    parts = F.split(line, ";", 4)
    return [F.coalesce(F.get(parts, i), F.lit("")) for i in range(4)]


def parse_article(lines: DataFrame) -> DataFrame:
    """``(line_no, article_id, description, price, rest)`` per article line."""
    fields = article_fields(F.col("line"))
    names = ("article_id", "description", "price", "rest")
    return lines.select("line_no", *[f.alias(n) for f, n in zip(fields, names)])


def validate_quantity(requests: DataFrame) -> DataFrame:
    """``(request_id, quantity, valid)``.

    NULL means 1.  Otherwise only one or more ASCII digits are valid and the
    value must fit a signed 64-bit integer; '007' is 7, '0' is allowed.
    """
    return requests.select("request_id", *quantity_columns())


def quantity_columns() -> list[Column]:
    q = F.col("quantity")
    digits = q.rlike(r"\A[0-9]+\z")
    value = F.when(q.isNull(), F.lit(1).cast("bigint")).when(digits, q.try_cast("bigint"))
    return [value.alias("quantity"), value.isNotNull().alias("valid")]


def keyed_requests(requests: DataFrame) -> DataFrame:
    """Requests with their search key and validated quantity."""
    return requests.select(
        "*",
        term_key(F.col("search_term")).alias("term_key"),
        *[c.alias("_" + n) for c, n in zip(quantity_columns(), ("quantity", "valid"))],
    )


class SearchResult:
    """The catalog hits of a table of requests, computed once per distinct term.

    ``catalog`` is the article lines ``(line_no, line)`` or an already built
    ``CatalogIndex`` of them.  The hit list feeds the counts, the places and
    the matches, so it is materialised once.
    """

    def __init__(self, requests: DataFrame, catalog: DataFrame | CatalogIndex):
        index = catalog if isinstance(catalog, CatalogIndex) else CatalogIndex(catalog)
        self.index = index
        self.requests = keyed_requests(requests)
        self.hits = materialize(index.hits(self.requests.select("term_key")))

    def ranked(self) -> DataFrame:
        return ranked_hits(self.hits)

    def counts(self) -> DataFrame:
        return hit_counts(self.hits)


def search_candidates(search: SearchResult) -> DataFrame:
    """Per distinct search key: how much catalog the search reads and keeps.

    ``requests`` counts the requests with the key, ``index_gram`` is the
    piece whose lines are the candidates, ``candidates`` their number and
    ``matches`` the lines that match.  Keys whose candidates far outnumber
    their matches are where the index does little.
    """
    keys = search.requests.groupBy("term_key").agg(F.count(F.lit(1)).alias("requests"))
    read = search.index.rarest_pieces(keys)
    return (
        keys.join(read, "term_key", "left")
        .join(search.counts(), "term_key", "left")
        .select(
            "term_key",
            F.col("requests").cast("bigint").alias("requests"),
            F.col("piece").alias("index_gram"),
            F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
            F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("matches"),
        )
    )


def match_requests(search: SearchResult) -> DataFrame:
    """``(request_id, line_no, line)``: every hit of every request."""
    return search.requests.select("request_id", "term_key").join(search.hits, "term_key").select(
        "request_id", "line_no", "line"
    )


def count_matches(search: SearchResult) -> DataFrame:
    """``(request_id, n_matches)``, 0 for requests without hits."""
    joined = search.requests.select("request_id", "term_key").join(search.counts(), "term_key", "left")
    return joined.select(
        "request_id", F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches")
    )


def rank_candidates(search: SearchResult) -> DataFrame:
    """``(request_id, place, line_no, line)``: each request's hits in file order."""
    return search.requests.select("request_id", "term_key").join(search.ranked(), "term_key").select(
        "request_id", F.col("place").cast("int").alias("place"), "line_no", "line"
    )


def select_article(search: SearchResult, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: ``request_id, status, line_no, line, quantity, autocomplete``.

    The wanted place is 1 for a single hit and the pick otherwise; an
    equi-join on (term key, place) then fetches the line, so no request's
    hit list is ever collected.  ``n_matches`` is kept for callers.
    """
    reqs = search.requests.join(search.counts(), "term_key", "left").withColumn(
        "n_matches", F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint")
    )
    n, pick = F.col("n_matches"), F.col("pick")
    status = (
        F.when(~F.col("_valid"), "invalid_quantity")
        .when(n == 0, "no_match")
        .when(n == 1, "ok")
        .when(pick.isNotNull() & (pick >= 1) & (pick <= n), "ok")
        .otherwise("nothing_selected")
    )
    wanted = F.when(status == "ok", F.when(n == 1, F.lit(1)).otherwise(pick)).cast("bigint")
    reqs = reqs.withColumn("status", status).withColumn("_place", wanted)
    ranked = search.ranked().select(
        F.col("term_key").alias("_key"), F.col("place").alias("_hit_place"), "line_no", "line"
    )
    joined = reqs.join(
        ranked,
        (reqs["term_key"] == ranked["_key"]) & (reqs["_place"] == ranked["_hit_place"]),
        "left",
    )
    return joined.select(
        "request_id",
        "status",
        "line_no",
        "line",
        F.col("_quantity").alias("quantity"),
        "autocomplete",
        "n_matches",
        *keep,
    )


def invoice_line_columns(ok: Column) -> list[Column]:
    """description, action, income_account, quantity, price for selected rows.

    Autocomplete fills in description and quantity only.  NULL where ``ok``
    is false.
    """
    article_id, description, price, _ = article_fields(F.col("line"))
    full = ok & ~F.col("autocomplete")
    return [
        F.when(ok, F.concat(article_id, F.lit(" - "), description)).alias("description"),
        F.when(full, F.lit(INVOICE_ACTION)).alias("action"),
        F.when(full, F.lit(INCOME_ACCOUNT)).alias("income_account"),
        F.when(ok, F.col("quantity")).alias("quantity"),
        F.when(full, price).alias("price"),
    ]


def preview_column(ok: Column) -> Column:
    """Dry-run text: article id, description, quantity and price."""
    article_id, description, price, _ = article_fields(F.col("line"))
    text = F.concat(
        F.lit(PREVIEW_TEXT), article_id, F.lit(", "), description, F.lit(", "),
        F.col("quantity").cast("string"), F.lit(", "), price,
    )
    return F.when(ok, text).alias("preview")


def build_invoice_lines(selected: DataFrame) -> DataFrame:
    """Invoice lines of the requests with status ok (dry runs included)."""
    ok = selected.where(F.col("status") == "ok")
    return ok.select("request_id", *invoice_line_columns(F.lit(True)))


def preview_invoice_lines(selected: DataFrame) -> DataFrame:
    """Dry-run text of the requests with status ok."""
    ok = selected.where(F.col("status") == "ok")
    return ok.select("request_id", preview_column(F.lit(True)))


def invoice_line_batch(selected: DataFrame) -> DataFrame:
    """One row per request with its status, invoice line or preview.

    ``selected`` must keep ``invoice_guid`` and ``dry_run``.  Non-dry ok
    rows carry the line, dry ok rows the preview, others neither.
    """
    ok = F.col("status") == "ok"
    line_ok = ok & ~F.col("dry_run")
    preview_ok = ok & F.col("dry_run")
    return selected.select(
        "request_id", "invoice_guid", "status", "line_no",
        *invoice_line_columns(line_ok), preview_column(preview_ok),
    )


def request_status_summary(selected: DataFrame) -> DataFrame:
    """Requests and dry runs per status; all four statuses, zero counts included.

    One global aggregation counts every status, then ``stack`` turns the
    counts into rows.
    """
    aggs = []
    for s in STATUSES:
        is_s = F.col("status") == s
        aggs += [
            F.count(F.when(is_s, 1)).alias(f"{s}_n"),
            F.count(F.when(is_s & F.col("dry_run"), 1)).alias(f"{s}_d"),
        ]
    stacked = ", ".join(f"'{s}', {s}_n, {s}_d" for s in STATUSES)
    return selected.agg(*aggs).select(
        F.expr(f"stack({len(STATUSES)}, {stacked}) AS (status, requests, dry_runs)")
    )


def top_search_terms(requests: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested term forms: ``place, term, requests``.

    Counting is a map-side combined aggregation; the top-k is a distributed
    take-ordered, so only ``k`` rows are numbered at the end.
    """
    counts = requests.groupBy(term_form(F.col("search_term")).alias("term")).agg(
        F.count(F.lit(1)).alias("requests")
    )
    top = counts.orderBy(F.col("requests").desc(), F.col("term").asc()).limit(k)
    order = Window.orderBy(F.col("requests").desc(), F.col("term").asc())
    return top.select(F.row_number().over(order).alias("place"), "term", "requests")


def monthly_distinct_terms(requests: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Requests per month and an estimate of the distinct term forms typed.

    HyperLogLog++ sketches merge across partitions, so the cost stays one
    pass with a fixed-size state per month.
    """
    month = utc_month(F.col("requested_at")).alias("month_start")
    return requests.groupBy(month).agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct(term_form(F.col("search_term")), rsd).cast("double").alias("distinct_terms"),
    )


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Article ids on two or more lines: ``article_id, lines, line_nos, prices``."""
    grouped = ordered_collect(
        articles.where(F.col("article_id") != ""),
        "article_id",
        "line_no",
        ["price"],
        "_items",
        extra_aggs=[(F.count(F.lit(1)), F.sum, "lines")],
        least=2,
    )
    return grouped.select(
        "article_id",
        F.col("lines").cast("bigint").alias("lines"),
        F.transform("_items", lambda x: x["line_no"]).alias("line_nos"),
        F.array_sort(F.array_distinct(F.transform("_items", lambda x: x["price"]))).alias("prices"),
    )


def malformed_lines(lines: DataFrame, header: str) -> DataFrame:
    """Lines that do not have the header's shape: ``line_no, issue, fields``."""
    header_fields = len(header.split(";"))
    parts = F.split(F.col("line"), ";", -1)
    fields = F.size(parts)
    issue = (
        F.when(F.col("line") == "", "empty_line")
        .when(fields != header_fields, "field_count")
        .when(F.get(parts, 0) == "", "empty_id")
        .when(F.get(parts, 2) == "", "empty_price")
    )
    return lines.select("line_no", issue.alias("issue"), fields.cast("int").alias("fields")).where(
        F.col("issue").isNotNull()
    )


def default_picks(selected: DataFrame) -> DataFrame:
    """Per term form, the line users chose most often among several hits.

    Training rows are ok selections whose request had two or more hits.
    Ties go to the smaller line number.  ``choices`` counts the form's
    training rows.  Two map-side combined aggregations; no group is
    collected.
    """
    training = selected.where((F.col("status") == "ok") & (F.col("n_matches") >= 2))
    per_line = training.groupBy(term_form(F.col("search_term")).alias("term"), "line_no").agg(
        F.count(F.lit(1)).alias("times")
    )
    return per_line.groupBy("term").agg(
        F.max_by("line_no", F.struct(F.col("times"), -F.col("line_no"))).alias("suggested_line_no"),
        F.sum("times").cast("bigint").alias("choices"),
    )
