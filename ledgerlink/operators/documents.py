"""Customer invoices as documents: recipient, article lines, tax and totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import ordered_collect
from ledgerlink.functions.text import utc_month
from ledgerlink.operators.catalog import article_fields
from ledgerlink.sources.store import materialize

CUSTOMER_OWNER = 2
MONEY = "decimal(38,2)"


def document_lines(selected: DataFrame) -> DataFrame:
    """``invoice_guid, request_id, text, quantity, price, rate, amount`` per line to print.

    ``selected`` is the chosen article per request with ``invoice_guid`` and
    ``dry_run``; dry runs give no line.  A price is up to 12 digits, optionally with a
    comma and two more; a tax rate is one or two digits.  Anything else is NULL.
    """
    article_id, description, price, _ = article_fields(F.col("line"))
    rate = F.trim(F.get(F.split("line", ";", -1), F.lit(4)))
    number = F.when(price.rlike(r"\A[0-9]{1,12}(,[0-9]{2})?\z"), F.replace(price, F.lit(","), F.lit(".")))
    lines = selected.where((F.col("status") == "ok") & ~F.col("dry_run") & F.col("invoice_guid").isNotNull()).select(
        "invoice_guid", "request_id",
        F.concat(article_id, F.lit(" - "), description).alias("text"),
        "quantity",
        number.cast("decimal(14,2)").alias("price"),
        F.when(rate.rlike(r"\A[0-9]{1,2}\z"), rate).cast("int").alias("rate"),
    )
    return lines.withColumn("amount", (F.col("quantity") * F.col("price")).cast(MONEY))


def invoice_documents(invoices: DataFrame, customers: DataFrame, selected: DataFrame) -> DataFrame:
    """One row per customer invoice with lines, ready to be laid out as a letter.

    Lines are in the order of their requests.  ``net``, ``tax`` (rounded half up
    after summing) and ``gross`` are NULL if any line lacks its price or rate.
    """
    headers = invoices.where(F.col("owner_type") == CUSTOMER_OWNER).select("guid", "id", "date_opened", "owner_guid")
    lines = document_lines(selected).join(headers.select(F.col("guid").alias("invoice_guid")), "invoice_guid", "left_semi")
    taxed = F.col("amount") * F.col("rate")
    grouped = ordered_collect(
        lines, "invoice_guid", "request_id", ["text", "quantity", "price", "rate", "amount"], "_lines",
        extra_aggs=[
            (F.sum("amount"), F.sum, "_net"),
            (F.sum(taxed), F.sum, "_taxed"),
            (F.count(F.when(taxed.isNull(), 1)), F.sum, "_open"),
        ],
    )
    whole = F.col("_open") == 0
    totals = grouped.select(
        "invoice_guid",
        F.transform("_lines", lambda x: x.dropFields("request_id")).alias("lines"),
        F.when(whole, F.col("_net")).cast(MONEY).alias("net"),
        F.when(whole, F.round(F.col("_taxed") / 100, 2)).cast(MONEY).alias("tax"),
    )
    address = customers.select(
        F.col("guid").alias("owner_guid"), F.col("addr_name").alias("recipient"),
        *[F.col(f"addr_addr{i}").alias(f"address{i}") for i in range(1, 5)],
    )
    return (
        headers.join(totals, headers["guid"] == totals["invoice_guid"]).join(address, "owner_guid", "left")
        .select(
            "guid", "id", "date_opened", "recipient", "address1", "address2", "address3", "address4",
            "lines", "net", "tax", (F.col("net") + F.col("tax")).cast(MONEY).alias("gross"),
        )
    )


def lines_without_totals(invoices: DataFrame, selected: DataFrame) -> DataFrame:
    """``guid, id, request_id, text`` of the customer invoices' lines that lack a price or rate."""
    open_lines = document_lines(selected).where(F.col("amount").isNull() | F.col("rate").isNull())
    headers = invoices.where(F.col("owner_type") == CUSTOMER_OWNER).select("guid", "id")
    return headers.join(open_lines, F.col("guid") == F.col("invoice_guid")).select("guid", "id", "request_id", "text")


def sales_tax(invoices: DataFrame, selected: DataFrame, left_out: DataFrame) -> DataFrame:
    """``month_start, currency, rate, invoices, net, tax`` of the customer invoices.

    ``left_out`` names by ``guid`` the invoices that don't count, those without totals.  Tax
    is rounded half up once per row, after summing.
    """
    headers = invoices.where(F.col("owner_type") == CUSTOMER_OWNER).join(left_out.select("guid").distinct(), "guid", "left_anti")
    headers = headers.select("guid", utc_month(F.col("date_opened")).alias("month_start"), "currency")
    lines = document_lines(selected).join(headers, F.col("invoice_guid") == F.col("guid"))
    by = ["month_start", "currency", "rate"]
    per_invoice = lines.groupBy(*by, "guid").agg(F.sum("amount").alias("net"))
    sums = per_invoice.groupBy(*by).agg(F.count(F.lit(1)).alias("invoices"), F.sum("net").cast(MONEY).alias("net"))
    return sums.withColumn("tax", F.round(F.col("net") * F.col("rate") / 100, 2).cast(MONEY))


def article_companions(selected: DataFrame) -> DataFrame:
    """``article_id, invoices, companion_id, together``: what each article is sold with most often.

    An article counts once per invoice, and ties go to the smallest id.  Only articles that
    share an invoice with another one have a row.  The pairs of an invoice's articles are
    made by a join, which adaptive execution splits where one invoice has very many.
    """
    article = article_fields(F.col("line"))[0]
    sold = selected.where((F.col("status") == "ok") & ~F.col("dry_run") & F.col("invoice_guid").isNotNull() & (article != ""))
    sold = materialize(sold.select("invoice_guid", article.alias("article_id")).distinct())
    other = sold.select("invoice_guid", F.col("article_id").alias("companion_id"))
    pairs = sold.join(other, "invoice_guid").where(F.col("article_id") != F.col("companion_id"))
    shared = pairs.groupBy("article_id", "companion_id").agg(F.count(F.lit(1)).alias("together"))
    best = shared.groupBy("article_id").agg(F.min(F.struct((-F.col("together")).alias("less"), "companion_id")).alias("best"))
    counts = sold.groupBy("article_id").agg(F.count(F.lit(1)).alias("invoices"))
    return counts.join(best, "article_id").select("article_id", "invoices", "best.companion_id", (-F.col("best.less")).alias("together"))
