"""Invoices: owner names, posting state, posting requests and overviews.

An invoice's business key is (``id``, ``owner_type``); its owner is a ledger
customer or vendor (jobs, employees and lost owners are in neither table).
The three posting fields ``post_txn``, ``post_lot`` and ``post_acc`` say
whether it is posted: all set is posted, none set is open, anything else is
partial.  Per-owner figures are aggregated before any join, so the owner that
holds a large share of all invoices is combined on the map side.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.text import utc_month

POSTING_FIELDS = ("post_txn", "post_lot", "post_acc")
STATES = ("open", "posted", "partial")
AGE_BUCKETS = ((30, "0-30"), (90, "31-90"), (365, "91-365"))
OLDEST_BUCKET = "over_365"
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
KEY = ("id", "owner_type")


def party_directory(customers: DataFrame, vendors: DataFrame) -> DataFrame:
    """Distinct ``(guid, name)`` pairs of customers and vendors together."""
    return customers.select("guid", "name").unionByName(vendors.select("guid", "name")).distinct()


def posting_state_expr() -> Column:
    """'posted' if all three posting fields are set, 'open' if none, else 'partial'."""
    set_flags = [F.col(c).isNotNull() for c in POSTING_FIELDS]
    all_set = set_flags[0] & set_flags[1] & set_flags[2]
    none_set = ~(set_flags[0] | set_flags[1] | set_flags[2])
    return F.when(all_set, "posted").when(none_set, "open").otherwise("partial")


def posting_state(invoices: DataFrame) -> DataFrame:
    """``guid, id, owner_type, state`` per invoice."""
    return invoices.select("guid", "id", "owner_type", posting_state_expr().alias("state"))


def charge_value() -> Column:
    """The charged amount as a number; a zero denominator counts 0."""
    num, denom = F.col("charge_amt_num"), F.col("charge_amt_denom")
    return F.when(denom == 0, F.lit(0.0)).otherwise(num.cast("double") / denom.cast("double"))


def posting_summary(invoices: DataFrame) -> DataFrame:
    """Invoices and charged total per (owner_type, state)."""
    return invoices.groupBy("owner_type", posting_state_expr().alias("state")).agg(
        F.count(F.lit(1)).alias("invoices"), F.sum(charge_value()).alias("charge_total")
    )


def owner_names(directory: DataFrame) -> DataFrame:
    """Smallest directory name per guid: ``(_guid, name)``."""
    return directory.groupBy(F.col("guid").alias("_guid")).agg(F.min("name").alias("name"))


def invoices_per_owner(invoices: DataFrame, directory: DataFrame) -> DataFrame:
    """Invoice counts per owner by state, with the owner's name and date range."""
    state = posting_state_expr()
    counts = invoices.groupBy("owner_guid").agg(
        F.count(F.lit(1)).alias("invoices"),
        *[F.count(F.when(state == s, 1)).alias(f"{s}_invoices") for s in STATES],
        F.min("date_opened").alias("first_opened"),
        F.max("date_opened").alias("last_opened"),
    )
    named = counts.join(owner_names(directory), F.col("owner_guid") == F.col("_guid"), "left")
    return named.select(
        "owner_guid", "name", "invoices", "open_invoices", "posted_invoices", "partial_invoices",
        "first_opened", "last_opened",
    )


def top_owners(per_owner: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` owners with most invoices, ties by guid: ``place, owner_guid, name, invoices``."""
    order = [F.col("invoices").desc(), F.col("owner_guid").asc()]
    top = per_owner.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("place"), "owner_guid", "name", "invoices"
    )


def unresolved_owners(invoices: DataFrame, directory: DataFrame) -> DataFrame:
    """Owners in neither customers nor vendors, with their invoice counts."""
    counts = invoices.groupBy("owner_type", "owner_guid").agg(F.count(F.lit(1)).alias("invoices"))
    known = directory.select(F.col("guid").alias("_guid"))
    return counts.join(known, F.col("owner_guid") == F.col("_guid"), "left_anti")


def open_invoice_aging(invoices: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices per (owner_type, age bucket) with the oldest opening date.

    Age is whole days from ``date_opened`` to ``as_of``, rounded down;
    negative ages fall in the first bucket.
    """
    micros = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("date_opened"))
    age = F.floor(micros / F.lit(86_400_000_000))
    bucket = F.when(age <= AGE_BUCKETS[0][0], AGE_BUCKETS[0][1])
    for limit, name in AGE_BUCKETS[1:]:
        bucket = bucket.when(age <= limit, name)
    bucket = bucket.otherwise(OLDEST_BUCKET)
    open_ = invoices.where(posting_state_expr() == "open")
    return open_.groupBy("owner_type", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("invoices"), F.min("date_opened").alias("oldest_opened")
    )


def monthly_distinct_owners(invoices: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Invoices per month of ``date_opened`` and an estimate of distinct owners."""
    month = utc_month(F.col("date_opened")).alias("month_start")
    return invoices.groupBy(month).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.approx_count_distinct("owner_guid", rsd).cast("double").alias("owners"),
    )


def owner_invoice_quantiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per owner type: owners and approximate p50, p90, p99 of invoices per owner.

    The quantiles come from mergeable sketches with relative rank error
    1 / ``accuracy``, and each is an actual count.
    """
    per_owner = invoices.groupBy("owner_type", "owner_guid").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_owner.groupBy("owner_type").agg(F.count(F.lit(1)).alias("owners"), q.alias("_q")).select(
        "owner_type",
        "owners",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def posting_keys(postings: DataFrame) -> DataFrame:
    """Per posting key: whether it conflicts and, if not, its values.

    A key conflicts when it is given with more than one distinct
    (post_txn, post_lot, post_acc).  Comparing the minimum and maximum value
    triple finds that with a map-side combined aggregation.
    """
    values = F.struct(*POSTING_FIELDS)
    agg = postings.groupBy(*KEY).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return agg.select(
        *KEY,
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
        *[F.col("_lo")[c].alias(f"_new_{c}") for c in POSTING_FIELDS],
    )


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Postings with exact repeats removed."""
    return postings.dropDuplicates()


def post_invoices(invoices: DataFrame, postings: DataFrame | None, keys: DataFrame | None = None) -> DataFrame:
    """The whole new invoices table with accepted postings applied.

    Keys are compared exactly.  An accepted key overwrites the three posting
    fields of its invoices; every other column and invoice stays.  ``keys``
    may pass in ``posting_keys`` of the distinct postings when already
    computed.
    """
    if keys is None:
        keys = posting_keys(distinct_postings(postings))
    accepted = keys.where(~F.col("conflicting"))
    accepted = accepted.select(
        *[F.col(k).alias(f"_k_{k}") for k in KEY], *[f"_new_{c}" for c in POSTING_FIELDS]
    )
    cond = (F.col("id") == F.col("_k_id")) & (F.col("owner_type") == F.col("_k_owner_type"))
    joined = invoices.join(accepted, cond, "left")
    matched = F.col("_k_id").isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in POSTING_FIELDS else F.col(c)
            for c in invoices.columns
        ]
    )


def with_keys_of(rows: DataFrame, keyed: DataFrame) -> DataFrame:
    """The rows whose posting key occurs in ``keyed``."""
    keys = keyed.select(*[F.col(k).alias(f"_w_{k}") for k in KEY])
    return rows.join(keys, [F.col(k) == F.col(f"_w_{k}") for k in KEY], "left_semi")


def posting_changes(invoices: DataFrame, before: DataFrame, after: DataFrame, batch: int) -> DataFrame:
    """The invoices whose posting fields differ once ``after`` holds instead of ``before``.

    Both are ``posting_keys``.  Per invoice: ``guid, batch``, the new posting fields, and
    the values they replace as ``replaced_...``.
    """
    old = post_invoices(invoices, None, before).select(
        F.col("guid").alias("_guid"), *[F.col(c).alias(f"replaced_{c}") for c in POSTING_FIELDS]
    )
    both = post_invoices(invoices, None, after).join(old, F.col("guid") == F.col("_guid"))
    same = [F.col(c).eqNullSafe(F.col(f"replaced_{c}")) for c in POSTING_FIELDS]
    return both.where(~(same[0] & same[1] & same[2])).select(
        "guid", F.lit(batch).cast("bigint").alias("batch"), *POSTING_FIELDS, *[f"replaced_{c}" for c in POSTING_FIELDS]
    )


def newest_changes(changes: DataFrame) -> DataFrame:
    """Each invoice's ``posting_changes`` row of its last batch."""
    columns = [c for c in changes.columns if c != "guid"]
    last = changes.groupBy("guid").agg(F.max(F.struct("batch", *[c for c in columns if c != "batch"])).alias("_last"))
    return last.select("guid", *[F.col(f"_last.{c}").alias(c) for c in columns])


def apply_changes(invoices: DataFrame, changes: DataFrame) -> DataFrame:
    """``invoices`` with the posting fields of ``changes``, which has one row per invoice."""
    new = changes.select(F.col("guid").alias("_guid"), *[F.col(c).alias(f"_new_{c}") for c in POSTING_FIELDS])
    changed = F.col("_guid").isNotNull()
    return invoices.join(new, F.col("guid") == F.col("_guid"), "left").select(
        *[F.when(changed, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in POSTING_FIELDS else c for c in invoices.columns]
    )


def final_rejections(rejected: DataFrame) -> DataFrame:
    """Each rejected posting once; a key without an invoice may turn out to conflict as well."""
    return rejected.groupBy(*[c for c in rejected.columns if c != "reason"]).agg(F.min("reason").alias("reason"))


def rejected_postings(invoices: DataFrame, postings: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Distinct postings that are not applied, with ``reason``.

    'conflicting_key' if the key has several value triples, else
    'no_invoice' if no invoice has exactly that key.
    """
    distinct = distinct_postings(postings)
    if keys is None:
        keys = posting_keys(distinct)
    keys = keys.select(*[F.col(k).alias(f"_c_{k}") for k in KEY], "conflicting")
    known = with_keys_of(invoices, keys.toDF(*KEY, "conflicting")).select(*[F.col(k).alias(f"_i_{k}") for k in KEY]).distinct()
    with_flag = distinct.join(
        keys, (F.col("id") == F.col("_c_id")) & (F.col("owner_type") == F.col("_c_owner_type")), "left"
    ).join(
        known.withColumn("_found", F.lit(True)),
        (F.col("id") == F.col("_i_id")) & (F.col("owner_type") == F.col("_i_owner_type")),
        "left",
    )
    reason = F.when(F.col("conflicting"), "conflicting_key").when(F.col("_found").isNull(), "no_invoice")
    return with_flag.select(
        "posting_id", "id", "owner_type", *POSTING_FIELDS, reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def posting_conflicts(postings: DataFrame) -> DataFrame:
    """Every value triple requested for a conflicting posting key.

    One row per key and distinct (post_txn, post_lot, post_acc) among the
    distinct postings, for keys given with two or more triples: the number
    of requests behind the triple, its first posting id, first and last
    request time, and ``value_triples``, the key's number of triples.  Both
    levels are map-side combined aggregations joined by key, so a key
    requested very often is not gathered in one task.
    """
    per_triple = distinct_postings(postings).groupBy(*KEY, *POSTING_FIELDS).agg(
        F.count(F.lit(1)).alias("requests"),
        F.min("posting_id").alias("first_posting_id"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
    )
    triples = (
        per_triple.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("value_triples"))
        .where(F.col("value_triples") > 1)
        .select(*[F.col(k).alias(f"_t_{k}") for k in KEY], "value_triples")
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in KEY]
    return per_triple.join(triples, cond).select(
        *KEY, *POSTING_FIELDS,
        F.col("requests").cast("bigint").alias("requests"),
        "first_posting_id", "first_requested_at", "last_requested_at",
        F.col("value_triples").cast("bigint").alias("value_triples"),
    )


def invoice_overview(invoices: DataFrame, directory: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every invoice with its owner's name and the names of its posting accounts.

    Left joins throughout: an unresolved link gives NULL, and an owner guid
    listed under two names gives two rows.  The chart of accounts is a
    fixed-size table, so the planner broadcasts it; the directory is joined
    by a shuffle or a broadcast as its measured size decides.
    """
    out = invoices.join(
        directory.select(F.col("guid").alias("_owner"), F.col("name")),
        F.col("owner_guid") == F.col("_owner"),
        "left",
    )
    for field, alias in zip(POSTING_FIELDS, ("txn", "lot", "acc")):
        acc = accounts.select(F.col("guid").alias(f"_{alias}_guid"), F.col("name").alias(alias))
        out = out.join(acc, F.col(field) == F.col(f"_{alias}_guid"), "left")
    return out.select("guid", "id", "name", "owner_type", "billto_type", "billto_guid", "txn", "lot", "acc")
