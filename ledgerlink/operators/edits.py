"""The CRM change feed: edits of accounts, delivered late and sometimes twice.

``edit_id`` is the CRM's commit sequence, so for every account the edit
with the greatest ``edit_id`` decides its current state, whatever the order
in which edits arrive.  Exact redeliveries share an ``edit_id``.  The merge
into the account table is a pair of max/min aggregations per account, which
are idempotent and order-free: replaying a batch or receiving an edit twice
changes nothing, which is what makes the streaming version safe to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.ranking import count_smaller, rank_within
from ledgerlink.sources.tables import ACCOUNT_FIELDS

SNAPSHOT_COLUMNS = [
    "id", "name", "deleted", "type", "description",
    *[f for f in ACCOUNT_FIELDS if "_address_" in f],
    "created_at", "modified_at",
]


def distinct_edits(edits: DataFrame) -> DataFrame:
    """One row per ``edit_id`` (redeliveries are identical rows)."""
    return edits.dropDuplicates(["edit_id"])


def edit_activity(edits: DataFrame) -> DataFrame:
    """Per account: number of edits, first and last commit time, last action."""
    return distinct_edits(edits).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("edits"),
        F.min("modified_at").alias("first_modified"),
        F.max("modified_at").alias("last_modified"),
        F.max_by("action", "edit_id").alias("last_action"),
    )


def latest_edits(edits: DataFrame) -> DataFrame:
    """Per account: the edit with the greatest ``edit_id`` and the first edit's time.

    Columns ``account_id, last`` (a struct of the edit) and ``first``
    (struct of the smallest ``edit_id`` and its ``modified_at``).  Edits may repeat.
    """
    fields = ["edit_id", "action", "modified_at", *ACCOUNT_FIELDS]
    return edits.groupBy("account_id").agg(
        F.max(F.struct(*fields)).alias("last"),
        F.min(F.struct("edit_id", "modified_at")).alias("first"),
    )


def merge_latest(latest: DataFrame) -> DataFrame:
    """``latest_edits`` of several batches as one: greatest last edit, smallest first edit."""
    return latest.groupBy("account_id").agg(F.max("last").alias("last"), F.min("first").alias("first"))


def edited_rows(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Account rows of the edited accounts, as their latest edit leaves them.

    Deleted accounts give no row; the others take the edit's fields and
    commit time and keep the snapshot's ``deleted`` flag and ``created_at``
    (false and the first edit's time for accounts the snapshot lacks).
    """
    prev = snapshot.select(
        F.col("id").alias("_sid"), F.col("deleted").alias("_deleted"), F.col("created_at").alias("_created")
    )
    edited = latest.where(F.col("last.action") != "delete").join(
        prev, F.col("account_id") == F.col("_sid"), "left"
    )
    types = dict(snapshot.dtypes)
    values = {
        "id": F.col("account_id"),
        "deleted": F.coalesce(F.col("_deleted"), F.lit(False)),
        "created_at": F.when(F.col("_sid").isNotNull(), F.col("_created")).otherwise(F.col("first.modified_at")),
        "modified_at": F.col("last.modified_at"),
    }
    return edited.select(
        *[values.get(c, F.col(f"last.{c}")).cast(types[c]).alias(c) for c in SNAPSHOT_COLUMNS]
    )


def current_accounts(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """The account table after applying each account's latest edit.

    Accounts without edits are copied unchanged.
    """
    untouched = snapshot.join(latest, snapshot["id"] == latest["account_id"], "left_anti")
    return untouched.select(*SNAPSHOT_COLUMNS).unionByName(edited_rows(snapshot, latest))


def late_edits(edits: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Edits that arrived after a newer edit of the same account.

    ``delay_seconds`` is the whole seconds from commit to arrival;
    ``newer_arrived`` counts the newer edits that arrived earlier.

    Counting "newer and arrived earlier" is a two-dimensional dominance
    count, and an account may hold a large share of all edits, so no step
    may hold one account's edits in one task.  Each account's edits are
    numbered 0..n-1 by ``edit_id`` with ``rank_within``.  The positions above
    p split into dyadic blocks: for every level L where bit L of p is 0, the
    block of positions q with ``q >> L == (p >> L) + 1``.  Each edit is a
    point in the one block per level that contains it, and a query against
    its up to log2(n) blocks above it; ``count_smaller`` then counts, per
    block, the points that arrived strictly earlier, spreading large blocks
    over many partitions.  The sum over an edit's blocks is its count.
    """
    distinct = (
        distinct_edits(edits)
        .where(F.col("account_id").isNotNull())
        .select("edit_id", "account_id", "modified_at", "received_at")
    )
    ranked = rank_within(distinct, ["account_id"], "edit_id", "_pos", size_out="_n")
    pos = F.col("_pos") - F.lit(1)
    # Levels 0 .. bit length of (n - 1); one extra level guards log2 rounding.
    top = F.floor(F.log2(F.greatest(F.col("_n") - 1, F.lit(1)))).cast("int") + 1
    levels = ranked.where(F.col("_n") > 1).select(
        "edit_id", "account_id", pos.alias("_p"), "_n",
        F.unix_micros("received_at").alias("_recv"),
        F.explode(F.sequence(F.lit(0), top)).alias("_level"),
    )
    block = F.expr("shiftright(_p, _level)")
    points = levels.where((block % 2) == 1).select(
        "account_id", "_level", block.alias("_block"), "_recv"
    )
    queries = levels.where(
        ((block % 2) == 0) & (F.expr("shiftleft(shiftright(_p, _level) + 1, _level)") < F.col("_n"))
    ).select("account_id", "_level", (block + 1).alias("_block"), "_recv", "edit_id")
    per_block = count_smaller(
        points, queries, ["account_id", "_level", "_block"], "_recv", "edit_id", "_newer", num_partitions
    )
    counted = per_block.groupBy("edit_id").agg(F.sum("_newer").alias("newer_arrived")).where(
        F.col("newer_arrived") > 0
    )
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("modified_at")) / F.lit(1_000_000))
    return distinct.join(counted, "edit_id").select(
        "edit_id", "account_id", "received_at", delay.cast("bigint").alias("delay_seconds"),
        F.col("newer_arrived").cast("bigint").alias("newer_arrived"),
    )
