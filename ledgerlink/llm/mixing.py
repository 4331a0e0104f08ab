"""Mixing sources to target weights, to the word.

Every document gets a hash-random key.  A source's key range is cut into
buckets of about a thousand documents, so a source of any size is summed and
sorted in parallel; running totals over the buckets, then inside each bucket,
place every document in its source's random order.  A source's budget is met by
whole passes over it and a last pass that stops exactly where the budget ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.text import WORD, join_small
from ledgerlink.sources.store import materialize

BUCKET_ROWS = 1_000


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to ``(_source, source_size)`` rows: shares of the total by weight.

    Sources take the weights in turn, in code point order, null last.  A target
    stops at ``most`` times its source's size; what is over is shared among the
    rest by weight until no target is above.  Sorted by the level at which each
    source is full, the first source that stays below its limit tells the level
    of all that aren't full.
    """
    turn = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(most))
    by_level = Window.orderBy("_full_at", F.col("_source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(
        F.sum("_limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weight_left = F.sum("_weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything)
    return (
        sizes.withColumn("_weight", weight)
        .withColumns({"_limit": limit, "_full_at": limit / F.col("_weight")})
        .withColumn("_level", (total - full_before) / weight_left)
        .withColumn("_level", F.when(F.col("_level") <= F.col("_full_at"), F.col("_level")))
        .withColumn("_level", F.min_by("_level", F.when(F.col("_level").isNotNull(), F.col("_full_at"))).over(everything))
        .withColumn("target", F.coalesce(F.least("_limit", F.col("_weight") * F.col("_level")), F.col("_limit")))
        .select("_source", "source_size", "target", "_rows")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    most: float = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    seed: int = 17,
) -> DataFrame:
    """``(id, size, source_size, target, taken)``: how many words the mix takes of each document.

    ``size`` is a text's number of words (null text: 0).  ``taken`` counts
    repeats: whole passes times the size, and what the last pass takes, which
    ends inside one document of each source.  A null source is a source of its
    own; rows that repeat an id are placed one by one; the choice depends on
    the ids and ``seed`` alone, so reruns agree.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    key = F.xxhash64(F.col(id_col), F.lit(seed))
    sized = materialize(
        docs.select(F.col(id_col).alias("_id"), F.col(source_col).alias("_source"), size.alias("size"), key.alias("_key"))
    )
    sizes = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(sizes, weights, most).withColumnRenamed("_source", "_of")
    targets = materialize(targets)

    share = F.shiftrightunsigned("_key", 11) / F.lit(float(2**53))
    placed = join_small(sized, targets, sized["_source"].eqNullSafe(targets["_of"])).withColumn(
        "_bucket", F.floor(share * F.ceil(F.col("_rows") / BUCKET_ROWS))
    )
    totals = placed.groupBy("_of", "_bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy("_of").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col("_of").alias("_o"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    order = F.shiftrightunsigned("_key", 11), F.col("_key"), F.col("_id"), F.col("size")
    inside = Window.partitionBy("_of", "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    return (
        placed.withColumn("_until", F.sum("size").over(inside))
        .join(starts, F.col("_of").eqNullSafe(F.col("_o")) & (F.col("_bucket") == F.col("_b")))
        .withColumns({"_before": F.col("_start") + F.col("_until") - F.col("size"), "_passes": passes})
        .withColumn("_rest", budget - F.col("_passes") * F.col("source_size") - F.col("_before"))
        .select(
            F.col("_id").alias(id_col), "size", "source_size", "target",
            (F.col("_passes") * F.col("size") + F.greatest(F.lit(0), F.least("_rest", "size"))).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, to the nearest whole document.

    Documents without words cost nothing and stay once.
    """
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(1).cast("int")
    plan = mix_sources(docs, id_col=id_col, **options).groupBy(F.col(id_col).alias("_mix_id")).agg(
        F.max(copies).alias("_mix_copies")
    )
    plan = materialize(plan.where("_mix_copies > 0"))
    taken = join_small(docs, plan, docs[id_col].eqNullSafe(plan["_mix_id"]))
    return taken.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), "_mix_copies"))).select(
        *(docs[c] for c in docs.columns)
    )
