"""Ranking and ordered collection that stay distributed when one group is huge.

A plain ``row_number()`` over ``partitionBy(group)`` sorts a whole group in
one task, and ``sort_array(collect_list(...))`` merges a whole group in one
task.  A key that holds a third of the rows then becomes a single straggler.
Both helpers here split each group into ordered chunks, do the per-row work
inside the chunks and only combine one small summary per chunk.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.sources.store import materialize

# The pandas scan of count_smaller is shipped to executors by value, so they
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Width of the order-value ranges that rank_within works on.  A chunk holds at
# most this many rows, and a group of n rows has about n / width chunks.
DEFAULT_BUCKET_WIDTH = 1 << 16


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    size_out: str | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group by ``order_col``.

    ``order_col`` must be an integral column whose values are unique within a
    group (so positions are well defined).  Rows are cut into chunks of
    ``floor(order / bucket_width)``; chunk sizes are counted with a map-side
    combined aggregation, a running sum over that small table gives each
    chunk's offset, and ``row_number`` runs only inside a chunk.  With no
    group columns this numbers the whole table without a single-task window
    over it.  With ``size_out``, also add the number of rows of the group.
    """
    group_cols = list(group_cols)
    bucketed = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(bucket_width)))
    keys = [*group_cols, "_chunk"]
    sizes = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_chunk_rows"))
    before = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    renamed = {k: f"_o{i}" for i, k in enumerate(keys)}
    whole = Window.partitionBy(*group_cols)
    offsets = sizes.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        F.coalesce(F.sum("_chunk_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_chunk_rows").over(whole).alias("_group_rows"),
    )
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys).orderBy(order_col))
    )
    condition = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = local.join(offsets, on=condition)
    extra = [F.col("_group_rows").cast("bigint").alias(size_out)] if size_out else []
    return joined.select(
        *df.columns, (F.col("_offset") + F.col("_local")).cast("bigint").alias(out), *extra
    )


def allocate_ids(
    new_rows: DataFrame, existing: DataFrame, order_by: str, out: str, id_col: str = "id"
) -> DataFrame:
    """Add ``out``: fresh ids for ``new_rows`` above every id of ``existing``.

    The new id is the largest existing id (0 for an empty table) plus the
    row's rank by ``order_by`` (unique, integral), counting from 1, so ids
    are unique, deterministic and independent of partitioning.  The maximum
    is one global aggregate; the rank is ``rank_within`` over the whole
    table.  Two runs that read the same ``existing`` rows give the same ids, so only
    one of them may publish (see ``sources.shared``).
    """
    top = existing.agg(F.max(id_col)).first()[0]
    base = int(top) if top is not None else 0
    ranked = rank_within(new_rows, [], order_by, "_rank")
    return ranked.select(*new_rows.columns, (F.lit(base) + F.col("_rank")).alias(out))


def ordered_collect(
    df: DataFrame,
    key_col: str,
    order_col: str,
    value_cols: Sequence[str],
    out: str,
    extra_aggs: Sequence = (),
    least: int = 1,
) -> DataFrame:
    """One row per ``key_col`` with at least ``least`` rows, with ``out`` = array of ``struct(order, *values)``
    in ascending ``order_col`` order.

    The rows are range-partitioned on (key, order), so a large key spreads
    over several consecutive partitions.  Each partition sorts its own slice;
    the final step only concatenates the already sorted slices in partition
    order.  ``extra_aggs`` are additional aggregate columns; they must be
    decomposable into sums, mins or maxes over the slices and are given as
    (slice_expr, combine_fn, name) triples.  With ``least`` above 1, keys are counted
    first, and the rows of the rarer ones are neither sorted nor gathered.
    """
    fields = [order_col, *value_cols]
    if least > 1:
        counted = df.groupBy(F.col(key_col).alias("_often")).agg(F.count(F.lit(1)).alias("_rows"))
        df = df.join(counted.where(F.col("_rows") >= least), F.col(key_col).eqNullSafe(F.col("_often")), "left_semi")
    ranged = df.repartitionByRange(key_col, order_col).withColumn(
        "_slice", F.spark_partition_id()
    )
    slice_aggs = [F.sort_array(F.collect_list(F.struct(*fields))).alias("_items")]
    slice_aggs += [expr.alias(f"_x{i}") for i, (expr, _, _) in enumerate(extra_aggs)]
    slices = ranged.groupBy(key_col, "_slice").agg(*slice_aggs)
    final_aggs = [
        F.sort_array(F.collect_list(F.struct("_slice", "_items"))).alias("_slices")
    ]
    final_aggs += [
        combine(F.col(f"_x{i}")).alias(name) for i, (_, combine, name) in enumerate(extra_aggs)
    ]
    grouped = slices.groupBy(key_col).agg(*final_aggs)
    return grouped.select(
        key_col,
        F.flatten(F.transform("_slices", lambda s: s["_items"])).alias(out),
        *[name for _, _, name in extra_aggs],
    )


def count_smaller(
    points: DataFrame,
    queries: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    id_col: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``(id_col, out)`` per query row: the points of its group with a smaller value.

    ``out`` counts the rows of ``points`` whose group columns equal the
    query's and whose ``value_col`` (integral) is strictly smaller.  Points
    and queries are range-partitioned together on (group, value, kind) with
    queries sorting before points of equal value, so a group that holds a
    third of all rows is spread over many consecutive partitions.  One sorted
    pass per partition counts the points before each query inside that
    partition and reports how many points the partition's last group holds;
    the points of a group in earlier partitions are added from that report,
    which has one row per partition.  Group columns must be non-null.
    """
    groups = list(group_cols)
    keys = [*groups, value_col, "_kind"]
    rows = points.select(
        *groups, F.col(value_col).cast("bigint").alias(value_col),
        F.lit(1).cast("int").alias("_kind"), F.lit(None).cast("bigint").alias(id_col),
    ).unionByName(
        queries.select(
            *groups, F.col(value_col).cast("bigint").alias(value_col),
            F.lit(0).cast("int").alias("_kind"), F.col(id_col).cast("bigint").alias(id_col),
        )
    )
    ranged = rows.repartitionByRange(num_partitions, *keys) if num_partitions else rows.repartitionByRange(*keys)
    ordered = ranged.sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    types = dict(rows.dtypes)
    schema = ", ".join(
        [f"{g} {types[g]}" for g in groups]
        + ["_pid int", f"{id_col} bigint", "_before bigint", "_tail boolean"]
    )
    scanned = materialize(ordered.mapInPandas(_partition_scan(groups, id_col), schema))

    tails = scanned.where("_tail").select(*groups, "_pid", F.col("_before").alias("_n"))
    # One row per non-empty partition: its last group's running point count up
    # to and including it, handed to the next non-empty partition.
    by_pid = Window.orderBy("_pid")
    by_group = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    carried = tails.select(
        *[F.col(g).alias(f"_c{i}") for i, g in enumerate(groups)],
        F.lead("_pid").over(by_pid).alias("_next"),
        F.sum("_n").over(by_group).alias("_offset"),
    ).where(F.col("_next").isNotNull())
    found = scanned.where(~F.col("_tail"))
    condition = [F.col(g).eqNullSafe(F.col(f"_c{i}")) for i, g in enumerate(groups)]
    condition.append(F.col("_pid") == F.col("_next"))
    # ``carried`` has at most one row per partition of the range shuffle.
    joined = found.join(F.broadcast(carried), on=condition, how="left")
    return joined.select(
        id_col, (F.col("_before") + F.coalesce(F.col("_offset"), F.lit(0))).cast("bigint").alias(out)
    )


def _partition_scan(groups: list[str], id_col: str):
    """A ``mapInPandas`` step over one sorted partition of ``count_smaller``.

    Emits each query with the points of its group seen before it in the
    partition, and one ``_tail`` row with the point count of the last group.
    """

    def scan(batches):
        prev = None
        carry = 0
        last = None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            kind = pdf["_kind"].to_numpy(dtype=np.int64)
            new = np.zeros(n, dtype=bool)
            for g in groups:
                s = pdf[g]
                shifted = s.shift(1)
                differs = (s != shifted) & ~(s.isna() & shifted.isna())
                new |= differs.to_numpy(dtype=bool)
            first = tuple(pdf[g].iloc[0] for g in groups)
            continued = prev is not None and all(
                (pd.isna(a) and pd.isna(b)) or a == b for a, b in zip(prev, first)
            )
            new[0] = not continued
            excl = np.cumsum(kind) - kind
            start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            before = excl - excl[start]
            if continued:
                before[np.cumsum(new) == 0] += carry
            carry = int(before[-1] + kind[-1])
            prev = tuple(pdf[g].iloc[-1] for g in groups)
            last = pdf.iloc[[-1]]
            q = kind == 0
            found = pdf.loc[q, [*groups, "_pid", id_col]].assign(_before=before[q], _tail=False)
            if len(found):
                yield found
        if last is not None:
            yield last[[*groups, "_pid", id_col]].assign(_before=carry, _tail=True)

    return scan
