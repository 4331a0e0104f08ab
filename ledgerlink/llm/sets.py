"""Exact Jaccard similarity inside clusters of candidate sets.

Every set comes with the cluster that all its possible partners share.  A large
cluster is cut into chunks, and each pair of chunks is compared in a place of its
own, so no cluster is ever gathered whole.  What leaves a place is a few rows per
set: how many sets it is linked to, the first of them, and enough links to hold
linked sets together, never the pairs themselves.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import join_small
from ledgerlink.sources.store import materialize

CHUNK_SETS = 400
BUNDLE_SETS = 1_000
COLUMNS_AT_ONCE = 4_096
PAIRS_AT_ONCE = 8_192

# Decides which pairs of sets are worth an exact comparison.
Pruner = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def shared_elements(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many elements the sets ``a[i]`` and ``b[i]`` share, for each ``i``."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count[column] > 1
    owner, column = owner[common], (np.cumsum(count > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared, columns = np.zeros(len(a), np.int64), int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, COLUMNS_AT_ONCE):
        start, end = np.searchsorted(column, [first, first + COLUMNS_AT_ONCE])
        width = min(COLUMNS_AT_ONCE, (columns - first) // 64 * 64 + 64)
        present = np.zeros((len(sets), width), bool)
        present[owner[start:end], column[start:end] - first] = True
        bits = np.packbits(present, axis=1).view(np.uint64)
        for i in range(0, len(a), PAIRS_AT_ONCE):
            part = slice(i, i + PAIRS_AT_ONCE)
            shared[part] += np.bitwise_count(bits[a[part]] & bits[b[part]]).sum(1, dtype=np.int64)
    return shared


def similar(sets: list[np.ndarray], candidates: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the ``candidates``, a symmetric square of booleans, have the similarity ``threshold``.

    Only the candidates are compared, and only the sets that belong to one are read.
    """
    links = np.zeros_like(candidates)
    a, b = np.nonzero(np.triu(candidates))
    if len(a):
        used, places = np.unique(np.stack([a, b]), return_inverse=True)
        shared = shared_elements([sets[i] for i in used], *places.reshape(2, -1))
        size = np.array([len(s) for s in sets])
        near = shared >= threshold * (size[a] + size[b] - shared) - 1e-9
        links[a[near], b[near]] = links[b[near], a[near]] = True
    return links


def lowest_linked(links: np.ndarray) -> np.ndarray:
    """For each row of a symmetric square of links, the first row of its component."""
    label = np.arange(len(links))
    while True:
        reach = np.where(links, label[None, :], len(links)).min(1, initial=len(links))
        new = np.minimum(label, reach)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def deal_pairs(rows: DataFrame, key: str, bundle_rows: int) -> DataFrame:
    """Deal ``rows`` so that each two with the same ``key`` meet in one ``_bundle``.

    The rows of a frequent key are cut into chunks, and each pair of chunks ``_a, _b``
    meets apart; ``_chunk`` is a row's own.  Small keys share a bundle of about
    ``bundle_rows`` rows.
    """
    # Only frequent keys are looked up, so the rows themselves move once; null stands for the others.
    sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    sizes = materialize(sizes.groupBy(F.when(F.col("_n") > CHUNK_SETS, F.col(key)).alias(key)).agg(F.sum("_n").alias("_sets")))
    bundles = 1 + (sizes.agg(F.sum("_sets")).first()[0] or 0) // bundle_rows
    own, other, chunks = F.col("_chunk"), F.col("_other"), F.coalesce(F.ceil(F.col("_sets") / CHUNK_SETS), F.lit(1))
    return (
        join_small(rows, materialize(sizes.where(F.col(key).isNotNull())), key, "left")
        .withColumn("_chunk", F.pmod(F.xxhash64("set_id"), chunks))
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
        .withColumns({"_a": F.least(own, other), "_b": F.greatest(own, other), "_cluster": F.col(key)})
        .withColumn("_bundle", F.pmod(F.xxhash64("_cluster", "_a", "_b"), F.lit(bundles)))
        .drop("_sets", "_other")
    )


def _compare(threshold: float, prune: Pruner | None):
    schema = pa.schema([("set_id", pa.int64()), ("joined", pa.int64()), ("links", pa.int64()), ("first", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        keys = [table.column(c).to_numpy() for c in ("_cluster", "_a", "_b")]
        order = np.lexsort([table.column("set_id").to_numpy(), *keys[::-1]])
        keys = [k[order] for k in keys]
        edge = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        ids, chunk, copies, place = (table.column(c).to_numpy()[order] for c in ("set_id", "_chunk", "copies", "place"))
        elements, out = table.column("elements"), [[], [], [], []]
        for a, b in zip([0, *edge], [*edge, len(order)]):
            if b - a < 2:
                continue
            sets = [np.frombuffer(elements[int(i)].as_py(), np.uint64) for i in order[a:b]]
            own = chunk[a:b]
            pairs = ~np.eye(b - a, dtype=bool)
            if keys[1][a] != keys[2][a]:
                pairs &= own[:, None] != own[None, :]
            if prune:
                pairs &= prune(sets, pairs)
            links = similar(sets, pairs, threshold)
            hit = np.flatnonzero(links.any(1))
            links = links[np.ix_(hit, hit)]
            mine = slice(a, b)
            far = np.iinfo(np.int64).max
            out[0].append(ids[mine][hit])
            out[1].append(ids[mine][hit][lowest_linked(links)])
            out[2].append(links @ copies[mine][hit])
            out[3].append(np.where(links, place[mine][hit][None, :], far).min(1, initial=far))
        return pa.table([np.concatenate([np.zeros(0, np.int64), *c]) for c in out], schema=schema)

    return compare


def linked_sets(sets: DataFrame, threshold: float, prune: Pruner | None = None) -> DataFrame:
    """``(set_id, joined, links, first)`` for sets with a partner of at least ``threshold``.

    ``sets`` has ``set_id, cluster, copies, place`` (longs) and ``elements``, the
    distinct 64-bit elements.  A set may come in several rows: add up ``links``,
    the copies of its partners, take the least ``first``, their places, and follow
    all rows' ``joined``, which connects exactly the sets that links connect.
    """
    dealt = deal_pairs(sets, "cluster", BUNDLE_SETS)
    return dealt.groupBy("_bundle").applyInArrow(
        _compare(threshold, prune), "set_id long, joined long, links long, first long"
    )


def sorted_elements(values: np.ndarray) -> bytes:
    """Distinct 64-bit values in the form that ``linked_sets`` reads."""
    return np.unique(values).tobytes()
