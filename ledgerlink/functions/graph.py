"""Connected components of an edge table, in a logarithmic number of rounds.

The method is the alternation of "large star" and "small star": a large-star
step links every larger neighbour of a node to the node's smallest neighbour,
a small-star step does so for its smaller neighbours.  Neither changes which
nodes are connected, and both shorten paths, so that every component ends as
a star around its smallest node.  No step pairs the neighbours of a node with
each other, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.sources.store import materialize


def _star(edges: DataFrame, smaller: bool) -> DataFrame:
    """One step on ``(u, v)`` with ``u > v``: the edges after linking to smallest neighbours."""
    if smaller:
        around = edges
    else:
        around = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select(
        F.col("u").alias("_u"), F.least("u", "m").alias("m")
    )
    joined = around.join(lowest, F.col("u") == F.col("_u"))
    if smaller:
        linked = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            lowest.select(F.col("_u").alias("u"), F.col("m").alias("v"))
        )
    else:
        linked = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame, on_round=None) -> DataFrame:
    """``(node, component)`` for every node that ``edges`` links to another one.

    ``edges`` has two columns of one orderable type; rows with a null end and
    links of a node to itself are ignored.  ``component`` is the smallest node
    of the component.  ``on_round`` is called with each round's number.
    """
    a, b = (F.col(c) for c in edges.toDF("a", "b").columns)
    current = materialize(
        edges.toDF("a", "b")
        .where(a != b)
        .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .distinct()
    )
    # Equal edge sets have equal sums; an unequal pair agrees with probability 2**-64.
    print_of = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before, rounds = print_of(current), 0
    while True:
        rounds += 1
        if on_round:
            on_round(rounds)
        current = materialize(_star(_star(current, smaller=False), smaller=True))
        after = print_of(current)
        if after == before:
            break
        before = after
    roots = current.select(F.col("v").alias("u"), "v").distinct()
    return current.union(roots).toDF("node", "component")
