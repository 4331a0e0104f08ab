"""Near duplicates: a Jaccard join on word n-grams with Bayesian pruning.

Texts with the same n-grams are one set from the start.  MinHash bands bring
sets together that may be similar; each is linked to one set of its band, never
to all, and linked sets form clusters.  Inside a cluster, MinHash values are
compared a few at a time, and a pair is dropped as soon as the probability that
it reaches the threshold, given the matches so far, is below a tolerance.  The
pairs that remain are verified on their n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.functions.graph import connected_components
from ledgerlink.llm.sets import Pruner, linked_sets, sorted_elements
from ledgerlink.llm.text import digest, hashes, join_small, one_of_each, shingles, small_batches, utf8
from ledgerlink.sources.store import materialize

BANDS, BAND_ROWS = 36, 5
STEP = 20
TOLERANCE = 1e-9

_FACTORS = np.random.default_rng(5).integers(0, 2**32, (2, BANDS * BAND_ROWS, 1), dtype=np.uint64).astype(np.uint32)


def minhash(elements: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set's 64-bit elements."""
    x, least = (elements >> np.uint64(32)).astype(np.uint32), None
    for i in range(0, len(x), 2_048):
        part = ((x[None, i : i + 2_048] * (_FACTORS[0] | np.uint32(1))) ^ _FACTORS[1]).min(1)
        least = part if least is None else np.minimum(least, part)
    return least


def least_matches(threshold: float, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After ``n`` compared values, the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, the similarity after ``k``
    matches in ``n`` follows a beta distribution, and the probability that it is
    ``threshold`` or more is that of at most ``k`` successes in ``n + 1`` trials.
    """
    least = {}
    for n in range(STEP, BANDS * BAND_ROWS + 1, STEP):
        total, k = 0.0, -1
        while total < tolerance:
            k += 1
            total += comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k)
        least[n] = k
    return least


def bayesian_pruner(threshold: float) -> Pruner:
    """Keeps the pairs whose MinHash values may still belong to similar sets."""
    least = least_matches(threshold)

    def prune(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
        signatures = np.stack([minhash(s) for s in sets])
        a, b = np.nonzero(np.triu(pairs))
        matches = np.zeros(len(a), np.int32)
        for n, fewest in least.items():
            values = signatures[:, n - STEP : n]
            matches += (values[a] == values[b]).sum(1, dtype=np.int32)
            stay = matches >= fewest
            a, b, matches = a[stay], b[stay], matches[stay]
        kept = np.zeros_like(pairs)
        kept[a, b] = kept[b, a] = True
        return kept

    return prune


def _elements(text: bytes, words: int) -> np.ndarray:
    return np.unique(shingles(hashes(text.lower().split()), words))


def _sketches(words: int):
    def sketch(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        places = np.arange(BANDS, dtype=np.uint64)[:, None].tobytes()
        for column in texts:
            ids, bands = [], []
            for text in utf8(column):
                elements = _elements(text, words)
                ids.append(xxhash.xxh3_64_intdigest(elements.tobytes()) - 2**63)
                if len(elements):
                    values = minhash(elements).reshape(BANDS, BAND_ROWS)
                    bands.append([
                        xxhash.xxh3_64_intdigest(places[i * 8 : i * 8 + 8] + v.tobytes()) - 2**63 for i, v in enumerate(values)
                    ])
                else:
                    bands.append([])
            yield pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["set_id", "bands"])

    return F.arrow_udf(sketch, "set_id long, bands array<long>")


def _element_column(words: int):
    def elements(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            yield pa.array([sorted_elements(_elements(t, words)) for t in utf8(column)], pa.binary())

    return F.arrow_udf(elements, "binary")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, class_id, class_size, n_links)`` for every row.

    Two documents are linked when the sets of their n-grams of ``words`` words
    (A to Z in lower case) have a Jaccard similarity of ``threshold`` or more.
    ``n_links`` counts the other rows a row is linked to, copies included, and
    ``class_id`` is the smallest id that links lead to.  A text with fewer words
    is one n-gram; texts without words, null ones included, are linked to each
    other alone.  Rows that repeat an id count as rows; a null id is a class of
    its own unless a linked row has an id.
    """
    return _classes(docs, threshold, words, id_col, text_col).select(
        F.col("_id").alias(id_col), "class_id", "class_size", "n_links"
    )


def _classes(docs: DataFrame, threshold: float, words: int, id_col: str, text_col: str) -> DataFrame:
    """What ``near_duplicates`` finds, with the digest of each text and a key of its class."""
    text = F.col(text_col).cast("string")
    sketches = docs.select(F.col(id_col).alias("_id"), digest(text).alias("_digest"), _sketches(words)(text).alias("_s"))
    with small_batches(docs.sparkSession):
        sketches = materialize(sketches.select("_id", "_digest", "_s.set_id", "_s.bands"))

    bands = sketches.select("set_id", F.explode("bands").alias("_band"))
    shared = bands.groupBy("_band").agg(F.min("set_id").alias("_least"), F.max("set_id").alias("_most"))
    shared = shared.where("_least < _most").select("_band", "_least")
    clusters = connected_components(bands.join(shared, "_band").select("set_id", "_least"))

    sets = sketches.groupBy("set_id").agg(F.min("_id").alias("_rep"), F.min(F.struct("_id", "_digest")).alias("_at"), F.count(F.lit(1)).alias("copies"))
    members = materialize(
        clusters.toDF("set_id", "cluster").join(sets, "set_id").select("*", F.lit(0).cast("long").alias("place"))
    )
    # Different texts can share an id or have none, so a set's text is found by its digest too.
    named = docs.select(F.col(id_col).alias("_doc"), text.alias("_text"), digest(text).alias("_own"))
    whole = join_small(named, members, F.col("_doc").eqNullSafe(F.col("_at._id")) & (F.col("_own") == F.col("_at._digest")))
    whole = whole.select("set_id", "cluster", "copies", "place", _element_column(words)("_text").alias("elements"))
    with small_batches(docs.sparkSession):
        links = materialize(linked_sets(whole.dropDuplicates(["set_id"]), threshold, bayesian_pruner(threshold)))

    classes = connected_components(links.select("set_id", "joined")).toDF("set_id", "_class")
    counts = links.groupBy("set_id").agg(F.sum("links").alias("_links"))
    by_set = (
        sets.join(classes, "set_id", "left").join(counts, "set_id", "left")
        .withColumn("_class", F.coalesce("_class", "set_id"))
    )
    by_set = materialize(by_set)
    by_class = by_set.groupBy("_class").agg(F.min("_rep").alias("class_id"), F.sum("copies").alias("class_size"))
    about = materialize(by_set.join(by_class, "_class").select(
        "set_id", "_class", "class_id", "class_size", (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links")
    ))
    return sketches.select("_id", "_digest", "set_id").join(about, "set_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each class, one with the smallest id."""
    found = _classes(docs, threshold, words, id_col, text_col).where("class_size > 1")
    rows = found.select("_id", "_digest", F.col("_class").alias("_group"), F.col("_id").eqNullSafe(F.col("class_id")).alias("_first"))
    return one_of_each(docs, materialize(rows), id_col, digest(docs[text_col]))
