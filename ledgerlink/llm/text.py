"""Text helpers shared by the corpus operators.

A word is a run of characters other than space and the control characters
U+0009 to U+000D; only the letters A to Z change when text is lower-cased.
Inside tasks texts are handled as UTF-8 bytes, where ``bytes.split`` and
``bytes.lower`` follow exactly these two rules.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ledgerlink.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Most rows, and bytes of rows, that a join may copy to every executor; larger sides are shuffled.
BROADCAST_ROWS = 1_000_000
BROADCAST_BYTES = 64_000_000

_ODD = np.random.default_rng(11).integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Masks for the first 0 to 8 bytes of a little-endian number.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def ascii_lower(c: Column) -> Column:
    """``c`` with A to Z lower-cased and everything else as it was."""
    return F.translate(c, string.ascii_uppercase, string.ascii_lowercase)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow column as bytes; null texts are empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``text``, and where the word begins.

    Most words have 16 bytes at most and are hashed all at once, as two numbers of eight
    bytes.  So these hashes differ from those of ``hashes``.
    """
    padded = np.frombuffer(text + bytes(16), np.uint8)
    letters = padded[: len(text)]
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = (letters == 0x20) | (letters - np.uint8(0x09) < 5)
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, size = edges[::2], edges[1::2] - edges[::2]
    # The eight bytes from every place on, without a copy.
    eight = np.ndarray(len(text) + 9, "<u8", padded, strides=(1,))
    found = mix(mix((eight[starts] & _FIRST_BYTES[np.minimum(size, 8)]) + size.astype(np.uint64) * _ODD[0]))
    longer = np.flatnonzero(size > 8)
    rest = eight[starts[longer] + 8] & _FIRST_BYTES[np.minimum(size[longer] - 8, 8)]
    found[longer] = mix(mix(found[longer] ^ rest))
    longest = np.flatnonzero(size > 16)
    found[longest] = hashes([text[i : i + n] for i, n in zip(starts[longest].tolist(), size[longest].tolist())])
    return found, starts


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    return mix(sum(words[i : i + n] * _ODD[i % 64] for i in range(size)))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1_000) -> Iterator[None]:
    """Jobs that start inside pass at most ``rows`` rows at a time to Python.

    Whole texts fill much memory on both sides, in the executor's process and the Python
    worker's, and the session's setting is meant for rows of a few numbers.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows if int(before) <= 0 else min(rows, int(before)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _width(c: Column, kind: DataType) -> Column:
    """About how many bytes a value takes in a row in memory."""
    if isinstance(kind, StructType):
        return sum((_width(c[f.name], f.dataType) for f in kind), F.lit(16))
    if isinstance(kind, ArrayType):
        each = 16 + 8 * len(kind.elementType) if isinstance(kind.elementType, StructType) else 0
        return 24 + F.coalesce(F.size(c), F.lit(0)) * (8 + each)
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(c), F.lit(0))
    return F.lit(8)


def is_small(table: DataFrame) -> bool:
    """Whether a materialised table may be copied to every executor, by its rows and their bytes."""
    width = sum((_width(F.col(f.name), f.dataType) for f in table.schema), F.lit(16))
    rows, size = table.agg(F.count(F.lit(1)), F.sum(width.cast("long"))).first()
    return rows <= BROADCAST_ROWS and (size or 0) <= BROADCAST_BYTES


def join_small(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with ``right``, a materialised table, copied to every executor only if it is small.

    Then the rows of ``left`` stay where they are; otherwise both sides shuffle.
    """
    small = is_small(right)
    return left.join(F.broadcast(right) if small else right, on, how)


def digest(text: Column) -> Column:
    """The same for two texts only if they are equal in lower case; a null text is empty."""
    return F.sha2(ascii_lower(F.coalesce(text.cast("string"), F.lit(""))), 256)


def one_of_each(docs: DataFrame, rows: DataFrame, id_col: str, own_digest: Column) -> DataFrame:
    """``docs``, whose texts have the digests ``own_digest``, with one row of each group.

    ``rows``, a materialised table, has every row's ``_id``, the ``_digest`` of its text, its
    ``_group``, and whether a row with this id may stay (``_first``).  Ids can repeat or be
    null: the least digest decides between different texts, and of equal rows any one stays.
    """
    first = rows.where("_first")
    ties = materialize(
        first.groupBy("_group").agg(F.min("_digest").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    )
    tied = join_small(first, ties, "_group").select("_id", "_digest", (F.col("_digest") == F.col("_kept")).alias("_again"))
    marks = rows.where("not _first").select("_id", "_digest", F.lit(False).alias("_again")).unionByName(tied)
    marks = materialize(marks.distinct().toDF("_mark_id", "_mark_digest", "_mark_again"))
    same = docs[id_col].eqNullSafe(marks["_mark_id"]) & (own_digest == marks["_mark_digest"])
    left = join_small(docs, marks, same, "left_anti")
    if ties.isEmpty():
        return left
    again = join_small(docs, marks.where("_mark_again"), same).dropDuplicates(["_mark_id", "_mark_digest"])
    return left.unionByName(again.drop(*marks.columns))
