"""Exact duplicates by progressive refinement.

Texts that are alone with their length are unique, and so are those alone with
their length and the hash of their first characters.  Only the others have
their whole text hashed.  No step moves a text between executors: counts and
hashes are computed where the texts are read.  What tells a task which texts to
hash is a bitmap of fixed size, so some unique texts are hashed needlessly where
it fills up; that costs time and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import ascii_lower, digest, one_of_each
from ledgerlink.sources.store import materialize

HEAD_CHARS = 64
# Bits of the bitmap: at most 8 MB on every executor.
SLOTS = 1 << 26


def with_digests(docs: DataFrame, text_col: str, name: str) -> DataFrame:
    """``docs`` and a column ``name``: the digest of each text that may have a copy, else null."""
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    length, head = F.octet_length(text), F.xxhash64(ascii_lower(F.substring(text, 1, HEAD_CHARS)))
    outlines = materialize(docs.select(length.alias("length"), head.alias("head")))
    lengths = outlines.groupBy("length").count().where("count > 1").select("length")
    crowded = outlines.join(lengths, "length", "left_semi").groupBy("length", "head").count().where("count > 1")

    slot = lambda *outline: 1 + F.pmod(F.xxhash64(*outline), F.lit(SLOTS))
    bitmap = materialize(
        crowded.select(slot("length", "head").alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )
    own = slot(length, head)
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(bitmap["bits"], (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.getbit(byte, (place % 8).cast("int")) == 1
    joined = docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(own) == bitmap["part"], "left")
    return joined.select(*(docs[f"`{c}`"] for c in docs.columns), F.when(marked, digest(docs[text_col])).alias(name))


def _unused_name(docs: DataFrame) -> str:
    return "_" * (1 + max(map(len, docs.columns)))


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", columns: dict[str, Column] | None = None
) -> DataFrame:
    """``(id, keep_id, group_size, kept)`` for every row, and ``columns`` computed from it.

    Texts are equal when identical after lower-casing A to Z; a null text is
    empty.  Of equal texts the row with the largest id stays.  Rows that repeat
    both id and text count towards the size and share that id's fate; a null id
    stays only where all of a group's ids are null.  An empty table gives an
    empty result.
    """
    columns, whole = columns or {}, _unused_name(docs)
    return _copies(with_digests(docs, text_col, whole), whole, id_col, columns).select(
        F.col("_id").alias(id_col), "keep_id", "group_size",
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        *(F.col(f"_own_{k}").alias(k) for k in columns),
    )


def _copies(docs: DataFrame, whole: str, id_col: str, columns: dict[str, Column]) -> DataFrame:
    """Every row with its group, by the digests in column ``whole``."""
    own = [F.col(id_col).alias("_id"), *(c.alias(f"_own_{k}") for k, c in columns.items())]
    hashed = materialize(docs.select(*own, F.col(whole).alias("_whole")))

    groups = (
        hashed.where("_whole is not null").groupBy("_whole")
        .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    grouped = hashed.join(groups, "_whole")
    alone = hashed.where("_whole is null").withColumns({"keep_id": F.col("_id"), "group_size": F.lit(1).cast("long")})
    return grouped.unionByName(alone, allowMissingColumns=True)


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the largest id."""
    whole = _unused_name(docs)
    marked = with_digests(docs, text_col, whole)
    rows = _copies(marked, whole, id_col, {}).where("group_size > 1").select(
        "_id", F.col("_whole").alias("_digest"), F.col("_whole").alias("_group"), F.col("_id").eqNullSafe(F.col("keep_id")).alias("_first")
    )
    return one_of_each(marked, materialize(rows), id_col, F.col(whole)).drop(whole)
