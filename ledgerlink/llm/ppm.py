"""Scoring texts by prediction by partial matching, beside a word-count baseline.

A table of byte contexts counts what followed every run of up to five bytes in the
training texts.  A byte is predicted from the longest context that has been seen;
if it never followed that context, the model escapes to the next shorter one, with
the escape probability that the number of different followers suggests, and the
followers already ruled out are excluded there.  As this depends on the context
alone, the code length of every context and byte is worked out once, and a text's
score is a sum of look-ups.

The table grows with the training texts and stays distributed.  Texts are kept in
blocks of some megabytes; each block is sent the code lengths of its own contexts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import hashes, join_small
from ledgerlink.sources.store import materialize

ORDER = 5
# A text ends with the byte 0, which follows its last word and precedes its first one.
END = b"\0"
# So many of the commonest words are looked up in every task; the others are joined.
COMMON_WORDS = 65_536
# The token that ends a text, which isn't like any word.
END_TOKEN = b" "
END_WORD = int(hashes([END_TOKEN]).view(np.int64)[0])
BLOCK_BYTES = 32_000_000
# About so many contexts with their next byte have their code lengths worked out at once.
BUNDLE_GRAMS = 100_000
_SLICE_BYTES = 4_000_000
# New keys that a worker collects before it adds them to those it has.
MERGE_AT = 1_500_000


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with a number each, their texts in lower case, and the block they belong to."""
    row = block = TaskContext.get().partitionId() << 40
    size = 0
    for batch in batches:
        texts, blocks = [], []
        for value in batch.column("text"):
            text = value.as_buffer()
            texts.append(text.to_pybytes().lower() if text else b"")
            if size >= BLOCK_BYTES:
                block, size = row + len(blocks), 0
            blocks.append(block)
            size += len(texts[-1]) + 1
        rows = pa.array(row + np.arange(len(texts)), pa.int64())
        row += len(texts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(blocks, pa.int64()), rows, batch.column("id"), batch.column("held_out"), pa.array(texts, pa.binary())],
            ["block", "row", "id", "held_out", "text"],
        )


def _slices(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    """The texts of a batch, a few megabytes at a time, and where they start."""
    texts, first, size = [], 0, 0
    for i, text in enumerate(batch.column("text")):
        texts.append(text.as_py())
        size += len(texts[-1])
        if size >= _SLICE_BYTES:
            yield first, texts
            texts, first, size = [], i + 1, 0
    if texts:
        yield first, texts


def _contexts(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts and their ends, the number of it and the five before."""
    joined = np.frombuffer(END * ORDER + b"".join(t + END * (ORDER + 1) for t in texts), np.uint8)
    n = len(joined) - ORDER
    grams = np.zeros(n, np.int64)
    for i in range(ORDER + 1):
        grams <<= 8
        grams |= joined[i : i + n]
    # The ends that only fill up the next text's first context aren't predicted.
    lengths = np.array([len(t) + 1 for t in texts])
    gaps = np.cumsum(lengths + ORDER) - ORDER
    keep = np.ones(n, bool)
    keep[(gaps[:, None] + np.arange(ORDER)).ravel()] = False
    return grams[keep]


def _merge(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often contexts with their next byte, by block, and words, without one, occur in training.

    A block's contexts that only texts to be scored have are counted as 0.
    """

    def rows(block: int | None, keys: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        for i in range(0, len(keys), 500_000):
            part = slice(i, i + 500_000)
            blocks = pa.array(np.full(len(keys[part]), block or 0), pa.int64(), mask=np.full(len(keys[part]), block is None))
            yield pa.RecordBatch.from_arrays([blocks, pa.array(keys[part]), pa.array(n[part])], ["block", "key", "n"])

    grams, words, current = ([], []), ([], []), None
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        edges = np.flatnonzero(np.diff(blocks)) + 1
        for a, b in zip([0, *edges], [*edges, len(blocks)]):
            if a == b:
                continue
            if grams[0] and blocks[a] != current:
                yield from rows(current, *_merge(*grams))
                grams = [], []
            current = int(blocks[a])
            part = batch.slice(a, b - a)
            held_out = part.column("held_out").to_numpy(zero_copy_only=False)
            for first, texts in _slices(part):
                held = held_out[first : first + len(texts)]
                own = np.repeat(held, [len(t) + 1 for t in texts])
                found, n = np.unique(_contexts(texts) << 1 | own, return_counts=True)
                grams[0].append(found >> 1)
                grams[1].append(np.where(found & 1, 0, n))
                learnt = [t for t, h in zip(texts, held) if not h]
                if learnt:
                    found, n = np.unique(hashes([w for t in learnt for w in t.split()]), return_counts=True)
                    words[0].append(np.append(found.view(np.int64), END_WORD))
                    words[1].append(np.append(n, len(learnt)))
                for kept in (grams, words):
                    if len(kept[0]) > 1 and sum(map(len, kept[0][1:])) > MERGE_AT:
                        keys, n = _merge(*kept)
                        kept[0][:], kept[1][:] = [keys], [n]
    if grams[0]:
        yield from rows(current, *_merge(*grams))
    if words[0]:
        yield from rows(None, *_merge(*words))


def _log_share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """log10 of ``part / whole``, and 0 where ``part`` is."""
    return np.log10(np.where(part > 0, part / np.maximum(whole, 1), 1.0))


def code_lengths(grams: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 of the probability of the last byte of each of the ``grams`` after the others.

    ``grams`` are distinct and hold all that were counted and whose last bytes but one
    are the same two; ``pairs`` counts each byte (column) after each other (row).
    """
    # Each order has its contexts with their next byte (entries, sorted), and knows of each
    # its count, its context, and the entry of the next shorter order.  ``lower`` is the
    # probability by the shorter orders, given that the byte never followed the context.
    in_order = np.argsort(grams)
    keys, entry_counts, up = [grams[in_order]], [counts[in_order].astype(np.float64)], []
    for order in range(ORDER - 1, 1, -1):
        shorter, place = np.unique(keys[-1] & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        keys.append(shorter)
        entry_counts.append(np.bincount(place, entry_counts[-1], len(shorter)))
        up.append(place)
    up += [keys[-1] & 0xFFFF, np.arange(65_536) & 0xFF]
    keys += [np.arange(65_536), np.arange(256)]
    entry_counts += [pairs.reshape(-1).astype(np.float64), pairs.sum(0).astype(np.float64)]

    n = entry_counts[-1]
    context, total, kinds = np.zeros(256, np.int64), n.sum(keepdims=True), (n > 0).sum(keepdims=True)
    lower = np.full(256, -np.log10(max(256 - kinds[0], 1)))
    for key, own, above in zip(keys[-2::-1], entry_counts[-2::-1], up[::-1]):
        new = np.append(True, key[1:] >> 8 != key[:-1] >> 8)
        mine = np.cumsum(new) - 1
        own_total, own_kinds = np.bincount(mine, own), np.bincount(mine, own > 0)
        # What the shorter context still offers without the bytes that followed the longer one.
        parent = context[above[new]]
        open_total = total[parent] - np.bincount(mine, np.where(own > 0, n[above], 0))
        open_kinds = kinds[parent] - own_kinds
        whole = (open_total + open_kinds)[mine]
        lower = np.where(n[above] > 0, _log_share(n[above], whole), _log_share(open_kinds[mine], whole) + lower[above])
        n, context, total, kinds = own, mine, own_total, own_kinds
    whole = (total + kinds)[context]
    result = np.empty(len(grams))
    result[in_order] = np.where(n > 0, _log_share(n, whole), _log_share(kinds[context], whole) + lower)
    return result


def _code_table(pairs):
    def codes(table: pa.Table) -> pa.Table:
        keys = table.column("key").to_numpy()
        found = code_lengths(keys, table.column("n").to_numpy(), pairs.value)
        return pa.table({"key": keys, "code": found.astype(np.float32)})

    return codes


def _score(common):
    """Each text's code length, what the commonest words add to the baseline, and its other words."""

    def score(block: pa.Table, codes: pa.Table) -> pa.Table:
        keys, logs = common.value
        # Hashed look-ups take a quarter of the time of a binary search.
        grams, places = np.unique(codes.column("key").to_numpy(), return_index=True)
        keys, grams = pd.Index(keys), pd.Index(grams)
        lengths = codes.column("code").to_numpy()[places].astype(np.float64)
        found = []
        for first, texts in _slices(block):
            ends = np.cumsum([len(t) + 1 for t in texts])
            starts = np.concatenate([[0], ends[:-1]])
            score = np.add.reduceat(lengths[grams.get_indexer(_contexts(texts))], starts)
            split = [[*t.split(), END_TOKEN] for t in texts]
            n = np.array([len(w) for w in split])
            words = hashes([w for s in split for w in s]).view(np.int64)
            at = keys.get_indexer(words)
            known = at >= 0
            begin = np.cumsum(n) - n
            base = np.add.reduceat(np.where(known, logs[at], 0.0), begin)
            n_known = np.add.reduceat(known.astype(np.int64), begin)
            left = n - n_known
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(left)), pa.int32()), pa.array(words[~known]))
            part = block.slice(first, len(texts))
            found.append(pa.table(
                [part.column("row"), part.column("id"), part.column("held_out"), pa.array(n), pa.array(n_known), pa.array(base), pa.array(score), others],
                ["row", "id", "held_out", "n_tokens", "n_known", "base", "score", "others"],
            ))
        return pa.concat_tables(found)

    return score


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Both models learn from the rows where ``held_out`` is false.  Texts are in
    lower case (A to Z) and end with one more token; a null text is that alone.
    ``score`` is the byte model's log10 probability of the text and its end,
    ``base_score`` that of its words by their smoothed shares, ``n_known`` the
    number of tokens that occur in training.  Repeated rows are learnt from and
    scored one by one.  Without any training text all bytes are equally likely.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    texts = materialize(rows.mapInArrow(_blocks, f"block long, row long, id {id_type}, held_out boolean, text binary"), "zstd")
    counted = materialize(texts.mapInArrow(_count, "block long, key long, n long"), "zstd")

    in_blocks = counted.where("block is not null")
    grams = materialize(in_blocks.groupBy("key").agg(F.sum("n").alias("n")), "zstd")
    last_two = grams.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(65_536, np.int64)
    pairs[last_two["pair"].to_numpy()] = last_two["n"].to_numpy()
    bundle = F.pmod(F.xxhash64(F.shiftright("key", 8).bitwiseAND(0xFFFF)), F.lit(1 + grams.count() // BUNDLE_GRAMS))
    codes = grams.groupBy(bundle.alias("_bundle")).applyInArrow(
        _code_table(spark.sparkContext.broadcast(pairs.reshape(256, 256))), "key long, code float"
    )
    codes = join_small(in_blocks.select("block", "key"), materialize(codes, "zstd"), "key")

    words = materialize(counted.where("block is null").groupBy("key").agg(F.sum("n").alias("c")))
    total, distinct = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    below = float(np.log10(total + 0.5 * (distinct + 1)))
    top = words.orderBy(F.desc("c"), "key").limit(COMMON_WORDS).toArrow().sort_by("key")
    keys, counts = top["key"].to_numpy(), top["c"].to_numpy()
    if not len(keys):
        keys, counts = np.array([END_WORD + 1]), np.array([0])
    common = spark.sparkContext.broadcast((keys, np.log10(counts + 0.5)))

    schema = f"row long, id {id_type}, held_out boolean, n_tokens long, n_known long, base double, score double, others array<long>"
    scored = materialize(texts.groupBy("block").cogroup(codes.groupBy("block")).applyInArrow(_score(common), schema))
    others = scored.select("row", F.explode("others").alias("key")).join(words, "key", "left").groupBy(F.col("row").alias("_row")).agg(
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("_base"), F.count("c").alias("_known")
    )
    base = F.col("base") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * F.lit(below)
    return scored.drop("others").join(others, F.col("row") == F.col("_row"), "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"), base.alias("base_score"), "score",
    )
