"""Removing lines that nearly repeat an earlier line.

An exact set-similarity join on the words of lines.  Every line's words are put in
one order, rarest first.  Two similar sets must then share a word among the first
few, the prefix, and with it at positions that leave room for enough further common
words; their sizes can't differ much either.  What passes these filters is verified
on all words of both lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.functions.graph import connected_components
from ledgerlink.llm.sets import deal_pairs, linked_sets
from ledgerlink.llm.text import hashes, join_small, mix, small_batches, utf8, word_hashes
from ledgerlink.sources.store import materialize

# Words are counted by hash in so many slots.  Any order of words gives the same result, so
# words that share a slot only make prefixes a little less selective.
SLOTS = 1 << 24
ENTRIES_AT_ONCE = 50_000
# The sort key of a line's words has 22 bits for the line.
LINES_AT_ONCE = 1 << 22


def line_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all lines, and each line's number of words, text and place in it."""
    joined = b"\n".join(texts)
    words, starts = word_hashes(joined)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == ord("\n")), len(joined))
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    text_ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    text = np.searchsorted(text_ends, ends)
    first_lines = np.searchsorted(ends, np.append(0, text_ends + 1))
    place = np.arange(len(ends)) - first_lines[text]
    full = counts > 0
    return words, counts[full], text[full], place[full]


def _slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(SLOTS - 1)).astype(np.uint32)


def _slices(batch: pa.RecordBatch, rows: int = 1_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for i in range(0, batch.num_rows, rows):
        part = batch.slice(i, rows)
        yield part, utf8(part.column("text"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int32)
    for batch in batches:
        for _, texts in _slices(batch):
            slots, n = np.unique(_slots(word_hashes(b"\n".join(texts).lower())[0]), return_counts=True)
            total[slots] += n.astype(np.int32)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen].astype(np.int64))], ["slot", "n"])


def distinct_ranked(words: np.ndarray, counts: np.ndarray, commonness: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each line's distinct words, rarest first: the line, the word and its position."""
    if len(counts) > LINES_AT_ONCE:
        ends, parts = np.append(0, np.cumsum(counts)), []
        for i in range(0, len(counts), LINES_AT_ONCE):
            own = counts[i : i + LINES_AT_ONCE]
            line, found, rank = distinct_ranked(words[ends[i] : ends[i + len(own)]], own, commonness)
            parts.append((line + i, found, rank))
        return tuple(np.concatenate(p) for p in zip(*parts))
    line = np.repeat(np.arange(len(counts)), counts)
    common = commonness[_slots(words)].astype(np.uint64)
    # One number sorts by line, commonness and word, as far as 34 bits tell words apart.
    order = np.argsort(line.astype(np.uint64) << np.uint64(42) | common << np.uint64(34) | words >> np.uint64(30))
    line, words = line[order], words[order]
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (words[1:] != words[:-1])
    line, words = line[new], words[new]
    size = np.bincount(line, minlength=len(counts))
    return line, words, np.arange(len(line)) - (np.cumsum(size) - size)[line]


def _outline(commonness, threshold: float):
    """A row per line: its set of words by hash, the size, and the prefix words that others may share."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = commonness.value
        for batch in batches:
            for part, texts in _slices(batch):
                words, counts, text, place = line_words([t.lower() for t in texts])
                if not len(counts):
                    continue
                line, words, rank = distinct_ranked(words, counts, slots)
                size = np.bincount(line, minlength=len(counts))
                starts = np.cumsum(size) - size
                set_id = mix(np.add.reduceat(mix(words), starts)).view(np.int64)
                prefix = size - np.ceil(threshold * size - 1e-9).astype(np.int64) + 1
                # Sets of one to three words have no similar set of another size or content.
                first = (rank < prefix[line]) & (size[line] * (1 - threshold) >= threshold - 1e-9) & (slots[_slots(words)] > 1)
                # Each word turns one of 128 bits over, so that sets differ in at least as many words as bits.
                bit, half = np.uint64(1) << (words >> np.uint64(50) & np.uint64(63)), words >> np.uint64(63)
                bits = [np.bitwise_xor.reduceat(bit * own, starts) for own in (half ^ np.uint64(1), half)]
                ends = np.append(0, np.cumsum(np.bincount(line[first], minlength=len(counts))))
                prefixes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(words[first].view(np.int64)))
                # Words that no other line has come first; those listed follow without a gap.
                skipped = np.append(rank[first], 0)[ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(text)) for c in ("id", "copy")), pa.array(place), pa.array(set_id), pa.array(size.astype(np.int32)), *(pa.array(b.view(np.int64)) for b in bits), pa.array(skipped.astype(np.int32)), prefixes],
                    ["id", "copy", "line", "set_id", "size", "bits0", "bits1", "skipped", "prefix"],
                )

    return outline


def _element_column(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for column, places in texts:
        lines = (t.lower().split(b"\n")[i].split() for t, i in zip(utf8(column), places.to_pylist()))
        yield pa.array([np.unique(hashes(words)).tobytes() for words in lines], pa.binary())


def _drop_lines(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for column, gone in texts:
        kept, n_lines, n_removed = [], [], []
        for text, places in zip(utf8(column), gone.to_pylist()):
            lines, places = text.split(b"\n"), set(places or ())
            n_lines.append(sum(1 for x in lines if x and not x.isspace()))
            n_removed.append(len(places))
            kept.append(b"\n".join(x for i, x in enumerate(lines) if i not in places))
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64())]
        yield pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_removed"])


def _filter_pairs(threshold: float):
    """Links between the sets of a bundle that pass the length, position and bit filters."""
    schema = pa.schema([("set_id", pa.int64()), ("other", pa.int64())])

    def candidates(table: pa.Table) -> pa.Table:
        columns = {c: table.column(c).to_numpy() for c in table.column_names}
        order = np.argsort(columns["_met"])
        c = {k: v[order] for k, v in columns.items()}
        found = [np.zeros((2, 0), np.int64)]
        at, distance = np.arange(len(order)), 0
        while len(at):
            distance += 1
            at = at[at + distance < len(order)]
            i, j = at, at + distance
            same = c["_met"][i] == c["_met"][j]
            at, i, j = at[same], i[same], j[same]
            total = c["size"][i] + c["size"][j]
            needed = np.ceil(total * (threshold / (1 + threshold)) - 1e-9)
            room = np.minimum(c["size"][i] - c["rank"][i], c["size"][j] - c["rank"][j])
            apart = sum(np.bitwise_count((c[b][i] ^ c[b][j]).view(np.uint64)).astype(int) for b in ("bits0", "bits1"))
            pairs = (room >= needed) & (apart <= total - 2 * needed) & (c["set_id"][i] != c["set_id"][j])
            found.append(np.stack([c["set_id"][i[pairs]], c["set_id"][j[pairs]]]))
        return pa.table(list(spanning_links(np.hstack(found))), schema=schema)

    return candidates


def spanning_links(pairs: np.ndarray) -> np.ndarray:
    """Links that connect the same sets as ``pairs`` do, at most one per set."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(2, -1)
    label = np.arange(len(nodes))
    while (label[a] != label[b]).any():
        least = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        while (label[label] != label).any():
            label = label[label]
    return np.stack([nodes, nodes[label]])[:, label != np.arange(len(nodes))]


def remove_repeated_lines(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, n_lines, n_removed)``: every text without the lines that resemble an earlier one.

    Lines are separated by newlines and compared by their sets of words (A to Z in
    lower case); one goes if an earlier line, in the order of ids and then of places,
    has a Jaccard similarity of ``threshold`` or more, whether or not that one stays.
    Lines without words stay and don't count.  Null texts become empty, texts with a
    null id come first, those that share an id are in the order of their hashes, and
    rows that repeat both id and text lose the same lines.
    """
    spark = docs.sparkSession
    named = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    counts = named.mapInArrow(_count_words, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
    with small_batches(spark):
        counts = counts.select(F.col("slot").cast("int"), F.least("n", F.lit(2**31 - 1)).cast("int").alias("n")).toArrow()
    total = np.ones(SLOTS, np.float32)
    total[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    # One byte per slot: 1 for words that no other line can share, above that by the logarithm.
    commonness = spark.sparkContext.broadcast((1 + 4 * np.log2(total)).astype(np.uint8))

    # Different texts can share an id or have none; the hash tells them apart.
    named = named.withColumn("copy", F.xxhash64("text"))
    id_type = named.schema["id"].dataType.simpleString()
    with small_batches(spark):
        lines = materialize(named.mapInArrow(
            _outline(commonness, threshold),
            f"id {id_type}, copy long, line long, set_id long, size int, bits0 long, bits1 long, skipped int, prefix array<long>",
        ), "zstd")
    # Equal lines are one set, so only one of them lists its words.
    own = ("size", "bits0", "bits1", "skipped", "prefix")
    sets = materialize(lines.groupBy("set_id").agg(
        F.min(F.struct("id", "copy", "line")).alias("at"), F.count(F.lit(1)).alias("copies"), F.any_value(F.struct(*own)).alias("_own")
    ).select("set_id", "at", "copies", "_own.*"), "zstd")
    firsts = sets.select("set_id", "at", "copies")
    entries = sets.select("set_id", *own[:4], F.posexplode("prefix").alias("_at", "word"))
    entries = entries.select("set_id", *own[:3], "word", (F.col("skipped") + F.col("_at")).alias("rank"))
    # One number says which entries meet, so that less is shuffled and sorted.
    met = F.xxhash64("_cluster", "_a", "_b").alias("_met")
    dealt = deal_pairs(entries, "word", ENTRIES_AT_ONCE).select("_bundle", met, "set_id", *own[:3], "rank")
    links = dealt.groupBy("_bundle").applyInArrow(_filter_pairs(threshold), "set_id long, other long")
    clusters = connected_components(links).toDF("set_id", "cluster")

    turn = F.row_number().over(Window.partitionBy("cluster").orderBy("at", "set_id")).cast("long")
    members = materialize(clusters.join(firsts, "set_id").select("set_id", "cluster", "copies", "at", turn.alias("place")))
    texts = join_small(named, members, F.col("id").eqNullSafe(F.col("at.id")) & (F.col("copy") == F.col("at.copy")))
    elements = F.arrow_udf(_element_column, "binary")("text", "at.line")
    # Rows that repeat id and text give the same set again.
    sets = texts.select("set_id", "cluster", "copies", "place", elements.alias("elements")).dropDuplicates(["set_id"])
    with small_batches(spark):
        sets = materialize(sets, "zstd")
    linked = linked_sets(sets, threshold).groupBy("set_id").agg(F.min("first").alias("place"))

    partner = members.select("cluster", "place", F.col("at").alias("_earliest"))
    linked = linked.join(members.select("set_id", "cluster"), "set_id").join(partner, ["cluster", "place"]).select("set_id", "_earliest")
    limits = firsts.join(linked, "set_id", "left").where("copies > 1 or _earliest is not null")
    limits = materialize(limits.select("set_id", F.least("at", "_earliest").alias("_limit")))
    repeated = join_small(lines.select("id", "copy", "line", "set_id"), limits, "set_id").where(F.struct("id", "copy", "line") > F.col("_limit"))
    gone = materialize(repeated.groupBy(F.col("id").alias("_id"), F.col("copy").alias("_copy")).agg(F.collect_set("line").alias("_gone")))
    cleaned = F.arrow_udf(_drop_lines, "struct<text: string, n_lines: long, n_removed: long>")("text", "_gone")
    return join_small(named, gone, F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy")), "left").select(F.col("id").alias(id_col), cleaned.alias("_c")).select(id_col, "_c.*")
