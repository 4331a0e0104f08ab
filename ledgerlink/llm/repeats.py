"""Removing long byte strings that occur earlier in the corpus.

Each window of 100 bytes has an anchor, the piece inside it with the least hash, so
two equal windows have equal anchors at equal places.  Only anchors that occur more
than once matter, with the bytes around them that a window with that anchor can
cover, the snippet.  Snippets are compared by hash, and all but the first of equal ones
go.  Only where an anchor has different snippets are these cut out of their texts.  Their
windows are taken a few neighbours at a time: all of them contain the same core, so
only stretches whose core occurs again can hold a repeated window.

Stretches that share a core but differ around it are compared by suffix order.  They
are dealt to tasks by core.  A task sorts the suffixes of a few stretches at a time
into shards, keeps each shard's Burrows-Wheeler transform, and merges these by refining
how they interleave: each round makes the merged order right for a few more bytes, and
rows that agree so far form an interval.  After 100 bytes an interval of several rows is
a string of 100 bytes that occurs repeatedly.  A core with very many different
stretches is split further, into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlink.llm.text import hashes, join_small, mix, utf8
from ledgerlink.sources.store import materialize

WINDOW, PIECE = 100, 36
# How far before its anchor a window can start.
REACH = WINDOW - PIECE
# Neighbouring windows that are handled as one stretch.
STEP = 22
SHARD_BYTES = 40_000
BUCKET_BYTES = 250_000
# Stretches around one core that a task compares at most.
CORE_STRETCHES = 2_000
# Most symbols by which a round refines the merged order; it divides the window.
MOST_SYMBOLS = 5

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_BLOCK = 1 << 20
# A span is one number, its start times this plus its end; texts are shorter than that.
_END = 1 << 31


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(n - 1, base, np.uint64)))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places and hashes of the pieces that are the least of some window of ``text``, and their snippets' hashes."""
    places, found, snippets = [], [], []
    for first in range(0, max(0, len(text) - WINDOW + 1), _BLOCK):
        # The bytes of the block's windows, and around them those of their snippets.
        lead, end = min(first, REACH), min(len(text), first + _BLOCK + WINDOW - 1)
        part = np.frombuffer(text[first - lead : end + REACH], np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(part * _powers(_BASE, len(part)), dtype=np.uint64))
        back, last = _powers(_INVERSE, len(part)), end - first + lead - PIECE + 1
        pieces = mix((sums[lead + PIECE : last + PIECE] - sums[lead:last]) * back[lead:last])
        # The least of each window by doubling, then where it first occurs.
        least, width, wide = pieces, 1, REACH + 1
        while width < wide:
            step = min(width, wide - width)
            least, width = np.minimum(least[:-step], least[step:]), width + step
        near = np.lib.stride_tricks.sliding_window_view(pieces, wide)
        # It changes with the least value, or when it leaves and an equal piece follows.
        left = np.flatnonzero(least[:-1] == pieces[: len(least) - 1]) + 1
        new = np.union1d(np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1), left)
        at = np.unique(new + np.argmax(near[new] == least[new, None], axis=1))
        places.append(at + first)
        found.append(pieces[at])
        start, stop = np.maximum(at + lead - REACH, 0), np.minimum(at + lead + WINDOW, len(part))
        snippets.append(mix((sums[stop] - sums[start]) * back[start]))
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, first = np.unique(np.concatenate(places), return_index=True)
    return at, np.concatenate(found)[first], np.concatenate(snippets)[first]


def _anchor_column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        found = [anchors(t) for t in utf8(column)] or [anchors(b"")]
        places, *digests = (np.concatenate(c) for c in zip(*found))
        ends = np.cumsum([0, *(len(a) for a, _, _ in found)])[: len(column) + 1]
        columns = [pa.array(places.astype(np.int32)), *(pa.array(d.view(np.int64)) for d in digests)]
        yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["place", "anchor", "snippet"]))


def _snippet_column(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("at", pa.int64()), ("content", pa.binary())]))
    for column, hits in texts:
        rows = []
        for text, places in zip(utf8(column), hits.to_pylist()):
            starts = [(max(0, p - REACH), p) for p in places or ()]
            rows.append([{"start": i, "at": p - i, "content": text[i : p + WINDOW]} for i, p in starts])
        yield pa.array(rows, kind)


def _stretches(step: int):
    """The stretches of ``step`` windows around a snippet's anchor, each with its core by hash."""
    kind = pa.list_(pa.struct([("core", pa.int64()), ("whole", pa.int64()), ("skipped", pa.int64()), ("content", pa.binary())]))

    def stretches(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for contents, places in columns:
            rows = []
            for content, at in zip(contents.to_pylist(), places.to_pylist()):
                found = []
                for near in range(0, REACH + 1, step):
                    far = min(near + step - 1, REACH)
                    first, part = max(0, at - far), content[max(0, at - far) : max(0, at - near + WINDOW)]
                    if len(part) >= WINDOW:
                        core = content[at - near : at - far + WINDOW]
                        found.append((core, part, first))
                digests = hashes([x for core, part, _ in found for x in (core, part)]).view(np.int64).tolist()
                rows.append([
                    {"core": c, "whole": w, "skipped": first, "content": part}
                    for c, w, (_, part, first) in zip(digests[::2], digests[1::2], found)
                ])
            yield pa.array(rows, kind)

    return F.arrow_udf(stretches, "array<struct<core: long, whole: long, skipped: long, content: binary>>")


def suffix_shard(snippets: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last symbols before every suffix in order, nearest last, and its snippet and place.

    Snippets end with the symbol 0 and are read in circles, which orders their ends.
    """
    codes = np.concatenate([np.append(np.frombuffer(s, np.uint8).astype(np.uint16) + 1, np.uint16(0)) for s in snippets])
    sizes = np.array([len(s) + 1 for s in snippets])
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(snippets)), sizes)
    place = np.arange(len(codes)) - starts[owner]
    ahead, rank, known = starts[owner] + (place + 1) % sizes[owner], codes.astype(np.int64), 1
    # Seven symbols fit one number; from there on, ranks of known prefixes double.
    following = ahead
    for known in range(2, 8):
        rank, following = rank * 257 + codes[following], ahead[following]
    ahead = following
    _, rank = np.unique(rank, return_inverse=True)
    while known < WINDOW:
        _, rank = np.unique(rank * (len(codes) + 257) + rank[ahead], return_inverse=True)
        ahead, known = ahead[ahead], known * 2
    order = np.argsort(rank, kind="stable")
    before = [starts[owner] + (place - k) % sizes[owner] for k in range(MOST_SYMBOLS, 0, -1)]
    return np.stack([codes[b[order]] for b in before]), owner[order], place[order]


def pack_symbols(transforms: list[np.ndarray]) -> tuple[int, list[np.ndarray]]:
    """As many symbols as 16 bits can number in these transforms, as one number per row."""
    edges = np.cumsum([t.shape[1] for t in transforms])[:-1]
    rows = np.concatenate(transforms, axis=1).astype(np.int64)
    for width in (MOST_SYMBOLS, 4, 2):
        joint = rows[-width]
        for symbol in rows[len(rows) - width + 1 :]:
            joint = joint * 257 + symbol
        known, joint = np.unique(joint, return_inverse=True)
        if len(known) <= 1 << 16:
            return width, np.split(joint.astype(np.uint16), edges)
    return 1, np.split(rows[-1].astype(np.uint16), edges)


def merge_transforms(transforms: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """How the shards' suffixes interleave, and the interval of 100 common symbols of each row."""
    width, packed = pack_symbols(transforms)
    shard = np.repeat(np.arange(len(packed), dtype=np.uint16), [len(t) for t in packed])
    interval = np.zeros(len(shard), np.int64)
    symbols = np.empty(len(shard), np.uint16)
    for _ in range(WINDOW // width):
        for k, transform in enumerate(packed):
            symbols[shard == k] = transform
        order = np.argsort(symbols, kind="stable")
        shard, first, rest = shard[order], symbols[order], interval[order]
        interval = np.cumsum(np.append(0, (first[1:] != first[:-1]) | (rest[1:] != rest[:-1])))
    return shard, interval


def repeated_windows(snippets: list[bytes], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Snippets and places of the windows that also start earlier, in another place of the corpus."""
    shards, first, size = [], 0, 0
    for i, s in enumerate(snippets):
        size += len(s)
        if size >= SHARD_BYTES or i == len(snippets) - 1:
            transform, owner, place = suffix_shard(snippets[first : i + 1])
            shards.append((transform, owner + first, place))
            first, size = i + 1, 0
    shard, interval = merge_transforms([t for t, _, _ in shards])
    owner, place = np.empty(len(shard), np.int64), np.empty(len(shard), np.int64)
    for k, (_, o, p) in enumerate(shards):
        owner[shard == k], place[shard == k] = o, p
    whole = place + WINDOW <= np.array([len(s) for s in snippets])[owner]
    owner, place, interval = owner[whole], place[whole], interval[whole]
    at = start[owner] + place
    order = np.lexsort((at, doc[owner], interval))
    owner, place, interval, at = owner[order], place[order], interval[order], at[order]
    heads = np.flatnonzero(np.append(True, interval[1:] != interval[:-1])) if len(owner) else np.zeros(0, np.int64)
    head = np.repeat(heads, np.diff(np.append(heads, len(owner))))
    later = (doc[owner] != doc[owner[head]]) | (at != at[head]) if len(owner) else np.zeros(0, bool)
    return owner[later], at[later]


def _find_repeats(table: pa.Table) -> pa.Table:
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")])
    doc, start = (table.column(c).to_numpy() for c in ("doc", "start"))
    # Equal stretches enter the merge once; the later ones go whole.
    earliest = {}
    first = np.array([earliest.setdefault(s, i) for i, s in enumerate(table.column("content").to_pylist())])
    own = np.unique(first)
    copies = np.flatnonzero((doc != doc[first]) | (start != start[first]))
    whole = pa.table({"doc": doc[copies], "start": start[copies], "end": start[copies] + np.array([len(s) for s in earliest])[np.searchsorted(own, first[copies])]})
    return pa.concat_tables([whole, _later_windows(list(earliest), doc[own], start[own])])


def _later_windows(snippets: list[bytes], doc: np.ndarray, start: np.ndarray) -> pa.Table:
    owner, at = repeated_windows(snippets, doc, start)
    pairs = np.unique(np.stack([doc[owner], at]), axis=1)
    new = np.ones(pairs.shape[1], bool)
    new[1:] = (pairs[0, 1:] != pairs[0, :-1]) | (pairs[1, 1:] > pairs[1, :-1] + WINDOW)
    heads = np.flatnonzero(new)
    ends = np.append(heads[1:], pairs.shape[1]) - 1
    return pa.table({"doc": pairs[0, heads], "start": pairs[1, heads], "end": pairs[1, ends[: len(heads)]] + WINDOW})


def _shared_stretches(snippets: DataFrame, step: int) -> tuple[DataFrame, DataFrame]:
    """Stretches whose core occurs again, and the spans of those that are equal to the first.

    ``n`` counts the stretches around a core; where they ``differ``, none is in the spans.
    """
    parts = snippets.select("doc", "start", F.explode(_stretches(step)("content", "at")).alias("p"))
    parts = parts.select("doc", (F.col("start") + F.col("p.skipped")).alias("start"), "p.core", "p.whole", "p.content")
    cores = parts.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("differ"), F.min(F.struct("doc", "start")).alias("_earliest")
    )
    found = materialize(join_small(parts, materialize(cores.where("n > 1")), "core").drop("whole"), "zstd")
    later = found.where(~F.col("differ") & (F.struct("doc", "start") != F.col("_earliest")))
    return found, later.select("doc", "start", (F.col("start") + F.octet_length("content")).alias("end"))


def _run_column(spans: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text's spans as few as possible: those that touch or overlap become one."""
    for column in spans:
        rows = []
        for found in column:
            start, end = np.divmod(np.sort(found.values.to_numpy()), _END)
            end = np.maximum.accumulate(end)
            new = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
            rows.append(start[new] * _END + end[np.append(new[1:], len(end)) - 1])
        yield pa.array(rows, pa.list_(pa.int64()))


def _cut(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for column, spans in texts:
        rows = []
        for text, found in zip(utf8(column), spans.to_pylist()):
            kept, at, n_spans = [], 0, 0
            for start, end in sorted(divmod(s, _END) for s in found or ()):
                if start > at or not n_spans:
                    n_spans += 1
                    kept.append(text[at:start])
                at = max(at, end)
            left = b"".join([*kept, text[at:]])
            rows.append({"kept": left, "n_bytes": len(text), "n_removed": len(text) - len(left), "n_spans": n_spans})
        yield pa.array(rows, kind)


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, kept, n_bytes, n_removed, n_spans)``: every text without repeated strings.

    A byte goes if a string of 100 bytes that covers it also starts earlier: in a text
    with a smaller id, or earlier in the same text.  Strings never cross texts and are
    judged on the input.  ``kept`` is what is left, as bytes, and ``n_spans`` the number
    of runs removed.  Ids are whole numbers; a null text is empty, rows with a null id
    keep their texts, and rows that repeat an id must have one text and
    are cut alike.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = named.where("id is not null").select(
        "id", F.explode(F.arrow_udf(_anchor_column, "array<struct<place: int, anchor: long, snippet: long>>")("text")).alias("a")
    )
    # All that is asked about an anchor's places is answered where they meet, so they move once.
    same = Window.partitionBy("anchor")
    before = F.lag(F.struct("snippet", "id", "start")).over(same.orderBy("snippet", "id", "place"))
    places = found.select("id", "a.*").withColumn("start", F.greatest(F.col("place") - REACH, F.lit(0))).withColumn("_before", before)
    places = places.withColumn("_differ", F.min("snippet").over(same) != F.max("snippet").over(same))
    again = F.coalesce(F.col("_before.snippet") == F.col("snippet"), F.lit(False))
    places = places.select("id", "place", "start", again.alias("again"), "_before", "_differ").where(F.when(
        F.col("again"), F.struct("id", "start") != F.struct("_before.id", "_before.start")
    ).otherwise(F.col("_differ")))
    places = materialize(places.select("id", "place", "start", "again"), "zstd")

    # Equal snippets: all windows of the later ones start earlier in the first.  The last may end with its text.
    copies = places.where("again").select(F.col("id").alias("doc"), F.col("start").cast("long"), (F.col("place") + WINDOW).cast("long").alias("end"))

    hits = materialize(places.where("not again").groupBy(F.col("id").alias("_id")).agg(F.collect_set("place").alias("_hits")))
    cut = F.arrow_udf(_snippet_column, "array<struct<start: long, at: long, content: binary>>")
    several = join_small(named, hits, F.col("id") == F.col("_id")).select(F.col("id").alias("doc"), F.explode(cut("text", "_hits")).alias("s"))
    several = materialize(several.select("doc", "s.*"), "zstd")
    found, more = _shared_stretches(several, STEP)
    merged = found.where(F.col("differ") & (F.col("n") <= CORE_STRETCHES)).select("core", "doc", "start", "content")
    buckets = 1 + (merged.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // BUCKET_BYTES
    repeats = merged.groupBy(F.pmod(F.xxhash64("core"), F.lit(buckets))).applyInArrow(_find_repeats, "doc long, start long, end long")
    crowded = found.where(F.col("differ") & (F.col("n") > CORE_STRETCHES))
    _, windows = _shared_stretches(crowded.select("doc", "start", F.lit(REACH).alias("at"), "content"), 1)

    spans = copies.union(more).union(repeats).union(windows)
    spans = spans.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list(F.col("start") * _END + F.col("end")).alias("_spans"))
    spans = materialize(spans.select("_doc", F.arrow_udf(_run_column, "array<long>")("_spans").alias("_spans")))
    cleaned = F.arrow_udf(_cut, "struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>")("text", "_spans")
    return join_small(named, spans, F.col("id") == F.col("_doc"), "left").select(F.col("id").alias(id_col), cleaned.alias("_c")).select(id_col, "_c.*")
