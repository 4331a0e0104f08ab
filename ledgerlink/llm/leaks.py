"""Finding benchmark questions and answers in training documents.

An item counts as leaked where ten of its words in a row occur in a document, or the
whole item if it is shorter.  Every such run contains one of the item's blocks of five
words, so one Aho-Corasick automaton over these blocks, with words as symbols, finds
all places worth a look in a single pass over a text.  Each find is extended in both
directions for as long as document and item agree, which gives the whole leaked run.
Word numbers are then mapped back to characters of the original text.

A word is a run of digits, letters and all characters beyond ASCII; A to Z are
lower-cased.
"""

from __future__ import annotations

import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import utf8
from ledgerlink.sources.store import materialize

# Most bytes of benchmark text in one automaton; it takes some 20 times as much memory.
AUTOMATON_BYTES = 16_000_000
_BLOCK = 1 << 20
_WORD_BYTES = set((string.ascii_letters + string.digits).encode()) | set(range(128, 256))
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and b in _WORD_BYTES else b if b in _WORD_BYTES else 32 for b in range(256))


def folded_words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, a bounded part of it at a time."""
    first = 0
    while first < len(text):
        last = first + _BLOCK
        while last < len(text) and text[last] in _WORD_BYTES:
            last += 1
        yield text[first:last].translate(_FOLD).split()
        first = last


class Items:
    """The benchmark's words as numbers, item after item, and the automaton over their blocks."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.window, self.known, self.names = window, {}, []
        # No document word is numbered 0 or 1: 0 stands for unknown words, 1 ends an item.
        self.words, self.owners = array("q", [1]), array("q", [0])
        self.sizes = []
        for name, text in items:
            words = [w for part in folded_words(text) for w in part]
            if words:
                self.words.extend(self.known.setdefault(w, len(self.known) + 2) for w in words)
                self.words.append(1)
                self.owners.extend([len(self.names)] * (len(words) + 1))
                self.names.append(name)
                self.sizes.append(len(words))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Maps each block of words to the places where items have it."""
        places, at, half = defaultdict(list), 1, max(1, self.window // 2)
        for size in self.sizes:
            width = size if size < self.window else half
            for first in range(at, at + size - width + 1, width):
                places[tuple(self.words[first : first + width])].append(first)
            at += size + 1
        found = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for block, firsts in places.items():
            found.add_word(block, (len(block), firsts))
        found.make_automaton()
        return found

    def runs(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[int]]:
        """A text's number of words, its leaked runs as word numbers, and the items they are from."""
        words, runs, owners, reached, matches = array("q"), [], set(), {}, []
        search, number = None, self.known.get
        for part in folded_words(text):
            numbers = tuple([number(w, 0) for w in part])
            if numbers and self.names:
                if search is None:
                    search = self.automaton.iter(numbers)
                else:
                    search.set(numbers)
                start = len(words)
                matches.extend((last, *found) for last, found in search)
            words.extend(numbers)
        for last, width, firsts in matches:
            for item_at in firsts:
                begin, item_end = last - width + 1, item_at + width
                # The same alignment was followed to its end from an earlier block.
                if reached.get(begin - item_at, -1) > begin:
                    continue
                end = last + 1
                while begin and words[begin - 1] == self.words[item_at - 1]:
                    begin, item_at = begin - 1, item_at - 1
                while end < len(words) and words[end] == self.words[item_end]:
                    end, item_end = end + 1, item_end + 1
                reached[begin - item_at] = end
                owner = self.owners[item_at]
                if end - begin >= min(self.window, self.sizes[owner]):
                    runs.append((begin, end))
                    owners.add(owner)
        return len(words), runs, owners


def _scan(items: Broadcast):
    """Each text's number of words, leaked runs of words and leaked items."""
    run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    kind = pa.struct([("words", pa.int64()), ("runs", pa.list_(run)), ("items", pa.list_(pa.string()))])

    def scan(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = items.value
        for column in columns:
            rows = []
            for text in utf8(column):
                words, runs, owners = benchmark.runs(text)
                names = [benchmark.names[i] for i in owners]
                rows.append({"words": words, "runs": [{"first": a, "last": b} for a, b in runs], "items": names})
            yield pa.array(rows, kind)

    return F.arrow_udf(scan, "struct<words: long, runs: array<struct<first: long, last: long>>, items: array<string>>")


def _locate(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Leaked runs, merged where they touch, with their characters in the original text."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("words", pa.int64())]))
    for texts, runs in columns:
        rows = []
        for text, found in zip(utf8(texts), runs.to_pylist()):
            merged = []
            for first, last in sorted((r["first"], r["last"]) for r in found or ()):
                if merged and first <= merged[-1][1]:
                    merged[-1][1] = max(last, merged[-1][1])
                else:
                    merged.append([first, last])
            if merged:
                spoken = np.frombuffer(text.translate(_FOLD), np.uint8) != 32
                edges = np.flatnonzero(np.diff(spoken, prepend=False, append=False))
                # Code points before each byte: all bytes but those that continue a character.
                points = np.append(0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80))
                merged = [(points[edges[2 * a]], points[edges[2 * b - 1]], b - a) for a, b in merged]
            rows.append([{"start": int(a), "end": int(b), "words": n} for a, b, n in merged])
        yield pa.array(rows, kind)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """``(id, n_words, n_hit, items, spans)`` for every row of ``docs``.

    ``n_hit`` words lie in ``spans``, the leaked passages in order: ``start`` and ``end``
    are code points of the text, ``words`` the number of words between them.  ``items``
    are the leaked items' ids as strings, sorted, each once; an item without an id is
    named by the empty string.  A null text has no words, and an item without words is
    never found.  Repeated rows are judged one by one; an empty benchmark finds nothing.

    A benchmark of more than about ``automaton_bytes`` is dealt to several automata, each
    of which scans all texts.
    """
    name, content = F.coalesce(F.col(item_id_col).cast("string"), F.lit("")), F.col(item_text_col).cast("string")
    items = benchmark.select(name.alias("name"), content.alias("content")).where("content is not null")
    parts = 1 + (items.agg(F.sum(F.octet_length("content"))).first()[0] or 0) // automaton_bytes

    found = docs.select(
        F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"), F.lit(0).cast("long").alias("_words"),
        F.array().cast("array<struct<first: long, last: long>>").alias("_runs"), F.array().cast("array<string>").alias("_items"),
    )
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("name", "content"), F.lit(parts)) == part).collect()
        known = docs.sparkSession.sparkContext.broadcast(Items([(r["name"], r["content"].encode()) for r in own], window))
        found = found.withColumn("_found", _scan(known)("_text")).select(
            "_id", "_text", F.col("_found.words").alias("_words"),
            F.concat("_runs", "_found.runs").alias("_runs"), F.concat("_items", "_found.items").alias("_items"),
        )
        if part + 1 < parts:
            found = materialize(found)
    leaked = F.when(F.size("_runs") > 0, F.col("_text"))
    kind = "array<struct<start: long, end: long, words: long>>"
    return found.withColumn("_spans", F.arrow_udf(_locate, kind)(leaked, "_runs")).select(
        F.col("_id").alias(id_col), F.col("_words").alias("n_words"),
        F.aggregate("_spans", F.lit(0).cast("long"), lambda n, s: n + s["words"]).alias("n_hit"),
        F.array_sort(F.array_distinct("_items")).alias("items"), F.col("_spans").alias("spans"),
    )
