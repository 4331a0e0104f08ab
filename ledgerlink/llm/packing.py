"""Packing tokenised documents into training sequences.

Each task keeps a fixed number of open windows.  A document's full windows are
emitted at once; what is left of it goes into the open window that it fills
best, and if it fits none, the fullest window is closed.  The windows that are
still open at the end of all tasks are merged: their pieces are laid end to end
and cut at each full window.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlink.llm.text import small_batches, utf8
from ledgerlink.sources.store import materialize

OPEN_WINDOWS = 256
# Tokens of open windows that one merging task lays end to end.
MERGE_TOKENS = 2_000_000
CACHED_WORDS = 1_300_000


# A full stop or comma that ends a word after a letter: it is a token of its own, and
# without it there are fewer different words.
_LAST_MARK = re.compile(rb"(?<=[a-z])([.,])(?=[ \t\n\v\f\r]|\Z)")


class WordTokenizer:
    """Token ids of whole texts, for tokenizers that drop white space between words.

    Such a tokenizer also ignores case and treats every word alone, so each word is
    tokenised once and remembered as the bytes of its little-endian 32-bit ids.  The
    tokenizer's special tokens, written out in a text exactly, become their own ids.
    """

    def __init__(self, path: str, most: int = CACHED_WORDS):
        self.most = most
        self.tokenizer = Tokenizer.from_file(path)
        special = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content.encode(): i.to_bytes(4, "little") for i, t in special.items()}
        self.marks = re.compile(b"(" + b"|".join(map(re.escape, self.special)) + b")") if special else None
        # Special tokens are cut out beforehand; what only looks like one in another case is text.
        self.tokenizer.encode_special_tokens = True
        self.ids: dict[bytes, bytes] = {}

    def _tokenize(self, words: list[bytes]) -> None:
        for i in range(0, len(words), 250):
            part = words[i : i + 250]
            found = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(part)), side="right") * 4
            self.ids.update((w, ids[a:b]) for w, a, b in zip(part, [0, *ends.tolist()], ends.tolist()))

    def learn(self, words: set[bytes]) -> None:
        """Tokenise ``words`` and remember them."""
        if len(self.ids) > self.most:
            self.ids.clear()
        self._tokenize([w for w in words if w not in self.ids])

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, four bytes each."""
        marked = {i for i, t in enumerate(texts) if self.marks and self.marks.search(t)}
        split = [[] if i in marked else _LAST_MARK.sub(rb" \1", t.lower()).split() for i, t in enumerate(texts)]
        self.learn(set().union(*split))
        for i, words in enumerate(split):
            yield self._encode_marked(texts[i]) if i in marked else b"".join(map(self.ids.__getitem__, words))

    def _encode_marked(self, text: bytes) -> bytes:
        """The ids of a text that has special tokens between its words."""
        parts = self.marks.split(text)
        words = [[] if p in self.special else p.lower().split() for p in parts]
        self._tokenize([w for w in set().union(*words) if w not in self.ids])
        return b"".join(self.special.get(p) or b"".join(map(self.ids.__getitem__, ws)) for p, ws in zip(parts, words))


@lru_cache(maxsize=1)
def word_tokenizer(path: str, most: int) -> WordTokenizer:
    """The tokenizer of this Python worker, with the words it remembers."""
    return WordTokenizer(path, most)


class OpenWindows:
    """A fixed number of partly filled windows, sorted by the room they have left."""

    def __init__(self, capacity: int, most: int):
        self.capacity, self.most = capacity, most
        self.room: list[tuple[int, int]] = []
        self.pieces: dict[int, list] = {}
        self.made = 0

    def place(self, piece: tuple, length: int) -> list | None:
        """Put ``piece`` where it fits best; the pieces of a window that this closes, if any."""
        at, closed = bisect_left(self.room, (length, -1)), None
        if at < len(self.room):
            room, window = self.room.pop(at)
        else:
            if len(self.room) >= self.most:
                closed = self.pieces.pop(self.room.pop(0)[1])
            room, window = self.capacity, self.made
            self.made += 1
            self.pieces[window] = []
        self.pieces[window].append(piece)
        if room == length:
            return self.pieces.pop(window)
        insort(self.room, (room - length, window))
        return closed


SCHEMA = (
    "id {id_type}, start long, length long, doc_tokens long, ids binary, sequence_id long, `offset` long, is_open boolean"
)


class _Rows:
    """Collects output rows into Arrow batches of a bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.size = schema, [], 0

    def add(self, pieces: list, sequence: int, is_open: bool) -> None:
        offset = 0
        for doc, start, tokens, ids in pieces:
            length = len(ids) // 4
            self.rows.append((doc, start, length, tokens, ids, sequence, offset, is_open))
            self.size += len(ids)
            offset += length

    def batch(self, least: int = 2_000_000) -> Iterator[pa.RecordBatch]:
        if self.rows and self.size >= least:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.size = [], 0


def _schema(id_type: pa.DataType) -> pa.Schema:
    long = pa.int64()
    return pa.schema([
        ("id", id_type), ("start", long), ("length", long), ("doc_tokens", long), ("ids", pa.binary()),
        ("sequence_id", long), ("offset", long), ("is_open", pa.bool_()),
    ])


def _sequence_numbers(stage: int) -> Iterator[int]:
    """Numbers that no other task and no other stage uses; a retried task gets the same."""
    first = (stage << 23 | TaskContext.get().partitionId()) << 32
    while True:
        yield first
        first += 1


def _pack_partition(path: str, capacity: int, open_windows: int, end_id: int, cached_words: int):
    end = end_id.to_bytes(4, "little")
    width = capacity * 4

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path, cached_words)
        windows, numbers, out = OpenWindows(capacity, open_windows), _sequence_numbers(0), None
        for batch in batches:
            out = out or _Rows(_schema(batch.column(0).type))
            slices = (batch.slice(i, 250) for i in range(0, batch.num_rows, 250))
            for doc, ids in (x for s in slices for x in zip(s.column(0).to_pylist(), tokenizer.encode(utf8(s.column(1))))):
                ids += end
                tokens, whole = len(ids) // 4, len(ids) // width * width
                for at in range(0, whole, width):
                    out.add([(doc, at // 4, tokens, ids[at : at + width])], next(numbers), False)
                if whole < len(ids):
                    closed = windows.place((doc, whole // 4, tokens, ids[whole:]), (len(ids) - whole) // 4)
                    if closed:
                        out.add(closed, next(numbers), False)
                yield from out.batch()
        for pieces in windows.pieces.values():
            out.add(pieces, next(numbers), True)
        if out:
            yield from out.batch(0)

    return pack


def _merge_partition(capacity: int):
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, out, window, room = _sequence_numbers(1), None, [], capacity
        for batch in batches:
            out = out or _Rows(_schema(batch.column(0).type))
            columns = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
            for doc, start, tokens, ids in zip(*columns):
                while ids:
                    part, ids = ids[: room * 4], ids[room * 4 :]
                    window.append((doc, start, tokens, part))
                    start += len(part) // 4
                    room -= len(part) // 4
                    if not room:
                        out.add(window, next(numbers), False)
                        window, room = [], capacity
            yield from out.batch()
        if window:
            out.add(window, next(numbers), False)
        if out:
            yield from out.batch(0)

    return merge


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    open_windows: int = OPEN_WINDOWS,
    cached_words: int = CACHED_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The pieces of all documents in sequences of at most ``capacity`` tokens.

    Returns ``id, start, length, doc_tokens, ids, sequence_id, offset``: the
    piece starts after ``start`` of its document's ``doc_tokens`` ids and lies
    at ``offset`` of its sequence; ``ids`` holds its little-endian unsigned
    32-bit ids.  Each document ends with ``end_id``, so a null or empty text is
    that id alone.  Every id lies in exactly one piece, repeated rows are packed
    once each, and an empty table gives no sequence.  ``tokenizer_path`` names a
    file that every executor can open, for a tokenizer that drops white space.
    Each Python worker remembers about ``cached_words`` words, some 200 bytes each;
    fewer save memory and cost time.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = SCHEMA.format(id_type=named.schema["id"].dataType.simpleString())
    with small_batches(docs.sparkSession):
        packed = materialize(named.mapInArrow(_pack_partition(tokenizer_path, capacity, open_windows, end_id, cached_words), schema))
    left = packed.where("is_open")
    tokens = left.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + tokens // MERGE_TOKENS
    merged = (
        left.repartition(tasks, F.xxhash64("id", "start") % tasks)
        .sortWithinPartitions("id", "start", "sequence_id", "offset")
        .mapInArrow(_merge_partition(capacity), schema)
    )
    return packed.where("not is_open").unionByName(merged).drop("is_open").withColumnRenamed("id", id_col)
