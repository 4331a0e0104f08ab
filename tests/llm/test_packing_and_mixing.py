"""Packed pieces give back every document's ids; the mix meets its targets."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from ledgerlink.llm.mixing import mix_sources, mixed_documents
from ledgerlink.llm.packing import pack_documents
from ledgerlink.llm.queries import packed_pieces, source_mix
from ledgerlink.sources.tables import table_path

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def ids_of(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return [e.ids + [1] for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def check_pieces(pieces, want):
    """``want``: the ids of each document, as often as it occurs."""
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert docs.keys() == want.keys()
    for doc, found in docs.items():
        at = 0
        for p in sorted(found, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(want[doc])
            part = np.array(want[doc][at : at + p.length], "<u4").tobytes()
            assert p.ids_crc32 == zlib.crc32(part)
            at += p.length
        assert at == len(want[doc])
    for found in sequences.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 2048
    return len(sequences)


def test_pieces_round_trip(spark, sf001):
    rows = spark.read.parquet(table_path(sf001, "documents")).select("doc_id", "text").collect()
    want = dict(zip((r.doc_id for r in rows), ids_of([r.text for r in rows])))
    sequences = check_pieces(packed_pieces(spark, sf001).collect(), want)
    assert sequences * 2048 < 1.01 * sum(map(len, want.values())) + 2048


def test_open_windows_and_odd_texts(spark):
    """Few open windows, so that the fullest has to be closed again and again."""
    texts = [None, "", " ", "an end<|endoftext|>. <|ENDOFTEXT|> <|startoftext|>", "<|endoftext|> it's 1234 … Ünïcode é  x", "word " * 30_000, *("ab cd " * (i * 37 % 900) for i in range(300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    pieces = pack_documents(docs, VOCABULARY, open_windows=8)
    pieces = pieces.selectExpr("*", "crc32(ids) as ids_crc32")
    check_pieces(pieces.collect(), dict(enumerate(ids_of(texts))))
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def shared_out(sizes, weights=(5, 2, 1), most=3):
    """Targets by resharing the excess until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def check_mix(docs, mixed):
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs}
    source = {r.doc_id: r.source for r in docs}
    sizes = Counter()
    for doc, n in size.items():
        sizes[source[doc]] += n
    target, taken = shared_out(dict(sizes)), Counter()
    assert sorted(r.doc_id for r in mixed) == sorted(size)
    for r in mixed:
        assert r.size == size[r.doc_id] and r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - target[source[r.doc_id]]) < 1e-6 * max(1, r.target)
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    assert all(abs(taken[s] - target[s]) <= 0.51 for s in sizes)


def test_targets_are_met_to_the_word(spark, sf001, odd):
    for folder in (sf001, odd):
        docs = spark.read.parquet(table_path(folder, "documents")).collect()
        check_mix(docs, source_mix(spark, folder).collect())


def test_uneven_sources(spark):
    rows = [(i, "w " * (i % 50), "big") for i in range(3_000)]
    rows += [(3_000 + i, "w " * 9, s) for i, s in enumerate(["a", "b", None, "é", "z", None])] + [(4_000, None, "none"), (4_001, " ", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mix_sources(docs).collect()
    check_mix(docs.collect(), first)
    assert sorted(first) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(docs.limit(0)).count() == 0
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert mixed_documents(docs).columns == docs.columns
    assert copies[3_000] == 3 and copies[4_000] == 1
