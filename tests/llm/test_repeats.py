"""Repeated strings against a dictionary of all windows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlink.llm import repeats, text
from ledgerlink.llm.queries import repeated_strings_removed
from ledgerlink.llm.repeats import remove_repeats
from ledgerlink.llm.text import is_small, join_small
from ledgerlink.sources.store import materialize
from ledgerlink.sources.tables import table_path


def brute(rows, width=100):
    seen, want = set(), {}
    for doc, text in sorted(rows):
        text = (text or "").encode()
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - width + 1):
            key = text[i : i + width]
            if key in seen:
                gone[i : i + width] = True
            seen.add(key)
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        want[doc] = (len(text), len(text) - len(kept), spans, hashlib.sha256(kept).hexdigest())
    return want


def test_matches_a_dictionary_of_windows(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(table_path(sf0001, "documents")).collect()]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_strings_removed(spark, sf0001).collect()}
    assert got == brute(rows)


def test_overlaps_runs_and_several_shards(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2_000)
    rng = random.Random(4)
    passage = "".join(rng.choice("abcdé ") for _ in range(400))
    rows = [(i, "".join(rng.choice("xyz ") for _ in range(rng.randrange(90))) + passage[i * 7 : i * 7 + 180] + str(i)) for i in range(40)]
    rows += [(50, "a" * 350), (51, "b" + "a" * 120), (52, None), (53, ""), (54, passage[:99]), (55, passage[:99] * 3), (56, "ab" * 150)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == brute(rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_a_passage_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CORE_STRETCHES", 3)
    rng = random.Random(5)
    passage = "".join(rng.choice("abcdé ") for _ in range(230))
    around = ["".join(rng.choice("xyz ") for _ in range(80)) for _ in range(60)]
    rows = [(i, around[i % 23] + passage + around[i]) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == brute(rows)


def test_places_of_many_repeats_are_not_copied_to_every_executor(spark, monkeypatch, capsys):
    monkeypatch.setattr(text, "BROADCAST_BYTES", 3_000)
    few = spark.range(20).select("id", F.array(F.lit(1)).alias("places"))
    many = spark.range(20).select("id", F.sequence(F.lit(1), F.lit(500)).alias("places"))
    assert is_small(few) and not is_small(many)

    def plan(right):
        join_small(spark.range(5), right, "id").explain("extended")
        return capsys.readouterr().out

    assert "strategy=broadcast" in plan(few) and "strategy=broadcast" not in plan(many)
    rng = random.Random(6)
    passage = "".join(rng.choice("abcdé ") for _ in range(900))
    docs = spark.createDataFrame([(i, passage[i:] + str(i)) for i in range(30)], "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == brute([tuple(r) for r in docs.collect()])


def test_anchors_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(7)
    passage = bytes(rng.choices(b"abcd", k=700))
    text = passage + b"x" * 300 + passage
    whole = repeats.anchors(text)
    monkeypatch.setattr(repeats, "_BLOCK", 130)
    assert all(np.array_equal(a, b) for a, b in zip(repeats.anchors(text), whole, strict=True))
    # Places far enough from the ends have the same surroundings in both copies of the passage.
    place, anchor, snippet = (c.tolist() for c in whole)
    first = {p: (a, s) for p, a, s in zip(place, anchor, snippet) if 64 <= p < 600}
    second = {p - 1_000: (a, s) for p, a, s in zip(place, anchor, snippet) if 1_064 <= p < 1_600}
    assert first and first == second


def test_copies_are_found_without_storing_their_bytes(spark, monkeypatch):
    stored = []

    def counted(table, *args):
        table = materialize(table, *args)
        if "content" in table.columns:
            stored.append(table.count())
        return table

    monkeypatch.setattr(repeats, "materialize", counted)
    rng = random.Random(8)
    passage = "".join(rng.choices("abcdé ", k=500))
    rows = [(i, passage) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in remove_repeats(docs).collect()}
    assert got == brute(rows) and sum(stored) == 0
