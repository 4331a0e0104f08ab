"""Line removal against a comparison of all lines with each other."""

from __future__ import annotations

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest

from ledgerlink.llm import lines, sets, text
from ledgerlink.llm.lines import SLOTS, distinct_ranked, line_words, remove_repeated_lines
from ledgerlink.llm.queries import line_repeats_removed
from ledgerlink.llm.sets import linked_sets
from ledgerlink.sources.tables import table_path


def brute(rows, threshold=0.8):
    """Texts without later matches; pairs are found through any common word."""
    having, sets, kept = {}, [], {}
    for doc, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        left, n, removed = [], 0, 0
        for line in (text or "").encode().split(b"\n"):
            words = frozenset(line.lower().split())
            if not words:
                left.append(line)
                continue
            n += 1
            shared = {}
            for w in words:
                for i in having.get(w, ()):
                    shared[i] = shared.get(i, 0) + 1
            if any(k >= threshold * (len(words) + len(sets[i]) - k) - 1e-9 for i, k in shared.items()):
                removed += 1
            else:
                left.append(line)
            if words not in kept.setdefault("sets", set()):
                kept["sets"].add(words)
                for w in words:
                    having.setdefault(w, []).append(len(sets))
                sets.append(words)
        kept[doc] = (n, removed, hashlib.sha256(b"\n".join(left)).hexdigest())
    del kept["sets"]
    return kept


def test_lines_match_brute_force(spark, sf0001):
    docs = spark.read.parquet(table_path(sf0001, "documents"))
    got = {r.doc_id: (r.n_lines, r.n_removed, r.kept_sha256) for r in line_repeats_removed(spark, sf0001).collect()}
    assert got == brute([(r.doc_id, r.text) for r in docs.collect()])


def test_similar_and_odd_lines(spark):
    words = [f"w{i}" for i in range(10)]
    near, far = " ".join([*words[:9], "x"]), " ".join([*words[:7], "x", "y", "z"])
    rows = [(1, " ".join(words) + "\n\n the of"), (2, near + "\n" + far), (3, None), (4, "the  OF\nthe of and\n \n"), (5, "a b c d e\na b c d\n" + "long " * 50_000)]
    rows += [(10 + i, " ".join([*words, f"own{i}"])) for i in range(900)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    got = {r.doc_id: (r.n_lines, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in remove_repeated_lines(docs).collect()}
    assert got == brute(rows)
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_only_very_long_words_are_hashed_one_by_one(monkeypatch):
    one_by_one = []
    monkeypatch.setattr(text, "hashes", lambda words: one_by_one.extend(words) or np.arange(len(words), dtype=np.uint64))
    long = b"seventeen-letters"
    texts = [b"a b\x00 b\n\n \x0b\n sixteen-letters! a", b"", long + b"\rb\n", b"nineteen\tsixteen-letters?"]
    words, counts, owner, place = line_words(texts)
    split = [(i, k, line.split()) for i, t in enumerate(texts) for k, line in enumerate(t.split(b"\n")) if line.split()]
    assert list(zip(owner, place, counts)) == [(i, k, len(line)) for i, k, line in split]
    flat = [w for *_, line in split for w in line]
    assert len(set(zip(flat, words.tolist()))) == len(set(flat)) == len(set(words.tolist()))
    assert one_by_one == [long]


def test_words_of_millions_of_lines_stay_apart():
    n = (1 << 22) + 3
    words = np.arange(n, dtype=np.uint64)[::-1] << np.uint64(35)
    line, found, rank = distinct_ranked(words, np.ones(n, np.int64), np.ones(SLOTS, np.uint8))
    assert (line == np.arange(n)).all() and (found == words).all() and not rank.any()


def test_texts_are_read_in_small_batches(spark):
    batches, large = (spark.sparkContext.accumulator(0) for _ in range(2))

    def watch(rows):
        for batch in rows:
            batches.add(1)
            large.add(int(batch.num_rows > 1_000))
            yield batch

    docs = spark.range(0, 3_000, 1, 1).selectExpr("id as doc_id", "'some words' as text")
    remove_repeated_lines(docs.mapInArrow(watch, docs.schema))
    assert batches.value >= 6 and large.value == 0


def test_texts_that_share_an_id_keep_their_own_lines(spark):
    near = " ".join(f"w{i}" for i in range(10))
    rows = [(1, f"same line here\n{near}"), (5, f"clean\nsame line here\n{near} x"), (5, "other words\nkeep this line\nand this"), (5, "short"),
            (None, "p q r\np q r"), (None, "u v w\nno repeat"), (None, "brief")]
    left = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in left) == sorted([rows[0][1], "clean", rows[2][1], "short", "p q r", rows[5][1], "brief"])


def test_only_frequent_words_are_looked_up(spark, monkeypatch):
    looked_up, join = [], sets.join_small

    def counted(left, right, *rest):
        looked_up.append(right.count())
        return join(left, right, *rest)

    monkeypatch.setattr(sets, "join_small", counted)
    rows = spark.range(700).selectExpr("id as set_id", "if(id < 500, -1, id div 2) as word")
    places, met = {}, set()
    for r in sets.deal_pairs(rows, "word", 100).collect():
        places.setdefault((r._bundle, r._cluster, r._a, r._b), set()).add(r.set_id)
    for ids in places.values():
        met.update(combinations(sorted(ids), 2))
    assert looked_up == [1]
    assert met == {*combinations(range(500), 2), *((i, i + 1) for i in range(500, 700, 2))}


def test_long_lines_with_half_their_words_in_common_are_not_compared(spark, monkeypatch):
    compared = []

    def counted(sets, threshold):
        compared.append(sets.count())
        return linked_sets(sets, threshold)

    monkeypatch.setattr(lines, "linked_sets", counted)
    rng = random.Random(9)
    common = " ".join(f"often{i}" for i in range(100))
    rows = [(i, " ".join(f"own{w}" for w in rng.sample(range(1_000), 100)) + f" {common}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_lines, r.n_removed, hashlib.sha256(r.text.encode()).hexdigest()) for r in remove_repeated_lines(docs).collect()}
    assert got == brute(rows) and sum(compared) < 10
