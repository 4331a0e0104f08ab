"""Exact copies and near duplicates against plain Python versions."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict

import numpy as np
import pytest

from ledgerlink.llm import sets
from ledgerlink.llm.exact import drop_exact_copies, exact_copies, with_digests
from ledgerlink.llm.near import drop_near_duplicates, near_duplicates
from ledgerlink.llm.queries import exact_copy_groups
from ledgerlink.sources.tables import table_path

SCHEMA = "doc_id long, text string, keep_id string, _id int"


def rows_of(spark, folder):
    return [(r.doc_id, r.text) for r in spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text").collect()]


def lower(text):
    return (text or "").encode().lower()


def shingle_set(text, n=5):
    words = lower(text).split()
    n = min(n, len(words))
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_links(rows, threshold=0.8):
    """Each row's linked rows, by comparing rows that share an n-gram."""
    sets = [shingle_set(t) for _, t in rows]
    having = defaultdict(list)
    for i, s in enumerate(sets):
        for g in s:
            having[g].append(i)
    empty = [i for i, s in enumerate(sets) if not s]
    links = []
    for i, s in enumerate(sets):
        near = {j for g in s for j in having[g]} if s else set(empty)
        links.append({j for j in near if j != i and (not s or len(s & sets[j]) >= threshold * len(s | sets[j]) - 1e-9)})
    return links


def brute_classes(rows):
    links, seen, found = brute_links(rows), {}, {}
    for i in range(len(rows)):
        if i in seen:
            continue
        group, stack = {i}, [i]
        while stack:
            for j in links[stack.pop()] - group:
                group.add(j)
                stack.append(j)
        least = min(rows[j][0] for j in group)
        seen.update(dict.fromkeys(group, least))
    for i, (doc, _) in enumerate(rows):
        found[doc] = (seen[i], len(links[i]))
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_copies_match_a_dictionary_of_texts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows, groups = rows_of(spark, folder), defaultdict(list)
    for doc, text in rows:
        groups[lower(text)].append(doc)
    want = {}
    for text, ids in groups.items():
        for doc in ids:
            want[doc] = (max(ids), len(ids), doc == max(ids), hashlib.sha256(text).hexdigest())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_copy_groups(spark, folder).collect()}
    assert got == want


def test_copies_of_odd_rows(spark):
    docs = spark.createDataFrame(
        [(1, None, "a", 1), (2, "", "b", 2), (3, "Ä ß", "c", 3), (4, "ä ß", None, 4), (5, "X" * 100_000, None, 5),
         (6, "x" * 100_000, None, 6), (7, "x" * 99_999 + "y", None, 7), (3, "Ä ß", "c", 3)], SCHEMA)
    got = sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(docs).collect())
    assert got == [(1, 2, 2, False), (2, 2, 2, True), (3, 3, 2, True), (3, 3, 2, True), (4, 4, 1, True),
                   (5, 6, 2, False), (6, 6, 2, True), (7, 7, 1, True)]
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 6, 7]
    assert exact_copies(docs.limit(0)).count() == 0


def test_only_texts_that_may_have_copies_are_hashed(spark):
    texts = ["a" * n for n in range(50)] + ["one", "two", "two", "b" * 90, "b" * 89 + "c"]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, part string, bits int")
    found = with_digests(docs, "text", "own")
    assert found.columns == [*docs.columns, "own"]
    # "aaa" and "one" share their length alone; the last two share length and beginning.
    assert sorted(r.doc_id for r in found.where("own is not null").collect()) == [51, 52, 53, 54]


def test_one_exact_copy_stays_whatever_the_ids(spark):
    rows = [(None, "copied"), (1, "Copied"), (None, "own"), (2, "own too"), (3, "copied"), (2, "copied"), (None, "twice"), (None, "Twice"), (3, "last")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.lower()) for r in left.collect()) == [(0, "own"), (0, "twice"), (2, "own too"), (3, "copied"), (3, "last")]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_classes_match_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(table_path(folder, "documents"))
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == brute_classes(rows_of(spark, folder))


def test_near_duplicates_of_odd_rows(spark):
    base = [f"w{i}" for i in range(60)]
    changed = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in range(0, 60, 59)]
    docs = spark.createDataFrame(
        [(1, " ".join(base), "a", 1), (2, changed[0].upper(), "b", 2), (3, changed[1], None, None), (4, None, None, 1),
         (5, " \n", None, 1), (6, "two words", None, 1), (7, "two  words", None, 1), (8, "two others", None, 1)], SCHEMA)
    got = {r.doc_id: (r.class_id, r.class_size, r.n_links) for r in near_duplicates(docs).collect()}
    assert got == {1: (1, 3, 2), 2: (1, 3, 2), 3: (1, 3, 2), 4: (4, 2, 1), 5: (4, 2, 1), 6: (6, 2, 1), 7: (6, 2, 1), 8: (8, 1, 0)}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 4, 6, 8]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_near_copy_stays_whatever_the_ids(spark):
    base = [f"w{i}" for i in range(60)]
    near = [" ".join([*base[:i], "other", *base[i + 1 :]]) for i in (0, 59)]
    rows = [(None, near[0]), (1, " ".join(base)), (1, near[1]), (1, "own"), (None, "own too"), (2, "twice"), (2, "twice"), (None, near[0])]
    left = drop_near_duplicates(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA))
    got = [(r.doc_id, len(r.text.split())) for r in left.collect()]
    assert sorted(got, key=str) == [(1, 1), (1, 60), (2, 1), (None, 2)]


def test_near_copies_are_found_among_texts_with_one_id(spark):
    rows = []
    for i in range(20):
        words = [f"t{i}w{j}" for j in range(60)]
        rows += [(7 if i % 2 else None, " ".join(words)), (7 if i % 2 else None, " ".join([*words[:-1], "other"]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.class_size, r.n_links) for r in found] == [(2, 1)] * 40


def test_only_candidates_are_compared(monkeypatch):
    rng, compared = np.random.default_rng(3), []
    own = [rng.integers(0, 2**63, n).astype(np.uint64) for n in (0, 1, 70, 5_000, 5_000, 300, 300)]
    own = [np.unique(s) for s in [*own, own[3][:4_100], own[5][1:]]]
    exact = sets.shared_elements

    def count(elements, a, b):
        compared.extend(zip(a, b))
        return exact(elements, a, b)

    monkeypatch.setattr(sets, "shared_elements", count)
    every = [(a, b) for b in range(len(own)) for a in range(b)]
    for pairs, similar in ((every, [(3, 7), (5, 8)]), ([(3, 7), (2, 4), (0, 1)], [(3, 7)]), ([], [])):
        candidates = np.zeros((len(own), len(own)), bool)
        for a, b in pairs:
            candidates[a, b] = candidates[b, a] = True
        links = sets.similar(own, candidates, 0.8)
        assert (links == links.T).all() and list(zip(*np.nonzero(np.triu(links)))) == similar
        assert len(compared) == len(pairs)
        compared.clear()


def test_a_large_group_spans_several_chunks(spark):
    """900 texts that differ in one word each: more than two chunks of one cluster."""
    base = [f"w{i}" for i in range(80)]
    rows = [(i, " ".join([*base[: i % 80], f"x{i}", *base[i % 80 + 1 :]])) for i in range(900)]
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_classes(rows)
