"""Leaked benchmark items against a set of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerlink.llm.leaks import find_leaks
from ledgerlink.llm.queries import benchmark_leaks
from ledgerlink.sources.tables import table_path

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [(m[0], m.start(), m.end()) for m in WORD.finditer(lowered)]


def brute_leaks(docs, items, size=10):
    """Each document's words, hit words, items and leaked passages, by looking up every window."""
    windows = defaultdict(set)
    for name, text in items:
        words = [w for w, _, _ in words_of(text)]
        for i in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[i : i + size])].add("" if name is None else str(name))
    lengths = {len(w) for w in windows}
    found = []
    for doc, text in docs:
        words, hit, names = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if owners := windows.get(tuple(w for w, _, _ in words[i : i + n])):
                    hit.update(range(i, i + n))
                    names |= owners
        spans = []
        for i in sorted(hit):
            if i - 1 in hit:
                start, _, n = spans.pop()
                spans.append((start, words[i][2], n + 1))
            else:
                spans.append((words[i][1], words[i][2], 1))
        found.append((doc, len(words), len(hit), sorted(names), spans))
    return found


def leaks(docs, items, **options):
    rows = find_leaks(docs, items, **options).collect()
    return sorted(((r[0], r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in rows), key=repr)


@pytest.mark.parametrize("automaton_bytes", [10_000_000, 300])
def test_built_rows(spark, automaton_bytes):
    rng = random.Random(3)
    vocabulary = ["one", "Two", "three", "vier", "fünf", "sechs", "7", "a", "b"]
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(n)) for i, n in enumerate([3, 9, 10, 11, 14, 25, 60, 5])]
    items += [(None, "an item without an id that is quite long and clear"), (8, None), (9, " .,- "), (6, items[6][1]), (10, items[5][1])]
    docs = [(i, say(rng.randrange(200))) for i in range(30)]
    docs += [(100 + i, f"{say(3)}... {(t or '').upper()}!\n«{say(4)}»") for i, (_, t) in enumerate(items)]
    docs += [(5, None), (5, ""), (None, items[4][1]), (None, items[4][1]), (200, "aba " * 10), (201, f"{say(400_000)} {items[6][1]}")]
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], "doc_id long, text string, items string, _text string")
    benchmark = spark.createDataFrame([(*i, "z") for i in items], "item_id long, text string, name string")
    found = leaks(table, benchmark, automaton_bytes=automaton_bytes)
    assert found == sorted(brute_leaks(docs, items), key=repr)
    assert leaks(table.limit(0), benchmark) == []
    assert all(r[2] == 0 and not r[3] for r in leaks(table, benchmark.limit(0)))


def test_documents(spark, sf001):
    read = lambda name, key: [(r[0], r[1]) for r in spark.read.parquet(table_path(sf001, name)).select(key, "text").collect()]
    expected = [
        (doc, n, hit, len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), hit > 0)
        for doc, n, hit, names, _ in brute_leaks(read("documents", "doc_id"), read("benchmark", "item_id"))
    ]
    assert sorted(map(tuple, benchmark_leaks(spark, sf001).collect())) == sorted(expected)
    assert any(r[-1] for r in expected)
