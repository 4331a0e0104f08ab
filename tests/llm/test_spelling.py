"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from ledgerlink.llm.spelling import near_pairs, spelling_variants, word_counts


def near(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1 :] == x for i in range(len(y)))


def all_pairs(counts, ratio=10):
    found = {}
    for word, n in counts.items():
        others = [(-counts[w], w) for w in counts if near(word, w)]
        best = min(others, default=(0, None))
        form = best[1] if others and -best[0] >= ratio * n else None
        found[word] = (form, n, len(others), -best[0] if form else None)

    def root(word):
        return word if found[word][0] is None else root(found[word][0])

    return sorted((w, form, root(w), *rest) for w, (form, *rest) in found.items())


def test_composition_finds_each_pair_once():
    rng = random.Random(1)
    short = {"".join(rng.choices("abc", k=5)) for _ in range(90)}
    long = {"".join(rng.choices("abc", k=6)) for _ in range(200)}
    pairs = [tuple(sorted(p)) for p in near_pairs(list(short), list(long), True)]
    expected = {tuple(sorted((x, y))) for x in short for y in short | long if near(x, y)}
    assert len(pairs) == len(set(pairs)) and set(pairs) == expected


@pytest.mark.parametrize("group_words, segment_letters", [(4000, 16), (5, 16), (4000, 2), (2, 1)])
def test_variants(spark, group_words, segment_letters):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randrange(1, 9))) for _ in range(400)} | {"x" * 3000, "x" * 2999, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: 10 ** rng.randrange(6) * rng.randrange(1, 3) for w in words}
    table = spark.createDataFrame([(w, n, "k") for w, n in counts.items()] + [(None, 5, "k"), ("", 5, "k")], "word string, n long, key string")
    found = spelling_variants(table, group_words=group_words, segment_letters=segment_letters)
    assert sorted(map(tuple, found.collect())) == all_pairs(counts)


def test_repeated_words_add_up_and_empty_tables_stay_empty(spark):
    table = spark.createDataFrame([("letter", 6), ("letter", 6), ("lettr", 1)], "word string, n long")
    assert sorted(map(tuple, spelling_variants(table).collect())) == [
        ("letter", None, "letter", 12, 1, None), ("lettr", "letter", "letter", 1, 1, 12),
    ]
    assert spelling_variants(table.limit(0)).collect() == []


def test_word_counts(spark):
    texts = ["Straße STRASSE straße", "ÀÉÎõüÿß àéîõüÿß", None, "", "abcdefg1abcdefg-abcdefgh", "abcdef " * 9, "ŝabcdefgŝ", "z" * 70_000 + " " + "z" * 70_000]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lowered for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) > 6)
    assert dict(map(tuple, word_counts(table).collect())) == {w: n for w, n in counts.items() if n > 1}


def test_texts_are_counted_in_small_batches(spark):
    def batch_sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"word": ["large" if batch.num_rows > 1_000 else "small"], "n": [1]})

    words = spark.range(0, 3_000, 1, 1).mapInArrow(batch_sizes, "word string, n long")
    assert [(r.word, r.n) for r in spelling_variants(words).collect()] == [("small", 3)]
