"""Grouping words that are spelling variants of a more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words are the pairs that a composition accepts: the minimal acceptor of the
vocabulary, a transducer that copies its input but for one edit, and the acceptor again.

The composition is split by the states in which an edit may begin.  All words that agree
outside a segment of their letters, and so can only differ inside it, share such a state
and are composed in one task.  At first the segment is the whole word.  Where too many
words agree, or the segment is long, it is halved, until every group is small.  The
place of the edit lies in exactly one segment, so each pair is found once.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import join_small, small_batches, utf8
from ledgerlink.sources.store import materialize

LETTERS = "a-zÀ-ÿ"
# Most words that one composition takes, and most letters in which they may differ.
GROUP_WORDS, SEGMENT_LETTERS = 4000, 16
_COUNTED_WORDS = 300_000


def word_counts(docs: DataFrame, min_letters: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``(word, n)`` for the words of all texts, lower-cased from A to Z, with how often they occur.

    A word is a whole run of the letters A to Z and U+00C0 to U+00FF.  A null text has
    none, repeated rows count again, and an empty table has no words.
    """
    pattern = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in utf8(batch.column(0)):
                counts.update(map(itemgetter(0), pattern.finditer(text.lower().decode())))
                if len(counts) > _COUNTED_WORDS:
                    yield rows()
                    counts.clear()
        yield rows()

    found = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptors:
    """Minimal acceptors of sets of equally long strings; equal states are one.

    A state maps each letter to the next state; state 0, the only final one, has none.
    """

    def __init__(self):
        self.states, self.numbers = [{}], {(): 0}
        self._shared, self._replaced, self._inserted = {}, {}, {}

    def initial(self, strings: list[str]) -> int:
        """The state that accepts ``strings``, which are sorted, different and equally long."""
        if not strings[0]:
            return 0
        ways = tuple((c, self.initial([s[1:] for s in same])) for c, same in groupby(strings, itemgetter(0)))
        if ways not in self.numbers:
            self.numbers[ways] = len(self.states)
            self.states.append(dict(ways))
        return self.numbers[ways]

    def shared(self, p: int, q: int) -> list[str]:
        """The strings that both states accept: what may follow the edit."""
        if not p or not q:
            return [""] if p == q else []
        key = (p, q) if p < q else (q, p)
        if key not in self._shared:
            a, b = self.states[p], self.states[q]
            self._shared[key] = [c + s for c in a.keys() & b.keys() for s in self.shared(a[c], b[c])]
        return self._shared[key]

    def replaced(self, p: int) -> list[tuple[str, str]]:
        """All pairs accepted from ``p`` that differ by one replaced letter."""
        if p not in self._replaced:
            ways = self.states[p].items()
            pairs = [(c + x, c + y) for c, t in ways for x, y in self.replaced(t)]
            pairs += [(c + s, d + s) for (c, t), (d, u) in combinations(ways, 2) for s in self.shared(t, u)]
            self._replaced[p] = pairs
        return self._replaced[p]

    def inserted(self, p: int, q: int, at_end: bool) -> list[tuple[str, str]]:
        """All pairs accepted from ``p`` and ``q`` of which the second has one more letter.

        It is the first letter in which they differ; ``at_end`` allows it to be the last.
        """
        key = (p, q, at_end)
        if key not in self._inserted:
            a, b = self.states[p], self.states[q]
            pairs = [(c + x, c + y) for c in a.keys() & b.keys() for x, y in self.inserted(a[c], b[c], at_end)]
            if p or at_end:
                pairs += [(s, c + s) for c, t in b.items() for s in self.shared(p, t) if s[:1] != c]
            self._inserted[key] = pairs
        return self._inserted[key]


def near_pairs(short: list[str], long: list[str], at_end: bool) -> Iterator[tuple[str, str]]:
    """Pairs among ``short``, and between it and ``long``, whose strings have one more letter."""
    if short:
        acceptors = Acceptors()
        first = acceptors.initial(sorted(short))
        yield from acceptors.replaced(first)
        if long:
            yield from acceptors.inserted(first, acceptors.initial(sorted(long)), at_end)


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each group, its words with how many near ones they have there and the most frequent of these."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    out: list[tuple] = []
    names = ["word", "n", "n_near", "near_n", "near"]
    kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    whole = lambda: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    for _, group in groupby(rows(), itemgetter(0)):
        group = list(group)
        if len(group) < 2:
            continue
        _, _, _, size, first, last, _ = group[0]
        words = [{}, {}]
        for _, word, n, _, _, _, extra in group:
            words[extra][word[first : last + extra]] = (word, n)
        found: dict[tuple, list] = defaultdict(lambda: [0, (0, "")])
        for x, y in near_pairs(list(words[0]), list(words[1]), last == size):
            one, other = words[0][x], words[len(y) - len(x)][y]
            for (word, n), (near, near_n) in ((one, other), (other, one)):
                entry = found[word, n]
                entry[0] += 1
                entry[1] = min(entry[1], (-near_n, near))
        out.extend((word, n, count, -best[0], best[1]) for (word, n), (count, best) in found.items())
        if len(out) > 50_000:
            yield whole()
            out.clear()
    if out:
        yield whole()


def _groups(words: DataFrame, most_words: int, most_letters: int) -> DataFrame:
    """``words`` once for each segment in which an edit may lie, keyed by what lies outside it.

    ``size`` is the length of a pair's shorter word, ``extra`` what this word has more.
    """
    size, first, last, extra = (F.col(c) for c in ("size", "first", "last", "extra"))
    outside = F.concat(F.substring("word", F.lit(1), first), F.substring(F.col("word"), last + extra + 1, size - last))
    key = F.concat_ws(":", size, first, last, outside)
    columns = ["key", "word", "n", "size", "first", "last", "extra"]
    rows = words.withColumn("extra", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns(
        {"size": F.length("word") - extra, "first": F.lit(0), "last": F.length("word") - extra}
    )
    rows, done = rows.where("size > 0"), []
    while True:
        rows = rows.withColumn("key", key).select(columns)
        count, letters = F.count(F.lit(1)), F.max(last - first)
        large = (count > most_words) | (letters > most_letters)
        crowded = materialize(rows.groupBy("key").agg((large & (count > 1) & (letters > 1)).alias("large")).where("large").select("key"))
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, done, rows)
        done.append(join_small(rows, crowded, "key", "left_anti"))
        middle = F.floor((first + last) / 2).cast("int")
        halves = F.array(F.struct(first.alias("first"), middle.alias("last")), F.struct(middle.alias("first"), last.alias("last")))
        split = join_small(rows, crowded, "key", "left_semi").withColumn("half", F.explode(halves))
        rows = materialize(split.withColumns({"first": F.col("half.first"), "last": F.col("half.last")}).drop("half"))


def spelling_variants(
    words: DataFrame, ratio: int = 10, group_words: int = GROUP_WORDS, segment_letters: int = SEGMENT_LETTERS
) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of a table ``(word, n)``.

    ``form`` is the most frequent of the ``n_near`` near words, the least in code-point
    order among equals, if it is at least ``ratio`` times as frequent, and else null.
    ``root`` is the last word reached by following forms, the word itself if it has none.
    Words that are null or empty are left out; of a repeated word the counts add up.
    """
    given = words.where("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    # The words are mostly counted in this step, from whole texts.
    with small_batches(words.sparkSession):
        given = materialize(given)
    near = _groups(given, group_words, segment_letters).repartition("key").sortWithinPartitions("key")
    found = near.mapInArrow(_compose, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    joined = (
        found.unionByName(given.withColumn("n_near", F.lit(0).cast("long")), allowMissingColumns=True)
        .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
    )
    frequent = -F.col("best.less") >= ratio * F.col("n")
    formed = materialize(joined.select(
        "word", "n", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")
    ))
    # Forms are ever more frequent, so the chains end; each round doubles the steps taken.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("_word"), F.col("root").alias("_next"))
        links = materialize(
            links.join(ahead, F.col("root") == F.col("_word"), "left")
            .select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved"))
        )
        if links.where("moved").isEmpty():
            break
    return formed.join(links.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
