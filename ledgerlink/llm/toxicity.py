"""Toxicity by a chain of classifiers.

The categories are predicted one after the other.  Each category has a logistic
model over the presence of words, and every later model also sees the
probabilities of the earlier categories.  For its training these are
out-of-fold predictions, so that a later model learns how far it can trust an
earlier one on documents that one hasn't seen.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import utf8

# ASCII letters in lower case, other ASCII characters as spaces, UTF-8 bytes as they are.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))
FOLDS = 5


def vocabulary_words(text: bytes) -> set[bytes]:
    """The distinct words of ``text``, without case, digits and punctuation."""
    return set(text.translate(_LETTERS).split())


@dataclass
class LinearModel:
    """A logistic model over the presence of words and earlier probabilities."""

    words: list[int]
    weights: np.ndarray
    bias: float

    def probability(self, present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        """Probabilities for rows of word presence and of earlier categories' probabilities."""
        x = np.hstack([present[:, self.words], earlier])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit_linear(present: np.ndarray, earlier: np.ndarray, y: np.ndarray, words: int, ridge: float = 0.1) -> LinearModel:
    """Fit the ``words`` words that tell ``y`` apart best, by Newton's method."""
    n, positive = len(y), max(1.0, float(y.sum()))
    seen, with_y = present.sum(0), present[y > 0].sum(0)
    expected = seen * positive / n
    gain = (with_y - expected) ** 2 / np.maximum(expected * (1 - seen / (n + 1)), 1e-9)
    best = sorted(np.argsort(-gain, kind="stable")[:words].tolist())
    x = np.hstack([present[:, best], earlier, np.ones((n, 1))]).astype(np.float64)
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * w
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return LinearModel(best, w[:-1], float(w[-1]))


@dataclass
class ToxicityChain:
    """Models for the categories, in order, over one vocabulary."""

    categories: list[str]
    vocabulary: dict[bytes, int]
    models: list[LinearModel]

    def presence(self, texts: Iterable[set[bytes]], n: int) -> np.ndarray:
        """One row for each of the ``n`` texts' words, one column per word of the vocabulary."""
        found, known = np.zeros((n, len(self.vocabulary)), np.uint8), self.vocabulary.keys()
        for row, words in zip(found, texts):
            row[[self.vocabulary[w] for w in words & known]] = 1
        return found

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one column per category."""
        present, earlier = self.presence(map(vocabulary_words, texts), len(texts)), np.zeros((len(texts), 0))
        for model in self.models:
            earlier = np.hstack([earlier, model.probability(present, earlier)[:, None]])
        return earlier


def _word_column(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in texts:
        words = [list(vocabulary_words(t)) for t in utf8(column)]
        yield pa.array(words, pa.list_(pa.binary()))


def _presence_column(chain: ToxicityChain):
    """One bit per word of the vocabulary, so that the sample's rows stay small."""

    def presence(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = chain.presence(map(set, column.to_pylist()), len(column))
            yield pa.array([row.tobytes() for row in np.packbits(found, axis=1)], pa.binary())

    return F.arrow_udf(presence, "binary")


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    id_col: str = "doc_id",
    text_col: str = "text",
    sample_rows: int = 20_000,
    vocabulary_size: int = 1_000,
    words_per_model: int = 100,
) -> ToxicityChain:
    """Fit the chain on at most ``sample_rows`` labelled documents.

    ``labels`` has the id and a 0/1 column per category; rows with a null label
    aren't used, and of rows that repeat an id one is.  The sample is the ids
    with the smallest hashes.  The vocabulary has equal shares of the words that
    tell each category apart best.  A chain fitted without any labelled document
    gives every text the probability 0.
    """
    complete = labels.dropna(subset=[id_col, *categories]).dropDuplicates([id_col])
    sample = complete.orderBy(F.xxhash64(id_col), id_col).limit(sample_rows).select(
        F.col(id_col).alias("_id"), *(F.col(c).cast("int").alias(f"_y{i}") for i, c in enumerate(categories))
    )
    words = F.arrow_udf(_word_column, "array<binary>")
    labelled = (
        docs.select(F.col(id_col).alias("_doc"), F.col(text_col).cast("string").alias("_text"))
        .join(F.broadcast(sample), F.col("_doc") == F.col("_id"))
        .select("_id", *sample.columns[1:], words("_text").alias("_words"))
        .dropDuplicates(["_id"])
    )
    # Near copies of one text would make its words look telling; texts that agree in
    # four MinHash values of their words count once.
    outline = F.array(*(F.array_min(F.transform("_words", lambda w, k=k: F.xxhash64(w, F.lit(k)))) for k in range(4)))
    labelled = labelled.withColumn("_outline", outline).dropDuplicates(["_outline"]).persist()
    n = labelled.count()
    if not n:
        empty = LinearModel([], np.zeros(0), -30.0)
        return ToxicityChain(list(categories), {}, [LinearModel([], np.zeros(i), empty.bias) for i in range(len(categories))])
    # A word's gain for a category is how far its count there is from an even spread.
    ys = [f"_y{i}" for i in range(len(categories))]
    shares = labelled.agg(*(F.avg(y) for y in ys)).first()
    spread = [F.pow(F.sum(y) - F.count(F.lit(1)) * s, 2) / F.count(F.lit(1)) for y, s in zip(ys, shares)]
    counted = (
        labelled.select(*ys, F.explode("_words").alias("word")).groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"), *(s.alias(f"gain{i}") for i, s in enumerate(spread))).where("n >= 3")
    )
    chosen = set()
    for i in range(len(categories)):
        best = counted.orderBy(F.desc(f"gain{i}"), "word").limit(vocabulary_size // len(categories))
        chosen.update(bytes(r.word) for r in best.select("word").collect())
    chain = ToxicityChain(list(categories), {w: i for i, w in enumerate(sorted(chosen))}, [])
    rows = labelled.select("_id", *ys, _presence_column(chain)("_words").alias("bits")).orderBy("_id").collect()
    labelled.unpersist()

    bits = np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -(-len(chosen) // 8))
    present = np.unpackbits(bits, axis=1, count=len(chosen))
    fold, earlier = np.arange(len(rows)) % FOLDS, np.zeros((len(rows), 0))
    for y in (np.array([r[c] for r in rows], float) for c in ys):
        chain.models.append(fit_linear(present, earlier, y, words_per_model))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS):
            ours, rest = fold == k, fold != k
            if ours.any() and rest.any():
                unseen[ours] = fit_linear(present[rest], earlier[rest], y[rest], words_per_model).probability(present[ours], earlier[ours])
        earlier = np.hstack([earlier, unseen[:, None]])
    return chain


def category_probabilities(chain: ToxicityChain, text: Column) -> Column:
    """A struct with the probability of each category for ``text``; null texts are empty."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [np.zeros((0, len(chain.models)))]
            for i in range(0, len(column), 1_000):
                found.append(chain.probabilities(utf8(column[i : i + 1_000])))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.vstack(found).T.copy()], chain.categories)

    return F.arrow_udf(score, ", ".join(f"`{c}` double" for c in chain.categories))(text.cast("string"))
