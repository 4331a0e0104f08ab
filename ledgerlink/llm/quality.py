"""Document quality by weak supervision.

Rules look at a text's measures and vote for good or bad quality, or abstain.
How far each rule can be trusted isn't given: expectation maximisation estimates
it from how the rules agree over all documents, and a document's verdict is the
posterior probability of good quality.  Rules have three votes each, so all
documents fall into a fixed number of vote patterns, and the estimation works on
the counts of these.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlink.llm.text import shingles, utf8
from ledgerlink.sources.store import materialize

WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_CAPITALS = bytes(range(65, 91))
_PUNCTUATION = string.punctuation.encode()

# What a rule measures, and the bounds of a good and of a bad value: at most the first is
# good and at least the second is bad, or the other way round where the second is lower.
RULES = {
    "symbols per word": (0.02, 0.1),
    "share of capitals": (0.15, 0.4),
    "exclamation marks per word": (0.02, 0.1),
    "punctuation marks per word": (0.3, 0.45),
    "share of repeated passages": (0.05, 0.2),
    "share of repeated lines": (0.01, 0.3),
    "share of the commonest word": (0.2, 0.3),
    "words": (20, 9),
}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of five that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    windows = shingles(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), WINDOW)
    _, kind, count = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(count[kind] > 1)
    starts[again] += 1
    starts[again + WINDOW] -= 1
    return int((np.cumsum(starts) > 0).sum())


def measure(text: bytes) -> tuple[list[int], list[float]]:
    """The measures of ``text``, and the values that the rules judge."""
    words = text.split()
    n, joined = len(words), b"".join(words)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    symbols = len(text) - len(text.translate(None, b"#*$%&|<>"))
    repeats, dup_lines = repeated_words(words), len(lines) - len(set(lines))
    chars = len(joined.decode())
    capitals = len(joined) - len(joined.translate(None, _CAPITALS))
    marks = len(joined) - len(joined.translate(None, _PUNCTUATION))
    commonest = Counter(words).most_common(1)[0][1] if n else 0
    values = [symbols, capitals * n / max(1, chars), joined.count(b"!"), marks, repeats, dup_lines * n / max(1, len(lines)), commonest if n >= 20 else 0]
    return [n, chars, symbols, dup_lines, repeats], [*(v / max(1, n) for v in values), n]


def votes(values: np.ndarray) -> np.ndarray:
    """For rows of rule values 2 (good), 0 (bad) or 1 (abstains)."""
    good, bad = np.array(list(RULES.values()), float).T
    sign = np.where(good <= bad, 1, -1)
    return 1 + (values * sign <= good * sign).astype(int) - (values * sign >= bad * sign)


def _measured(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    power = 3 ** np.arange(len(RULES))
    for column in texts:
        found = [measure(t) for t in utf8(column)]
        counts = np.array([m for m, _ in found], np.int64).reshape(-1, len(MEASURES))
        pattern = votes(np.array([v for _, v in found]).reshape(-1, len(RULES))) @ power
        yield pa.StructArray.from_arrays([*(pa.array(c) for c in counts.T.copy()), pa.array(pattern, pa.int64())], [*MEASURES, "pattern"])


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """The probability of good quality for each vote pattern.

    Each rule has two rates: how often its vote is good on good documents, and bad
    on bad ones.  A good document hardly ever breaks a rule, while a bad one breaks
    one or two and passes the others.  The rates start and, by the weight of a
    hundredth of all documents, are held at such values, and no rule is expected to
    see more than half of all bad documents; so one common fault can't make
    documents with another fault look good.
    """
    vote = patterns[:, None] // 3 ** np.arange(len(RULES)) % 3
    total, share = counts.sum(), 0.8
    start, most = np.array([[0.3], [0.98]]), np.array([[0.5], [0.999]])
    right = np.repeat(start, len(RULES), axis=1)
    held = 0.01 * total
    for _ in range(rounds):
        logs = []
        for k, prior in enumerate((1 - share, share)):
            agrees, against = vote == 2 * k, vote == 2 - 2 * k
            logs.append(np.log(prior) + agrees @ np.log(right[k]) + against @ np.log(1 - right[k]))
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -50, 50)))
        for k, weight in enumerate((counts * (1 - good), counts * good)):
            agree, against = weight @ (vote == 2 * k), weight @ (vote == 2 - 2 * k)
            right[k] = np.clip((agree + start[k] * held) / (agree + against + held), 0.01, most[k])
        share = float(np.clip((counts @ good + 0.8 * held) / (total + held), 0.01, 0.99))
    return good


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``id``, the measures, ``quality`` (posterior probability) and ``good`` for every row.

    Null texts have no words.  Repeated rows are judged alike, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    found = docs.select(F.col(id_col).alias("_id"), F.arrow_udf(_measured, ", ".join(f"{c} long" for c in (*MEASURES, "pattern")))(F.col(text_col).cast("string")).alias("m"))
    found = materialize(found.select("_id", "m.*"))
    seen = found.groupBy("pattern").count().orderBy("pattern").collect()
    patterns, counts = (np.array([r[i] for r in seen], np.int64) for i in (0, 1))
    good = posteriors(patterns, counts) if len(seen) else []
    table = spark.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good)], "pattern long, quality double")
    return found.join(F.broadcast(table), "pattern").select(
        F.col("_id").alias(id_col), *MEASURES, "quality", (F.col("quality") >= least).alias("good")
    )
