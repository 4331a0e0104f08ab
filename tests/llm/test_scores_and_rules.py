"""Language-model scores, quality votes and URL verdicts against plain versions."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlink.llm.ppm import code_lengths, score_texts
from ledgerlink.llm.quality import judge_quality
from ledgerlink.llm.queries import language_model_scores, quality_verdicts, url_filter
from ledgerlink.llm.urls import url_verdicts
from ledgerlink.sources.tables import table_path


def documents(spark, folder):
    return spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text").collect()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores(spark, request, folder):
    folder = request.getfixturevalue(folder)
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b""] for r in documents(spark, folder)}
    held_out = {d: zlib.crc32(str(d).encode()) % 5 == 1 for d in tokens}
    c = Counter(t for d, ts in tokens.items() if not held_out[d] for t in ts)
    n, v = sum(c.values()), len(c)
    texts = {d: (r.text or "").encode().lower() + b"\0" for d, r in ((r.doc_id, r) for r in documents(spark, folder))}
    seen = np.bincount(np.frombuffer(b"".join(t for d, t in texts.items() if not held_out[d]), np.uint8), minlength=256) + 0.5
    plain, unseen = np.log10(seen / seen.sum()), 0.0
    for r in language_model_scores(spark, folder).collect():
        ts = tokens.pop(r.doc_id)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held_out[r.doc_id], len(ts), sum(t in c for t in ts), n)
        assert r.base_score == pytest.approx(sum(log10((c[t] + 0.5) / (n + 0.5 * (v + 1))) for t in ts))
        unseen += r.score if r.held_out else 0
    assert not tokens
    # Held-out texts cost far less than with the training texts' byte frequencies alone.
    assert unseen > 0.7 * sum(plain[b] for d, t in texts.items() if held_out[d] for b in t)


def test_code_lengths_are_probabilities():
    rng = np.random.default_rng(3)
    # The last two bytes before the predicted one are the same; those before them vary.
    contexts = np.unique(rng.integers(0, 4, (500, 3)) @ [1 << 32, 1 << 24, 1 << 16]) + 0x6162
    grams = (contexts[:, None] << 8) + np.arange(256)
    counts = rng.integers(1, 50, grams.shape) * (rng.random(grams.shape) < 0.05)
    counts[::5] = 0
    pairs = rng.integers(0, 9, (256, 256)) * (np.arange(256) < 200)
    pairs[0x62] = counts.sum(0) * (np.arange(256) < 200) + pairs[0x62]
    counts[:, 200:] = 0
    lengths = code_lengths(grams.reshape(-1), counts.reshape(-1), pairs)
    assert np.allclose((10.0**lengths).reshape(-1, 256).sum(1), 1, atol=1e-9)


def brute_code_length(counts, text):
    """Prediction from the longest of up to five bytes before, with exclusion, byte by byte."""
    total, text = 0.0, b"\0" * 5 + text + b"\0"
    for i in range(5, len(text)):
        ruled_out = set()
        for k in range(5, -1, -1):
            left = {b: n for b, n in counts[text[i - k : i]].items() if b not in ruled_out}
            if not left:
                continue
            whole = sum(left.values()) + len(left)
            if text[i] in left:
                total += log10(left[text[i]] / whole)
                break
            total += log10(len(left) / whole)
            ruled_out |= set(left)
        else:
            total -= log10(256 - len(ruled_out))
    return total


def test_scores_follow_all_contexts_of_five_bytes(spark):
    """Texts in a rare script, made up for the test, among many others."""
    common = [bytes(33 + (i * j * j + j) % 90 for j in range(1, 200)).decode() for i in range(60)]
    rare = "στην αρχή ήταν ο λόγος και ο λόγος ήταν προς τον θεό"
    rows = [(i, t, False) for i, t in enumerate([*common, rare])] + [(100, rare[8:40], True), (101, "ñ" + common[3][5:90], True), (102, None, True)]
    counts = defaultdict(Counter)
    for _, text, held_out in rows:
        padded = b"\0" * 5 + (text or "").encode().lower() + b"\0"
        for i in range(5, len(padded)):
            for k in range(0 if held_out else 6):
                counts[padded[i - k : i]][padded[i]] += 1
    docs = spark.createDataFrame(rows, "doc_id long, text string, base boolean")
    got = {r.doc_id: r.score for r in score_texts(docs, F.col("base")).collect()}
    assert got == {d: pytest.approx(brute_code_length(counts, (t or "").encode().lower()), rel=1e-5) for d, t, _ in rows}
    # What was learnt of the rare script predicts it far better than its bytes' shares alone.
    assert got[100] > -0.5 * len(rare[8:40].encode())


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, True), (2, "", False), (3, "ab AB ü", False), (4, "x" * 3_000_000, True), (4, "ab", None), (None, "ab", True)], "doc_id long, text string, base boolean")
    got = score_texts(docs, F.col("base")).collect()
    assert len(got) == 6 and all(np.isfinite([r.score, r.base_score]).all() and r.score < 0 for r in got)
    assert score_texts(docs.limit(0), F.col("base")).count() == 0
    nothing_learnt = score_texts(docs, F.lit(True)).collect()
    assert all(r.n_known == 0 and r.train_tokens == 0 and r.score < 0 for r in nothing_learnt)


def brute_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    again = {j for i, w in enumerate(windows) if count[w] > 1 for j in range(i, i + 5)}
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality(spark, request, folder):
    folder = request.getfixturevalue(folder)
    texts = {r.doc_id: r.text for r in documents(spark, folder)}
    labels = {r.doc_id: r.quality for r in spark.read.parquet(table_path(folder, "labels")).collect()}
    found = quality_verdicts(spark, folder).collect()
    assert len(found) == len(texts)
    right = total = 0
    for r in found:
        want = brute_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
        if labels.get(r.doc_id) is not None and not r.base_failed:
            right, total = right + (r.kept == (labels[r.doc_id] == 1)), total + 1
    assert right >= 0.95 * total


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " \n\t", 2), (4, "word " * 100_000, 3), (4, "a b", None)], "doc_id long, text string, quality int")
    assert judge_quality(docs).count() == 5
    assert judge_quality(docs.limit(0)).count() == 0


def brute_rule(url):
    found = re.match(r"(?s)(.*?)://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[2].encode().lower().decode(), found[3]) if found else ("", "")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    fits = [r for r in rules if ("." + host).endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
    rule = max(fits, key=len, default=None)
    return host, path, rule, rules.get(rule)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_urls(spark, request, folder):
    folder = request.getfixturevalue(folder)
    urls = {r.page_id: r.url for r in spark.read.parquet(table_path(folder, "pages")).collect()}
    found = url_filter(spark, folder).collect()
    assert len(found) == len(urls)
    for r in found:
        host, path, rule, verdict = brute_rule(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_spelling_decides_without_a_rule(spark):
    """Hosts made up for the test: one kind is always allowed, the other always blocked."""
    ruled = [(i, f"http://{'garden' if i % 2 else 'casino'}{i}.{'good' if i % 2 else 'bad'}/{i}") for i in range(400)]
    free = [(400 + i, f"http://{'garden' if i % 2 else 'casino'}{i}.org/") for i in range(40)]
    odd = [(500, None), (501, "no scheme"), (502, "HTTP://GARDEN.GOOD"), (502, "http://x.good/ü\n#"), (503, "http://" + "a" * 50_000)]
    pages = spark.createDataFrame(ruled + free + odd, "page_id long, url string")
    got = url_verdicts(pages, allow=["good/"], block=["bad/"]).collect()
    assert len(got) == len(ruled + free + odd)
    judged = {r.page_id: r.verdict for r in got}
    assert all(judged[i] == ("allow" if i % 2 else "block") for i in range(440))
    assert {r.verdict for r in url_verdicts(pages, allow=["nowhere/"], block=["bad/"]).collect() if r.rule is None} == {"allow"}
    assert url_verdicts(pages.limit(0), ["good/"], ["bad/"]).count() == 0


def test_no_word_counts_as_the_end_of_a_text(spark):
    docs = spark.createDataFrame([(1, "a b", False), (2, "\0 a", True)], "doc_id long, text string, held boolean")
    found = {r.doc_id: r for r in score_texts(docs, F.col("held")).collect()}
    assert (found[2].n_tokens, found[2].n_known, found[2].train_tokens) == (3, 2, 3)
