"""Moved middles against a plain version that lists every unit."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from ledgerlink.llm.infill import STEP, UnitLanes, fill_in_middle, restored
from ledgerlink.llm.queries import infill_documents
from ledgerlink.sources.tables import table_path


def plain_version(doc, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    key = hashlib.sha256(f"1:{'' if doc is None else doc}".encode()).hexdigest()
    h = [int(key[i : i + 8], 16) for i in range(0, 32, 8)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def moved(docs):
    out = fill_in_middle(docs).withColumn("back", restored(F.col("output"), F.col("form")))
    return [tuple(r) for r in out.collect()]


def test_lanes_find_every_unit():
    rng = random.Random(5)
    text = "".join(rng.choice(["ab", "Zé", " ", "\n", "😀", "x1"]) for _ in range(3 * STEP * STEP))
    lanes = UnitLanes(text)
    starts = [m.start() for m in re.finditer("[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)]
    assert lanes.units == len(starts) and len(lanes.lanes) > 1
    assert all(lanes.point(i) == at for i, at in enumerate([*starts, len(text)]) if i % 7 == 0 or i == len(starts))


def test_a_run_of_letters_across_blocks_is_one_unit():
    text = "a" * 3_000_000 + " b"
    lanes = UnitLanes(text)
    assert (lanes.units, lanes.point(1), lanes.point(3)) == (3, 3_000_000, 3_000_002)


def test_odd_rows(spark):
    texts = ["", None, " ", "abc", "a<S>b", "é😀 x\n\n<P", "<P<S<M", "one two three " * 2000, "\r\n\x85  end"]
    rows = [(i, t) for i, t in enumerate(texts * 12)] + [(None, "no id here"), (None, None), (3, "same id"), (3, "same id")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, output string, _cut int")
    expected = [(d, *plain_version(d, t), t or "") for d, t in rows]
    assert sorted(moved(docs), key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in expected} == {"plain", "psm", "spm"}
    assert moved(docs.limit(0)) == []


def test_documents(spark, sf0001):
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    docs = spark.read.parquet(table_path(sf0001, "documents")).select("doc_id", "text").collect()
    expected = []
    for doc, text in docs:
        *first, output = plain_version(doc, text)
        expected.append((doc, *first, digest(output), digest(text or "")))
    assert sorted(map(tuple, infill_documents(spark, sf0001).collect())) == sorted(expected)
