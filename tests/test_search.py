"""Searching for words in order agrees with patterns, letter by letter."""

from __future__ import annotations

import itertools
import re

import pytest
from pyspark.sql import functions as F

from ledgerlink.functions.text import fold_case

LINES = [
    "A1;M4 Nuts, zinc;1,50", "nuts before m4", "m4", "Straße ÄÖÜ", "STRASSE äöü", "a.b*c[d]", "aXb", "ΟΔΟΣ οδός", "",
    "aaab", "ab ab", "µm 5", "日本語 nuts", "Nut-s", "İstanbul ıI", "nuts" * 3,
]
TERMS = [
    "nuts m4", "M4  NUTS", "", None, " ", "ß", "ss", "äöü", "a.b", "ab ab", "ab b", "aa ab", "οδοσ", "ς", "μ", "日", "本 n", "s s s",
    "nuts nuts nuts nuts", "i", "*", "zz", "m4 nuts 1,5", "istanbul",
]


def test_folding_is_one_character_to_one_and_keeps_ascii_apart(spark):
    letters = [chr(i) for i in itertools.chain(range(32, 0x590), range(0x1E00, 0x2130))]
    rows = spark.createDataFrame([(c,) for c in letters], "c string").select("c", fold_case(F.col("c")).alias("f")).collect()
    assert all(len(r["f"]) == 1 for r in rows)
    assert {r["c"] for r in rows if r["f"] == "k"} == {"k", "K", "K"}
