"""Fill-in-the-middle: a document's middle part moves behind its end.

A model that reads such texts learns to write what belongs between two given parts.
Cuts fall between units, runs of the letters A to Z or single other characters, so
that no word is cut.  An indexable skip list over the units finds the character at
which a cut falls: each link of a lane knows how many units and how many code points
it skips, and the descent adds both up until it reaches the wanted unit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Links of one lane that a link of the next lane skips.
STEP = 64
_BLOCK = 1 << 20
_UNIT = re.compile("[A-Za-z]+|[^A-Za-z]", re.DOTALL)


class UnitLanes:
    """An indexable skip list over the units of a text.

    The lowest lane is the text itself; only every ``STEP``-th of its units has a link.
    """

    def __init__(self, text: str):
        self.text = text
        marks, self.units, inside = [], 0, False
        for first in range(0, len(text), _BLOCK):
            points = np.frombuffer(text[first : first + _BLOCK].encode("utf-32-le"), "<u4")
            letters = (points | 32) - np.uint32(97) < 26
            starts = np.flatnonzero(~letters | ~np.append(inside, letters[:-1]))
            marks.append(starts[-self.units % STEP :: STEP] + first)
            self.units += len(starts)
            inside = letters[-1]
        self.lanes: list[tuple[np.ndarray, np.ndarray]] = []
        if self.units:
            starts = np.concatenate(marks)
            widths = np.full(len(starts), STEP)
            widths[-1] = self.units - STEP * (len(starts) - 1)
            self.lanes.append((widths, np.diff(starts, append=len(text))))
        while self.lanes and len(self.lanes[-1][0]) > STEP:
            below = self.lanes[-1]
            firsts = np.arange(0, len(below[0]), STEP)
            self.lanes.append(tuple(np.add.reduceat(widths, firsts) for widths in below))

    def point(self, rank: int) -> int:
        """The code point at which the unit of this rank begins; the text's end for its number of units."""
        link, units, points = 0, 0, 0
        for unit_widths, point_widths in reversed(self.lanes):
            link *= STEP
            while link < len(unit_widths) and units + unit_widths[link] <= rank:
                units += int(unit_widths[link])
                points += int(point_widths[link])
                link += 1
        for _ in range(rank - units):
            points = _UNIT.match(self.text, points).end()
        return points


def _cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Each text's number of units, and the lengths of its prefix and middle in code points."""
    for texts, one, other in columns:
        rows = []
        for text, *draws in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist()):
            lanes = UnitLanes(text)
            first, last = (lanes.point(rank) for rank in sorted(d % (lanes.units + 1) for d in draws))
            rows.append((lanes.units, first, last - first))
        units, prefixes, middles = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ())))
        yield pa.StructArray.from_arrays([units, prefixes, middles], ["units", "prefix", "middle"])


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``(id, units, form, prefix_chars, middle_chars, output)`` for every row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain``, the text as it was.  Plain are empty texts, texts that contain one of the
    three marks, and ``plain_percent`` of the others; their lengths are null.  Of the
    rest, ``suffix_first_percent`` are ``spm``.  Cuts and form follow from ``seed`` and the
    row's id alone, so rows that share an id are drawn alike, and so are those without
    one.  A null text is empty.  An empty table gives an empty result.
    """
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(key, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    kind = "struct<units: long, prefix: long, middle: long>"
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    named = docs.select(F.col(id_col).alias("_id"), text.alias("_text"), *(d.alias(f"_draw{i}") for i, d in enumerate(draw)))
    cut = named.withColumn("_cut", F.arrow_udf(_cuts, kind)("_text", "_draw0", "_draw1"))

    text, marked = F.col("_text"), F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(mark))
    plain = (text == "") | marked | (F.col("_draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("_draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")

    first, middle = F.col("_cut.prefix").cast("int"), F.col("_cut.middle").cast("int")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, first + middle + 1, F.length(text)))
    moved = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, middle))
    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "psm", F.concat(prefix, suffix, moved))
        .otherwise(F.concat(suffix, prefix, moved))
    )
    cut_only = lambda c: F.when(F.col("form") != "plain", F.col(c))
    return cut.withColumn("form", form).select(
        F.col("_id").alias(id_col), F.col("_cut.units").alias("units"), "form",
        cut_only("_cut.prefix").alias("prefix_chars"), cut_only("_cut.middle").alias("middle_chars"), output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text from which ``fill_in_middle`` made ``output``."""
    parts = F.split(output, "<[PSM]>", -1)
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .otherwise(F.concat(parts[2], parts[3], parts[1]))
    )
