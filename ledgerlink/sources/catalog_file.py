"""Reading the article CSV as raw, numbered lines in file order.

The search works on the raw line, so the file is read as text rather than
parsed as CSV.  Spark may read one file in several splits and does not
keep split order in its partition numbering, so each line is ordered by
(file, split start, position within the split) and numbered from 1 with a
running sum over the per-split line counts.  No step sorts the whole file
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class CatalogHeaderError(ValueError):
    """The article catalog has no header line."""


def read_catalog_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of the text file(s) at ``path``, numbered from 1.

    Only a line feed ends a line.  A missing path fails the read.  Several files are numbered one after
    the other in path order.
    """
    raw = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = raw.groupBy("_file", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.col("_file").alias("_f"),
        F.col("_start").alias("_s"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = raw.join(offsets, (F.col("_file") == F.col("_f")) & (F.col("_start") == F.col("_s")))
    return numbered.select(
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def scan_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The article file as ``(line_no, line)``; fails on a missing file or header.

    The header is line 1; the check reads a single row.
    """
    lines = read_catalog_file(spark, path)
    if lines.where(F.col("line_no") == 1).isEmpty():
        raise CatalogHeaderError(f"the article catalog {path} has no header line")
    return lines
