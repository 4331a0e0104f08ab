"""Tables kept as what changed, batch by batch.

A recurring job that rewrites its whole table for a few new rows costs more with every
row the table gains.  A change log only writes the new rows.  Readers merge them with
the earlier ones, and every few batches the merged rows are written as one folder, from
which the log goes on.  A merge has to be free of order and to accept its own results,
so that a batch which is repeated after a stop, or comes late, does no harm.

Each batch is one folder and one entry in ``_entries`` that names it; readers only see
folders with an entry.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlink.sources.store import path_exists, write_table

ENTRY = "number bigint, folder string, whole boolean, label bigint"


class ChangeLog:
    """The change log at ``root``, for one writer at a time.

    ``merge`` makes the rows of several batches one row per key.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], most_folders: int = 16):
        self.spark, self.root, self.merge, self.most_folders = spark, root, merge, most_folders
        self.number, self.label, self.folders = 0, None, []
        if path_exists(spark, f"{root}/_entries"):
            entries = spark.read.schema(ENTRY).parquet(f"{root}/_entries")
            first = entries.where("whole").agg(F.max("number")).first()[0] or 0
            for entry in entries.where(F.col("number") >= first).orderBy("number").collect():
                self.number, self.label = entry["number"], entry["label"]
                self.folders.append(entry["folder"])

    def write(self, changes: DataFrame) -> str:
        """Compute ``changes`` once, into a folder of the log that has no entry yet."""
        return write_table(changes, f"{self.root}/{uuid.uuid4().hex}")

    def publish(self, folder: str, label: int | None = None) -> None:
        """Enter a folder that ``write`` returned; the log keeps the greatest ``label``."""
        self._enter(folder, False, label)
        if len(self.folders) >= self.most_folders:
            self._enter(self.write(self.read()), True, label)

    def _enter(self, folder: str, whole: bool, label: int | None) -> None:
        self.folders = [folder] if whole else [*self.folders, folder]
        self.number += 1
        self.label = max((x for x in (self.label, label) if x is not None), default=None)
        entry = self.spark.createDataFrame([(self.number, folder, whole, self.label)], ENTRY)
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_entries")

    def read(self) -> DataFrame:
        """The merged rows of all batches entered so far, of which there is at least one."""
        return self.merge(self.spark.read.parquet(*self.folders))
