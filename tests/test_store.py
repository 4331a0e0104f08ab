"""What stored steps leave on the disks."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from ledgerlink.sources.store import materialize


def shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    rows, before = spark.range(10_000).groupBy((F.col("id") % 700).alias("k")).count(), shuffle_files(spark)
    rows.collect()
    assert shuffle_files(spark) - before, "a plain job keeps its shuffle"
    before |= shuffle_files(spark)
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    kept = spark.conf.get(setting)
    stored = materialize(rows)
    # Spark removes them in the background.
    end = time.monotonic() + 2
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(setting) == kept
    assert stored.count() == 700 and stored.agg(F.sum("count")).first()[0] == 10_000
