"""Tables under a name in Spark's catalog, for jobs that go on where the last run ended.

Each run writes a whole new table, bucketed by the column that the jobs join on, so that
joins needn't shuffle it, and then lets the name stand for it.  Whoever reads the name gets
one version or the next, never half of one, and a job may read the name that it writes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlink.sources.store import new_run_dir


def create_database(spark: SparkSession, job: str) -> str:
    """A new database, with its tables in the shared folder, for one ``job``'s named tables."""
    name = f"{job}_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{new_run_dir(spark, job)}'")
    return name


def publish_table(df: DataFrame, name: str, key: str, hidden: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the new version of the table ``name``, bucketed by ``key``.

    Returns the version itself, which also has the ``hidden`` columns.
    """
    spark = df.sparkSession
    version = f"{name}_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(version)
    shown = ", ".join(f"`{c}`" for c in df.columns if c not in hidden)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {shown} FROM {version}")
    return spark.table(version)
