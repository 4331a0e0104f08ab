"""Where jobs write their outputs, and how they publish versions.

Jobs never overwrite their inputs.  Every run writes to a fresh directory
below the session's shared checkpoint folder (``spark.checkpoint.dir``), and
a set of tables that must be read together is published as one version: the
tables are written first, then one row naming the version is appended to the
folder's publication log.  Readers take the newest published version, so
they never see half a version.  Nothing is deleted or overwritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs, intermediate tables and stream checkpoints.

    It is the session's ``spark.checkpoint.dir``, or the folder given to
    ``setCheckpointDir``; where neither is set, a folder in the session's
    warehouse, which a cluster shares as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_work"
    return root.rstrip("/")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder and continue from there.

    Used where one intermediate result feeds several parts of a job: it is
    computed once instead of once per consumer, each consumer reads only the
    columns it needs, the table's size is known to the planner, and a lost
    executor costs a re-read rather than a recomputation from the start.
    ``compression`` names a codec other than the session's, for large tables.
    """
    spark = df.sparkSession
    with shuffles_freed(spark):
        path = write_table(df, new_run_dir(spark, "steps"), compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Jobs that start inside leave no shuffle files behind.

    Once a step's table is written, nothing reads the shuffles that led to it.  Spark
    would keep them until the driver collects garbage, which can be long after the job,
    so the disks would hold the shuffles of all steps at once.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A directory no other run uses, for the outputs of one run of ``job``."""
    return f"{work_root(spark)}/ledgerlink/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if ``path`` exists on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True if ``path`` is a directory on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_table(df: DataFrame, path: str, compression: str | None = None) -> str:
    """Write ``df`` as Parquet to ``path``, which must not exist yet."""
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return path


def publish_version(
    spark: SparkSession, root: str, label: int, tables: dict[str, DataFrame]
) -> str:
    """Write ``tables`` as one version of ``root`` labelled ``label``, then publish it.

    Returns the version directory.  The label orders versions: readers take
    the published row with the greatest label.
    """
    version_dir = f"{root}/versions/{label:020d}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, f"{version_dir}/{name}")
    entry = spark.createDataFrame(
        [(int(label), version_dir, datetime.now(timezone.utc))],
        "label bigint, version_dir string, published_at timestamp",
    )
    entry.coalesce(1).write.mode("append").parquet(f"{root}/_published")
    return version_dir


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """(label, directory) of the newest published version of ``root``, if any."""
    log = f"{root}/_published"
    if not path_exists(spark, log):
        return None
    row = (
        spark.read.parquet(log)
        .agg(F.max_by(F.struct("label", "version_dir"), F.struct("label", "published_at")).alias("v"))
        .first()
    )
    if row is None or row["v"] is None:
        return None
    return int(row["v"]["label"]), row["v"]["version_dir"]


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the newest published version of ``root``."""
    found = latest_version(spark, root)
    if found is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{found[1]}/{name}")
