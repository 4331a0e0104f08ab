"""Tables that several runs may update at the same time.

Every version of the tables has a number.  A run that has read version n may only publish
version n + 1, and only one run can: a version is published by giving its entry that number,
which the file system refuses if the number is taken.  Whoever comes second has to read the
new version and start again, so no change is lost and no id is given twice.

This needs a file system that renames in one step and never over an existing file, such
as HDFS.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from ledgerlink.sources.store import write_table


class SharedTables:
    """The versions of some tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def latest(self) -> tuple[int, str]:
        """The newest version's number and folder; (0, '') before the first."""
        folder = self._path(f"{self.root}/numbers")
        files = self._file_system(folder)
        taken = [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []
        if not taken:
            return 0, ""
        return int(max(taken)), self.spark.read.text(f"{self.root}/numbers/{max(taken)}").first()[0]

    def read(self, folder: str, name: str) -> DataFrame:
        """Table ``name`` of the version in ``folder``."""
        return self.spark.read.parquet(f"{folder}/{name}")

    def publish(self, follows: int, tables: dict[str, DataFrame]) -> bool:
        """Publish ``tables`` as the version after number ``follows``; False if another run has."""
        version = f"{self.root}/versions/{uuid.uuid4().hex}"
        for name, table in tables.items():
            write_table(table, f"{version}/{name}")
        entry, number = self._path(f"{version}/entry"), self._path(f"{self.root}/numbers/{follows + 1:020d}")
        files = self._file_system(number)
        files.mkdirs(number.getParent())
        out = files.create(entry)
        out.writeBytes(version)
        out.close()
        return self._rename(entry, number)

    def _rename(self, source, target) -> bool:
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        kind = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self.spark.sparkContext._gateway.new_array(kind, 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf).rename(source, target, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in str(error.java_exception):
                return False
            raise
        return True

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _file_system(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
