"""Stored tables: Parquet folders that a job replaces in one commit.

Each write goes to a fresh version folder; a small pointer file, replaced by
rename once the Spark job has committed, names the current version. Readers
follow the pointer, so they see either the old table or the new one, never a
half-written folder, and a job may read the table it is replacing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlens.sources.tables import MissingInputError

_POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_line(spark: SparkSession, path: str) -> str:
    """The first line of a small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine() or ""
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file next to `path`, then rename it over `path` in one step."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jpath.toUri(), conf)
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(tmp, jpath, options)


class Store:
    """A folder of named tables, each replaced atomically on write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def path(self, name: str) -> str | None:
        pointer = f"{self.table_dir(name)}/{_POINTER}"
        if not path_exists(self.spark, pointer):
            return None
        return f"{self.table_dir(name)}/{read_line(self.spark, pointer).strip()}"

    def exists(self, name: str) -> bool:
        return self.path(name) is not None

    def write(self, name: str, df: DataFrame, version: str | None = None) -> str:
        """Write `df` as a new version of `name` and make it current.

        A caller that may repeat a write (a replayed stream batch) passes a
        stable `version`, so the repeat rewrites the same folder.
        """
        version = version or f"v-{uuid.uuid4().hex}"
        target = f"{self.table_dir(name)}/{version}"
        df.write.mode("overwrite").parquet(target)
        write_line(self.spark, f"{self.table_dir(name)}/{_POINTER}", version)
        return target

    def read(self, name: str, produced_by: str | None = None) -> DataFrame:
        path = self.path(name)
        if path is None:
            hint = f"; run the {produced_by} job first" if produced_by else ""
            raise MissingInputError(f"stored table '{name}' not found under {self.root}{hint}")
        return self.spark.read.parquet(path)
