"""Parquet tables below one folder, written with Spark's own overwrite and append."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has just written itself."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the files behind some stored inputs (name, size, modification time).

    Changes whenever any input file is added, removed or rewritten, so
    results derived from the inputs can be reused exactly while it is equal.
    Only file metadata is listed; no data is read.
    """
    h = hashlib.sha1()
    for path in sorted(paths):
        p, fs = _hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}\x00{st.getLen()}\x00{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode() + b"\n")
    return h.hexdigest()[:16]


class TableStore:
    """Parquet tables `<root>/<name>`.

    A table is there once Spark has marked its write as complete, so a write
    that stopped half-way counts as none and is done again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, df: DataFrame, name: str) -> None:
        """Put `df` in place of the table; `df` must not read the table itself."""
        df.write.mode("overwrite").option("compression", "zstd").parquet(self.path(name))

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to the table, or begin it."""
        df.write.mode("append" if self.has(name) else "overwrite").option("compression", "zstd").parquet(self.path(name))

    def put(self, df: DataFrame, name: str) -> DataFrame:
        """The stored table; it is written from `df` first where it isn't there yet."""
        if not self.has(name):
            self.write(df, name)
        return self.read(name)
