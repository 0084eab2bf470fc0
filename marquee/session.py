"""Session-level helpers: the shared work folder of the jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Version of the layout of stored tables below the work folder; a library
# that changes the layout gets fresh folders instead of misreading old ones.
STORE_LAYOUT = 5


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir`.

    Stored tables and checkpoints of the jobs live below it, so they survive
    the loss of any executor. Raises if the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A stable folder for one job over one input, below the shared work root.

    The same job over the same input gets the same folder, so a rerun or a
    restart finds what the earlier run wrote.
    """
    tag = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:12] if parts else "default"
    return f"{work_root(spark)}/marquee/layout{STORE_LAYOUT}/{job}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared work root if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/marquee/_rdd_checkpoints")
