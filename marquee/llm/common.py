"""Helpers shared by the corpus operators: words, stored tables, sorted runs, connected groups."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterable, Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import work_root

# White space that separates words: the space and the control characters 9 to 13.
WORD = r"[^\x20\x09-\x0D]+"


def byte_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased; no words for a missing text."""
    return text.lower().split() if text else []


def texts(batch: pa.RecordBatch, name: str = "text") -> list[bytes | None]:
    """The UTF-8 bytes of a text column."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def worker_memory() -> dict[object, object]:
    """What the tasks of one Python worker share, one after the other.

    Functions travel to tasks by value, and their module's own globals end with
    the task.
    """
    name = "marquee_worker_memory"
    return sys.modules.setdefault(name, ModuleType(name)).__dict__


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a read, not a recomputation. The
    files are removed when the session ends.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/marquee/llm/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[dict[str, np.ndarray]]:
    """Regroup batches sorted by `key` so that no run of equal keys is split.

    Holds one run and one batch at a time.
    """
    held: list[dict[str, np.ndarray]] = []

    def joined(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
        return parts[0] if len(parts) == 1 else {c: np.concatenate([p[c] for p in parts]) for c in parts[0]}

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = {c: batch.column(i).to_numpy(zero_copy_only=False) for i, c in enumerate(batch.schema.names)}
        last = rows[key][-1]
        start = int(np.searchsorted(rows[key], last))
        if start:
            yield joined([*held, {c: v[:start] for c, v in rows.items()}])
            held = [{c: v[start:] for c, v in rows.items()}]
        elif held and held[-1][key][-1] == last:
            held.append(rows)
        else:
            if held:
                yield joined(held)
            held = [rows]
    if held:
        yield joined(held)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Positions where a new run of equal keys begins."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)


def connected_groups(links: DataFrame) -> DataFrame:
    """Connected groups of the undirected links (a, b): rows (node, label).

    `label` is the smallest node of the group. Every round takes the smallest
    label among the neighbours and then follows the label's own label, so that
    long chains shrink by more than half a round.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        step = labels.join(near, "node").select("node", F.col("label").alias("was"), F.least("label", "near").alias("label"))
        ahead = labels.select(F.col("node").alias("label"), F.col("label").alias("ahead"))
        new = stored(
            step.join(ahead, "label").select("node", "was", F.least("label", "ahead").alias("label")), "labels"
        )
        labels = new.select("node", "label")
        if new.where("was <> label").isEmpty():
            return labels
