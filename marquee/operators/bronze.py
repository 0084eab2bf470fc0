"""Bronze layer: the current catalog rows out of every delivered file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.tables import RECORD_COLUMNS

# Order that decides which delivery of an id is current: latest load time,
# then the later file name, then the later record of that file.
RECENCY = ["ingested_at", "source_file", "line_no"]


def current_rows(feed: DataFrame) -> DataFrame:
    """One row per catalog id, the latest delivery winning; NULL ids kept once each.

    Records that share `source_file` and `line_no` are copies of one record,
    so they count once: rows with an id group on the id, rows without one on
    their (file, line). Which record wins is found from ids and recency alone,
    an aggregate that combines map-side, so an id holding a large share of all
    deliveries never lands in one task whole. The rows themselves are then
    dealt out by record, once, and never sorted before that: texts are long, and
    sorting a whole input split of them takes more memory than a task has.
    The result does not depend on the order in which files were delivered.
    """
    rest = [c for c in RECORD_COLUMNS if c not in RECENCY and c != "show_id"]
    anonymous = F.col("show_id").isNull()
    latest = feed.groupBy(
        "show_id",
        F.when(anonymous, F.col("source_file")).alias("_file"),
        F.when(anonymous, F.col("line_no")).alias("_line"),
    ).agg(F.max(F.struct(*RECENCY)).alias("r"))
    # as fields of one key, NULLs are equal to each other
    winners = latest.select(F.struct("show_id", *[F.col(f"r.{c}").alias(c) for c in RECENCY]).alias("_record"))
    records = feed.select(F.struct("show_id", *RECENCY).alias("_record"), *rest)
    return (
        records.join(winners, "_record")
        .groupBy("_record")
        .agg(F.max(F.struct(*rest)).alias("r"))
        .select(*[F.col(f"r.{c}" if c in rest else f"_record.{c}").alias(c) for c in RECORD_COLUMNS])
    )


def merge_current(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of delivered records into a current table.

    Latest-wins merging is idempotent and order-free, so replaying a batch
    after a restart, or merging files in another order, gives the same table.
    """
    return current_rows(current.select(*RECORD_COLUMNS).unionByName(batch.select(*RECORD_COLUMNS)))
