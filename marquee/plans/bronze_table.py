"""The current bronze table: a Parquet table partitioned by bucket of catalog ids.

A merge reads the buckets that its ids fall in and replaces just these with
Spark's dynamic partition overwrite. Latest-wins merging is idempotent, so a
batch that comes again after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.bronze import current_rows, merge_current
from marquee.plans.store import TableStore, path_exists, remove
from marquee.sources.tables import RECORD_COLUMNS

BUCKETS = 64
BUCKET = "bucket"


def bucket_of(n: int) -> Column:
    """Bucket of a record by its id; records without an id go by file and line."""
    by_id = F.pmod(F.xxhash64("show_id"), F.lit(n))
    by_record = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(n))
    return F.when(F.col("show_id").isNotNull(), by_id).otherwise(by_record).cast("int")


def overwrite_buckets(rows: DataFrame, path: str, whole: bool = False) -> None:
    """Replace the buckets that occur in `rows`, or the `whole` table; all other buckets stay as they are."""
    # small buckets become one file each, large ones are split over tasks
    writer = rows.hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET)
    writer.option("partitionOverwriteMode", "static" if whole else "dynamic").parquet(path)


class BronzeTable:
    """Current rows of one catalog, stored at `<root>/bronze_<buckets>`.

    The result of a merge is written beside the table before its buckets are
    replaced. A merge that stopped in between is finished from there by the
    next one. Another number of buckets makes another table.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.buckets = buckets
        self.path = f"{root.rstrip('/')}/bronze_{buckets}"
        self.merged = TableStore(spark, f"{self.path}_merged")

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """Current rows with their bucket, of all buckets or of those given."""
        rows = self.spark.read.parquet(self.path)
        return rows if buckets is None else rows.where(F.col(BUCKET).isin(buckets))

    def current(self) -> DataFrame:
        """The current rows."""
        if not self.exists():
            raise ValueError("no delivered records have been merged yet")
        return self.read().select(*RECORD_COLUMNS)

    def merge(self, batch: DataFrame) -> list[int]:
        """Upsert delivered records; returns the buckets they fall in."""
        if self.merged.has("rows"):
            overwrite_buckets(self.merged.read("rows"), self.path)
        rows = batch.select(*RECORD_COLUMNS)
        # at most `buckets` small numbers reach the driver
        touched = [r[0] for r in rows.select(bucket_of(self.buckets)).distinct().collect()]
        if touched:
            self._put(merge_current(self.read(touched), rows) if self.exists() else current_rows(rows))
        return touched

    def replace(self, feed: DataFrame) -> None:
        """Put the current rows of `feed` in place of the whole table."""
        self._put(current_rows(feed), whole=True)

    def _put(self, current: DataFrame, whole: bool = False) -> None:
        self.merged.write(current.withColumn(BUCKET, bucket_of(self.buckets)), "rows")
        overwrite_buckets(self.merged.read("rows"), self.path, whole)
        remove(self.spark, self.merged.path("rows"))
