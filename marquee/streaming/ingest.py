"""Continuous ingestion of catalog deliveries into the current bronze table.

Delivered record files land in a folder; a Structured Streaming file source
picks them up in micro-batches, and `foreachBatch` upserts each batch into
the bronze table (latest delivery per id wins). The stream's checkpoint
records which files were taken. A batch that comes again after a restart
changes nothing, and no row is ever dropped as late, since recency is decided
by the load time itself.

The running counts (ids per genre and year, ids per rating label and type) are
kept per bucket of ids, like bronze: a batch recounts the buckets it falls in, so
a corrected record moves its id from its old group to its new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from marquee.functions.text import key, recode_rating
from marquee.plans.bronze_table import BUCKET, BUCKETS, BronzeTable, overwrite_buckets

# Running counts: folder and group columns.
GENRE_YEAR = "genre_year_counts"
RATING_TYPE = "rating_type_counts"
GROUPS = {GENRE_YEAR: ["genre", "release_year"], RATING_TYPE: ["rating_cleaned", "type"]}


def first_delivery(spark: SparkSession, path: str) -> str:
    """Name, size and time of the oldest part file at `path`.

    Deliveries add part files and leave the earlier ones alone, so it stays the
    same until the whole folder is written anew. Only file metadata is read.
    """
    files = spark.read.format("binaryFile").load(path)
    return str(files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0])


def delivery_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = 1,
                    pattern: str | None = None) -> DataFrame:
    """Delivered record files in `folder` as a stream, oldest files first; without a limit, all new files are one batch."""
    # by default, files over a week older than the newest one are passed over
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def genre_year_counts(current: DataFrame, *by: str) -> DataFrame:
    """Ids per genre key and release year over current rows with an id and a year; `by` names further group columns."""
    rows = current.filter(F.col("show_id").isNotNull() & F.col("release_year").isNotNull())
    pieces = rows.select(
        *by, "show_id", "release_year",
        F.explode(F.split(F.coalesce("listed_in", F.lit("Unknown")), ",")).alias("_p"),
    )
    return (
        pieces.select(*by, "show_id", "release_year", key(F.trim("_p")).alias("genre"))
        .groupBy(*by, "genre", "release_year")
        .agg(F.count_distinct("show_id").alias("ids"))
    )


def rating_type_counts(current: DataFrame, *by: str) -> DataFrame:
    """Ids per rating label and type key over current rows with an id; `by` names further group columns."""
    return (
        current.filter(F.col("show_id").isNotNull())
        .groupBy(*by, recode_rating("rating").alias("rating_cleaned"), key("type").alias("type"))
        .agg(F.count("*").alias("ids"))
    )


def upsert_batch(spark: SparkSession, root: str, buckets: int = BUCKETS):
    """The `foreachBatch` function: merge one micro-batch into bronze, recount the buckets it falls in."""
    bronze = BronzeTable(spark, root, buckets)

    def run(batch: DataFrame, batch_id: int) -> None:
        touched = bronze.merge(batch)
        if not touched:
            return
        rows = bronze.read(touched)
        # a bucket left without any count still needs a row, to replace its earlier counts
        emptied = rows.select(BUCKET, F.lit(0).cast("long").alias("ids")).distinct()
        for name, count in ((GENRE_YEAR, genre_year_counts), (RATING_TYPE, rating_type_counts)):
            counts = count(rows, BUCKET).unionByName(emptied, allowMissingColumns=True)
            overwrite_buckets(counts, f"{root}/{name}_{buckets}")

    return run


def start_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True,
                 buckets: int = BUCKETS) -> StreamingQuery:
    """Start the ingest stream into the tables below `root`; with `available_now` it stops once every landed file is in."""
    run = upsert_batch(stream.sparkSession, root, buckets)
    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def ingest_available(spark: SparkSession, folder: str, schema: StructType, root: str, checkpoint: str,
                     files_per_batch: int = 1, pattern: str | None = None) -> None:
    """Take in every file landed so far, then stop; rerunning resumes from the checkpoint."""
    query = start_ingest(delivery_stream(spark, folder, schema, files_per_batch, pattern), root, checkpoint)
    query.awaitTermination()


def current_bronze(spark: SparkSession, root: str, buckets: int = BUCKETS) -> DataFrame:
    """The current rows the stream has built so far."""
    return BronzeTable(spark, root, buckets).current()


def running_counts(spark: SparkSession, root: str, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Ids per group over all buckets: `GENRE_YEAR` or `RATING_TYPE`."""
    counts = spark.read.parquet(f"{root}/{name}_{buckets}")
    return counts.groupBy(*GROUPS[name]).agg(F.sum("ids").alias("ids")).where("ids > 0")
