"""Accounts of deliveries: what each file brought, what can't be used, and what became of every record.

Rows that share `source_file` and `line_no` are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.text import duration_bucket, duration_minutes, key, parse_added_date, recode_rating
from marquee.sources.tables import CATALOG_COLUMNS


def growth_by_file(feed: DataFrame) -> DataFrame:
    """Titles that each delivered file added, changed and left as they were.

    An id's last record in a file is compared with its last record in the file
    before. Records are reduced to one per id and file first, so the window
    holds at most one row per file, however often an id is delivered.
    """
    last = feed.groupBy("show_id", "source_file").agg(
        F.max(F.struct("ingested_at", "line_no", F.struct(*CATALOG_COLUMNS).alias("record"))).alias("r")
    )
    by_time = Window.partitionBy("show_id").orderBy("r.ingested_at", "source_file", "r.line_no")
    steps = last.select(
        "source_file",
        F.col("show_id").isNotNull().alias("named"),
        F.lag("source_file").over(by_time).isNull().alias("first"),
        F.col("r.record").eqNullSafe(F.lag("r.record").over(by_time)).alias("same"),
    )
    return steps.groupBy("source_file").agg(
        F.count_if(F.expr("named AND first")).alias("titles_added"),
        F.count_if(F.expr("named AND NOT first AND NOT same")).alias("titles_changed"),
        F.count_if(F.expr("named AND NOT first AND same")).alias("titles_unchanged"),
    )


def title_versions(feed: DataFrame) -> DataFrame:
    """Every version of each catalog id with the period it was valid.

    A record that changes none of the catalog columns is no new version, and so
    is a copy of a record; a value that comes back after a change is one. Late
    deliveries take their place by load time.
    """
    by_time = Window.partitionBy("show_id").orderBy("ingested_at", "source_file", "line_no")
    record = F.struct(*CATALOG_COLUMNS)
    records = feed.where(F.col("show_id").isNotNull()).withColumn("changed", ~record.eqNullSafe(F.lag(record).over(by_time)))
    following = F.lead("ingested_at").over(by_time)
    return records.where("changed").select(
        *CATALOG_COLUMNS,
        F.row_number().over(by_time).cast("long").alias("version"),
        F.col("ingested_at").alias("valid_from"),
        following.alias("valid_to"),
        following.isNull().alias("is_current"),
    )


def size_by_day(versions: DataFrame) -> DataFrame:
    """Catalog ids at the end of every UTC day by type and rating label, over the versions of `title_versions`.

    A version adds one on the day it starts and takes one away on the day it
    ends. These changes are summed up per day first; running totals then give the
    ids of each stretch of days without a change. So no version is ever joined to
    the days it was valid.
    """

    def day(moment: str) -> Column:
        return F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))

    kind = [key("type").alias("type_key"), recode_rating("rating").alias("rating_cleaned")]
    change = F.inline(F.array(F.struct(day("valid_from").alias("day"), F.lit(1).alias("ids")), F.struct(day("valid_to").alias("day"), F.lit(-1).alias("ids"))))
    changes = versions.select(*kind, change).where("day IS NOT NULL").groupBy("type_key", "rating_cleaned", "day").agg(F.sum("ids").alias("ids"))
    by_day = Window.partitionBy("type_key", "rating_cleaned").orderBy("day")
    last = versions.select(F.date_add(day("valid_from"), 1).alias("day")).agg(F.max("day").alias("end"))
    stretches = changes.select("type_key", "rating_cleaned", "day", F.sum("ids").over(by_day).alias("ids"), F.lead("day").over(by_day).alias("next"))
    counted = stretches.where("ids > 0").crossJoin(F.broadcast(last)).where("day < coalesce(next, end)").select(
        "type_key", "rating_cleaned", "ids", F.explode(F.sequence("day", F.date_sub(F.coalesce("next", "end"), 1))).alias("day")
    )
    shown = versions.groupBy(key("type").alias("shown_key")).agg(F.min("type").alias("type"))
    return counted.join(shown, counted["type_key"].eqNullSafe(shown["shown_key"])).select("day", "type", "rating_cleaned", "ids")


def _with_junk_mark(rows: DataFrame, junk: DataFrame) -> DataFrame:
    deny = junk.select(key("director_value").alias("_deny")).distinct()
    return rows.join(deny, key(rows["director"]) == deny["_deny"], "left").withColumn("is_junk", F.col("_deny").isNotNull())


def quality_by_file(feed: DataFrame, junk: DataFrame) -> DataFrame:
    """Records per delivered file, and how many of them each cleaning rule can't use."""
    wanted = ["show_id", "type", "title", "director", "rating", "duration", "date_added"]
    records = feed.groupBy("source_file", "line_no").agg(F.first(F.struct(*wanted)).alias("r")).select("source_file", "r.*")
    bucket = duration_bucket("duration", duration_minutes("duration"))
    return _with_junk_mark(records, junk).groupBy("source_file").agg(
        F.count("*").alias("records"),
        F.count_if(F.expr("show_id IS NULL OR title IS NULL OR type IS NULL")).alias("missing_keys"),
        F.count_if("is_junk").alias("junk_directors"),
        F.count_if(F.col("rating").isNotNull() & recode_rating("rating").isNull()).alias("unknown_ratings"),
        F.count_if(F.col("duration").isNotNull() & (bucket == "Unknown")).alias("unread_durations"),
        F.count_if(F.col("date_added").isNotNull() & parse_added_date("date_added").isNull()).alias("unread_dates"),
    )


def record_fates(feed: DataFrame, current: DataFrame, junk: DataFrame, titles: DataFrame, id_map: DataFrame) -> DataFrame:
    """What became of every delivered record.

    Only current rows meet the deny list, the titles and the id map; all
    other records were superseded by a later one.
    """
    kept = titles.where("show_id IS NOT NULL").select("show_id", F.lit(True).alias("is_title"))
    mapped = id_map.select(F.col("original_show_id").alias("show_id"), "canonical_show_id")
    fate = (
        F.when(F.col("show_id").isNull(), "no_id").when(F.col("is_junk"), "junk")
        .when(F.col("is_title"), "title").otherwise("merged")
    )
    fates = (
        _with_junk_mark(current.select("source_file", "line_no", "show_id", "director"), junk)
        .join(kept, "show_id", "left").join(mapped, "show_id", "left")
        .select("source_file", "line_no", fate.alias("fate"), "canonical_show_id")
    )
    records = feed.groupBy("source_file", "line_no").agg(F.first("show_id").alias("show_id"), F.count("*").alias("copies"))
    return records.join(fates, ["source_file", "line_no"], "left").select(
        "source_file", "line_no", "show_id", "copies",
        F.coalesce("fate", F.lit("superseded")).alias("fate"), "canonical_show_id",
    )
