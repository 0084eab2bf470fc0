"""Deliveries that arrive in parts, odd uploads and incomplete rules lose nothing silently."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from marquee import jobs
from marquee.operators.bridges import validate_aliases
from marquee.operators.bronze import current_rows
from marquee.plans import pipeline, star
from marquee.plans.bronze_table import BronzeTable, overwrite_buckets
from marquee.plans.silver import SilverModel, stored_silver
from marquee.plans.store import TableStore
from marquee.sources.tables import CATALOG_COLUMNS, read_table
from marquee.streaming import ingest


def test_a_file_in_two_parts_is_merged_whole(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    parts, whole = TableStore(spark, f"{scratch}/parts"), TableStore(spark, f"{scratch}/whole")
    pipeline.merge_deliveries(feed.where(F.col("line_no") % 2 == 0), parts)
    merged = pipeline.merge_deliveries(feed.where(F.col("line_no") % 2 == 1), parts)
    expected = pipeline.merge_deliveries(feed, whole)
    assert merged.exceptAll(expected).isEmpty() and expected.exceptAll(merged).isEmpty()


def test_a_rule_that_does_not_say_if_it_is_compound_fails(spark):
    rules = spark.createDataFrame([(1, "a", "b", None, None)], "mapping_id int, alias_raw string, director_cleaned string, is_compound_name boolean, canonical_position int")
    with pytest.raises(Exception, match="empty required column"):
        validate_aliases(rules).collect()


def test_stream_reads_a_folder_of_part_files(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    feed.repartition(3).write.parquet(f"{scratch}/title_feed.parquet")
    for name in ("director_aliases", "junk_directors"):
        read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{scratch}/{name}.parquet")
    expected = pipeline.merge_deliveries(feed, TableStore(spark, f"{scratch}/store"))
    assert jobs.stream_bronze_ingest(spark, scratch).count() == expected.count()


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_a_merge_that_stopped_half_way_is_finished_by_the_next(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    table = BronzeTable(spark, scratch, buckets=4)
    table.merge(feed.where("line_no % 2 = 0"))
    # as after a stop between the two writes: the merged rows are there, the table has lost its buckets
    table.merged.write(table.read(), "rows")
    table.merged.write(table.read().limit(0), "empty")
    overwrite_buckets(table.merged.read("empty"), table.path, whole=True)
    assert table.merge(feed.where("line_no % 2 = 1")) and _same(table.current(), current_rows(feed))


def test_a_bucket_keeps_no_counts_of_rows_that_left_their_group(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    run = ingest.upsert_batch(spark, scratch, buckets=4)
    later = feed.withColumn("ingested_at", F.lit("2999-01-01").cast("timestamp")).withColumn("release_year", F.lit(None).cast("long"))
    run(feed, 0)
    run(feed, 0)
    assert _same(ingest.running_counts(spark, scratch, ingest.GENRE_YEAR, 4), ingest.genre_year_counts(current_rows(feed)))
    run(later, 1)
    assert ingest.running_counts(spark, scratch, ingest.GENRE_YEAR, 4).isEmpty()


def test_bronze_follows_new_changed_and_removed_files(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    names = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    store = TableStore(spark, scratch)
    first, rest = feed.where(F.col("source_file") == names[0]), feed.where(F.col("source_file") != names[0])
    for state in (first, feed, rest, feed, first.withColumn("rating", F.lit("R"))):
        assert _same(pipeline.follow_deliveries(state, store, buckets=4), current_rows(state))


def test_gold_views_are_read_by_other_sessions(spark, data_dir):
    counts = dict(tuple(r) for r in jobs.gold_publish(spark, f"{data_dir}/sf0.001").collect())
    assert spark.newSession().table("global_temp.summary").count() == counts["summary"]


def test_uploads_add_titles_but_never_replace_delivered_ones(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    current = current_rows(read_table(spark, base, "title_feed"))
    delivered = current.where("show_id IS NOT NULL").first().show_id
    # made-up uploads: one id that was delivered, one new id twice
    rows = [("a", 1, delivered, "x"), ("a", 2, "new", "old text"), ("b", 1, "new", "text")]
    uploads_ = spark.createDataFrame(rows, "file_name string, record_no long, show_id string, title string")
    uploads_ = uploads_.select("*", *[F.lit(None).cast("long" if c == "release_year" else "string").alias(c) for c in CATALOG_COLUMNS if c not in uploads_.columns])
    added = pipeline.with_uploads(current, uploads_).exceptAll(current).collect()
    assert [(r.show_id, r.title) for r in added] == [("new", "text")]
    assert jobs.upload_catalog_refresh(spark, base).count() >= jobs.silver_titles(spark, base).count()


def test_star_members_keep_their_ids(spark, data_dir, scratch):
    model, lasting = stored_silver(spark, f"{data_dir}/sf0.001"), TableStore(spark, scratch)
    small = SimpleNamespace(titles=model.titles, **{t: getattr(model, t).where("show_id < 's3'") for _, t, _ in star.DIMENSIONS})
    first = star.build_star(small, lasting, TableStore(spark, f"{scratch}/first")).select("dimension", F.lower(F.rtrim("member")).alias("m"), "member_id").distinct()
    links = star.build_star(model, lasting, TableStore(spark, f"{scratch}/second"))
    second = links.select("dimension", F.lower(F.rtrim("member")).alias("m"), "member_id").distinct()
    assert first.exceptAll(second).isEmpty() and first.count() < second.count() == second.select("member_id").distinct().count()
    assert links.count() == sum(getattr(model, t).count() for _, t, _ in star.DIMENSIONS)


def test_new_part_files_continue_earlier_work_and_changed_ones_restart_it(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/sf0.001", "title_feed")
    for name in ("director_aliases", "junk_directors"):
        read_table(spark, f"{data_dir}/sf0.001", name).write.parquet(f"{scratch}/{name}.parquet")

    def deliver(rows, mode):
        rows.coalesce(1).write.mode(mode).parquet(f"{scratch}/title_feed.parquet")
        current = current_rows(rows if mode == "overwrite" else feed)
        assert _same(jobs.stream_bronze_ingest(spark, scratch), current)
        model = SilverModel(current, *[read_table(spark, scratch, n) for n in ("junk_directors", "director_aliases")])
        assert _same(jobs.incremental_silver_refresh(spark, scratch), model.titles)
        assert _same(jobs.stream_rating_by_type(spark, scratch), ingest.rating_type_counts(current))
        return jobs._arrivals(spark, scratch, "stream", 1)[2]

    first = deliver(feed.where("line_no % 3 > 0"), "overwrite")
    assert deliver(feed.where("line_no % 3 = 0"), "append") == first
    assert deliver(feed.where("line_no % 2 = 0"), "overwrite") != first
