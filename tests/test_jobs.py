"""Jobs without a SQL statement: checked by brute force, round trips and laws.

Records and names built here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime
import io
import os

from pyspark.sql import functions as F

from marquee.operators import fuzzy
from marquee.operators.bronze import current_rows
from marquee.plans import pipeline
from marquee.plans.store import TableStore
from marquee.sources.tables import RECORD_COLUMNS, read_table
from marquee.streaming import ingest

HEADER = "show_id,type,title,director,cast,country,date_added,release_year,rating,duration,listed_in,description"


def _names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i] + [0] * len(b)
        for j, cb in enumerate(b, 1):
            cur[j] = min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb))
        prev = cur
    return prev[-1]


def test_near_pairs_equal_brute_force(spark):
    values = ["johnny smith", "jonny smith", "johnny smyth", "jon smith", "marta lopez", "marta lópez",
              "martha lopez", "zzzzzz", "zzzzzy", "zzzyzy", "abcdef", "badcfe"]
    got = {tuple(r) for r in fuzzy.near_pairs(_names(spark, values)).collect()}
    want = {(a, b, _lev(a, b)) for a in values for b in values if a < b and _lev(a, b) <= 2}
    assert got == want


def test_alias_rules_point_to_the_name_with_more_titles(spark):
    rows = [("s1", "Marta Lopez"), ("s2", "Marta Lopez"), ("s3", "marta  lopez"), ("s4", "Marta López"), ("s5", "MARTA LÓPEZ"),
            ("s6", "Jon Smithe"), ("s7", "Jon Smith"), ("s8", "Unknown")]
    directors = spark.createDataFrame(rows, "show_id string, director_cleaned string")
    pairs = fuzzy.near_pairs(fuzzy.name_forms(directors))
    got = sorted(tuple(r) for r in fuzzy.alias_suggestions(directors, pairs).collect())
    assert got == [("jon smithe", "Jon Smith", 1, 1, 1), ("marta lópez", "Marta Lopez", 2, 3, 1)]


def test_components_follow_chains(spark):
    pairs = spark.createDataFrame(
        [("a1", "a2", 1), ("a2", "a3", 1), ("a3", "a4", 1), ("a4", "a5", 1), ("b1", "b2", 1), ("c1", "c2", 2)],
        "name_a string, name_b string, distance int",
    )
    got = sorted(tuple(r) for r in fuzzy.name_clusters(pairs, 1).collect())
    assert got == [("a1", "a1", 5), ("a2", "a1", 5), ("a3", "a1", 5), ("a4", "a1", 5), ("a5", "a1", 5),
                   ("b1", "b1", 2), ("b2", "b1", 2)]


def test_stored_tables_are_put_once_and_replaced_or_extended_on_request(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    assert not store.has("t") and store.put(spark.range(3), "t").count() == 3
    assert store.put(spark.range(10), "t").count() == 3
    store.append(spark.range(2), "t")
    assert store.read("t").count() == 5
    store.write(spark.range(4), "t")
    assert store.read("t").count() == 4


def test_bronze_merge_in_batches_equals_one_merge(spark, sf001, scratch):
    feed = read_table(spark, sf001, "title_feed")
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    store = TableStore(spark, os.path.join(scratch, "bronze"))
    for f in reversed(files):
        pipeline.merge_deliveries(feed.filter(F.col("source_file") == f), store)
    batched = pipeline.merge_deliveries(feed, store).select(*RECORD_COLUMNS)
    whole = current_rows(feed)
    assert batched.exceptAll(whole).count() == 0 and whole.exceptAll(batched).count() == 0


def test_stream_survives_restart_without_double_counting(spark, sf001, scratch):
    feed = read_table(spark, sf001, "title_feed")
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "tables")
    ckpt = os.path.join(scratch, "ckpt")
    for i, f in enumerate(files):
        feed.filter(F.col("source_file") == f).write.parquet(os.path.join(landing, f"part{i}"))
        ingest.ingest_available(spark, os.path.join(landing, "*"), feed.schema, root, ckpt)
    ingest.ingest_available(spark, os.path.join(landing, "*"), feed.schema, root, ckpt)
    got = ingest.current_bronze(spark, root)
    whole = current_rows(feed)
    assert got.exceptAll(whole).count() == 0 and whole.exceptAll(got).count() == 0
    counts = ingest.running_counts(spark, root, ingest.RATING_TYPE).agg(F.sum("ids")).first()[0]
    assert counts == whole.filter(F.col("show_id").isNotNull()).count()
    expected = ingest.genre_year_counts(whole)
    got_counts = ingest.running_counts(spark, root, ingest.GENRE_YEAR)
    assert expected.exceptAll(got_counts).count() == 0 and got_counts.exceptAll(expected).count() == 0


def test_snapshot_diff_lists_changed_columns(spark):
    t = datetime.datetime
    cols = ", ".join(f"{c} string" for c in RECORD_COLUMNS[:7])
    schema = f"{cols}, release_year bigint, rating string, duration string, listed_in string, description string, " \
             "source_file string, line_no bigint, ingested_at timestamp"
    rows = [
        ("s1", "Movie", "A", None, None, None, None, 2000, "PG", None, None, None, "f1", 1, t(2024, 1, 1)),
        ("s1", "Movie", "A", None, None, None, None, 2000, "R", None, None, None, "f2", 1, t(2025, 1, 1)),
        ("s2", "Movie", "B", None, None, None, None, 2001, "PG", None, None, None, "f2", 2, t(2025, 1, 1)),
        ("s3", "Movie", "C", None, None, None, None, 2001, "PG", None, None, None, "f1", 2, t(2024, 1, 1)),
    ]
    feed = spark.createDataFrame(rows, schema)
    got = sorted((r[0], r[1], list(r[2])) for r in pipeline.snapshot_diff(feed, "2024-06-01", "2025-06-01").collect())
    assert got == [("s1", "changed", ["rating"]), ("s2", "added", [])]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_equals_full_build(spark, sf001, scratch):
    from marquee.plans import incremental
    from marquee.plans.silver import DERIVED_TABLES, build_stored
    from marquee.sources.tables import load_catalog

    inputs = load_catalog(spark, sf001)
    files = sorted(r[0] for r in inputs.feed.select("source_file").distinct().collect())
    for number, name in enumerate(reversed(files)):
        got = incremental.apply_batch(inputs.feed.where(F.col("source_file") == name), inputs, scratch, number)
    full = build_stored(TableStore(spark, os.path.join(scratch, "full")), inputs)
    for name in DERIVED_TABLES:
        assert _same(getattr(got, name), getattr(full, name)), name


def test_refresh_twice_writes_nothing_new(spark, data_dir, scratch):
    from marquee.plans.store import input_fingerprint
    from marquee.sources.tables import load_catalog

    inputs = load_catalog(spark, os.path.join(data_dir, "sf0.001"))
    store = TableStore(spark, os.path.join(scratch, "refresh"))
    refreshed = pipeline.catalog_refresh(spark, inputs, store)
    first, written = sorted(tuple(r) for r in refreshed.collect()), input_fingerprint(spark, [store.root])
    assert first == sorted(tuple(r) for r in pipeline.catalog_refresh(spark, inputs, store).collect()) and len(first) == 21
    assert written == input_fingerprint(spark, [store.root])
    counts = dict(first)
    assert counts["silver_titles"] == counts["gold_summary_view"]

    history = TableStore(spark, os.path.join(scratch, "history"))
    for _ in range(2):
        assert first == sorted(tuple(r) for r in pipeline.append_refresh(refreshed, store, history).collect())


def test_gold_views_published_by_name(spark, data_dir, scratch):
    from marquee.plans.silver import stored_silver

    base = os.path.join(data_dir, "sf0.001")
    store = TableStore(spark, os.path.join(scratch, "gold"))
    pipeline.publish_silver(stored_silver(spark, base), store)
    counts = dict(tuple(r) for r in pipeline.publish_gold(spark, store).collect())
    assert counts["summary"] == store.read("silver_titles").count()
    assert spark.table("wide").count() == counts["wide"]


def test_approx_titles_within_five_percent(spark, sf001):
    from marquee import jobs

    exact = {r["cast"]: r["titles"] for r in jobs.titles_per_performer(spark, sf001).collect()}
    approx = {r["cast"]: r["est_titles"] for r in jobs.approx_titles_per_performer(spark, sf001).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())


def test_approx_quantiles_rank_within_one_percent(spark, sf001):
    import math

    from marquee import jobs
    from marquee.functions.text import key

    m = jobs._model(spark, sf001)
    rows = (
        m.titles.filter(key("type") == "movie").filter(F.col("duration_minutes").isNotNull())
        .join(m.genres, "show_id").groupBy(key("genre").alias("k"))
        .agg(F.sort_array(F.collect_list("duration_minutes")).alias("v"), F.min("genre").alias("genre"))
        .collect()
    )
    values = {r["genre"]: r["v"] for r in rows}
    for r in jobs.approx_duration_quantiles_by_genre(spark, sf001).collect():
        v = values[r["genre"]]
        n = len(v)
        assert r["n_movies"] == n
        for q, got in ((0.5, r["median_mins"]), (0.9, r["p90_mins"])):
            target, slack = math.ceil(q * n), max(1, 0.01 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(ranks) - slack <= target <= max(ranks) + slack
