"""Plan checks: the reports stay in the JVM and never pair rows without a key."""

from __future__ import annotations

import itertools
import os

import pytest
from plans import joined_rows, plan_text

from marquee import jobs
from marquee.operators import analytics, fuzzy, linkage
from marquee.operators.bronze import current_rows
from marquee.plans.silver import MODEL_TABLES, SilverModel, StoredSilver
from marquee.plans.store import TableStore
from marquee.sources.tables import read_table

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]

REPORTS = [
    "silver_titles", "id_crosswalk", "director_bridge", "country_imputation", "genre_bridge", "cast_bridge",
    "directors_of_both_types", "genre_counts_by_country", "top_director_per_year", "avg_duration_by_genre",
    "directors_of_both_genres", "top_performer_genres", "genre_yearly_trend", "top_collaborations",
    "duration_stats_by_genre", "long_series_by_country", "duration_bucket_share", "rating_by_type",
    "gold_wide_view", "gold_summary_view", "fill_missing_durations", "fuzzy_alias_candidates",
    "csv_bronze_load", "csv_quarantine", "duplicate_title_rows", "model_integrity_checks",
    "catalog_snapshot_diff", "director_catalog_profile", "rating_mix_by_country",
]


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_and_no_unkeyed_join(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_name_variants_are_never_broadcast(spark):
    names = spark.sql("SELECT * FROM VALUES ('marta lopez'), ('marta lópez') AS t(name)")
    pairs = fuzzy.near_pairs(names)
    assert "Broadcast" not in plan_text(pairs) and pairs.count() == 1


def test_suggested_aliases_never_broadcast_names(spark):
    directors = spark.sql("SELECT * FROM VALUES ('s1', 'Marta Lopez'), ('s2', 'Marta Lopez'), ('s3', 'Marta López') AS t(show_id, director_cleaned)")
    pairs = fuzzy.near_pairs(fuzzy.name_forms(directors))
    rules = fuzzy.alias_suggestions(directors, pairs)
    assert "Broadcast" not in plan_text(rules)
    assert [tuple(r) for r in rules.collect()] == [("marta lópez", "Marta Lopez", 1, 2, 1)]


def test_long_texts_are_not_sorted_before_they_are_dealt_out(spark, data_dir):
    feed = read_table(spark, os.path.join(data_dir, "sf0.001"), "title_feed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # as for a feed of any size
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = current_rows(feed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # below the first exchange above each scan
    inputs = [part.split("Exchange")[-1] for part in plan.split("FileScan")[:-1]]
    assert len(inputs) == 2 and not [x for x in inputs if "description" in x and ("Aggregate" in x or "Sort" in x)], plan


def test_gap_filling_pairs_no_genre_sets(spark):
    # a movie with and one without minutes for each set of eight genres
    sets = [set(c) for n in range(1, 9) for c in itertools.combinations("abcdefgh", n)]
    titles = spark.createDataFrame(
        [(f"{kind}{i}", "Movie", 60 + i if kind == "k" else None) for i in range(len(sets)) for kind in "km"],
        "show_id string, type string, duration_minutes int",
    )
    genres = spark.createDataFrame([(f"{kind}{i}", g) for i, s in enumerate(sets) for g in s for kind in "km"], "show_id string, genre string")
    filled = analytics.fill_missing_durations(titles, genres)
    donors = {f"m{i}": [60 + j for j, t in enumerate(sets) if s & t] for i, s in enumerate(sets)}
    assert dict(tuple(r) for r in filled.collect()) == {m: (2 * sum(d) + len(d)) // (2 * len(d)) for m, d in donors.items()}
    assert joined_rows(filled) < 30_000


def test_records_of_random_pairs_travel_once(spark):
    records = spark.range(64).selectExpr(
        "concat('s', id) AS show_id", "'A' AS shown", "array('a') AS words", "'movie' AS type", "2000L AS year", "90 AS minutes",
        "'a' AS title", "array('x') AS directors", "array('y') AS performers",
    )
    levels = linkage.compared(linkage.random_pairs(records))
    assert plan_text(levels).count("Join") == 1
    groups = records.selectExpr("pmod(xxhash64(show_id), 4L) AS g").groupBy("g").count().collect()
    assert levels.count() == sum(r["count"] * (r["count"] - 1) // 2 for r in groups)


def test_jobs_build_only_the_tables_they_need(spark, scratch):
    source = SilverModel(current=spark.createDataFrame([], "show_id string"), junk=None, aliases=None)
    store = TableStore(spark, scratch)
    assert StoredSilver(store, source=source).current.isEmpty()
    assert [name for name in MODEL_TABLES if store.has(name)] == ["current"]


def _first_aggregate(df):
    return [line for line in plan_text(df).splitlines() if "Aggregate" in line][-1]


def test_titles_per_country_and_genre_are_counted_without_sorting(spark):
    titles = spark.createDataFrame([("s1", "Movie"), ("s2", "movie ")], "show_id string, type string")
    countries = spark.createDataFrame([("s1", "Peru", True), ("s2", "peru", False)], "show_id string, country string, is_imputed boolean")
    genres = spark.createDataFrame([("s1", "Drama"), ("s2", "DRAMA")], "show_id string, genre string")
    counts = analytics.country_genre_type_counts(titles, countries, genres)
    assert "HashAggregate" in _first_aggregate(counts)
    assert [tuple(r) for r in counts.collect()] == [("Peru", "DRAMA", "Movie", 2, 1)]


def test_ratings_per_country_are_counted_without_sorting(spark):
    titles = spark.createDataFrame([("s1", "Kids"), ("s2", "Teens"), ("s3", "Kids")], "show_id string, rating_cleaned string")
    countries = spark.createDataFrame([("s1", "Peru"), ("s2", "peru"), ("s3", "peru "), ("s3", "Unknown")], "show_id string, country string")
    mix = analytics.rating_mix_by_country(titles, countries)
    assert "HashAggregate" in _first_aggregate(mix)
    assert sorted(tuple(r) for r in mix.collect()) == [("Peru", "Kids", 2, 2 / 3), ("Peru", "Teens", 1, 1 / 3)]
