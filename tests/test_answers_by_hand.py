"""Answers over small tables whose expected rows were worked out by hand.

All titles and names are made up for the tests.
"""

from __future__ import annotations

from marquee.operators import analytics

TITLES = "show_id string, base_title string, type string, release_year long, duration_minutes int, duration_bucket string"


def _bridge(spark, column, pairs):
    return spark.createDataFrame([(i, v) for i, values in pairs.items() for v in values], f"show_id string, `{column}` string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_directors_tied_in_a_year_are_all_kept(spark):
    titles = spark.createDataFrame([(f"s{i}", f"T{i}", "MOVIE", 2000 + (i > 3), 90, "Medium") for i in range(1, 6)], TITLES)
    directors = _bridge(spark, "director_cleaned", {"s1": ["Ann"], "s2": ["Bob"], "s3": ["Cy", "ann "], "s4": ["Bob"], "s5": ["Cy"]})
    assert _rows(analytics.top_director_per_year(titles, directors)) == [(2000, "Ann", 2, 1), (2001, "Bob", 1, 1), (2001, "Cy", 1, 1)]


def test_one_film_in_both_genres_is_enough(spark):
    titles = spark.createDataFrame([("s1", "A", "MOVIE", 2000, 90, "Medium"), ("s2", "B", "TV SHOW", 2000, None, "TV Show")], TITLES)
    genres = _bridge(spark, "genre", {"s1": ["Horror", "Comedy"], "s2": ["Horror", "Comedy"]})
    directors = _bridge(spark, "director_cleaned", {"s1": ["Ann"], "s2": ["Bob"]})
    assert _rows(analytics.directors_of_both_genres(titles, genres, directors)) == [("Ann", 1, 1)]


def test_top_performer_counts_editions_once_and_keeps_tied_genres(spark):
    titles = spark.createDataFrame([(f"s{i}", t, "MOVIE", 2000, 90, "Medium") for i, t in enumerate("AABCDD")], TITLES)
    # Bo has four ids but two base titles, Al three base titles
    cast = _bridge(spark, "cast", {"s0": ["Bo"], "s1": ["Bo", "Al"], "s2": ["al"], "s3": ["Al"], "s4": ["Bo"], "s5": ["Bo"]})
    genres = _bridge(spark, "genre", {"s1": ["Drama", "Kids", "War"], "s2": ["Drama", "Kids"], "s3": ["Drama", "Music", "Sport"]})
    want = [("Al", "Drama", 3), ("Al", "Kids", 2), ("Al", "Music", 1), ("Al", "Sport", 1), ("Al", "War", 1)]
    assert _rows(analytics.top_performer_genres(titles, cast, genres)) == want


def test_a_year_is_compared_with_the_last_one_present(spark):
    titles = spark.createDataFrame([(f"s{i}", f"T{i}", "MOVIE", y, 90, "Medium") for i, y in enumerate([2000, 2003, 2003])], TITLES)
    genres = _bridge(spark, "genre", {f"s{i}": ["Drama"] for i in range(3)})
    assert [tuple(r) for r in analytics.genre_yearly_trend(titles, genres).collect()] == [
        ("drama", 2000, 1, None, None), ("drama", 2003, 2, 1, 1)]


def test_editions_of_two_lengths_count_in_both_buckets(spark):
    titles = spark.createDataFrame([("s1", "A", "MOVIE", 2000, 90, "Medium"), ("s2", "a", "MOVIE", 2000, 100, "Long"),
                                    ("s3", "B", "MOVIE", 2000, 95, "Long")], TITLES)
    assert _rows(analytics.duration_bucket_share(titles)) == [("Long", 2, 100.0), ("Medium", 1, 50.0)]


CATALOG = "show_id string, type string, rating_cleaned string, duration_minutes int, duration_seasons int"


def _catalog(spark):
    rows = [
        ("s1", "MOVIE", "Kids 7+", 60, None), ("s2", "MOVIE ", "Kids 7+", 91, None), ("s3", "MOVIE", None, None, None),
        ("s4", "TV SHOW", None, None, 4), ("s5", "TV SHOW", "Adults 18+", None, 3), ("s6", None, "All Ages", 500, 9),
    ]
    genres = {"s1": ["Comedy", "Action"], "s2": ["comedy", "Drama"], "s3": ["Comedy"], "s4": ["Action"], "s5": ["Drama"], "s6": ["Drama"]}
    countries = {"s1": ["Peru", "Chad"], "s2": ["peru "], "s3": ["Unknown"], "s4": ["Chad", "Unknown"], "s5": ["Peru"], "s6": ["Chad"]}
    return spark.createDataFrame(rows, CATALOG), _bridge(spark, "genre", genres), _bridge(spark, "country", countries)


def test_lengths_leave_out_series_and_films_without_minutes(spark):
    titles, genres, _ = _catalog(spark)
    assert [tuple(r) for r in analytics.avg_duration_by_genre(titles, genres).collect()] == [("Action", 60.0), ("Comedy", 75.5), ("Drama", 91.0)]
    assert [tuple(r) for r in analytics.duration_stats_by_genre(titles, genres).collect()] == [
        ("Drama", 91, 91.0, 91), ("Comedy", 60, 75.5, 91), ("Action", 60, 60.0, 60)]


def test_films_count_for_each_of_their_countries(spark):
    titles, genres, countries = _catalog(spark)
    assert [tuple(r) for r in analytics.genre_counts_by_country(titles, countries, genres).collect()] == [
        ("Peru", 2, 1), ("Chad", 1, 1), ("Unknown", 1, 0)]


def test_three_seasons_are_not_long(spark):
    titles, _, countries = _catalog(spark)
    assert _rows(analytics.long_series_by_country(titles, countries)) == [("Chad", 1)]
    assert _rows(analytics.long_series_by_country(titles, countries, 2)) == [("Chad", 1), ("Peru", 1)]


def test_a_label_of_untyped_titles_only_still_has_a_row(spark):
    titles, _, _ = _catalog(spark)
    assert {tuple(r) for r in analytics.rating_by_type(titles).collect()} == {
        ("Kids 7+", 2, 0), (None, 1, 1), ("Adults 18+", 0, 1), ("All Ages", 0, 0)}


def test_directors_need_both_types(spark):
    titles, _, _ = _catalog(spark)
    directors = _bridge(spark, "director_cleaned", {"s1": ["Ann"], "s2": ["ann"], "s4": ["Ann", "Bob"], "s5": ["Bob"], "s3": ["Cy"]})
    assert _rows(analytics.directors_of_both_types(titles, directors)) == [("Ann", 2, 2, 1)]


def test_collaborations_leave_out_placeholders_and_break_ties_by_name(spark):
    directors = _bridge(spark, "director_cleaned", {"s1": ["Ann"], "s2": ["Ann", "Unknown"], "s3": ["Bob"]})
    cast = _bridge(spark, "cast", {"s1": ["Di", "Ann"], "s2": ["di "], "s3": ["Cy", "Unknown"]})
    want = [("Ann", "Di", 2), ("Ann", "Ann", 1), ("Bob", "Cy", 1)]
    assert [tuple(r) for r in analytics.top_collaborations(directors, cast).collect()] == want
    assert [tuple(r) for r in analytics.top_collaborations(directors, cast, 2).collect()] == want[:2]
