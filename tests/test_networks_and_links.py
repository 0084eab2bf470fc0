"""Performer networks, linked titles and catalog sizes over made-up rows with results worked out by hand."""

from __future__ import annotations

import datetime
import itertools
import math
import random
from collections import Counter

import pytest

from marquee.operators import analytics, deliveries, item_sets, linkage

CAST = [
    ("s1", "Ann"), ("s1", "Bob"), ("s1", "Cy"), ("s2", "ann "), ("s2", "Bob"), ("s2", "Cy"), ("s2", "Di"),
    ("s3", "Di"), ("s3", "Ed"), ("s4", "Ed"), ("s4", "Fay"), ("s5", "Gus"), ("s5", "Unknown"), ("s1", "Unknown"), ("s6", "Hal"),
]


def _cast(spark):
    return spark.createDataFrame(CAST, "show_id string, cast string")


def test_misspelt_titles_are_linked(spark):
    rng = random.Random(9)
    names = ["".join(rng.choices("abcdefghiklmnoprstu", k=7)) for _ in range(400)]
    titles, directors, cast = [], [], []
    for i in range(400):
        title = " ".join(rng.sample(names, 4))
        row = (title, "movie", rng.randint(1960, 2020), rng.randint(70, 150))
        people = rng.sample(names, 5)
        for copy in range(2 if i < 60 else 1):
            key = f"s{i}" if not copy else f"x{i}"
            shown = title if not copy else title[:5] + "q" + title[6:]
            titles.append((key, shown, shown, *row[1:]))
            directors.append((key, people[0]))
            cast += [(key, p) for p in people[1 + copy :]]
    # two different films of one name
    titles += [("r1", "The Return", "The Return", "movie", 1961, 80), ("r2", "The Return", "The Return", "movie", 2015, 131)]
    directors += [("r1", "Ann"), ("r2", "Bob")]
    cast += [("r1", "Cy"), ("r2", "Di")]
    kind = "show_id string, title string, base_title string, type string, release_year long, duration_minutes int"
    found = linkage.link_titles(
        spark.createDataFrame(titles, kind), spark.createDataFrame(directors, "show_id string, director_cleaned string"),
        spark.createDataFrame(cast, "show_id string, cast string"),
    )
    pairs = {(r.show_id_a, r.show_id_b) for r in found.collect()}
    assert pairs == {(f"s{i}", f"x{i}") for i in range(60)}


def _at(day, hour=12):
    return datetime.datetime(2024, 1, day, hour, tzinfo=datetime.timezone.utc)


def test_a_correction_moves_its_id_on_the_day(spark):
    versions = [
        ("s1", "Movie", "R", _at(1), _at(3)), ("s1", "Movie", "G", _at(3), None),
        ("s2", "MOVIE ", "R", _at(2, 0), None), ("s3", None, "??", _at(5, 23), None),
    ]
    made = spark.createDataFrame(versions, "show_id string, type string, rating string, valid_from timestamp, valid_to timestamp")
    got = sorted(((r.day.day, r.type or "", r.rating_cleaned or "", r.ids) for r in deliveries.size_by_day(made).collect()))
    adults, all_ages = "Adults 18+", "All Ages"
    assert got == sorted(
        [(1, "MOVIE ", adults, 1), (2, "MOVIE ", adults, 2), (5, "", "", 1)]
        + [(d, "MOVIE ", label, 1) for d in (3, 4, 5) for label in (adults, all_ages)]
    )


def test_types_that_differ_in_trailing_spaces_share_months(spark):
    titles = spark.createDataFrame([("s1", "MOVIE"), ("s2", "MOVIE "), ("s3", "MOVIE "), ("s4", None)], "show_id string, type string")
    current = spark.createDataFrame(
        [("s1", "March 2, 2020"), ("s2", "2020-03-09"), ("s3", "May 1, 2020"), ("s4", "May 1, 2020")], "show_id string, date_added string"
    )
    got = {(r.month.month, r.type): tuple(r)[2:] for r in analytics.monthly_additions_trend(titles, current).collect()}
    assert got == {(3, "MOVIE"): (2, None, None), (5, "MOVIE"): (1, 2, -1), (5, None): (1, None, None)}


def test_item_sets_equal_a_count_of_all_subsets(spark):
    # made-up titles with up to four genres and performers each
    dice = random.Random(3)
    genres = {(f"s{i}", dice.choice(["Drama", "drama ", "Kids", "Unknown"])) for i in range(60) for _ in range(2)}
    cast = {(f"s{i}", dice.choice(["Ann", "Bob", "Cy", "genre"])) for i in range(60) for _ in range(2)}
    by_title = {}
    for kind, rows in (("g", genres), ("p", cast)):
        for title, name in rows:
            if name != "Unknown":
                by_title.setdefault(title, set()).add((kind, "Drama" if name == "drama " else name))
    counts = Counter(s for items in by_title.values() for n in range(2, 5) for s in itertools.combinations(sorted(items), n))
    for least in (1, 7):
        want = {tuple(tuple(n for k, n in s if k == kind) for kind in "gp") + (n,) for s, n in counts.items() if n >= least}
        found = item_sets.frequent_sets(
            spark.createDataFrame(sorted(genres), "show_id string, genre string"), spark.createDataFrame(sorted(cast), "show_id string, cast string"), least
        ).collect()
        assert {(tuple(r.genres), tuple(r.performers), r.titles) for r in found} == want and len(found) == len(want)


def test_item_sets_of_hot_items_and_over_several_batches_are_whole(spark, monkeypatch):
    genres = spark.range(90).selectExpr("concat('s', id) AS show_id", "explode(array('Drama', concat('G', id % 2), concat('H', id % 3))) AS genre")
    cast = spark.range(90).selectExpr("concat('s', id) AS show_id", "concat('P', id % 5) AS cast")
    whole = sorted(map(tuple, item_sets.frequent_sets(genres, cast, 3).collect()))
    # Drama with G, H and P: 2 + 3 + 5 pairs, 6 + 10 + 15 threes and 30 fours; without it 31 pairs and 30 threes
    assert len(whole) == 2 + 3 + 5 + 6 + 10 + 15 + 30 + 31 + 30 and (["Drama", "G0", "H0"], ["P0"], 3) in whole
    monkeypatch.setattr(item_sets, "HOT", 20)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert sorted(map(tuple, item_sets.frequent_sets(genres, cast, 3).collect())) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_sets_in_fewer_titles_than_asked_for_are_left_out_of_a_small_catalog(spark):
    genres = spark.createDataFrame([("s1", "Drama"), ("s2", "Drama")], "show_id string, genre string")
    cast = spark.createDataFrame([("s1", "Ann"), ("s2", "Ann")], "show_id string, cast string")
    assert item_sets.frequent_sets(genres, cast, 3).isEmpty()
    assert [tuple(r) for r in item_sets.frequent_sets(genres, cast, 2).collect()] == [(["Drama"], ["Ann"], 2)]


def test_no_titles_have_no_item_sets(spark):
    none = spark.createDataFrame([], "show_id string, genre string, cast string")
    assert item_sets.frequent_sets(none, none, 2).isEmpty()
