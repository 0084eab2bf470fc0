"""Hand-built cases for the cleaning rules, bridges and audits.

All names, titles and records below are made up for the tests.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from marquee.functions.text import (
    base_title,
    duration_bucket,
    duration_minutes,
    duration_seasons,
    parse_added_date,
    recode_rating,
    rounded_ratio,
    scrub_name,
)
from marquee.operators import bridges
from marquee.operators.bronze import current_rows
from marquee.sources.tables import RECORD_COLUMNS

FEED_SCHEMA = (
    "show_id string, type string, title string, director string, cast string, country string, "
    "date_added string, release_year bigint, rating string, duration string, listed_in string, "
    "description string, source_file string, line_no bigint, ingested_at timestamp"
)


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_rating_labels(spark):
    got = _one_col(spark, ["TV-PG", "pg", None, "AGES_18", "13+ ", " 13+", "Unrated", "XX", "tv-y7"], recode_rating)
    assert got == ["Teens 13+", "Parental Guide", "Not Rated", None, "Teens 13+", None, "Not Rated", None, "Kids 7+"]


def test_duration_parts(spark):
    rows = [
        ("59 min", "Movie"), ("60 min", "Movie"), ("90 min", "Movie"), ("91 min", "Movie"),
        ("120 min", "Movie"), ("121 min", "Movie"), ("tbd", "Movie"), (None, "Movie"), ("1.5 h", "Movie"),
        ("", "Movie"), (" 90 min", "Movie"), ("4 Seasons", "TV Show"), ("4 Seasons", "Movie"),
        ("1 Season", "tv show "),
    ]
    df = spark.createDataFrame(rows, "d string, t string")
    got = df.select(
        duration_minutes("d").alias("m"), duration_bucket("d", duration_minutes("d")).alias("b"),
        duration_seasons("d", "t").alias("s"),
    ).collect()
    assert [tuple(r) for r in got] == [
        (59, "Short", None), (60, "Medium", None), (90, "Medium", None), (91, "Long", None),
        (120, "Long", None), (121, "Very Long", None), (None, "Unknown", None), (None, "Unknown", None),
        (None, "Unknown", None), (None, "Unknown", None), (None, "Unknown", None),
        (None, "TV Show", 4), (None, "TV Show", None), (None, "TV Show", 1),
    ]


def test_base_title(spark):
    assert _one_col(spark, ["Harbor (4K) (Dub)", "(Un)seen", None, "  Plain  "], base_title) == [
        "Harbor", "", None, "Plain"]


def test_scrub_performer_tokens(spark):
    values = ['"Jo O\'Dea"', "?? Kim", "·?·", "???", "", "1", "李明", "????", None, "Ann ?"]
    assert _one_col(spark, values, scrub_name) == [
        "Jo ODea", "Kim", "Unknown", "Unknown", "Unknown", "1", "李明", "Unknown", "Unknown", "Ann ?"]


def test_added_dates(spark):
    got = _one_col(spark, [" March 3, 2023", "2023-03-07", "31/02/2024", "soon", "0000-00-00", None],
                   parse_added_date)
    assert got == [datetime.date(2023, 3, 3), datetime.date(2023, 3, 7), None, None, None, None]


def test_rounded_ratio_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (5, 1000), (1, 200)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("n") * 100, "d", 2)).collect()]
    assert got == [12.5, 33.33, 66.67, 0.5, 0.5]


def _feed(spark, rows):
    full = []
    for r in rows:
        base = dict(zip(RECORD_COLUMNS, [None] * len(RECORD_COLUMNS)))
        base.update(r)
        full.append(tuple(base[c] for c in RECORD_COLUMNS))
    return spark.createDataFrame(full, FEED_SCHEMA)


def test_latest_delivery_wins_in_any_order(spark):
    t = datetime.datetime
    rows = [
        {"show_id": "s1", "rating": "PG", "source_file": "a", "line_no": 1, "ingested_at": t(2023, 1, 1)},
        {"show_id": "s1", "rating": "R", "source_file": "b", "line_no": 7, "ingested_at": t(2024, 1, 1)},
        {"show_id": "s1", "rating": "R", "source_file": "b", "line_no": 7, "ingested_at": t(2024, 1, 1)},
        {"show_id": None, "title": "x", "source_file": "a", "line_no": 2, "ingested_at": t(2023, 1, 1)},
        {"show_id": None, "title": "x", "source_file": "a", "line_no": 2, "ingested_at": t(2023, 1, 1)},
        {"show_id": None, "title": "y", "source_file": "a", "line_no": 3, "ingested_at": t(2023, 1, 1)},
    ]
    forward = current_rows(_feed(spark, rows)).collect()
    backward = current_rows(_feed(spark, rows[::-1]).repartition(3)).collect()
    assert sorted(map(tuple, forward), key=str) == sorted(map(tuple, backward), key=str)
    assert sorted((r["source_file"], r["line_no"]) for r in forward) == [("a", 2), ("a", 3), ("b", 7)]


def test_director_aliases_and_compounds(spark):
    aliases = spark.createDataFrame(
        [
            (1, "a. lee", "Ann Lee", False, None),
            (2, "A. Lee", "Ann Lee", False, None),
            (3, "Ann Lee and Bo Tan", "Ann Lee", True, 1),
            (4, "Ann Lee and Bo Tan", "Bo Tan", True, 2),
            (5, "Cy Po", "Cy Po", False, None),
            (6, "cy po", "Cyrus Po", False, None),
        ],
        "mapping_id int, alias_raw string, director_cleaned string, is_compound_name boolean, canonical_position int",
    )
    rules = bridges.validate_aliases(aliases)
    got = sorted(tuple(r) for r in rules.collect())
    assert ("a. lee", "Ann Lee", False, None, "kept") in got
    assert ("cy po", "Cy Po", False, None, "rejected") in got and ("cy po", "Cyrus Po", False, None, "rejected") in got
    mapped = spark.createDataFrame(
        [("s1", "A. Lee, Ann Lee"), ("s2", "Ann Lee and Bo Tan"), ("s3", None), ("s4", "Cy Po,")],
        "canonical_show_id string, director string",
    )
    d = sorted(tuple(r) for r in bridges.director_bridge(mapped, rules).collect())
    assert d == [
        ("s1", "A. Lee", "Ann Lee"),
        ("s2", "Ann Lee", "Ann Lee"), ("s2", "Bo Tan", "Bo Tan"),
        ("s3", "Unknown", "Unknown"),
        ("s4", "", ""), ("s4", "Cy Po", "Cy Po"),
    ]


def test_broken_genre_repaired_only_when_complete(spark):
    mapped = spark.createDataFrame(
        [("s1", "Arts, Entertainment, and Culture, Comedy"), ("s2", "Arts, Entertainment"), ("s3", None)],
        "canonical_show_id string, listed_in string",
    )
    g = sorted(tuple(r) for r in bridges.genre_bridge(mapped).collect())
    assert g == [
        ("s1", "Arts, Entertainment and Culture"), ("s1", "Comedy"),
        ("s2", "Arts"), ("s2", "Entertainment"), ("s3", "Unknown"),
    ]


def test_country_imputation(spark):
    countries = spark.createDataFrame(
        [("t1", "Peru"), ("t2", "Chile"), ("t3", "Unknown"), ("t4", "Unknown"), ("t5", "Unknown"), ("t5", "Peru")],
        "show_id string, country string",
    )
    directors = spark.createDataFrame(
        [("t1", "Ann", "Ann"), ("t2", "Ann", "Ann"), ("t3", "Ann", "Ann"), ("t4", "Unknown", "Unknown"),
         ("t5", "Bo", "Bo")],
        "show_id string, director string, director_cleaned string",
    )
    got = sorted(tuple(r) for r in bridges.impute_countries(countries, directors).collect())
    assert got == [
        ("t1", "Peru", False), ("t2", "Chile", False),
        ("t3", "Chile", True), ("t3", "Peru", True),
        ("t4", "Unknown", False),
        ("t5", "Peru", False), ("t5", "Unknown", False),
    ]


def test_alias_rules_with_empty_required_column_fail(spark):
    import pytest

    aliases = spark.createDataFrame(
        [(1, None, "Ann Lee", False, None)],
        "mapping_id int, alias_raw string, director_cleaned string, is_compound_name boolean, canonical_position int",
    )
    with pytest.raises(Exception, match="empty required column"):
        bridges.validate_aliases(aliases).collect()
