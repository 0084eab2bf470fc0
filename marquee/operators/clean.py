"""Cleaning and deduplication of catalog rows into the titles table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.rules import NOT_AVAILABLE
from marquee.functions.text import (
    base_title,
    duration_bucket,
    duration_minutes,
    duration_seasons,
    key,
    parse_added_date,
    recode_rating,
)

TITLE_COLUMNS = [
    "show_id",
    "title",
    "base_title",
    "type",
    "release_year",
    "rating_cleaned",
    "duration_minutes",
    "duration_bucket",
    "duration_seasons",
    "description",
]
# Hidden grouping keys carried next to the titles: key(trim(title)), key(type).
TITLE_KEY = "_tkey"
TYPE_KEY = "_ykey"


def drop_denylisted(rows: DataFrame, junk: DataFrame, column: str = "director",
                    junk_column: str = "director_value") -> DataFrame:
    """Remove rows whose whole, unsplit value is a listed junk value.

    Compared by key; a NULL value never matches, so such rows stay. The
    planner broadcasts the deny list when its size statistics are under the
    broadcast threshold and shuffles it otherwise.
    """
    deny = junk.select(key(junk_column).alias("_deny")).distinct()
    return rows.join(deny, key(rows[column]) == deny["_deny"], "left_anti")


def recoded_columns(rating: str = "rating", duration: str = "duration", type_: str = "type") -> list:
    minutes = duration_minutes(duration)
    return [
        recode_rating(rating).alias("rating_cleaned"),
        minutes.alias("duration_minutes"),
        duration_bucket(duration, minutes).alias("duration_bucket"),
        duration_seasons(duration, type_).alias("duration_seasons"),
    ]


def recode_titles(current: DataFrame) -> DataFrame:
    """Rating label and parsed duration for every current row with an id."""
    return current.filter(F.col("show_id").isNotNull()).select(
        "show_id", "rating", "duration", *recoded_columns()
    )


def eligible_rows(current: DataFrame, junk: DataFrame) -> DataFrame:
    """Current rows that feed the model: not deny-listed and with an id."""
    return drop_denylisted(current, junk).filter(F.col("show_id").isNotNull())


def keyed_titles(eligible: DataFrame) -> DataFrame:
    """Derived title columns plus the two grouping keys, one row per eligible row."""
    return eligible.select(
        "show_id",
        F.trim("title").alias("title"),
        base_title("title").alias("base_title"),
        F.upper("type").alias("type"),
        "release_year",
        *recoded_columns(),
        F.trim("description").alias("description"),
        key(F.trim("title")).alias(TITLE_KEY),
        key("type").alias(TYPE_KEY),
    )


def survivors(keyed: DataFrame) -> DataFrame:
    """Keep the smallest show_id (binary order) per (title key, type key).

    NULL keys form their own groups. `min(struct(show_id, ...))` combines
    map-side, so a title repeated across a large share of all rows is never
    gathered into one task. Every column comes from the survivor.
    """
    rest = [c for c in TITLE_COLUMNS if c != "show_id"]
    return (
        keyed.groupBy(TITLE_KEY, TYPE_KEY)
        .agg(F.min(F.struct("show_id", *rest)).alias("s"))
        .select(*[F.col(f"s.{c}").alias(c) for c in TITLE_COLUMNS], TITLE_KEY, TYPE_KEY)
    )


def silver_titles(survivors_df: DataFrame) -> DataFrame:
    return survivors_df.select(*TITLE_COLUMNS)


def crosswalk(eligible: DataFrame, survivors_df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Map each eligible row to its survivor on the two keys.

    Rows with a NULL title or type map to nothing. `extra` carries more
    columns of the row along (the list columns, for the bridges), so the
    bridges need no second join against the id map.
    """
    extra = extra or []
    left = eligible.select(
        F.col("show_id").alias("original_show_id"),
        key(F.trim("title")).alias(TITLE_KEY),
        key("type").alias(TYPE_KEY),
        *extra,
    ).filter(F.col(TITLE_KEY).isNotNull() & F.col(TYPE_KEY).isNotNull())
    right = survivors_df.select(F.col("show_id").alias("canonical_show_id"), TITLE_KEY, TYPE_KEY).filter(
        F.col(TITLE_KEY).isNotNull() & F.col(TYPE_KEY).isNotNull()
    )
    return left.join(right, [TITLE_KEY, TYPE_KEY]).select("original_show_id", "canonical_show_id", *extra)


def dated_titles_preview(current: DataFrame) -> DataFrame:
    """First row per (title, type) with date_added parsed and list columns dropped.

    Groups on the untrimmed values compared by key, NULLs together; the
    smallest show_id survives, NULL ids last (ties broken by file and line).
    """
    ranked = current.select(
        F.struct(
            F.col("show_id").isNull().alias("_null_id"),
            "show_id",
            "source_file",
            "line_no",
            "type",
            "title",
            parse_added_date("date_added").alias("date_added"),
            "release_year",
            "rating",
            "duration",
            "description",
        ).alias("r"),
        key("title").alias("_tk"),
        key("type").alias("_yk"),
    )
    first = ranked.groupBy("_tk", "_yk").agg(F.min("r").alias("r"))
    return first.select(
        *[F.col(f"r.{c}").alias(c) for c in
          ["show_id", "type", "title", "date_added", "release_year", "rating", "duration", "description"]]
    )


def fill_remaining_nulls(titles: DataFrame, label: str = NOT_AVAILABLE) -> DataFrame:
    """Replace NULL text attributes by a placeholder; numbers keep their NULLs."""
    text = ["title", "base_title", "type", "rating_cleaned", "duration_bucket", "description"]
    return titles.select(
        *[F.coalesce(F.col(c), F.lit(label)).alias(c) if c in text else F.col(c) for c in TITLE_COLUMNS]
    )


def recode_preview(current: DataFrame) -> DataFrame:
    """Delivered title and rating beside their cleaned forms, before deduplication."""
    return current.select(
        "source_file",
        "line_no",
        "show_id",
        "type",
        "title",
        "rating",
        base_title("title").alias("base_title"),
        recode_rating("rating").alias("new_rating"),
    )
