"""Profiling and data-quality audits of delivered and modelled catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import key, name_letters_key


def row_counts_by_file(feed: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Rows per delivered file plus a grand-total row whose file is NULL.

    `rollup` computes both levels in one aggregation.
    """
    return feed.rollup(file_column).agg(F.count("*").alias("row_count")).select(file_column, "row_count")


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column, with the table's row count.

    One pass: a single aggregate of `count_if(isNull)` per column, then
    unpivoted.
    """
    cols = df.columns
    wide = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                  for i, c in enumerate(cols)])
    )
    return wide.select(stacked.alias("s"), "_rows").select(
        "s.column_name", "s.null_count", F.col("_rows").alias("row_count")
    )


def value_frequencies(df: DataFrame, column: str, label: str | None = None) -> DataFrame:
    """Rows per key of a column's value (text form), NULL as its own value."""
    text = F.col(column).cast("string")
    return (
        df.groupBy(key(text).alias("_k"))
        .agg(F.min(text).alias("value"), F.count("*").alias("row_count"))
        .select(F.lit(label or column).alias("column_name"), "value", "row_count")
    )


def entities_per_value(bridge: DataFrame, value: str, out: str = "titles") -> DataFrame:
    """Distinct titles per key of a bridge value (binary smallest spelling shown)."""
    return (
        bridge.groupBy(key(value).alias("_k"))
        .agg(F.min(value).alias(value), F.count_distinct("show_id").alias(out))
        .select(value, out)
    )


def duplicate_ids(feed: DataFrame, id_column: str = "show_id", file_column: str = "source_file") -> DataFrame:
    """Ids (by key, NULL as one group) that occur more than once, with file counts."""
    return (
        feed.groupBy(key(id_column).alias("_k"))
        .agg(
            F.min(id_column).alias(id_column),
            F.count("*").alias("occurrences"),
            F.count_distinct(file_column).alias("files"),
        )
        .filter(F.col("occurrences") > 1)
        .select(id_column, "occurrences", "files")
    )


def _title_type_keys(df: DataFrame) -> list:
    return [key("title").alias("_tk"), key("type").alias("_yk")]


def duplicate_keys(current: DataFrame) -> DataFrame:
    """(title, type) groups, compared by key with NULLs grouped, holding several rows."""
    return (
        current.groupBy(*_title_type_keys(current))
        .agg(F.min("title").alias("title"), F.min("type").alias("type"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def duplicate_rows(current: DataFrame) -> DataFrame:
    """Full rows of the repeated (title, type) groups, sorted by title.

    The two keys are matched separately and NULL-safely (never as one joined
    string). A group count plus a semi-join keeps a hot group from being
    sorted inside one window task.
    """
    groups = duplicate_keys(current).select("_tk", "_yk")
    keyed = current.select("*", *_title_type_keys(current))
    cond = keyed["_tk"].eqNullSafe(groups["_tk"]) & keyed["_yk"].eqNullSafe(groups["_yk"])
    return keyed.join(groups, cond, "left_semi").drop("_tk", "_yk").orderBy("title", "source_file", "line_no")


def related_duplicates(current: DataFrame) -> DataFrame:
    """Rows of any type whose title key belongs to a repeated (title, type) group."""
    dup_titles = duplicate_keys(current).filter(F.col("_tk").isNotNull()).select("_tk").distinct()
    return current.join(dup_titles, key(current["title"]) == dup_titles["_tk"], "left_semi")


def missing_rows(current: DataFrame, column: str = "country") -> DataFrame:
    """Rows whose value is NULL (empty text is not NULL)."""
    return current.filter(F.col(column).isNull())


def multi_valued_ids(current: DataFrame, bridge: DataFrame, out: str = "n_countries") -> DataFrame:
    """Rows whose id has several bridge rows, with that count, sorted by director."""
    multi = bridge.groupBy("show_id").agg(F.count("*").alias(out)).filter(F.col(out) > 1)
    return current.join(multi, "show_id").select(*current.columns, out).orderBy(
        F.lower("director"), "source_file", "line_no"
    )


def trace_values(bridge: DataFrame, id_map: DataFrame, value: str, tokens: list[str]) -> DataFrame:
    """Titles carrying suspicious values, with how many current rows map to each."""
    wanted = sorted({t.rstrip(" ").lower() for t in tokens})
    hits = (
        bridge.filter(key(value).isin(*wanted))
        .groupBy("show_id", key(value).alias("_k"))
        .agg(F.min(value).alias("token"))
    )
    rows = id_map.groupBy(F.col("canonical_show_id").alias("show_id")).agg(F.count("*").alias("n_rows"))
    return hits.join(rows, "show_id", "left").select(
        "show_id", "token", F.coalesce("n_rows", F.lit(0)).alias("n_rows")
    )


def spelling_variants(bridge: DataFrame, value: str = "director") -> DataFrame:
    """Spellings that differ only in case, spacing or punctuation, largest groups first.

    Per name key the distinct spellings are gathered with `collect_set`; a
    group holds one entry per distinct spelling, not per row.
    """
    return (
        bridge.groupBy(name_letters_key(value).alias("name_key"))
        .agg(F.count("*").alias("row_count"), F.array_sort(F.collect_set(value)).alias("_v"))
        .select("name_key", "row_count", F.array_join("_v", ",").alias("variants"),
                F.size("_v").cast("bigint").alias("n_variants"))
        .orderBy(F.desc("row_count"), "name_key")
    )


def lookup_rows(current: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Rows whose key(column) equals the key of a listed value; NULL never matches."""
    wanted = sorted({v.rstrip(" ").lower() for v in values if v is not None})
    return current.filter(key(column).isin(*wanted))


def search_rows(current: DataFrame, column: str, pattern: str, mode: str = "contains") -> DataFrame:
    """Rows whose lower-cased value starts with or contains a plain-text pattern."""
    low = F.lower(F.col(column))
    needle = F.lower(F.lit(pattern))
    if mode == "prefix":
        cond = F.startswith(low, needle)
    elif mode == "contains":
        cond = F.contains(low, needle)
    else:
        raise ValueError(f"mode must be 'prefix' or 'contains', not {mode!r}")
    return current.filter(cond)


def directors_by_spelling(directors: DataFrame) -> DataFrame:
    """Director spellings with their cleaned name and title count, sorted for review."""
    return (
        directors.groupBy("director", "director_cleaned")
        .agg(F.count_distinct("show_id").alias("n_titles"))
        .orderBy(F.lower("director"), "director", "director_cleaned")
    )


def unexpanded_compounds(directors: DataFrame) -> DataFrame:
    """Cleaned director names that still credit several people."""
    low = F.lower("director_cleaned")
    return (
        directors.filter(low.contains(" and ") | low.contains(" & "))
        .groupBy("director_cleaned")
        .agg(F.count_distinct("show_id").alias("n_titles"))
    )
