"""Bridge tables: one row per title and list value (director, country, genre, cast).

Every bridge reads the eligible rows already mapped to their survivor id
(see `clean.crosswalk`), splits one comma list and deduplicates per
(show_id, key(value)). Deduplication uses `groupBy(...).agg(min(...))`, which
combines map-side, so a title that collects many duplicate rows is not
gathered into a single task before it shrinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.rules import BROKEN_GENRE_PIECES, FALLBACK_LABEL, REPAIRED_GENRE
from marquee.functions.text import key, match_key, scrub_name

UNKNOWN_KEY = FALLBACK_LABEL.lower()


def split_list(mapped: DataFrame, column: str, out: str, fill: str = FALLBACK_LABEL) -> DataFrame:
    """Explode a comma list into (show_id, out) pieces.

    NULL lists become `fill`; every comma splits; pieces are trimmed of
    spaces and empty pieces are kept as ''. `show_id` is the survivor id.
    """
    return mapped.select(
        F.col("canonical_show_id").alias("show_id"),
        F.explode(F.split(F.coalesce(F.col(column), F.lit(fill)), ",")).alias("_piece"),
    ).select("show_id", F.trim("_piece").alias(out))


def dedup_by_key(pieces: DataFrame, value: str, *others: str) -> DataFrame:
    """One row per (show_id, key(value)), each column its binary smallest spelling."""
    return (
        pieces.groupBy("show_id", key(value).alias("_k"))
        .agg(F.min(value).alias(value), *[F.min(o).alias(o) for o in others])
        .select("show_id", value, *others)
    )


# -- alias rules ---------------------------------------------------------------

def validate_aliases(aliases: DataFrame) -> DataFrame:
    """Check and reconcile the curated alias rules.

    Required columns must be filled (the job fails otherwise). Identical
    simple rules collapse; simple rules of one alias that disagree on the
    target are all rejected; compound rules keep one row per
    (alias, position); a simple rule whose alias also has compound rules is
    dropped because the compound wins. Output status is 'kept' or 'rejected'.
    """
    required = ["mapping_id", "alias_raw", "director_cleaned", "is_compound_name"]
    missing = None
    for c in required:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    checked = aliases.select(
        F.when(missing, F.raise_error(F.lit("director alias rule with an empty required column")))
        .otherwise(match_key("alias_raw"))
        .alias("alias_key"),
        "director_cleaned",
        # checked here too: rules are split by this column before their alias is looked at
        F.when(missing, F.raise_error(F.lit("director alias rule with an empty required column")).cast("boolean"))
        .otherwise(F.col("is_compound_name"))
        .alias("is_compound_name"),
        F.col("canonical_position").cast("int").alias("canonical_position"),
    )
    compound = (
        checked.filter("is_compound_name")
        .groupBy("alias_key", "canonical_position")
        .agg(F.min("director_cleaned").alias("director_cleaned"))
        .select(
            "alias_key", "director_cleaned", F.lit(True).alias("is_compound_name"), "canonical_position",
            F.lit("kept").alias("status"),
        )
    )
    simple = checked.filter(~F.col("is_compound_name")).join(
        compound.select("alias_key").distinct(), "alias_key", "left_anti"
    )
    simple = (
        simple.groupBy("alias_key")
        .agg(F.collect_set("director_cleaned").alias("_targets"))
        .select(
            "alias_key",
            F.explode("_targets").alias("director_cleaned"),
            F.when(F.size("_targets") == 1, F.lit("kept")).otherwise(F.lit("rejected")).alias("status"),
        )
        .select(
            "alias_key", "director_cleaned", F.lit(False).alias("is_compound_name"),
            F.lit(None).cast("int").alias("canonical_position"), "status",
        )
    )
    return compound.unionByName(simple)


def _kept_rules(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    kept = validated.filter(F.col("status") == "kept")
    simple = kept.filter(~F.col("is_compound_name")).select(
        F.col("alias_key").alias("_simple_key"), F.col("director_cleaned").alias("_target")
    )
    compound = kept.filter("is_compound_name").select(
        F.col("alias_key").alias("_compound_key"), F.col("director_cleaned").alias("_person")
    )
    return simple, compound


# -- the four bridges -------------------------------------------------------------

def director_bridge(mapped: DataFrame, validated_aliases: DataFrame) -> DataFrame:
    """Directors per title, with alias rules applied (one hop) and compounds expanded.

    A piece naming a compound credit becomes one row per person, with both
    name columns set to that person; otherwise the cleaned name is the simple
    rule's target, or the piece itself. The rule tables are small curated
    lookups; the planner broadcasts them when their size statistics allow.
    """
    simple, compound = _kept_rules(validated_aliases)
    pieces = split_list(mapped, "director", "director").withColumn("_mk", match_key("director"))
    joined = pieces.join(compound, F.col("_mk") == F.col("_compound_key"), "left").join(
        simple, F.col("_mk") == F.col("_simple_key"), "left"
    )
    named = joined.select(
        "show_id",
        F.coalesce("_person", "director").alias("director"),
        F.coalesce("_person", "_target", "director").alias("director_cleaned"),
    )
    return dedup_by_key(named, "director_cleaned", "director").select("show_id", "director", "director_cleaned")


def country_bridge(mapped: DataFrame) -> DataFrame:
    """Countries per title; a title whose rows name none has 'Unknown'."""
    return dedup_by_key(split_list(mapped, "country", "country"), "country")


def genre_pieces(mapped: DataFrame) -> DataFrame:
    """Genres per title as split, before the broken label is repaired."""
    return dedup_by_key(split_list(mapped, "listed_in", "genre"), "genre")


def repair_broken_genre(genres: DataFrame) -> DataFrame:
    """Rejoin the label that the comma split broke into three pieces.

    Only a title that holds all three pieces (by key) gets them merged into
    one row; a title with some of them keeps them as they are. Input rows
    are already one per (show_id, key(genre)), so the per-title count is
    bounded by that title's distinct genres.
    """
    k = key("genre")
    is_piece = k.isin(*BROKEN_GENRE_PIECES)
    holds_all = (
        genres.filter(is_piece).groupBy("show_id").agg(F.count("*").alias("_n"))
        .filter(F.col("_n") == len(BROKEN_GENRE_PIECES)).select("show_id", F.lit(True).alias("_all"))
    )
    merged = genres.join(holds_all, "show_id", "left").select(
        "show_id",
        F.when(F.col("_all") & is_piece, F.lit(REPAIRED_GENRE)).otherwise(F.col("genre")).alias("genre"),
    )
    return dedup_by_key(merged, "genre")


def genre_bridge(mapped: DataFrame) -> DataFrame:
    return repair_broken_genre(genre_pieces(mapped))


def cast_bridge(mapped: DataFrame) -> DataFrame:
    """Performers per title, with quotes, '?' junk and blanks scrubbed."""
    pieces = split_list(mapped, "cast", "cast").select("show_id", scrub_name("cast").alias("cast"))
    return dedup_by_key(pieces, "cast")


# -- associations and imputation --------------------------------------------------

def director_country_pairs(directors: DataFrame, countries: DataFrame) -> DataFrame:
    """Distinct (director, country) pairs sharing a title, on the uncleaned director."""
    joined = directors.select("show_id", "director").join(countries.select("show_id", "country"), "show_id")
    return (
        joined.groupBy(key("director").alias("_dk"), key("country").alias("_ck"))
        .agg(F.min("director").alias("director"), F.min("country").alias("country"))
        .select("director", "country")
    )


def impute_countries(countries: DataFrame, directors: DataFrame) -> DataFrame:
    """Give titles whose only country is 'Unknown' every country of their directors.

    Donor countries of a cleaned director are the known countries of the
    other titles that director shares. A recipient gets one row per distinct
    country key, flagged `is_imputed`, and loses its 'Unknown' row; with no
    donor it keeps 'Unknown'. One pass: filled rows donate nothing. The
    placeholder 'Unknown' is left out on both sides, so the hot placeholder
    key is never joined.
    """
    ck = key("country")
    known = countries.filter(ck != UNKNOWN_KEY).select("show_id", "country", ck.alias("_ck"))
    recipients = countries.join(known.select("show_id").distinct(), "show_id", "left_anti").select("show_id").distinct()
    named = directors.select("show_id", key("director_cleaned").alias("_dk")).filter(F.col("_dk") != UNKNOWN_KEY)
    donors = (
        named.join(known, "show_id")
        .groupBy("_dk", "_ck")
        .agg(F.min("country").alias("country"))
    )
    filled = (
        named.join(recipients, "show_id")
        .join(donors, "_dk")
        .groupBy("show_id", "_ck")
        .agg(F.min("country").alias("country"))
        .select("show_id", "country", F.lit(True).alias("is_imputed"))
    )
    untouched = countries.join(filled.select("show_id").distinct(), "show_id", "left_anti").select(
        "show_id", "country", F.lit(False).alias("is_imputed")
    )
    return untouched.unionByName(filled)


def ids_having_all(pieces: DataFrame, value: str, labels: list[str]) -> DataFrame:
    """Relational division: ids whose values include the key of every listed label.

    Input rows must be one per (show_id, key(value)). Repeated labels count once.
    """
    wanted = sorted({lbl.rstrip(" ").lower() for lbl in labels})
    return (
        pieces.filter(key(value).isin(*wanted))
        .groupBy("show_id")
        .agg(F.count("*").alias("n_matched"))
        .filter(F.col("n_matched") == len(wanted))
    )
