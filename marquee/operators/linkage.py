"""Linking titles that are the same film or series under different spellings.

Pairs of titles are compared on several fields. How much agreement in a field
says is learned from the catalog itself: random pairs show how often different
titles agree by chance, and expectation maximisation over the candidate pairs
how often the same title agrees.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import key
from marquee.operators.analytics import UNKNOWN_KEY
from marquee.operators.fuzzy import deletion_variants

# Levels per compared field, from 0 for no agreement; a missing value says nothing.
FIELDS = {"title": 3, "type": 2, "year": 3, "minutes": 3, "directors": 2, "performers": 3}
ROUNDS = 200
RANDOM_PARTNERS = 16


@dataclass(frozen=True)
class MatchModel:
    """Chances of each field's levels for the same title and for different ones, and the share of matches."""

    same: dict[str, list[float]]
    different: dict[str, list[float]]
    share: float

    def evidence(self, levels: dict[str, int | None]) -> float:
        """Log (base 2) of how much likelier these levels are for the same title."""
        seen = ((f, v) for f, v in levels.items() if v is not None)
        return sum(math.log2(self.same[f][v] / self.different[f][v]) for f, v in seen)

    def chance(self, levels: dict[str, int | None]) -> float:
        odds = self.evidence(levels) + math.log2(self.share / (1 - self.share))
        return 1 / (1 + 2.0 ** -max(min(odds, 1000), -1000))


def _shares(counts: list[float]) -> list[float]:
    """Counts as shares; half an observation more each, so that none is impossible."""
    return [(c + 0.5) / (sum(counts) + len(counts) / 2) for c in counts]


Patterns = list[tuple[dict[str, int | None], int]]


def learn_weights(candidates: Patterns, random: Patterns) -> MatchModel:
    """Fit the model to counted patterns of levels of candidate pairs and of random pairs."""

    def tally(weighted: list[tuple[dict[str, int | None], float]]) -> dict[str, list[float]]:
        return {f: _shares([sum(w for p, w in weighted if p[f] == level) for level in range(n)]) for f, n in FIELDS.items()}

    different = tally([(p, float(n)) for p, n in random])
    # to begin with, the same title mostly agrees in full
    model = MatchModel({f: _shares([1.0] * (n - 1) + [8.0 * n]) for f, n in FIELDS.items()}, different, 0.5)
    total = sum(n for _, n in candidates)
    for _ in range(ROUNDS if total else 0):
        expected = [(p, n * model.chance(p)) for p, n in candidates]
        share = (sum(w for _, w in expected) + 0.5) / (total + 1)
        done = abs(share - model.share) < 1e-9
        model = MatchModel(tally(expected), different, share)
        if done:
            break
    return model


def title_records(titles: DataFrame, directors: DataFrame, cast: DataFrame) -> DataFrame:
    """One row per title with the fields that are compared."""

    def names(bridge: DataFrame, column: str, name: str) -> DataFrame:
        known = bridge.select("show_id", key(column).alias("name")).where(F.col("name") != UNKNOWN_KEY)
        return known.groupBy("show_id").agg(F.collect_set("name").alias(name))

    words = F.regexp_extract_all(F.lower("base_title"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    rows = titles.where("base_title IS NOT NULL").select(
        "show_id", F.col("title").alias("shown"), words.alias("words"), key("type").alias("type"), F.col("release_year").alias("year"), F.col("duration_minutes").alias("minutes")
    )
    rows = rows.withColumn("title", F.array_join("words", " "))
    return rows.join(names(directors, "director_cleaned", "directors"), "show_id", "left").join(names(cast, "cast", "performers"), "show_id", "left")


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids whose titles differ in one word at most, or in one letter where they have one or two words.

    Each title looks up its words with one of them left out, or with one letter
    left out; equal titles meet as well.
    """
    words = F.transform("words", lambda _, i: F.xxhash64(F.concat(F.slice("words", F.lit(1), i), F.slice("words", i + 2, F.size("words")))))
    letters = F.transform(deletion_variants("title", 1), lambda v: F.xxhash64(v))
    keys = F.when(F.size("words") > 2, F.array_append(words, F.xxhash64("title"))).otherwise(F.array_union(letters, F.array(F.xxhash64("title"))))
    held = records.where("title <> ''").select("show_id", F.explode(F.array_distinct(keys)).alias("key"))
    a, b = (held.withColumnRenamed("show_id", x) for x in "ab")
    return a.join(b, "key").where("a < b").select("a", "b").distinct()


def random_pairs(records: DataFrame) -> DataFrame:
    """Pairs of titles that meet by chance, a few for each title, with their records.

    The records travel once to their group, not once more for every pair.
    """
    groups = max(1, records.count() // RANDOM_PARTNERS)
    group = F.pmod(F.xxhash64("show_id"), F.lit(groups)).alias("group")
    a, b = (_side(records, side, group) for side in "ab")
    return a.join(b, "group").where("a < b").drop("group")


def _side(records: DataFrame, side: str, *more: Column) -> DataFrame:
    return records.select(F.col("show_id").alias(side), F.struct(*records.columns).alias(f"of_{side}"), *more)


def with_records(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Pairs (a, b) of ids with the records of both."""
    return pairs.join(_side(records, "a"), "a").join(_side(records, "b"), "b")


def compared(pairs: DataFrame) -> DataFrame:
    """Pairs with records, as a level for each field."""

    def of(field: str) -> tuple[Column, Column]:
        return F.col(f"of_a.{field}"), F.col(f"of_b.{field}")

    def apart(field: str, near: int) -> Column:
        x, y = of(field)
        return F.when(x == y, 2).when(F.abs(x - y) <= near, 1).when(x != y, 0)

    (t, u), (k, m), (d, e), (p, q) = of("title"), of("type"), of("directors"), of("performers")
    both = F.size(F.array_intersect(p, q))
    return pairs.select(
        "a",
        "b",
        F.when(t == u, 2).when(F.levenshtein(t, u, 2) >= 0, 1).otherwise(0).alias("title"),
        (k == m).cast("int").alias("type"),
        apart("year", 1).alias("year"),
        apart("minutes", 2).alias("minutes"),
        F.arrays_overlap(d, e).cast("int").alias("directors"),
        F.when(2 * both >= F.least(F.size(p), F.size(q)), 2).when(both > 0, 1).when(both == 0, 0).alias("performers"),
    )


def patterns(levels: DataFrame) -> Patterns:
    """How often each combination of levels occurs; there are at most a few thousand combinations."""
    return [({f: r[f] for f in FIELDS}, r["count"]) for r in levels.groupBy(*FIELDS).count().collect()]


def link_titles(titles: DataFrame, directors: DataFrame, cast: DataFrame, least: float = 0.9) -> DataFrame:
    """Pairs of titles that are the same film or series with a chance of at least `least`.

    Returns show_id_a, show_id_b, title_a, title_b, weight (log2 of how much
    likelier the fields' agreement is for the same title) and chance. Titles
    without a name are in no pair.
    """
    records = title_records(titles, directors, cast).checkpoint()
    levels = compared(with_records(candidate_pairs(records), records)).checkpoint()
    model = learn_weights(patterns(levels), patterns(compared(random_pairs(records))))
    weight = F.lit(0.0)
    for field in FIELDS:
        steps = [math.log2(s / d) for s, d in zip(model.same[field], model.different[field], strict=True)]
        weight = weight + F.coalesce(F.get(F.array(*map(F.lit, steps)), F.col(field)), F.lit(0.0))
    odds = F.col("weight") + math.log2(model.share / (1 - model.share))
    found = levels.select("a", "b", weight.alias("weight")).withColumn("chance", 1 / (1 + F.pow(F.lit(2.0), -odds))).where(F.col("chance") >= least)
    for side in "ab":
        found = found.join(records.select(F.col("show_id").alias(side), F.col("shown").alias(f"title_{side}")), side)
    return found.select(F.col("a").alias("show_id_a"), F.col("b").alias("show_id_b"), "title_a", "title_b", "weight", "chance")
