"""Near-duplicate director names: alias candidates and transitive name clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import collapse_spaces_lower


def name_forms(directors: DataFrame, min_length: int = 6, column: str = "director_cleaned") -> DataFrame:
    """Distinct cleaned names, lower-cased with runs of spaces collapsed, placeholder left out."""
    forms = directors.select(collapse_spaces_lower(column).alias("name")).distinct()
    return forms.filter((F.col("name") != "unknown") & (F.length("name") >= min_length))


def deletion_variants(name: str, deletions: int) -> F.Column:
    """The name itself and every string left after deleting up to `deletions` (1 or 2) of its characters.

    Two names within that edit distance always share such a variant: an
    optimal alignment deletes from each side its substituted characters plus
    the characters the other side lacks, and leaves equal strings. Built with
    SQL higher-order functions, so it runs in the JVM.
    """
    one = f"transform(sequence(1, length({name})), i -> concat(substring({name}, 1, i - 1), substring({name}, i + 1)))"
    two = f"""flatten(transform(sequence(1, length({name}) - 1),
                 i -> transform(sequence(i + 1, length({name})),
                      j -> concat(substring({name}, 1, i - 1),
                                  substring({name}, i + 1, j - i - 1),
                                  substring({name}, j + 1)))))"""
    return F.expr(f"array_distinct(concat(array({name}), {one if deletions == 1 else f'{one}, {two}'}))")


def near_pairs(names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every unordered pair of names within `max_distance` edits (1 or 2), exactly.

    Candidates come from an equi-join on 64-bit hashes of shared deletion
    variants, never from comparing all pairs; each candidate is checked with
    Spark's bounded `levenshtein` as it is met, which also removes hash
    collisions, so only true pairs travel on. A name has hundreds of variants,
    which the planner's size estimate leaves out; the hint keeps it from
    broadcasting them.
    """
    if max_distance not in (1, 2):
        raise ValueError("deletion variants cover edit distances 1 and 2")
    hashes = F.transform(deletion_variants("name", max_distance), lambda v: F.xxhash64(v))
    keyed = names.select("name", F.explode(hashes).alias("variant"))
    a = keyed.select(F.col("name").alias("name_a"), "variant")
    b = keyed.select(F.col("name").alias("name_b"), "variant")
    met = a.hint("merge").join(b, "variant").filter(F.col("name_a") < F.col("name_b"))
    dist = F.levenshtein("name_a", "name_b", max_distance)
    return met.select("name_a", "name_b", dist.alias("distance")).filter(F.col("distance") >= 0).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    `edges` has columns (src, dst). Each round takes, for every node, the
    smallest label among itself and its neighbours, then jumps to the label
    of that label; labels only decrease and the loop stops when no label
    changes, so chains of any length resolve. Each round's labels are
    checkpointed to cut the lineage; only the count of changed labels
    reaches the driver.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("src")).alias("label"))
    labels = labels.checkpoint()
    while True:
        around = both.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("_nl")), "dst").groupBy(
            F.col("src").alias("node")
        ).agg(F.min("_nl").alias("_nl"))
        stepped = labels.join(around, "node").select("node", F.least("label", "_nl").alias("label"))
        jumped = (
            stepped.alias("x")
            .join(stepped.alias("y"), F.col("x.label") == F.col("y.node"))
            .select(F.col("x.node").alias("node"), F.least(F.col("x.label"), F.col("y.label")).alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.select("node", F.col("label").alias("_old")), "node").filter(
            F.col("label") != F.col("_old")
        ).count()
        labels = jumped
        if changed == 0:
            return labels


def name_clusters(pairs: DataFrame, max_distance: int = 1) -> DataFrame:
    """Clusters of names linked, transitively, by pairs within `max_distance` edits."""
    edges = pairs.filter(F.col("distance") <= max_distance).select(
        F.col("name_a").alias("src"), F.col("name_b").alias("dst")
    )
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("name"), F.col("label").alias("cluster_id"), "cluster_size"
    )


def alias_suggestions(directors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Proposed alias rules from pairs of near names: the name with fewer titles becomes an alias of the other.

    Of equally frequent names the smaller is the target. There is one rule per
    lower-cased spelling of the alias; the target is given in its commonest
    exact spelling. Names are stored in few bytes and take many in memory, which
    the planner's size estimate leaves out; the hints keep it from broadcasting them.
    """
    named = directors.select("show_id", collapse_spaces_lower("director_cleaned").alias("name"), "director_cleaned")
    spellings = named.groupBy("name", "director_cleaned").agg(F.count_distinct("show_id").alias("n"))
    shown = spellings.groupBy("name").agg(
        F.min(F.struct(-F.col("n"), "director_cleaned")).getField("director_cleaned").alias("shown"),
        F.collect_set(F.lower("director_cleaned")).alias("spellings"),
    )
    names = named.groupBy("name").agg(F.count_distinct("show_id").alias("titles")).join(shown.hint("merge"), "name")
    a, b = (names.select(F.col("name").alias(f"name_{s}"), F.struct("titles", "shown", "spellings").alias(s)) for s in "ab")
    both = pairs.join(a.hint("merge"), "name_a").join(b.hint("merge"), "name_b")
    # name_a is the smaller name of a pair
    a_is_target = F.col("a.titles") >= F.col("b.titles")
    ruled = both.select(
        F.when(a_is_target, F.col("b")).otherwise(F.col("a")).alias("alias"),
        F.when(a_is_target, F.col("a")).otherwise(F.col("b")).alias("target"),
        "distance",
    )
    return ruled.select(
        F.explode("alias.spellings").alias("alias_raw"),
        F.col("target.shown").alias("director_cleaned"),
        F.col("alias.titles").alias("alias_titles"),
        F.col("target.titles").alias("target_titles"),
        "distance",
    )
