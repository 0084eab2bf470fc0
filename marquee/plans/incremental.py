"""Keep the silver model current as delivered files arrive, touching only affected titles.

For each new batch of records:

1. the batch is merged into the bronze table (only its buckets);
2. the affected title groups are the (title, type) keys of the batch ids'
   rows before and after the merge;
3. survivors, id map rows and the four bridges are recomputed for those
   groups only, from the bronze rows of those groups;
4. country imputation is recomputed for the titles whose inputs can have
   changed: the affected titles and every title sharing a director with one;
5. every other row of every table is carried over unchanged (anti-joins
   against the small affected sets, which the planner broadcasts).

The result equals a build from scratch over all records merged so far, for
any batching, because each step recomputes exactly the rows whose inputs
changed. The model of each batch is a folder of Parquet tables made from the
one before, so a restart resumes with the first table not yet written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import key
from marquee.operators import bridges, clean
from marquee.plans.bronze_table import BronzeTable
from marquee.plans.silver import DERIVED_TABLES, LIST_COLUMNS, SilverModel, StoredSilver
from marquee.plans.store import TableStore, path_exists
from marquee.sources.tables import RECORD_COLUMNS, CatalogInputs

UNKNOWN_KEY = "unknown"


def _silver_as_of(spark: SparkSession, root: str, batch: int) -> TableStore:
    return TableStore(spark, f"{root}/silver_batch_{batch}")


def _group_keys(rows: DataFrame) -> DataFrame:
    return rows.select(key(F.trim("title")).alias(clean.TITLE_KEY), key("type").alias(clean.TYPE_KEY)).distinct()


def _null_safe_on(left: DataFrame, right: DataFrame):
    return (left[clean.TITLE_KEY].eqNullSafe(right[clean.TITLE_KEY])
            & left[clean.TYPE_KEY].eqNullSafe(right[clean.TYPE_KEY]))


def _without(table: DataFrame, ids: DataFrame, column: str = "show_id") -> DataFrame:
    """Rows of `table` whose id column is not among `ids` (column order kept)."""
    return table.join(ids.select(F.col("show_id").alias(column)), column, "left_anti").select(*table.columns)


def _only(table: DataFrame, ids: DataFrame, column: str = "show_id") -> DataFrame:
    """Rows of `table` whose id column is among `ids` (column order kept)."""
    return table.join(ids.select(F.col("show_id").alias(column)), column, "left_semi").select(*table.columns)


def apply_batch(batch: DataFrame, inputs: CatalogInputs, root: str, number: int) -> StoredSilver:
    """Merge one batch of delivered records and write the silver model as of this batch.

    Batches are numbered from 0 without gaps.
    """
    spark = inputs.feed.sparkSession
    table, store = BronzeTable(spark, root), _silver_as_of(spark, root, number)
    rows = batch.select(*RECORD_COLUMNS)
    ids = rows.filter(F.col("show_id").isNotNull()).select("show_id").distinct()
    # written before the merge and only once, so that a batch which comes again still knows what it replaced
    held = table.current() if table.exists() else rows.limit(0)
    replaced = store.put(held.join(ids, "show_id", "left_semi"), "replaced_rows")
    touched = table.merge(rows)
    bronze = table.current()
    if number == 0:
        model = SilverModel(current=bronze, junk=inputs.junk, aliases=inputs.aliases)
        for name in DERIVED_TABLES:
            model.__dict__[name] = store.put(getattr(model, name), name)
        return StoredSilver(store)
    old = StoredSilver(_silver_as_of(spark, root, number - 1))

    after = table.read(touched).select(*RECORD_COLUMNS).join(ids, "show_id", "left_semi")
    groups = _group_keys(after.unionByName(replaced))

    # survivors and id map of the affected groups
    eligible = clean.eligible_rows(bronze, inputs.junk)
    keyed = clean.keyed_titles(eligible)
    keyed_g = keyed.join(groups, _null_safe_on(keyed, groups), "left_semi")
    old_survivors_g = old.survivors.join(groups, _null_safe_on(old.survivors, groups), "left_semi")
    survivors = store.put(
        old.survivors.join(groups, _null_safe_on(old.survivors, groups), "left_anti")
        .unionByName(clean.survivors(keyed_g)),
        "survivors",
    )
    survivors_g = survivors.join(groups, _null_safe_on(survivors, groups), "left_semi")
    affected = old_survivors_g.select("show_id").unionByName(survivors_g.select("show_id")).distinct()
    eligible_g = eligible.join(keyed_g.select("show_id"), "show_id", "left_semi")
    mapped = store.put(
        _without(old.mapped, affected, "canonical_show_id")
        .unionByName(clean.crosswalk(eligible_g, survivors_g, LIST_COLUMNS)),
        "mapped",
    )
    mapped_g = _only(mapped, affected, "canonical_show_id")

    # bridges of the affected titles, each written and read back
    rules = store.put(old.alias_rules, "alias_rules")  # the rules do not change between deliveries
    directors = store.put(
        _without(old.directors, affected).unionByName(bridges.director_bridge(mapped_g, rules)),
        "directors",
    )
    countries_split = store.put(
        _without(old.countries_split, affected).unionByName(bridges.country_bridge(mapped_g)),
        "countries_split",
    )
    genre_pieces = store.put(
        _without(old.genre_pieces, affected).unionByName(bridges.genre_pieces(mapped_g)),
        "genre_pieces",
    )
    store.put(
        _without(old.genres, affected).unionByName(bridges.repair_broken_genre(_only(genre_pieces, affected))),
        "genres",
    )
    store.put(_without(old.cast, affected).unionByName(bridges.cast_bridge(mapped_g)), "cast")

    # imputation: affected titles and titles sharing a director with one of them
    dkey = key("director_cleaned")
    touched_directors = (
        _only(old.directors, affected).unionByName(_only(directors, affected))
        .select(dkey.alias("_dk")).filter(F.col("_dk") != UNKNOWN_KEY).distinct()
    )
    named = directors.select("show_id", dkey.alias("_dk"))
    near = named.join(touched_directors, "_dk", "left_semi").select("show_id")
    recipients = near.unionByName(affected).distinct()
    # every donor of a recipient shares one of the recipient's directors
    recipient_directors = _only(named, recipients).select("_dk").filter(F.col("_dk") != UNKNOWN_KEY).distinct()
    scope = named.join(recipient_directors, "_dk", "left_semi").select("show_id").unionByName(recipients).distinct()
    imputed = _only(bridges.impute_countries(_only(countries_split, scope), _only(directors, scope)), recipients)
    store.put(_without(old.countries, recipients).unionByName(imputed), "countries")
    return StoredSilver(store)


def refresh(stream: DataFrame, inputs: CatalogInputs, root: str, checkpoint: str) -> StoredSilver:
    """Apply the delivered files that are new to `stream` and return the model.

    The checkpoint records which files went into which batch. After a stop the
    same batch is applied again, and the tables it has written are kept.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, inputs, root, batch_id)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()
    spark = inputs.feed.sparkSession
    last = 0
    while path_exists(spark, _silver_as_of(spark, root, last + 1).root):
        last += 1
    return StoredSilver(_silver_as_of(spark, root, last))
