"""Batch jobs that write tables: bronze merge, silver build, gold publish, full refresh.

Each version of the inputs gets a folder of plain Parquet tables of its own. So
no table that is in use is ever overwritten, and a rerun, or a restart after a
stop at any point, writes only the tables that are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics, views
from marquee.operators.bronze import current_rows
from marquee.plans.bronze_table import BUCKETS, BronzeTable
from marquee.plans.silver import DERIVED_TABLES, SilverModel, StoredSilver
from marquee.plans.store import TableStore, input_fingerprint
from marquee.sources.tables import CATALOG_COLUMNS, RECORD_COLUMNS, CatalogInputs, table_path

BRONZE = "bronze_reload_merge"
MERGED_FILES = "merged_files"


def file_states(rows: DataFrame, name: str = "source_file") -> DataFrame:
    """Rows (file name, rows, checksum): what each file holds, whatever the order of its rows."""
    checksum = F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")).cast("string")
    return rows.groupBy(name).agg(F.count("*").alias("rows"), checksum.alias("checksum"))


# -- bronze ------------------------------------------------------------------------------

def merge_deliveries(feed: DataFrame, store: TableStore, buckets: int = BUCKETS) -> DataFrame:
    """Upsert delivered records into the bronze table, keyed on show_id.

    Row count and checksum of each merged file are recorded afterwards, and only
    a file that holds exactly what was merged before is passed over; one that
    arrives in parts is merged part by part. Latest-wins merging is order-free
    and idempotent, so any order or batches give the same table, and what a stop
    left unrecorded is merged again without harm.
    """
    bronze, merged = BronzeTable(store.spark, store.root, buckets), f"{MERGED_FILES}_{buckets}"
    files = file_states(feed.select(*RECORD_COLUMNS))
    if store.has(merged):
        files = files.join(store.read(merged), ["source_file", "rows", "checksum"], "left_anti")
    if not files.isEmpty():
        bronze.merge(feed.join(files.select("source_file"), "source_file", "left_semi"))
        store.append(files, merged)
    return bronze.current()


def follow_deliveries(feed: DataFrame, store: TableStore, buckets: int = BUCKETS) -> DataFrame:
    """Keep the bronze table equal to all of `feed`, merging only the files that are new.

    Where a file merged earlier has changed or gone, the table is built anew. The
    record of merged files is emptied before and filled after that, so that a
    build which stopped half-way is done again.
    """
    merged = f"{MERGED_FILES}_{buckets}"
    files = file_states(feed.select(*RECORD_COLUMNS))
    held = store.read(merged) if store.has(merged) else files.limit(0)
    if held.isEmpty() or not held.join(files, ["source_file", "rows", "checksum"], "left_anti").isEmpty():
        store.write(files.limit(0), merged)
        BronzeTable(store.spark, store.root, buckets).replace(feed)
        store.write(files, merged)
    return merge_deliveries(feed, store, buckets)


def snapshot_diff(feed: DataFrame, t1: str, t2: str) -> DataFrame:
    """Ids added or changed between the catalog as loaded at two times (t1 < t2).

    Times are ISO texts; give a zone (e.g. a trailing Z for UTC) to make them
    independent of the session time zone.

    Each state is the latest-wins merge of the records loaded up to that
    time, NULL ids left out. A changed id lists the catalog columns that
    differ (NULL equal to NULL), in table order.
    """
    def state(t: str) -> DataFrame:
        rows = feed.filter(F.col("ingested_at") <= F.lit(t).cast("timestamp"))
        return current_rows(rows).filter(F.col("show_id").isNotNull()).select(*CATALOG_COLUMNS)

    old = state(t1).select("show_id", *[F.col(c).alias(f"_o_{c}") for c in CATALOG_COLUMNS[1:]],
                           F.lit(True).alias("_had"))
    new = state(t2)
    joined = new.join(old, "show_id", "left")
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_o_{c}")), F.lit(c)) for c in CATALOG_COLUMNS[1:]
    ]))
    return (
        joined.select(
            "show_id",
            F.when(F.col("_had").isNull(), F.lit("added")).otherwise(F.lit("changed")).alias("change"),
            F.when(F.col("_had").isNull(), F.array().cast("array<string>")).otherwise(differing)
            .alias("changed_columns"),
        )
        .filter((F.col("change") == "added") | (F.size("changed_columns") > 0))
    )


# -- silver and gold ---------------------------------------------------------------------

# Public silver tables and the model table each is taken from.
SILVER_TABLES = {
    "silver_titles": "titles",
    "id_crosswalk": "id_map",
    "director_bridge": "directors",
    "country_imputation": "countries",
    "genre_bridge": "genres",
    "cast_bridge": "cast",
}

# Model table names of the published silver tables.
PUBLISHED_AS_MODEL = {
    "survivors": "silver_titles",
    "mapped": "id_crosswalk",
    "directors": "director_bridge",
    "countries": "country_imputation",
    "genres": "genre_bridge",
    "cast": "cast_bridge",
}

# The twelve analytical answers, each over the stored silver tables.
ANSWERS = {
    "directors_of_both_types": lambda m: analytics.directors_of_both_types(m.titles, m.directors),
    "genre_counts_by_country": lambda m: analytics.genre_counts_by_country(m.titles, m.countries, m.genres),
    "top_director_per_year": lambda m: analytics.top_director_per_year(m.titles, m.directors),
    "avg_duration_by_genre": lambda m: analytics.avg_duration_by_genre(m.titles, m.genres),
    "directors_of_both_genres": lambda m: analytics.directors_of_both_genres(m.titles, m.genres, m.directors),
    "top_performer_genres": lambda m: analytics.top_performer_genres(m.titles, m.cast, m.genres),
    "genre_yearly_trend": lambda m: analytics.genre_yearly_trend(m.titles, m.genres),
    "top_collaborations": lambda m: analytics.top_collaborations(m.directors, m.cast),
    "duration_stats_by_genre": lambda m: analytics.duration_stats_by_genre(m.titles, m.genres),
    "long_series_by_country": lambda m: analytics.long_series_by_country(m.titles, m.countries),
    "duration_bucket_share": lambda m: analytics.duration_bucket_share(m.titles),
    "rating_by_type": lambda m: analytics.rating_by_type(m.titles),
}


def build_model(current: DataFrame, inputs: CatalogInputs, store: TableStore) -> StoredSilver:
    """Write the silver model's tables from stored current rows; tables already written are kept."""
    model = SilverModel(current=current, junk=inputs.junk, aliases=inputs.aliases)
    for name in DERIVED_TABLES:
        model.__dict__[name] = store.put(getattr(model, name), name)
    stored = StoredSilver(store)
    stored.__dict__["current"] = current
    return stored


def publish_silver(model: StoredSilver, store: TableStore) -> list[str]:
    for public, attr in SILVER_TABLES.items():
        store.put(getattr(model, attr), public)
    return list(SILVER_TABLES)


def gold_views(model: StoredSilver) -> dict[str, DataFrame]:
    args = (model.titles, model.directors, model.cast, model.countries, model.genres)
    return {"wide": views.wide_view(*args), "summary": views.summary_view(*args)}


def publish_gold(spark: SparkSession, silver: TableStore) -> DataFrame:
    """Publish the wide and summary views by name over the stored silver tables.

    The views are replaced by name, read the stored tables, and stay lazy: a
    dashboard query over them runs against the current silver tables. Other
    sessions of the application read them as `global_temp.wide` and
    `global_temp.summary`. Returns one row per view with its row count.
    """
    model = StoredSilver(silver, PUBLISHED_AS_MODEL)
    for name, df in gold_views(model).items():
        df.createOrReplaceTempView(name)
        df.createOrReplaceGlobalTempView(name)
    wide = views.wide_row_count(model.titles, model.directors, model.cast, model.countries, model.genres)
    counts = [("wide", wide.first()[0]), ("summary", model.titles.count())]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


def catalog_refresh(spark: SparkSession, inputs: CatalogInputs, store: TableStore) -> DataFrame:
    """Deliveries to bronze, the silver model, gold views and the twelve answers.

    `store` is a folder of its own for these inputs. Each result is written as a
    table there; the returned rows give every written table's name and row
    count. A rerun, or a restart after a stop at any point, writes only what is
    missing.
    """
    bronze = store.put(current_rows(inputs.feed), BRONZE)
    model = build_model(bronze, inputs, store)
    # stop before publishing anything built on a model that breaks an invariant
    gold = gold_views(model)
    views.assert_integrity(views.integrity_checks(
        model.titles, model.directors, model.countries, model.genres, model.cast, gold["summary"]
    ))
    written = [BRONZE, *publish_silver(model, store)]
    results = {f"gold_{name}_view": df for name, df in gold.items()} | {name: fn(model) for name, fn in ANSWERS.items()}
    for name, df in results.items():
        store.put(df, name)
        written.append(name)
    return spark.createDataFrame([(name, store.read(name).count()) for name in written], "table_name string, row_count bigint")


def append_refresh(refreshed: DataFrame, store: TableStore, history: TableStore) -> DataFrame:
    """Add the tables of one refresh to those of earlier ones; return the row counts of all.

    Each table of `history` has one partition per refresh, named for the folder
    of `store`, so that adding the same refresh again changes nothing. Bronze
    holds all deliveries anyway and isn't added up.
    """
    counts = []
    for name, rows in sorted(tuple(r) for r in refreshed.collect()):
        if name != BRONZE:
            store.read(name).write.mode("overwrite").parquet(f"{history.path(name)}/refresh=of_{store.root.rsplit('/', 1)[-1]}")
            rows = history.read(name).count()
        counts.append((name, rows))
    return history.spark.createDataFrame(counts, "table_name string, row_count bigint")


def with_uploads(current: DataFrame, uploads: DataFrame) -> DataFrame:
    """Current rows plus uploaded ones; of an id that was delivered as well, the delivered row stays.

    Of an id uploaded several times, the row of the last file, then the last record stays.
    """
    rows = uploads.withColumnsRenamed({"file_name": "source_file", "record_no": "line_no"})
    latest = current_rows(rows.withColumn("ingested_at", F.lit(None).cast("timestamp")))
    ids = current.select("show_id").distinct()
    return current.select(*RECORD_COLUMNS).unionByName(latest.join(ids, "show_id", "left_anti").select(*RECORD_COLUMNS))


def refresh_with_uploads(current: DataFrame, uploads: DataFrame, inputs: CatalogInputs, store: TableStore) -> DataFrame:
    """Rebuild silver from current and uploaded rows and publish the summary; return it.

    Other sessions of the application read the summary as `global_temp.catalog_summary`.
    """
    bronze = store.put(with_uploads(current, uploads), "bronze_with_uploads")
    model = build_model(bronze, inputs, store)
    publish_silver(model, store)
    summary = store.put(gold_views(model)["summary"], "gold_summary_view")
    summary.createOrReplaceGlobalTempView("catalog_summary")
    return summary


def inputs_tag(spark: SparkSession, base_dir: str, *more: str) -> str:
    """A tag naming one version of the stored inputs in `base_dir`; `more` names further tables."""
    names = ["title_feed", "junk_directors", "director_aliases", *more]
    return input_fingerprint(spark, [table_path(base_dir, n) for n in names])
