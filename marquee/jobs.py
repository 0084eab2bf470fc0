"""Runnable catalog jobs, one per report or table, each taking (spark, base_dir).

`base_dir` is the folder holding the stored inputs (`title_feed`,
`junk_directors`, `director_aliases`, `csv_records` as Parquet). Every job
reads them whole and returns a lazy DataFrame; nothing is collected.

Jobs over the silver model read it from the session's shared work folder
(`spark.checkpoint.dir`), where `plans.silver.stored_silver` builds it once
per version of the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import key
from marquee.operators import analytics, audit, bridges, clean, deliveries, descriptions, fuzzy, item_sets, linkage, performers, views
from marquee.plans.silver import StoredSilver, stored_silver
from marquee.sources.csv_records import ParsedRecords
from marquee.streaming import ingest
from marquee.plans import incremental, pipeline, star
from marquee.plans.bronze_table import BUCKETS
from marquee.plans.store import TableStore, input_fingerprint
from marquee.plans.uploads import load_uploads
from marquee.session import ensure_checkpoint_dir, work_dir
from marquee.sources.tables import load_catalog, read_table, table_path


def _model(spark: SparkSession, base_dir: str) -> StoredSilver:
    return stored_silver(spark, base_dir)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return stored_silver(spark, base_dir).current


# -- bronze and profiling ------------------------------------------------------------

def raw_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered rows per file and in total, to reconcile loads."""
    return audit.row_counts_by_file(read_table(spark, base_dir, "title_feed"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs per column of the delivered rows."""
    return audit.null_profile(read_table(spark, base_dir, "title_feed"))


def value_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per rating, duration and release year (delivered rows) and per genre (genre table)."""
    m = _model(spark, base_dir)
    feed = read_table(spark, base_dir, "title_feed")
    parts = [audit.value_frequencies(feed, c) for c in ("rating", "duration", "release_year")]
    genre = (
        m.genres.groupBy(key("genre").alias("_k"))
        .agg(F.min("genre").alias("value"), F.count("*").alias("row_count"))
        .select(F.lit("genre").alias("column_name"), "value", "row_count")
    )
    out = parts[0]
    for p in parts[1:] + [genre]:
        out = out.unionByName(p)
    return out


def raw_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """A short preview of the delivered rows (the limit is the point of a preview)."""
    return read_table(spark, base_dir, "title_feed").limit(n)


def duplicate_show_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog ids (by key) delivered more than once, with row and file counts."""
    return audit.duplicate_ids(read_table(spark, base_dir, "title_feed"))


def duplicate_title_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(title, type) combinations repeated among the current rows."""
    return audit.duplicate_keys(_current(spark, base_dir)).select("title", "type", "occurrences")


def duplicate_title_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of repeated (title, type) combinations, for review."""
    return audit.duplicate_rows(_current(spark, base_dir))


def related_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of any type whose title belongs to a repeated (title, type)."""
    return audit.related_duplicates(_current(spark, base_dir))


def missing_country_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows with no country: candidates for country filling."""
    return audit.missing_rows(_current(spark, base_dir), "country")


def lookup_titles(spark: SparkSession, base_dir: str, column: str = "rating",
                  values: tuple[str, ...] = ("TV-MA", "r", "nc-17")) -> DataFrame:
    return audit.lookup_rows(_current(spark, base_dir), column, list(values))


def search_titles(spark: SparkSession, base_dir: str, column: str = "title", pattern: str = "the ",
                  mode: str = "prefix") -> DataFrame:
    """Current rows whose column starts with or contains a plain-text pattern."""
    return audit.search_rows(_current(spark, base_dir), column, pattern, mode)


def recode_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivered titles and ratings beside their cleaned forms, before deduplication."""
    return clean.recode_preview(_current(spark, base_dir))


def recode_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating label and parsed duration (minutes, bucket, seasons) per current row."""
    return clean.recode_titles(_current(spark, base_dir))


def dated_titles_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per (title, type) with date_added parsed to a date."""
    return clean.dated_titles_preview(_current(spark, base_dir))


def _uploads(spark: SparkSession, base_dir: str) -> ParsedRecords:
    store = TableStore(spark, work_dir(spark, "uploads", base_dir))
    return load_uploads(read_table(spark, base_dir, "csv_records"), store)


def csv_bronze_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load uploaded CSV files that are new into bronze; return the uploads' catalog rows."""
    return _uploads(spark, base_dir).valid


def csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load uploaded CSV files that are new; return the records that can't be used, with the reason."""
    return _uploads(spark, base_dir).quarantine


def catalog_growth_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added, changed and left unchanged by each delivered file."""
    return deliveries.growth_by_file(read_table(spark, base_dir, "title_feed"))


def delivery_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, the records that the cleaning rules can't use fully."""
    return deliveries.quality_by_file(read_table(spark, base_dir, "title_feed"), read_table(spark, base_dir, "junk_directors"))


def delivery_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivered record with its fate: title, merged, superseded or dropped."""
    m = _model(spark, base_dir)
    return deliveries.record_fates(
        read_table(spark, base_dir, "title_feed"), m.current, read_table(spark, base_dir, "junk_directors"), m.titles, m.id_map
    )


# -- silver tables -----------------------------------------------------------------------

def silver_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One cleaned, recoded row per normalised (title, type)."""
    return _model(spark, base_dir).titles


def id_crosswalk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every eligible catalog id mapped to the id of its surviving title."""
    return _model(spark, base_dir).id_map


def alias_rules_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated director alias rules, collapsed and checked for conflicts."""
    return bridges.validate_aliases(read_table(spark, base_dir, "director_aliases"))


def director_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors per title, with alias rules applied and compound credits expanded."""
    return _model(spark, base_dir).directors


def country_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries per title as split, with Unknown for titles naming none."""
    return _model(spark, base_dir).countries_split


def genre_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres per title, with the label broken by the comma split repaired."""
    return _model(spark, base_dir).genres


def cast_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Performers per title, with quotes, '?' junk and blanks scrubbed."""
    return _model(spark, base_dir).cast


def country_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """The countries table: titles without a country get their directors' countries."""
    return _model(spark, base_dir).countries


def director_country_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (director, country) pairs sharing a title."""
    m = _model(spark, base_dir)
    return bridges.director_country_pairs(m.directors, m.countries_split)


def titles_having_all_genres(spark: SparkSession, base_dir: str,
                             labels: tuple[str, ...] = ("Arts", "Entertainment", "and Culture")) -> DataFrame:
    return bridges.ids_having_all(_model(spark, base_dir).genre_pieces, "genre", list(labels))


def fill_remaining_nulls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles with NULL text attributes replaced by a placeholder for reporting."""
    return clean.fill_remaining_nulls(_model(spark, base_dir).titles)


def fill_missing_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated length of movies without one, from movies sharing a genre."""
    m = _model(spark, base_dir)
    return analytics.fill_missing_durations(m.titles, m.genres)


# -- audits over the model ----------------------------------------------------------

def titles_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles per country (before imputation)."""
    return audit.entities_per_value(_model(spark, base_dir).countries_split, "country")


def titles_per_performer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles per performer."""
    return audit.entities_per_value(_model(spark, base_dir).cast, "cast")


def approx_titles_per_performer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles per performer as a decimal number; the counts are exact."""
    titles = analytics.titles_per_value(_model(spark, base_dir).cast, "cast")
    return titles.select("cast", F.col("titles").cast("double").alias("est_titles"))


def director_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director spellings with their cleaned name and title count, sorted for review."""
    return audit.directors_by_spelling(_model(spark, base_dir).directors)


def director_spelling_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director spellings that differ only in case, spacing or punctuation."""
    return audit.spelling_variants(_model(spark, base_dir).directors, "director")


def unexpanded_compound_directors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned director names that still credit several people."""
    return audit.unexpanded_compounds(_model(spark, base_dir).directors)


def multi_country_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current rows of surviving titles listed under several countries."""
    m = _model(spark, base_dir)
    return audit.multi_valued_ids(m.current, m.countries_split, "n_countries")


def suspicious_cast_trace(spark: SparkSession, base_dir: str,
                          tokens: tuple[str, ...] = ("1", "2", "3", "A")) -> DataFrame:
    m = _model(spark, base_dir)
    return audit.trace_values(m.cast, m.id_map, "cast", list(tokens))


def model_integrity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violations per invariant of the silver and gold model, all 0; fails if one is violated."""
    ensure_checkpoint_dir(spark)
    m = _model(spark, base_dir)
    summary = views.summary_view(m.titles, m.directors, m.cast, m.countries, m.genres)
    # kept, so that the report doesn't count again what was just looked at
    checks = views.integrity_checks(m.titles, m.directors, m.countries, m.genres, m.cast, summary).checkpoint()
    views.assert_integrity(checks)
    return checks


# -- gold views ---------------------------------------------------------------------------

def gold_wide_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each title crossed with its directors, performers, countries and genres."""
    m = _model(spark, base_dir)
    return views.wide_view(m.titles, m.directors, m.cast, m.countries, m.genres)


def gold_summary_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per title with its bridge values as sorted lists."""
    m = _model(spark, base_dir)
    return views.summary_view(m.titles, m.directors, m.cast, m.countries, m.genres)


# -- the twelve analytical answers and related reports ---------------------------

def directors_of_both_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors with both movies and TV shows, with counts of each."""
    m = _model(spark, base_dir)
    return analytics.directors_of_both_types(m.titles, m.directors)


def genre_counts_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, Comedy and Action movie counts."""
    m = _model(spark, base_dir)
    return analytics.genre_counts_by_country(m.titles, m.countries, m.genres)


def top_director_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per release year, the director(s) with most movies."""
    m = _model(spark, base_dir)
    return analytics.top_director_per_year(m.titles, m.directors)


def avg_duration_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean movie length per genre."""
    m = _model(spark, base_dir)
    return analytics.avg_duration_by_genre(m.titles, m.genres)


def directors_of_both_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directors with Horror and Comedy movies, with both counts."""
    m = _model(spark, base_dir)
    return analytics.directors_of_both_genres(m.titles, m.genres, m.directors)


def top_performer_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """The performer in most distinct titles, and their top three genres."""
    m = _model(spark, base_dir)
    return analytics.top_performer_genres(m.titles, m.cast, m.genres)


def genre_yearly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per genre and year, against the previous year present."""
    m = _model(spark, base_dir)
    return analytics.genre_yearly_trend(m.titles, m.genres)


def top_collaborations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten director-performer pairs with most titles together."""
    m = _model(spark, base_dir)
    return analytics.top_collaborations(m.directors, m.cast)


def duration_stats_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shortest, mean and longest movie per genre."""
    m = _model(spark, base_dir)
    return analytics.duration_stats_by_genre(m.titles, m.genres)


def long_series_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per country, TV shows running more than three seasons."""
    m = _model(spark, base_dir)
    return analytics.long_series_by_country(m.titles, m.countries)


def duration_bucket_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of distinct movies per duration bucket."""
    return analytics.duration_bucket_share(_model(spark, base_dir).titles)


def rating_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movies and TV shows per cleaned rating label."""
    return analytics.rating_by_type(_model(spark, base_dir).titles)


def approx_duration_quantiles_by_genre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile movie length per genre."""
    m = _model(spark, base_dir)
    return analytics.approx_duration_quantiles_by_genre(m.titles, m.genres)


def collaboration_pairs(spark: SparkSession, base_dir: str, min_titles: int = 2) -> DataFrame:
    """Every director-performer pair with at least two titles together."""
    m = _model(spark, base_dir)
    return analytics.collaboration_pairs(m.titles, m.directors, m.cast, min_titles)


def dashboard_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title counts at every level of country, genre, rating label and year, stored as a table."""
    m = _model(spark, base_dir)
    cube = analytics.title_cube(m.titles, m.countries, m.genres)
    return _catalog_store(spark, base_dir, "catalog").put(cube, "dashboard_cube")


def top_directors_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten directors with most titles, with movie and TV show counts."""
    m = _model(spark, base_dir)
    return analytics.top_directors_overall(m.titles, m.directors)


def director_catalog_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per director: titles, movies, TV shows, year range and countries."""
    m = _model(spark, base_dir)
    return analytics.director_catalog_profile(m.titles, m.directors, m.countries)


def genre_rating_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per genre, rating label and year, with their share."""
    m = _model(spark, base_dir)
    return analytics.genre_rating_by_year(m.titles, m.genres)


def country_genre_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct titles per country, genre and type, and how many are imputed."""
    m = _model(spark, base_dir)
    return analytics.country_genre_type_counts(m.titles, m.countries, m.genres)


def rating_mix_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles per known country and rating label, with the label's share of the country."""
    m = _model(spark, base_dir)
    return analytics.rating_mix_by_country(m.titles, m.countries)


def monthly_additions_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Titles added per month and type, against the previous month present."""
    m = _model(spark, base_dir)
    return analytics.monthly_additions_trend(m.titles, m.current)


def fuzzy_alias_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of cleaned director names within two edits: candidate alias rules."""
    return fuzzy.near_pairs(fuzzy.name_forms(_model(spark, base_dir).directors), 2)


def director_alias_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alias rules proposed from near director names, with title counts, for curators to accept or reject."""
    return fuzzy.alias_suggestions(_model(spark, base_dir).directors, fuzzy_alias_candidates(spark, base_dir))


def director_name_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Director names linked transitively by one-edit differences."""
    ensure_checkpoint_dir(spark)
    pairs = fuzzy.near_pairs(fuzzy.name_forms(_model(spark, base_dir).directors), 1)
    return fuzzy.name_clusters(pairs, 1)


def performer_distances(spark: SparkSession, base_dir: str, start: list[str] | None = None) -> DataFrame:
    """Steps over shared titles from the starting performers, by default the one with most titles, to all others."""
    ensure_checkpoint_dir(spark)
    m = _model(spark, base_dir)
    if start is None:
        start = [r.cast for r in analytics.top_performer_genres(m.titles, m.cast, m.genres).select("cast").take(1)]
    return performers.performer_distances(m.cast, start)


def performer_trios(spark: SparkSession, base_dir: str, min_titles: int = 2) -> DataFrame:
    """Trios of performers who keep working together."""
    ensure_checkpoint_dir(spark)
    m = _model(spark, base_dir)
    return performers.performer_trios(m.titles, m.cast, min_titles)


def frequent_item_sets(spark: SparkSession, base_dir: str, min_titles: int = 5) -> DataFrame:
    """Genres and performers that often occur together, to plan recommendations and shelves."""
    ensure_checkpoint_dir(spark)
    m = _model(spark, base_dir)
    return item_sets.frequent_sets(m.genres, m.cast, min_titles)


def similar_descriptions(spark: SparkSession, base_dir: str, least: float = 0.7) -> DataFrame:
    """Pairs of titles with much the same description."""
    ensure_checkpoint_dir(spark)
    return descriptions.similar_descriptions(_model(spark, base_dir).titles, least)


def title_record_linkage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of titles that are probably one film or series, for curators to merge."""
    ensure_checkpoint_dir(spark)
    m = _model(spark, base_dir)
    return linkage.link_titles(m.titles, m.directors, m.cast)


# -- jobs that write tables ----------------------------------------------------------

def _catalog_store(spark: SparkSession, base_dir: str, job: str, *more: str) -> TableStore:
    """The job's tables for the inputs as they are now; `more` names further tables that it reads."""
    return TableStore(spark, work_dir(spark, job, base_dir, pipeline.inputs_tag(spark, base_dir, *more)))


def _arrivals(spark: SparkSession, base_dir: str, job: str, files_per_batch: int | None,
              *lookups: str) -> tuple[DataFrame, str, str]:
    """The delivered files as a stream, with the folders of the job's tables and checkpoint, which outlive new deliveries.

    Another version of the lookup tables gets tables of its own.
    """
    feed = read_table(spark, base_dir, "title_feed")
    rules = [input_fingerprint(spark, [table_path(base_dir, n) for n in lookups])] if lookups else []
    first = ingest.first_delivery(spark, table_path(base_dir, "title_feed"))
    root = work_dir(spark, job, base_dir, first, *rules)
    # the pattern matches a single file as well as a folder of part files
    stream = ingest.delivery_stream(spark, f"{base_dir}/title_feed.parque[t]", feed.schema, files_per_batch)
    return stream, f"{root}/tables", f"{root}/checkpoint"


def bronze_reload_merge(spark: SparkSession, base_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Merge delivered files that are new into the stored bronze table; return its current rows."""
    store = TableStore(spark, work_dir(spark, "bronze", base_dir))
    return pipeline.follow_deliveries(read_table(spark, base_dir, "title_feed"), store, buckets)


def catalog_snapshot_diff(spark: SparkSession, base_dir: str, t1: str = "2024-01-01T00:00:00Z",
                          t2: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Ids added or changed between the catalog as loaded at t1 and at t2."""
    return pipeline.snapshot_diff(read_table(spark, base_dir, "title_feed"), t1, t2)


def title_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each catalog id with its period of validity, stored as a table."""
    versions = deliveries.title_versions(read_table(spark, base_dir, "title_feed"))
    return _catalog_store(spark, base_dir, "catalog").put(versions, "title_history")


def catalog_size_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog ids at the end of every past day by type and rating label."""
    return deliveries.size_by_day(title_history(spark, base_dir))


def star_schema_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write dimensions with lasting ids and their links to titles; return all links with names."""
    lasting = TableStore(spark, work_dir(spark, "star_members", base_dir))
    return star.build_star(_model(spark, base_dir), lasting, _catalog_store(spark, base_dir, "star"))


def upload_catalog_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load uploaded files that are new, rebuild silver with them and publish the summary of all titles."""
    uploads = csv_bronze_load(spark, base_dir)
    store = _catalog_store(spark, base_dir, "catalog_with_uploads", "csv_records")
    return pipeline.refresh_with_uploads(_current(spark, base_dir), uploads, load_catalog(spark, base_dir), store)


def silver_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six silver tables; return the titles table."""
    store = _catalog_store(spark, base_dir, "catalog")
    pipeline.publish_silver(stored_silver(spark, base_dir), store)
    return store.read("silver_titles")


def gold_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the wide and summary views over the stored silver tables."""
    silver_build(spark, base_dir)
    return pipeline.publish_gold(spark, _catalog_store(spark, base_dir, "catalog"))


def catalog_refresh(spark: SparkSession, base_dir: str, mode: str = "overwrite") -> DataFrame:
    """Bronze, silver, gold and the twelve answers written as tables, with row counts.

    `mode` "append" adds the silver, gold and answer rows to those of earlier refreshes in this mode.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"mode must be 'overwrite' or 'append', not {mode!r}")
    store = _catalog_store(spark, base_dir, "refresh")
    refreshed = pipeline.catalog_refresh(spark, load_catalog(spark, base_dir), store)
    if mode == "overwrite":
        return refreshed
    return pipeline.append_refresh(refreshed, store, TableStore(spark, work_dir(spark, "refresh_history", base_dir)))


def incremental_silver_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver titles kept current as files arrive; equal to a build over all files."""
    stream, root, checkpoint = _arrivals(spark, base_dir, "incremental", None, "junk_directors", "director_aliases")
    return incremental.refresh(stream, load_catalog(spark, base_dir), root, checkpoint).titles


# -- streaming ------------------------------------------------------------------------------

def _ingested(spark: SparkSession, base_dir: str, files_per_batch: int = 500) -> str:
    """Run the delivery stream over the part files of `title_feed` that are new; return the folder of its tables."""
    stream, root, checkpoint = _arrivals(spark, base_dir, "stream", files_per_batch)
    ingest.start_ingest(stream, root, checkpoint).awaitTermination()
    return root


def stream_bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current bronze rows maintained by the checkpointed delivery stream."""
    return ingest.current_bronze(spark, _ingested(spark, base_dir))


def stream_genre_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ids per genre and release year, maintained by the delivery stream."""
    return ingest.running_counts(spark, _ingested(spark, base_dir), ingest.GENRE_YEAR)


def stream_rating_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current ids per rating label and type, maintained by the delivery stream."""
    return ingest.running_counts(spark, _ingested(spark, base_dir), ingest.RATING_TYPE)
