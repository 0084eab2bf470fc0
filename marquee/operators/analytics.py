"""Analytical answers over the silver model.

All joins are on `show_id`. Where a count is per (group, title) and the
bridge rows are already one per (show_id, key(value)), rows are counted
directly instead of `count(DISTINCT show_id)`: the result is the same and
the aggregate stays a plain partial (map-side) sum. Filters on type and
genre are applied before the joins so the fan-out only happens on rows that
can contribute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.rules import FALLBACK_LABEL
from marquee.functions.text import key, parse_added_date, rounded_ratio

UNKNOWN_KEY = FALLBACK_LABEL.lower()
MOVIE = "movie"
TV_SHOW = "tv show"


def _movies(titles: DataFrame) -> DataFrame:
    return titles.filter(key("type") == MOVIE)


def _typed(titles: DataFrame) -> DataFrame:
    return titles.select("show_id", key("type").alias("_type"))


def directors_of_both_types(titles: DataFrame, directors: DataFrame) -> DataFrame:
    """Directors with both movies and TV shows, and how many of each."""
    joined = directors.select("show_id", "director_cleaned", key("director_cleaned").alias("_dk")).join(
        _typed(titles), "show_id"
    )
    return (
        joined.groupBy("_dk")
        .agg(
            F.min("director_cleaned").alias("director_cleaned"),
            F.count_distinct("_type").alias("type_count"),
            F.count_if(F.col("_type") == MOVIE).alias("num_movies"),
            F.count_if(F.col("_type") == TV_SHOW).alias("num_tv_shows"),
        )
        .filter(F.col("type_count") == 2)
        .select("director_cleaned", "type_count", "num_movies", "num_tv_shows")
    )


def genre_counts_by_country(titles: DataFrame, countries: DataFrame, genres: DataFrame,
                            first: str = "comedy", second: str = "action") -> DataFrame:
    """Per country, movies in two genres (default Comedy and Action).

    Counts come from the rows already narrowed to movies in the two genres;
    the shown spelling of a country is the smallest over all of its rows
    that join a title and a genre, computed in a separate aggregate.
    """
    ids = titles.select("show_id")
    g = genres.select("show_id", key("genre").alias("_gk")).filter(F.col("_gk").isin(first, second))
    c = countries.select("show_id", "country", key("country").alias("_ck"))
    counts = (
        g.join(_movies(titles).select("show_id"), "show_id")
        .join(c, "show_id")
        .groupBy("_ck")
        .agg(
            F.count_if(F.col("_gk") == first).alias(f"{first}_movies"),
            F.count_if(F.col("_gk") == second).alias(f"{second}_movies"),
        )
        .filter((F.col(f"{first}_movies") + F.col(f"{second}_movies")) > 0)
    )
    spelling = (
        c.join(ids, "show_id", "left_semi")
        .join(genres.select("show_id"), "show_id", "left_semi")
        .groupBy("_ck").agg(F.min("country").alias("country"))
    )
    return (
        counts.join(spelling, "_ck")
        .select("country", f"{first}_movies", f"{second}_movies")
        .orderBy(F.desc(f"{first}_movies"), F.desc(f"{second}_movies"), "country")
    )


def top_director_per_year(titles: DataFrame, directors: DataFrame) -> DataFrame:
    """For each release year, the director(s) with the most movies; ties all kept.

    The yearly maximum comes from a second, tiny aggregate that is joined
    back, instead of a window partitioned by year (few, large partitions).
    """
    joined = _movies(titles).select("show_id", "release_year").join(
        directors.select("show_id", "director_cleaned"), "show_id"
    )
    counts = joined.groupBy("release_year", key("director_cleaned").alias("_dk")).agg(
        F.min("director_cleaned").alias("director"), F.count("*").alias("no_of_movies")
    )
    best = counts.groupBy(F.col("release_year").alias("_year")).agg(F.max("no_of_movies").alias("_best"))
    return (
        counts.join(
            best,
            F.col("release_year").eqNullSafe(F.col("_year")) & (F.col("no_of_movies") == F.col("_best")),
        )
        .select("release_year", "director", "no_of_movies", F.lit(1).alias("rnk"))
    )


def _movie_minutes_by_genre(titles: DataFrame, genres: DataFrame) -> DataFrame:
    movies = _movies(titles).filter(F.col("duration_minutes").isNotNull()).select("show_id", "duration_minutes")
    return movies.join(genres.select("show_id", "genre"), "show_id")


def avg_duration_by_genre(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Mean movie length per genre, rounded to six places, ascending."""
    joined = _movie_minutes_by_genre(titles, genres)
    return (
        joined.groupBy(key("genre").alias("_gk"))
        .agg(F.min("genre").alias("genre"), F.sum("duration_minutes").alias("_s"), F.count("*").alias("_n"))
        .select("genre", F.round(F.col("_s") / F.col("_n"), 6).alias("avg_duration_mins"))
        .orderBy("avg_duration_mins", "genre")
    )


def duration_stats_by_genre(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Shortest, mean and longest movie per genre, by mean descending."""
    joined = _movie_minutes_by_genre(titles, genres)
    return (
        joined.groupBy(key("genre").alias("_gk"))
        .agg(
            F.min("genre").alias("genre"),
            F.min("duration_minutes").alias("min_duration_mins"),
            F.sum("duration_minutes").alias("_s"),
            F.count("*").alias("_n"),
            F.max("duration_minutes").alias("max_duration_mins"),
        )
        .select(
            "genre",
            "min_duration_mins",
            F.round(F.col("_s") / F.col("_n"), 6).alias("avg_duration_mins"),
            "max_duration_mins",
        )
        .orderBy(F.desc("avg_duration_mins"), "genre")
    )


def approx_duration_quantiles_by_genre(titles: DataFrame, genres: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile movie length per genre.

    `percentile_approx` keeps a bounded sketch per genre (rank error about
    n / accuracy), so a genre with billions of movies costs no more memory
    than a small one. The count is exact.
    """
    joined = _movie_minutes_by_genre(titles, genres)
    return (
        joined.groupBy(key("genre").alias("_gk"))
        .agg(
            F.min("genre").alias("genre"),
            F.count("*").alias("n_movies"),
            F.percentile_approx("duration_minutes", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("genre", "n_movies", F.col("_q")[0].alias("median_mins"), F.col("_q")[1].alias("p90_mins"))
    )


def directors_of_both_genres(titles: DataFrame, genres: DataFrame, directors: DataFrame,
                             first: str = "horror", second: str = "comedy") -> DataFrame:
    """Directors with at least one movie in each of two genres (default Horror, Comedy).

    As for the per-country counts, the counting join is narrowed first and
    the shown spelling comes from all of a director's joined rows.
    """
    g = genres.select("show_id", key("genre").alias("_gk")).filter(F.col("_gk").isin(first, second))
    d = directors.select("show_id", "director_cleaned", key("director_cleaned").alias("_dk"))
    counts = (
        g.join(_movies(titles).select("show_id"), "show_id")
        .join(d, "show_id")
        .groupBy("_dk")
        .agg(
            F.count_if(F.col("_gk") == first).alias(f"{first}_movies"),
            F.count_if(F.col("_gk") == second).alias(f"{second}_movies"),
        )
        .filter((F.col(f"{first}_movies") > 0) & (F.col(f"{second}_movies") > 0))
    )
    spelling = (
        d.join(titles.select("show_id"), "show_id", "left_semi")
        .join(genres.select("show_id"), "show_id", "left_semi")
        .groupBy("_dk").agg(F.min("director_cleaned").alias("director_cleaned"))
    )
    return (
        counts.join(spelling, "_dk")
        .select("director_cleaned", f"{first}_movies", f"{second}_movies")
        .orderBy(F.desc(f"{first}_movies"), F.desc(f"{second}_movies"), "director_cleaned")
    )


def top_performer_genres(titles: DataFrame, cast: DataFrame, genres: DataFrame, k: int = 3) -> DataFrame:
    """The performer in most distinct base titles, and their top genres by dense rank.

    The single top performer is found with a distributed top-1
    (`orderBy().limit(1)`), so the one-row result is safe to broadcast.
    """
    per_title = cast.select("show_id", "cast", key("cast").alias("_ck")).filter(F.col("_ck") != UNKNOWN_KEY).join(
        titles.select("show_id", key("base_title").alias("_bk")), "show_id"
    )
    # one row per performer and base title first: a partial, skew-tolerant aggregate
    pairs = per_title.groupBy("_ck", "_bk").agg(F.min("cast").alias("cast"))
    top = (
        pairs.groupBy("_ck").agg(F.count("_bk").alias("_n"), F.min("cast").alias("cast"))
        .filter(F.col("_n") > 0).orderBy(F.desc("_n"), "_ck").limit(1).select("_ck", "cast")
    )
    mine = per_title.drop("cast").join(F.broadcast(top), "_ck")
    per_genre = mine.join(genres.select("show_id", "genre"), "show_id").groupBy("cast", key("genre").alias("_gk")).agg(
        F.min("genre").alias("genre"), F.count_distinct("_bk").alias("no_of_movies")
    )
    # the ranking is over one performer's genres only: a bounded, small window
    ranked = per_genre.withColumn("_r", F.dense_rank().over(Window.partitionBy("cast").orderBy(F.desc("no_of_movies"))))
    return ranked.filter(F.col("_r") <= k).select("cast", "genre", "no_of_movies")


def genre_yearly_trend(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Titles per genre and year, against the previous year present for that genre.

    The window runs over the aggregated (genre, year) rows, whose number is
    bounded by genres x years, not by the catalog size.
    """
    joined = titles.filter(F.col("release_year").isNotNull()).select("show_id", "release_year").join(
        genres.select("show_id", key("genre").alias("genre")), "show_id"
    )
    counts = joined.groupBy("genre", "release_year").agg(F.count("*").alias("no_of_content"))
    w = Window.partitionBy("genre").orderBy("release_year")
    prev = F.lag("no_of_content").over(w)
    return counts.select(
        "genre",
        "release_year",
        "no_of_content",
        prev.alias("previous_year_count"),
        (F.col("no_of_content") - prev).alias("change_from_prev_year"),
    ).orderBy("genre", "release_year")


def collaboration_counts(directors: DataFrame, cast: DataFrame) -> DataFrame:
    """Titles per (director, performer) pair, placeholders left out on both sides."""
    d = directors.select("show_id", "director_cleaned", key("director_cleaned").alias("_dk")).filter(
        F.col("_dk") != UNKNOWN_KEY
    )
    c = cast.select("show_id", "cast", key("cast").alias("_ck")).filter(F.col("_ck") != UNKNOWN_KEY)
    return d.join(c, "show_id")


def top_collaborations(directors: DataFrame, cast: DataFrame, k: int = 10) -> DataFrame:
    """The k director-performer pairs with most titles together; ties by name key."""
    pairs = (
        collaboration_counts(directors, cast)
        .groupBy("_dk", "_ck")
        .agg(
            F.min("director_cleaned").alias("director_cleaned"),
            F.min("cast").alias("cast"),
            F.count("*").alias("titles_together"),
        )
    )
    return (
        pairs.orderBy(F.desc("titles_together"), "_dk", "_ck")
        .limit(k)
        .select("director_cleaned", "cast", "titles_together")
    )


def collaboration_pairs(titles: DataFrame, directors: DataFrame, cast: DataFrame, min_titles: int = 2) -> DataFrame:
    """Every director-performer pair with at least `min_titles` titles together."""
    joined = collaboration_counts(directors, cast).join(titles.select("show_id", "release_year"), "show_id")
    return (
        joined.groupBy("_dk", "_ck")
        .agg(
            F.min("director_cleaned").alias("director_cleaned"),
            F.min("cast").alias("cast"),
            F.count("*").alias("titles_together"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
        .filter(F.col("titles_together") >= min_titles)
        .select("director_cleaned", "cast", "titles_together", "first_year", "last_year")
    )


def long_series_by_country(titles: DataFrame, countries: DataFrame, more_than: int = 3) -> DataFrame:
    """Per known country, TV shows running more than `more_than` seasons."""
    shows = titles.filter((key("type") == TV_SHOW) & (F.col("duration_seasons") > more_than)).select("show_id")
    c = countries.select("show_id", "country", key("country").alias("_ck")).filter(F.col("_ck") != UNKNOWN_KEY)
    return (
        shows.join(c, "show_id")
        .groupBy("_ck")
        .agg(F.min("country").alias("country"), F.count("*").alias("no_of_tv_shows"))
        .select("country", "no_of_tv_shows")
        .orderBy(F.desc("no_of_tv_shows"), "country")
    )


def duration_bucket_share(titles: DataFrame) -> DataFrame:
    """Distinct movie base titles per duration bucket, as a percentage of all.

    Editions in different buckets count in each, so shares may exceed 100 in
    total. One `rollup` aggregate yields the per-bucket distinct counts and
    the overall distinct count together; the overall count is then spread
    over the few bucket rows with a window, so no join is needed.
    """
    movies = _movies(titles).select("duration_bucket", key("base_title").alias("_bk"))
    counts = movies.rollup("duration_bucket").agg(
        F.count_distinct("_bk").alias("no_of_movies"), F.grouping("duration_bucket").alias("_total_row")
    )
    total = F.max(F.when(F.col("_total_row") == 1, F.col("no_of_movies"))).over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("_total_row") == 0)
        .select(
            "duration_bucket",
            "no_of_movies",
            F.when(F.col("_total") > 0, rounded_ratio(F.col("no_of_movies") * 100, "_total", 2)).alias("percent_split"),
        )
    )


def rating_by_type(titles: DataFrame) -> DataFrame:
    """Movies and TV shows per cleaned rating label, NULL label included."""
    return titles.groupBy("rating_cleaned").agg(
        F.count_if(key("type") == MOVIE).alias("movies"),
        F.count_if(key("type") == TV_SHOW).alias("tv_shows"),
    )


def titles_per_value(bridge: DataFrame, value: str) -> DataFrame:
    """Titles per key of a bridge value, 'Unknown' included.

    A bridge holds a title and key once, so rows are counted, which combines
    map-side and needs no sketch or distinct ids.
    """
    counts = bridge.groupBy(key(value).alias("_k")).agg(F.min(value).alias(value), F.count("*").alias("titles"))
    return counts.select(value, "titles")


def title_cube(titles: DataFrame, countries: DataFrame, genres: DataFrame) -> DataFrame:
    """Titles, movies and series at every level of country, genre, rating label and release year.

    Counts of titles can't be summed over countries or genres, as a title has
    several. Each of the four choices of these two gets its own join, in which
    a title occurs once per group; so rows are counted, never distinct ids.
    """
    base = titles.select("show_id", "rating_cleaned", "release_year", key("type").alias("_type"))
    values = {"country": countries, "genre": genres}
    keys = {c: df.select("show_id", key(c).alias(c)) for c, df in values.items()}
    out = None
    for lists in ([], ["country"], ["genre"], ["country", "genre"]):
        rows = base
        for c in lists:
            rows = rows.join(keys[c], "show_id", "left")
        for c in values.keys() - set(lists):
            rows = rows.withColumn(c, F.lit(None).cast("string"))
        # the two lists are always grouped by; the cube adds every choice of the other two
        plain = ["rating_cleaned", "release_year"]
        counts = rows.groupingSets(
            [[F.col(x) for x in ["country", "genre", *some]] for some in ([], plain[:1], plain[1:], plain)],
            "country", "genre", *plain,
        ).agg(
            F.concat_ws(",", F.lit(",".join(lists)) if lists else F.lit(None).cast("string"),
                        *[F.when(F.grouping(c) == 0, F.lit(c)) for c in plain]).alias("level"),
            F.count("*").alias("titles"),
            F.count_if(F.col("_type") == MOVIE).alias("movies"),
            F.count_if(F.col("_type") == TV_SHOW).alias("tv_shows"),
        )
        out = counts if out is None else out.unionByName(counts)
    for c, df in values.items():
        spelling = df.groupBy(key(c).alias(c)).agg(F.min(c).alias(f"_{c}"))
        out = out.join(spelling, c, "left")
    return out.select("level", F.col("_country").alias("country"), F.col("_genre").alias("genre"),
                      "rating_cleaned", "release_year", "titles", "movies", "tv_shows")


def top_directors_overall(titles: DataFrame, directors: DataFrame, k: int = 10) -> DataFrame:
    """The k directors with most titles, with movie and TV show counts."""
    d = directors.select("show_id", "director_cleaned", key("director_cleaned").alias("_dk")).filter(
        F.col("_dk") != UNKNOWN_KEY
    )
    per = (
        d.join(_typed(titles), "show_id")
        .groupBy("_dk")
        .agg(
            F.min("director_cleaned").alias("director_cleaned"),
            F.count("*").alias("titles"),
            F.count_if(F.col("_type") == MOVIE).alias("movies"),
            F.count_if(F.col("_type") == TV_SHOW).alias("tv_shows"),
        )
    )
    return per.orderBy(F.desc("titles"), "_dk").limit(k).select("director_cleaned", "titles", "movies", "tv_shows")


def director_catalog_profile(titles: DataFrame, directors: DataFrame, countries: DataFrame) -> DataFrame:
    """Per director: titles, movies, TV shows, year range and known countries."""
    d = directors.select("show_id", "director_cleaned", key("director_cleaned").alias("_dk"))
    t = titles.select("show_id", key("type").alias("_type"), "release_year")
    base = (
        d.join(t, "show_id")
        .groupBy("_dk")
        .agg(
            F.min("director_cleaned").alias("director_cleaned"),
            F.count("*").alias("titles"),
            F.count_if(F.col("_type") == MOVIE).alias("movies"),
            F.count_if(F.col("_type") == TV_SHOW).alias("tv_shows"),
            F.min("release_year").alias("first_year"),
            F.max("release_year").alias("last_year"),
        )
    )
    c = countries.select("show_id", key("country").alias("_ck")).filter(F.col("_ck") != UNKNOWN_KEY)
    n_countries = (
        d.join(t.select("show_id"), "show_id").join(c, "show_id")
        .select("_dk", "_ck").distinct()
        .groupBy("_dk").agg(F.count("*").alias("countries"))
    )
    return base.join(n_countries, "_dk", "left").select(
        "director_cleaned", "titles", "movies", "tv_shows", "first_year", "last_year",
        F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"),
    )


def genre_rating_by_year(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Titles per genre, rating label and year, with their share of the genre-year."""
    joined = titles.filter(F.col("release_year").isNotNull()).select("show_id", "rating_cleaned", "release_year").join(
        genres.select("show_id", key("genre").alias("genre")), "show_id"
    )
    cells = joined.groupBy("genre", "rating_cleaned", "release_year").agg(F.count("*").alias("titles"))
    totals = joined.groupBy("genre", "release_year").agg(F.count("*").alias("_total"))
    return cells.join(totals, ["genre", "release_year"]).select(
        "genre", "rating_cleaned", "release_year", "titles", (F.col("titles") / F.col("_total")).alias("share")
    )


def country_genre_type_counts(titles: DataFrame, countries: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct titles per country, genre and type, and how many have an imputed country."""
    # all three grow with the catalog; few columns of a compressed table look small enough to broadcast
    t = titles.select("show_id", "type").hint("merge")
    joined = t.join(countries.select("show_id", "country", "is_imputed"), "show_id").join(
        genres.select("show_id", "genre").hint("merge"), "show_id"
    )
    # exact spellings first: counts alone are kept in a hash table, without sorting the rows
    spelt = joined.groupBy("country", "genre", "type").agg(F.count("*").alias("titles"), F.count_if("is_imputed").alias("imputed"))
    return (
        spelt.groupBy(key("country").alias("_ck"), key("genre").alias("_gk"), key("type").alias("_yk"))
        .agg(
            F.min("country").alias("country"),
            F.min("genre").alias("genre"),
            F.min("type").alias("type"),
            F.sum("titles").alias("titles"),
            F.sum("imputed").alias("imputed_titles"),
        )
        .select("country", "genre", "type", "titles", "imputed_titles")
    )


def monthly_additions_trend(titles: DataFrame, current: DataFrame) -> DataFrame:
    """Titles added per month and type, against the previous month present.

    Types are told apart by key; each shows the smallest spelling in the catalog.
    """
    dated = titles.select("show_id", key("type").alias("_yk")).join(
        current.filter(F.col("show_id").isNotNull()).select("show_id", parse_added_date("date_added").alias("_d")),
        "show_id",
    ).filter(F.col("_d").isNotNull())
    counts = dated.groupBy(F.trunc("_d", "month").alias("month"), "_yk").agg(F.count("*").alias("titles_added"))
    w = Window.partitionBy("_yk").orderBy("month")
    prev = F.lag("titles_added").over(w)
    trend = counts.withColumn("previous_month_count", prev)
    shown = titles.groupBy(key("type").alias("_sk")).agg(F.min("type").alias("type"))
    return trend.join(shown, trend["_yk"].eqNullSafe(shown["_sk"])).select(
        "month", "type", "titles_added", "previous_month_count",
        (F.col("titles_added") - F.col("previous_month_count")).alias("change_from_prev"),
    )


def fill_missing_durations(titles: DataFrame, genres: DataFrame) -> DataFrame:
    """Estimate missing movie lengths from movies that share a genre.

    For a movie without minutes, the donors are all movies with minutes that
    share at least one genre key with it, each counted once: at the first genre,
    in order of keys, that both have. There the rest of a set no longer matters,
    only the genres before it, which must differ. So movies are summed up per
    genre and genres before it, and these groups meet by genre; neither movies
    nor whole sets are ever paired.
    """
    movies = _movies(titles).select("show_id", "duration_minutes")
    gk = genres.select("show_id", key("genre").alias("_gk"))
    sets = (
        movies.join(gk, "show_id")
        .groupBy("show_id", "duration_minutes")
        .agg(F.array_sort(F.collect_set("_gk")).alias("_set"))
    )

    def by_genre(rows: DataFrame, *columns: str) -> DataFrame:
        placed = rows.select("*", F.posexplode("_set").alias("_at", "_g"))
        return placed.select("_g", F.slice("_set", F.lit(1), F.col("_at")).alias("_before"), *columns)

    donors = (
        by_genre(sets.filter(F.col("duration_minutes").isNotNull()), "duration_minutes")
        .groupBy("_g", "_before")
        .agg(F.sum("duration_minutes").alias("_sum"), F.count("*").alias("_cnt"))
        .withColumnRenamed("_before", "_others")
    )
    wanted = by_genre(sets.filter(F.col("duration_minutes").isNull()).select("_set").distinct(), "_set")
    met = (
        wanted.select("_g", "_before").distinct()
        .join(donors, "_g").filter(~F.arrays_overlap("_before", "_others"))
        .groupBy("_g", "_before")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    )
    totals = wanted.join(met, ["_g", "_before"]).groupBy("_set").agg(F.sum("_sum").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    recipients = movies.filter(F.col("duration_minutes").isNull()).select("show_id")
    with_sets = recipients.join(sets.select("show_id", "_set"), "show_id", "left")
    return with_sets.join(totals, "_set", "left").select(
        "show_id",
        F.when(F.col("_cnt") > 0, F.floor((F.col("_sum") * 2 + F.col("_cnt")) / (F.col("_cnt") * 2)))
        .cast("int").alias("filled_minutes"),
    )


def rating_mix_by_country(titles: DataFrame, countries: DataFrame) -> DataFrame:
    """Titles per known country and rating label, and the label's share of the country.

    The (country, title) rows are counted once, per exact spelling and label, in
    a hash table and without sorting them. Both the cells and the countries'
    totals, joined back as the denominator, are sums of these few counts.
    """
    c = countries.select("show_id", "country").filter(key("country") != UNKNOWN_KEY)
    # titles grow with the catalog; two columns of a compressed table look small enough to broadcast
    joined = c.join(titles.select("show_id", "rating_cleaned").hint("merge"), "show_id")
    spelt = joined.groupBy("country", "rating_cleaned").agg(F.count("*").alias("n")).withColumn("_ck", key("country"))
    cells = spelt.groupBy("_ck", "rating_cleaned").agg(F.sum("n").alias("titles"))
    totals = spelt.groupBy("_ck").agg(F.min("country").alias("country"), F.sum("n").alias("_total"))
    return cells.join(totals, "_ck").select(
        "country", "rating_cleaned", "titles", (F.col("titles") / F.col("_total")).alias("share")
    )
