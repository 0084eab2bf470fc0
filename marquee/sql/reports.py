"""Statements of the catalog reports in DuckDB SQL, stating what each report returns.

Each constant is the final SELECT of one report over the common table
expressions of `silver_model.sql`; `statement(name)` joins the two into one
runnable statement. Tests run these on DuckDB over the same stored tables
and compare with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

from marquee.sources.tables import CATALOG_COLUMNS

SILVER_MODEL = (Path(__file__).with_name("silver_model.sql")).read_text()


def _k(x: str) -> str:
    return f"lower(rtrim({x}, ' '))"


SILVER_TITLES = "SELECT * FROM silver_titles"
ID_CROSSWALK = "SELECT original_show_id, canonical_show_id FROM mapped"
ALIAS_RULES_VALIDATED = "SELECT * FROM alias_rules"
DIRECTOR_BRIDGE = "SELECT * FROM director_bridge"
COUNTRY_BRIDGE = "SELECT * FROM country_bridge"
GENRE_BRIDGE = "SELECT * FROM genre_bridge"
CAST_BRIDGE = 'SELECT show_id, "cast" FROM cast_bridge'
COUNTRY_IMPUTATION = "SELECT * FROM countries"

RECODE_TITLES = f"""
SELECT c.show_id, c.rating, c.duration,
       CASE
           WHEN c.rating IS NULL THEN 'Not Rated'
           WHEN {_k('c.rating')} IN ('all', 'g', 'all_ages', 'tv-y', 'tv-g') THEN 'All Ages'
           WHEN {_k('c.rating')} IN ('7+', 'tv-y7') THEN 'Kids 7+'
           WHEN {_k('c.rating')} IN ('pg-13', 'tv-pg', 'tv-14', '13+') THEN 'Teens 13+'
           WHEN {_k('c.rating')} IN ('16+', '16', 'ages_16_') THEN 'Teens 16+'
           WHEN {_k('c.rating')} IN ('r', 'tv-ma', '18+', 'ages_18_', 'nc-17') THEN 'Adults 18+'
           WHEN {_k('c.rating')} IN ('pg') THEN 'Parental Guide'
           WHEN {_k('c.rating')} IN ('nr', 'tv-nr', 'unrated', 'not_rate') THEN 'Not Rated'
       END AS rating_cleaned,
       m AS duration_minutes,
       CASE WHEN contains(lower(c.duration), 'season') THEN 'TV Show'
            WHEN m < 60 THEN 'Short' WHEN m <= 90 THEN 'Medium' WHEN m <= 120 THEN 'Long'
            WHEN m > 120 THEN 'Very Long' ELSE 'Unknown' END AS duration_bucket,
       CASE WHEN contains(lower(c.duration), 'season') AND {_k('c.type')} = 'tv show'
            THEN TRY_CAST(NULLIF(regexp_extract(c.duration, '^([0-9]+)', 1), '') AS INTEGER) END AS duration_seasons
FROM (SELECT *, CASE WHEN NOT contains(lower(duration), 'season')
                          AND regexp_full_match(split_part(duration, ' ', 1), '[0-9]+')
                     THEN TRY_CAST(split_part(duration, ' ', 1) AS INTEGER) END AS m
      FROM current_rows WHERE show_id IS NOT NULL) c
"""

DIRECTORS_OF_BOTH_TYPES = f"""
SELECT min(d.director_cleaned) AS director_cleaned,
       count(DISTINCT {_k('t.type')}) AS type_count,
       count(*) FILTER (WHERE {_k('t.type')} = 'movie') AS num_movies,
       count(*) FILTER (WHERE {_k('t.type')} = 'tv show') AS num_tv_shows
FROM director_bridge d JOIN silver_titles t USING (show_id)
GROUP BY {_k('d.director_cleaned')}
HAVING count(DISTINCT {_k('t.type')}) = 2
"""

GENRE_COUNTS_BY_COUNTRY = f"""
SELECT * FROM (
    SELECT min(c.country) AS country,
           count(*) FILTER (WHERE {_k('t.type')} = 'movie' AND {_k('g.genre')} = 'comedy') AS comedy_movies,
           count(*) FILTER (WHERE {_k('t.type')} = 'movie' AND {_k('g.genre')} = 'action') AS action_movies
    FROM silver_titles t JOIN countries c USING (show_id) JOIN genre_bridge g USING (show_id)
    GROUP BY {_k('c.country')})
WHERE comedy_movies + action_movies > 0
ORDER BY comedy_movies DESC, action_movies DESC
"""

TOP_DIRECTOR_PER_YEAR = f"""
SELECT release_year, director, no_of_movies, 1 AS rnk FROM (
    SELECT *, max(no_of_movies) OVER (PARTITION BY release_year) AS best FROM (
        SELECT t.release_year, min(d.director_cleaned) AS director, count(*) AS no_of_movies
        FROM silver_titles t JOIN director_bridge d USING (show_id)
        WHERE {_k('t.type')} = 'movie'
        GROUP BY t.release_year, {_k('d.director_cleaned')}))
WHERE no_of_movies = best
"""

_MOVIE_GENRE_MINUTES = f"""
FROM silver_titles t JOIN genre_bridge g USING (show_id)
WHERE {_k('t.type')} = 'movie' AND t.duration_minutes IS NOT NULL
GROUP BY {_k('g.genre')}
"""

AVG_DURATION_BY_GENRE = f"""
SELECT min(g.genre) AS genre, round(sum(t.duration_minutes) / count(*), 6) AS avg_duration_mins
{_MOVIE_GENRE_MINUTES}
ORDER BY avg_duration_mins
"""

DURATION_STATS_BY_GENRE = f"""
SELECT min(g.genre) AS genre, min(t.duration_minutes) AS min_duration_mins,
       round(sum(t.duration_minutes) / count(*), 6) AS avg_duration_mins,
       max(t.duration_minutes) AS max_duration_mins
{_MOVIE_GENRE_MINUTES}
ORDER BY avg_duration_mins DESC
"""

DIRECTORS_OF_BOTH_GENRES = f"""
SELECT * FROM (
    SELECT min(d.director_cleaned) AS director_cleaned,
           count(*) FILTER (WHERE {_k('t.type')} = 'movie' AND {_k('g.genre')} = 'horror') AS horror_movies,
           count(*) FILTER (WHERE {_k('t.type')} = 'movie' AND {_k('g.genre')} = 'comedy') AS comedy_movies
    FROM silver_titles t JOIN genre_bridge g USING (show_id) JOIN director_bridge d USING (show_id)
    GROUP BY {_k('d.director_cleaned')})
WHERE horror_movies > 0 AND comedy_movies > 0
ORDER BY horror_movies DESC, comedy_movies DESC
"""

TOP_PERFORMER_GENRES = f"""
SELECT p.name AS "cast", min(g.genre) AS genre, count(DISTINCT {_k('t.base_title')}) AS no_of_movies
FROM (
    SELECT {_k('c."cast"')} AS ck, min(c."cast") AS name
    FROM cast_bridge c JOIN silver_titles t USING (show_id)
    WHERE {_k('c."cast"')} <> 'unknown'
    GROUP BY {_k('c."cast"')}
    ORDER BY count(DISTINCT {_k('t.base_title')}) DESC, {_k('c."cast"')}
    LIMIT 1) p
JOIN cast_bridge c ON {_k('c."cast"')} = p.ck
JOIN silver_titles t USING (show_id)
JOIN genre_bridge g USING (show_id)
GROUP BY p.name, {_k('g.genre')}
QUALIFY dense_rank() OVER (ORDER BY count(DISTINCT {_k('t.base_title')}) DESC) <= 3
"""

GENRE_YEARLY_TREND = f"""
SELECT genre, release_year, no_of_content,
       lag(no_of_content) OVER w AS previous_year_count,
       no_of_content - lag(no_of_content) OVER w AS change_from_prev_year
FROM (
    SELECT {_k('g.genre')} AS genre, t.release_year, count(*) AS no_of_content
    FROM silver_titles t JOIN genre_bridge g USING (show_id)
    WHERE t.release_year IS NOT NULL
    GROUP BY 1, 2)
WINDOW w AS (PARTITION BY genre ORDER BY release_year)
ORDER BY genre, release_year
"""

_PAIRS = f"""
FROM director_bridge d JOIN cast_bridge c USING (show_id)
WHERE {_k('d.director_cleaned')} <> 'unknown' AND {_k('c."cast"')} <> 'unknown'
GROUP BY {_k('d.director_cleaned')}, {_k('c."cast"')}
"""

TOP_COLLABORATIONS = f"""
SELECT min(d.director_cleaned) AS director_cleaned, min(c."cast") AS "cast",
       count(DISTINCT show_id) AS titles_together
{_PAIRS}
ORDER BY titles_together DESC, {_k('d.director_cleaned')}, {_k('c."cast"')}
LIMIT 10
"""

COLLABORATION_PAIRS = f"""
SELECT min(d.director_cleaned) AS director_cleaned, min(c."cast") AS "cast",
       count(DISTINCT show_id) AS titles_together, min(t.release_year) AS first_year,
       max(t.release_year) AS last_year
FROM director_bridge d JOIN cast_bridge c USING (show_id) JOIN silver_titles t USING (show_id)
WHERE {_k('d.director_cleaned')} <> 'unknown' AND {_k('c."cast"')} <> 'unknown'
GROUP BY {_k('d.director_cleaned')}, {_k('c."cast"')}
HAVING count(DISTINCT show_id) >= 2
"""

LONG_SERIES_BY_COUNTRY = f"""
SELECT min(c.country) AS country, count(DISTINCT show_id) AS no_of_tv_shows
FROM silver_titles t JOIN countries c USING (show_id)
WHERE {_k('t.type')} = 'tv show' AND t.duration_seasons > 3 AND {_k('c.country')} <> 'unknown'
GROUP BY {_k('c.country')}
ORDER BY no_of_tv_shows DESC
"""

DURATION_BUCKET_SHARE = f"""
SELECT duration_bucket, count(DISTINCT {_k('base_title')}) AS no_of_movies,
       round(100.0 * count(DISTINCT {_k('base_title')})
             / (SELECT count(DISTINCT {_k('base_title')}) FROM silver_titles WHERE {_k('type')} = 'movie'), 2)
           AS percent_split
FROM silver_titles WHERE {_k('type')} = 'movie'
GROUP BY duration_bucket
"""

RATING_BY_TYPE = f"""
SELECT rating_cleaned,
       count(*) FILTER (WHERE {_k('type')} = 'movie') AS movies,
       count(*) FILTER (WHERE {_k('type')} = 'tv show') AS tv_shows
FROM silver_titles GROUP BY rating_cleaned
"""

TITLES_PER_COUNTRY = f"""
SELECT min(country) AS country, count(DISTINCT show_id) AS titles
FROM country_bridge GROUP BY {_k('country')}
"""

TITLES_PER_PERFORMER = f"""
SELECT min("cast") AS "cast", count(DISTINCT show_id) AS titles
FROM cast_bridge GROUP BY {_k('"cast"')}
"""

TOP_DIRECTORS_OVERALL = f"""
SELECT min(d.director_cleaned) AS director_cleaned, count(DISTINCT show_id) AS titles,
       count(*) FILTER (WHERE {_k('t.type')} = 'movie') AS movies,
       count(*) FILTER (WHERE {_k('t.type')} = 'tv show') AS tv_shows
FROM director_bridge d JOIN silver_titles t USING (show_id)
WHERE {_k('d.director_cleaned')} <> 'unknown'
GROUP BY {_k('d.director_cleaned')}
ORDER BY titles DESC, {_k('d.director_cleaned')}
LIMIT 10
"""

DIRECTOR_CATALOG_PROFILE = f"""
SELECT p.director_cleaned, p.titles, p.movies, p.tv_shows, p.first_year, p.last_year,
       coalesce(n.countries, 0) AS countries
FROM (
    SELECT {_k('d.director_cleaned')} AS dk, min(d.director_cleaned) AS director_cleaned,
           count(DISTINCT show_id) AS titles,
           count(*) FILTER (WHERE {_k('t.type')} = 'movie') AS movies,
           count(*) FILTER (WHERE {_k('t.type')} = 'tv show') AS tv_shows,
           min(t.release_year) AS first_year, max(t.release_year) AS last_year
    FROM director_bridge d JOIN silver_titles t USING (show_id)
    GROUP BY {_k('d.director_cleaned')}) p
LEFT JOIN (
    SELECT {_k('d.director_cleaned')} AS dk, count(DISTINCT {_k('c.country')}) AS countries
    FROM director_bridge d JOIN silver_titles t USING (show_id) JOIN countries c USING (show_id)
    WHERE {_k('c.country')} <> 'unknown'
    GROUP BY {_k('d.director_cleaned')}) n USING (dk)
"""

GENRE_RATING_BY_YEAR = f"""
SELECT genre, rating_cleaned, release_year, titles,
       titles / sum(titles) OVER (PARTITION BY genre, release_year) AS share
FROM (
    SELECT {_k('g.genre')} AS genre, t.rating_cleaned, t.release_year, count(DISTINCT show_id) AS titles
    FROM silver_titles t JOIN genre_bridge g USING (show_id)
    WHERE t.release_year IS NOT NULL
    GROUP BY 1, 2, 3)
"""

COUNTRY_GENRE_TYPE_COUNTS = f"""
SELECT min(c.country) AS country, min(g.genre) AS genre, min(t.type) AS type,
       count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) FILTER (WHERE c.is_imputed) AS imputed_titles
FROM silver_titles t JOIN countries c USING (show_id) JOIN genre_bridge g USING (show_id)
GROUP BY {_k('c.country')}, {_k('g.genre')}, {_k('t.type')}
"""

DIRECTOR_COUNTRY_PAIRS = f"""
SELECT min(d.director) AS director, min(c.country) AS country
FROM director_bridge d JOIN country_bridge c USING (show_id)
GROUP BY {_k('d.director')}, {_k('c.country')}
"""

TITLES_HAVING_ALL_GENRES = f"""
SELECT show_id, count(*) AS n_matched FROM genre_split
WHERE {_k('genre')} IN ('arts', 'entertainment', 'and culture')
GROUP BY show_id HAVING count(*) = 3
"""

DUPLICATE_SHOW_IDS = f"""
SELECT min(show_id) AS show_id, count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM title_feed GROUP BY {_k('show_id')} HAVING count(*) > 1
"""

DUPLICATE_TITLE_KEYS = f"""
SELECT min(title) AS title, min(type) AS type, count(*) AS occurrences
FROM current_rows GROUP BY {_k('title')}, {_k('type')} HAVING count(*) > 1
"""

RAW_ROW_COUNT = """
SELECT source_file, count(*) AS row_count FROM title_feed GROUP BY ROLLUP (source_file)
"""

MISSING_COUNTRY_ROWS = "SELECT * FROM current_rows WHERE country IS NULL"

GOLD_SUMMARY_VIEW = """
SELECT t.show_id, t.title, t.base_title, t.type, t.release_year, t.rating_cleaned AS show_rating,
       t.duration_minutes, t.duration_bucket, t.duration_seasons, t.description,
       (SELECT string_agg(genre, ', ' ORDER BY genre) FROM genre_bridge g WHERE g.show_id = t.show_id) AS genres,
       (SELECT string_agg(director_cleaned, ', ' ORDER BY director_cleaned)
          FROM director_bridge d WHERE d.show_id = t.show_id) AS directors,
       (SELECT string_agg("cast", ', ' ORDER BY "cast") FROM cast_bridge c WHERE c.show_id = t.show_id) AS cast_members,
       (SELECT string_agg(country, ', ' ORDER BY country) FROM countries c WHERE c.show_id = t.show_id) AS countries
FROM silver_titles t
"""

FILL_REMAINING_NULLS = """
SELECT show_id, coalesce(title, 'Not_available') AS title, coalesce(base_title, 'Not_available') AS base_title,
       coalesce(type, 'Not_available') AS type, release_year,
       coalesce(rating_cleaned, 'Not_available') AS rating_cleaned, duration_minutes,
       coalesce(duration_bucket, 'Not_available') AS duration_bucket, duration_seasons,
       coalesce(description, 'Not_available') AS description
FROM silver_titles
"""

RATING_MIX_BY_COUNTRY = f"""
SELECT min(country) OVER (PARTITION BY ck) AS country, rating_cleaned, titles,
       titles / sum(titles) OVER (PARTITION BY ck) AS share
FROM (
    SELECT {_k('c.country')} AS ck, min(c.country) AS country, t.rating_cleaned, count(*) AS titles
    FROM countries c JOIN silver_titles t USING (show_id)
    WHERE {_k('c.country')} <> 'unknown'
    GROUP BY 1, 3)
"""

_ALL_FEED_COLUMNS = ["show_id", "type", "title", "director", "cast", "country", "date_added", "release_year",
                     "rating", "duration", "listed_in", "description", "source_file", "line_no", "ingested_at"]

NULL_PROFILE = "SELECT column_name, null_count, (SELECT count(*) FROM title_feed) AS row_count FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_count FROM title_feed"
    for c in _ALL_FEED_COLUMNS
) + ")"

VALUE_FREQUENCIES = f"""
SELECT 'rating' AS column_name, min(rating) AS value, count(*) AS row_count FROM title_feed GROUP BY {_k('rating')}
UNION ALL
SELECT 'duration', min(duration), count(*) FROM title_feed GROUP BY {_k('duration')}
UNION ALL
SELECT 'release_year', min(CAST(release_year AS VARCHAR)), count(*) FROM title_feed
GROUP BY {_k('CAST(release_year AS VARCHAR)')}
UNION ALL
SELECT 'genre', min(genre), count(*) FROM genre_bridge GROUP BY {_k('genre')}
"""

DIRECTOR_DOMAIN = """
SELECT director, director_cleaned, count(DISTINCT show_id) AS n_titles
FROM director_bridge GROUP BY director, director_cleaned
"""

DUPLICATE_TITLE_ROWS = f"""
SELECT c.* FROM current_rows c
JOIN (SELECT {_k('title')} AS tk, {_k('type')} AS yk FROM current_rows
      GROUP BY 1, 2 HAVING count(*) > 1) d
  ON {_k('c.title')} IS NOT DISTINCT FROM d.tk AND {_k('c.type')} IS NOT DISTINCT FROM d.yk
"""

RELATED_DUPLICATES = f"""
SELECT * FROM current_rows
WHERE {_k('title')} IN (SELECT {_k('title')} FROM current_rows WHERE title IS NOT NULL
                         GROUP BY {_k('title')}, {_k('type')} HAVING count(*) > 1)
"""

MULTI_COUNTRY_TITLES = """
SELECT c.*, m.n AS n_countries FROM current_rows c
JOIN (SELECT show_id, count(*) AS n FROM country_bridge GROUP BY show_id HAVING count(*) > 1) m USING (show_id)
"""

SUSPICIOUS_CAST_TRACE = f"""
SELECT b.show_id, min(b."cast") AS token,
       (SELECT count(*) FROM mapped m WHERE m.canonical_show_id = b.show_id) AS n_rows
FROM cast_bridge b
WHERE {_k('b."cast"')} IN ('1', '2', '3', 'a')
GROUP BY b.show_id, {_k('b."cast"')}
"""

DIRECTOR_SPELLING_VARIANTS = """
SELECT name_key, count(*) AS row_count, string_agg(DISTINCT director, ',' ORDER BY director) AS variants,
       count(DISTINCT director) AS n_variants
FROM (SELECT director, regexp_replace(lower(director), '[^\\p{L}\\p{N}]', '', 'g') AS name_key FROM director_bridge)
GROUP BY name_key
"""

LOOKUP_TITLES = f"SELECT * FROM current_rows WHERE {_k('rating')} IN ('tv-ma', 'r', 'nc-17')"

SEARCH_TITLES = "SELECT * FROM current_rows WHERE starts_with(lower(title), 'the ')"

RECODE_PREVIEW = f"""
SELECT source_file, line_no, show_id, type, title, rating,
       trim(split_part(title, '(', 1), ' ') AS base_title,
       CASE
           WHEN rating IS NULL THEN 'Not Rated'
           WHEN {_k('rating')} IN ('all', 'g', 'all_ages', 'tv-y', 'tv-g') THEN 'All Ages'
           WHEN {_k('rating')} IN ('7+', 'tv-y7') THEN 'Kids 7+'
           WHEN {_k('rating')} IN ('pg-13', 'tv-pg', 'tv-14', '13+') THEN 'Teens 13+'
           WHEN {_k('rating')} IN ('16+', '16', 'ages_16_') THEN 'Teens 16+'
           WHEN {_k('rating')} IN ('r', 'tv-ma', '18+', 'ages_18_', 'nc-17') THEN 'Adults 18+'
           WHEN {_k('rating')} IN ('pg') THEN 'Parental Guide'
           WHEN {_k('rating')} IN ('nr', 'tv-nr', 'unrated', 'not_rate') THEN 'Not Rated'
       END AS new_rating
FROM current_rows
"""

UNEXPANDED_COMPOUND_DIRECTORS = """
SELECT director_cleaned, count(DISTINCT show_id) AS n_titles FROM director_bridge
WHERE contains(lower(director_cleaned), ' and ') OR contains(lower(director_cleaned), ' & ')
GROUP BY director_cleaned
"""

FILL_MISSING_DURATIONS = f"""
SELECT t.show_id,
       CAST(floor((2 * s.total + s.n) / (2 * s.n)) AS INTEGER) AS filled_minutes
FROM silver_titles t
LEFT JOIN (
    SELECT show_id, sum(m) AS total, count(*) AS n FROM (
        SELECT r.show_id, d.show_id AS donor, any_value(d.duration_minutes) AS m
        FROM (SELECT t1.show_id, {_k('g1.genre')} AS gk FROM silver_titles t1 JOIN genre_bridge g1 USING (show_id)
              WHERE {_k('t1.type')} = 'movie' AND t1.duration_minutes IS NULL) r
        JOIN (SELECT t2.show_id, t2.duration_minutes, {_k('g2.genre')} AS gk
              FROM silver_titles t2 JOIN genre_bridge g2 USING (show_id)
              WHERE {_k('t2.type')} = 'movie' AND t2.duration_minutes IS NOT NULL) d
          ON r.gk = d.gk
        GROUP BY r.show_id, d.show_id)
    GROUP BY show_id) s USING (show_id)
WHERE {_k('t.type')} = 'movie' AND t.duration_minutes IS NULL
"""

GOLD_WIDE_VIEW = """
SELECT t.show_id, t.title, t.base_title, t.type, t.release_year, t.rating_cleaned AS show_rating,
       t.duration_minutes, t.duration_bucket, t.duration_seasons, t.description,
       d.director_cleaned AS director, c."cast", co.country, g.genre
FROM silver_titles t
LEFT JOIN director_bridge d USING (show_id)
LEFT JOIN cast_bridge c USING (show_id)
LEFT JOIN countries co USING (show_id)
LEFT JOIN genre_bridge g USING (show_id)
"""

_PARSED_DATE = "coalesce(try_strptime(trim(date_added, ' '), '%B %-d, %Y'), try_strptime(trim(date_added, ' '), '%Y-%m-%d'))"

DATED_TITLES_PREVIEW = f"""
SELECT show_id, type, title, CAST({_PARSED_DATE} AS DATE) AS date_added, release_year, rating, duration, description
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {_k('title')}, {_k('type')}
        ORDER BY show_id NULLS LAST, source_file, line_no) AS rn
    FROM current_rows)
WHERE rn = 1
"""

MONTHLY_ADDITIONS_TREND = f"""
SELECT month, (SELECT min(type) FROM silver_titles s WHERE {_k('s.type')} IS NOT DISTINCT FROM k) AS type, titles_added,
       lag(titles_added) OVER w AS previous_month_count,
       titles_added - lag(titles_added) OVER w AS change_from_prev
FROM (
    SELECT CAST(date_trunc('month', d) AS DATE) AS month, k, count(*) AS titles_added
    FROM (SELECT {_k('t.type')} AS k, CAST({_PARSED_DATE.replace('date_added', 'c.date_added')} AS DATE) AS d
          FROM silver_titles t JOIN current_rows c USING (show_id))
    WHERE d IS NOT NULL
    GROUP BY 1, 2)
WINDOW w AS (PARTITION BY k ORDER BY month)
"""

BRONZE_RELOAD_MERGE = "SELECT * FROM current_rows"

STREAM_GENRE_YEAR_COUNTS = f"""
SELECT {_k("trim(p, ' ')")} AS genre, release_year, count(DISTINCT show_id) AS ids
FROM (SELECT show_id, release_year, unnest(string_split(coalesce(listed_in, 'Unknown'), ',')) AS p
      FROM current_rows WHERE show_id IS NOT NULL AND release_year IS NOT NULL)
GROUP BY 1, 2
"""

_RATING_LABEL = f"""CASE
               WHEN rating IS NULL THEN 'Not Rated'
               WHEN {_k('rating')} IN ('all', 'g', 'all_ages', 'tv-y', 'tv-g') THEN 'All Ages'
               WHEN {_k('rating')} IN ('7+', 'tv-y7') THEN 'Kids 7+'
               WHEN {_k('rating')} IN ('pg-13', 'tv-pg', 'tv-14', '13+') THEN 'Teens 13+'
               WHEN {_k('rating')} IN ('16+', '16', 'ages_16_') THEN 'Teens 16+'
               WHEN {_k('rating')} IN ('r', 'tv-ma', '18+', 'ages_18_', 'nc-17') THEN 'Adults 18+'
               WHEN {_k('rating')} IN ('pg') THEN 'Parental Guide'
               WHEN {_k('rating')} IN ('nr', 'tv-nr', 'unrated', 'not_rate') THEN 'Not Rated'
           END"""

STREAM_RATING_BY_TYPE = f"""
SELECT rating_cleaned, {_k('type')} AS type, count(*) AS ids FROM (
    SELECT type, {_RATING_LABEL} AS rating_cleaned
    FROM current_rows WHERE show_id IS NOT NULL)
GROUP BY 1, 2
"""

_CATALOG_COLUMNS = _ALL_FEED_COLUMNS[:12]


def _state_at(t: str) -> str:
    return f"""(SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY show_id
                                     ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
        FROM title_feed WHERE show_id IS NOT NULL AND ingested_at <= TIMESTAMPTZ '{t}') WHERE rn = 1)"""


_DIFFERING = ", ".join(
    f"CASE WHEN n.\"{c}\" IS DISTINCT FROM o.\"{c}\" THEN '{c}' END" for c in _CATALOG_COLUMNS[1:]
)

CATALOG_SNAPSHOT_DIFF = f"""
SELECT show_id, change, changed_columns FROM (
    SELECT n.show_id,
           CASE WHEN o.show_id IS NULL THEN 'added' ELSE 'changed' END AS change,
           CASE WHEN o.show_id IS NULL THEN CAST([] AS VARCHAR[])
                ELSE [x FOR x IN [{_DIFFERING}] IF x IS NOT NULL] END AS changed_columns
    FROM {_state_at('2025-01-01 00:00:00+00')} n
    LEFT JOIN {_state_at('2024-01-01 00:00:00+00')} o USING (show_id))
WHERE change = 'added' OR len(changed_columns) > 0
"""

_RECORDS = "(SELECT DISTINCT * FROM title_feed)"

CATALOG_GROWTH_BY_FILE = f"""
SELECT f.source_file,
       count(s.show_id) FILTER (WHERE before IS NULL) AS titles_added,
       count(s.show_id) FILTER (WHERE before IS NOT NULL AND record <> before) AS titles_changed,
       count(s.show_id) FILTER (WHERE before IS NOT NULL AND record = before) AS titles_unchanged
FROM (SELECT DISTINCT source_file FROM title_feed) f
LEFT JOIN (
    SELECT *, lag(record) OVER (PARTITION BY show_id ORDER BY ingested_at, source_file, line_no) AS before
    FROM (SELECT show_id, source_file, line_no, ingested_at,
                 to_json([{', '.join(f'CAST("{c}" AS VARCHAR)' for c in CATALOG_COLUMNS)}])::VARCHAR AS record
          FROM {_RECORDS} WHERE show_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY show_id, source_file ORDER BY ingested_at DESC, line_no DESC) = 1)
) s USING (source_file)
GROUP BY f.source_file
"""

DELIVERY_QUALITY_REPORT = f"""
SELECT source_file, count(*) AS records,
       count(*) FILTER (WHERE show_id IS NULL OR title IS NULL OR type IS NULL) AS missing_keys,
       count(*) FILTER (WHERE {_k('director')} IN (SELECT {_k('director_value')} FROM junk_directors)) AS junk_directors,
       count(*) FILTER (WHERE rating IS NOT NULL AND {_k('rating')} NOT IN (
           'all', 'g', 'all_ages', 'tv-y', 'tv-g', '7+', 'tv-y7', 'pg-13', 'tv-pg', 'tv-14', '13+', '16+', '16', 'ages_16_',
           'r', 'tv-ma', '18+', 'ages_18_', 'nc-17', 'pg', 'nr', 'tv-nr', 'unrated', 'not_rate')) AS unknown_ratings,
       count(*) FILTER (WHERE duration IS NOT NULL AND NOT contains(lower(duration), 'season')
                          AND NOT regexp_full_match(split_part(duration, ' ', 1), '[0-9]+')) AS unread_durations,
       count(*) FILTER (WHERE date_added IS NOT NULL AND try_strptime(trim(date_added), ['%B %d, %Y', '%Y-%m-%d']) IS NULL)
           AS unread_dates
FROM {_RECORDS}
GROUP BY source_file
"""

DELIVERY_LINEAGE = f"""
SELECT r.source_file, r.line_no, r.show_id, r.copies, fate,
       CASE WHEN fate IN ('title', 'merged') THEN m.canonical_show_id END AS canonical_show_id
FROM (SELECT *, CASE
          WHEN (source_file, line_no) NOT IN (SELECT (source_file, line_no) FROM current_rows) THEN 'superseded'
          WHEN show_id IS NULL THEN 'no_id'
          WHEN director IS NOT NULL AND {_k('director')} IN (SELECT {_k('director_value')} FROM junk_directors) THEN 'junk'
          WHEN show_id IN (SELECT show_id FROM silver_titles) THEN 'title' ELSE 'merged' END AS fate
      FROM (SELECT source_file, line_no, any_value(show_id) AS show_id, any_value(director) AS director, count(*) AS copies
            FROM title_feed GROUP BY ALL)) r
LEFT JOIN mapped m ON r.show_id = m.original_show_id
"""

DASHBOARD_CUBE = f"""
SELECT concat_ws(',', CASE WHEN grouping(ck) = 0 THEN 'country' END, CASE WHEN grouping(gk) = 0 THEN 'genre' END,
                 CASE WHEN grouping(rating_cleaned) = 0 THEN 'rating_cleaned' END,
                 CASE WHEN grouping(release_year) = 0 THEN 'release_year' END) AS level,
       (SELECT min(country) FROM countries x WHERE {_k('x.country')} = ck) AS country,
       (SELECT min(genre) FROM genre_bridge x WHERE {_k('x.genre')} = gk) AS genre,
       rating_cleaned, release_year, count(DISTINCT show_id) AS titles,
       count(DISTINCT show_id) FILTER (WHERE tk = 'movie') AS movies,
       count(DISTINCT show_id) FILTER (WHERE tk = 'tv show') AS tv_shows
FROM (SELECT t.show_id, {_k('t.type')} AS tk, t.rating_cleaned, t.release_year, {_k('c.country')} AS ck, {_k('g.genre')} AS gk
      FROM silver_titles t LEFT JOIN countries c USING (show_id) LEFT JOIN genre_bridge g USING (show_id))
GROUP BY CUBE (ck, gk, rating_cleaned, release_year)
"""

TITLE_HISTORY = """
SELECT show_id, type, title, director, "cast", country, date_added, release_year, rating, duration, listed_in, description,
       row_number() OVER w AS version, ingested_at AS valid_from, lead(ingested_at) OVER w AS valid_to,
       lead(ingested_at) OVER w IS NULL AS is_current
FROM (SELECT *, lag(h) OVER (PARTITION BY show_id ORDER BY ingested_at, source_file, line_no) AS before
      FROM (SELECT DISTINCT *, md5(to_json([type, title, director, "cast", country, date_added, release_year::VARCHAR, rating,
                                            duration, listed_in, description])::VARCHAR) AS h
            FROM title_feed WHERE show_id IS NOT NULL))
WHERE before IS DISTINCT FROM h
WINDOW w AS (PARTITION BY show_id ORDER BY ingested_at, source_file, line_no)
"""

CATALOG_SIZE_BY_DAY = f"""
SELECT CAST(d AS DATE) AS day, (SELECT min(type) FROM h WHERE {_k('type')} IS NOT DISTINCT FROM k) AS type, rating_cleaned, count(*) AS ids
FROM (SELECT *, {_k('type')} AS k, {_RATING_LABEL} AS rating_cleaned FROM h)
JOIN (SELECT unnest(generate_series(min(date_trunc('day', valid_from)), max(date_trunc('day', valid_from)), INTERVAL 1 DAY)) AS d FROM h)
  ON valid_from < d + INTERVAL 1 DAY AND (valid_to IS NULL OR valid_to >= d + INTERVAL 1 DAY)
GROUP BY 1, k, 3
"""

PERFORMER_TRIOS = f"""
SELECT (SELECT min("cast") FROM cast_bridge WHERE {_k('"cast"')} = a) AS cast_a,
       (SELECT min("cast") FROM cast_bridge WHERE {_k('"cast"')} = b) AS cast_b,
       (SELECT min("cast") FROM cast_bridge WHERE {_k('"cast"')} = c) AS cast_c, titles_together, first_year, last_year
FROM (SELECT x.k AS a, y.k AS b, z.k AS c, count(*) AS titles_together, min(release_year) AS first_year, max(release_year) AS last_year
      FROM members x JOIN members y ON x.show_id = y.show_id AND x.k < y.k JOIN members z ON y.show_id = z.show_id AND y.k < z.k
      LEFT JOIN silver_titles t ON t.show_id = x.show_id
      GROUP BY 1, 2, 3 HAVING count(*) >= 2)
"""

SIMILAR_DESCRIPTIONS = """
SELECT a.show_id AS show_id_a, b.show_id AS show_id_b, any_value(a.title) AS title_a, any_value(b.title) AS title_b,
       sum(a.w * b.w) / any_value(a.len * b.len) AS similarity
FROM weights a JOIN weights b ON a.word = b.word AND a.show_id < b.show_id
GROUP BY 1, 2 HAVING sum(a.w * b.w) / any_value(a.len * b.len) >= 0.7
"""

# Common table expressions that single reports need beside the silver model.
STEPS = {
    "catalog_size_by_day": f"h AS ({TITLE_HISTORY})",
    "performer_trios": f"""members AS (SELECT DISTINCT show_id, {_k('"cast"')} AS k FROM cast_bridge WHERE {_k('"cast"')} <> 'unknown')""",
    "similar_descriptions": r"""
words AS (SELECT show_id, title, word, count(*) AS n
          FROM (SELECT show_id, title, unnest(regexp_extract_all(lower(description), '[\p{L}\p{Nd}]+')) AS word FROM silver_titles)
          GROUP BY ALL),
weighed AS (SELECT *, n * ln((SELECT count(DISTINCT show_id) FROM words) / count(*) OVER (PARTITION BY word)) AS w FROM words),
weights AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY show_id)) AS len FROM weighed)""",
}

REPORTS = {
    "catalog_size_by_day": CATALOG_SIZE_BY_DAY,
    "performer_trios": PERFORMER_TRIOS,
    "similar_descriptions": SIMILAR_DESCRIPTIONS,
    "title_history": TITLE_HISTORY,
    "catalog_growth_by_file": CATALOG_GROWTH_BY_FILE,
    "delivery_quality_report": DELIVERY_QUALITY_REPORT,
    "delivery_lineage": DELIVERY_LINEAGE,
    "dashboard_cube": DASHBOARD_CUBE,
    "rating_mix_by_country": RATING_MIX_BY_COUNTRY,
    "silver_titles": SILVER_TITLES,
    "id_crosswalk": ID_CROSSWALK,
    "alias_rules_validated": ALIAS_RULES_VALIDATED,
    "director_bridge": DIRECTOR_BRIDGE,
    "country_bridge": COUNTRY_BRIDGE,
    "genre_bridge": GENRE_BRIDGE,
    "cast_bridge": CAST_BRIDGE,
    "country_imputation": COUNTRY_IMPUTATION,
    "recode_titles": RECODE_TITLES,
    "directors_of_both_types": DIRECTORS_OF_BOTH_TYPES,
    "genre_counts_by_country": GENRE_COUNTS_BY_COUNTRY,
    "top_director_per_year": TOP_DIRECTOR_PER_YEAR,
    "avg_duration_by_genre": AVG_DURATION_BY_GENRE,
    "duration_stats_by_genre": DURATION_STATS_BY_GENRE,
    "directors_of_both_genres": DIRECTORS_OF_BOTH_GENRES,
    "top_performer_genres": TOP_PERFORMER_GENRES,
    "genre_yearly_trend": GENRE_YEARLY_TREND,
    "top_collaborations": TOP_COLLABORATIONS,
    "collaboration_pairs": COLLABORATION_PAIRS,
    "long_series_by_country": LONG_SERIES_BY_COUNTRY,
    "duration_bucket_share": DURATION_BUCKET_SHARE,
    "rating_by_type": RATING_BY_TYPE,
    "titles_per_country": TITLES_PER_COUNTRY,
    "titles_per_performer": TITLES_PER_PERFORMER,
    "top_directors_overall": TOP_DIRECTORS_OVERALL,
    "director_catalog_profile": DIRECTOR_CATALOG_PROFILE,
    "genre_rating_by_year": GENRE_RATING_BY_YEAR,
    "country_genre_type_counts": COUNTRY_GENRE_TYPE_COUNTS,
    "director_country_pairs": DIRECTOR_COUNTRY_PAIRS,
    "titles_having_all_genres": TITLES_HAVING_ALL_GENRES,
    "duplicate_show_ids": DUPLICATE_SHOW_IDS,
    "duplicate_title_keys": DUPLICATE_TITLE_KEYS,
    "raw_row_count": RAW_ROW_COUNT,
    "missing_country_rows": MISSING_COUNTRY_ROWS,
    "gold_summary_view": GOLD_SUMMARY_VIEW,
    "fill_remaining_nulls": FILL_REMAINING_NULLS,
    "null_profile": NULL_PROFILE,
    "value_frequencies": VALUE_FREQUENCIES,
    "director_domain": DIRECTOR_DOMAIN,
    "duplicate_title_rows": DUPLICATE_TITLE_ROWS,
    "related_duplicates": RELATED_DUPLICATES,
    "multi_country_titles": MULTI_COUNTRY_TITLES,
    "suspicious_cast_trace": SUSPICIOUS_CAST_TRACE,
    "director_spelling_variants": DIRECTOR_SPELLING_VARIANTS,
    "lookup_titles": LOOKUP_TITLES,
    "search_titles": SEARCH_TITLES,
    "recode_preview": RECODE_PREVIEW,
    "unexpanded_compound_directors": UNEXPANDED_COMPOUND_DIRECTORS,
    "fill_missing_durations": FILL_MISSING_DURATIONS,
    "gold_wide_view": GOLD_WIDE_VIEW,
    "dated_titles_preview": DATED_TITLES_PREVIEW,
    "monthly_additions_trend": MONTHLY_ADDITIONS_TREND,
    "bronze_reload_merge": BRONZE_RELOAD_MERGE,
    "stream_bronze_ingest": BRONZE_RELOAD_MERGE,
    "stream_genre_year_counts": STREAM_GENRE_YEAR_COUNTS,
    "stream_rating_by_type": STREAM_RATING_BY_TYPE,
    "catalog_snapshot_diff": CATALOG_SNAPSHOT_DIFF,
}


def statement(name: str) -> str:
    """One runnable DuckDB statement for report `name`."""
    steps = f",\n{STEPS[name]}" if name in STEPS else ""
    return f"{SILVER_MODEL}{steps}\n{REPORTS[name]}"
