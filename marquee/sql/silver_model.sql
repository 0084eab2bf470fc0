-- The catalog's silver model stated in DuckDB SQL, as common table
-- expressions over the tables title_feed, junk_directors and
-- director_aliases. Report statements append their own final SELECT.
-- key(x) is lower(rtrim(x, ' ')); trimming removes spaces only.
WITH
current_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY show_id,
                CASE WHEN show_id IS NULL THEN source_file END,
                CASE WHEN show_id IS NULL THEN line_no END
            ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS rn
        FROM title_feed)
    WHERE rn = 1
),
eligible AS (
    SELECT * FROM current_rows
    WHERE show_id IS NOT NULL
      AND (director IS NULL OR lower(rtrim(director, ' ')) NOT IN
           (SELECT lower(rtrim(director_value, ' ')) FROM junk_directors))
),
keyed AS (
    SELECT
        show_id,
        trim(title, ' ') AS title,
        trim(split_part(title, '(', 1), ' ') AS base_title,
        upper(type) AS type,
        release_year,
        CASE
            WHEN rating IS NULL THEN 'Not Rated'
            WHEN lower(rtrim(rating, ' ')) IN ('all', 'g', 'all_ages', 'tv-y', 'tv-g') THEN 'All Ages'
            WHEN lower(rtrim(rating, ' ')) IN ('7+', 'tv-y7') THEN 'Kids 7+'
            WHEN lower(rtrim(rating, ' ')) IN ('pg-13', 'tv-pg', 'tv-14', '13+') THEN 'Teens 13+'
            WHEN lower(rtrim(rating, ' ')) IN ('16+', '16', 'ages_16_') THEN 'Teens 16+'
            WHEN lower(rtrim(rating, ' ')) IN ('r', 'tv-ma', '18+', 'ages_18_', 'nc-17') THEN 'Adults 18+'
            WHEN lower(rtrim(rating, ' ')) IN ('pg') THEN 'Parental Guide'
            WHEN lower(rtrim(rating, ' ')) IN ('nr', 'tv-nr', 'unrated', 'not_rate') THEN 'Not Rated'
        END AS rating_cleaned,
        CASE WHEN NOT contains(lower(duration), 'season')
                  AND regexp_full_match(split_part(duration, ' ', 1), '[0-9]+')
             THEN TRY_CAST(split_part(duration, ' ', 1) AS INTEGER) END AS duration_minutes,
        CASE WHEN contains(lower(duration), 'season')
                  AND lower(rtrim(type, ' ')) = 'tv show'
             THEN TRY_CAST(NULLIF(regexp_extract(duration, '^([0-9]+)', 1), '') AS INTEGER) END AS duration_seasons,
        contains(lower(duration), 'season') AS has_season,
        trim(description, ' ') AS description,
        lower(rtrim(trim(title, ' '), ' ')) AS tk,
        lower(rtrim(type, ' ')) AS yk
    FROM eligible
),
survivors AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY tk, yk ORDER BY show_id) AS rn FROM keyed)
    WHERE rn = 1
),
silver_titles AS (
    SELECT show_id, title, base_title, type, release_year, rating_cleaned, duration_minutes,
        CASE
            WHEN has_season THEN 'TV Show'
            WHEN duration_minutes < 60 THEN 'Short'
            WHEN duration_minutes <= 90 THEN 'Medium'
            WHEN duration_minutes <= 120 THEN 'Long'
            WHEN duration_minutes > 120 THEN 'Very Long'
            ELSE 'Unknown'
        END AS duration_bucket,
        duration_seasons, description
    FROM survivors
),
mapped AS (
    SELECT e.show_id AS original_show_id, s.show_id AS canonical_show_id,
           e.director, e."cast", e.country, e.listed_in
    FROM eligible e
    JOIN survivors s
      ON lower(rtrim(trim(e.title, ' '), ' ')) = s.tk AND lower(rtrim(e.type, ' ')) = s.yk
),
alias_in AS (
    SELECT lower(trim(alias_raw, ' ')) AS alias_key, director_cleaned, is_compound_name, canonical_position
    FROM director_aliases
),
alias_compound AS (
    SELECT alias_key, canonical_position, min(director_cleaned) AS director_cleaned
    FROM alias_in WHERE is_compound_name GROUP BY alias_key, canonical_position
),
alias_simple AS (
    SELECT alias_key, director_cleaned FROM alias_in
    WHERE NOT is_compound_name AND alias_key NOT IN (SELECT alias_key FROM alias_compound)
    GROUP BY alias_key, director_cleaned
),
alias_simple_n AS (SELECT alias_key, count(*) AS n FROM alias_simple GROUP BY alias_key),
alias_rules AS (
    SELECT alias_key, director_cleaned, TRUE AS is_compound_name, canonical_position, 'kept' AS status
    FROM alias_compound
    UNION ALL
    SELECT s.alias_key, s.director_cleaned, FALSE, CAST(NULL AS INTEGER),
           CASE WHEN n.n = 1 THEN 'kept' ELSE 'rejected' END
    FROM alias_simple s JOIN alias_simple_n n USING (alias_key)
),
director_pieces AS (
    SELECT canonical_show_id AS show_id, trim(p, ' ') AS piece
    FROM (SELECT canonical_show_id, unnest(string_split(coalesce(director, 'Unknown'), ',')) AS p FROM mapped)
),
director_named AS (
    SELECT d.show_id,
           coalesce(c.director_cleaned, d.piece) AS director,
           coalesce(c.director_cleaned, s.director_cleaned, d.piece) AS director_cleaned
    FROM director_pieces d
    LEFT JOIN (SELECT alias_key, director_cleaned FROM alias_rules WHERE status = 'kept' AND is_compound_name) c
      ON lower(trim(d.piece, ' ')) = c.alias_key
    LEFT JOIN (SELECT alias_key, director_cleaned FROM alias_rules WHERE status = 'kept' AND NOT is_compound_name) s
      ON lower(trim(d.piece, ' ')) = s.alias_key
),
director_bridge AS (
    SELECT show_id, min(director) AS director, min(director_cleaned) AS director_cleaned
    FROM director_named GROUP BY show_id, lower(rtrim(director_cleaned, ' '))
),
country_bridge AS (
    SELECT show_id, min(country) AS country FROM (
        SELECT canonical_show_id AS show_id, trim(p, ' ') AS country
        FROM (SELECT canonical_show_id, unnest(string_split(coalesce(country, 'Unknown'), ',')) AS p FROM mapped))
    GROUP BY show_id, lower(rtrim(country, ' '))
),
genre_split AS (
    SELECT show_id, min(genre) AS genre FROM (
        SELECT canonical_show_id AS show_id, trim(p, ' ') AS genre
        FROM (SELECT canonical_show_id, unnest(string_split(coalesce(listed_in, 'Unknown'), ',')) AS p FROM mapped))
    GROUP BY show_id, lower(rtrim(genre, ' '))
),
genre_broken AS (
    SELECT show_id FROM genre_split
    WHERE lower(rtrim(genre, ' ')) IN ('arts', 'entertainment', 'and culture')
    GROUP BY show_id HAVING count(*) = 3
),
genre_bridge AS (
    SELECT show_id, min(genre) AS genre FROM (
        SELECT g.show_id,
               CASE WHEN b.show_id IS NOT NULL AND lower(rtrim(g.genre, ' ')) IN ('arts', 'entertainment', 'and culture')
                    THEN 'Arts, Entertainment and Culture' ELSE g.genre END AS genre
        FROM genre_split g LEFT JOIN genre_broken b USING (show_id))
    GROUP BY show_id, lower(rtrim(genre, ' '))
),
cast_scrubbed AS (
    SELECT show_id,
           CASE WHEN s IS NULL OR NOT regexp_matches(s, '[\p{L}\p{N}]') THEN 'Unknown' ELSE trim(s, ' ') END AS "cast"
    FROM (
        SELECT show_id,
               CASE WHEN starts_with(q, '?') THEN regexp_replace(q, '^\?+ *', '') ELSE q END AS s
        FROM (
            SELECT canonical_show_id AS show_id, replace(replace(trim(p, ' '), '"', ''), '''', '') AS q
            FROM (SELECT canonical_show_id, unnest(string_split(coalesce("cast", 'Unknown'), ',')) AS p FROM mapped)))
),
cast_bridge AS (
    SELECT show_id, min("cast") AS "cast" FROM cast_scrubbed GROUP BY show_id, lower(rtrim("cast", ' '))
),
country_known AS (
    SELECT show_id, country, lower(rtrim(country, ' ')) AS ck FROM country_bridge
    WHERE lower(rtrim(country, ' ')) <> 'unknown'
),
country_recipients AS (
    SELECT DISTINCT show_id FROM country_bridge WHERE show_id NOT IN (SELECT show_id FROM country_known)
),
director_named_keys AS (
    SELECT show_id, lower(rtrim(director_cleaned, ' ')) AS dk FROM director_bridge
    WHERE lower(rtrim(director_cleaned, ' ')) <> 'unknown'
),
country_filled AS (
    SELECT r.show_id, min(k.country) AS country
    FROM country_recipients r
    JOIN director_named_keys rd ON rd.show_id = r.show_id
    JOIN director_named_keys dd ON dd.dk = rd.dk
    JOIN country_known k ON k.show_id = dd.show_id
    GROUP BY r.show_id, k.ck
),
countries AS (
    SELECT show_id, country, FALSE AS is_imputed FROM country_bridge
    WHERE show_id NOT IN (SELECT show_id FROM country_filled)
    UNION ALL
    SELECT show_id, country, TRUE AS is_imputed FROM country_filled
)
