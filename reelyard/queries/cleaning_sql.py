"""DuckDB SQL for the expected results of the cleaning queries."""

from reelyard.queries.sql_terms import (
    derived_columns,
    parse_double,
    platform_group,
    standard_genres,
    strip,
    split_tags,
    parse_integer,
)

CSV_ROUND_TRIP = """
    SELECT src_seq,
           CASE WHEN COLUMNS(* EXCLUDE (src_seq, scraped_at))
                     NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
                THEN COLUMNS(* EXCLUDE (src_seq, scraped_at)) END
    FROM raw_titles"""

PARSED_TITLES = f"""
    SELECT * REPLACE (
        {parse_integer("rank")} AS rank, {parse_integer("year")} AS year, {parse_double("imdb_rating")} AS imdb_rating,
        coalesce({parse_integer("votes", "BIGINT")}, 0) AS votes, {parse_double("runtime_min")} AS runtime_min)
    FROM raw_titles"""

DEDUPE_TITLES = f"""
    SELECT * EXCLUDE (scraped_at), count(*) OVER (PARTITION BY title, year, content_type) AS copies
    FROM ({PARSED_TITLES})
    QUALIFY row_number() OVER (PARTITION BY title, year, content_type ORDER BY src_seq) = 1"""

_IMPUTED = f"""
    SELECT * REPLACE (coalesce(imdb_rating, rating_fill) AS imdb_rating,
                      coalesce(runtime_min, runtime_fill) AS runtime_min),
           imdb_rating IS NULL AND rating_fill IS NOT NULL AS rating_imputed,
           runtime_min IS NULL AND runtime_fill IS NOT NULL AS runtime_imputed
    FROM (
        SELECT *, round(median(imdb_rating) OVER (), 10) AS rating_fill,
               CASE WHEN content_type IS NOT NULL
                    THEN round(median(runtime_min) OVER (PARTITION BY content_type), 10) END AS runtime_fill
        FROM ({DEDUPE_TITLES}))"""

IMPUTE_TITLES = f"""
    SELECT src_seq, content_type, imdb_rating, runtime_min, rating_imputed, runtime_imputed FROM ({_IMPUTED})"""

TITLE_FEATURES = f"SELECT src_seq, {derived_columns('')} FROM ({_IMPUTED})"

CLEAN_TITLES = f"""
    SELECT src_seq, imdb_id, {strip("title")} AS title, content_type, year, decade, era, is_recent, imdb_rating, votes,
           vote_weighted_score, popularity_tier, runtime_min, runtime_category, genres,
           CASE WHEN genres <> '' THEN {strip("split_part(genres, '|', 1)")} ELSE 'Unknown' END AS genre_primary,
           CASE WHEN spelled = 'U/A' THEN 'UA' WHEN spelled IN ('NOT RATED', 'NR', 'UNRATED') THEN 'Unrated'
                ELSE coalesce(spelled, 'UNKNOWN') END AS certificate,
           coalesce({strip("plot")}, '') AS plot, rank
    FROM (SELECT *, {derived_columns("")}, upper({strip("certificate")}) AS spelled FROM ({_IMPUTED}))"""

GROUPED_OFFERS = f"""
    SELECT * REPLACE ({strip("platform")} AS platform, {platform_group(strip("platform"))} AS platform_group)
    FROM raw_offers WHERE platform IS NOT NULL"""

CLEAN_OFFERS = f"""
    SELECT o.src_seq, t.src_seq AS title_seq, coalesce(o.title, t.title) AS title, o.imdb_id, o.content_type,
           platform, platform_group, monetization, presentation, region, imdb_rating, year, genre_primary,
           vote_weighted_score, t.content_type AS content_type_titles, is_recent
    FROM ({GROUPED_OFFERS}) o LEFT JOIN ({CLEAN_TITLES}) t ON o.imdb_id = nullif(t.imdb_id, '')"""

OFFERS_JOIN_BY_TITLE = f"""
    SELECT o.src_seq, t.src_seq AS title_seq, o.title, o.content_type AS content_type_x, platform, platform_group,
           monetization, presentation, region, t.imdb_id, imdb_rating, year, genre_primary, vote_weighted_score,
           t.content_type AS content_type_y, is_recent
    FROM ({GROUPED_OFFERS}) o LEFT JOIN ({CLEAN_TITLES}) t ON o.title = nullif(t.title, '')"""

GENRE_EXPLODE = f"""
    SELECT src_seq, generate_subscripts(tags, 1)::INTEGER AS position, imdb_id, title, unnest(tags) AS genre,
           imdb_rating, year, content_type
    FROM (SELECT *, CASE WHEN genres <> '' THEN {split_tags("genres", "|")} ELSE ['Unknown'] END AS tags
          FROM ({CLEAN_TITLES}))"""

STANDARDIZE_GENRES = f"""
    SELECT src_seq, imdb_id, standard AS genres, split_part(standard, '|', 1) AS genre_primary
    FROM (SELECT *, {standard_genres("tags", "repair_genre")} AS standard
          FROM (SELECT src_seq, imdb_id, {split_tags("genres", "|")} AS tags FROM raw_titles))"""

VALUE_COUNTS = f"""
    SELECT field, value, count(*) AS cnt,
           row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INTEGER AS position
    FROM (
        SELECT 'platform_group' AS field, platform_group AS value FROM ({CLEAN_OFFERS})
        UNION ALL SELECT 'genre_primary', genre_primary FROM ({STANDARDIZE_GENRES})
        UNION ALL SELECT 'platform', platform FROM raw_offers)
    WHERE value IS NOT NULL GROUP BY field, value
    QUALIFY field <> 'platform' OR position <= 10"""

QUALITY_REPORT = f"""
    SELECT count(*) AS total_titles, (SELECT count(*) FROM raw_titles) - count(*) AS duplicates_removed,
           count(*) FILTER (content_type = 'movie') AS movies, count(*) FILTER (content_type = 'tv_show') AS shows,
           count(*) - count(imdb_rating) AS missing_ratings, count(*) - count(runtime_min) AS missing_runtime,
           count(*) - count(genres) AS missing_genres, min(year) AS min_year, max(year) AS max_year,
           round(avg(imdb_rating)::DECIMAL(30,10), 2)::DOUBLE AS avg_rating,
           (SELECT count(*) FROM ({CLEAN_OFFERS})) AS offer_rows,
           (SELECT count(*) FROM ({GENRE_EXPLODE})) AS genre_rows,
           (SELECT count(DISTINCT genre) FROM ({GENRE_EXPLODE})) AS unique_genres
    FROM ({CLEAN_TITLES})"""

TITLE_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE named AS (SELECT *, lower({strip("title")}) AS name FROM ({PARSED_TITLES})),
    links AS (
        SELECT a.src_seq AS one, b.src_seq AS other FROM named a JOIN named b ON a.imdb_id = nullif(b.imdb_id, '')
        UNION
        SELECT a.src_seq, b.src_seq FROM named a JOIN named b ON a.name = nullif(b.name, '')
            AND a.year IS NOT DISTINCT FROM b.year AND a.content_type IS NOT DISTINCT FROM b.content_type),
    reach(src_seq, reached) AS (
        SELECT src_seq, src_seq FROM named
        UNION SELECT src_seq, other FROM reach JOIN links ON one = reached)
    SELECT own.src_seq, own.imdb_id, min(reached) AS cluster_id, count(*) AS cluster_size,
           arg_min(linked.imdb_id, reached) FILTER (linked.imdb_id <> '') AS canonical_id
    FROM reach JOIN named own USING (src_seq) JOIN named linked ON linked.src_seq = reached
    GROUP BY own.src_seq, own.imdb_id"""
