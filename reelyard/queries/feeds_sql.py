"""DuckDB SQL for the expected results of the queries over the scored and listed feed tables."""

from reelyard.queries.sql_terms import (
    STORED_TITLE_COLUMNS,
    derived_columns,
    standard_genres,
    strip,
    split_tags,
)

_PLATFORM = """
    CASE WHEN base_name LIKE '%netflix%' THEN 'Netflix'
         WHEN base_name LIKE '%prime%' OR base_name LIKE '%amazon%' THEN 'Amazon Prime Video'
         WHEN base_name LIKE '%disney%' OR base_name LIKE '%hotstar%' THEN 'Disney+ Hotstar'
         WHEN base_name LIKE '%apple%' THEN 'Apple TV+' WHEN base_name LIKE '%hulu%' THEN 'Hulu'
         WHEN base_name LIKE '%hbo%' THEN 'HBO Max' WHEN base_name LIKE '%peacock%' THEN 'Peacock'
         WHEN base_name LIKE '%paramount%' THEN 'Paramount+' ELSE 'Unknown' END"""

_SCORED_TAGS = split_tags("translate(genres, '''[]', '')", ",|")
_LISTED_TAGS = split_tags("listed_in", ",|")


def _normalized_titles_sql(records: str) -> str:
    return f"""
        SELECT src_seq, file_name, 'KGL_' || coalesce(id, src_seq::VARCHAR) AS imdb_id,
               coalesce({strip("title")}, 'Unknown') AS title,
               CASE WHEN is_show THEN 'tv_show' ELSE 'movie' END AS content_type, release_year AS year, imdb_rating,
               votes, runtime_min, standard AS genres, split_part(standard, '|', 1) AS genre_primary,
               coalesce(nullif({strip("certificate")}, ''), 'Unknown') AS certificate, {_PLATFORM} AS platform,
               'kaggle' AS source
        FROM (SELECT *, {standard_genres("tags", "feed_genre")} AS standard,
                     lower(split_part(file_name, '/', -1)) AS base_name
              FROM ({records}))"""


FEED_SCORED_TITLES = _normalized_titles_sql(f"""
    SELECT *, upper(type) IN ('SHOW', 'TV SHOW') AS is_show, imdb_score AS imdb_rating,
           coalesce(TRY_CAST(trunc(imdb_votes) AS BIGINT), 10000) AS votes, runtime AS runtime_min,
           {_SCORED_TAGS} AS tags, age_certification AS certificate
    FROM feed_scored WHERE isfinite(imdb_score) AND imdb_score >= 5""")

FEED_LISTED_TITLES = _normalized_titles_sql(f"""
    SELECT *, show_id AS id, upper(type) LIKE '%TV%' AS is_show, 7::DOUBLE AS imdb_rating, 10000::BIGINT AS votes,
           NULL::INTEGER AS runtime_min, {_LISTED_TAGS} AS tags, rating AS certificate
    FROM feed_listed""")

FEED_ENRICH = f"""
    SELECT *, {derived_columns("PARTITION BY feed, file_name")}, '' AS plot, NULL::INTEGER AS rank
    FROM (SELECT 'scored' AS feed, * FROM ({FEED_SCORED_TITLES})
          UNION ALL SELECT 'listed', * FROM ({FEED_LISTED_TITLES}))"""

_NEW = f"SELECT * FROM ({FEED_ENRICH}) f ANTI JOIN titles t ON lower(f.title) = lower({strip('t.title')})"
_NEW_AS_STORED = f"SELECT {STORED_TITLE_COLUMNS}, platform, source FROM ({_NEW})"

FEED_NEW_TITLES = f"""
    SELECT feed, src_seq, imdb_id, title, content_type, year, imdb_rating, votes, popularity_tier, genres, platform
    FROM ({_NEW})"""

FEED_OFFERS = f"""
    SELECT imdb_id, title, content_type, platform, platform AS platform_group, 'flatrate' AS monetization,
           NULL::VARCHAR AS presentation, imdb_rating, year, genre_primary, vote_weighted_score, is_recent
    FROM ({_NEW_AS_STORED}) WHERE platform <> 'Unknown'"""

FEED_GENRE_ROWS = f"""
    SELECT imdb_id, title, unnest(string_split(genres, '|')) AS genre, imdb_rating, year, content_type
    FROM ({_NEW_AS_STORED}) WHERE genres <> 'Unknown'"""

TITLES_WITH_FEED = f"""
    SELECT * EXCLUDE (created_at), NULL AS platform, NULL AS source, false AS would_be_added FROM titles
    UNION ALL
    SELECT {STORED_TITLE_COLUMNS}, platform, source,
           imdb_id NOT IN (SELECT imdb_id FROM titles)
               AND row_number() OVER (PARTITION BY imdb_id ORDER BY feed DESC, src_seq) = 1
    FROM ({_NEW})"""

LINKED_FEED_OFFERS = f"""
    WITH linked AS (
        SELECT t.imdb_id, f.platform FROM ({FEED_ENRICH}) f JOIN titles t
            ON f.content_type = t.content_type AND f.year = t.year AND lower(f.title) = lower({strip("t.title")})
        WHERE f.platform <> 'Unknown' AND f.title <> '' QUALIFY count(*) OVER (PARTITION BY feed, src_seq) = 1)
    SELECT imdb_id, title, content_type, platform, platform AS platform_group, 'flatrate' AS monetization,
           NULL::VARCHAR AS presentation, imdb_rating, year, genre_primary, vote_weighted_score, is_recent,
           count(*) AS feed_rows
    FROM (FROM linked ANTI JOIN platforms USING (imdb_id, platform)) JOIN titles USING (imdb_id) GROUP BY ALL"""

FEED_ROWS_ADDED = f"""
    WITH new AS ({FEED_NEW_TITLES})
    (SELECT 'titles' AS tbl, feed, src_seq, NULL::VARCHAR AS entry, imdb_id, title
     FROM new ANTI JOIN titles USING (imdb_id)
     QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY feed DESC, src_seq) = 1)
    UNION ALL
    SELECT 'platforms', feed, src_seq, platform, imdb_id, title
    FROM new ANTI JOIN platforms USING (imdb_id, platform) WHERE platform <> 'Unknown'
    UNION ALL
    SELECT 'genre_map', feed, src_seq, genre, imdb_id, title
    FROM (SELECT *, unnest(string_split(genres, '|')) AS genre FROM new)
    ANTI JOIN genre_map USING (imdb_id, genre) WHERE genre <> 'Unknown'"""

UNMAPPED_GENRE_TAGS = f"""
    WITH tagged AS (
        SELECT 'raw' AS source, src_seq, unnest({split_tags("genres", "|")}) AS tag FROM raw_titles
        UNION SELECT 'scored', src_seq, unnest({_SCORED_TAGS}) FROM feed_scored
        UNION SELECT 'listed', src_seq, unnest({_LISTED_TAGS}) FROM feed_listed),
    rules AS (
        SELECT * FROM (SELECT unnest(['raw', 'scored', 'listed']) AS applies_to, term,
                              unnest([repair_genre, feed_genre, feed_genre]) AS genre FROM genre_terms)
        WHERE genre IS NOT NULL)
    SELECT source, tag, count(*) AS row_count,
           (SELECT min(genre) FROM rules WHERE applies_to = source AND lower(term) = lower(tag)) AS suggested_genre
    FROM tagged ANTI JOIN rules ON applies_to = source AND term = tag GROUP BY source, tag"""
