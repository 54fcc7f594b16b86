"""DuckDB SQL for the expected results of the queries that modify the stored catalog."""

from reelyard.queries import reports_sql
from reelyard.queries.cleaning_sql import (
    CLEAN_OFFERS,
    CLEAN_TITLES,
    GENRE_EXPLODE,
    PARSED_TITLES,
    STANDARDIZE_GENRES,
)
from reelyard.queries.sql_terms import STORED_TITLE_COLUMNS, cast_to_stored_type, strip
from reelyard.schemas import CATALOG_TABLES

LOAD_REJECTS = f"""
    SELECT src_seq, imdb_id, title, content_type, coalesce(defect, 'repeated_id') AS reason
    FROM (
        SELECT *, CASE WHEN coalesce(imdb_id, '') = '' THEN 'missing_id'
                       WHEN coalesce(title, '') = '' THEN 'missing_title'
                       WHEN coalesce(content_type, '') NOT IN ('movie', 'tv_show') THEN 'bad_content_type'
                       WHEN imdb_id IN (SELECT imdb_id FROM titles) THEN 'already_stored' END AS defect
        FROM ({CLEAN_TITLES}))
    QUALIFY defect IS NOT NULL OR row_number() OVER (PARTITION BY imdb_id, defect ORDER BY src_seq) > 1"""

TITLES_AFTER_LOAD = f"""
    SELECT * EXCLUDE (created_at) FROM titles
    UNION ALL
    SELECT {STORED_TITLE_COLUMNS} FROM ({CLEAN_TITLES}) ANTI JOIN ({LOAD_REJECTS}) USING (src_seq)"""

_STORED_OFFERS = f"""
    SELECT imdb_id, title, content_type, platform, platform_group, monetization, presentation,
           {cast_to_stored_type("imdb_rating", "DECIMAL(3,1)")} AS imdb_rating, {cast_to_stored_type("year", "SMALLINT")} AS year, genre_primary,
           {cast_to_stored_type("vote_weighted_score", "DECIMAL(8,3)")} AS vote_weighted_score, is_recent::TINYINT AS is_recent
    FROM ({CLEAN_OFFERS})"""

PLATFORMS_AFTER_LOAD = f"""
    SELECT * EXCLUDE (created_at) FROM platforms
    UNION ALL
    SELECT * FROM ({_STORED_OFFERS}) o ANTI JOIN platforms p
        ON o.imdb_id IS NOT DISTINCT FROM p.imdb_id AND o.platform IS NOT DISTINCT FROM p.platform"""

GENRE_MAP_AFTER_LOAD = f"""
    SELECT * FROM genre_map
    UNION ALL
    SELECT imdb_id, title, genre, {cast_to_stored_type("imdb_rating", "DECIMAL(3,1)")}, {cast_to_stored_type("year", "SMALLINT")}, content_type
    FROM ({GENRE_EXPLODE}) n ANTI JOIN genre_map s
        ON n.imdb_id IS NOT DISTINCT FROM s.imdb_id AND n.genre IS NOT DISTINCT FROM s.genre"""

_LOADED = f"""
    WITH loaded_titles AS MATERIALIZED ({TITLES_AFTER_LOAD}), loaded_platforms AS MATERIALIZED ({PLATFORMS_AFTER_LOAD}),
         loaded_genre_map AS MATERIALIZED ({GENRE_MAP_AFTER_LOAD})"""

LOADED_COLUMN_PROFILES = _LOADED + " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, '{column.name}' AS column_name, 'table' AS object_kind,
               '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
               {"0::BIGINT" if column.name == "created_at" else f"count(*) - count({column.name})"} AS null_count,
               {"NULL::BIGINT" if column.name == "created_at" else f"count(DISTINCT {column.name})"} AS distinct_count
        FROM loaded_{table}"""
    for table, schema in CATALOG_TABLES.items()
    for column in schema
)

DASHBOARD_AFTER_LOAD = f"""{_LOADED}
    SELECT view_name, coalesce(imdb_id, genre, platform) AS item, title, imdb_rating, overall_rank, rank_in_type,
           rank_in_genre, rating_quartile, total_titles, avg_rating, oldest_year, newest_year, movies, shows,
           avg_weighted_score, genre_diversity, recent_titles, platform_share_pct
    FROM (
        WITH titles AS (FROM loaded_titles), platforms AS (FROM loaded_platforms), genre_map AS (FROM loaded_genre_map)
        SELECT 'vw_titles_enriched' AS view_name, * FROM ({reports_sql.VW_TITLES_ENRICHED})
        UNION ALL BY NAME SELECT 'vw_genre_performance' AS view_name, * FROM ({reports_sql.VW_GENRE_PERFORMANCE})
        UNION ALL BY NAME SELECT 'vw_platform_kpis' AS view_name, * FROM ({reports_sql.VW_PLATFORM_KPIS}))"""

PLATFORM_KPIS_OF_RAW_OFFERS = (
    f"WITH platforms AS ({_STORED_OFFERS}) {reports_sql.PLATFORM_KPIS}"
)

_REPAIRS = f"""
    SELECT * FROM ({STANDARDIZE_GENRES}) WHERE imdb_id <> '' AND imdb_id IN (SELECT imdb_id FROM titles)
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY src_seq DESC) = 1"""

REPAIRED_GENRES = f"""
    SELECT imdb_id, title, coalesce(r.genres, t.genres) AS genres,
           coalesce(r.genre_primary, t.genre_primary) AS genre_primary, r.src_seq IS NOT NULL AS repaired,
           r.src_seq IS NOT NULL
               AND (r.genres IS DISTINCT FROM t.genres OR r.genre_primary IS DISTINCT FROM t.genre_primary) AS changed
    FROM titles t LEFT JOIN ({_REPAIRS}) r USING (imdb_id)"""

REPAIRED_PLATFORMS = f"""
    SELECT p.* REPLACE (coalesce(r.genre_primary, p.genre_primary) AS genre_primary)
    FROM platforms p LEFT JOIN ({_REPAIRS}) r ON p.imdb_id = r.imdb_id"""

REBUILT_GENRE_MAP = f"""
    WITH repairs AS ({_REPAIRS})
    SELECT * FROM genre_map ANTI JOIN repairs USING (imdb_id)
    UNION ALL
    SELECT imdb_id, title, unnest(string_split(repairs.genres, '|')), imdb_rating, year, content_type
    FROM titles JOIN repairs USING (imdb_id)"""

COMPACTED_PLATFORMS = """
    SELECT imdb_id, platform, platform_group, monetization, presentation, t.title, t.content_type, t.imdb_rating,
           t.year, t.genre_primary, t.vote_weighted_score, t.is_recent, min(p.created_at) AS created_at,
           count(*) AS copies
    FROM platforms p JOIN titles t USING (imdb_id) GROUP BY ALL"""

UPSERTED_RATINGS = f"""
    WITH winners AS (
        SELECT imdb_id, {strip("title")} AS title, content_type,
               {cast_to_stored_type("imdb_rating", "DECIMAL(3,1)")} AS rating, votes
        FROM ({PARSED_TITLES})
        WHERE imdb_id <> '' AND {strip("title")} <> '' AND content_type IN ('movie', 'tv_show')
          AND imdb_rating BETWEEN 1 AND 10 AND votes BETWEEN 1 AND 2147483647
        QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY scraped_at DESC, src_seq DESC) = 1)
    SELECT imdb_id, coalesce(t.title, w.title) AS title, coalesce(t.content_type, w.content_type) AS content_type,
           coalesce(rating, imdb_rating) AS imdb_rating, coalesce(w.votes, t.votes)::INTEGER AS votes,
           CASE WHEN t.imdb_id IS NULL THEN 'inserted' WHEN w.imdb_id IS NULL THEN 'unchanged'
                WHEN rating = imdb_rating AND w.votes = t.votes THEN 'unchanged' ELSE 'updated' END AS action
    FROM titles t FULL JOIN winners w USING (imdb_id)"""

EXPORT_CONTROL_FIGURES = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, count(*) AS row_count, count(DISTINCT imdb_id) AS distinct_ids,
               sum(imdb_rating)::DECIMAL(20,1) AS rating_sum, coalesce(sum(length(title)), 0)::BIGINT AS title_chars
        FROM {table}"""
    for table in ("titles", "platforms", "genre_map")
)

_PUBLISHED = {
    "view": "vw_genre_performance vw_titles_enriched vw_platform_kpis",
    "report": """table_counts genre_primary_counts kpi_overall kpi_by_type genre_share genre_unique_titles title_ranks
        rank_in_genre rolling_rating rating_percentile cumulative_titles genre_era_change top_title_per_genre
        previous_title_delta era_summary hidden_gems genre_dominance runtime_vs_rating certificate_breakdown
        platform_summary platform_kpis""",
}

PUBLISHED_DATASETS = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, '{kind}' AS kind, count(*) AS row_count FROM ({getattr(reports_sql, name.upper())})"
    for kind, names in _PUBLISHED.items()
    for name in names.split()
)
