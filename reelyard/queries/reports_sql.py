"""DuckDB SQL reference implementations of the reports and views, using standard window functions."""

from reelyard.queries.sql_terms import is_known, mean, percent

_BY_SCORE = "ORDER BY vote_weighted_score DESC NULLS LAST"
_BY_RATING = "ORDER BY imdb_rating DESC NULLS LAST"
_AVG_RATING = f"{mean('imdb_rating', 2)} AS avg_rating"
_AVG_SCORE = f"{mean('vote_weighted_score', 2)} AS avg_weighted_score"
_AVG_RUNTIME = f"{mean('runtime_min', 0)} AS avg_runtime_min"

TABLE_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS tbl, count(*) AS "rows" FROM {table}"""
    for table in ("titles", "platforms", "genre_map")
)

INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS tbl, * FROM (
        SELECT 'missing_id' AS check_name, count(*) AS violations FROM {table} WHERE coalesce(imdb_id, '') = ''
        UNION ALL SELECT 'orphan', count(*) FROM {table} ANTI JOIN titles USING (imdb_id) WHERE imdb_id <> ''
        UNION ALL SELECT 'repeated', count(*) - count(DISTINCT (imdb_id, {key_col})) FROM {table} WHERE imdb_id <> ''
        UNION ALL SELECT 'stale', count(*) FROM {table} c JOIN titles t USING (imdb_id)
            WHERE imdb_id <> '' AND ({" OR ".join(f"c.{col} IS DISTINCT FROM t.{col}" for col in denorm_cols.split())})
        UNION ALL SELECT 'uncovered_title', count(*) FROM titles t
            ANTI JOIN {table} c ON t.imdb_id = nullif(c.imdb_id, ''))"""
    for table, key_col, denorm_cols in [
        ("platforms", "platform", "title content_type year imdb_rating genre_primary"),
        ("genre_map", "genre", "title content_type year imdb_rating"),
    ]
)

KPI_OVERALL = f"""
    SELECT count(*) AS total_titles, sum((content_type = 'movie')::INTEGER)::BIGINT AS total_movies,
           sum((content_type = 'tv_show')::INTEGER)::BIGINT AS total_shows, {_AVG_RATING}, {_AVG_RUNTIME},
           min(year) AS earliest_year, max(year) AS latest_year, sum(is_recent)::BIGINT AS titles_post_2018
    FROM titles"""

KPI_BY_TYPE = f"""
    SELECT content_type, count(*) AS total, {_AVG_RATING}, max(imdb_rating) AS highest_rating,
           min(imdb_rating) AS lowest_rating, {_AVG_SCORE}
    FROM titles GROUP BY content_type"""

CONTENT_OVERVIEW = """
    SELECT count(*) AS total_titles, avg(imdb_rating) AS avg_rating,
           avg(CASE WHEN is_recent = 1 THEN 100 ELSE 0 END) AS recent_pct,
           avg(CASE WHEN content_type = 'movie' THEN 100 ELSE 0 END) AS movie_pct,
           avg(CASE WHEN content_type = 'tv_show' THEN 100 ELSE 0 END) AS show_pct
    FROM titles"""

ERA_SUMMARY = f"""
    SELECT era, count(*) AS total_titles, {_AVG_RATING}, {_AVG_SCORE},
           last(title ORDER BY icu_sort_key(lower(strip_accents(title)), 'en'), title) AS sample_title
    FROM titles WHERE {is_known("era")} GROUP BY era"""

YEARLY_TREND = """
    SELECT year, count(*) AS title_count, avg(imdb_rating) AS avg_rating
    FROM titles WHERE year IS NOT NULL GROUP BY year"""

CUMULATIVE_TITLES = f"""
    SELECT year, count(*) AS titles_that_year, sum(count(*)) OVER (ORDER BY year)::BIGINT AS cumulative_titles,
           {percent("sum(count(*)) OVER (ORDER BY year)", "sum(count(*)) OVER ()")} AS cumulative_pct
    FROM titles WHERE year IS NOT NULL GROUP BY year"""

RUNTIME_VS_RATING = f"""
    SELECT runtime_category, count(*) AS title_count, {_AVG_RATING}, {_AVG_RUNTIME}
    FROM titles WHERE {is_known("runtime_category")} GROUP BY runtime_category"""

CERTIFICATE_BREAKDOWN = f"""
    SELECT certificate, count(*) AS title_count, {_AVG_RATING}
    FROM titles WHERE {is_known("certificate")} AND certificate <> '' GROUP BY certificate"""

RATING_HISTOGRAM = """
    SELECT (floor(imdb_rating * 2) * 0.5)::DECIMAL(4,1) AS rating_bucket, count(*) AS title_count
    FROM titles WHERE imdb_rating IS NOT NULL GROUP BY ALL"""

RATING_DRIVERS = """
    SELECT content_type, driver, count(x) AS title_count,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
           CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS slope
    FROM (
        SELECT content_type, driver, CASE WHEN imdb_rating > 0 THEN value END AS x,
               CASE WHEN x IS NOT NULL THEN imdb_rating::DOUBLE END AS y
        FROM (SELECT *, unnest(['year', 'runtime', 'log_votes']) AS driver,
                     unnest([year, runtime_min, CASE WHEN votes >= 0 THEN log10(votes::DOUBLE + 1) END]) AS value
              FROM titles))
    GROUP BY content_type, driver"""

GENRE_PRIMARY_COUNTS = (
    "SELECT genre_primary, count(*) AS cnt FROM titles GROUP BY genre_primary"
)

GENRE_SHARE = f"""
    SELECT genre_primary AS genre, count(*) AS title_count, {_AVG_RATING}, {_AVG_SCORE},
           {percent("count(*)", "sum(count(*)) OVER ()")} AS pct_of_total
    FROM titles WHERE {is_known("genre_primary")} GROUP BY genre_primary"""

GENRE_ERA_CHANGE = f"""
    SELECT *, (avg_rating::DECIMAL(6,2) - prev_era_avg::DECIMAL(6,2))::DOUBLE AS era_rating_change
    FROM (
        SELECT *, lag(avg_rating) OVER (PARTITION BY genre ORDER BY era) AS prev_era_avg
        FROM (SELECT genre_primary AS genre, era, {_AVG_RATING}, count(*) AS title_count
              FROM titles WHERE {is_known("genre_primary")} AND {is_known("era")} GROUP BY genre_primary, era))"""

_GENRE_FIGURES = f"""
    count(DISTINCT imdb_id) AS total_titles, {_AVG_RATING}, min(year) AS oldest_year, max(year) AS newest_year,
    count(DISTINCT imdb_id) FILTER (content_type = 'movie') AS movies,
    count(DISTINCT imdb_id) FILTER (content_type = 'tv_show') AS shows"""

VW_GENRE_PERFORMANCE = f"SELECT genre, {_GENRE_FIGURES} FROM genre_map WHERE {is_known('genre')} GROUP BY genre"

GENRE_UNIQUE_TITLES = f"""
    SELECT genre, total_titles AS unique_titles, avg_rating, movies, shows FROM ({VW_GENRE_PERFORMANCE})"""

GENRE_DOMINANCE = f"""
    SELECT genre, count(DISTINCT imdb_id) AS title_count, {_AVG_RATING},
           count(*) FILTER (content_type = 'movie') AS movies, count(*) FILTER (content_type = 'tv_show') AS shows
    FROM genre_map WHERE {is_known("genre")} GROUP BY genre HAVING title_count >= 3"""

GENRE_SLICE = f"""
    SELECT grouping(genre) = 1 AS all_genres, grouping(content_type) = 1 AS all_types, grouping(year) = 1 AS all_years,
           genre, content_type, year, {_GENRE_FIGURES}
    FROM genre_map WHERE {is_known("genre")} GROUP BY CUBE (genre, content_type, year) HAVING count(*) > 0"""

GENRE_PAIRS = f"""
    WITH tagged AS (
        SELECT *, count(*) OVER (PARTITION BY genre) AS own
        FROM (SELECT DISTINCT imdb_id, genre, t.imdb_rating FROM genre_map JOIN titles t USING (imdb_id)
              WHERE {is_known("genre")}))
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
           count(*) * (SELECT count(DISTINCT imdb_id) FROM tagged) / (a.own * b.own) AS lift,
           avg(a.imdb_rating) AS avg_rating
    FROM tagged a JOIN tagged b ON a.imdb_id = b.imdb_id AND a.genre < b.genre
    GROUP BY a.genre, b.genre, a.own, b.own"""

PLATFORM_SUMMARY = f"""
    SELECT platform_group AS platform, count(DISTINCT imdb_id) AS titles, {_AVG_RATING},
           {percent("count(*)", "sum(count(*)) OVER ()")} AS share_pct
    FROM platforms GROUP BY platform_group"""

PLATFORM_KPIS = f"""
    SELECT platform_group AS platform, count(DISTINCT imdb_id) AS total_titles, {_AVG_RATING}, {_AVG_SCORE},
           sum(is_recent)::BIGINT AS recent_titles, count(DISTINCT genre_primary) AS genre_diversity,
           {percent("count(DISTINCT imdb_id)", "sum(count(DISTINCT imdb_id)) OVER ()")} AS platform_share_pct
    FROM platforms WHERE lower(platform_group) NOT IN ('', 'other', 'not available') GROUP BY platform_group"""

VW_PLATFORM_KPIS = f"""
    SELECT platform, total_titles, avg_rating, avg_weighted_score, genre_diversity, recent_titles, platform_share_pct
    FROM ({PLATFORM_KPIS})"""

CARRIED_TITLES = """
    SELECT *, count(*) OVER (PARTITION BY platform) AS own, count(*) OVER (PARTITION BY imdb_id) AS carriers
    FROM (SELECT DISTINCT platform, imdb_id, t.imdb_rating FROM platforms JOIN titles t USING (imdb_id)
          WHERE platform NOT IN ('', 'Not Available'))"""

PLATFORM_OVERLAP = f"""
    WITH carried AS ({CARRIED_TITLES})
    SELECT a.platform AS platform_a, b.platform AS platform_b, a.own AS titles_a, b.own AS titles_b,
           count(*) AS shared_titles, count(*) / (a.own + b.own - count(*)) AS overlap,
           avg(a.imdb_rating) AS shared_avg_rating
    FROM carried a JOIN carried b ON a.imdb_id = b.imdb_id AND a.platform < b.platform
    GROUP BY a.platform, b.platform, a.own, b.own"""

PLATFORM_GENRE_MIX = f"""
    SELECT platform, genre, count(*) AS title_count, count(*) FILTER (carriers = 1) AS exclusive_titles,
           avg(imdb_rating) AS avg_rating, 100 * count(*) / own AS catalog_pct
    FROM ({CARRIED_TITLES})
    JOIN (SELECT DISTINCT imdb_id, genre FROM genre_map JOIN genre_terms ON genre = term AND is_standard)
        USING (imdb_id)
    GROUP BY platform, genre, own"""

VW_TITLES_ENRICHED = f"""
    SELECT imdb_id, title, content_type, year, era, decade, is_recent, imdb_rating, votes, vote_weighted_score,
           popularity_tier, runtime_min, runtime_category, genre_primary, certificate,
           rank() OVER ({_BY_SCORE}) AS overall_rank,
           rank() OVER (PARTITION BY content_type {_BY_SCORE}) AS rank_in_type,
           rank() OVER (PARTITION BY genre_primary {_BY_RATING}) AS rank_in_genre,
           ntile(4) OVER ({_BY_RATING}, imdb_id)::INTEGER AS rating_quartile
    FROM titles"""

TITLE_RANKS = f"""
    SELECT imdb_id, title, content_type, year, imdb_rating, votes, vote_weighted_score, overall_rank, rank_in_type,
           rating_quartile
    FROM ({VW_TITLES_ENRICHED})"""

RANK_IN_GENRE = f"""
    SELECT imdb_id, genre_primary AS genre, title, content_type, year, imdb_rating, vote_weighted_score,
           rank() OVER (PARTITION BY genre_primary {_BY_RATING}) AS rank_in_genre
    FROM titles WHERE {is_known("genre_primary")}"""

TOP_TITLE_PER_GENRE = f"""
    SELECT imdb_id, genre_primary AS genre, title, year, imdb_rating, vote_weighted_score, content_type
    FROM titles WHERE {is_known("genre_primary")} QUALIFY rank() OVER (PARTITION BY genre_primary {_BY_SCORE}) = 1"""

RATING_PERCENTILE = f"""
    SELECT imdb_id, title, content_type, year, genre_primary, imdb_rating, votes,
           coalesce({percent("rank() OVER upward - 1", "count(*) OVER (PARTITION BY content_type) - 1")}, 0)
               AS rating_percentile,
           lag(title) OVER downward AS next_lower_title, lead(title) OVER downward AS next_higher_title
    FROM titles
    WINDOW upward AS (PARTITION BY content_type ORDER BY imdb_rating NULLS FIRST),
           downward AS (PARTITION BY content_type {_BY_RATING}, imdb_id)"""

ROLLING_RATING = f"""
    SELECT imdb_id, year, title, content_type, imdb_rating,
           {mean("imdb_rating", 2, "OVER overall")} AS rolling_3_avg_rating,
           {mean("imdb_rating", 2, "OVER by_type")} AS rolling_avg_by_type,
           count(*) OVER (PARTITION BY year) AS titles_same_year
    FROM titles WHERE year IS NOT NULL
    WINDOW overall AS (ORDER BY year, imdb_id ROWS 2 PRECEDING),
           by_type AS (PARTITION BY content_type ORDER BY year, imdb_id ROWS 2 PRECEDING)"""

PREVIOUS_TITLE_DELTA = """
    SELECT imdb_id, year, title, imdb_rating, lag(title) OVER released AS prev_title,
           lag(imdb_rating) OVER released AS prev_rating,
           (imdb_rating - lag(imdb_rating) OVER released)::DOUBLE AS diff_from_prev
    FROM titles WHERE year IS NOT NULL
    WINDOW released AS (ORDER BY year, imdb_rating DESC NULLS LAST, imdb_id)"""

HIDDEN_GEMS = """
    SELECT imdb_id, title, year, genre_primary, imdb_rating, votes, vote_weighted_score, content_type
    FROM titles WHERE imdb_rating >= 8.5 ORDER BY votes NULLS FIRST, imdb_id LIMIT 10"""

EXECUTIVE_SUMMARY = f"""
    SELECT * FROM (
        SELECT 'best_rated_genre' AS finding, genre AS leader, avg_rating AS value FROM ({GENRE_DOMINANCE})
        UNION ALL SELECT 'best_rated_era', era, avg_rating FROM ({ERA_SUMMARY})
        UNION ALL SELECT unnest(['largest_platform', 'best_weighted_platform', 'most_diverse_platform']), platform,
                         unnest([total_titles, avg_weighted_score, genre_diversity]) FROM ({PLATFORM_KPIS}))
    QUALIFY value = max(value) OVER (PARTITION BY finding)"""
