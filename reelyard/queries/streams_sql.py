"""DuckDB SQL batch queries that reproduce the final results of the streaming jobs."""

from reelyard.queries.cleaning_sql import GROUPED_OFFERS, PARSED_TITLES
from reelyard.queries.sql_terms import strip

NEW_TITLES = f"""
    SELECT imdb_id, src_seq, {strip("title")} AS title, content_type, year, imdb_rating, votes, scraped_at
    FROM ({PARSED_TITLES}) ANTI JOIN titles USING (imdb_id)
    WHERE imdb_id <> '' AND {strip("title")} <> '' AND content_type IN ('movie', 'tv_show')
    QUALIFY row_number() OVER (PARTITION BY imdb_id ORDER BY src_seq) = 1"""

CURRENT_OFFERS = f"""
    SELECT imdb_id, platform, monetization, region, fetched_at
    FROM ({GROUPED_OFFERS})
    JOIN (SELECT imdb_id, max(fetched_at) AS fetched_at FROM raw_offers GROUP BY imdb_id) USING (imdb_id, fetched_at)
    WHERE imdb_id <> '' AND platform NOT IN ('', 'Not Available')
    QUALIFY row_number() OVER (PARTITION BY imdb_id, platform ORDER BY src_seq DESC) = 1"""

DAILY_OFFERS = f"""
    SELECT make_timestamp(epoch_us(fetched_at))::DATE AS day, platform_group,
           count(DISTINCT (imdb_id, platform, fetched_at)) AS offers, count(DISTINCT imdb_id) AS title_count,
           count(*) - offers AS repeats
    FROM ({GROUPED_OFFERS}) WHERE imdb_id <> '' GROUP BY day, platform_group"""

STREAMED_PLATFORM_KPIS = f"""
    SELECT platform, count(*) AS total_titles, count(*) FILTER (is_recent = 1) AS recent_titles,
           avg(imdb_rating) AS avg_rating, avg(vote_weighted_score) AS avg_weighted_score, max(seen) AS last_seen
    FROM (SELECT platform, imdb_id, max(fetched_at) AS seen FROM ({GROUPED_OFFERS}) GROUP BY ALL)
    JOIN titles USING (imdb_id) WHERE platform NOT IN ('', 'Not Available') GROUP BY platform"""

LOOKUP_DELAYS = """
    SELECT t.src_seq, t.imdb_id, scraped_at, count(DISTINCT fetched_at) AS lookups, min(fetched_at) AS first_lookup_at,
           (epoch_us(min(fetched_at)) - epoch_us(scraped_at)) // 1000000 AS delay_seconds
    FROM raw_titles t LEFT JOIN raw_offers o
        ON o.imdb_id = t.imdb_id AND fetched_at >= scraped_at AND fetched_at <= scraped_at + INTERVAL 24 HOURS
    WHERE t.imdb_id <> '' GROUP BY t.src_seq, t.imdb_id, scraped_at"""
