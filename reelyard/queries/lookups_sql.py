"""DuckDB SQL reference implementations of the title availability queries."""

from reelyard.queries.sql_terms import platform_group, strip, parse_integer

SEARCH_FIRST_HIT = """
    SELECT title, year, kind,
           CASE WHEN json_type(document, '$.results[0].id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(document ->> '$.results[0].id' AS BIGINT) END AS tmdb_id,
           count(*) OVER (PARTITION BY title, year, kind) AS attempts
    FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS document FROM search_responses)
    QUALIFY row_number() OVER (
        PARTITION BY title, year, kind ORDER BY status = 200 DESC NULLS LAST, fetched_at DESC, response_id DESC) = 1"""

_PROVIDER_ENTRIES = """
    WITH latest AS (
        SELECT tmdb_id, kind, CASE WHEN json_valid(body) THEN body END AS document
        FROM provider_responses WHERE status = 200
        QUALIFY row_number() OVER (PARTITION BY tmdb_id, kind ORDER BY fetched_at DESC, response_id DESC) = 1),
    regions AS (SELECT *, unnest(json_keys(document, '$.results')) AS region FROM latest),
    lists AS (
        SELECT *, json_extract(document -> 'results' -> region -> monetization, '$[*]') AS entries
        FROM (SELECT *, unnest(['flatrate', 'free', 'ads', 'rent', 'buy']) AS monetization, unnest(range(5)) AS terms
              FROM regions))
    SELECT tmdb_id, kind, region, monetization, terms, place,
           CASE WHEN json_type(entry, '$.provider_id') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(entry ->> 'provider_id' AS INTEGER) END AS provider_id,
           entry ->> 'provider_name' AS provider_name
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM lists)"""

PROVIDER_OFFERS = f"""
    WITH named AS (
        SELECT *, CASE provider_id
            WHEN 8 THEN 'Netflix' WHEN 11 THEN 'MUBI' WHEN 119 THEN 'Amazon Prime Video' WHEN 122 THEN 'Hotstar'
            WHEN 232 THEN 'ZEE5' WHEN 283 THEN 'Crunchyroll' WHEN 315 THEN 'SonyLIV' WHEN 337 THEN 'Disney+ Hotstar'
            WHEN 350 THEN 'Apple TV+' WHEN 384 THEN 'HBO Max' WHEN 386 THEN 'Peacock' WHEN 531 THEN 'Paramount+'
            WHEN 1773 THEN 'JioCinema' ELSE coalesce(provider_name, 'Provider_' || provider_id) END AS platform
        FROM ({_PROVIDER_ENTRIES}) WHERE region IN ('IN', 'US') AND platform IS NOT NULL
        QUALIFY region = min(region) OVER (PARTITION BY tmdb_id, kind))
    SELECT tmdb_id, kind, platform, provider_id, monetization, 'hd' AS presentation, region FROM named
    QUALIFY row_number() OVER (PARTITION BY tmdb_id, kind, platform ORDER BY terms, place) = 1"""

TITLE_OFFERS = f"""
    SELECT src_seq, t.title, imdb_id, content_type, coalesce(platform, 'Not Available') AS platform,
           coalesce(platform, 'Not Available') AS platform_group, coalesce(monetization, '') AS monetization,
           coalesce(presentation, '') AS presentation, coalesce(region, '') AS region
    FROM raw_titles t
    LEFT JOIN ({SEARCH_FIRST_HIT}) h ON h.title = t.title AND h.year IS NOT DISTINCT FROM {parse_integer("t.year")}
        AND h.kind = CASE WHEN content_type = 'tv_show' THEN 'tv' ELSE 'movie' END
    LEFT JOIN ({PROVIDER_OFFERS}) o USING (tmdb_id, kind)"""

PLACEHOLDER_OFFERS = """
    SELECT src_seq, title, imdb_id, content_type, 'Not Available' AS platform, 'Not Available' AS platform_group,
           '' AS monetization, '' AS presentation
    FROM raw_titles"""

REGIONAL_AVAILABILITY = f"""
    SELECT region, provider_id, monetization, count(DISTINCT (tmdb_id, kind)) AS title_count,
           count(DISTINCT (tmdb_id, kind)) FILTER (regions = 1) AS only_here
    FROM (SELECT *, count(DISTINCT region) OVER (PARTITION BY tmdb_id, kind) AS regions
          FROM ({_PROVIDER_ENTRIES}) WHERE provider_id IS NOT NULL)
    GROUP BY ALL"""

OFFER_HISTORY = f"""
    WITH lookups AS (
        SELECT *, row_number() OVER timeline AS lookup, lead(fetched_at) OVER timeline AS next_at
        FROM (SELECT DISTINCT imdb_id, fetched_at FROM raw_offers WHERE imdb_id <> '')
        WINDOW timeline AS (PARTITION BY imdb_id ORDER BY fetched_at)),
    sightings AS (
        SELECT *, lookup - row_number() OVER (PARTITION BY imdb_id, platform ORDER BY lookup) AS run
        FROM (SELECT DISTINCT imdb_id, fetched_at, {strip("platform")} AS platform FROM raw_offers)
        JOIN lookups USING (imdb_id, fetched_at) WHERE platform NOT IN ('', 'Not Available'))
    SELECT imdb_id, platform, min(fetched_at) AS valid_from, max(fetched_at) AS last_seen,
           last(next_at ORDER BY lookup) AS valid_to, count(*) AS lookups
    FROM sightings GROUP BY imdb_id, platform, run"""


def _response_validity_sql(response_table: str, key_columns: str) -> str:
    return f"""
        SELECT {key_columns},
               coalesce(last(json_valid(body) ORDER BY fetched_at, response_id) FILTER (status = 200), false) AS ok
        FROM {response_table} GROUP BY {key_columns}"""


LOOKUP_OUTCOMES = f"""
    SELECT src_seq, imdb_id, t.title, h.tmdb_id, coalesce(o.offers, 0) AS offers,
           CASE WHEN h.attempts IS NULL THEN 'not_searched' WHEN NOT s.ok THEN 'search_failed'
                WHEN h.tmdb_id IS NULL THEN 'no_hit' WHEN p.ok IS NULL THEN 'provider_not_asked'
                WHEN NOT p.ok THEN 'provider_failed' WHEN o.offers IS NULL THEN 'no_offers'
                ELSE 'offered' END AS outcome
    FROM raw_titles t
    LEFT JOIN ({SEARCH_FIRST_HIT}) h ON h.title = t.title AND h.year IS NOT DISTINCT FROM {parse_integer("t.year")}
        AND h.kind = CASE WHEN content_type = 'tv_show' THEN 'tv' ELSE 'movie' END
    LEFT JOIN ({_response_validity_sql("search_responses", "title, year, kind")}) s
        ON s.title = h.title AND s.year IS NOT DISTINCT FROM h.year AND s.kind = h.kind
    LEFT JOIN ({_response_validity_sql("provider_responses", "tmdb_id, kind")}) p ON p.tmdb_id = h.tmdb_id AND p.kind = h.kind
    LEFT JOIN (SELECT tmdb_id, kind, count(*) AS offers FROM ({PROVIDER_OFFERS}) GROUP BY ALL) o
        ON o.tmdb_id = h.tmdb_id AND o.kind = h.kind"""

FETCH_HEALTH = """
    WITH attempts AS (
        SELECT source, target, fetched_at, coalesce(status = 200, false) AS ok, min(id) AS id
        FROM (SELECT 'site' AS source, [url] AS target, fetched_at, status, page_id AS id FROM site_pages
              UNION ALL
              SELECT 'search', [title, year::VARCHAR, kind], fetched_at, status, response_id FROM search_responses
              UNION ALL
              SELECT 'provider', [tmdb_id::VARCHAR, kind], fetched_at, status, response_id FROM provider_responses)
        GROUP BY source, target, fetched_at, status),
    streaks AS (
        SELECT *, sum(ok::INTEGER) OVER (PARTITION BY source, target ORDER BY fetched_at, id) - ok::INTEGER AS streak
        FROM attempts),
    requests AS (
        SELECT source, make_timestamp(epoch_us(min(fetched_at)))::DATE AS day, count(*) AS tries, bool_or(ok) AS ok
        FROM (SELECT *, (row_number() OVER (PARTITION BY source, target, streak ORDER BY fetched_at, id) - 1) // 3 AS n
              FROM streaks)
        GROUP BY source, target, streak, n)
    SELECT day, source, count(*) AS requests, sum(tries - 1)::BIGINT AS retries,
           count(*) FILTER (NOT ok) AS lasting_failures, 100 * lasting_failures / count(*) AS failure_pct
    FROM requests GROUP BY day, source"""

PLATFORM_NAME_VARIANTS = rf"""
    WITH names AS (
        SELECT platform, regexp_replace(lower(platform), '[^\pL\p{{Nd}}]', '', 'g') AS form,
               count(*) FILTER (is_raw) AS raw_rows, count(*) FILTER (NOT is_raw) AS stored_rows
        FROM (SELECT {strip("platform")} AS platform, true AS is_raw FROM raw_offers
              WHERE {platform_group(strip("platform"))} = 'Other'
              UNION ALL SELECT {strip("platform")}, false FROM platforms WHERE lower(platform_group) = 'other')
        GROUP BY platform),
    majors AS (
        SELECT major, place, regexp_replace(lower(major), '[^a-z]', '', 'g') AS major_form
        FROM unnest(['Netflix', 'Amazon Prime Video', 'Disney+ Hotstar', 'Apple TV+', 'Hotstar', 'Hulu', 'HBO Max',
                     'Peacock', 'Paramount+']) WITH ORDINALITY AS listed(major, place))
    SELECT platform, major AS suggested_group, if(form = major_form, 'same', 'contains') AS match_kind,
           raw_rows, stored_rows
    FROM names JOIN majors ON contains(form, major_form)
    QUALIFY row_number() OVER (PARTITION BY platform ORDER BY place) = 1"""
