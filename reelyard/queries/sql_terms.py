"""DuckDB expressions shared by the ``*_sql`` modules. They share no code with the Spark implementation."""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def parse_double(text: str) -> str:
    is_decimal = rf"regexp_full_match({strip(text)}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    value = f"TRY_CAST({strip(text)} AS DOUBLE)"
    return f"CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END"


def parse_integer(text: str, sql_type: str = "INTEGER") -> str:
    return f"TRY_CAST(trunc({parse_double(text)}) AS {sql_type})"


def cast_to_stored_type(value: str, sql_type: str) -> str:
    """Cast a number to ``sql_type`` via its decimal string, rounding half up. Overflow yields null."""
    return (
        f"TRY_CAST(TRY_CAST(CAST({value} AS VARCHAR) AS DECIMAL(38,18)) AS {sql_type})"
    )


def rounded_quotient(dividend: str, divisor: str, scale: int) -> str:
    """Divide two integers, rounding half up to ``scale`` decimal places using integer arithmetic."""
    scaled = f"(2 * abs({dividend})::HUGEINT * {10**scale} + {divisor}) // (2 * nullif({divisor}, 0))"
    return f"(sign({dividend}) * ({scaled}))::DOUBLE / {10**scale}"


def mean(column: str, scale: int, over_clause: str = "") -> str:
    return rounded_quotient(
        f"sum(({column}::DECIMAL(12,3) * 1000)::BIGINT) {over_clause}",
        f"(1000 * count({column}) {over_clause})",
        scale,
    )


def percent(part: str, total: str) -> str:
    return rounded_quotient(f"100 * ({part})", f"({total})", 1)


def is_known(label: str) -> str:
    return f"lower({label}) <> 'unknown'"


def platform_group(platform: str) -> str:
    named_groups = "'Netflix', 'Amazon Prime Video', 'Disney+ Hotstar', 'Apple TV+', 'Hotstar', 'Not Available'"
    return f"CASE WHEN {platform} IN ({named_groups}) THEN {platform} ELSE 'Other' END"


def derived_columns(window_spec: str) -> str:
    """Build the SQL for the six derived title columns, computing vote quantiles over ``window_spec``."""

    def votes_at_least_quantile(quantile: str) -> str:
        return f"votes >= round(quantile_cont(votes::DOUBLE, {quantile}) OVER ({window_spec}), 4)"

    return f"""
        coalesce((floor(year / 10) * 10)::BIGINT || 's', 'Unknown') AS decade,
        CASE WHEN year >= 2020 THEN '2020s' WHEN year >= 2015 THEN '2015–2019' WHEN year >= 2010 THEN '2010–2014'
             WHEN year >= 2000 THEN '2000s' WHEN year >= 1990 THEN '1990s' WHEN year < 1990 THEN 'Pre-1990'
             ELSE 'Unknown' END AS era,
        CASE WHEN year >= 2018 THEN 1 ELSE 0 END AS is_recent,
        CASE WHEN votes >= 0 THEN round_even(imdb_rating * log10(votes::DOUBLE + 1) * 1000, 0) / 1000 END
            AS vote_weighted_score,
        CASE WHEN {votes_at_least_quantile("0.66")} THEN 'High' WHEN {votes_at_least_quantile("0.33")} THEN 'Medium' ELSE 'Low' END AS popularity_tier,
        CASE WHEN runtime_min < 60 THEN 'Short (<1h)' WHEN runtime_min <= 90 THEN 'Standard (1–1.5h)'
             WHEN runtime_min <= 120 THEN 'Long (1.5–2h)' WHEN runtime_min > 120 THEN 'Epic (2h+)'
             ELSE 'Unknown' END AS runtime_category"""


def split_tags(text: str, separators: str) -> str:
    trimmed_tags = f"list_transform(regexp_split_to_array({text}, '[{separators}]'), lambda piece: {strip('piece')})"
    return f"list_filter({trimmed_tags}, lambda piece: piece <> '')"


def standard_genres(tag_list: str, genre_expr: str) -> str:
    return f"""coalesce((
        SELECT string_agg(genre, '|' ORDER BY place) FROM (
            SELECT {genre_expr} AS genre, min(place) AS place
            FROM unnest({tag_list}) WITH ORDINALITY AS listed(tag, place) JOIN genre_terms ON term = tag
            WHERE {genre_expr} IS NOT NULL GROUP BY {genre_expr})), 'Unknown')"""


STORED_TITLE_COLUMNS = f"""
    imdb_id, title, content_type, {cast_to_stored_type("year", "SMALLINT")} AS year, decade, era, is_recent::TINYINT AS is_recent,
    {cast_to_stored_type("imdb_rating", "DECIMAL(3,1)")} AS imdb_rating, {cast_to_stored_type("votes", "INTEGER")} AS votes,
    {cast_to_stored_type("vote_weighted_score", "DECIMAL(8,3)")} AS vote_weighted_score, popularity_tier,
    {cast_to_stored_type("runtime_min", "SMALLINT")} AS runtime_min, runtime_category, genres, genre_primary, certificate, plot,
    {cast_to_stored_type("rank", "SMALLINT")} AS rank"""
