"""Brute-force DuckDB reference queries for the corpus queries that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
        WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, q.vector AS query, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
        FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q JOIN vectors c ON c.vec_id <> q.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id, query ORDER BY score DESC, vec_id)::INT AS rank,
           vec_id, score
    FROM scored QUALIFY rank <= 5"""

BOILERPLATE_LINES = r"""
    WITH pages AS (SELECT row_number() OVER (ORDER BY source, text) AS page, * FROM (
        SELECT DISTINCT source, text FROM documents WHERE text IS NOT NULL)
    ), lines AS (
        SELECT page, source, unnest(split) AS line, generate_subscripts(split, 1) AS position
        FROM (SELECT page, source, string_split(text, chr(10)) AS split FROM pages)
    ), keyed AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
    ), judged AS (
        SELECT *, count(DISTINCT page) OVER (PARTITION BY source, key) AS line_pages,
               key <> '' AND line_pages >= 5
                   AND line_pages / count(DISTINCT page) OVER (PARTITION BY source) > 0.01 AS is_boilerplate
        FROM keyed
    ), stripped AS (
        SELECT page, count(*) FILTER (is_boilerplate) AS removed,
               coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT is_boilerplate), '') AS kept
        FROM judged GROUP BY page
    )
    SELECT doc_id, kept AS text, lang, d.source, length(kept) AS n_chars, coalesce(removed, 0) AS n_lines_removed
    FROM documents d
    LEFT JOIN pages p ON p.source IS NOT DISTINCT FROM d.source AND p.text = d.text
    LEFT JOIN stripped USING (page)"""

REPEATED_WORDS = f"""
    WITH texts AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, {_WORDS.format(text="text")} AS words FROM documents
    ), words AS (
        SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS position, len(words) AS n_words FROM texts
    ), windows AS (
        SELECT row, position, string_agg(word, ' ') OVER (
            PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) AS spelled
        FROM words QUALIFY position + 34 <= n_words
    ), removed AS (
        SELECT DISTINCT row, unnest(range(position, position + 35)) AS position
        FROM (SELECT row, position FROM windows QUALIFY count(*) OVER (PARTITION BY spelled) > 1)
    ), kept AS (
        SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS spelled
        FROM words ANTI JOIN removed USING (row, position) GROUP BY row
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(spelled, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (row)"""
