"""DuckDB reference SQL for the corpus queries, covering the output that does not depend on a model or randomness."""

TOP_EMBEDDING_MATCHES = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
        list_inner_product(asking.vector, offered.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

QUALITY_RULE_COUNTS = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, word, lead(word) OVER along AS second, lead(word, 2) OVER along AS third
    FROM placed
    WINDOW along AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows
    WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, word, second, third) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS places
    FROM (SELECT row_no, unnest([place, place + 1, place + 2]) AS place FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(places, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""

DOCUMENT_SIZES = r"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents)
"""
