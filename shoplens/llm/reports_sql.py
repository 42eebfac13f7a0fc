"""DuckDB reference queries for testing the reports that can be expressed in plain SQL."""

from shoplens.llm.quality import STOP_WORDS

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM urls LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict
    FROM rules r
    WHERE ends_with('.' || urls.host, '.' || r.host) AND starts_with(urls.path, r.path)
    ORDER BY length(r.host || r.path) DESC
    LIMIT 1
) best ON true
"""

CONTAMINATION = r"""
WITH texts AS MATERIALIZED (
    SELECT is_item, id, row_number() OVER () AS row_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), words AS (
    SELECT is_item, id, row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start
    FROM texts
), following AS (
    SELECT *, list(word) OVER (PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), runs AS (
    SELECT is_item, id, row_no, size, start, array_to_string(ahead[:size], ' ') AS run
    FROM following JOIN sizes ON start + size <= n_words
    WHERE NOT is_item OR size = least(n_words, 10)
), hits AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item))) AS items
    FROM (
        SELECT d.row_no, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
        FROM runs d JOIN runs i USING (run)
        WHERE i.is_item AND NOT d.is_item
    )
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_no)
WHERE NOT is_item
"""

QUALITY_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS row_no, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT row_no, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT row_no, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY start)
), repeats AS (
    SELECT row_no, start FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 3)) AS place FROM repeats)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND word_chars / n_words BETWEEN 3 AND 12 AND n_symbols / n_words <= 0.15
           AND len(regexp_extract_all(body, '\p{{Lu}}')) / word_chars <= 0.3 AND n_dup_lines / len(lines) <= 0.7
           AND len([word FOR word IN words IF word IN {(*STOP_WORDS, *map(str.capitalize, STOP_WORDS))}])
               / n_words >= 0.03 AS kept
FROM texts LEFT JOIN covered USING (row_no)
"""
