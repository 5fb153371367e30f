"""DuckDB SQL equivalents for the corpus query columns that can be expressed exactly."""

RULE_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
positions AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM positions),
repeated AS (
    SELECT doc_id, place FROM windows WHERE len(run) = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(lower(text), '[\p{L}\p{N}\p{M}]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION SELECT 'item', item_id, text FROM benchmark)),
shingles AS MATERIALIZED (
    SELECT DISTINCT kind, id,
           list(word) OVER (PARTITION BY kind, id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT kind, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    QUALIFY len(shingle) = 5),
items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS item_shingles
    FROM shingles WHERE kind = 'item')
SELECT id AS doc_id, item_id, count(*) AS shared_shingles, item_shingles,
       shared_shingles / item_shingles AS containment
FROM shingles JOIN items USING (shingle) WHERE kind = 'document'
GROUP BY id, item_id, item_shingles HAVING 5 * shared_shingles >= 4 * item_shingles
"""
