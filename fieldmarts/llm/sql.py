"""DuckDB equivalents of the corpus jobs that can be expressed in SQL, using plain joins and exact counts."""

_LINES = r"""
written AS (
    SELECT doc_id, source, text, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS position
    FROM documents
), lines AS (
    SELECT *, regexp_replace(lower(line), '[^\pL\pM]+', '', 'g') AS letters, length(letters) < 10 AS is_short,
        coalesce(nullif(letters, ''), regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS plain
    FROM written
)"""

DOCUMENT_QUALITY = rf"""
WITH {_LINES}, counted AS (
    SELECT *, count(DISTINCT md5(text)) OVER (PARTITION BY source, plain) AS having_line,
        count(DISTINCT md5(text)) OVER (PARTITION BY source) AS on_host
    FROM lines WHERE plain <> ''
), removed AS (
    SELECT doc_id, count(*) AS removed_lines, sum(length(line)) AS removed_chars
    FROM counted WHERE having_line > 20 OR having_line >= if(is_short, 10, 5) AND 2 * having_line > on_host
    GROUP BY doc_id
), duplicates AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
), worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded)
    WINDOW along AS (PARTITION BY doc_id ORDER BY start)
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (FROM windows QUALIFY count(phrase) OVER (PARTITION BY doc_id, phrase) > 1), range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, coalesce(n_dup_lines, 0) AS n_dup_lines,
    coalesce(n_repeat_words, 0) AS n_repeat_words,
    n_words < 50 OR 2 * coalesce(n_repeat_words, 0) > n_words AS base_failed,
    NOT base_failed AND 2 * coalesce(removed_chars, 0) <= length(body) AS kept,
    coalesce(removed_lines, 0) AS removed_lines, coalesce(removed_chars, 0)::BIGINT AS removed_chars
FROM worded LEFT JOIN duplicates USING (doc_id) LEFT JOIN repeats USING (doc_id) LEFT JOIN removed USING (doc_id)
"""

BOILERPLATE_FREE_TEXTS = rf"""
WITH {_LINES}, judged AS (
    SELECT *, plain <> '' AND count(DISTINCT [source]) OVER (PARTITION BY plain) >= 5
        AND (NOT is_short OR count(DISTINCT md5(text)) OVER (PARTITION BY plain) > 20) AS goes
    FROM lines
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS removed_lines, sum(length(line)) FILTER (goes) AS removed_chars
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(removed_lines, 0) AS removed_lines,
    coalesce(removed_chars, 0)::BIGINT AS removed_chars
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
