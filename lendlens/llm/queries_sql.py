"""DuckDB equivalents of the `queries` that can be expressed in SQL."""

RULE_METRICS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS content
    FROM words
), repeated AS (
    SELECT row_no, place FROM windows WHERE len(content) = 8
    QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id, source, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (row_no)
"""

RULE_RESULTS_SQL = rf"""
WITH checked AS (
    SELECT *, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words AS failed,
           nullif(regexp_extract(lower(trim(source)),
               '^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/:?#]*)', 1), '') AS host
    FROM ({RULE_METRICS_SQL})
), hosts AS (
    SELECT host, count(*) AS n, avg(failed::INTEGER) AS rate,
           sum(sum(failed::INTEGER)) OVER () / sum(count(*)) OVER () AS mean
    FROM checked WHERE host IS NOT NULL GROUP BY host
), likeness AS (
    SELECT (sum(n * (rate - mean) ^ 2 / nullif(mean * (1 - mean), 0)) - (count(*) - 1))
           / nullif(sum(n) - sum(n * n) / sum(n) - (count(*) - 1), 0) AS correlation
    FROM hosts
), weighted AS (
    SELECT *, (SELECT CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 1000)
                           ELSE 1000 END FROM likeness) AS weight
    FROM hosts
), shrunk AS (
    SELECT host, (n * rate + weight * mean) / (n + weight) AS host_failure_rate,
           round(host_failure_rate - greatest(0.5, mean), 12) > 0 AS rejected
    FROM weighted
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT failed AND NOT coalesce(rejected, false) AS kept, failed, host, host_failure_rate,
       coalesce(rejected, false) AS host_rejected
FROM checked LEFT JOIN shrunk USING (host)
"""
