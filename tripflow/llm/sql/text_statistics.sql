WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), windows AS (
    SELECT doc_id, place, word, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS onward
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), starts AS (
    SELECT *, len(onward) = 8 AND count(*) OVER (PARTITION BY doc_id, onward) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS inside
    FROM starts
), per_text AS (
    SELECT doc_id, len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines
    FROM texts
)
SELECT doc_id, count(place) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
       n_symbols, n_dup_lines, count(*) FILTER (inside) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM per_text LEFT JOIN covered USING (doc_id)
GROUP BY doc_id, n_symbols, n_dup_lines
