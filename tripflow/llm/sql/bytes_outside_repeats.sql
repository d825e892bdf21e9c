-- Bytes are handled as pairs of hex digits.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents
), bytes AS (
    SELECT doc_id, place, substr(digits, 2 * place + 1, 400) AS onward
    FROM (SELECT *, unnest(range(strlen(digits) // 2)) AS place FROM texts)
), starts AS (
    SELECT doc_id, place, onward[:2] AS byte,
           strlen(onward) = 400 AND count(*) OVER (PARTITION BY onward) > 1 AS repeats
    FROM bytes
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS goes
    FROM starts
), marked AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT goes), '')))
           AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
