-- Texts are handled as hexadecimal digits, two for each byte.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes
    FROM documents
), pieces AS (
    SELECT
        doc_id,
        unnest(range(0, n_bytes, 100)) AS origin,
        unnest([substr(digits, 2 * i + 1, 298) FOR i IN range(0, n_bytes, 100)]) AS piece
    FROM texts
), places AS (
    SELECT doc_id, origin + step AS place, substr(piece, 2 * step + 1, 100) AS ahead
    FROM (SELECT *, unnest(range(least(100, strlen(piece) // 2))) AS step FROM pieces)
), starts AS (
    SELECT *, strlen(ahead) = 100 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats
    FROM places
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS is_cut
    FROM starts
), edges AS (
    SELECT *, lag(is_cut, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows_cut
    FROM covered
)
SELECT
    doc_id,
    n_bytes,
    count(*) FILTER (is_cut) AS n_removed,
    count(*) FILTER (is_cut AND NOT follows_cut) AS n_spans,
    sha256(unhex(coalesce(string_agg(ahead[:2], '' ORDER BY place) FILTER (NOT is_cut), '')))
        AS kept_sha256
FROM (SELECT doc_id, n_bytes FROM texts)
LEFT JOIN edges USING (doc_id)
GROUP BY doc_id, n_bytes
