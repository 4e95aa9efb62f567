WITH texts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, spelled) AS times
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 6)) AS start,
            unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)])
                AS spelled
        FROM texts
    )
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS covered
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS place FROM windows WHERE times > 1)
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 20 * n_words
        AND 100 * n_dup_lines <= 40 * len(lines)
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 2 * length(regexp_replace(body, '[^\pL\pM]', '', 'g')) >= word_chars
        AND 2 * length(regexp_replace(body, '\P{Lu}', '', 'g')) <= word_chars AS kept
FROM texts
LEFT JOIN repeats USING (doc_id)
