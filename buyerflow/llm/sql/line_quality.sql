WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT *, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words,
           regexp_replace(regexp_replace(lower(line), '[\x20\x09-\x0D]', '', 'g'), '[0-9]+', '0', 'g')
               AS normalized
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM docs)
    WHERE line_words > 0
), counted AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, normalized)
              > greatest(4, least(0.01 * count(DISTINCT doc_id) OVER (PARTITION BY source), 200))
              AS removed
    FROM lines
), line_totals AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates, count_if(removed) AS lost_lines,
           sum(if(removed, line_words, 0)) AS lost_words
    FROM counted GROUP BY doc_id
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along
               AS three_words
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
        FROM (
            FROM windows WHERE three_words IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY doc_id, three_words) > 1
        )
    )
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(duplicates, 0) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           coalesce(lost_lines, 0)::BIGINT AS n_removed_lines,
           coalesce(lost_words, 0)::BIGINT AS n_removed_words
    FROM docs LEFT JOIN line_totals USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT * EXCLUDE (n_removed_lines, n_removed_words),
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words
           AND (n_removed_words = 0 OR n_words - n_removed_words >= 30) AS kept,
       n_removed_lines, n_removed_words
FROM measured
