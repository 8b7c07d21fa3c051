WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
filled_lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                 '[^\x20\x09-\x0D]+') AS normalised
    FROM (SELECT doc_id, source, md5(body) AS text_hash, len(words) AS text_words,
                 unnest(string_split(body, chr(10))) AS line
          FROM texts)
    WHERE len(normalised) > 0
),
boilerplate AS (
    SELECT source, normalised, count(DISTINCT text_hash) > 0.02 * (
        SELECT count(DISTINCT text_hash) FROM filled_lines AS host
        WHERE host.source IS NOT DISTINCT FROM found.source) AS is_widespread
    FROM filled_lines AS found
    GROUP BY source, normalised
    HAVING count(DISTINCT text_hash) > 10
),
line_counts AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS duplicates,
           100 * sum(len(boilerplate.normalised)) > 50 * max(text_words) AS is_mostly_common,
           CASE WHEN is_mostly_common THEN count(*) FILTER (is_widespread)
                ELSE count(boilerplate.normalised) END AS removed_lines,
           CASE WHEN is_mostly_common THEN sum(len(boilerplate.normalised)) FILTER (is_widespread)
                ELSE sum(len(boilerplate.normalised)) END AS removed_words
    FROM filled_lines
    LEFT JOIN boilerplate ON boilerplate.source IS NOT DISTINCT FROM filled_lines.source
                         AND boilerplate.normalised = filled_lines.normalised
    GROUP BY doc_id
),
windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS three
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS repeated
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
          FROM (SELECT * FROM windows QUALIFY count(three) OVER (PARTITION BY doc_id, three) > 1))
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(duplicates, 0) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * coalesce(removed_words, 0) <= 50 * n_words AS kept,
       coalesce(removed_lines, 0) AS n_removed_lines,
       coalesce(removed_words, 0)::BIGINT AS n_removed_words
FROM texts LEFT JOIN line_counts USING (doc_id) LEFT JOIN repeats USING (doc_id)
