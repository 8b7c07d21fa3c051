WITH dictionary AS (
    SELECT DISTINCT ON (word) word, standard
    FROM (
        SELECT rule_id, place, terms[1] AS standard, unnest(terms) AS word
        FROM (
            SELECT rule_id, unnest(word_groups) AS terms,
                   generate_subscripts(word_groups, 1) AS place
            FROM title_rules
        )
    )
    WHERE word <> '' AND standard <> ''
    ORDER BY rule_id, place
),
words AS (
    SELECT title, job_count, unnest(parts) AS word, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT title, string_split(title, ' ') AS parts, count(DISTINCT job_id) AS job_count
        FROM job_snapshots
        GROUP BY title
    )
)
SELECT title, string_agg(ifnull(standard, word), ' ' ORDER BY place) AS normalized_title,
       CAST(count(*) FILTER (standard <> word) AS INTEGER) AS changed_count, job_count
FROM words LEFT JOIN dictionary USING (word)
GROUP BY title, job_count
