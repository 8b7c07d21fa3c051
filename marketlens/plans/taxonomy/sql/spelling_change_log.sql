SELECT *, replace(word, 'our', 'or') AS replacement
FROM (
    SELECT job_id, epoch, CAST(generate_subscripts(words, 1) - 1 AS INTEGER) AS word_index,
           unnest(words) AS word
    FROM (SELECT job_id, epoch, string_split(description, ' ') AS words FROM job_snapshots)
)
WHERE word IN ('flavour', 'humour', 'labour')
